"""Traffic and ad analytics: sessions, comparison sessions, predicted-CTR floors, replay
totals and the stores that survive list filtering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def epoch_micros(ts: str) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp column as written (no zone shift)."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{ts}`)")


def sessionize(events: DataFrame, by: Sequence[str] = ("dt", "user"), ts: str = "ts",
               gap_seconds: int = 1800) -> DataFrame:
    """Number the sessions of each ``by`` group: a session starts at the group's first event
    and at every event at least ``gap_seconds`` after the previous one.

    Adds ``session`` (1-based per group). The ordering window runs per (group, gap-sized time
    bucket), never over a whole group, so a very active user is split over many tasks: an
    event's predecessor is either earlier in its own bucket or the latest event of the bucket
    just before (anything older is more than one gap away, so starts a session anyway).
    Sessions are numbered by adding the starts of earlier buckets, a small per-bucket table.
    """
    by = list(by)
    gap = int(gap_seconds) * MICROS
    e = events.withColumn("_us", epoch_micros(ts))
    e = e.withColumn("_b", F.floor(F.col("_us") / F.lit(gap)))
    last = (e.groupBy(*by, "_b").agg(F.max("_us").alias("_prev_last"))
            .withColumn("_b", F.col("_b") + 1))
    e = e.join(last, [*by, "_b"], "left")
    w = Window.partitionBy(*by, "_b").orderBy("_us")
    prev = F.coalesce(F.lag("_us").over(w), F.col("_prev_last"))
    e = e.withColumn("_start", F.when(prev.isNull() | (F.col("_us") - prev >= F.lit(gap)), 1).otherwise(0))
    # a range frame gives events with equal times the same session, whatever their order
    e = e.withColumn("_local", F.sum("_start").over(w.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    starts = e.groupBy(*by, "_b").agg(F.sum("_start").alias("_n"))
    wb = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = starts.select(*by, "_b", F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_off"))
    out = e.join(offsets, [*by, "_b"])
    return out.withColumn("session", (F.col("_off") + F.col("_local")).cast("int")).drop(
        "_us", "_b", "_prev_last", "_start", "_local", "_off")


def session_summary(sessions: DataFrame, by: Sequence[str] = ("dt", "user"), ts: str = "ts",
                    item: str = "item") -> DataFrame:
    """One row per session: start, end, events and distinct items."""
    return sessions.groupBy(*by, "session").agg(
        F.min(ts).alias("start_ts"), F.max(ts).alias("end_ts"),
        F.count(F.lit(1)).alias("events"), F.countDistinct(item).alias("items"))


def comparison_sessions(views: DataFrame, min_items: int = 2) -> DataFrame:
    """Per day: sessions in which one barcode was viewed as at least ``min_items`` distinct
    items, all sessions, users, and users with such a session.

    ``views``: (dt, user, ts, item, barcode), one row per view.
    """
    s = sessionize(views, ("dt", "user"))
    per_barcode = s.groupBy("dt", "user", "session", "barcode").agg(F.countDistinct("item").alias("n"))
    per_session = per_barcode.groupBy("dt", "user", "session").agg(
        F.max((F.col("n") >= F.lit(min_items)).cast("int")).alias("cmp"))
    per_user = per_session.groupBy("dt", "user").agg(F.count(F.lit(1)).alias("sessions"),
                                                     F.sum("cmp").alias("cmp"))
    return per_user.groupBy("dt").agg(
        F.sum("cmp").cast("bigint").alias("comparing_sessions"),
        F.sum("sessions").cast("bigint").alias("sessions"),
        F.count(F.lit(1)).alias("users"),
        F.sum(F.when(F.col("cmp") > 0, 1).otherwise(0)).cast("bigint").alias("comparing_users"))


MONEY = "decimal(38,6)"
PCTR_SLICES = 4096


def ctr_floors(rows: DataFrame, target: float, by: Sequence[str] = ("store", "slot"),
               order_ties: Sequence[str] = ("act", "ts", "request")) -> DataFrame:
    """Per group, the lowest predicted-CTR floor whose remaining traffic meets ``target``
    cost per thousand views.

    Rows sorted by pctr ascending (ties by ``order_ties``) are tested at 0-based positions 0, s, 2s, ... with
    s = max(n div 100, 10): the rows from that position on pass when
    1000 x charge >= target x views (with no views, when charge > 0). The floor is the pctr at
    the first passing position, else the group's largest pctr. Money is summed as decimals so the
    threshold test does not depend on summation order.

    A busy group is never sorted as a whole: rows are ordered within slices of the pctr range, and
    a slice's position and remaining traffic come from a table with one row per slice.
    """
    by = list(by)
    r = rows.select(*by, "pctr", *order_ties, F.floor(F.col("pctr") * PCTR_SLICES).alias("_slice"),
                    (F.col("act") == 3).cast("int").alias("_view"),
                    F.col("charge").cast(MONEY).alias("_charge"))
    slices = r.groupBy(*by, "_slice").agg(F.count(F.lit(1)).alias("_rows"), F.sum("_view").alias("_v"),
                                          F.sum("_charge").cast(MONEY).alias("_c"))
    w_all = Window.partitionBy(*by)
    w_on = w_all.orderBy("_slice").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    n = F.sum("_rows").over(w_all)
    slices = slices.select(*by, "_slice", n.alias("_n"), (n - F.sum("_rows").over(w_on)).alias("_before"),
                           F.sum("_v").over(w_on).alias("_views_on"), F.sum("_c").over(w_on).cast(MONEY).alias("_money_on"))
    w_asc = Window.partitionBy(*by, "_slice").orderBy("pctr", *order_ties)
    w_run = w_asc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    r = (r.join(slices, [*by, "_slice"])
          .withColumn("_pos", F.col("_before") + F.row_number().over(w_asc) - 1)
          .withColumn("_views", F.col("_views_on") - F.sum("_view").over(w_run) + F.col("_view"))
          .withColumn("_money", F.col("_money_on") - F.sum("_charge").over(w_run) + F.col("_charge")))
    step = F.greatest(F.floor(F.col("_n") / 100), F.lit(10))
    checked = (F.col("_pos") % step) == 0
    passes = F.when(F.col("_views") > 0, F.col("_money") * 1000 >= F.lit(target).cast(MONEY) * F.col("_views")) \
        .otherwise(F.col("_money") > 0)
    return r.groupBy(*by).agg(
        F.min(F.when(checked & passes, F.struct("_pos", "pctr"))).alias("_first"),
        F.max("pctr").alias("_max")).select(
        *by, F.coalesce(F.col("_first.pctr"), F.col("_max")).alias("floor"))


def replay_floors(rows: DataFrame, floors: DataFrame, by: Sequence[str] = ("store", "slot")) -> DataFrame:
    """Traffic totals over logged rows with pctr at or above their group's floor."""
    by = list(by)
    j = rows.join(floors, by).where(F.col("pctr") >= F.col("floor"))
    return j.groupBy(*by, "floor").agg(
        F.sum((F.col("act") == 3).cast("long")).alias("views"),
        F.sum((F.col("act") == 2).cast("long")).alias("clicks"),
        F.sum(F.col("charge").cast(MONEY)).cast("double").alias("charge"),
        F.sum(F.col("orders").cast("long")).alias("orders"),
        F.sum(F.col("total").cast(MONEY) + F.col("fee").cast(MONEY)).cast("double").alias("revenue"))


def parse_id_list(text: str | Column) -> Column:
    """'[12,7,12]' to array<bigint>: brackets and spaces stripped, split on ',', empty or
    non-numeric parts ignored; null gives []."""
    c = F.col(text) if isinstance(text, str) else text
    clean = F.regexp_replace(c, r"[\[\]\s]", "")
    parts = F.filter(F.split(clean, ","), lambda p: p.rlike("^-?[0-9]+$"))
    ids = F.filter(F.transform(parts, lambda p: p.try_cast("bigint")), lambda x: x.isNotNull())
    return F.coalesce(ids, F.array().cast("array<bigint>"))


def multiset_difference(a: str | Column, b: str | Column) -> Column:
    """Ordered multiset difference: each occurrence in ``b`` removes one occurrence of the
    same value from ``a``, the earliest remaining. Per-row array work on short lists."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    tagged = F.transform(a, lambda x, i: F.struct(
        x.alias("v"),
        F.size(F.filter(F.slice(a, 1, i + 1), lambda y: y == x)).alias("occ")))
    kept = F.filter(tagged, lambda t: t["occ"] > F.size(F.filter(b, lambda y: y == t["v"])))
    return F.transform(kept, lambda t: t["v"])


def surviving_mix(requests: DataFrame, stores: DataFrame, category: int) -> DataFrame:
    """Counts requests by (page, city of the first survivor with a city, any survivor in
    ``category``). ``requests``: (request, page, survivors array<bigint>)."""
    ex = requests.select("request", "page", F.posexplode_outer("survivors").alias("pos", "store"))
    st = stores.select("store", "city", "cat1")
    j = ex.join(st, "store", "left")
    valid = F.col("city").isNotNull() & (F.col("city") != F.lit(""))
    per = j.groupBy("request", "page").agg(
        F.min(F.when(valid, F.struct("pos", "city"))).alias("_c"),
        F.max(F.coalesce(F.col("cat1") == F.lit(category), F.lit(False))).alias("in_category"))
    per = per.select("page", F.coalesce(F.col("_c.city"), F.lit("")).alias("city"),
                     F.coalesce("in_category", F.lit(False)).alias("in_category"))
    return per.groupBy("page", "city", "in_category").agg(F.count(F.lit(1)).alias("requests"))
