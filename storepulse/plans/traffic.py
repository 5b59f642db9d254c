"""Traffic jobs: user sessions, comparison shopping, ad CTR floors, active audiences and the
mix of stores that survive list filtering."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.ranking import event_is, non_empty
from storepulse.operators import traffic as T
from storepulse.plans.common import DEFAULT_DAY, actions, clicks, views
from storepulse.sources import sinks
from storepulse.sources.tables import as_date, read_table, scan_days


def user_sessions(spark: SparkSession, root: str, gap_seconds: int = 1800) -> DataFrame:
    """Each identified user's day of events split into sessions at gaps of at least 30 minutes."""
    ev = actions(spark, root).where(non_empty("user")).select("dt", "user", "ts", "item")
    s = T.sessionize(ev, ("dt", "user"), "ts", gap_seconds)
    return T.session_summary(s).select("dt", "user", "session", "start_ts", "end_ts", "events", "items")


def comparison_session_metrics(spark: SparkSession, root: str, min_items: int = 2) -> DataFrame:
    """Per catalog day: sessions in which one barcode was viewed as several distinct items,
    against all sessions and users."""
    v = views(actions(spark, root)).where(non_empty("user") & F.col("item").isNotNull())
    barcodes = (read_table(spark, root, "shop_catalog").where(non_empty("barcode"))
                .select("dt", "item", "barcode").distinct())
    j = v.select("dt", "user", "ts", "item").join(barcodes, ["dt", "item"])
    return T.comparison_sessions(j, min_items).select(
        "dt", "comparing_sessions", "sessions", "users", "comparing_users")


def priced_ads(spark: SparkSession, root: str, day) -> DataFrame:
    """The day's ad views and clicks that have a predicted CTR; missing amounts count 0."""
    return (read_table(spark, root, "ad_log")
            .where((F.col("dt") == F.lit(as_date(day))) & F.col("act").isin(2, 3) & F.col("pctr").isNotNull())
            .select("store", "slot", "pctr", "act", "ts", "request", F.coalesce("charge", F.lit(0.0)).alias("charge"),
                    F.coalesce("orders", F.lit(0)).alias("orders"), F.coalesce("total", F.lit(0.0)).alias("total"),
                    F.coalesce("fee", F.lit(0.0)).alias("fee")))


def ctr_floor_tuning(spark: SparkSession, root: str, day=DEFAULT_DAY, target: float = 300.0,
                     state: str | None = None, out: str | None = None,
                     prefix: str = "ctr_floor_") -> DataFrame:
    """Per (store, slot) of the day's ad traffic, the lowest predicted-CTR floor whose
    remaining traffic meets ``target`` cost per thousand views, with the traffic totals
    above it.

    With ``out``, the floors are also merged into the stored per-store map table: ``state``
    (a Parquet table of (key, value map<string,double>), absent on the first run) is read,
    entries of updated stores starting with ``prefix`` are replaced by this run's
    ``prefix + slot`` floors, other stores are kept, and the result is written to ``out``.
    """
    rows = priced_ads(spark, root, day)
    floors = T.ctr_floors(rows, target)
    result = T.replay_floors(rows, floors).select(
        "store", "slot", "floor", "views", "clicks", "charge", "orders", "revenue")
    if out:
        updates = floors.groupBy("store").agg(F.map_from_entries(F.collect_list(F.struct(
            F.concat(F.lit(prefix), F.col("slot").cast("string")), F.col("floor")))).alias("value"))
        updates = updates.select(F.col("store").cast("string").alias("key"), "value")
        if state:
            stored = spark.read.parquet(state)
        else:
            stored = spark.createDataFrame([], "key string, value map<string,double>")
        sinks.kv_merge_maps(stored, updates, prefix).write.mode("overwrite").parquet(out)
    return result


def active_audience_export(spark: SparkSession, root: str, end=DEFAULT_DAY, lookback: int = 30,
                           prefix: str = "aud_", expires_at="2026-12-31 00:00:00",
                           target: str | None = None) -> DataFrame:
    """Distinct users who clicked in the last ``lookback`` days, as expiring key-value records
    tagged with the day and window. With ``target``, also replaces partition dt = end."""
    e = as_date(end)
    users = (clicks(scan_days(actions(spark, root), e, lookback)).where(non_empty("user"))
             .select("user").distinct())
    tag = f"{e.strftime('%Y%m%d')}_{lookback}"
    expiry = F.lit(_dt.datetime.fromisoformat(str(expires_at))).cast("timestamp_ntz")
    out = users.select(F.concat(F.lit(prefix), F.col("user")).alias("key"), "user", F.lit(tag).alias("value"),
                       F.lit(e).alias("dt"), expiry.alias("expires_at"))
    if target:
        sinks.write_partition(out, target, {"dt": e})
    return out


def surviving_candidate_mix(spark: SparkSession, root: str, category: int = 10) -> DataFrame:
    """Requests counted by page, the city of the first surviving store with a city, and
    whether any surviving store is in ``category`` (a store cat1)."""
    req = read_table(spark, root, "request_log").select(
        "request", "page", T.multiset_difference(T.parse_id_list("recalled"), T.parse_id_list("filtered"))
        .alias("survivors"))
    stores = read_table(spark, root, "store_profile")
    return T.surviving_mix(req, stores, category).select("page", "city", "in_category", "requests")
