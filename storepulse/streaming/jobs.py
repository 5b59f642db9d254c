"""Streaming jobs: user sessions, promotion-shelf click counts and ad slot totals, each
maintained incrementally from a table read as a stream.

Every job takes a ``target`` table folder and a ``checkpoint`` folder (both default to new
folders under the session's shared work folder). The target is a plain table partitioned by day
with one current set of rows per key. Re-running a job with the same folders resumes from the
saved progress: files already consumed are skipped, and a micro-batch that was interrupted is
put in place again, so no event is lost or counted twice. Runs use the available-now trigger:
consume what is there, then stop.

Results are exact for rows arriving in any order, however late: a late row brings its own day up
to date. Sessions need no stream state, since the stored sessions are merged with new events. The
two counts remember one digest per counted row to leave out exact repeats; on a cluster the state
store should be the RocksDB provider, which keeps them on local disk with changelog checkpoints
in the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.functions.ranking import event_is, non_empty
from storepulse.operators.traffic import MICROS, epoch_micros, sessionize
from storepulse.session import work_dir
from storepulse.streaming.tables import DayTable, row_digest, run_to_end, table_stream

_SESSIONS = ("dt date, user string, session int, start_ts timestamp_ntz, end_ts timestamp_ntz, events bigint, "
             "items bigint, seen array<bigint>")
_PROMO_CLICKS = "dt date, store bigint, item bigint, clicks bigint"
_AD_TIMES = ("dt date, request string, store bigint, slot int, viewed_at timestamp_ntz, pctr double, "
             "clicks array<timestamp_ntz>")
_SLOT_TOTALS = "dt date, store bigint, slot int, views bigint, clicks bigint, charge double"


def _folders(spark, target, checkpoint, name):
    return target or work_dir(spark, name), checkpoint or work_dir(spark, name + "_progress")


def _keep_up(rows: DataFrame, table: DayTable, checkpoint: str):
    return (rows.writeStream.outputMode("append").foreachBatch(table)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _merge_sessions(gap_seconds: int):
    """Stored sessions and the sessions of new events, joined wherever less than the gap lies between.
    New events only ever extend or join sessions, so the stored ones need not be taken apart."""
    def merge(current: DataFrame, events: DataFrame) -> DataFrame:
        new = sessionize(events, ("dt", "user"), "ts", gap_seconds).groupBy("dt", "user", "session").agg(
            F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("events"),
            F.collect_set("item").alias("seen"))
        parts = current.drop("items").unionByName(new)
        w = Window.partitionBy("dt", "user").orderBy("start_ts", "end_ts")
        reached = F.max(epoch_micros("end_ts")).over(w.rowsBetween(Window.unboundedPreceding, -1))
        parts = parts.withColumn("starts", (reached.isNull() | (epoch_micros("start_ts") - reached >= gap_seconds * MICROS)).cast("int"))
        joined = parts.withColumn("session", F.sum("starts").over(w).cast("int")).groupBy("dt", "user", "session").agg(
            F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("events").alias("events"),
            F.array_distinct(F.flatten(F.collect_list("seen"))).alias("seen"))
        return joined.withColumn("items", F.size("seen").cast("long"))
    return merge


def _add_up(keys: list[str], sums: list[str]):
    """Stored totals plus those of new rows."""
    def merge(current: DataFrame, new: DataFrame) -> DataFrame:
        return current.unionByName(new).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
    return merge


def streaming_user_sessions(spark: SparkSession, root: str, gap_seconds: int = 1800, target: str | None = None,
                            checkpoint: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Sessions of each identified user's day (new session at a gap of at least
    ``gap_seconds``), kept up to date as the behaviour log streams in. The table also holds each
    session's distinct items (``seen``), from which later events go on counting."""
    target, checkpoint = _folders(spark, target, checkpoint, "stream_sessions")
    events = table_stream(spark, root, "user_actions", files_per_trigger).where(non_empty("user"))
    table = DayTable(target, checkpoint + "/staged", _SESSIONS, _merge_sessions(int(gap_seconds)))
    run_to_end(_keep_up(events.select("dt", "user", "ts", "item"), table, checkpoint + "/progress"))
    return table.read(spark).drop("seen")


def streaming_promo_click_counts(spark: SparkSession, root: str, shelf_prefix: str = "promo_",
                                 target: str | None = None, checkpoint: str | None = None,
                                 files_per_trigger: int | None = None) -> DataFrame:
    """Running count of distinct promotion-shelf clicks per (dt, store, item); exact repeated
    rows count once, and late rows update their own day's count."""
    target, checkpoint = _folders(spark, target, checkpoint, "stream_promo_clicks")
    s = table_stream(spark, root, "user_actions", files_per_trigger)
    counted = (s.where(event_is("event_type", "click") & F.col("item").isNotNull()
                       & F.col("attributes")["shelf"].startswith(shelf_prefix))
               .select("dt", "store", "item", row_digest(s).alias("digest")).dropDuplicates(["dt", "digest"])
               .select("dt", "store", "item", F.lit(1).cast("long").alias("clicks")))
    table = DayTable(target, checkpoint + "/staged", _PROMO_CLICKS, _add_up(["dt", "store", "item"], ["clicks"]))
    run_to_end(_keep_up(counted, table, checkpoint + "/progress"))
    return table.read(spark)


AD_VIEW, AD_CLICK = 3, 2


def streaming_ad_slot_totals(spark: SparkSession, root: str, target: str | None = None,
                             checkpoint: str | None = None, files_per_trigger: int | None = None,
                             rejected: bool = False) -> DataFrame:
    """Running views, clicks, click charge and CTR per (dt, store, slot) of the ad log
    stream, exact repeats counted once. Rows with other act codes are set aside in
    ``<target>_rejected`` (``rejected=True`` returns them instead of the totals)."""
    target, checkpoint = _folders(spark, target, checkpoint, "stream_ad_totals")
    s = table_stream(spark, root, "ad_log", files_per_trigger)
    rows = s.withColumn("digest", row_digest(s)).dropDuplicates(["dt", "digest"])
    known, click = F.col("act").isin(AD_VIEW, AD_CLICK), F.col("act") == AD_CLICK
    counted = rows.where(known).select(
        "dt", "store", "slot", (F.col("act") == AD_VIEW).cast("long").alias("views"), click.cast("long").alias("clicks"),
        F.when(click, F.coalesce("charge", F.lit(0.0))).otherwise(F.lit(0.0)).alias("charge"))
    table = DayTable(target, checkpoint + "/staged", _SLOT_TOTALS,
                     _add_up(["dt", "store", "slot"], ["views", "clicks", "charge"]))
    totals = _keep_up(counted, table, checkpoint + "/totals")
    bad_path = target.rstrip("/") + "_rejected"
    others = (rows.where(~known | F.col("act").isNull()).drop("digest").writeStream.outputMode("append")
              .format("parquet").option("path", bad_path)
              .option("checkpointLocation", checkpoint + "/rejected").trigger(availableNow=True).start())
    run_to_end(totals)
    run_to_end(others)
    if rejected:
        return spark.read.schema(s.schema).parquet(bad_path)
    return table.read(spark).withColumn("ctr", F.when(F.col("views") > 0, F.col("clicks") / F.col("views")))


def _first_views_and_clicks(current: DataFrame, new: DataFrame) -> DataFrame:
    """Stored times of each shown ad with those of new rows. Rows that come again change nothing."""
    return current.unionByName(new).groupBy("dt", "request", "store", "slot").agg(
        F.min("viewed_at").alias("viewed_at"), F.min("pctr").alias("pctr"),
        F.array_distinct(F.flatten(F.collect_set("clicks"))).alias("clicks"))


def streaming_ctr_samples(spark: SparkSession, root: str, window_seconds: int = 60, complete_until=None,
                          target: str | None = None, checkpoint: str | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Every ad view (request, store, slot) labelled by whether a click follows within ``window_seconds``, while the ad log
    streams in.

    The table holds the times of views and clicks by day, and samples are derived from it on reading. So a late row
    of any age, such as an earlier view, also corrects samples that were handed out before. ``complete_until`` is the
    time up to which the log has arrived: views without a click wait until their window has passed by then. By
    default the log has ended and all windows are closed."""
    target, checkpoint = _folders(spark, target, checkpoint, "stream_ctr_samples")
    view, click = F.col("act") == AD_VIEW, F.col("act") == AD_CLICK
    rows = table_stream(spark, root, "ad_log", files_per_trigger).where(view | click).select(
        "dt", "request", "store", "slot", F.when(view, F.col("ts").cast("timestamp_ntz")).alias("viewed_at"), F.when(view, F.col("pctr")).alias("pctr"),
        F.when(click, F.array(F.col("ts").cast("timestamp_ntz"))).otherwise(F.array().cast("array<timestamp_ntz>")).alias("clicks"))
    table = DayTable(target, checkpoint + "/staged", _AD_TIMES, _first_views_and_clicks)
    run_to_end(_keep_up(rows, table, checkpoint + "/progress"))
    # a click after midnight is stored with another day than its view
    shown = _first_views_and_clicks(table.read(spark).withColumn("dt", F.lit(None).cast("date")), spark.createDataFrame([], _AD_TIMES))
    closes = F.col("viewed_at") + F.make_dt_interval(secs=F.lit(window_seconds))
    clicked = F.array_min(F.filter("clicks", lambda t: (t >= F.col("viewed_at")) & (t <= closes)))
    samples = shown.where("viewed_at is not null").select(
        "request", "store", "slot", "viewed_at", "pctr", clicked.alias("clicked_at"), clicked.isNotNull().cast("int").alias("label"))
    if complete_until is None:
        return samples
    return samples.where((F.col("label") == 1) | (closes < F.lit(str(complete_until)).cast("timestamp_ntz")))
