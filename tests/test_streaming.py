"""Streaming jobs equal their batch counterparts, also when the stream stops and resumes
and when rows arrive out of order."""

import os
import tempfile

from pyspark.sql import functions as F

from storepulse.plans import traffic
from storepulse.streaming import jobs as J


def _split_table(spark, src_root, name, parts):
    """Copy a table into a folder table of ``parts`` files, rows shuffled across files so
    that late rows of a day can arrive in an earlier or later file."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.read.parquet(f"{src_root}/{name}.parquet")
    staged = f"{root}/staged"
    df.withColumn("_part", F.pmod(F.xxhash64(*df.columns[:4]), F.lit(parts))).write.partitionBy("_part").parquet(staged)
    return root, staged


def _release(spark, staged, root, name, part):
    spark.read.parquet(f"{staged}/_part={part}").write.mode("append").parquet(f"{root}/{name}.parquet")


def test_sessions_resume_after_stop(spark):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    root, staged = _split_table(spark, src, "user_actions", 3)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    target, ckpt = f"{work}/sessions", f"{work}/progress"
    _release(spark, staged, root, "user_actions", 2)
    J.streaming_user_sessions(spark, root, target=target, checkpoint=ckpt)
    _release(spark, staged, root, "user_actions", 0)
    J.streaming_user_sessions(spark, root, target=target, checkpoint=ckpt)
    _release(spark, staged, root, "user_actions", 1)
    got = J.streaming_user_sessions(spark, root, target=target, checkpoint=ckpt).collect()
    want = traffic.user_sessions(spark, src).collect()
    assert sorted(got) == sorted(want)
    assert len({(r.dt, r.user, r.session) for r in got}) == len(got)


def test_promo_counts_and_slot_totals_match_batch(spark):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    root, staged = _split_table(spark, src, "ad_log", 2)
    _release(spark, staged, root, "ad_log", 1)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    J.streaming_ad_slot_totals(spark, root, target=f"{work}/t", checkpoint=f"{work}/c")
    _release(spark, staged, root, "ad_log", 0)
    got = {(r.dt, r.store, r.slot): (r.views, r.clicks, round(r.charge, 6))
           for r in J.streaming_ad_slot_totals(spark, root, target=f"{work}/t", checkpoint=f"{work}/c").collect()}
    ads = spark.read.parquet(f"{src}/ad_log.parquet").distinct().where(F.col("act").isin(2, 3))
    want = {(r.dt, r.store, r.slot): (r.v, r.c, round(r.ch, 6)) for r in ads.groupBy("dt", "store", "slot").agg(
        F.sum((F.col("act") == 3).cast("long")).alias("v"), F.sum((F.col("act") == 2).cast("long")).alias("c"),
        F.sum(F.when(F.col("act") == 2, F.col("charge")).otherwise(0.0)).alias("ch")).collect()}
    assert got == want
    clicks = J.streaming_promo_click_counts(spark, src).collect()
    raw = spark.read.parquet(f"{src}/user_actions.parquet")
    acts = raw.withColumn("shelf", F.col("attributes")["shelf"]).withColumn(
        "attributes", F.to_json(F.array_sort(F.map_entries("attributes")))).distinct().where(
        (F.lower(F.trim("event_type")) == "click") & F.col("item").isNotNull()
        & F.col("shelf").startswith("promo_"))
    assert sorted(tuple(r) for r in clicks) == sorted(tuple(r) for r in acts.groupBy("dt", "store", "item").count().collect())


def test_table_is_plain_and_a_repeated_batch_counts_once(spark):
    """Every arrival leaves one current row set per key, and a batch that is replayed after a stop
    between writing the table and saving the progress changes nothing."""
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    root, staged = _split_table(spark, src, "user_actions", 2)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    kw = dict(target=f"{work}/s", checkpoint=f"{work}/c")
    _release(spark, staged, root, "user_actions", 1)
    J.streaming_user_sessions(spark, root, **kw)
    _release(spark, staged, root, "user_actions", 0)
    J.streaming_user_sessions(spark, root, **kw)
    for name in ("1", ".1.crc"):
        os.rename(f"{work}/c/progress/commits/{name}", f"{work}/uncommitted{name}")
    got = J.streaming_user_sessions(spark, root, **kw).collect()
    assert sorted(got) == sorted(traffic.user_sessions(spark, src).collect())
    plain = spark.read.parquet(f"{work}/s").select(*got[0].__fields__).collect()
    assert sorted(plain) == sorted(got)


def test_counts_add_up_over_arrivals(spark):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    root, staged = _split_table(spark, src, "user_actions", 2)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    kw = dict(target=f"{work}/p", checkpoint=f"{work}/c")
    _release(spark, staged, root, "user_actions", 1)
    J.streaming_promo_click_counts(spark, root, **kw)
    _release(spark, staged, root, "user_actions", 0)
    got = J.streaming_promo_click_counts(spark, root, **kw).collect()
    assert sorted(got) == sorted(J.streaming_promo_click_counts(spark, src).collect())
