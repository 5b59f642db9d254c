"""Retrieval-channel jobs over the request log: unpacking retrieval results, coverage of
exposed items by channel, per-channel click-through and the channel mix of list heads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.ranking import event_is
from storepulse.operators import candidates as C
from storepulse.operators import evaluation as E
from storepulse.plans.common import DEFAULT_DAY, actions, catalog_day, views
from storepulse.sources.tables import as_date, read_table

# Experiment arms, in priority order: (arm name, experiment ids that must all be present).
ARMS = (("treatment", ("1001",)), ("control", ("1000",)))


def _lists(spark, root, arms, day=None):
    log = read_table(spark, root, "request_log")
    if day is not None:
        log = log.where(F.col("dt") == F.lit(as_date(day)))
    return E.retrieval_lists(log, arms)


def retrieval_log_unpack(spark: SparkSession, root: str, arms=ARMS) -> DataFrame:
    """Each request's retrieval result as one row per returned item, with its 0-based
    position in the store's list, its channels and the request's experiment arm."""
    return E.unpack_retrieval(_lists(spark, root, arms)).select(
        "request", "arm", "store", "position", "item", "channels")


def _exposures(spark, root, day):
    """Distinct (request, store, item) views of the day; product-level views resolved to
    the product's most expensive variant in the day's catalog."""
    v = views(actions(spark, root)).where(F.col("dt") == F.lit(as_date(day)))
    direct = v.where(F.col("item").isNotNull()).select("request", "store", "item")
    resolved = C.resolve_products(v.select("request", "store", "product", "item"), catalog_day(spark, root, day))
    return direct.unionByName(resolved.select("request", "store", "item")).distinct()


def retrieval_channel_coverage(spark: SparkSession, root: str, day=DEFAULT_DAY, arms=ARMS) -> DataFrame:
    """Per arm, exposed items and requests counted by the channel labels that retrieved them
    ('custom' for featured items, 'nomatch' when none did). Logged requests whose results can't be
    read count as unmatched; requests that were not logged are left out."""
    lists = _lists(spark, root, arms)
    retrieved = E.unpack_retrieval(lists).select("request", "item", "channels")
    request_arms = read_table(spark, root, "request_log").select(
        "request", E.experiment_arm("experiments", arms).alias("arm")).distinct()
    featured = catalog_day(spark, root, day).where(F.col("featured")).select("store", "item")
    out = E.channel_coverage(_exposures(spark, root, day), retrieved, featured, request_arms)
    return out.select("level", "arm", "label", "n", "share")


def retrieval_channel_ctr(spark: SparkSession, root: str, day=DEFAULT_DAY, arms=ARMS) -> DataFrame:
    """Per channel: requests it supplied an exposed item to, their views and clicks, and CTR."""
    acts = actions(spark, root).where(F.col("dt") == F.lit(as_date(day)))
    traffic = acts.groupBy("request").agg(
        F.sum(event_is("event_type", "view").cast("long")).alias("views"),
        F.sum(event_is("event_type", "click").cast("long")).alias("clicks"))
    touched = (acts.where((event_is("event_type", "view") | event_is("event_type", "click"))
                          & F.col("item").isNotNull()).select("request", "item").distinct())
    retrieved = E.unpack_retrieval(_lists(spark, root, arms)).select(
        "request", "item", F.explode("channels").alias("channel"))
    supplied = retrieved.join(touched, ["request", "item"], "left_semi").select("request", "channel").distinct()
    return E.channel_ctr(traffic, supplied).select("channel", "requests", "views", "clicks", "ctr")


def head_channel_share(spark: SparkSession, root: str, day=DEFAULT_DAY, n: int = 4, arms=ARMS) -> DataFrame:
    """Per arm and channel, the share of the first n list slots the channel supplied, over
    the day's lists of stores that had a view that day."""
    viewed = views(actions(spark, root)).where(F.col("dt") == F.lit(as_date(day))).select("store").distinct()
    lists = _lists(spark, root, arms, day).join(viewed, "store", "left_semi")
    return E.head_channel_share(lists, n).select("arm", "channel", "slots", "share")
