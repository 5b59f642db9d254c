"""What clicks and ads bring: orders credited to clicks, the return on ad spending and true click rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.ranking import event_is, non_empty
from storepulse.operators.attribution import credit_latest, rising_rates
from storepulse.plans.common import actions
from storepulse.sources.tables import read_table

AD_VIEW, AD_CLICK = 3, 2


def order_attribution(spark: SparkSession, root: str, window_days: int = 7) -> DataFrame:
    """Per page and shelf, how many clicks it had and how many orders they led to.

    An order is credited to the user's latest click in the same store within ``window_days`` before it. Orders
    without one stand in a row of their own, without page and shelf. Exact repeats in the log count once."""
    wanted = event_is("event_type", "order") | event_is("event_type", "click")
    events = (actions(spark, root).where(wanted & non_empty("user"))
              .withColumn("shelf", F.col("attributes")["shelf"])
              .withColumn("attributes", F.array_sort(F.map_entries("attributes"))).distinct())
    clicks = events.where(event_is("event_type", "click")).select("user", "store", "ts", "page", "shelf")
    orders = events.where(event_is("event_type", "order")).select("user", "store", "ts")
    credited = credit_latest(orders, clicks, ["user", "store"], ["page", "shelf"], F.make_dt_interval(days=F.lit(window_days)))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    rows = (clicks.select("page", "shelf", F.lit(True).alias("known"), one.alias("clicks"), none.alias("orders"))
            .unionByName(credited.select("credited.page", "credited.shelf", F.col("credited").isNotNull().alias("known"),
                                         none.alias("clicks"), one.alias("orders"))))
    return (rows.groupBy("known", "page", "shelf").agg(F.sum("clicks").alias("clicks"), F.sum("orders").alias("orders"))
            .select("page", "shelf", "clicks", "orders", F.try_divide("orders", "clicks").alias("rate")))


def ad_return_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Per advertising store and slot: clicks and what they cost, orders and what they were worth, and the return on
    each unit spent.

    An order counts for the slot of the latest click of its request and store before it, and for no slot without one.
    Clicks and orders are added up on their own, so several of one request don't multiply."""
    clicks = read_table(spark, root, "ad_log").distinct().where(F.col("act") == AD_CLICK)
    orders = read_table(spark, root, "ad_orders").select(
        "request", "store", "ts", (F.col("total") + F.coalesce("fee", F.lit(0.0))).alias("value"))
    credited = credit_latest(orders, clicks, ["request", "store"], ["slot"])
    one, none, nothing = F.lit(1).cast("long"), F.lit(0).cast("long"), F.lit(0.0)
    rows = (clicks.select("store", "slot", one.alias("clicks"), F.coalesce("charge", nothing).alias("spend"), none.alias("orders"), nothing.alias("revenue"))
            .unionByName(credited.select("store", "credited.slot", none.alias("clicks"), nothing.alias("spend"), one.alias("orders"),
                                         F.coalesce("value", nothing).alias("revenue"))))
    return (rows.groupBy("store", "slot").agg(*[F.sum(c).alias(c) for c in ("clicks", "spend", "orders", "revenue")])
            .withColumn("roas", F.try_divide("revenue", "spend")))


def ctr_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Per ad slot, the true click rates of predicted ones, as levels that rise with the prediction."""
    ads = read_table(spark, root, "ad_log").distinct()
    shown = ["request", "store", "slot"]
    clicked = ads.where(F.col("act") == AD_CLICK).select(*shown).distinct().withColumn("label", F.lit(1))
    views = (ads.where((F.col("act") == AD_VIEW) & F.col("pctr").isNotNull()).select(*shown, "pctr")
             .join(clicked, shown, "left").select("slot", "pctr", F.coalesce("label", F.lit(0)).alias("label")))
    return rising_rates(views, "slot", "pctr", "label").select(
        F.col("slot").cast("int").alias("slot"), F.col("low").alias("pctr_from"), F.col("high").alias("pctr_to"),
        F.col("trials").alias("views"), F.col("hits").alias("clicks"), (F.col("hits") / F.col("trials")).alias("ctr"))
