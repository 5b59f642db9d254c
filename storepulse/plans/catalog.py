"""Catalog jobs: price and sale history of items, and samples for manual checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.operators.sampling import sample_per_group
from storepulse.plans.common import DEFAULT_DAY, catalog_day
from storepulse.sources.tables import read_table

HISTORY = ("item", "valid_from", "valid_to", "price", "on_sale", "is_current")


def _item_days(snapshots: DataFrame) -> DataFrame:
    """One row per item and day: its lowest price, and whether any copy is on sale."""
    return snapshots.groupBy("item", "dt").agg(F.min("price").alias("price"), F.max("on_sale").alias("on_sale"))


def item_history(snapshots: DataFrame) -> DataFrame:
    """Periods of consecutive snapshot days on which an item is listed with one price and sale status."""
    # the calendar has one row per snapshot day
    calendar = snapshots.select("dt").distinct().withColumn("nth", F.row_number().over(Window.orderBy("dt")))
    days = _item_days(snapshots).join(calendar, "dt")
    by_day = Window.partitionBy("item").orderBy("nth")
    follows = ((F.lag("nth").over(by_day) == F.col("nth") - 1) & F.lag("price").over(by_day).eqNullSafe(F.col("price"))
               & F.lag("on_sale").over(by_day).eqNullSafe(F.col("on_sale")))
    starts = days.withColumn("start", (~F.coalesce(follows, F.lit(False))).cast("int"))
    return (starts.withColumn("period", F.sum("start").over(by_day)).groupBy("item", "period", "price", "on_sale")
            .agg(F.min("dt").alias("valid_from"), F.max("dt").alias("valid_to"))
            .withColumn("is_current", F.col("valid_to") == calendar.agg(F.max("dt")).scalar()).select(*HISTORY))


def extend_history(stored: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Stored periods with the next snapshot day added; equal to building them from all days.

    ``snapshot`` holds the rows of one day, later than all stored ones. Without rows there was no
    snapshot, and the periods stay as they are."""
    if snapshot.isEmpty():
        return stored.select(*HISTORY)
    current = stored.where("is_current").select("item", "price", "on_sale", F.col("valid_from").alias("since"))
    today = _item_days(snapshot).alias("t").join(
        current.alias("c"), (F.col("t.item") == F.col("c.item")) & F.col("t.price").eqNullSafe(F.col("c.price"))
        & F.col("t.on_sale").eqNullSafe(F.col("c.on_sale")), "left").select(
        "t.item", F.coalesce("c.since", "t.dt").alias("valid_from"), F.col("t.dt").alias("valid_to"), "t.price",
        "t.on_sale", F.lit(True).alias("is_current"))
    past = stored.join(today.select("item", "valid_from"), ["item", "valid_from"], "left_anti")
    return past.withColumn("is_current", F.lit(False)).select(*HISTORY).unionByName(today)


def catalog_history(spark: SparkSession, root: str, stored: DataFrame | None = None, day=DEFAULT_DAY) -> DataFrame:
    """From when to when every item had which price and sale status. With ``stored``, the history of
    all earlier snapshots, only the rows of ``day`` are read and added."""
    if stored is not None:
        return extend_history(stored, catalog_day(spark, root, day))
    return item_history(read_table(spark, root, "shop_catalog").select("item", "dt", "price", "on_sale"))


def catalog_audit_sample(spark: SparkSession, root: str, day=DEFAULT_DAY, n: int = 20, seed: int = 7) -> DataFrame:
    """Up to n random on-sale items of every store, with the number of items they were drawn from."""
    pool = catalog_day(spark, root, day).where("on_sale").select("store", "item").distinct()
    sizes = pool.groupBy("store").agg(F.count(F.lit(1)).alias("pool"))
    return sample_per_group(pool, "store", n, seed, ["store", "item"]).join(sizes, "store").select("store", "item", "pool")
