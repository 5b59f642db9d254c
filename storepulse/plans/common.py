"""Table bindings shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.ranking import event_is, non_empty
from storepulse.sources.tables import as_date, read_table, scan_days

DEFAULT_DAY = "2026-11-30"


def actions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_actions")


def catalog_day(spark: SparkSession, root: str, day) -> DataFrame:
    """All catalog rows of one snapshot day."""
    return read_table(spark, root, "shop_catalog").where(F.col("dt") == F.lit(as_date(day)))


def catalog_items(spark: SparkSession, root: str, day) -> DataFrame:
    """One row per item of the day's catalog with its store and categories; copies that
    disagree keep the smallest non-null value of each attribute."""
    return catalog_day(spark, root, day).groupBy("item").agg(
        F.min("store").alias("store"), F.min("product").alias("product"), F.min("cat1").alias("cat1"),
        F.min("cat2").alias("cat2"), F.min("cat3").alias("cat3"), F.min("tag").alias("tag"))


def clicks(df: DataFrame) -> DataFrame:
    return df.where(event_is("event_type", "click"))


def views(df: DataFrame) -> DataFrame:
    return df.where(event_is("event_type", "view"))


def active_stores(spark: SparkSession, root: str, day, lookback: int = 10) -> DataFrame:
    """Stores with any view in the lookback window (inclusive at both ends)."""
    return views(scan_days(actions(spark, root), day, lookback)).select("store").distinct()


def identified(df: DataFrame, col: str = "user") -> DataFrame:
    return df.where(non_empty(col))
