"""Reading the platform's raw tables and day ranges of them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table stored as ``<root>/<name>.parquet`` (a file or a folder of parts)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def as_date(day) -> _dt.date:
    if isinstance(day, _dt.datetime):
        return day.date()
    if isinstance(day, _dt.date):
        return day
    text = str(day)
    if len(text) == 8 and text.isdigit():
        return _dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    return _dt.date.fromisoformat(text)


def day_window(end, lookback: int = 0, begin=None) -> tuple[_dt.date, _dt.date]:
    """Inclusive (begin, end): a lookback of N days covers N + 1 days."""
    end_d = as_date(end)
    begin_d = as_date(begin) if begin is not None else end_d - _dt.timedelta(days=lookback)
    return begin_d, end_d


def scan_days(df: DataFrame, end, lookback: int = 0, begin=None, day_col: str = "dt") -> DataFrame:
    """Rows whose day column lies in [begin, end], both inclusive.

    The predicate is on the raw partition column with literal dates, so it prunes partitions
    and is pushed into the Parquet scan.
    """
    b, e = day_window(end, lookback, begin)
    return df.where(F.col(day_col).between(F.lit(b), F.lit(e)))
