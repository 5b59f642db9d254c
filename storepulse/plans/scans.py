"""Day-range reads of the behaviour log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.plans.common import DEFAULT_DAY, actions
from storepulse.sources.tables import scan_days


def day_range_scan(spark: SparkSession, root: str, end=DEFAULT_DAY, lookback: int = 0, begin=None) -> DataFrame:
    """Behaviour-log rows with begin <= dt <= end (begin defaults to end - lookback days, so a
    lookback of N covers N + 1 days). Rows are selected by their day partition, not their
    event time, so late rows belong to the day they were filed under. Columns and repeats are
    kept as stored."""
    return scan_days(actions(spark, root), end, lookback, begin)
