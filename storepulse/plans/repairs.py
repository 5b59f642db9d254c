"""Jobs that put stored logs right."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.session import work_dir
from storepulse.sources.repairs import repair_days
from storepulse.sources.tables import read_table


def behaviour_log_repair(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """The behaviour log with every event in the day on which it happened, and once.

    ``log`` is a log partitioned by day, which is repaired in place. Without it, the table is first copied to a new folder under the
    session's shared work folder. The days for which daily jobs must run again are left in ``<log>_changed_days``."""
    actions = read_table(spark, root, "user_actions")
    if log is None:
        log = work_dir(spark, "behaviour_log")
        actions.hint("rebalance", "dt").write.partitionBy("dt").parquet(log)
    repair_days(spark, log).coalesce(1).write.mode("overwrite").json(f"{log}_changed_days")
    return spark.read.schema(actions.schema).parquet(log).select(
        "dt", "ts", "request", "user", "store", "item", "product", "event_type", "page", "attributes")
