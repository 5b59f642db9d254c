"""Joins that stay even however often one key occurs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key that any task can take on top of its share.
FEW_ROWS = 50_000


def look_up(rows: DataFrame, values: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` with the columns that ``values`` has for their ``key``; rows without one are left out.

    ``values`` has one row per key, with ``n``, the number of ``rows`` that have the key, and ``total`` is the number
    of all rows. Keys with more rows than a task's mean share are broadcast with their values, and their rows stay
    where they are. There are fewer such keys than shuffle partitions. All other keys are joined by a shuffle, which
    thus puts at most one more mean share into a task."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    limit = max(total // parts, FEW_ROWS)
    frequent = F.broadcast(values.where(F.col("n") > limit).drop("n"))
    others = values.where(F.col("n") <= limit).drop("n")
    if total <= limit:
        return rows.join(others, key)
    return (rows.join(frequent, key)
            .unionByName(rows.join(frequent.select(key), key, "left_anti").join(others, key)))
