"""Repair of day-partitioned event logs after late deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.session import materialise
from storepulse.sources.sinks import write_partition, write_partitioned


def repair_days(spark: SparkSession, path: str, ts: str = "ts", day: str = "dt") -> DataFrame:
    """Move every event of the log at ``path`` to the day of its time, drop repeats, and return the days that changed.

    Events are the same if they agree in all columns but the day; the order of map entries doesn't matter. Only the
    partitions of changed days are replaced, and days that are left without events are emptied. Events that are missing
    in their own day are added there first, so a run that fails half-way loses nothing, and the next one completes it."""
    stored = spark.read.parquet(path)
    columns = [c for c in stored.columns if c != day]
    maps = [f.name for f in stored.schema if f.dataType.typeName() == "map"]
    own_day = F.to_date(ts)
    here = F.col(day) == own_day
    events = materialise(stored.withColumns({c: F.array_sort(F.map_entries(c)) for c in maps}).groupBy(*columns)
                         .agg(F.count_if(here).alias("_copies"), F.collect_set(F.when(~here, F.col(day))).alias("_strays"))
                         .withColumn(day, own_day), "log-events")
    # a row per day, however long the log
    changed = [r[0] for r in events.where("_copies != 1").select(day).union(events.select(F.explode("_strays"))).distinct().collect()]
    if changed:
        rows = events.withColumns({c: F.map_from_entries(c) for c in maps})
        missing = rows.where("_copies = 0").select(*columns, day)
        missing.hint("rebalance", day).write.mode("append").partitionBy(day).parquet(path)
        repaired = rows.where(F.col(day).isin(changed)).select(*columns, day)
        filled = {r[0] for r in repaired.select(day).distinct().collect()}
        write_partitioned(repaired.hint("rebalance", day), path, day)
        for emptied in set(changed) - filled:
            write_partition(repaired.limit(0), path, {day: emptied})
    return spark.createDataFrame([(d,) for d in sorted(changed)], f"{day} date")
