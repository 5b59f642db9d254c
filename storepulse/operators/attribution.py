"""What led to an outcome: the latest earlier event of the same key, and click rates that rise with their prediction."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def credit_latest(outcomes: DataFrame, events: DataFrame, by: Sequence[str], credit: Sequence[str],
                  within: Column | None = None, ts: str = "ts") -> DataFrame:
    """Every outcome with a column ``credited``: the fields ``credit`` of the latest event with the same ``by`` values at or
    before its time, no longer ago than the interval ``within``; null without such an event.

    Of events at the same time the one with the smallest ``credit`` fields counts, nulls first. Outcomes stay as they
    are, repeated ones too. One sort by key and time serves both tables, and a task reads it once from start to
    end, so a key with very many events needs no more memory than others. Null keys match nothing."""
    own = [c for c in outcomes.columns if c not in (*by, ts)]
    rows = outcomes.select(*by, ts, F.lit(1).alias("kind"), F.struct(*own, F.lit(0).alias("_")).alias("own"), F.lit(None).alias("event"))
    known = events.dropna(subset=list(by))
    rows = rows.unionByName(known.select(*by, ts, F.lit(0).alias("kind"), F.lit(None).alias("own"), F.struct(ts, *credit).alias("event")))
    order = [F.col(ts), F.col("kind"), *[F.col("event")[c].desc_nulls_last() for c in credit]]
    before = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("event", F.last("event", ignorenulls=True).over(before)).where("kind = 1")
    recent = F.lit(True) if within is None else F.col("event")[ts] >= F.col(ts) - within
    return rows.select(*by, ts, *[F.col("own")[c].alias(c) for c in own],
                       F.when(F.col("event").isNotNull() & recent, F.struct(*[F.col("event")[c].alias(c) for c in credit])).alias("credited"))


def _pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join neighbouring levels until the rate rises from each to the next. Rows come in order of group and value."""
    group, levels = None, []

    def done() -> pa.RecordBatch:
        lows, highs, trials, hits = zip(*levels, strict=True)
        return pa.RecordBatch.from_arrays([pa.array([group] * len(levels), pa.int64()), pa.array(lows, pa.float64()), pa.array(highs, pa.float64()),
                                           pa.array(trials, pa.int64()), pa.array(hits, pa.int64())], names=["by", "low", "high", "trials", "hits"])

    for batch in batches:
        for by, low, high, trials, hits in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if levels and by != group:
                yield done()
                levels = []
            group = by
            while levels and levels[-1][3] * trials >= hits * levels[-1][2]:
                low, _, more, more_hits = levels.pop()
                trials, hits = trials + more, hits + more_hits
            levels.append((low, high, trials, hits))
    if levels:
        yield done()


def rising_rates(samples: DataFrame, by: str, value: str, label: str) -> DataFrame:
    """Isotonic regression of a 0/1 ``label`` on ``value`` within each ``by`` (a whole number): the levels of the function that
    never falls and is closest to the labels by squares, as rows (by, low, high, trials, hits).

    Values are dealt to tasks by range, and each task pools neighbours whose rate falls. Which of them are pooled first
    doesn't change the outcome, so the few levels that are left of each range are then pooled again per ``by``. A task
    holds no more than the levels it has so far. Rows without a value take no part."""
    schema = "by long, low double, high double, trials long, hits long"
    points = (samples.where(F.col(value).isNotNull()).groupBy(F.col(by).cast("long").alias("by"), F.col(value).cast("double").alias("low"))
              .agg(F.count(F.lit(1)).alias("trials"), F.sum(F.col(label).cast("long")).alias("hits"))
              .select("by", "low", F.col("low").alias("high"), "trials", "hits"))
    ranges = points.repartitionByRange("by", "low").sortWithinPartitions("by", "low").mapInArrow(_pool, schema)
    return (ranges.repartition("by").sortWithinPartitions("by", "low").mapInArrow(_pool, schema)
            .withColumnRenamed("by", by))
