"""Mixing document sources to target weights without sorting documents.

Every document gets a seeded hash. Its leading bits name one of 4,096 buckets, and sizes are summed
by source and bucket. Running totals of that small histogram show in which bucket a source's budget
ends; only the documents of this boundary bucket are summed again by the next 12 bits. The result is
one hash threshold per source, so taking documents is a filter. Thresholds are nested: a larger
budget keeps every document of a smaller one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.session import materialise

WORD = r"[^\x20\x09-\x0D]+"
BITS = 12
BUCKETS = 1 << BITS


def word_count(text: str | Column) -> Column:
    """Number of words, zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(seed: int, *columns: str | Column) -> Column:
    """A reproducible 24-bit number per row, uniform over distinct values of the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 64 - 2 * BITS)


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                   cap: float = 2.0) -> DataFrame:
    """Add ``target`` to rows (source, source_size).

    Sources in code point order, null last, take the weights in turn. Together they get ``share``
    times all sizes in proportion to weight, but none more than ``cap`` times its own size: a common
    level is raised until the budget is spent, and full sources stay at their cap. Sorted by
    the level at which each source is full, the right level is the first that the next source can
    still take."""
    by_name, everything = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    by_level = Window.orderBy("full_at", "turn")
    cycle = F.array(*map(F.lit, weights))
    ranked = (sources.withColumn("turn", F.row_number().over(by_name))
              .withColumn("weight", F.element_at(cycle, F.pmod(F.col("turn") - 1, F.lit(len(weights))) + 1))
              .withColumn("most", cap * F.col("source_size"))
              .withColumn("full_at", F.col("most") / F.col("weight")))
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(0, Window.unboundedFollowing)
    levels = ranked.withColumn("level", (share * F.sum("source_size").over(everything)
                                         - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                               / F.sum("weight").over(onward))
    fits = F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "turn", "level"))
    return (levels.withColumn("level", F.min(fits).over(everything)["level"])
            .select("source", "source_size",
                    F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target")))


def source_cuts(sized: DataFrame, **budget) -> DataFrame:
    """Per source of rows (source, size, draw): source_size, target, ``whole`` (how often every
    document is taken) and ``cut`` (documents with a smaller draw are taken once more)."""
    histogram = materialise(sized.groupBy("source", F.shiftright("draw", BITS).alias("bucket"))
                            .agg(F.sum("size").alias("tokens")), "mix-histogram")
    targets = (source_targets(histogram.groupBy("source").agg(F.sum("tokens").alias("source_size")), **budget)
               .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                           .otherwise(F.lit(0)).cast("int"))
               .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))
    upto = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    running = histogram.withColumn("through", F.sum("tokens").over(upto))
    t = targets.withColumnRenamed("source", "of")
    edge = materialise(
        running.join(t, running["source"].eqNullSafe(t["of"]))
        .where((F.col("through") > F.col("rest")) & (F.col("through") - F.col("tokens") <= F.col("rest")))
        .select("of", F.col("bucket").alias("edge"), (F.col("rest") - F.col("through") + F.col("tokens")).alias("left")),
        "mix-edge")
    inside = (sized.join(edge, sized["source"].eqNullSafe(edge["of"])
                         & (F.shiftright(sized["draw"], BITS) == edge["edge"]))
              .groupBy("of", "edge", "left", F.col("draw").bitwiseAND(BUCKETS - 1).alias("step"))
              .agg(F.sum("size").alias("tokens")))
    fine = Window.partitionBy("of").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    steps = (inside.withColumn("through", F.sum("tokens").over(fine))
             .select("of", (F.col("edge") * BUCKETS + F.col("step") + 1).alias("cut"),
                     F.abs(F.col("through") - F.col("left")).alias("miss"))
             .unionByName(edge.select("of", (F.col("edge") * BUCKETS).alias("cut"), F.abs("left").alias("miss"))))
    cuts = steps.groupBy(F.col("of").alias("cut_of")).agg(F.min(F.struct("miss", "cut"))["cut"].alias("cut"))
    return materialise(
        t.join(cuts, t["of"].eqNullSafe(cuts["cut_of"]), "left")
        .select("of", "source_size", "target", "whole", F.coalesce("cut", F.lit(0)).cast("long").alias("cut")),
        "mix-cuts")


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 11,
                **budget) -> DataFrame:
    """Every document with ``size`` (words), ``source_size``, ``target`` and ``copies``, the number
    of times that the mix takes it. Added columns replace input columns of the same name.

    A null source is a source of its own; null and empty texts have size zero. Rows that are equal
    in key and text share their draw and so are taken together. Reruns give the same mix."""
    number = draw(seed, F.col(key), F.col(text))
    sized = materialise(docs.select(F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                                    number.alias("draw")), "mix-sizes")
    cuts = source_cuts(sized, **budget)
    added = ("size", "source_size", "target", "copies")
    kept = [c for c in docs.columns if c not in added]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(source).alias("from"), number.alias("draw"),
                       word_count(F.col(text)).alias("size"))
    return (rows.join(cuts, rows["from"].eqNullSafe(cuts["of"]))
            .select("row.*", "size", "source_size", "target",
                    (F.col("whole") + (F.col("draw") < F.col("cut")).cast("int")).alias("copies")))
