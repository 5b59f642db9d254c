"""Random sharding of a table as a two-pass external shuffle.

Pass one scatters rows by a seeded hash into buckets small enough for one task's memory. Pass two
gives every bucket its own seeded Fisher-Yates permutation. Buckets follow each other in a global
order, and dealing that order round-robin puts every row into a shard, with shard sizes at most one
row apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.session import materialise

LEAST_BUCKETS = 64


def _bucket(columns: list[Column], seed: int, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(buckets)).cast("long")


def shuffle_into_shards(docs: DataFrame, shards: int = 40, key: str = "doc_id", text: str = "text", seed: int = 5,
                        bucket_bytes: int = 32 << 20) -> DataFrame:
    """All rows with ``shard`` (from 0) and ``slot``, the row's gapless place in its shard.

    Added columns replace input columns of the same name. Rows may be null in any column, and equal
    rows get places of their own. Rows are scattered by key and text length, so a bucket outgrows
    ``bucket_bytes`` only if one row does or if many rows agree in both."""
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    total = docs.agg(F.sum(size + 16)).first()[0] or 0
    buckets = max(LEAST_BUCKETS, -(-total // bucket_bytes))
    bucket = _bucket([F.col(key), size], seed, buckets)

    counts = docs.groupBy(bucket.alias("of")).agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("of").rowsBetween(Window.unboundedPreceding, -1)
    places = counts.select("of", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"), "n")
    # shuffle() is a seeded Fisher-Yates pass whose numbers follow the order of rows in a partition
    orders = materialise(
        places.repartition(-(-buckets // 16), "of").sortWithinPartitions("of")
        .select("of", "first", F.shuffle(F.sequence(F.lit(0).cast("long"), F.col("n") - 1), seed).alias("order")),
        "shard-orders")
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    in_bucket = Window.partitionBy("bucket").orderBy("by", "crc", "size")
    rows = (docs.select(F.struct(*kept).alias("row"), bucket.alias("bucket"), F.col(key).alias("by"),
                        F.crc32(F.col(text).cast("binary")).alias("crc"), size.alias("size"))
            .withColumn("nth", F.row_number().over(in_bucket)))
    place = F.col("first") + F.element_at("order", F.col("nth"))
    return (rows.join(orders, F.col("bucket") == F.col("of"))
            .select("row.*", F.pmod(place, F.lit(shards)).cast("int").alias("shard"),
                    F.floor(place / shards).cast("long").alias("slot")))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, its rows in slot order."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
