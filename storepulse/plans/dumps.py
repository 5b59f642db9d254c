"""Jobs over delimited text that other systems leave behind: embedding dumps, packed item records and
keyword weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators.candidates import rerank_packed
from storepulse.operators.features import prune_weight_maps
from storepulse.session import work_dir
from storepulse.sources.embeddings import parse_embedding_lines, split_lines_by_day
from storepulse.sources.tables import read_table


def embedding_text_load(spark: SparkSession, root: str, dim: int = 32) -> DataFrame:
    """All 'id,f1,...,fn' dump lines as (id, vector); a line with a bad or missing value keeps its id."""
    lines = read_table(spark, root, "embedding_dumps").where(F.col("dump") == "plain")
    return parse_embedding_lines(lines, "line", dim)


def embedding_dump_split_by_day(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write all 'day,id,f1,...,fn' dump lines to one text folder per day without the day field, and
    return them as (dt, value). Without ``target`` a new folder in the checkpoint folder is used."""
    lines = read_table(spark, root, "embedding_dumps").where(F.col("dump") == "dated")
    target = target or work_dir(spark, "vector_days")
    split_lines_by_day(lines.select(F.col("line").alias("value")), target)
    return spark.read.text(target).select(F.to_date(F.col("dt").cast("string"), "yyyyMMdd").alias("dt"), "value")


def keyword_weight_pruning(spark: SparkSession, root: str, above: float = 0.9) -> DataFrame:
    """The keywords that each store's product is strongly matched on."""
    return prune_weight_maps(read_table(spark, root, "bid_keywords"), "words", above)


def packed_record_rerank(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each store's k most clicked item records, cheaper ones first among equals."""
    return rerank_packed(read_table(spark, root, "packed_records"), "records", k=k).select(
        "store", F.col("records_top").alias("records"))
