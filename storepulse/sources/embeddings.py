"""Text embedding dumps: ``id,f1,...,fn`` lines to (id, vector) rows, and dumps that lead with
a day field split into one folder per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def parse_vector(text: str | Column, sep: str = ",") -> Column:
    """Comma-separated numbers to ``array<float>``; null when any field is not a number, so
    one bad field rejects the whole vector instead of shifting its dimensions."""
    c = F.col(text) if isinstance(text, str) else text
    parts = F.transform(F.split(F.trim(c), sep), lambda x: F.trim(x).try_cast("float"))
    return F.when(F.forall(parts, lambda x: x.isNotNull()), parts)


def parse_embedding_lines(lines: DataFrame, col: str = "value", dim: int | None = None) -> DataFrame:
    """Lines ``id,f1,...,fn`` to (id, vector). Blank lines are skipped; a line whose vector does
    not parse (or, with ``dim``, has another length) keeps its id with a null vector so callers
    can count and set it aside."""
    body = lines.where(F.trim(F.col(col)) != "")
    parts = F.split(F.col(col), ",", 2)
    out = body.select(F.trim(parts[0]).alias("id"), parse_vector(F.try_element_at(parts, F.lit(2))).alias("vector"))
    if dim is not None:
        out = out.withColumn("vector", F.when(F.size("vector") == dim, F.col("vector")))
    return out


def read_embeddings(spark: SparkSession, path: str, dim: int | None = None) -> DataFrame:
    """Read a text dump (a file, a folder or a glob) of ``id,f1,...,fn`` lines."""
    return parse_embedding_lines(spark.read.text(path), "value", dim)


def split_dump_by_day(spark: SparkSession, path: str, target: str, days=None) -> None:
    """Lines ``dt,id,f1,...,fn`` become text files under ``<target>/dt=<dt>/`` with the day field
    removed, so each day reads back as a plain ``id,f1,...`` dump. ``days`` keeps only those
    days. Only the days present in the input are replaced; other day folders stay."""
    split_lines_by_day(spark.read.text(path), target, days)


def split_lines_by_day(lines: DataFrame, target: str, days=None) -> None:
    """As :func:`split_dump_by_day`, from a table with the lines in ``value``."""
    lines = lines.where(F.trim(F.col("value")) != "")
    parts = F.split(F.col("value"), ",", 2)
    out = lines.select(F.trim(parts[0]).alias("dt"), F.try_element_at(parts, F.lit(2)).alias("value"))
    out = out.where(F.col("value").isNotNull() & (F.col("dt") != ""))
    if days is not None:
        out = out.where(F.col("dt").isin([str(d) for d in days]))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt").text(target))


def vector_lines(df: DataFrame, key: str, vector: str = "vector", day: str | None = None) -> DataFrame:
    """The inverse of :func:`parse_embedding_lines`: one ``[dt,]id,f1,...,fn`` text line per row."""
    fields = ([F.col(day).cast("string")] if day else []) + [
        F.col(key).cast("string"), F.array_join(F.transform(vector, lambda x: x.cast("string")), ",")]
    return df.where(F.col(vector).isNotNull()).select(F.concat_ws(",", *fields).alias("value"))
