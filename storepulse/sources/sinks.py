"""Sinks: day-partition overwrite, data-driven partitions, text snapshots with a manifest,
and key-value exports and merges (the key-value store is modelled as a table)."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from storepulse.sources.tables import as_date


def _partition_path(target: str, partition: dict) -> str:
    parts = []
    for k, v in partition.items():
        if isinstance(v, (_dt.date, _dt.datetime)):
            v = as_date(v).isoformat()
        parts.append(f"{k}={v}")
    return "/".join([target.rstrip("/")] + parts)


def write_partition(df: DataFrame, target: str, partition: dict, fmt: str = "parquet",
                    files: int | None = None) -> str:
    """Replace exactly one constant-valued partition of a path-based table.

    The rows go straight to the partition's folder in overwrite mode, so other partitions are
    untouched, the table is created when absent, and an empty input still replaces (clears) the
    partition. Partition columns are dropped from the rows; readers recover them from the path.
    """
    path = _partition_path(target, partition)
    body = df.drop(*[c for c in partition if c in df.columns])
    if files:
        body = body.coalesce(files)
    body.write.mode("overwrite").format(fmt).save(path)
    return path


def read_partitioned(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """Read a path-based partitioned table, partition columns included."""
    return spark.read.format(fmt).option("basePath", target).load(target)


def write_partitioned(df: DataFrame, target: str, by, fmt: str = "parquet") -> None:
    """Write partitions whose values come from the data, replacing only those written."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*([by] if isinstance(by, str) else list(by))).format(fmt).save(target))


def publish_snapshot(lines: DataFrame, root: str, name: str, day, keep_days: int = 30,
                     files: int | None = None, offset_days: int = 1) -> DataFrame:
    """Publish one day's text lines for ``name`` and list them in the manifest that servers load
    ``offset_days`` later.

    Lines land in ``<root>/<yyyyMMdd>/<name>`` (overwritten). The manifests under ``<root>/_manifest``
    have one partition per (index_dt, name), so an entry replaces only the entry of exactly the
    same name and day. An entry also records the copy that falls out of retention
    (``day - keep_days``), which is left to the storage's own lifecycle rules rather than deleted by
    the job. Returns the manifest row.
    """
    spark = lines.sparkSession
    d = as_date(day)
    entry_path = f"{d.strftime('%Y%m%d')}/{name}"
    path = f"{root.rstrip('/')}/{entry_path}"
    body = lines.select(F.col(lines.columns[0]).cast("string").alias("value"))
    if files:
        body = body.coalesce(files)
    body.write.mode("overwrite").text(path)
    retired = d - _dt.timedelta(days=keep_days)
    entry = spark.createDataFrame(
        [(d + _dt.timedelta(days=offset_days), name, entry_path, f"{retired.strftime('%Y%m%d')}/{name}")],
        "index_dt date, name string, entry string, retired string",
    )
    write_partitioned(entry, f"{root.rstrip('/')}/_manifest", ["index_dt", "name"], fmt="json")
    return entry


def read_manifests(spark: SparkSession, root: str) -> DataFrame:
    """All manifest entries under a publishing root: (index_dt, name, entry, retired)."""
    return spark.read.schema("entry string, retired string, index_dt date, name string").json(
        f"{root.rstrip('/')}/_manifest").select("index_dt", "name", "entry", "retired")


_VERSIONS = "name string, version long, entry string"


def current_version(spark: SparkSession, root: str, name: str) -> Row | None:
    """The version (name, version, entry) of a published dictionary that is in force, if there is any."""
    try:
        versions = spark.read.schema(_VERSIONS).json(f"{root.rstrip('/')}/_versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return versions.where(F.col("name") == name).orderBy(F.desc("version"), F.desc("entry")).first()


def publish_version(lines: DataFrame, root: str, name: str) -> Row:
    """Publish text lines as the next version of ``name`` while servers read the version in force.

    The lines go to a new folder. Only once all are written, one small file with the new entry is added to the
    folder of versions, which is a single rename. Readers take the latest entry, so they see the old dictionary or
    the new one as a whole, and whoever has looked up the old entry can read on, as no file is changed. A run that
    fails before the last step changes nothing for them. One run at a time may publish a name."""
    spark, now = lines.sparkSession, current_version(lines.sparkSession, root, name)
    entry = f"{name}/{uuid.uuid4().hex}"
    lines.select(F.col(lines.columns[0]).cast("string").alias("value")).write.mode("error").text(f"{root.rstrip('/')}/{entry}")
    row = Row(name=name, version=now.version + 1 if now else 1, entry=entry)
    spark.createDataFrame([row], _VERSIONS).coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/_versions")
    return row


def read_version(spark: SparkSession, root: str, version: Row) -> DataFrame:
    """The lines (value) of a published version."""
    return spark.read.text(f"{root.rstrip('/')}/{version.entry}")


def kv_export(df: DataFrame, key: str, value: str, prefix: str, expires_at=None,
              min_rows: int = 0) -> DataFrame:
    """Key-value records: ``prefix + key``, non-empty values, optional expiry.

    Emits nothing unless the input has more than ``min_rows`` records; the row count is a
    scalar subquery, so no data passes through the driver.
    """
    out = df.where(F.col(value).isNotNull() & (F.col(value).cast("string") != ""))
    out = out.select(
        F.concat(F.lit(prefix), F.col(key).cast("string")).alias("key"),
        F.col(value).alias("value"),
        *([F.lit(expires_at).cast("timestamp_ntz").alias("expires_at")] if expires_at is not None else []),
    )
    if min_rows > 0:
        n = out.agg(F.count(F.lit(1)).alias("n")).scalar()
        out = out.where(n > F.lit(min_rows))
    return out


def kv_merge_maps(state: DataFrame, updates: DataFrame, drop_prefix: str | None = None,
                  key: str = "key", value: str = "value") -> DataFrame:
    """Merge map values by key: for updated keys, remove old entries starting with
    ``drop_prefix`` and overlay the new entries; keys without updates are unchanged."""
    s = state.select(F.col(key).alias("key"), F.col(value).alias("old"))
    u = updates.select(F.col(key).alias("key"), F.col(value).alias("new"))
    j = s.join(u, "key", "full_outer")

    def keep_old(k, v):
        cond = ~F.array_contains(F.map_keys(F.col("new")), k)
        if drop_prefix:
            cond = cond & ~k.startswith(drop_prefix)
        return cond

    merged = F.when(F.col("new").isNull(), F.col("old")).when(
        F.col("old").isNull(), F.col("new")
    ).otherwise(F.map_concat(F.map_filter(F.col("old"), keep_old), F.col("new")))
    return j.select(F.col("key").alias(key), merged.alias(value))


def kv_merge_sets(state: DataFrame, updates: DataFrame, key: str = "key", value: str = "members") -> DataFrame:
    """Per key, the sorted set union of stored and new members; a missing side is empty."""
    s = state.select(F.col(key).alias("key"), F.col(value).alias("old"))
    u = updates.select(F.col(key).alias("key"), F.col(value).alias("new"))
    j = s.join(u, "key", "full_outer")
    empty = F.array().cast(j.schema["old"].dataType)
    merged = F.array_sort(F.array_distinct(F.array_union(F.coalesce("old", empty), F.coalesce("new", empty))))
    return j.select(F.col("key").alias(key), merged.alias(value))
