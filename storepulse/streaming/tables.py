"""Stream sources over the platform's Parquet tables and a table that micro-batches keep up to date."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storepulse.sources.sinks import write_partitioned


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def _is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _remove(spark: SparkSession, path: str) -> None:
    fs, p = _file_system(spark, path)
    fs.delete(p, True)


def table_stream(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """The table ``<root>/<name>.parquet`` read as a stream of its files.

    A folder table streams its part files as they arrive; a single-file table streams from
    its parent folder filtered to that file name. The schema is taken from the table as it
    is now, since file streams need a fixed schema.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def row_digest(df: DataFrame) -> F.Column:
    """SHA-256 of a row's full content (maps in key order), so exact repeats can be
    deduplicated on one compact column instead of every column."""
    parts = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "map":
            c = F.to_json(F.array_sort(F.map_entries(c)))
        parts.append(F.coalesce(c.cast("string"), F.lit("\u0000")))
    return F.sha2(F.concat_ws("\u0001", *parts), 256)


class DayTable:
    """A table partitioned by ``dt`` that a stream keeps up to date and that any reader can use as it is.

    ``merge(current, batch)`` gives the new content of the days that a micro-batch touches. It is
    written to a staging folder first and then replaces these days in the table. A batch that is
    repeated after a failure finds its staged days complete and only puts them in place again, so
    nothing is counted twice. The staged days of the batch before are then no longer needed, and
    are removed if this run wrote them.
    """

    def __init__(self, path: str, staging: str, schema: str, merge: Callable[[DataFrame, DataFrame], DataFrame]):
        self.path, self.staging = path.rstrip("/"), staging.rstrip("/")
        self.schema, self.merge = schema, merge
        self._written: str | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = f"{self.staging}/batch={batch_id}"
        if not _exists(spark, f"{staged}/_SUCCESS"):
            fresh = not _exists(spark, staged)
            batch = batch.persist()  # a stateful stream must not be computed twice
            days = [r.dt for r in batch.select("dt").distinct().collect()]
            current = self.read(spark).where(F.col("dt").isin(days))
            self.merge(current, batch).hint("rebalance", "dt").write.mode("overwrite").partitionBy("dt").parquet(staged)
            batch.unpersist()
            if self._written:
                _remove(spark, self._written)
            self._written = staged if fresh else None
        write_partitioned(spark.read.schema(self.schema).parquet(staged), self.path, "dt")

    def read(self, spark: SparkSession) -> DataFrame:
        if not _exists(spark, self.path):
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(self.path).select(*StructType.fromDDL(self.schema).names)


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
