"""Sinks and text dumps: written to fresh folders and read back."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from storepulse.sources import sinks
from storepulse.sources.embeddings import parse_embedding_lines, read_embeddings, split_dump_by_day, vector_lines


def test_partition_overwrite_keeps_others_and_empty_clears(spark):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    a = spark.createDataFrame([(1, 1.0), (2, 2.0)], "store bigint, score double")
    d1, d2 = dt.date(2026, 11, 29), dt.date(2026, 11, 30)
    sinks.write_partition(a, target, {"dt": d1, "channel": "base"})
    sinks.write_partition(a, target, {"dt": d2, "channel": "base"})
    sinks.write_partition(a.limit(1), target, {"dt": d2, "channel": "base"})
    got = sinks.read_partitioned(spark, target).groupBy("dt").count().collect()
    assert {str(r.dt): r[1] for r in got} == {"2026-11-29": 2, "2026-11-30": 1}
    sinks.write_partition(a.limit(0), target, {"dt": d2, "channel": "base"})
    assert sinks.read_partitioned(spark, target).count() == 2


def test_embedding_lines_round_trip(spark):
    df = spark.createDataFrame([("a", [0.5, -1.25]), ("b", [3.0, 4.0]), ("c", None)], "id string, vector array<float>")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/dump"
    vector_lines(df, "id").write.text(path)
    got = {r.id: r.vector for r in read_embeddings(spark, path).collect()}
    assert got == {"a": [0.5, -1.25], "b": [3.0, 4.0]}
    bad = spark.createDataFrame([("x,1,zz",), ("y,1,2",), ("",)], "value string")
    assert {r.id: r.vector for r in parse_embedding_lines(bad, dim=2).collect()} == {"x": None, "y": [1.0, 2.0]}


def test_split_dump_by_day(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([("2026-11-01,a,1,2",), ("2026-11-02,b,3,4",), ("2026-11-01,c,5,6",)], "value string") \
        .write.text(f"{root}/dump")
    split_dump_by_day(spark, f"{root}/dump", f"{root}/days")
    day1 = sorted(r.value for r in spark.read.text(f"{root}/days/dt=2026-11-01").collect())
    assert day1 == ["a,1,2", "c,5,6"]
    assert read_embeddings(spark, f"{root}/days/dt=2026-11-02").first().id == "b"
