"""Text hashes, recommendation entropy and merged key-value maps against plain Python."""

import math
import random

import pyarrow as pa

from storepulse.functions.murmur import feature_id, murmur3_32, murmur3_32_texts
from storepulse.operators import evaluation
from storepulse.sources import sinks


def test_hashes_of_a_column_equal_those_of_single_texts(spark):
    rnd = random.Random(4)
    texts = ["".join(rnd.choice("ab1 é漢😀") for _ in range(rnd.choice((0, 1, 2, 3, 4, 7, 30, 400)))) for _ in range(800)]
    column = pa.array(["cut off", None, *texts])
    for seed in (0, 77):
        assert murmur3_32_texts(column[2:], seed).tolist() == [murmur3_32(t.encode(), seed) for t in texts]
    for none in (pa.array([], pa.string()), pa.array([None, ""], pa.string())):
        assert murmur3_32_texts(none).tolist() == [0] * len(none)
    df = spark.createDataFrame([(t,) for t in [None, *texts]], "t string")
    got = {r.t: r.id for r in df.select("t", feature_id("t").alias("id")).collect()}
    assert got == {None: None} | {t: murmur3_32(t.encode()) & 0x7FFFFFFF for t in texts}


def test_entropy_is_averaged_over_stores(spark):
    rows = [(1, 10)] * 3 + [(1, 11)] + [(2, 10)] * 5 + [(3, 7), (3, 8)]
    got = evaluation.coverage_entropy(spark.createDataFrame(rows, "store long, item long")).first()[0]
    stores = (-(0.75 * math.log(0.75) + 0.25 * math.log(0.25)), 0.0, math.log(2))
    assert math.isclose(got, sum(stores) / 3)


def test_merged_maps_replace_entries_of_a_prefix(spark):
    schema = "key string, value map<string,string>"
    state = spark.createDataFrame([("a", {"p_1": "old", "p_2": "old", "q": "stays"}), ("b", {"p_1": "untouched"}), ("c", None)], schema)
    updates = spark.createDataFrame([("a", {"p_2": "new", "r": "new"}), ("c", {"p": "new"}), ("d", {"p": "new"})], schema)
    got = lambda **how: dict(map(tuple, sinks.kv_merge_maps(state, updates, **how).collect()))
    rest = {"b": {"p_1": "untouched"}, "c": {"p": "new"}, "d": {"p": "new"}}
    assert got() == {"a": {"p_1": "old", "p_2": "new", "q": "stays", "r": "new"}} | rest
    assert got(drop_prefix="p_") == {"a": {"p_2": "new", "q": "stays", "r": "new"}} | rest
