"""Exact and approximate store-scoped search."""

import collections
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from storepulse.functions.ranking import top_k
from storepulse.operators import vectors as OV
from storepulse.operators.candidates import first_distinct


def test_knn_fixed_vectors(spark):
    vecs = {1: [0.011, 0.2341], 2: [0.23, 0.3891], 3: [0.43, 0.9891]}
    items = spark.createDataFrame([(1, i, v) for i, v in vecs.items()], "store bigint, item bigint, vector array<float>")
    q = spark.createDataFrame([("q", 1, vecs[1])], "user string, store bigint, vector array<float>")
    got = [(r.item, round(r.score, 6)) for r in OV.scoped_knn(q, items, 3).orderBy("rank").collect()]
    assert [g[0] for g in got] == [3, 2, 1]
    assert abs(got[0][1] - 0.236278) < 1e-5 and abs(got[1][1] - 0.093618) < 1e-5 and abs(got[2][1] - 0.054924) < 1e-5


def _random_data(spark, n_items=600, n_users=40, dim=8, seed=3):
    rnd = random.Random(seed)
    centres = [[rnd.gauss(0, 1) for _ in range(dim)] for _ in range(6)]
    items = []
    for i in range(n_items):
        c = centres[i % 6]
        items.append((1 + i % 2, i, [x + rnd.gauss(0, 0.3) for x in c]))
    users = [(f"u{u}", s, [rnd.gauss(0, 1) for _ in range(dim)]) for u in range(n_users) for s in (1, 2)]
    return (spark.createDataFrame(users, "user string, store bigint, vector array<float>"),
            spark.createDataFrame(items, "store bigint, item bigint, vector array<float>"))


def test_ann_equals_knn_at_full_recall(spark):
    q, it = _random_data(spark)
    exact = sorted(tuple(r) for r in OV.scoped_knn(q, it, 10).collect())
    approx = sorted(tuple(r) for r in OV.scoped_ann(q, it, 10, cell_size=1000, recall=1.0).collect())
    assert [(a[0], a[1], a[2], a[3]) for a in approx] == [(e[0], e[1], e[2], e[3]) for e in exact]


def test_ann_recall_and_full_lists(spark):
    q, it = _random_data(spark)
    k = 10
    exact = {(r.user, r.store, r.item) for r in OV.scoped_knn(q, it, k).collect()}
    rows = OV.scoped_ann(q, it, k, cell_size=30).collect()
    got = {(r.user, r.store, r.item) for r in rows}
    assert len(got & exact) / len(exact) >= 0.9
    per = {}
    for r in rows:
        per.setdefault((r.user, r.store), []).append((r.rank, r.score))
    assert all(len(v) == k for v in per.values()) and len(per) == 80
    assert all(all(a[1] >= b[1] for a, b in zip(sorted(v), sorted(v)[1:])) for v in per.values())


def test_ann_recall_on_a_large_store(spark):
    rng = np.random.default_rng(5)
    frame = lambda n, name: spark.createDataFrame(pd.DataFrame(
        {name: np.arange(n) if name == "item" else [f"u{i}" for i in range(n)], "store": 1,
         "vector": rng.normal(size=(n, 32)).tolist()}))
    items, queries = frame(100_000, "item"), frame(200, "user")
    exact = {(r.user, r.item) for r in OV.scoped_knn(queries, items, 50).collect()}
    got = {(r.user, r.item) for r in OV.scoped_ann(queries, items, 50).collect()}
    assert len(exact) == len(got) == 200 * 50 and len(got & exact) >= 0.9 * len(exact)


def test_equal_vectors_tie_to_the_lower_item(spark):
    rng = np.random.default_rng(6)
    vector = rng.normal(size=32).tolist()
    items = spark.createDataFrame([(1, i, vector) for i in range(1500)], "store bigint, item bigint, vector array<float>")
    queries = spark.createDataFrame([(f"u{i}", 1, rng.normal(size=32).tolist()) for i in range(7)],
                                    "user string, store bigint, vector array<float>")
    for block in (8192, 333):
        rows = OV.scoped_knn(queries, items, 5, item_block=block).collect()
        assert len(rows) == 35 and all(r.item == r["rank"] - 1 for r in rows)


def test_blocks_fill_tasks_evenly_and_tasks_grow_with_the_work(spark, monkeypatch):
    monkeypatch.setattr(OV, "TASK_COST", 1 << 22)
    monkeypatch.setattr(OV, "ROW_COST", 10)
    rnd = random.Random(3)
    sizes = [(store, rnd.randrange(1, 400), rnd.randrange(1, 900)) for store in range(400)] + [(1000, 40_000, 9_000)]
    tasks = []
    for times in (1, 10):
        rows = [(store + 2000 * i, nq, ni) for i in range(times) for store, nq, ni in sizes]
        df = spark.createDataFrame(rows, "store long, nq long, ni long").coalesce(1)
        blocks, n = OV.blocks_by_cost(df, 1000, 2000, 4)
        parts = blocks.repartition(n, "task").groupBy(F.spark_partition_id()).agg(F.sum("cost").alias("cost"), F.count_distinct("task").alias("n")).collect()
        assert max(r.cost for r in parts) <= 2 * sum(r.cost for r in parts) / n and {r.n for r in parts} == {1}
        assert blocks.count() == sum(-(-nq // 1000) * -(-ni // 2000) for _, nq, ni in rows)
        tasks.append(n)
    assert 9 * tasks[0] < tasks[1] < 11 * tasks[0]


def test_results_of_a_task_are_bounded(spark):
    # many queries with few items each: next to no products, but 50 results for every query
    sizes = spark.range(400).select(F.col("id").alias("store"), F.lit(20_000).cast("long").alias("nq"), F.lit(60).cast("long").alias("ni"))
    blocks, n = OV.blocks_by_cost(sizes, 2048, 8192, 4, k=50)
    results = blocks.groupBy("task").agg(F.sum(F.lit(50 * 2000)).alias("n")).agg(F.max("n")).first()[0]
    assert results <= OV.TASK_COST / OV.RESULT_COST + 50 * 2000
    assert blocks.agg(F.count_distinct("block")).first()[0] == 400 * 10


def test_a_stored_index_takes_in_only_new_items(spark, tmp_root):
    q, it = _random_data(spark, n_items=1200)
    late = (F.col("item") % 10 == 0) & (F.col("item") >= 200)
    OV.build_index(it.where(~late), cell_size=60).write(f"{tmp_root}/first")
    first = OV.read_index(spark, f"{tmp_root}/first")
    # store 3 is new, and its first item has the id of a cell of store 1
    twin = first.cells.where("store = 1").first().cell
    more = it.unionByName(it.where((F.col("item") < 40) | (F.col("item") == twin)).withColumn("store", F.lit(3).cast("long")))
    index, added = OV.extend_index(first, more)
    assert {tuple(r) for r in added.collect()} == {tuple(r) for r in more.where(late | (F.col("store") == 3)).select("store", "item").collect()}
    before = {(r.store, r.item): r.cell for r in first.members.collect()}
    after = {(r.store, r.item): r.cell for r in index.members.collect()}
    assert len(after) == index.members.count() == more.count() and all(after[key] == cell for key, cell in before.items())
    assert {(r.store, r.cell): r.members for r in index.cells.collect()} == collections.Counter((s, c) for (s, _), c in after.items())
    q = q.unionByName(q.where("store = 1").withColumn("store", F.lit(3).cast("long")))
    exact = {(r.user, r.store, r.item) for r in OV.scoped_knn(q, more, 10).collect()}
    got = [(r.user, r.store, r.item) for r in OV.search_index(index, q, 10).collect()]
    assert len(got) == len(set(got)) == len(exact) and len(exact & set(got)) >= 0.9 * len(exact)
    assert OV.extend_index(index, more)[1].count() == 0


def test_a_store_that_outgrows_its_cells_is_indexed_afresh(spark):
    _, it = _random_data(spark, n_items=1200)
    small = OV.build_index(it.where("item < 100"), cell_size=50)
    index, added = OV.extend_index(small, it)
    assert added.count() == index.members.count() == 1200 and index.cells.count() == 2 * 12


def test_recommended_stores_keep_their_lists(spark):
    rows = [("a", 1, 10, 1, 4.0), ("a", 1, 11, 2, 2.0), ("a", 2, 10, 1, 5.0), ("a", 3, 12, 1, 1.0), ("b", 3, 12, 1, 1.0)]
    lists = OV.store_lists(spark.createDataFrame(rows, "user string, store long, item long, rank int, score double"))
    assert {(r.user, r.store): (r.mean, len(r.found)) for r in lists.collect()} == {
        ("a", 1): (3.0, 2), ("a", 2): (5.0, 1), ("a", 3): (1.0, 1), ("b", 3): (1.0, 1)}
    assert sorted(tuple(r) for r in OV.recommend(lists, 2).collect()) == [
        ("a", 1, 2, 10, 1, 5.0), ("a", 2, 1, 10, 1, 4.0), ("a", 2, 1, 11, 2, 2.0), ("b", 1, 3, 12, 1, 1.0)]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lists_are_built_in_the_order_of_the_search(spark):
    rows = [("a", 1, 10, 2.0), ("a", 1, 11, 4.0), ("a", 1, 11, 4.0), ("a", 1, 12, 1.0), (None, 1, 10, 1.0), (None, 1, 9, 1.0), ("b", None, 7, None)]
    found = top_k(spark.createDataFrame(rows, "user string, store long, item long, score double"), ["user", "store"],
                  [F.col("score").desc(), F.col("item").asc()], 3)
    lists = OV.store_lists(found)
    assert {(r.user, r.store): (r.mean, r.found, r.ranks, r.scores) for r in lists.collect()} == {
        ("a", 1): (10 / 3, [11, 11, 10], [1, 2, 3], [4.0, 4.0, 2.0]), (None, 1): (1.0, [9, 10], [1, 2], [1.0, 1.0]),
        ("b", None): (None, [7], [1], [None])}
    plan = _plan(OV.store_lists(found))
    assert "Aggregate" not in plan and plan.count("Sort [") == _plan(found).count("Sort [")


def test_first_distinct_items_of_a_list(spark):
    rows = [("a", 7, 0.5, 2), ("a", 7, 0.9, 9), ("a", 8, 0.4, 3), ("a", 9, 0.3, 4), ("a", 8, 0.8, 1), ("b", 9, 0.1, 5)]
    first = first_distinct(spark.createDataFrame(rows, "key string, item long, score double, ord long"), 2)
    assert sorted(tuple(r) for r in first.select("key", "item", "score", "ord").collect()) == [
        ("a", 7, 0.5, 2), ("a", 8, 0.8, 1), ("b", 9, 0.1, 5)]


def test_first_distinct_items_need_no_hash_table(spark):
    rows = [(None, 7, 0.5, 2), (None, 7, 0.9, 1), ("a", None, 0.4, 3), ("a", None, 0.2, 4), ("a", 8, None, 5), ("a", 8, 0.8, 6), ("a", 9, 0.8, 7)]
    first = first_distinct(spark.createDataFrame(rows, "key string, item long, score double, ord long"), 2)
    assert {tuple(r) for r in first.select("key", "item", "score", "ord").collect()} == {(None, 7, 0.9, 1), ("a", None, 0.4, 3), ("a", 8, None, 5)}
    assert "Aggregate" not in _plan(first.select("key"))


def test_many_small_stores_in_a_task(spark):
    rng = np.random.default_rng(8)
    items = [(s, 10 * s + i, rng.normal(size=4).tolist()) for s in range(300) for i in range(1 + s % 4)]
    queries = [(f"u{u}", s, rng.normal(size=4).tolist()) for s in range(300) for u in range(s % 3)]
    want = {(u, s, i) for u, s, q in queries
            for _, i in sorted((-float(np.dot(q, v)), i) for t, i, v in items if t == s)[:2]}
    got = OV.scoped_knn(spark.createDataFrame(queries, "user string, store long, vector array<double>"),
                        spark.createDataFrame(items, "store long, item long, vector array<double>"), 2).collect()
    assert len(got) == len(want) and {(r.user, r.store, r.item) for r in got} == want
