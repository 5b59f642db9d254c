"""Graph operators against the demo graph and against plain-Python union-find and Kruskal."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from storepulse.operators import graph as G
from storepulse.operators import joins
from storepulse.operators.joins import look_up
from storepulse.sources.tables import read_table

DEMO = [(0, 1, 4), (2, 3, 6), (1, 0, 4), (3, 5, 5), (5, 3, 5), (2, 4, 2), (0, 6, 7), (4, 3, 10),
        (4, 5, 15), (4, 8, 5), (4, 7, 1), (1, 6, 11), (6, 7, 1), (7, 8, 3), (8, 5, 12)]


@pytest.fixture(scope="module")
def demo(spark):
    return spark.createDataFrame([(a, b, float(w)) for a, b, w in DEMO], "src long, dst long, weight double")


def test_neighbour_lists_keep_duplicates(demo):
    got = {r.vertex: r.neighbours for r in G.neighbour_lists(demo).collect()}
    assert got[0] == [1, 1, 6] and got[4] == [2, 3, 5, 7, 8]


def test_demo_components_and_forest(demo):
    comps = G.connected_components(demo).collect()
    assert {r.component for r in comps} == {0} and all(r.size == 9 for r in comps)
    forest = G.minimum_spanning_forest(demo).collect()
    assert len(forest) == 8 and sum(r.weight for r in forest) == 29


def test_affinity_one_round(demo):
    got = {}
    for r in G.affinity_clusters(demo, rounds=1).collect():
        got.setdefault(r.cluster, set()).add(r.vertex)
    assert sorted(map(sorted, got.values())) == [[0, 1], [2, 4, 6, 7, 8], [3, 5]]


def test_bounded_clusters_respect_bound(demo):
    for bound in (2, 3, 4):
        rows = G.bounded_clusters(demo, bound).collect()
        assert len(rows) == 9
        assert max(r.size for r in rows) <= 2 * (bound - 1)


def _components(edges):
    parent = {v: v for e in edges for v in e}
    for a, b in edges:
        a, b = _find(parent, a), _find(parent, b)
        parent[max(a, b)] = min(a, b)
    return {v: _find(parent, v) for v in parent}


def test_components_of_paths_and_sparse_graphs(spark):
    rnd = random.Random(4)
    order = rnd.sample(range(100, 180), 80)
    graphs = [[(1, 3), (3, 4), (4, 5), (5, 2)], list(zip(order, order[1:])),
              [(rnd.randrange(200), rnd.randrange(200)) for _ in range(150)]]
    for edges in graphs:
        df = spark.createDataFrame([(a, b, 1.0) for a, b in edges], "src long, dst long, weight double")
        rows = G.connected_components(df).collect()
        want = _components(edges)
        assert {r.vertex: r.component for r in rows} == want and len(rows) == len(want)
        sizes = Counter(want.values())
        assert all(r.size == sizes[r.component] for r in rows)


def test_bounded_clusters_list_every_vertex_once(spark):
    df = spark.createDataFrame([(1, 3, 1.0), (3, 4, 2.0), (4, 5, 3.0), (5, 2, 4.0)], "src long, dst long, weight double")
    rows = G.bounded_clusters(df, 8).collect()
    assert sorted(r.vertex for r in rows) == [1, 2, 3, 4, 5] and {(r.cluster, r.size) for r in rows} == {(1, 5)}


def _find(parent, x):
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def test_components_and_forest_match_python_on_item_edges(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    edges = read_table(spark, root, "item_edges").select("src", "dst", "weight")
    rows = edges.collect()
    parent = {}
    for r in rows:
        parent.setdefault(r.src, r.src)
        parent.setdefault(r.dst, r.dst)
    canon = {}
    for r in rows:
        a, b = min(r.src, r.dst), max(r.src, r.dst)
        if a != b:
            canon[(a, b)] = min(canon.get((a, b), float("inf")), r.weight)
    total, count = 0.0, 0
    for (a, b), w in sorted(canon.items(), key=lambda kv: (kv[1], kv[0][0], kv[0][1])):
        ra, rb = _find(parent, a), _find(parent, b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
            total += w
            count += 1
    want_comp = {v: min(u for u in parent if _find(parent, u) == _find(parent, v)) for v in parent}
    got = {r.vertex: r.component for r in G.connected_components(edges).collect()}
    assert got == want_comp
    forest = G.minimum_spanning_forest(edges).agg(F.count(F.lit(1)), F.sum("weight")).first()
    assert forest[0] == count and abs(forest[1] - total) < 1e-9
    assert count == len(parent) - len(set(want_comp.values()))


def test_a_star_is_spread_over_tasks(spark):
    n = 1_000_000
    star = spark.range(1, n + 1, 1, 8).select(F.lit(n + 7).alias("u"), F.col("id").alias("v"))
    both = star.unionByName(star.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n"))
    met = look_up(both, least, "u", 2 * n).groupBy(F.spark_partition_id().alias("task")).agg(F.count(F.lit(1)).alias("rows"))
    rows = [r.rows for r in met.collect()]
    assert sum(rows) == 2 * n and max(rows) <= 2 * sum(rows) / len(rows)


def test_hubs_are_labelled_like_other_vertices(spark, monkeypatch):
    monkeypatch.setattr(joins, "FEW_ROWS", 20)
    rnd = random.Random(8)
    edges = [(rnd.choice([5000, 5001]) + 10 * (i % 3), i) for i in range(900)] + [(i, i + 1) for i in range(2000, 2300)]
    df = spark.createDataFrame([(a, b, float(rnd.randrange(5))) for a, b in edges], "src long, dst long, weight double")
    want = _components(edges)
    assert {r.vertex: r.component for r in G.connected_components(df).collect()} == want
    assert G.minimum_spanning_forest(df).count() == len(want) - len(set(want.values()))


def test_contracted_edges_shrink_to_nothing(spark, tmp_root):
    rnd = random.Random(9)
    edges = [(rnd.randrange(300), rnd.randrange(300), float(rnd.randrange(40))) for _ in range(2000)]
    e = G._contractible(G.canonical_edges(spark.createDataFrame(edges, "src long, dst long, weight double")))
    sizes = [e.count()]
    while sizes[-1]:
        e, _ = G._merge_round(e, sizes[0], f"{tmp_root}/{len(sizes)}")
        sizes.append(e.count())
    assert len(sizes) > 2 and sizes == sorted(set(sizes), reverse=True)
