"""Graph operators on edge tables ``(src, dst, weight)``: neighbour lists, connected
components, minimum spanning forest, affinity clustering and size-bounded clustering.

Iterative operators run a fixed, small Spark plan per round and cut lineage every round
by writing the round's table under the session's ``spark.checkpoint.dir`` (a shared,
fault-tolerant folder on a cluster) and reading it back, so a lost executor recomputes one
round, not the whole history, and plans stay small. Every ordering is total: edges are compared by
(weight, a, b) with a = min(src, dst) and b = max(src, dst).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.operators.joins import look_up
from storepulse.session import materialise, work_dir


class NoConvergence(RuntimeError):
    """An iterative operator did not settle within its round limit."""


def _cut(df: DataFrame) -> DataFrame:
    return materialise(df, "graph_round")


def neighbour_lists(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Each vertex with the sorted list of its neighbours over both edge directions,
    duplicates kept (a self-loop lists its vertex twice)."""
    both = edges.select(F.col(src).alias("vertex"), F.col(dst).alias("n")).unionByName(
        edges.select(F.col(dst).alias("vertex"), F.col(src).alias("n")))
    return both.groupBy("vertex").agg(F.sort_array(F.collect_list("n")).alias("neighbours"))


def canonical_edges(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight") -> DataFrame:
    """Undirected edges (a < b, weight) without self-loops; of parallel edges only the first in
    (weight, a, b) order is kept, as no other could ever be chosen."""
    e = edges.select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b"),
                     F.col(weight).cast("double").alias("weight")).where(F.col("a") != F.col("b"))
    return e.groupBy("a", "b").agg(F.min("weight").alias("weight"))


def vertices(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    return edges.select(F.col(src).alias("vertex")).unionByName(edges.select(F.col(dst).alias("vertex"))).distinct()


def component_labels(links: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(v, label) for every vertex that appears in ``links`` (u, v): label = the smallest
    vertex of its connected component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which settle in
    O(log^2 n) rounds on any graph, with no per-vertex state on the driver. Settled when
    every source has one target and no target is itself a source: then the edges are stars
    around each component's smallest vertex. The edges of a hub never meet in one task: its smallest
    neighbour is found per part first, and then brought to the parts.
    """
    e = links.select(F.col("u").alias("u"), F.col("v").alias("v")).where(F.col("u") != F.col("v"))
    e = _cut(e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    for _ in range(max_rounds):
        # large star: every vertex links its larger neighbours to its smallest neighbour or itself
        sym = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        n = e.count()
        m = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count(F.lit(1)).alias("n"))
        large = look_up(sym, m, "u", 2 * n).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where(F.col("u") != F.col("v")).distinct()
        # small star: every vertex links itself and its smaller neighbours to the smallest of them
        m2 = large.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count(F.lit(1)).alias("n"))
        small = look_up(large, m2, "u", n).select(F.col("v").alias("u"), "m").unionByName(
            m2.select("u", "m")).where(F.col("u") != F.col("m")).select("u", F.col("m").alias("v")).distinct()
        e = _cut(small)
        sources = e.groupBy("u").agg(F.count(F.lit(1)).alias("n"))
        targets = e.select(F.col("v").alias("u")).distinct()
        open_ = sources.where("n > 1").select("u").unionByName(sources.join(targets, "u", "left_semi").select("u"))
        if open_.isEmpty():
            roots = targets.select(F.col("u").alias("v"), F.col("u").alias("label"))
            return e.select(F.col("u").alias("v"), F.col("v").alias("label")).unionByName(roots)
    raise NoConvergence(f"connected components did not settle in {max_rounds} rounds")


def connected_components(edges: DataFrame, min_size: int = 1, src: str = "src", dst: str = "dst") -> DataFrame:
    """(vertex, component, size): component = smallest vertex id of the component, size = its
    vertex count. Weights are ignored; a self-loop only makes its vertex present. Components
    smaller than ``min_size`` are dropped."""
    verts = vertices(edges, src, dst)
    labels = component_labels(edges.select(F.col(src).alias("u"), F.col(dst).alias("v")))
    lab = verts.join(labels.withColumnRenamed("v", "vertex"), "vertex", "left").select(
        "vertex", F.coalesce("label", "vertex").alias("component"))
    sizes = lab.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    out = look_up(lab, sizes.withColumn("n", F.col("size")), "component", lab.count()).select("vertex", "component", "size")
    if min_size > 1:
        out = out.where(F.col("size") >= min_size)
    return out


def _jump(p: DataFrame) -> DataFrame:
    up = p.select(F.col("node").alias("parent"), F.col("parent").alias("_gp"))
    return p.join(up, "parent", "left").select("node", F.coalesce("_gp", "parent").alias("parent"), "n",
                                               (F.col("_gp") != F.col("parent")).alias("moved"))


def pointer_roots(parent: DataFrame, max_rounds: int = 32, jumps: int = 3) -> DataFrame:
    """(node, root, n) for a pointer forest (node, parent, n) whose only cycles are mutual pairs,
    as produced when every cluster points at the cluster across its lightest exit under a
    total edge order. The smaller node of each pair becomes a root; pointer jumping then
    halves every path per jump. Each written step applies ``jumps`` jumps (paths shrink
    2^jumps-fold), and all is settled once the last of them moves no pointer."""
    back = parent.select(F.col("node").alias("parent"), F.col("parent").alias("_pp"))
    p = parent.join(back, "parent", "left").select(
        "node", F.when((F.col("_pp") == F.col("node")) & (F.col("node") < F.col("parent")), F.col("node"))
        .otherwise(F.col("parent")).alias("parent"), "n")
    for _ in range(max_rounds):
        for _ in range(jumps):
            p = _jump(p)
        p = _cut(p)
        if p.where("moved").isEmpty():
            return p.select("node", F.col("parent").alias("root"), "n")
    raise NoConvergence(f"pointer jumping did not settle in {max_rounds} steps")


def _contractible(edges: DataFrame) -> DataFrame:
    """Canonical edges (a, b, weight) between the clusters (u, v), which are single vertices at first."""
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v"), "a", "b", "weight")


def _merge_round(edges: DataFrame, total: int, picks_path: str) -> tuple[DataFrame, DataFrame]:
    """One Boruvka round over at most ``total`` contracted edges (u, v, a, b, weight). Every cluster takes its
    lightest exit, the first in (weight, a, b) order, written to ``picks_path``; clusters joined by exits become one.

    Returns the contracted edges of the next round and the merges (node, root, n). Of the edges between two clusters
    only the first is kept, as no other could ever be taken, and edges inside a cluster go. So the table shrinks
    each round, and clusters without exits are out of it."""
    exits = edges.select(F.col("u").alias("node"), F.struct("weight", "a", "b", F.col("v").alias("parent")).alias("e")).unionByName(
        edges.select(F.col("v").alias("node"), F.struct("weight", "a", "b", F.col("u").alias("parent")).alias("e")))
    picks = exits.groupBy("node").agg(F.min("e").alias("e"), F.count(F.lit(1)).alias("n")).select("node", "e.*", "n")
    picks.write.parquet(picks_path)
    merges = pointer_roots(edges.sparkSession.read.schema(picks.schema).parquet(picks_path).select("node", "parent", "n"))
    for side in ("u", "v"):
        edges = look_up(edges, merges.select(F.col("node").alias(side), F.col("root").alias(f"{side}_root"), "n"), side, total)
    left = (edges.where("u_root != v_root")
            .groupBy(F.least("u_root", "v_root").alias("u"), F.greatest("u_root", "v_root").alias("v"))
            .agg(F.min(F.struct("weight", "a", "b")).alias("e")).select("u", "v", "e.a", "e.b", "e.weight"))
    return _cut(left), merges


def minimum_spanning_forest(edges: DataFrame, max_rounds: int = 64, src: str = "src", dst: str = "dst",
                            weight: str = "weight") -> DataFrame:
    """The unique minimum spanning forest under the total order (weight, a, b): Boruvka
    rounds, each adding every cluster's lightest exit (these never close a cycle under a
    total order) and contracting the edge table. At least halves the
    cluster count per round. Each round's picks are written as one folder of the result
    table. Returns (a, b, weight)."""
    spark = edges.sparkSession
    e = _cut(_contractible(canonical_edges(edges, src, dst, weight)))
    kind = e.schema["a"].dataType.simpleString()
    picks_root = work_dir(spark, "spanning_forest")
    total, rounds = e.count(), 0
    while not e.isEmpty():
        if rounds == max_rounds:
            raise NoConvergence(f"spanning forest did not settle in {max_rounds} rounds")
        e, _ = _merge_round(e, total, f"{picks_root}/round={rounds}")
        rounds += 1
    if not rounds:
        return e.select("a", "b", "weight")
    picks = spark.read.schema(f"a {kind}, b {kind}, weight double, round int").parquet(picks_root)
    return picks.select("a", "b", "weight").distinct()


def affinity_clusters(edges: DataFrame, rounds: int = 3, stop_size: int = 10, src: str = "src", dst: str = "dst",
                      weight: str = "weight") -> DataFrame:
    """Affinity clustering (Bateni et al. 2017): each round every cluster joins its nearest
    other cluster (its lightest exit). Stops after ``rounds``, when nothing merges, or after
    a round that leaves a cluster above ``stop_size``. Returns (vertex, cluster, size,
    rounds) with cluster = smallest vertex id of the cluster."""
    e = _cut(_contractible(canonical_edges(edges, src, dst, weight)))
    labels = _cut(vertices(edges, src, dst).select("vertex", F.col("vertex").alias("cluster")))
    total, done = e.count(), 0
    picks_root = work_dir(edges.sparkSession, "affinity_picks")
    while done < rounds and not e.isEmpty():
        e, merges = _merge_round(e, total, f"{picks_root}/round={done}")
        labels = _cut(labels.join(merges.select(F.col("node").alias("cluster"), "root"), "cluster", "left")
                      .select("vertex", F.coalesce("root", "cluster").alias("cluster")))
        done += 1
        biggest = labels.groupBy("cluster").count().agg(F.max("count")).first()[0]
        if biggest is not None and biggest > stop_size:
            break
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.min("vertex").alias("first"))
    return look_up(labels, sizes.withColumn("size", F.col("n")), "cluster", labels.count()).select(
        "vertex", F.col("first").alias("cluster"), "size", F.lit(done).alias("rounds"))


_MERGE_SCHEMA = T.StructType([T.StructField("cluster", T.LongType()), T.StructField("new", T.LongType())])


def _bounded_merges(bound: int):
    """Ordered, bound-checked merges for every independent group in one Pandas batch (a
    batch holds the groups that hash to it, so small groups do not each pay for a call)."""
    def merge_group(g: pd.DataFrame, out: list):
        parent: dict[int, int] = {}
        size: dict[int, int] = {}

        def find(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for c, sz in zip(g["cluster"].tolist() + g["other"].tolist(), g["size"].tolist() + g["other_size"].tolist()):
            parent.setdefault(int(c), int(c))
            size.setdefault(int(c), int(sz))
        g = g.sort_values(["weight", "a", "b"], kind="stable")
        for c, o in zip(g["cluster"].tolist(), g["other"].tolist()):
            rc, ro = find(int(c)), find(int(o))
            if rc == ro or size[rc] >= bound or size[ro] >= bound:
                continue
            keep, gone = (rc, ro) if rc < ro else (ro, rc)
            parent[gone] = keep
            size[keep] += size[gone]
        out.extend((c, find(c)) for c in parent if find(c) != c)

    def run(batch: pd.DataFrame) -> pd.DataFrame:
        out: list = []
        for _, g in batch.groupby("grp", sort=False):
            merge_group(g, out)
        return pd.DataFrame(out, columns=["cluster", "new"])
    return run


MERGE_BATCH = 100_000


def bounded_clusters(edges: DataFrame, bound: int, max_rounds: int | None = None, src: str = "src",
                     dst: str = "dst", weight: str = "weight") -> DataFrame:
    """Size-bounded clustering. Each round every vertex proposes its lightest edge to
    another cluster; proposals between clusters that are both under ``bound`` are applied in
    (weight, a, b) order, each only while both sides are still under the bound, so no
    cluster exceeds 2 x (bound - 1). Runs up to ceil(log2(bound)) rounds (or ``max_rounds``)
    and stops early when nothing merges.

    Proposals are grouped into independent sets of clusters (components of the proposal
    graph); each set is merged in order inside one Pandas batch (sets are hashed into batches of about
    ``MERGE_BATCH`` proposals). Every cluster in a set is under the bound, but
    a long chain of small clusters is one set: the largest set must fit in one task. Returns (vertex, cluster, size, rounds) with cluster = smallest vertex id.
    """
    import math
    limit = max_rounds if max_rounds is not None else max(1, math.ceil(math.log2(max(bound, 2))))
    e = _cut(canonical_edges(edges, src, dst, weight))
    labels = _cut(vertices(edges, src, dst).select("vertex", F.col("vertex").alias("cluster")))
    done = 0
    for _ in range(limit):
        sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
        la = labels.select(F.col("vertex").alias("a"), F.col("cluster").alias("ca"))
        lb = labels.select(F.col("vertex").alias("b"), F.col("cluster").alias("cb"))
        x = e.join(la, "a").join(lb, "b").where(F.col("ca") != F.col("cb"))
        by_vertex = x.select(F.col("a").alias("vertex"), "a", "b", "weight", F.col("ca").alias("cluster"),
                             F.col("cb").alias("other")).unionByName(
            x.select(F.col("b").alias("vertex"), "a", "b", "weight", F.col("cb").alias("cluster"),
                     F.col("ca").alias("other")))
        props = by_vertex.groupBy("vertex").agg(F.min(F.struct("weight", "a", "b", "cluster", "other")).alias("p"))
        props = props.select("p.*").distinct()
        s1 = sizes.select(F.col("cluster"), F.col("size"))
        s2 = sizes.select(F.col("cluster").alias("other"), F.col("size").alias("other_size"))
        props = props.join(s1, "cluster").join(s2, "other").where(
            (F.col("size") < bound) & (F.col("other_size") < bound))
        props = _cut(props)
        proposals = props.count()
        if proposals == 0:
            break
        groups = component_labels(props.select(F.col("cluster").alias("u"), F.col("other").alias("v")))
        g = props.join(groups.select(F.col("v").alias("cluster"), F.col("label").alias("grp")), "cluster")
        batches = max(edges.sparkSession.sparkContext.defaultParallelism * 2, proposals // MERGE_BATCH)
        merges = g.select("grp", "cluster", "other", "size", "other_size", "weight", "a", "b",
                          F.pmod(F.xxhash64("grp"), F.lit(batches)).alias("_batch")) \
            .groupBy("_batch").applyInPandas(_bounded_merges(bound), _MERGE_SCHEMA)
        merges = _cut(merges)
        if merges.limit(1).count() == 0:
            break
        labels = _cut(labels.join(merges, "cluster", "left").select(
            "vertex", F.coalesce("new", "cluster").alias("cluster")))
        done += 1
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "cluster").select("vertex", "cluster", "size", F.lit(done).alias("rounds"))
