"""Embedding retrieval: pair scoring, centroids, score normalisation and store-scoped
nearest-neighbour search."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.functions import vectors as V
from storepulse.functions.random import uniform
from storepulse.functions.ranking import top_k
from storepulse.session import materialise


def latest_per_key(df: DataFrame, keys, order_cols, vector: str = "vector") -> DataFrame:
    """One row per key: the row with the largest (order_cols..., vector) tuple."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    others = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in order_cols + [vector]],
                                                *[F.col(c).alias("_o_" + c) for c in others])).alias("b"))
    return best.select(*keys, *[F.col("b._o_" + c).alias(c) for c in others])


def score_pairs(pairs: DataFrame, left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                vector: str = "vector") -> tuple[DataFrame, DataFrame]:
    """Attach both vectors to id pairs and compute dot, norms, cosine and L2 distance.

    Returns (scored, rejected): pairs whose vectors differ in length are set aside with both
    lengths instead of being scored. Pairs missing either vector are dropped.
    """
    l = left.select(F.col(left_key), F.col(vector).alias("lv")).where(F.col("lv").isNotNull())
    r = right.select(F.col(right_key), F.col(vector).alias("rv")).where(F.col("rv").isNotNull())
    j = pairs.join(l, left_key).join(r, right_key)
    same = F.size("lv") == F.size("rv")
    scored = j.where(same).select(
        left_key, right_key,
        V.dot("lv", "rv").alias("dot"), V.norm("lv").alias("norm_left"), V.norm("rv").alias("norm_right"),
        V.cosine("lv", "rv").alias("cosine"), V.l2_distance("lv", "rv").alias("l2"))
    rejected = j.where(~same).select(left_key, right_key, F.size("lv").alias("len_left"),
                                     F.size("rv").alias("len_right"))
    return scored, rejected


def group_centroids(df: DataFrame, by, vector: str = "vector", dim: int = 32) -> DataFrame:
    """Element-wise sum and mean of fixed-length vectors per group.

    One aggregate per dimension keeps this a single partially-aggregated, code-generated
    groupBy; no explode of the vectors.
    """
    by = [by] if isinstance(by, str) else list(by)
    sums = [F.sum(F.col(vector)[i].cast("double")).alias(f"s{i}") for i in range(dim)]
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias("members"), *sums)
    vsum = F.array(*[F.col(f"s{i}") for i in range(dim)])
    return agg.select(*by, "members", vsum.alias("vector_sum"),
                      F.transform(vsum, lambda x: x / F.col("members")).alias("vector_mean"))


def normalize_scores(df: DataFrame, by, x: str, method: str) -> DataFrame:
    """Per-group normalisation: softmax, max_scale or log_max (x/4 when the max is 1)."""
    w = Window.partitionBy(*([by] if isinstance(by, str) else by))
    xv = F.col(x).cast("double")
    mx, mn = F.max(xv).over(w), F.min(xv).over(w)
    if method == "softmax":
        e = F.exp(xv - mx)
        score = e / (F.sum(e).over(w) + F.lit(1e-16))
    elif method == "max_scale":
        score = (xv - mn + 1) / (mx - mn + 1)
    elif method == "log_max":
        score = F.when(mx == 1, xv / 4).otherwise(F.log(xv + 1) / F.log(mx + 1))
    else:
        raise ValueError(f"unknown method {method}")
    return df.withColumn("score", score)


def matrix(vectors: pa.Array) -> np.ndarray:
    """The rows of a column of vectors of one length, in double precision."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(len(vectors), -1)


_KNN_SCHEMA = "user string, store long, item long, score double"


def _block_top_k(k: int):
    """Kernel for the blocks of one task: for every block (a slice of a large store or a whole small
    one), score queries against items with one matrix product and keep each query's k best (ties to
    the lower item)."""
    def products(left: np.ndarray, right: np.ndarray, row: np.ndarray, col: np.ndarray) -> np.ndarray:
        some = (slice(i, i + 65536) for i in range(0, len(row), 65536))
        return np.concatenate([(left[row[s]] * right[col[s]]).sum(axis=1) for s in some])

    def one_block(qmat: np.ndarray, imat: np.ndarray):
        """Yield (row, col, score) of the best items, which are in order of their ids."""
        n, kk = len(imat), min(k, len(imat))
        # a matrix product may round equal vectors differently by position, so it only finds the
        # candidates; these are scored again in one summation order, and equal vectors tie
        slack = 1e-12 * np.linalg.norm(qmat, axis=1) * np.linalg.norm(imat, axis=1).max()
        for start in range(0, len(qmat), 128):
            chunk = slice(start, start + 128)
            rough = qmat[chunk] @ imat.T
            least = np.partition(rough, n - kk, axis=1)[:, n - kk] - slack[chunk]
            row, col = np.nonzero(rough >= least[:, None])
            if len(row):
                score = products(qmat[chunk], imat, row, col)
                order = np.lexsort((-score, row))  # stable, so equal scores stay in item order
                row, col, score = row[order], col[order], score[order]
                first = np.arange(len(row)) - np.searchsorted(row, row) < kk
                yield row[first] + start, col[first], score[first]

    def run(q: pa.Table, it: pa.Table) -> pa.Table:
        at, found, scores = [], [], []
        if len(q) and len(it):
            q, it = q.sort_by("block").combine_chunks(), it.sort_by([("block", "ascending"), ("item", "ascending")]).combine_chunks()
            asked, held = q["block"].to_numpy(), it["block"].to_numpy()
            qmat, imat = matrix(q["vector"].combine_chunks()), matrix(it["vector"].combine_chunks())
            both = np.intersect1d(asked, held)
            ends = (np.searchsorted(blocks, both, side) for blocks in (asked, held) for side in ("left", "right"))
            for q0, q1, i0, i1 in zip(*ends):
                for row, col, score in one_block(qmat[q0:q1], imat[i0:i1]):
                    at.append(row + q0)
                    found.append(col + i0)
                    scores.append(score)
        rows, items = (pa.array(np.concatenate(x) if x else [], pa.int64()) for x in (at, found))
        score = pa.array(np.concatenate(scores) if scores else [], pa.float64())
        return pa.table([q["user"].take(rows), q["store"].take(rows), it["item"].take(items), score], names=["user", "store", "item", "score"])
    return run


#: Work of one task in products of two vectors, and what handling a row and a result cost in the same unit. Together
#: they bound the rows that a task takes and returns.
TASK_COST = 1 << 26
ROW_COST = 1000
RESULT_COST = 128
COST_SLICES = 256


def blocks_by_cost(sizes: DataFrame, query_block: int, item_block: int, least_tasks: int, k: int = 0) -> tuple[DataFrame, int]:
    """Deal the blocks of all stores to tasks of even cost. ``sizes`` has (store, nq, ni), the numbers of queries and items,
    and every query gets up to ``k`` results from a block.

    Returns rows (store, qb, ib, block, n_qb, n_ib, cost, task), where ``block`` is a number of its own for each, and the number of tasks, which grows with the total cost. Blocks
    are laid end to end on a line of cost that is cut into equal shares, so a task gets at most one block more than
    its share. ``task`` is a key that Spark's hash partitioning sends to a partition of its own."""
    n = sizes.select("store", F.ceil(F.col("nq") / query_block).alias("n_qb"), F.ceil(F.col("ni") / item_block).alias("n_ib"),
                     (F.col("nq") / F.ceil(F.col("nq") / query_block)).alias("q"), (F.col("ni") / F.ceil(F.col("ni") / item_block)).alias("i"))
    cost = F.ceil(F.col("q") * F.col("i") + ROW_COST * (F.col("q") + F.col("i")) + RESULT_COST * F.col("q") * F.least("i", F.lit(k)))
    each = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    units = materialise(n.withColumn("cost", cost).withColumn("qb", each("n_qb")).withColumn("ib", each("n_ib"))
                        .select("store", "qb", "ib", F.monotonically_increasing_id().alias("block"), "n_qb", "n_ib", "cost",
                                F.pmod(F.xxhash64("store", "qb", "ib"), F.lit(COST_SLICES)).alias("slice")), "knn-blocks")
    total = units.agg(F.sum("cost")).first()[0] or 1
    tasks = max(least_tasks, -(-total // TASK_COST))
    before = lambda column, window: F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # at most COST_SLICES rows
    slices = units.groupBy("slice").agg(F.sum("cost").alias("all")).select("slice", before("all", Window.orderBy("slice")).alias("first"))
    at = F.col("first") + before("cost", Window.partitionBy("slice").orderBy("store", "qb", "ib"))
    place = (units.join(F.broadcast(slices), "slice")
             .withColumn("place", F.least(F.floor(at / total * tasks), F.lit(int(tasks) - 1))))
    # the smallest number that hashes to each partition; so many tries hardly leave one out, and then any key will do
    tries = units.sparkSession.range(tasks * (20 + int(tasks).bit_length()))
    keys = tries.groupBy(F.pmod(F.hash("id"), F.lit(tasks)).cast("long").alias("place")).agg(F.min("id").alias("task"))
    task = F.coalesce("task", -1 - F.col("place")).alias("task")
    return place.join(keys, "place", "left").select("store", "qb", "ib", "block", "n_qb", "n_ib", "cost", task), int(tasks)


def scoped_knn(queries: DataFrame, items: DataFrame, k: int, query_block: int = 2048,
               item_block: int = 8192) -> DataFrame:
    """Exact top-k items by inner product within each query's scope (store).

    queries: (user, store, vector); items: (store, item, vector), both of one length.
    A large store's queries and items are cut into blocks sized from the store's own counts,
    and every (query block, item block) pair is scored with
    a NumPy matrix product that keeps k per query, so a hot store spreads over many tasks and no
    (query, item) pair is ever materialised as a row. A store that fits one block is one. Blocks are dealt
    to tasks by cost, and the number of tasks grows with the work. Per-block winners are merged with a
    grouped top-k; ties go to the lower item.
    """
    # fresh column identities, so queries and items may derive from the same table
    q = queries.select(*[F.col(c).alias(c) for c in ("user", "store", "vector")])
    it = items.select(*[F.col(c).alias(c) for c in ("store", "item", "vector")])
    sizes = (q.groupBy("store").agg(F.count(F.lit(1)).alias("nq"))
             .join(it.groupBy("store").agg(F.count(F.lit(1)).alias("ni")), "store"))
    blocks, tasks = blocks_by_cost(sizes, query_block, item_block, 2 * queries.sparkSession.sparkContext.defaultParallelism, k)
    counts = blocks.where("qb = 0 and ib = 0").select("store", "n_qb", "n_ib")
    deal = blocks.select("store", "qb", "ib", "block", "task")
    qb = (q.join(counts, "store").withColumn("qb", F.pmod(F.xxhash64("user"), F.col("n_qb")))
          .join(deal, ["store", "qb"]).select("task", "block", "store", "user", "vector"))
    ib = (it.join(counts, "store").withColumn("ib", F.pmod(F.xxhash64("item"), F.col("n_ib")))
          .join(deal, ["store", "ib"]).select("task", "block", "item", "vector"))
    # Blocks are small in bytes but heavy in compute, so adaptive coalescing (which sizes by
    # bytes) would pack many into one task; an explicit partition count keeps them spread.
    partial = (qb.repartition(tasks, "task").groupBy("task")
               .cogroup(ib.repartition(tasks, "task").groupBy("task"))
               .applyInArrow(_block_top_k(k), _KNN_SCHEMA))
    ranked = top_k(partial, ["user", "store"], [F.col("score").desc(), F.col("item").asc()], k)
    return ranked.select("user", "store", "item", F.col("rank").cast("int").alias("rank"), "score")


def store_lists(neighbours: DataFrame) -> DataFrame:
    """Retrieved items as one row per user and store: (user, store, mean, found, ranks, scores) with the mean score, and
    the items with their ranks and scores as arrays in one order. These take half the memory of an array of structs.

    The lists grow along the order in which :func:`scoped_knn` has sorted its results, and the last row of each has all
    of it. Grouping would sort all rows twice more."""
    w = Window.partitionBy("user", "store").orderBy(F.col("score").desc(), F.col("item").asc())
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lists = neighbours.select("user", "store", F.avg("score").over(so_far).alias("mean"),
                              F.collect_list(F.struct("item", "rank", "score")).over(so_far).alias("all"),
                              F.lead(F.lit(True)).over(w).alias("more")).where(F.col("more").isNull())
    return lists.select("user", "store", "mean", F.col("all.item").alias("found"), F.col("all.rank").alias("ranks"),
                        F.col("all.score").alias("scores"))


def recommend(lists: DataFrame, n_stores: int = 3) -> DataFrame:
    """Rank each user's stores by the mean score of their retrieved items and keep n_stores. ``lists`` are
    :func:`store_lists`, so only those of the kept stores are unpacked."""
    ranked = top_k(lists, "user", [F.col("mean").desc(), F.col("store").asc()], n_stores, "store_rank")
    return ranked.select("user", F.col("store_rank").cast("int").alias("store_rank"), "store",
                         F.inline(F.arrays_zip(F.col("found").alias("item"), F.col("ranks").alias("rank"), F.col("scores").alias("score"))))


def _materialise(df: DataFrame) -> DataFrame:
    """Write an index table to the session's checkpoint folder and read it back, so the
    search plans start from it instead of re-deriving it."""
    return materialise(df, "vector_index")


def _as_double(vector: str):
    return F.transform(F.col(vector), lambda x: x.cast("double"))


def _sq_norm(v):
    return F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x)


def _cell_order(queries: DataFrame, cells: DataFrame, most: int) -> DataFrame:
    """Rows (user, store, cell, probe): each query's cells by the highest score they could hold,
    [q, |q|] . [c, r], as a top-``most`` search."""
    asked = queries.select("user", "store", F.concat("vector", F.array(F.sqrt(_sq_norm(F.col("vector"))))).alias("vector"))
    bounds = cells.select("store", F.col("cell").alias("item"), F.concat("vector", F.array(F.col("radius"))).alias("vector"))
    return scoped_knn(asked, bounds, most).select("user", "store", F.col("item").alias("cell"), F.col("rank").alias("probe"))


@dataclass(frozen=True)
class VectorIndex:
    """An inverted-file index of the items of many stores. ``members`` has every item with its cell (store, cell, item,
    vector), and ``cells`` every cell with its centre, radius and number of members. A cell is named by the item
    that was its centre when it was made."""
    members: DataFrame
    cells: DataFrame
    cell_size: int

    def write(self, folder: str) -> None:
        """Store the index in a new folder."""
        self.members.write.parquet(f"{folder}/members")
        self.cells.withColumn("cell_size", F.lit(self.cell_size)).write.parquet(f"{folder}/cells")


def read_index(spark: SparkSession, folder: str) -> VectorIndex:
    """An index as :meth:`VectorIndex.write` stored it."""
    cells = spark.read.parquet(f"{folder}/cells")
    size = cells.agg(F.max("cell_size")).first()[0] or 1024
    return VectorIndex(spark.read.parquet(f"{folder}/members"), cells.drop("cell_size"), size)


def _assign(items: DataFrame, centres: DataFrame) -> DataFrame:
    """Rows (store, cell, item, vector, distance): items with their nearest centre (L2), found as the top-1 inner product
    of the augmented vectors [x, 1] . [c, -|c|^2 / 2]."""
    aug_items = items.select(F.col("item").cast("string").alias("user"), "store",
                             F.concat("vector", F.array(F.lit(1.0))).alias("vector"))
    aug_centres = centres.select("store", F.col("cell").alias("item"),
                                 F.concat("vector", F.array(-_sq_norm(F.col("vector")) / 2)).alias("vector"))
    nearest = scoped_knn(aug_items, aug_centres, 1).select(F.col("user").cast("long").alias("item"), "store", F.col("item").alias("cell"))
    away = F.sqrt(_sq_norm(F.zip_with("vector", "c", lambda a, b: a - b)))
    return _materialise(nearest.join(items, ["store", "item"])
                        .join(centres.select("store", "cell", F.col("vector").alias("c")), ["store", "cell"])
                        .select("store", "cell", "item", "vector", away.alias("distance")))


def _measured(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("store", "cell").agg(F.max("distance").alias("radius"), F.count(F.lit(1)).alias("members"))


def build_index(items: DataFrame, cell_size: int = 1024, seed: int = 11) -> VectorIndex:
    """Index (store, item, vector) rows. A store with n items gets ceil(n / cell_size) cell centres, drawn uniformly from
    its items by a seeded hash; every item joins the nearest one."""
    sizes = items.groupBy("store").agg(F.count(F.lit(1)).alias("_n"))
    it = items.select("store", "item", _as_double("vector").alias("vector"))
    ranked = it.join(sizes, "store").withColumn("_u", uniform(seed, F.col("item")))
    centres = top_k(ranked, "store", [F.col("_u"), F.col("item")], None, "_r").where(
        F.col("_r") <= F.ceil(F.col("_n") / F.lit(cell_size)))
    centres = _materialise(centres.select("store", F.col("item").alias("cell"), "vector"))
    assigned = _assign(it, centres)
    cells = _materialise(_measured(assigned).join(centres, ["store", "cell"]))
    return VectorIndex(assigned.drop("distance"), cells, cell_size)


def extend_index(index: VectorIndex, items: DataFrame, seed: int = 11) -> tuple[VectorIndex, DataFrame]:
    """The index with those ``items`` that it doesn't hold yet, and the rows (store, item) that were given a cell for it.

    New items join the nearest cell of their store; what is indexed already is neither read again by the search for
    cells nor moved. Only stores that are new, or hold over twice ``cell_size`` items a cell by now, are indexed
    afresh. Items that are no longer wanted stay until the index is built anew."""
    held = index.members.select("store", "item")
    new = _materialise(items.select("store", "item", _as_double("vector").alias("vector")).join(held, ["store", "item"], "left_anti"))
    grown = (new.groupBy("store").agg(F.count(F.lit(1)).alias("more"))
             .join(index.cells.groupBy("store").agg(F.sum("members").alias("n"), F.count(F.lit(1)).alias("n_cells")), "store", "left"))
    afresh = _materialise(grown.where(F.col("n").isNull() | (F.col("n") + F.col("more") > 2 * index.cell_size * F.col("n_cells"))).select("store"))
    columns = ["store", "item", "vector"]
    rebuilt = build_index(new.join(afresh, "store", "left_semi").select(*columns)
                          .unionByName(index.members.join(afresh, "store", "left_semi").select(*columns)), index.cell_size, seed)
    added = _assign(new.join(afresh, "store", "left_anti"), index.cells)
    kept_cells = index.cells.join(afresh, "store", "left_anti")
    cells = (kept_cells.join(_measured(added).select("store", "cell", F.col("radius").alias("r"), F.col("members").alias("m")), ["store", "cell"], "left")
             .select("store", "cell", F.greatest("radius", "r").alias("radius"), (F.col("members") + F.coalesce("m", F.lit(0))).alias("members"), "vector"))
    members = index.members.join(afresh, "store", "left_anti").unionByName(added.drop("distance")).unionByName(rebuilt.members)
    return (VectorIndex(members, _materialise(cells.unionByName(rebuilt.cells)), index.cell_size),
            added.select("store", "item").unionByName(rebuilt.members.select("store", "item")))


def search_index(index: VectorIndex, queries: DataFrame, k: int, recall: float = 0.95, sample: int = 64, seed: int = 11) -> DataFrame:
    """Approximate top-k items by inner product within each query's store.

    A query visits cells in the order of the highest score they could hold, q . c + |q| r. How many it takes is
    measured: up to ``sample`` queries of every store are answered exactly, and the store's probe count is the
    smallest that finds the share ``recall`` of their neighbours. Further cells are added until the probed ones hold
    at least k items. These are searched exactly and their winners merged."""
    members, cells = index.members, index.cells
    most = cells.groupBy("store").count().agg(F.max("count")).first()[0] or 1

    q = _materialise(queries.select("user", "store", _as_double("vector").alias("vector")))
    split = cells.groupBy("store").count().where("count > 1")  # elsewhere there is one cell to probe
    tried = top_k(q.join(split, "store", "left_semi").withColumn("_u", uniform(seed, F.col("user"))), "store",
                  ["_u", "user"], sample, "_r").select(*q.columns)
    wanted = scoped_knn(tried, members.join(tried.select("store").distinct(), "store", "left_semi"), k).join(members.select("store", "item", "cell"), ["store", "item"])
    depth = wanted.join(_cell_order(tried, cells, most), ["user", "store", "cell"])
    enough = _materialise(depth.groupBy("store").agg(F.percentile("probe", F.lit(recall)).alias("p"))
                          .select("store", F.ceil("p").alias("probes")))
    deepest = enough.agg(F.max("probes")).first()[0] or 1

    probes = _cell_order(q, cells, min(most, deepest + k)).join(cells.select("store", "cell", "members"), ["store", "cell"])
    w = Window.partitionBy("user", "store").orderBy("probe").rowsBetween(Window.unboundedPreceding, -1)
    probes = probes.withColumn("_before", F.coalesce(F.sum("members").over(w), F.lit(0))).join(enough, "store", "left")
    probes = _materialise(probes.where((F.col("probe") <= F.coalesce("probes", F.lit(1))) | (F.col("_before") < k)))
    # exact search inside each probed cell, then merge per (user, store)
    number = F.xxhash64("store", "cell")
    asked = probes.join(q, ["user", "store"]).select("user", number.alias("store"), "vector")
    found = scoped_knn(asked, members.select(number.alias("store"), "item", "vector"), k).withColumnRenamed("store", "number")
    found = found.join(cells.select(number.alias("number"), "store"), "number")
    best = top_k(found, ["user", "store"], [F.col("score").desc(), F.col("item").asc()], k)
    return best.select("user", "store", "item", F.col("rank").cast("int").alias("rank"), "score")


def scoped_ann(queries: DataFrame, items: DataFrame, k: int, cell_size: int = 1024, recall: float = 0.95,
               sample: int = 64, seed: int = 11) -> DataFrame:
    """Approximate store-scoped top-k by inner product: :func:`build_index` and :func:`search_index` in one go.

    Scores are exact dot products; only the candidate set is approximate. Where vectors do not
    cluster, the measured probe count grows towards all cells instead of recall falling.
    """
    return search_index(build_index(items, cell_size, seed), queries, k, recall, sample, seed)
