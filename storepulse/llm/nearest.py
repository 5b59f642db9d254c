"""Exact top-k search by inner product with vector-approximation files.

Vectors are turned into integers and dealt into blocks. Within a block each component is quantised
into a few cells. A query first scans only the cells, which bound every score from above by one
matrix product, and then reads exact vectors in the order of these bounds until no unread vector can
reach its kth score. The k best of every block are merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.session import materialise

CELLS = 32
LEAST_BLOCKS = 16
#: Bounds, and components of exact vectors, that a task holds at a time: 16 MB each.
BOUNDS_AT_ONCE = COMPONENTS_AT_ONCE = 1 << 21


def as_integers(vector: str | Column, scale: int = 64) -> Column:
    """floor(scale * x) of every component, or null if the vector can't take part."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists as rows; missing components are zero."""
    counts = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), width), dtype=np.int64)
    out[np.arange(width) < counts[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cell of every component, and each dimension's lowest value and cell width."""
    low = vectors.min(axis=0)
    width = (vectors.max(axis=0) - low) // CELLS + 1
    return ((vectors - low) // width).astype(np.uint8), low, width


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The exact k best (query row, vector row, score) of a block; ties go to smaller ids.

    Copies of one vector tie everywhere, so only its k + 1 smallest ids can matter."""
    order = np.argsort(ids, kind="stable")
    _, copy = np.unique(vectors[order], axis=0, return_inverse=True)
    by_copy = np.argsort(copy.ravel(), kind="stable")
    sizes = np.bincount(copy.ravel())
    nth = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rows = np.sort(order[by_copy[nth <= k]])
    rows = rows[np.argsort(ids[rows], kind="stable")]
    vectors, ids = vectors[rows], ids[rows]

    cells, low, width = quantise(vectors)
    half = (width - 1) / 2
    middle = low + cells * width.astype(np.float64) + half
    at_once = max(1, BOUNDS_AT_ONCE // len(ids))
    found = []
    for first in range(0, len(queries), at_once):
        part = slice(first, first + at_once)
        row, near, score = _search_cells(queries[part], query_ids[part], vectors, ids, middle, half, k)
        found.append((first + row, rows[near], score))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _search_cells(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, middle: np.ndarray,
                  half: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The exact k best (query row, vector row, score) by way of the cells' middles and half widths."""
    bounds = queries.astype(np.float64) @ middle.T + (np.abs(queries) @ half)[:, None]
    # beyond 2**52 a float product is rounded, so the bound gets some slack
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    bounds += largest * 2.0 ** -40 if largest > 2.0 ** 52 else 0
    bounds[query_ids[:, None] == ids] = -np.inf

    found, open_, read = [], np.arange(len(queries)), 2 * k
    while len(open_):
        read = min(read, len(ids))
        again = []
        parts = min(len(open_), -(-len(open_) * read * vectors.shape[1] // COMPONENTS_AT_ONCE))
        for part in np.array_split(open_, parts):
            bound = bounds[part]
            near = np.argpartition(-bound, read - 1, axis=1)[:, :read] if read < len(ids) else np.tile(np.arange(len(ids)), (len(part), 1))
            score = np.einsum("qd,qnd->qn", queries[part], vectors[near])
            allowed = np.take_along_axis(bound, near, axis=1) > -np.inf
            best = np.lexsort((near, -score, ~allowed), axis=1)[:, :k]
            near, score = np.take_along_axis(near, best, axis=1), np.take_along_axis(score, best, axis=1)
            allowed = np.take_along_axis(allowed, best, axis=1)
            if read < len(ids):
                unread = -np.partition(-bound, read, axis=1)[:, read]
                sure = allowed[:, -1] & (score[:, -1] > unread) & (near.shape[1] == k)
            else:
                sure = np.ones(len(part), dtype=bool)
            again.append(part[~sure])
            row = np.repeat(part, near.shape[1]).reshape(near.shape)
            take = allowed & sure[:, None]
            found.append((row[take], near[take], score[take]))
        open_, read = np.concatenate(again), read * 4
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding",
                    block_rows: int = 8192) -> DataFrame:
    """For each row that ``is_query`` selects, the k other rows with the highest inner product.

    Returns query_id, rank (from 1), vec_id and score. Rows whose vector is null, empty or holds a
    null or non-finite component, and rows without a key, take no part; shorter vectors count as padded
    with zeros. A key never answers itself. Rows that share a key count as one: the one with the largest
    vector, which asks if any of them does. Every pair of a query block and a vector block is one bounded task."""
    usable = (vectors.select(F.col(key).cast("long").alias("id"), as_integers(vector).alias("v"), is_query.alias("asks"))
              .where("id is not null and v is not null")
              .groupBy("id").agg(F.max("v").alias("v"), F.max(F.coalesce("asks", F.lit(False))).alias("asks")))
    usable = materialise(usable, "search-vectors")
    rows, asking, width = usable.agg(F.count("id"), F.count_if("asks"), F.max(F.size("v"))).first()
    blocks = max(LEAST_BLOCKS, -(-rows // block_rows))
    query_blocks = max(1, -(-asking // block_rows))
    deal = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = usable.where("asks").select("id", "v", deal(query_blocks, 1).alias("q"), every(blocks).alias("b"))
    stored = usable.select("id", "v", every(query_blocks).alias("q"), deal(blocks, 2).alias("b"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            found = np.empty((3, 0), dtype=np.int64)
        else:
            queries, candidates = (_matrix(t.column("v").combine_chunks(), width) for t in (left, right))
            query_ids, ids = (t.column("id").to_numpy() for t in (left, right))
            q, v, score = search_block(queries, query_ids, candidates, ids, k)
            found = query_ids[q], ids[v], score
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in found], names=["query_id", "vec_id", "score"])

    best = (asked.groupBy("q", "b").cogroup(stored.groupBy("q", "b"))
            .applyInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
