"""Audiences: the users most like those who already buy at a store."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import vectors as V
from storepulse.functions.ranking import top_k
from storepulse.operators.vectors import group_centroids, matrix
from storepulse.session import materialise

#: Scores are compared as whole millionths.
PARTS = 1_000_000
#: More than single precision can be off in a product of two vectors of length 1.
SLACK = 1e-5
#: Parts of the users that are searched on their own. Each adds up to n rows per store to what is merged.
USER_PARTS = 4


class _Best:
    """The n best users of each store of a block, from the users seen so far."""

    def __init__(self, stores: pa.StructArray, n: int):
        self.n, self.stores = n, stores.field("store").to_numpy()
        self.vectors = matrix(stores.field("vector"))
        self.rough = self.vectors.astype(np.float32)
        self.least = np.full(len(self.stores), -np.inf, np.float32)  # no lower score can be among the n best
        self.row, self.parts, self.place = (np.empty(0, np.int64) for _ in range(3))
        self.user = pa.array([], pa.string())
        self.new = []

    def add(self, users: pa.StructArray) -> None:
        vectors, place, names = matrix(users.field("vector")), users.field("place").to_numpy(), users.field("user")
        rough = np.ascontiguousarray(vectors.astype(np.float32).T)
        bought = users.field("bought")
        shop = bought.flatten().to_numpy(zero_copy_only=False)
        who = np.repeat(np.arange(len(users)), bought.value_lengths().to_numpy(zero_copy_only=False))
        at = np.minimum(np.searchsorted(self.stores, shop), len(self.stores) - 1)
        here = np.flatnonzero(self.stores[at] == shop)
        here = here[np.argsort(at[here], kind="stable")]
        at, who = at[here], who[here]
        for start in range(0, len(self.stores), 128):
            some = slice(start, start + 128)
            score = self.rough[some] @ rough
            first, last = np.searchsorted(at, (start, start + 128))
            score[at[first:last] - start, who[first:last]] = np.nan  # buyers are no candidates
            if len(users) >= self.n and np.isneginf(self.least[some]).any():
                nth = np.partition(np.nan_to_num(score, nan=-np.inf), len(users) - self.n, axis=1)[:, len(users) - self.n]
                self.least[some] = np.maximum(self.least[some], nth - 2 * SLACK)
            row, col = np.divmod(np.flatnonzero(score >= self.least[some, None]), len(users))
            if len(row):
                parts = np.concatenate([self._parts(row[i:i + 65536] + start, col[i:i + 65536], vectors) for i in range(0, len(row), 65536)])
                kept = self._first(row, parts, place[col])
                row, col, parts = row[kept], col[kept], parts[kept]
                self.new.append((row + start, parts, place[col], names.take(pa.array(col))))
        if sum(len(rows) for rows, *_ in self.new) > self.n * len(self.stores):
            self.merge()

    def _parts(self, row: np.ndarray, col: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        score = (self.vectors[row] * vectors[col]).sum(axis=1)
        return (np.sign(score) * np.floor(np.abs(score) * PARTS + 0.5)).astype(np.int64)

    def _first(self, row: np.ndarray, parts: np.ndarray, place: np.ndarray) -> np.ndarray:
        order = np.lexsort((place, -parts, row))
        row = row[order]
        return order[np.arange(len(row)) - np.searchsorted(row, row) < self.n]

    def merge(self) -> None:
        row, parts, place = (np.concatenate(c) for c in zip((self.row, self.parts, self.place), *(rows[:3] for rows in self.new)))
        kept = self._first(row, parts, place)
        self.user = pa.concat_arrays([self.user, *(rows[3] for rows in self.new)]).take(pa.array(kept))
        self.row, self.parts, self.place, self.new = row[kept], parts[kept], place[kept], []
        nth = np.flatnonzero(np.arange(len(kept)) - np.searchsorted(self.row, self.row) == self.n - 1)
        self.least[self.row[nth]] = np.maximum(self.least[self.row[nth]], (self.parts[nth] - 0.5) / PARTS - SLACK)

    def rows(self) -> pa.RecordBatch:
        self.merge()
        return pa.RecordBatch.from_arrays([pa.array(self.stores[self.row]), self.user, pa.array(self.parts)], names=["store", "user", "parts"])


def _best_users(n: int):
    """Pass blocks of users by blocks of stores and keep each store's n best."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {}
        for batch in batches:
            for block, stores, users in zip(batch["store_block"].to_pylist(), batch["stores"], batch["users"]):
                if block not in best:
                    best[block] = _Best(stores.values, n)
                best[block].add(users.values)
        for block in list(best):
            yield best.pop(block).rows()
    return run


def in_blocks(rows: DataFrame, key: str, size: int, block: str, alias: str) -> tuple[DataFrame, int]:
    """Rows (block, alias) with about ``size`` of the ``rows`` each, as an array in the order of their columns, and the
    number of blocks. Every row is in one block."""
    blocks = max(1, -(-rows.count() // size))
    return (rows.groupBy(F.pmod(F.xxhash64(key), F.lit(blocks)).alias(block))
            .agg(F.array_sort(F.collect_list(F.struct(*rows.columns))).alias(alias))), blocks


def lookalikes(buyers: DataFrame, users: DataFrame, n: int, dim: int = 32, store_block: int = 2048, user_block: int = 4096) -> DataFrame:
    """For every store the n users closest to its buyers who don't buy there yet: (store, rank, user, score, buyers).

    buyers: distinct (store, user); users: (user, vector), one row per user. A store's profile is the mean of its buyers'
    vectors, each scaled to length 1, and ``buyers`` their number. The score is the cosine with it, rounded to six decimals; ties go
    to the smaller user. Vectors without a direction take no part.

    Stores and users are packed into blocks. Every task reads a part of the users block by block past its stores and
    holds only the best n of each, so no row is copied per pair of blocks and what is written grows with the
    stores and the users, not with their product."""
    length = V.norm("vector")
    unit = lambda v, by: F.transform(v, lambda x: x.cast("double") / by)
    # places follow the order of the names
    able = materialise(users.where(length > 0).select("user", unit("vector", length).alias("vector"))
                       .join(buyers.groupBy("user").agg(F.collect_set("store").alias("bought")), "user", "left")
                       .orderBy("user").select(F.monotonically_increasing_id().alias("place"), "user", "vector",
                                               F.coalesce("bought", F.array().cast("array<bigint>")).alias("bought")), "audience-users")
    means = group_centroids(able.select("user", "vector", F.explode("bought").alias("store")), "store", dim=dim)
    profiles = materialise(means.select("store", F.col("members").alias("buyers"), F.col("vector_mean").alias("vector")).where(length > 0)
                           .withColumn("vector", unit("vector", length)), "audience-profiles")
    stores, store_blocks = in_blocks(profiles.select("store", "vector"), "store", store_block, "store_block", "stores")
    people, user_blocks = in_blocks(able, "place", user_block, "user_block", "users")
    # few stores make few blocks, and then more parts of the users keep all cores busy
    parts = min(user_blocks, max(USER_PARTS, -(-2 * able.sparkSession.sparkContext.defaultParallelism // store_blocks)))
    pairs = (people.repartition(parts, "user_block")
             .crossJoin(stores.repartition(store_blocks, "store_block").hint("shuffle_replicate_nl")))
    best = pairs.select("store_block", "stores", "users").mapInArrow(_best_users(n), "store long, user string, parts long")
    return (top_k(best, "store", [F.desc("parts"), F.col("user")], n).join(profiles.select("store", "buyers"), "store")
            .select("store", F.col("rank").cast("int").alias("rank"), "user", (F.col("parts") / PARTS).alias("score"), "buyers"))
