"""Near-duplicate documents by MinHash signatures and inverted lists of their coordinates.

A document's set is its distinct runs of five lower-cased words. Documents with equal sets form a
class, and one member stands for it. Every class is posted under each (coordinate, value) pair of
its signature. In how many coordinates two similar sets agree is a matter of chance: ``matches_needed``
gives the number that all but a share of ``MISSED`` of the pairs right at the wanted similarity reach,
and more similar pairs fall below it more rarely still. Pairs that reach it meet in one of each other's
COORDINATES - matches + 1 rarest lists; longer lists are skipped. Classes that meet have their matching
coordinates counted, pairs above the threshold are confirmed on the full sets, and connected components
of the confirmed links give the groups.

Within a long list, rows for all pairs would grow with the square of a group. There, every class is
first compared with the list's most typical members, those whose coordinates are shared most widely.
Copies that were edited independently are closer to such a member than to each other, so this settles
most of a group. Members that are not yet in the largest group of their list are then compared with
all its members, in blocks of bounded size. Such a block returns only as many links as connect what it
found alike, and clusters that these form are compared once more on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm import words as w
from storepulse.operators.graph import component_labels
from storepulse.session import materialise

SHINGLE_WORDS = 5
COORDINATES = 48
MISSED = 1e-4
LONG_LIST = 32
BLOCK_SIGNATURES = 2048
BLOCK_SHINGLES = 1 << 19
_FACTORS = np.random.default_rng(23).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def matches_needed(percent: int) -> int:
    """The most coordinates, but at least one, that a pair of this similarity fails to share with a
    chance of no more than ``MISSED``."""
    alike, fewer = percent / 100, 0.0
    for n in range(COORDINATES):
        fewer += comb(COORDINATES, n) * alike ** n * (1 - alike) ** (COORDINATES - n)
        if fewer > MISSED:
            return max(n, 1)
    return COORDINATES


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts one after the other, and where each text's begin.

    Texts with fewer words than a shingle have their whole word sequence as the only one."""
    words = w.scan(texts)
    hashes, counts = words.hashes(lower=True), words.counts
    at = w.window_starts(words, SHINGLE_WORDS)
    shingles, text = w.windows(hashes, SHINGLE_WORDS)[at], words.text_of_word()[at]
    for k in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(counts == k)
        if len(short):
            whole = w.mix(w.windows(hashes, k)[words.word_at[short]] + np.uint64(k))
            shingles, text = np.concatenate((shingles, whole)), np.concatenate((text, short))
    keys = w.within_text(shingles, text)
    again = np.flatnonzero(w.member(keys, w.repeated_values(keys)))
    keep = np.ones(len(keys), dtype=bool)
    keep[again] = False
    keep[again[np.unique(keys[again], return_index=True)[1]]] = True
    order = np.argsort(text[keep], kind="stable")
    return shingles[keep][order], np.concatenate(([0], np.cumsum(np.bincount(text[keep], minlength=len(counts)))))


def _lists(flat: np.ndarray, at: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(flat))


def sketch(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Rows (key, n_shingles, same, signature): ``same`` is equal for equal sets; it and the
    signature are null for texts without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches):
            shingles, at = shingle_sets(part.column("text"))
            counts = np.diff(at)
            full = np.flatnonzero(counts)
            signature = np.empty((len(full), COORDINATES), dtype=np.int32)
            same = np.zeros(len(counts), dtype=np.uint64)
            if len(full):
                heads = at[:-1][full]
                for i, factor in enumerate(_FACTORS):
                    signature[:, i] = np.minimum.reduceat(shingles * factor, heads) >> np.uint64(33)
                same[full] = np.add.reduceat(w.mix(shingles), heads)
            ends = np.cumsum(counts > 0) * COORDINATES
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(counts), pa.array(same.view(np.int64), mask=counts == 0),
                 _lists(signature.ravel(), np.concatenate(([0], ends)))],
                names=["key", "n_shingles", "same", "signature"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, f"key {kind}, n_shingles long, same long, signature array<int>"))


def rarest_lists(classes: DataFrame, matches: int) -> DataFrame:
    """Rows (same, n_shingles, typical, list, n): the lists, each of n classes, in which a class meets
    every other one whose signature has as many ``matches``."""
    lists = F.transform("signature", lambda value, i: F.shiftleft(i.cast("long"), 32) + value)
    posted = classes.select("same", "n_shingles", F.explode(lists).alias("list"))
    shared = posted.groupBy("list").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rarest = F.array_sort(F.collect_list(F.struct("n", "list")))
    # lists of one class come first in order of rarity, so they use up places of the prefix
    places = F.greatest(F.lit(0), F.size("lists") - (matches - 1))
    return (posted.join(shared, "list").groupBy("same", "n_shingles").agg(rarest.alias("lists"))
            .select("same", "n_shingles", F.aggregate("lists", F.lit(0.0), lambda total, x: total + F.log(x["n"])).alias("typical"),
                    F.explode(F.slice("lists", F.lit(1), places)).alias("of"))
            .select("same", "n_shingles", "typical", "of.list", "of.n"))


def candidate_pairs(prefix: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of classes whose signatures match often enough: all that meet in short lists, and
    those with a typical member of a long one."""
    short = prefix.where(F.col("n") <= LONG_LIST)
    pairs = (short.alias("x").join(short.alias("y"), "list").where("x.same < y.same")
             .where(f"100 * least(x.n_shingles, y.n_shingles) >= {percent} * greatest(x.n_shingles, y.n_shingles)")
             .select(F.col("x.same").alias("a"), F.col("y.same").alias("b")))
    long = prefix.where(F.col("n") > LONG_LIST)
    centres = long.groupBy("list").agg(F.max(F.struct("typical", "same"))["same"].alias("first"),
                                       F.max(F.struct("typical", F.xxhash64("same"), "same"))["same"].alias("second"))
    stars = (long.join(centres, "list").select("same", F.explode(F.array_distinct(F.array("first", "second"))).alias("centre"))
             .where("same != centre").select(F.least("same", "centre").alias("a"), F.greatest("same", "centre").alias("b")))
    of = lambda side: classes.select(F.col("same").alias(side), F.col("signature").alias(f"of_{side}"))
    matches = F.aggregate(F.zip_with("of_a", "of_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return (pairs.unionByName(stars).distinct().join(of("a"), "a").join(of("b"), "b")
            .where(matches >= matches_needed(percent)).select("a", "b"))


def full_sets(members: DataFrame, classes: DataFrame, docs: DataFrame, key: str, text: str) -> DataFrame:
    """Rows (same, set) for the classes in ``members`` (same), whose sets are made again."""
    wanted = members.join(classes.select("same", "key"), "same").select("key", "same")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(wanted, "key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches):
            shingles, at = shingle_sets(part.column("text"))
            own = np.zeros(part.num_rows, dtype=np.uint64)
            full = np.flatnonzero(np.diff(at))
            if len(full):
                own[full] = np.add.reduceat(w.mix(shingles), at[:-1][full])
            sets = pa.RecordBatch.from_arrays([part.column("same"), _lists(shingles.view(np.int64), at)], names=["same", "set"])
            yield sets.filter(pa.array(own.view(np.int64) == part.column("same").to_numpy()))

    return rows.mapInArrow(run, "same long, set array<long>")


def confirmed_links(pairs: DataFrame, classes: DataFrame, docs: DataFrame, key: str, text: str,
                    percent: int) -> DataFrame:
    """Pairs whose full sets have 100 * intersection >= percent * union."""
    sets = full_sets(pairs.select(F.explode(F.array("a", "b")).alias("same")).distinct(), classes, docs, key, text)
    of = lambda side: sets.select(F.col("same").alias(side), F.col("set").alias(f"of_{side}"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(of("a"), "a").join(of("b"), "b")
            .withColumn("common", common)
            .where(100 * F.col("common") >= percent * (F.size("of_a") + F.size("of_b") - F.col("common")))
            .select("a", "b"))


def _rows_of(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column one after the other, and where each row's begin."""
    sizes = column.combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    return column.combine_chunks().flatten().to_numpy(), np.cumsum(sizes) - sizes


def like_signatures(matches: int) -> Callable[[pa.ChunkedArray, pa.ChunkedArray], Iterator[np.ndarray]]:
    """For each open signature, with which of the others it has as many ``matches``."""
    def run(open_: pa.ChunkedArray, others: pa.ChunkedArray) -> Iterator[np.ndarray]:
        among = _rows_of(others)[0].reshape(-1, COORDINATES)
        for own in _rows_of(open_)[0].reshape(-1, COORDINATES):
            yield np.count_nonzero(among == own, axis=1) >= matches
    return run


def like_sets(percent: int) -> Callable[[pa.ChunkedArray, pa.ChunkedArray], Iterator[np.ndarray]]:
    """For each open set, with which of the others it has 100 * intersection >= percent * union."""
    def run(open_: pa.ChunkedArray, others: pa.ChunkedArray) -> Iterator[np.ndarray]:
        (mine, at), (theirs, heads) = _rows_of(open_), _rows_of(others)
        values, theirs = np.unique(theirs, return_inverse=True)
        sizes = np.diff(heads, append=len(theirs))
        for own in np.split(mine, at[1:]):
            held = np.zeros(len(values), dtype=np.int32)
            place = np.minimum(np.searchsorted(values, own), len(values) - 1)
            held[place[values[place] == own]] = 1
            common = np.add.reduceat(held[theirs], heads)
            yield 100 * common >= percent * (len(own) + sizes - common)
    return run


def links_between_groups(members: DataFrame, values: DataFrame, weight: Column, block: int,
                         alike: Callable[[pa.ChunkedArray, pa.ChunkedArray], Iterator[np.ndarray]]) -> DataFrame:
    """Links (a, b) that connect all members (of, same, label) of one ``of`` that are alike but differ in
    label; ``values`` has the (same, value) to compare.

    Members outside the largest label are open and meet all others. Both sides are dealt to blocks of
    about ``block`` in weight, and a pair of blocks returns at most one link for each of its members."""
    labels = members.groupBy("of", "label").agg(F.sum(weight).alias("weight"))
    blocks = (labels.groupBy("of").agg(F.sum("weight").alias("all"), F.max(F.struct("weight", "label")).alias("main"))
              .where("main.weight < all")
              .select("of", F.col("main.label").alias("main"), F.ceil(F.col("all") / block).alias("columns"),
                      F.ceil((F.col("all") - F.col("main.weight")) / block).alias("rows")))
    place = lambda row, column, is_open: F.struct(row.alias("row"), column.alias("column"), F.lit(is_open).alias("open"))
    every = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    own = lambda n: F.pmod("same", F.col(n))
    as_open = F.slice(F.transform(every("columns"), lambda i: place(own("rows"), i, True)), F.lit(1),
                      F.when(F.col("label") != F.col("main"), F.col("columns")).otherwise(0).cast("int"))
    as_other = F.transform(every("rows"), lambda i: place(i, own("columns"), False))
    dealt = (members.join(blocks, "of").join(values, "same")
             .select("of", "same", "label", "value", F.explode(F.concat(as_open, as_other)).alias("at"))
             .select("of", "same", "label", "value", "at.*"))

    def run(part: pa.Table) -> pa.Table:
        is_open = part.column("open")
        mine, theirs = part.filter(is_open), part.filter(pc.invert(is_open))
        a, b = [], []
        if mine.num_rows and theirs.num_rows:
            label, same = theirs.column("label").to_numpy(), theirs.column("same").to_numpy()
            joined = np.arange(len(same))
            for own_same, own_label, like in zip(mine.column("same").to_pylist(), mine.column("label").to_pylist(),
                                                 alike(mine.column("value"), theirs.column("value")), strict=True):
                at = np.flatnonzero(like & (label != own_label))
                sets, first = np.unique(joined[at], return_index=True)
                a += [own_same] * len(first)
                b += same[at[first]].tolist()
                if len(sets) > 1:
                    joined[np.isin(joined, sets)] = sets[0]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return dealt.groupBy("of", "row", "column").applyInArrow(run, "a long, b long")


def links_in_long_lists(prefix: DataFrame, links: DataFrame, classes: DataFrame, docs: DataFrame, key: str,
                        text: str, percent: int) -> DataFrame:
    """Links between members of long lists that ``links`` leaves in different groups."""
    labels = component_labels(links.select(F.col("a").alias("u"), F.col("b").alias("v")))
    labelled = materialise(classes.join(labels, classes["same"] == labels["v"], "left")
                           .select("same", "n_shingles", F.coalesce("label", "same").alias("label")), "near-labels")
    listed = prefix.where(F.col("n") > LONG_LIST).select(F.col("list").alias("of"), "same").join(labelled, "same")
    near = materialise(links_between_groups(listed, classes.select("same", F.col("signature").alias("value")),
                                            F.lit(1), BLOCK_SIGNATURES, like_signatures(matches_needed(percent))), "near-clusters")
    if near.isEmpty():
        return near
    clusters = component_labels(near.select(F.col("a").alias("u"), F.col("b").alias("v")))
    members = materialise(clusters.select(F.col("v").alias("same"), F.col("label").alias("of")).join(labelled, "same"), "near-members")
    sets = full_sets(members.select("same"), classes, docs, key, text).withColumnRenamed("set", "value")
    return links_between_groups(members, sets, F.col("n_shingles"), BLOCK_SHINGLES, like_sets(percent))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """One row per document: key, n_shingles, component_id (smallest key of its group) and kept
    (whether it is that smallest one).

    Texts without words are linked with nothing. Rows with a null key join the group of their set but
    never name it. Rows that repeat a key count as one document each, and the key stays."""
    sketches = materialise(sketch(docs, key, text), "near-sketches")
    classes = materialise(sketches.where("same is not null").groupBy("same", "n_shingles")
                          .agg(F.min("key").alias("key"), F.first("signature").alias("signature")), "near-classes")
    prefix = materialise(rarest_lists(classes, matches_needed(percent)), "near-prefix")
    pairs = materialise(candidate_pairs(prefix, classes, percent), "near-pairs")
    links = materialise(confirmed_links(pairs, classes, docs, key, text, percent), "near-links")
    links = links.unionByName(links_in_long_lists(prefix, links, classes, docs, key, text, percent))
    labels = component_labels(links.select(F.col("a").alias("u"), F.col("b").alias("v")))
    named = classes.join(labels, classes["same"] == labels["v"], "left").select(
        "same", "key", F.coalesce("label", "same").alias("label"))
    names = named.groupBy("label").agg(F.min("key").alias("component_id"))
    grouped = named.join(names, "label").select(F.col("same").alias("of"), "component_id")
    component = F.coalesce("component_id", "key")
    return (sketches.join(grouped, F.col("same") == F.col("of"), "left")
            .select(F.col("key").alias(key), "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("key") == component, F.lit(True)).alias("kept")))
