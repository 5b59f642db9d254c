"""Removing passages that repeat anywhere in a collection, with suffix automata.

A window of ``width`` consecutive words is repeated if the same words also start elsewhere. Every
window has an anchor, its run of ANCHOR_WORDS words with the smallest hash, and equal windows have
equal anchors. Windows whose anchor occurs once in the collection are unique and need no more work.
Around every other anchor, the stretch of words that its windows cover is cut out, and stretches
with equal anchors meet in one reference shard. A suffix automaton of the shard's stretches counts how
often each run of words occurs; streaming the stretches through it gives the repeated spans.

The reference grows with the collection, so shards are dealt to tasks by anchor and not broadcast.
An anchor with more than HOT_ANCHOR occurrences could outgrow a task. Its windows travel one by one
under their own hash. A task that sees one of them twice settles it on the spot and sends a single
witness, so no group holds more rows than there are tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.llm import words as w
from storepulse.llm.bpe import gather
from storepulse.session import materialise

ANCHOR_WORDS = 8
HOT_ANCHOR = 100
SHARD_ROWS = 20_000
#: Room for the place of any word: a text has fewer than 2 ** 31 bytes, and a slice of many texts far fewer.
_PLACE = np.uint64((1 << 31) - 1)


def find_anchors(words: w.Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with a common anchor: first window, number of windows, the anchor's hash and
    text. Positions are those of the flat word list."""
    at = w.window_starts(words, width)
    if not len(at):
        return at, at, at.astype(np.uint64), at
    grams = w.windows(words.hashes(), ANCHOR_WORDS)
    # the low bits hold the place, so a minimum also tells where it is, and the first of equals wins
    least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    span, reach = width - ANCHOR_WORDS + 1, 1
    while 2 * reach <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    n = len(grams) - span + 1
    least = np.minimum(least[:n], least[span - reach:span - reach + n])
    anchor = (least[at] & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    return at[first], np.diff(first, append=len(at)), grams[anchor[first]], words.text_of_word()[at[first]]


class SuffixAutomaton:
    """All runs of words in a set of weighted stretches, with how often each occurs."""

    def __init__(self, stretches: dict[tuple[int, ...], int]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.size, self.times = [-1], [0], [0]
        for stretch, weight in stretches.items():
            state = 0
            for word in stretch:
                state = self._extend(state, word)
                self.times[state] += weight
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__, reverse=True):
            self.times[self.link[state]] += self.times[state]

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for ``state`` + word where ``target`` also stands for longer runs."""
        size, link, following = self.size, self.link, self.next
        if size[target] == size[state] + 1:
            return target
        copy = len(size)
        size.append(size[state] + 1)
        link.append(link[target])
        following.append(following[target].copy())
        self.times.append(0)
        link[target] = copy
        while state >= 0 and following[state].get(word) == target:
            following[state][word] = copy
            state = link[state]
        return copy

    def _extend(self, state: int, word: int) -> int:
        following = self.next
        if (target := following[state].get(word)) is not None:
            return self._split(state, word, target)
        new = len(self.size)
        self.size.append(self.size[state] + 1)
        self.link.append(0)
        following.append({})
        self.times.append(0)
        while state >= 0 and word not in following[state]:
            following[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, following[state][word])
        return new

    def repeated_spans(self, stretch: tuple[int, ...], width: int) -> list[tuple[int, int]]:
        """Maximal spans (start, length) of a known stretch covered by runs of ``width`` words that
        occur twice or more."""
        following, link, size, times = self.next, self.link, self.size, self.times
        spans: list[tuple[int, int]] = []
        state = 0
        for end, word in enumerate(stretch, 1):
            state = following[state][word]
            while size[link[state]] >= width:
                state = link[state]
            if end >= width and times[state] > 1:
                start = end - width
                if spans and spans[-1][0] + spans[-1][1] >= start:
                    start = spans.pop()[0]
                spans.append((start, end - start))
        return spans


def _anchors_of(docs: DataFrame, width: int) -> DataFrame:
    """Rows (row, anchor), one per run of windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches):
            _, _, anchors, text = find_anchors(w.scan(part.column("text")), width)
            yield pa.RecordBatch.from_arrays([part.column("row").take(pa.array(text)), pa.array(anchors.view(np.int64))],
                                             names=["row", "anchor"])

    return docs.select("row", "text").mapInArrow(run, "row long, anchor long")


_STRETCH = "shard int, row long, start int, length int, meet long, words binary"


def _stretches(rows: DataFrame, width: int, shards: int) -> DataFrame:
    """Cut out what may repeat. Stretches of common anchors carry their words and ``meet`` under the
    anchor; windows of hot anchors ``meet`` under their own hash; settled windows have no ``meet``."""
    def batch(row, start, length, meet, words=None) -> pa.RecordBatch:
        n = len(row)
        shard = (row if meet is None else meet).astype(np.int64).view(np.uint64) % np.uint64(shards)
        return pa.RecordBatch.from_arrays(
            [pa.array(shard.astype(np.int32)), pa.array(row), pa.array(start, pa.int32()), pa.array(length, pa.int32()),
             pa.nulls(n, pa.int64()) if meet is None else pa.array(meet), pa.nulls(n, pa.binary()) if words is None else words],
            names=["shard", "row", "start", "length", "meet", "words"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot: list[tuple[np.ndarray, ...]] = []
        for part in w.slices(batches):
            words = w.scan(part.column("text"))
            first, count, anchors, text = find_anchors(words, width)
            row = part.column("row").to_numpy()
            anchors, hashes = anchors.view(np.int64), words.hashes()

            def among(column: str, anchors=anchors, text=text, part=part) -> np.ndarray:
                known = part.column(column)
                own = np.repeat(np.arange(len(known)), known.value_lengths().to_numpy(zero_copy_only=False))
                pairs = w.within_text(known.flatten().to_numpy().view(np.uint64), own)
                return w.member(w.within_text(anchors.view(np.uint64), text), np.sort(pairs))

            cold = among("cold")
            at, length, of = first[cold], count[cold] + width - 1, text[cold]
            ends = np.concatenate(([0], np.cumsum(8 * length))).astype(np.int32)
            content = gather(hashes, at, length)
            yield batch(row[of], at - words.word_at[of], length, anchors[cold],
                        pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(content)]))
            busy = among("hot")
            at = gather(np.arange(len(hashes)), first[busy], count[busy])
            of = np.repeat(text[busy], count[busy])
            hot.append((w.windows(hashes, width)[at].view(np.int64), row[of], at - words.word_at[of]))
        if hot:
            meet, row, start = (np.concatenate(column) for column in zip(*hot, strict=True))
            _, one, which, times = np.unique(meet, return_index=True, return_inverse=True, return_counts=True)
            settled = times[which] > 1
            full = lambda n: np.full(n, width)
            yield batch(row[one], start[one], full(len(one)), meet[one])
            yield batch(row[settled], start[settled], full(int(settled.sum())), None)

    # with the same columns as in the final join, Spark shuffles the texts once for both
    return rows.select("given", "row", "text", "cold", "hot").mapInArrow(run, _STRETCH)


def _spans_of_shard(table: pa.Table, width: int) -> pa.Table:
    """Repeated spans (row, start, length) of everything that met in one shard."""
    row, start, length = (table.column(c).to_numpy() for c in ("row", "start", "length"))
    meet, words = table.column("meet").to_pylist(), table.column("words").to_pylist()
    out: list[tuple[int, int, int]] = []
    shards: dict[int, dict[bytes, list[int]]] = defaultdict(lambda: defaultdict(list))
    alone: dict[int, list[int]] = defaultdict(list)
    for i, (key, content) in enumerate(zip(meet, words, strict=True)):
        if key is None:
            out.append((row[i], start[i], length[i]))
        elif content is None:
            alone[key].append(i)
        else:
            shards[key][content].append(i)
    out += [(row[i], start[i], length[i]) for group in alone.values() if len(group) > 1 for i in group]
    for contents in shards.values():
        single = {content: i[0] for content, i in contents.items() if len(i) == 1}
        out += [(row[i], start[i], length[i]) for same in contents.values() if len(same) > 1 for i in same]
        if single:
            stretch = {content: tuple(np.frombuffer(content, dtype=np.uint64).tolist()) for content in contents}
            automaton = SuffixAutomaton({stretch[content]: len(i) for content, i in contents.items()})
            for content, i in single.items():
                out += [(row[i], start[i] + at, n) for at, n in automaton.repeated_spans(stretch[content], width)]
    columns = zip(*out, strict=True) if out else ([], [], [])
    return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.int32()), strict=True)],
                                names=["row", "start", "length"])


def _drop_spans(part: pa.RecordBatch, text: str) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Number of words, of removed words, and the kept words joined by spaces."""
    words = w.scan(part.column(text))
    spans = part.column("spans")
    own = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    flat = spans.flatten()
    start = words.word_at[own] + flat.field("start").to_numpy(zero_copy_only=False)
    step = np.zeros(len(words.starts) + 1, dtype=np.int64)
    np.add.at(step, start, 1)
    np.add.at(step, start + flat.field("length").to_numpy(zero_copy_only=False), -1)
    keep = np.cumsum(step[:-1]) == 0
    kept = np.concatenate(([0], np.cumsum(keep)))[words.word_at]
    lengths = (words.ends() - words.starts)[keep] + 1
    data = gather(np.append(words.data, np.uint8(0x20)), words.starts[keep], lengths)
    ends = np.concatenate(([0], np.cumsum(lengths)))
    data[ends[1:] - 1] = 0x20
    last = np.ones(len(data), dtype=bool)
    last[ends[kept[1:][np.diff(kept) > 0]] - 1] = False
    at = ends[kept] - np.concatenate(([0], np.cumsum(np.diff(kept) > 0)))
    texts = pa.Array.from_buffers(pa.string(), part.num_rows,
                                  [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data[last])])
    return words.counts, words.counts - np.diff(kept), texts


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 35) -> DataFrame:
    """Every row with n_words, n_removed and kept_text, the words that no repeated window covers,
    joined by one space. These replace columns of the same name.

    Words are compared unchanged, and all windows are judged on the input. A passage that repeats within one
    document counts too, and all its occurrences go. Null and empty texts have no words."""
    if width < ANCHOR_WORDS:
        raise ValueError(f"windows must have at least {ANCHOR_WORDS} words")
    added = ("n_words", "n_removed", "kept_text")
    columns = [c for c in docs.columns if c not in added]
    others = [F.col(c) for c in columns if c != text]
    rows = docs.select(F.struct(F.lit(0).alias("none"), *others).alias("given"), F.xxhash64(key, text).alias("row"), F.col(text).alias("text"))
    anchors = materialise(_anchors_of(rows, width), "passage-anchors")
    shared = materialise(anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "passage-shared")
    shards = max(64, -(-(shared.agg(F.sum("n")).first()[0] or 0) // SHARD_ROWS))
    hot = F.col("n") > HOT_ANCHOR
    known = (anchors.join(shared, "anchor").groupBy("row")
             .agg(F.collect_set(F.when(~hot, F.col("anchor"))).alias("cold"), F.collect_set(F.when(hot, F.col("anchor"))).alias("hot")))
    spans = (_stretches(rows.join(known, "row"), width, shards).groupBy("shard")
             .applyInArrow(lambda table: _spans_of_shard(table, width), "row long, start int, length int")
             .groupBy("row").agg(F.collect_set(F.struct("start", "length")).alias("spans")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches):
            n_words, n_removed, texts = _drop_spans(part, "text")
            yield pa.RecordBatch.from_arrays([part.column("given"), part.column("text"), pa.array(n_words),
                                              pa.array(n_removed), texts], names=["given", "text", *added])

    schema = T.StructType([*rows.select("given", "text").schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())])
    return (rows.join(spans, "row", "left").select("given", "text", "spans").mapInArrow(run, schema)
            .select(*(F.col("text").alias(c) if c == text else F.col("given")[c].alias(c) for c in columns), *added))
