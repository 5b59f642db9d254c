"""Importance resampling of documents towards a target collection.

Every run of one to three words is a feature, hashed into BUCKETS buckets. How much more often a bucket occurs in
the target than in the documents gives it a gain, and a document's weight is the sum of the gains of its features:
they lie in one array, so scoring is a look-up per feature. Seeded noise turns the weights into scores whose highest
are a draw without replacement, in proportion to the exponent of the weight.

The draw needs every document's exact rank. A radix sort finds it from the least significant digit on. In each pass
the rows stand in blocks of BLOCK_ROWS consecutive positions. The counts of each digit in each block, summed over
smaller digits and earlier blocks, tell where the rows of a digit and block go; within these, rows keep their order.
No task ever holds more than a few blocks, whatever share of the rows has one digit.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm import words as w
from storepulse.session import materialise

BUCKETS = 10_000
DIGIT_BITS = 8
BLOCK_ROWS = 1 << 13
SEED = 42

#: Words are runs of digits, letters and all bytes of characters beyond ASCII; A-Z count as a-z.
_BLANK = np.ones(256, dtype=bool)
_BLANK[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


class ChecksumShift:
    """Extends CRC-32 checksums: the checksum of a + b is that of a, moved on by the length of b, with that of b.

    Moving on by n bytes is linear in the checksum's bits, so it is a look-up per byte of the checksum."""

    def __init__(self):
        table = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            table = table >> np.uint32(1) ^ np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0))
        one_byte = lambda c: table[c & np.uint32(0xFF)] ^ c >> np.uint32(8)
        moved = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
        few = [moved]
        for _ in range(32):
            few.append(one_byte(few[-1]))
        self.few, self.doubled = np.stack(few[:32]), [few[32]]

    @staticmethod
    def _look_up(tables: np.ndarray, of: np.ndarray | int, checksums: np.ndarray) -> np.ndarray:
        flat, out = tables.ravel(), np.zeros_like(checksums)
        for place in range(4):
            out ^= flat[of * 1024 + (256 * place + (checksums >> np.uint32(8 * place) & np.uint32(0xFF)).astype(np.int64))]
        return out

    def move(self, checksums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        out, more, step = self._look_up(self.few, lengths & 31, checksums), lengths >> 5, 0
        while more.any():
            if step == len(self.doubled):
                last = self.doubled[-1]
                self.doubled.append(self._look_up(last, 0, last.ravel()).reshape(4, 256))
            far = np.flatnonzero(more & 1)
            out[far] = self._look_up(self.doubled[step], 0, out[far])
            more, step = more >> 1, step + 1
        return out


_SHIFT = ChecksumShift()


def features(texts: pa.Array) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Where each text's words begin in the list of all words, and for runs of one, two and three words the
    positions where they start and their buckets."""
    words = w.scan(texts, _BLANK)
    lengths = words.ends() - words.starts
    content = _LOWER[words.data[words.is_word]]
    at = np.concatenate(([0], np.cumsum(lengths)))
    each = pa.Array.from_buffers(pa.large_binary(), len(lengths),
                                 [None, pa.py_buffer(at), pa.py_buffer(content)]).dictionary_encode()
    distinct = np.fromiter(map(zlib.crc32, each.dictionary.to_pylist()), np.uint32, len(each.dictionary))
    one = distinct[each.indices.to_numpy()] if len(lengths) else np.empty(0, dtype=np.uint32)
    spaced = _SHIFT.move(np.full(len(one), zlib.crc32(b" "), dtype=np.uint32), lengths) ^ one
    out, run = [(np.arange(len(one)), one % BUCKETS)], one
    for more in (1, 2):
        run = _SHIFT.move(run[:-1], lengths[more:] + 1) ^ spaced[more:] if len(run) else run
        starts = w.window_starts(words, more + 1)
        out.append((starts, run[starts] % BUCKETS))
    return words.word_at, out


def bucket_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for part in w.slices(batches, text):
            for _, buckets in features(part.column(text))[1]:
                counts += np.bincount(buckets, minlength=BUCKETS)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], names=["bucket", "n"])

    out = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in docs.select(text).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more frequent each bucket is in the target, with one more feature
    counted in every bucket of both, rounded down."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (key, n_words, n_features, weight) for every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in w.slices(batches, text):
            word_at, found = features(part.column(text))
            gained, number = np.zeros(word_at[-1] + 1, dtype=np.int64), np.zeros(part.num_rows, dtype=np.int64)
            for more, (starts, buckets) in enumerate(found):
                gained[starts + 1] += gains[buckets]
                number += np.maximum(np.diff(word_at) - more, 0)
            weight = np.diff(np.cumsum(gained)[word_at])
            yield pa.RecordBatch.from_arrays([part.column(key), *map(pa.array, (np.diff(word_at), number, weight))],
                                             names=[key, "n_words", "n_features", "weight"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, n_words long, n_features long, weight long")


def noise(key: Column, seed: int = SEED) -> Column:
    """A thousand times a draw from the Gumbel distribution, rounded down, fixed by the seed and the key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def _one_pass(rows: DataFrame, digit: Column, block: Column) -> DataFrame:
    """Rows with new positions: those of smaller digits first, and rows of one digit in their former order."""
    rows = rows.withColumns({"digit": digit, "block": block})
    counts = rows.groupBy("digit", "block").agg(F.count(F.lit(1)).alias("n"))
    before = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # at most 2 ** DIGIT_BITS rows
    digits = counts.groupBy("digit").agg(F.sum("n").alias("n")).select("digit", before(Window.orderBy("digit")).alias("smaller"))
    starts = (counts.withColumn("earlier", before(Window.partitionBy("digit").orderBy("block"))).join(F.broadcast(digits), "digit")
              .select("digit", "block", (F.col("smaller") + F.col("earlier")).alias("start")))
    place = F.row_number().over(Window.partitionBy("digit", "block").orderBy("position"))
    return (rows.join(starts, ["digit", "block"]).withColumn("position", F.col("start") + place - 1)
            .drop("digit", "block", "start"))


def radix_sorted(rows: DataFrame, keys: list[str], n: int) -> DataFrame:
    """The n ``rows`` with their ``position``, from 0, in ascending order of ``keys``, most significant first.

    ``rows`` is a written table and has distinct numbers as ``position``. Keys are longs without nulls, compared as
    unsigned. Rows with equal keys stand in some order. Digits that are the same in all rows take no pass."""
    digits = [F.shiftrightunsigned(key, shift).bitwiseAND((1 << DIGIT_BITS) - 1)
              for key in reversed(keys) for shift in range(0, 64, DIGIT_BITS)]
    varies = rows.agg(*(F.min(d) != F.max(d) for d in digits)).first()
    # the first order is of no matter, so rows are spread evenly
    block = F.pmod(F.xxhash64("position"), F.lit(-(-n // BLOCK_ROWS) or 1))
    for digit in [d for d, more_than_one in zip(digits, varies, strict=True) if more_than_one] or digits[:1]:
        rows = materialise(_one_pass(rows, digit, block), "radix-pass")
        block = F.floor(F.col("position") / BLOCK_ROWS)
    return rows


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, key: str = "doc_id",
             text: str = "text", target_text: str = "text", seed: int = SEED) -> DataFrame:
    """Rows (key, n_features, weight, score, rank), one per document.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are drawn: those with the highest
    scores, of equal ones the smaller key. They have a rank from 1 on, all others none. ``key`` is an integer column.
    Null and empty texts have no features and a weight of 0. Documents without a key share one draw of noise and come
    last among equal scores; repeated rows are scored and drawn one by one. An empty target or table is allowed."""
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, target_text))
    scored = (weigh(docs, gains, key, text).withColumn("score", F.col("weight") + noise(F.col(key), seed))
              .withColumn("position", F.monotonically_increasing_id()))
    scored = materialise(scored, "scored")
    enough = F.col("n_words") >= least_words
    n, highest = scored.where(enough).agg(F.count(F.lit(1)), F.max("score")).first()
    out = [F.col(c) for c in (key, "n_features", "weight", "score")]
    # flipping the sign bit puts negative keys before the others
    unsigned = F.coalesce(F.col(key).cast("long").bitwiseXOR(F.lit(-1 << 63)), F.lit(-1))
    rows = scored.where(enough).select(*out, "position", (F.lit(highest) - F.col("score")).cast("long").alias("below"),
                                       F.col(key).isNull().cast("long").alias("unnamed"), unsigned.alias("name"))
    order = radix_sorted(rows, ["below", "unnamed", "name"], n)
    rank = F.when(F.col("position") < n * percent // 100, F.col("position") + 1)
    return (order.select(*out, rank.alias("rank"))
            .unionByName(scored.where(~enough).select(*out, F.lit(None).cast("long").alias("rank"))))
