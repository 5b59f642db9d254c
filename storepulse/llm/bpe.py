"""Byte-level byte-pair encoding and decoding with NumPy.

Texts are cut into pieces by the rank files' split pattern, applied to whole byte buffers at once, and
every distinct piece of a buffer is encoded once. Pieces of similar length form one padded matrix of
token ids. In each round every row merges its leftmost pair of lowest rank; ranks come from a hash
table of id pairs, and each row closes the gap, so the matrix loses a column per round and rows
without a pair left drop out.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.llm import words as w

#: The split pattern published with the rank files; split_pieces() finds the same pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = np.int32(np.iinfo(np.int32).max)
LONG_PIECE = 64
SPACE, LETTER, NUMBER, OTHER = range(4)
_PIECE_VALUES = np.random.default_rng(22).integers(1, 1 << 63, 256, dtype=np.uint64)


def rank_file(path: str | None = None) -> bytes:
    """Contents of a rank file (lines of a base64 token and its rank); by default byte_bpe_50k.tiktoken
    in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


@cache
def _character_classes() -> np.ndarray:
    """SPACE, LETTER, NUMBER or OTHER for every code point."""
    out = np.full(0x110000, OTHER, dtype=np.uint8)
    characters = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    for kind, pattern in ((SPACE, r"\p{White_Space}+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for found in regex.finditer(pattern, characters):
            first, last = ord(found[0][0]), ord(found[0][-1])
            out[first:last + 1] = kind
    return out


def _code_points(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Code points of the UTF-8 characters that start at the given bytes."""
    first = data[at].astype(np.int32)
    out = first.copy()
    for low, high, size, bits in ((0xC0, 0xE0, 2, 0x1F), (0xE0, 0xF0, 3, 0x0F), (0xF0, 0x100, 4, 0x07)):
        wide = np.flatnonzero((first >= low) & (first < high))
        value = first[wide] & bits
        for step in range(1, size):
            value = value << 6 | data[np.minimum(at[wide] + step, len(data) - 1)] & 0x3F
        out[wide] = value
    return np.minimum(out, 0x10FFFF)


def split_pieces(data: np.ndarray, text_at: np.ndarray) -> np.ndarray:
    """Bytes at which the matches of PATTERN start; together they cover every text.

    Runs of letters, numbers and other characters are pieces, each with one plain space before it.
    White space before a piece gives up its last character, and at the end of a text stays whole. An
    apostrophe that starts a piece takes the ending s, t, m, d, re, ve or ll from the letters after it."""
    if not len(data):
        return np.empty(0, dtype=np.int64)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    kind = _character_classes()[_code_points(data, at)]
    first = np.zeros(len(at) + 1, dtype=bool)
    first[np.searchsorted(at, text_at)] = True
    start = first[:-1].copy()
    start[1:] |= kind[1:] != kind[:-1]
    same_text = ~first[1:-1]
    last_space = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & same_text)
    start[last_space] = True
    start[last_space[data[at[last_space]] == 0x20] + 1] = False
    character = np.where(at < len(data), data[at], 0)
    quote = np.flatnonzero((character == 0x27) & start)
    ahead = np.zeros((2, len(quote)), dtype=np.uint8)
    for step in (1, 2):
        inside = quote + step < len(at)
        inside[inside] &= ~first[quote[inside] + step]
        if step == 2:
            inside &= ahead[0] > 0
        ahead[step - 1, inside] = character[quote[inside] + step]
    one = np.isin(ahead[0], list(b"stmd"))
    two = ((ahead[1] == ord("e")) & np.isin(ahead[0], list(b"rv"))) | ((ahead[0] == ord("l")) & (ahead[1] == ord("l")))
    start[quote[one | two] + 1] = False
    after = np.concatenate((quote[one] + 2, quote[two] + 3))
    start[after[after < len(at)]] = True
    return at[start]


class PairRanks:
    """Open-addressing hash table from a pair of token ids to the id of the merged token."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        keys = np.array([a << 32 | b for a, b in pairs], dtype=np.int64)
        ranks = np.fromiter(pairs.values(), dtype=np.int32, count=len(pairs))
        self.bits = max(4, int(4 * len(pairs) + 1).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.ranks = np.full(1 << self.bits, NO_PAIR, dtype=np.int32)
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] == -1
            _, first = np.unique(np.where(free, slot, -1 - np.arange(len(slot))), return_index=True)
            first = first[free[first]]
            self.keys[slot[first]], self.ranks[slot[first]] = keys[first], ranks[first]
            left = np.ones(len(keys), dtype=bool)
            left[first] = False
            keys, ranks, slot = keys[left], ranks[left], (slot[left] + 1) & (len(self.keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, NO_PAIR where there is none; negative ids never form a pair."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        keys[(left < 0) | (right < 0)] = -2
        slot = self._slot(keys)
        found = self.keys[slot]
        out = np.where(found == keys, self.ranks[slot], NO_PAIR)
        open_ = np.flatnonzero((found != keys) & (found != -1))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & (len(self.keys) - 1)
            found = self.keys[slot[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.ranks[slot[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return out


class BytePairCoder:
    """Encodes and decodes with the ranks of one rank file; a token's id is its rank."""

    def __init__(self, ranks: bytes):
        ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)], dtype=np.int32)
        self.pairs = PairRanks({(ids[t[:i]], ids[t[i:]]): rank for t, rank in ids.items()
                                for i in range(1, len(t)) if t[:i] in ids and t[i:] in ids})
        lengths = np.zeros(max(ids.values()) + 1, dtype=np.int64)
        for token, rank in ids.items():
            lengths[rank] = len(token)
        self.token_at = np.concatenate(([0], np.cumsum(lengths)))
        tokens = sorted(ids, key=ids.get)
        self.token_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        starts = np.cumsum([0, *map(len, tokens[:-1])])
        hashes = w.segment_hashes(self.token_bytes, starts, _PIECE_VALUES)
        order = np.argsort(hashes)
        self.whole, self.whole_ids = hashes[order], np.array(sorted(ids.values()), dtype=np.int32)[order]

    def _encode_pieces(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                       hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all pieces in some order, then each piece's place and number of ids there."""
        near = np.minimum(np.searchsorted(self.whole, hashes), len(self.whole) - 1)
        is_token = self.whole[near] == hashes
        rows, found, counts = [np.flatnonzero(is_token)], [self.whole_ids[near[is_token]]], [np.ones(is_token.sum(), int)]
        for i in np.flatnonzero(~is_token & (lengths > LONG_PIECE)):
            ids = self._merge_long(data[starts[i]:starts[i] + lengths[i]])
            rows.append([i]), found.append(ids), counts.append([len(ids)])
        width = np.where(is_token | (lengths > LONG_PIECE), 0, -(-lengths // 4) * 4)
        for most in np.unique(width[width > 0]):
            of = np.flatnonzero(width == most)
            for row, ids, count in self._merge_rows(data, starts[of], lengths[of], int(most)):
                rows.append(of[row]), found.append(ids), counts.append(count)
        rows, counts = np.concatenate(rows).astype(np.int64), np.concatenate(counts).astype(np.int64)
        at, size = np.empty(len(starts), dtype=np.int64), np.empty(len(starts), dtype=np.int64)
        at[rows], size[rows] = np.cumsum(counts) - counts, counts
        return np.concatenate(found), at, size

    def _merge_rows(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                    width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Merge pieces of at most ``width`` bytes; yields rows, their ids and their numbers of ids."""
        column = np.arange(width)
        raw = data[np.minimum(starts[:, None] + column, len(data) - 1)]
        tokens = np.where(column < lengths[:, None], self.byte_ids[raw], np.int32(-1))
        ranks = self.pairs.look_up(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(len(starts), -1)
        row = np.arange(len(starts))
        while len(row):
            each = np.arange(len(row))
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(row), dtype=np.int64)
            best = ranks[each, at] if ranks.shape[1] else np.full(len(row), NO_PAIR)
            go = best != NO_PAIR
            if not go.all():
                done = ~go
                yield row[done], tokens[done][np.arange(tokens.shape[1]) < lengths[done][:, None]], lengths[done]
                tokens, ranks, row, at, best, lengths = tokens[go], ranks[go], row[go], at[go], best[go], lengths[go]
                each = each[:len(row)]
            lengths = lengths - 1
            tokens[each, at] = best
            column = np.arange(tokens.shape[1] - 1)
            tokens = _without(tokens, column > at[:, None])
            ranks = _without(ranks, column[:-1] >= at[:, None])
            before, after = np.flatnonzero(at > 0), np.flatnonzero(at < tokens.shape[1] - 1)
            ranks[before, at[before] - 1] = self.pairs.look_up(tokens[before, at[before] - 1], best[before])
            ranks[after, at[after]] = self.pairs.look_up(best[after], tokens[after, at[after] + 1])

    def _merge_long(self, piece: np.ndarray) -> np.ndarray:
        """One row of any length. A round merges every occurrence of the lowest rank, from the left,
        up to one whose merge creates a pair of still lower rank, as single merges would."""
        tokens = self.byte_ids[piece]
        ranks = self.pairs.look_up(tokens[:-1], tokens[1:])
        while len(ranks) and (best := ranks.min()) != NO_PAIR:
            at = np.flatnonzero(ranks == best)
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
            left = np.where(at > 0, tokens[at - 1], np.int32(-1))
            left[1:][np.diff(at) == 2] = best
            right = np.where(at + 2 < len(tokens), tokens[np.minimum(at + 2, len(tokens) - 1)], np.int32(-1))
            merged = np.full(len(at), best, dtype=np.int32)
            lower = np.minimum(self.pairs.look_up(left, merged), self.pairs.look_up(merged, right)) < best
            if lower.any():
                at = at[:int(lower.argmax()) + 1]
            tokens[at] = best
            tokens, ranks = np.delete(tokens, at + 1), np.delete(ranks, at)
            now = at - np.arange(len(at))
            touched = np.unique(np.concatenate((now - 1, now)))
            touched = touched[(touched >= 0) & (touched < len(ranks))]
            ranks[touched] = self.pairs.look_up(tokens[touched], tokens[touched + 1])
        return tokens

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and each text's place in them; null counts as empty."""
        data, text_at = w.buffers(texts)
        starts = split_pieces(data, text_at)
        if not len(starts):
            return np.empty(0, dtype=np.int32), np.zeros(len(text_at), dtype=np.int64)
        lengths = np.diff(starts, append=len(data))
        hashes, first, piece = np.unique(w.segment_hashes(data, starts, _PIECE_VALUES), return_index=True,
                                         return_inverse=True)
        ids, at, size = self._encode_pieces(data, starts[first], lengths[first], hashes)
        ends = np.concatenate(([0], np.cumsum(size[piece])))
        return gather(ids, at[piece], size[piece]), ends[np.searchsorted(starts, text_at)]

    def decode(self, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all id lists one after the other, and each list's place in them."""
        ids = ids.astype(np.int64)
        lengths = self.token_at[ids + 1] - self.token_at[ids]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        return gather(self.token_bytes, self.token_at[ids], lengths), ends[at]


def _without(matrix: np.ndarray, past: np.ndarray) -> np.ndarray:
    """The matrix with one column less: each row moves up by one where ``past`` is set."""
    return np.where(past, matrix[:, 1:], matrix[:, :-1])


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """values[start:start + length] of every pair, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(total)]


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    keep = [i for i, c in enumerate(batch.schema.names) if c != name]
    return pa.RecordBatch.from_arrays([*(batch.column(i) for i in keep), values],
                                      names=[*(batch.schema.names[i] for i in keep), name])


def _schema_with(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*(f for f in df.schema.fields if f.name != name), T.StructField(name, kind)])


def shared_ranks(spark: SparkSession, path: str | None = None):
    """The rank file (under a few MB) as a broadcast, so that tasks need no file of their own."""
    return spark.sparkContext.broadcast(rank_file(path))


_CODERS: dict[bytes, BytePairCoder] = {}


def coder(ranks: bytes) -> BytePairCoder:
    """This process's coder for a rank file; it lives as long as the Python worker."""
    if ranks not in _CODERS:
        _CODERS.clear()
        _CODERS[ranks] = BytePairCoder(ranks)
    return _CODERS[ranks]


def encode_texts(docs: DataFrame, text: str = "text", ids: str = "ids", path: str | None = None) -> DataFrame:
    """Every row with its text's token ids as an array column, which replaces one of the same name.

    Null and empty texts give an empty array; no special tokens are added or recognised."""
    ranks = shared_ranks(docs.sparkSession, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(ranks.value)
        for part in w.slices(batches, text):
            flat, at = own.encode(part.column(text))
            yield _with_column(part, ids, pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(flat)))

    return docs.mapInArrow(run, _schema_with(docs, ids, T.ArrayType(T.IntegerType())))


def decode_ids(docs: DataFrame, ids: str = "ids", decoded: str = "decoded", path: str | None = None) -> DataFrame:
    """Every row with the bytes that its token ids stand for; a null list gives no bytes, and ids
    outside the vocabulary fail the job."""
    ranks = shared_ranks(docs.sparkSession, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(ranks.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                lists = part.column(ids)
                counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                flat = lists.flatten().to_numpy(zero_copy_only=False)
                data, at = own.decode(flat, np.concatenate(([0], np.cumsum(counts))))
                yield _with_column(part, decoded, pa.Array.from_buffers(
                    pa.binary(), len(part), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)]))

    return docs.mapInArrow(run, _schema_with(docs, decoded, T.BinaryType()))


def with_digests(coded: DataFrame, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add n_tokens and SHA-256 digests of the ids (decimal, joined by spaces) and decoded bytes."""
    return coded.withColumns({
        "n_tokens": F.size(ids).cast("long"),
        "ids_sha256": F.sha2(F.array_join(F.col(ids).cast("array<string>"), " "), 256),
        "decoded_sha256": F.sha2(F.col(decoded), 256),
    })
