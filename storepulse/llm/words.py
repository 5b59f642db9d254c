"""Vectorised word scanning of Arrow text columns.

A word is a maximal run of bytes other than space and the control characters tab to carriage
return. Words are found and hashed with NumPy over the raw UTF-8 buffer of many texts at once, so
the cost is a few nanoseconds a byte and memory follows the size of a slice, not of a partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_MIX = np.uint64(0xD6E8FEB86659FD93)
_JOIN = np.uint64(0xA0761D6478BD642F)


def _byte_values(lower: bool) -> np.ndarray:
    """A random 64-bit value per byte, zero for blanks; with ``lower``, A-Z share those of a-z."""
    values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[_BLANK] = 0
    if lower:
        values[65:91] = values[97:123]
    return values


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}
_FACTORS = np.empty(0, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


def _factors(n: int) -> np.ndarray:
    """An odd random factor for each of the first n places of a segment, kept between calls."""
    global _FACTORS
    if len(_FACTORS) < n:
        places = np.arange(1, max(n, 2 * len(_FACTORS), 1 << 12) + 1, dtype=np.uint64)
        _FACTORS = mix(places * _JOIN) | np.uint64(1)
    return _FACTORS


def segment_hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each start to the next one; bytes of value zero do not count.

    It sums each byte's value times the factor of its place. The factors are unrelated to each other, as sums over
    powers of one base would be equal for some long texts of two letters."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    terms = _factors(int(lengths.max()))[place]
    terms *= values[data[starts[0]:]]
    return mix(np.add.reduceat(terms, starts - starts[0]))


@dataclass
class Words:
    """Words of several texts: ``data`` holds their bytes, text i is data[text_at[i]:text_at[i+1]]
    and owns words word_at[i] to word_at[i+1], each starting at byte ``starts``."""

    data: np.ndarray
    text_at: np.ndarray
    starts: np.ndarray
    word_at: np.ndarray
    is_word: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.word_at)

    def ends(self) -> np.ndarray:
        """Byte position after each word."""
        last = self.is_word.copy()
        last[:-1] &= ~self.is_word[1:]
        inner = self.text_at[1:-1]
        inner = inner[(inner > 0) & (inner < len(last))]
        last[inner - 1] = self.is_word[inner - 1]
        return np.flatnonzero(last) + 1

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word's bytes, equal for equal words everywhere."""
        return segment_hashes(self.data, self.starts, _VALUES[lower])

    def keep(self, texts: np.ndarray) -> Words:
        """Only the texts that the mask selects."""
        if texts.all():
            return self
        lengths, counts = np.diff(self.text_at), self.counts
        bytes_kept = np.repeat(texts, lengths)
        text_at = np.concatenate(([0], np.cumsum(lengths[texts])))
        moved = np.repeat(self.text_at[:-1][texts] - text_at[:-1], counts[texts])
        return Words(self.data[bytes_kept], text_at, self.starts[np.repeat(texts, counts)] - moved,
                     np.concatenate(([0], np.cumsum(counts[texts]))), self.is_word[bytes_kept])

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.text_at) - 1), self.counts)


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string or binary column; nulls count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64, count=len(column) + 1, offset=8 * column.offset)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def scan(column: pa.Array, blank: np.ndarray = _BLANK) -> Words:
    """Find the words of every text of a column; ``blank`` tells for each byte whether it separates words."""
    data, text_at = buffers(column)
    is_word = ~blank[data]
    first = is_word.copy()
    first[1:] &= ~is_word[:-1]
    heads = text_at[:-1][text_at[:-1] < len(data)]
    first[heads] = is_word[heads]
    starts = np.flatnonzero(first)
    return Words(data, text_at, starts, np.searchsorted(starts, text_at), is_word)


def windows(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of the k consecutive words that start at each position, over the flat word list; the
    last k - 1 positions are left out. Windows that cross texts are for the caller to drop."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    done, out, power, width = 0, None, hashes, 1
    while True:
        if k & width:
            part = power[done:done + n]
            out = part if out is None else mix(out * _JOIN + part)
            done += width
        if 2 * width > k:
            return out
        power = mix(power[:-width] * _JOIN + power[width:])
        width *= 2


def window_starts(words: Words, k: int) -> np.ndarray:
    """Positions in the flat word list where k consecutive words of one text start."""
    per_text = np.maximum(words.counts - k + 1, 0)
    total = int(per_text.sum())
    shift = np.repeat(words.word_at[:-1] - (np.cumsum(per_text) - per_text), per_text)
    return np.arange(total) + shift


def within_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Make equal hashes of different texts differ."""
    return mix(hashes ^ mix(text.astype(np.uint64) + np.uint64(1)))


def repeated_values(values: np.ndarray) -> np.ndarray:
    """The distinct values that occur more than once, sorted."""
    ordered = np.sort(values)
    return np.unique(ordered[1:][ordered[1:] == ordered[:-1]])


def member(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    if not len(among):
        return np.zeros(len(values), dtype=bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``limit`` bytes of text (or one row)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = buffers(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(at, at[row] + limit, side="right")) - 1)
            yield batch.slice(row, end - row)
            row = end
