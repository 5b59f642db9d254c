"""MurmurHash3 x86 32-bit over UTF-8 text, as a vectorised (Arrow-batched) column function.

Spark's built-in ``hash`` uses a different seed and tail handling, so feature ids that must
match other systems need the standard algorithm.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

_C1, _C2, _MASK = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF


def _rotl(x: int, r: int) -> int:
    return ((x << r) | (x >> (32 - r))) & _MASK


def murmur3_32(data: bytes, seed: int = 0) -> int:
    """Standard MurmurHash3 x86_32 of ``data``, as an unsigned 32-bit integer."""
    h = seed & _MASK
    n = len(data)
    nblocks = n // 4
    for i in range(nblocks):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * _C1) & _MASK
        k = _rotl(k, 15)
        k = (k * _C2) & _MASK
        h ^= k
        h = _rotl(h, 13)
        h = (h * 5 + 0xE6546B64) & _MASK
    tail = data[4 * nblocks:]
    k = 0
    if len(tail) >= 3:
        k ^= tail[2] << 16
    if len(tail) >= 2:
        k ^= tail[1] << 8
    if len(tail) >= 1:
        k ^= tail[0]
        k = (k * _C1) & _MASK
        k = _rotl(k, 15)
        k = (k * _C2) & _MASK
        h ^= k
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & _MASK
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & _MASK
    h ^= h >> 16
    return h


def _scramble(k: np.ndarray) -> np.ndarray:
    k = k * np.uint32(_C1)
    return (k << np.uint32(15) | k >> np.uint32(17)) * np.uint32(_C2)


def murmur3_32_texts(texts: pa.Array, seed: int = 0) -> np.ndarray:
    """:func:`murmur3_32` of every text in an Arrow column, all texts at once; nulls hash like empty texts.

    Texts are put in order of length, so those that have an ith word of four bytes come first, and step i mixes the
    ith words of all of them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if offsets else np.zeros(1, np.int64)
    order = np.argsort(ends[:-1] - ends[1:], kind="stable")
    start, size = ends[:-1][order], np.diff(ends)[order]
    data = np.frombuffer(data or b"", np.uint8)
    words = size // 4
    longer = np.searchsorted(-words, -np.arange(words.max(initial=0)))  # how many texts have an ith word
    h = np.full(len(size), seed & _MASK, np.uint32)
    for i, n in enumerate(longer):
        k = np.zeros(n, np.uint32)
        for byte in range(4):
            k |= data[start[:n] + 4 * i + byte].astype(np.uint32) << np.uint32(8 * byte)
        k = h[:n] ^ _scramble(k)
        h[:n] = (k << np.uint32(13) | k >> np.uint32(19)) * np.uint32(5) + np.uint32(0xE6546B64)
    k = np.zeros(len(size), np.uint32)
    for byte in range(3):
        has = size % 4 > byte
        k[has] |= data[start[has] + 4 * words[has] + byte].astype(np.uint32) << np.uint32(8 * byte)
    h ^= _scramble(k) ^ size.astype(np.uint32)
    h = (h ^ h >> np.uint32(16)) * np.uint32(0x85EBCA6B)
    h = (h ^ h >> np.uint32(13)) * np.uint32(0xC2B2AE35)
    out = np.empty_like(h)
    out[order] = h ^ h >> np.uint32(16)
    return out


@F.arrow_udf(T.IntegerType())
def feature_id(text: pa.Array) -> pa.Array:
    """Low 31 bits of MurmurHash3 x86_32 (seed 0) of the UTF-8 text; null stays null."""
    ids = (murmur3_32_texts(text) & np.uint32(0x7FFFFFFF)).astype(np.int32)
    return pa.array(ids, pa.int32(), mask=text.is_null().to_numpy(zero_copy_only=False))
