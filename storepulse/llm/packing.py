"""Packing token lists into rows of fixed length by best-fit decreasing.

Documents are buffered until a pool holds enough tokens. Lists longer than a row are cut into full
rows and a rest, so nothing is lost. The pieces of a pool are then placed from longest to shortest,
each into the row with the least room that still holds it; a segment tree over capacities finds that
row in a few steps. Memory follows the pool, not the partition, and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from storepulse.llm.bpe import gather

PACKED = ("row_ids binary, n_tokens int, cu_seqlens array<int>, positions binary, doc_ids array<{key}>, "
          "doc_offsets array<long>")


class Capacities:
    """Multiset of the room left in open rows; finds the least room of at least a given size."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.tree = [0] * (2 * self.size)

    def add(self, room: int, times: int = 1) -> None:
        i = room + self.size
        while i:
            self.tree[i] += times
            i >>= 1

    def fit(self, need: int) -> int | None:
        tree, i = self.tree, need + self.size
        if not tree[i]:
            while i > 1 and (i & 1 or not tree[i + 1]):
                i >>= 1
            if i <= 1:
                return None
            i += 1
            while i < self.size:
                i *= 2
                if not tree[i]:
                    i += 1
        return i - self.size


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The row of every piece; rows are numbered from 0. No piece may exceed the capacity."""
    rows = np.zeros(len(lengths), dtype=np.int64)
    rooms, open_rows, n_rows = Capacities(capacity), [[] for _ in range(capacity + 1)], 0
    for i in np.argsort(-lengths, kind="stable"):
        need = int(lengths[i])
        room = rooms.fit(need)
        if room is None:
            row, room, n_rows = n_rows, capacity, n_rows + 1
        else:
            row = open_rows[room].pop()
            rooms.add(room, -1)
        rows[i] = row
        if room > need:
            open_rows[room - need].append(row)
            rooms.add(room - need)
    return rows


def _lists(flat: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.array(flat))


def _blobs(matrix: np.ndarray) -> pa.Array:
    at = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1] * matrix.itemsize
    return pa.Array.from_buffers(pa.binary(), len(matrix), [None, pa.py_buffer(at), pa.py_buffer(matrix)])


def pack_pool(keys: pa.Array, flat: np.ndarray, counts: np.ndarray, capacity: int, dtype: str,
              pad: int) -> pa.RecordBatch:
    """Pack the token lists of one pool."""
    pieces = -(-counts // capacity)
    doc = np.repeat(np.arange(len(counts)), pieces)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    lengths = np.minimum(counts[doc] - nth * capacity, capacity)
    row = best_fit_decreasing(lengths, capacity)
    order = np.argsort(row, kind="stable")
    doc, offset, lengths, row = doc[order], nth[order] * capacity, lengths[order], row[order]
    in_row = np.bincount(row)
    used = np.bincount(row, weights=lengths).astype(np.int64)
    n_rows = len(in_row)
    tokens = gather(flat, (np.cumsum(counts) - counts)[doc] + offset, lengths)
    filled = np.arange(capacity) < used[:, None]
    ids = np.full((n_rows, capacity), pad, dtype=dtype)
    ids[filled] = tokens
    starts = np.cumsum(lengths) - lengths
    positions = np.zeros((n_rows, capacity), dtype=dtype)
    positions[filled] = np.arange(len(tokens)) - np.repeat(starts, lengths)
    row_starts = np.repeat(np.cumsum(used) - used, in_row)
    bounds = np.zeros(len(row) + n_rows, dtype=np.int32)
    bounds[np.arange(len(row)) + row + 1] = starts + lengths - row_starts
    return pa.RecordBatch.from_arrays(
        [_blobs(ids), pa.array(used, pa.int32()), _lists(bounds, in_row + 1), _blobs(positions),
         pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(in_row))), pa.int32()), keys.take(pa.array(doc))),
         _lists(offset, in_row)],
        names=["row_ids", "n_tokens", "cu_seqlens", "positions", "doc_ids", "doc_offsets"])


def pack_tokens(coded: DataFrame, key: str = "doc_id", ids: str = "ids", capacity: int = 2048,
                pool_tokens: int = 2_000_000, dtype: str = "uint16", pad: int = 0) -> DataFrame:
    """Token lists packed into rows of ``capacity`` ids.

    Per row: ``row_ids`` and ``positions`` (little-endian matrices rows of ``dtype``; positions start
    again at 0 with every segment), ``n_tokens`` without padding, ``cu_seqlens`` (segment bounds from
    0), and per segment the document and the offset of its first token there. Null and empty lists
    take no room. Null and repeated keys are kept as they are; other columns are ignored. An id
    that ``dtype`` can't hold fails the job."""
    largest = min(np.iinfo(dtype).max, np.iinfo(np.int32).max)
    if capacity - 1 > largest:
        raise ValueError(f"positions up to {capacity - 1} don't fit {dtype}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, lists, counts, held = [], [], [], 0
        for batch in batches:
            n = batch.column(1).value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            flat = batch.column(1).flatten().to_numpy(zero_copy_only=False)
            if len(flat) and (flat.max() > largest or flat.min() < 0):
                raise ValueError(f"a token id doesn't fit {dtype}")
            ends = np.cumsum(n)
            done = 0
            while done < len(n):
                room = pool_tokens - held + (ends[done - 1] if done else 0)
                stop = max(done + 1, int(np.searchsorted(ends, room, side="right")))
                first = ends[done - 1] if done else 0
                keys.append(batch.column(0).slice(done, stop - done))
                lists.append(flat[first:ends[stop - 1]].astype(dtype))
                counts.append(n[done:stop])
                held += int(ends[stop - 1] - first)
                done = stop
                if held >= pool_tokens or done < len(n):
                    yield pack_pool(pa.concat_arrays(keys), np.concatenate(lists), np.concatenate(counts), capacity, dtype, pad)
                    keys, lists, counts, held = [], [], [], 0
        if held:
            yield pack_pool(pa.concat_arrays(keys), np.concatenate(lists), np.concatenate(counts), capacity, dtype, pad)

    return coded.select(key, ids).mapInArrow(run, PACKED.format(key=coded.schema[key].dataType.simpleString()))
