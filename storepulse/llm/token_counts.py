"""Token counts by heap-driven byte-pair merging.

Each piece of a text starts as one symbol per byte, held in a linked list. A heap holds the adjacent pairs
that can merge; the pair of lowest rank is taken out again and again, the leftmost of equals first, and its
new neighbours go into the heap. A piece of n bytes thus takes O(n log n) steps, however long it is. The
number of tokens is the number of bytes less the number of merges, so no token is ever written down.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from storepulse.llm import words as w
from storepulse.llm.bpe import split_pieces
from storepulse.llm.vocabulary import ByteLevelVocabulary, tokenizer_file

#: Counts that a Python worker remembers, for pieces of at most so many bytes; these bound its memory only.
REMEMBERED, SHORT_PIECE = 1 << 20, 64


class MergeCounter:
    """Counts the tokens of texts under one byte-level vocabulary."""

    def __init__(self, vocabulary: ByteLevelVocabulary):
        # bytes are their own symbols, all longer tokens follow
        symbol = {token: 256 + i for token, i in vocabulary.tokens.items()} | {bytes([b]): b for b in range(256)}
        self.rank: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for left, right in vocabulary.merges:
            self.rank.setdefault((symbol[left], symbol[right]), len(self.merged))
            self.merged.append(symbol[left + right])
        self.added = re.compile(b"|".join(map(re.escape, sorted(vocabulary.added, key=len, reverse=True))))
        self.known: dict[bytes, int] = {}

    def count_piece(self, piece: bytes) -> int:
        """The number of tokens of one piece."""
        rank, merged = self.rank.get, self.merged
        tokens = n = len(piece)
        symbol = list(piece)
        # the rank of the pair that starts at each symbol; a heap entry of another rank is out of date
        pair = [*map(rank, zip(symbol, piece[1:])), None]
        heap = [r << 32 | i for i, r in enumerate(pair) if r is not None]
        heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            entry = heappop(heap)
            at, best = entry & 0xFFFFFFFF, entry >> 32
            if pair[at] != best:
                continue
            gone = after[at]
            symbol[at] = new = merged[best]
            after[at] = following = after[gone]
            pair[gone] = r = None
            tokens -= 1
            if following < n:
                before[following] = at
                if (r := rank((new, symbol[following]))) is not None:
                    heappush(heap, r << 32 | at)
            pair[at] = r
            if (previous := before[at]) >= 0:
                pair[previous] = r = rank((symbol[previous], new))
                if r is not None:
                    heappush(heap, r << 32 | previous)
        return tokens

    def _count_distinct(self, pieces: list[bytes]) -> np.ndarray:
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        out = np.empty(len(pieces), dtype=np.int64)
        for i, piece in enumerate(pieces):
            if (n := known.get(piece)) is None:
                n = self.count_piece(piece)
                if len(piece) <= SHORT_PIECE:
                    known[piece] = n
            out[i] = n
        return out

    def _added_tokens(self, texts: pa.Array, text_at: np.ndarray) -> np.ndarray:
        """First byte and end of every added token in the texts."""
        if not self.added.pattern:
            return np.empty((0, 2), dtype=np.int64)
        found = [(text_at[i] + m.start(), text_at[i] + m.end())
                 for i in np.flatnonzero(pc.match_substring_regex(texts, self.added.pattern.decode()).fill_null(False))
                 for m in self.added.finditer(texts[i].as_py().encode())]
        return np.array(found, dtype=np.int64).reshape(-1, 2)

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of every text; null counts as empty. An added token inside a text is one token,
        and the text around it is cut into pieces as if it were several texts."""
        data, text_at = w.buffers(texts)
        if not len(data):
            return np.zeros(len(texts), dtype=np.int64)
        added = self._added_tokens(texts, text_at)
        cuts = split_pieces(data, np.sort(np.concatenate((text_at, added.ravel()))))
        if len(added):
            cuts = cuts[np.searchsorted(added[:, 0], cuts) == np.searchsorted(added[:, 1], cuts, side="right")]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts),
                                       [None, pa.py_buffer(np.append(cuts, len(data))), pa.py_buffer(data)]).dictionary_encode()
        counts = self._count_distinct(pieces.dictionary.to_pylist())[pieces.indices.to_numpy()]
        counts[np.searchsorted(cuts, added[:, 0])] = 1
        return np.diff(np.concatenate(([0], np.cumsum(counts)))[np.searchsorted(cuts, text_at)])


_COUNTERS: dict[bytes, MergeCounter] = {}


def counter(content: bytes) -> MergeCounter:
    """This process's counter for a vocabulary file; it lives as long as the Python worker."""
    if content not in _COUNTERS:
        _COUNTERS.clear()
        _COUNTERS[content] = MergeCounter(ByteLevelVocabulary.read(content))
    return _COUNTERS[content]


def count_tokens(docs: DataFrame, text: str = "text", tokens: str = "n_tokens", path: str | None = None) -> DataFrame:
    """Every row with the number of tokens of its text as a long column, which replaces one of the same name.

    ``path`` names a byte-level ``tokenizer.json``. Null and empty texts have no tokens, nothing is cut or
    padded, and repeated rows are counted one by one. Strings of added tokens count as these tokens."""
    file = docs.sparkSession.sparkContext.broadcast(tokenizer_file(path, "byte_bpe_50k.json"))
    kept = [c for c in docs.columns if c != tokens]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(file.value)
        for part in w.slices(batches, text):
            yield pa.RecordBatch.from_arrays([*map(part.column, kept), pa.array(own.count(part.column(text)))],
                                             names=[*kept, tokens])

    return docs.mapInArrow(run, T.StructType([*(docs.schema[c] for c in kept), T.StructField(tokens, T.LongType())]))
