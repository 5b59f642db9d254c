"""Alignment of the tokens that two tokenizers make of the same texts.

Tokenizer A is a byte-level BPE, tokenizer B a sentence-piece BPE that puts a space before each text. Bytes where a
token of both ends are cuts; the tokens between two cuts form a group.

Very long texts are cut into byte ranges that different tasks encode. Each tokenizer is cut at the next place where
its own tokens surely end, so the two cuts may lie apart. Such a range is a fragment: an open prefix of tokens up to
its first cut, closed groups, and an open suffix of tokens behind its last cut. Two neighbouring fragments make one:
the suffix of the first and the prefix of the second close to groups. This is associative, so the fragments of a text
are put together in a tree over Spark tasks, ``FAN_IN`` at a time.

Two tokens are linked if they share a byte. Within a group each byte at which a token ends gives one link, that of
the tokens which cover it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm import words as w
from storepulse.llm.bpe import BytePairCoder, gather
from storepulse.llm.vocabulary import ByteLevelVocabulary, tokenizer_file
from storepulse.session import materialise

RANGE_BYTES = 1 << 16
FAN_IN = 16
#: Links that make up more than this part of all are looked up in a broadcast; there can't be more of them.
FREQUENT_LINKS = 200_000

_LINKS = "array<struct<a:int,b:int,n:int>>"
_FRAGMENT = ("row long, part long, exact boolean, closed boolean, n_a long, n_b long, n_groups long, "
             f"prefix array<long>, groups string, suffix array<long>, links {_LINKS}")


#: A token of A surely ends behind the last of some letters or digits, one of B before the first of some spaces.
_END_OF_A, _END_OF_B = regex.compile(r"\p{L}(?=\P{L})|\p{N}(?=\P{N})"), regex.compile(r"[^ ](?= )")


def offsets(ends: np.ndarray) -> pa.Buffer:
    """Ends of lists or strings as Arrow offsets."""
    if len(ends) and ends[-1] > np.iinfo(np.int32).max:
        raise OverflowError("the tokens of one text exceed 2 GB")
    return pa.py_buffer(np.concatenate(([0], ends)).astype(np.int32))


class PieceCoder:
    """Encodes with a sentence-piece model. No piece has a space behind another character, so texts fall into units
    that start at the first of some spaces, and every distinct unit is encoded once."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size, self.space = self.model.get_piece_size(), self.model.piece_to_id("▁")
        pieces = [self._bytes_of(i) for i in range(size)]
        if any(b" " in piece.lstrip(b" ") for piece in pieces):
            raise ValueError("pieces with inner spaces are not supported")
        self.lengths = np.array([*map(len, pieces)], dtype=np.int64)
        self.content = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        self.at = np.cumsum(self.lengths) - self.lengths

    def _bytes_of(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts, which start with a space, one after the other; each text's place in them; and whether
        the pieces of each text hold just its bytes."""
        data, text_at = w.buffers(texts)
        if not len(data):
            return np.empty(0, dtype=np.int64), np.zeros(len(text_at), dtype=np.int64), np.ones(len(texts), dtype=bool)
        first = data == 0x20
        first[1:] &= data[:-1] != 0x20
        first[text_at[:-1][np.diff(text_at) > 0]] = True
        starts = np.flatnonzero(first)
        units = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(np.append(starts, len(data))),
                                                                       pa.py_buffer(data)]).dictionary_encode()
        # the model adds the first space itself, but not to an empty text
        found = [ids or [self.space] for ids in self.model.encode([unit[1:] for unit in units.dictionary.to_pylist()], num_threads=1)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((i for unit in found for i in unit), np.int64, int(counts.sum()))
        exact = self._same_bytes(ids, counts, units.dictionary)
        unit = units.indices.to_numpy()
        at = np.concatenate(([0], np.cumsum(counts[unit])))[np.searchsorted(starts, text_at)]
        wrong = np.concatenate(([0], np.cumsum(~exact[unit])))[np.searchsorted(starts, text_at)]
        return gather(ids, (np.cumsum(counts) - counts)[unit], counts[unit]), at, np.diff(wrong) == 0

    def _same_bytes(self, ids: np.ndarray, counts: np.ndarray, units: pa.Array) -> np.ndarray:
        data, at = w.buffers(units)
        ends = np.concatenate(([0], np.cumsum(self.lengths[ids])))[np.concatenate(([0], np.cumsum(counts)))]
        exact = np.diff(ends) == np.diff(at)
        same = np.flatnonzero(exact)
        lengths = np.diff(at)[same]
        differs = (gather(gather(self.content, self.at[ids], self.lengths[ids]), ends[same], lengths)
                   != gather(data, at[same], lengths))
        exact[same[np.searchsorted(np.cumsum(lengths), np.flatnonzero(differs), side="right")]] = False
        return exact


class Aligner:
    """Both tokenizers, and the fragments of texts under them."""

    def __init__(self, a: bytes, b: bytes):
        self.a, self.b = BytePairCoder(ByteLevelVocabulary.read(a).ranks()), PieceCoder(b)
        self.a_lengths = np.diff(self.a.token_at)
        # every id in decimal digits and room for a separator
        digits = [b"%d," % i for i in range(max(len(self.a_lengths), len(self.b.lengths)))]
        self.digits, self.width = np.frombuffer(b"".join(digits), dtype=np.uint8), np.array([*map(len, digits)])
        self.digits_at = np.cumsum(self.width) - self.width

    def encode(self, a_texts: pa.Array, b_texts: pa.Array, a_from: np.ndarray, b_from: np.ndarray,
               row: np.ndarray, part: np.ndarray) -> pa.RecordBatch:
        """The fragment of each row, whose texts begin at the given bytes of a whole text."""
        a, a_at = self.a.encode(a_texts)
        b, b_at, exact = self.b.encode(b_texts)
        a_text, b_text = (np.repeat(np.arange(len(row)), np.diff(at)) for at in (a_at, b_at))
        a, a_text, b, b_text = a[exact[a_text]], a_text[exact[a_text]], b[exact[b_text]], b_text[exact[b_text]]
        return self.fragments(row, part, exact, part == 0, a, self._ends(self.a_lengths[a], a_text, a_from), a_text,
                              b, self._ends(self.b.lengths[b], b_text, b_from), b_text)

    @staticmethod
    def _ends(lengths: np.ndarray, text: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """The byte after each token, counted from the start of its whole text."""
        ends = np.cumsum(lengths)
        return ends - np.concatenate(([0], ends))[np.searchsorted(text, np.arange(len(begin)))][text] + begin[text]

    def fragments(self, row: np.ndarray, part: np.ndarray, exact: np.ndarray, from_cut: np.ndarray,
                  a: np.ndarray, a_ends: np.ndarray, a_text: np.ndarray,
                  b: np.ndarray, b_ends: np.ndarray, b_text: np.ndarray) -> pa.RecordBatch:
        """A fragment per row from the tokens of both sides; ``from_cut`` tells whether they follow a cut."""
        n = len(row)
        # lay the texts side by side on one line of bytes, with a free byte before each
        low, high = np.full(n, np.iinfo(np.int64).max), np.zeros(n, dtype=np.int64)
        for ends, text in ((a_ends, a_text), (b_ends, b_text)):
            heads = np.flatnonzero(np.diff(text, prepend=-1))
            low[text[heads]] = np.minimum(low[text[heads]], ends[heads])
            last = np.flatnonzero(np.diff(text, append=n))
            high[text[last]] = np.maximum(high[text[last]], ends[last])
        size = np.maximum(high - low + 2, 1)
        base = np.cumsum(size) - size
        a_line, b_line = (ends - low[text] + base[text] + 1 for ends, text in ((a_ends, a_text), (b_ends, b_text)))
        ends_a, ends_b = np.zeros((2, int(size.sum()) + 1), dtype=bool)
        ends_a[a_line], ends_b[b_line] = True, True
        cut = ends_a & ends_b
        cuts = np.flatnonzero(cut)
        cut_at = np.searchsorted(cuts, np.append(base, size.sum()))
        some = np.diff(cut_at) > 0
        closed = some | from_cut
        opened, shut = base.copy(), base.copy()
        opened[some & ~from_cut] = cuts[cut_at[:-1][some & ~from_cut]]
        shut[some] = cuts[cut_at[1:][some] - 1]
        opened[~closed] = shut[~closed] = (base + size)[~closed]
        inside = lambda line, text: (line > opened[text]) & (line <= shut[text])
        of = lambda line: np.searchsorted(base, line, side="right") - 1
        before_a, before_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
        groups, group_ends = self._text(a, b, a_line, b_line, cut, inside(a_line, a_text), inside(b_line, b_text),
                                        a_text, b_text, before_a, before_b, cuts, n)
        line = np.flatnonzero(ends_a | ends_b)
        text = of(line)
        line, text = line[inside(line, text)], text[inside(line, text)]
        n_a, n_b = np.bincount(a_text, minlength=n), np.bincount(b_text, minlength=n)
        prefix = self._open(a, a_ends, a_text, b, b_ends, b_text, a_line <= opened[a_text], b_line <= opened[b_text], n)
        suffix = self._open(a, a_ends, a_text, b, b_ends, b_text, a_line > shut[a_text], b_line > shut[b_text], n)
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, (row, part, exact, closed, n_a, n_b, np.diff(cut_at) - (some & ~from_cut))), prefix,
             pa.Array.from_buffers(pa.string(), n, [None, offsets(group_ends), pa.py_buffer(groups)]), suffix,
             self._links(a[before_a[line]].astype(np.int64), b[before_b[line]].astype(np.int64), text, n)],
            names=[field.split(" ")[0] for field in _FRAGMENT.split(", ")])

    def _text(self, a, b, a_line, b_line, cut, a_in, b_in, a_text, b_text, before_a, before_b, cuts, n):
        """The closed groups of every row as text: ids by commas, a bar between the sides, semicolons between groups."""
        group_a, group_b = np.searchsorted(cuts, a_line[a_in]), np.searchsorted(cuts, b_line[b_in])
        # a token of A stands behind the tokens of B in earlier groups, one of B behind those of A up to its own group
        all_a, all_b = before_a[cuts] + 1, np.concatenate(([0], before_b[cuts] + 1))
        place = np.concatenate((np.flatnonzero(a_in) + all_b[group_a], np.flatnonzero(b_in) + all_a[group_b]))
        order = np.argsort(place, kind="stable")
        ids = np.concatenate((a[a_in], b[b_in]))[order]
        text = np.concatenate((a_text[a_in], b_text[b_in]))[order]
        mark = np.concatenate((np.where(cut[a_line[a_in]], ord("|"), ord(",")), np.where(cut[b_line[b_in]], ord(";"), ord(","))))[order]
        width = self.width[ids]
        last = np.flatnonzero(np.diff(text, append=n))
        out = gather(self.digits, self.digits_at[ids], width)
        ends = np.cumsum(width)
        out[ends - 1] = mark
        keep = np.ones(len(out), dtype=bool)
        keep[ends[last] - 1] = False
        width[last] -= 1
        return out[keep], np.cumsum(np.bincount(text, width, minlength=n).astype(np.int64))

    @staticmethod
    def _open(a, a_ends, a_text, b, b_ends, b_text, a_in, b_in, n) -> pa.ListArray:
        """Tokens that may still become part of a group, each packed as end, side and id."""
        if not a_in.any() and not b_in.any():
            return pa.Array.from_buffers(pa.list_(pa.int64()), n, [None, offsets(np.zeros(n))], children=[pa.array([], pa.int64())])
        packed = np.concatenate((a_ends[a_in] << 25 | a[a_in], b_ends[b_in] << 25 | 1 << 24 | b[b_in]))
        text = np.concatenate((a_text[a_in], b_text[b_in]))
        order = np.argsort(text, kind="stable")
        return pa.Array.from_buffers(pa.list_(pa.int64()), n, [None, offsets(np.cumsum(np.bincount(text, minlength=n)))],
                                     children=[pa.array(packed[order])])

    def _links(self, a: np.ndarray, b: np.ndarray, text: np.ndarray, n: int) -> pa.ListArray:
        """Each row's distinct links (a, b, n), n times each."""
        of_b = len(self.b.lengths)
        keys = np.sort((text * len(self.a_lengths) + a) * of_b + b)
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        text, pair = np.divmod(keys[first], len(self.a_lengths) * of_b)
        values = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (pair // of_b, pair % of_b, np.diff(first, append=len(keys)))],
                                            names=["a", "b", "n"])
        return pa.Array.from_buffers(pa.list_(values.type), n, [None, offsets(np.cumsum(np.bincount(text, minlength=n)))],
                                     children=[values])

    def join(self, fragments: pa.Table) -> pa.Table:
        """One fragment from neighbouring ones of a text; it takes the place of the first."""
        fragments = fragments.sort_by("part")
        links = [pa.Table.from_struct_array(fragments.column("links").combine_chunks().flatten())]
        total, *others = fragments.drop_columns("links").to_pylist()
        for more in others:
            held = total["suffix" if total["closed"] else "prefix"] + more["prefix"]
            middle, found = self._from_open(held, total["closed"])
            links.append(found)
            pieces = (total, middle, more)
            total = {"row": total["row"], "part": total["part"], "exact": total["exact"] and more["exact"],
                     "closed": middle["closed"], "n_a": total["n_a"] + more["n_a"], "n_b": total["n_b"] + more["n_b"],
                     "n_groups": sum(x["n_groups"] for x in pieces),
                     "prefix": total["prefix"] if total["closed"] else middle["prefix"],
                     "groups": ";".join(x["groups"] for x in pieces if x["groups"]),
                     "suffix": more["suffix"] if more["closed"] else middle["suffix"]}
        together = pa.concat_tables(links).group_by(["a", "b"]).aggregate([("n", "sum")]).rename_columns(["a", "b", "n"]).to_pylist()
        return pa.Table.from_pylist([total | {"links": together}], schema=fragments.schema)

    def _from_open(self, packed: list[int], from_cut: bool) -> tuple[dict, pa.Table]:
        """The fragment that open tokens make, and its links apart."""
        tokens = np.array(packed, dtype=np.int64)
        of_b = tokens >> 24 & 1 == 1
        ids, ends, zero = tokens & (1 << 24) - 1, tokens >> 25, np.zeros(1, dtype=np.int64)
        side = lambda which: (ids[which], ends[which], np.zeros(int(which.sum()), dtype=np.int64))
        found = pa.Table.from_batches([self.fragments(zero, zero, zero == 0, np.array([from_cut]), *side(~of_b), *side(of_b))])
        return found.drop_columns("links").to_pylist()[0], pa.Table.from_struct_array(found.column("links").combine_chunks().flatten())


_ALIGNERS: dict[tuple[bytes, bytes], Aligner] = {}


def aligner(a: bytes, b: bytes) -> Aligner:
    """This process's aligner for two tokenizer files; it lives as long as the Python worker."""
    if (a, b) not in _ALIGNERS:
        _ALIGNERS.clear()
        _ALIGNERS[a, b] = Aligner(a, b)
    return _ALIGNERS[a, b]


def byte_ranges(text: str, size: int) -> Iterator[tuple[str, str]]:
    """What each tokenizer gets of every ``size`` characters of a text."""
    cuts = [0, 0]
    for border in range(size, len(text) + size, size):
        ends = [cut if cut >= border else found.end() if (found := end.search(text, border - 1)) else len(text)
                for cut, end in zip(cuts, (_END_OF_A, _END_OF_B), strict=True)]
        yield text[cuts[0]:ends[0]], text[cuts[1]:ends[1]]
        cuts = ends


def _cut_texts(texts: DataFrame) -> DataFrame:
    """Rows (row, part, a, b, a_from, b_from) for the ranges of each text."""
    size = RANGE_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column("row"), batch.column("text"), strict=True):
                a, b = zip(*byte_ranges(text.as_py(), size), strict=True)
                begins = ([0, *np.cumsum([len(x.encode()) for x in side])[:-1].tolist()] for side in (a, b))
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, ([row.as_py()] * len(a), range(len(a)), a, b, *begins))],
                    names=["row", "part", "a", "b", "a_from", "b_from"])

    return texts.mapInArrow(run, "row long, part long, a string, b string, a_from long, b_from long")


def align_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", a: str | None = None,
                b: str | None = None) -> DataFrame:
    """Rows (key, n_a, n_b, n_groups, n_links, groups, links), one per document.

    ``a`` names a byte-level ``tokenizer.json`` and ``b`` a sentence-piece model. Both encode a space and the text,
    without special tokens. ``groups`` is like ``a1,a2|b1;a3|b2,b3``, and ``links`` holds each pair of ids that share
    a byte with its number of times. Null and empty texts have no tokens, and neither have texts whose tokens don't
    hold the text's own bytes. Repeated rows and null keys are aligned one by one."""
    context = docs.sparkSession.sparkContext
    files = context.broadcast((tokenizer_file(a, "byte_bpe_50k.json"), tokenizer_file(b, "piece_bpe_32k.model")))
    rows = docs.select(F.col(key).alias("key"), F.when(F.col(text) != "", F.concat(F.lit(" "), text)).alias("text"))
    is_long = F.coalesce(F.octet_length("text"), F.lit(0)) > RANGE_BYTES
    key_type = rows.schema["key"].dataType.simpleString()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(*files.value)
        for part in w.slices(batches):
            texts, zeros = part.column("text"), np.zeros(part.num_rows, dtype=np.int64)
            found = own.encode(texts, texts, zeros, zeros, zeros, zeros)
            yield pa.RecordBatch.from_arrays([part.column("key"), *found.columns], names=["key", *found.schema.names])

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(*files.value)
        for part in w.slices(batches, "a"):
            yield own.encode(part.column("a"), part.column("b"), *(part.column(c).to_numpy() for c in ("a_from", "b_from", "row", "part")))

    short = rows.where(~is_long).mapInArrow(whole, f"key {key_type}, {_FRAGMENT}")
    long = materialise(rows.where(is_long).withColumn("row", F.monotonically_increasing_id()), "long-texts")
    cut = materialise(_cut_texts(long.select("row", "text")), "text-ranges")
    last = cut.agg(F.max("part")).first()[0] or 0
    fragments = cut.repartition("row", "part").mapInArrow(ranges, _FRAGMENT)
    span = 1
    while span <= last:
        span *= FAN_IN
        fragments = (fragments.groupBy("row", F.floor(F.col("part") / span).alias("under"))
                     .applyInArrow(lambda table: aligner(*files.value).join(table), _FRAGMENT))
    joined = long.select("row", "key").join(fragments, "row")
    has = lambda column, without: F.when(F.col("exact"), F.col(column)).otherwise(without).alias(column)
    return (short.unionByName(joined)
            .select(F.col("key").alias(key), "n_a", "n_b", has("n_groups", F.lit(0)), has("groups", F.lit("")),
                    has("links", F.array().cast(_LINKS)), "exact")
            .select(key, has("n_a", F.lit(0)), has("n_b", F.lit(0)), "n_groups",
                    F.aggregate("links", F.lit(0).cast("long"), lambda n, link: n + link["n"]).alias("n_links"), "groups", "links"))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` with n_best and count_sum in place of its links.

    A link counts as often as all texts together hold its pair of ids. ``n_best`` is the number of links that no
    other pair with the same id of B outnumbers, and ``count_sum`` the sum of all counts. Pairs of which there are
    more than a ``FREQUENT_LINKS``th of all links, and so fewer than that number, are broadcast; the rows of any other pair are few
    enough for one task."""
    rows = materialise(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    each = rows.select("row", F.inline("links"))
    counts = each.groupBy("a", "b").agg(F.sum("n").alias("times"))
    highest = counts.groupBy("b").agg(F.max("times").alias("most"))
    counts = materialise(counts.join(highest, "b").select("a", "b", "times", (F.col("times") == F.col("most")).alias("best")), "link-counts")
    total = counts.agg(F.sum("times")).first()[0] or 0
    frequent = F.broadcast(counts.where(F.col("times") > total / FREQUENT_LINKS))
    known = each.join(frequent, ["a", "b"]).unionByName(
        each.join(frequent.select("a", "b"), ["a", "b"], "left_anti").join(counts, ["a", "b"]))
    sums = known.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                                    F.sum(F.col("n") * F.col("times")).alias("count_sum"))
    return rows.drop("links").join(sums, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])
