"""Token counts, token alignment and importance draws against public libraries and plain Python."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from storepulse.llm import alignment, resampling, token_counts
from storepulse.llm.vocabulary import byte_symbols, tokenizer_file

from . import plain

# all texts here are made up for the tests
ODD = [None, "", " ", "  two", "a▁b", "▁", "x\n\n y　z", "a\x00b", "é́①", "<s> </s><unk>", "a<|endoftext|>b",
       "<|endoftext|><|endoftext|>  x", "<|endoftext|", "'s 't don't", "tail  ", "ab" * 3000, "日本語テキスト" * 30]


def _texts(n, seed=3):
    rnd = random.Random(seed)
    return ODD + ["".join(rnd.choice("ab 'sé\n.,1日 ") for _ in range(rnd.randrange(1, 600))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash", 7) for i, text in enumerate(_texts(150))]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, row int").repartition(3).cache()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_counts_equal_the_library(docs, library):
    rows = token_counts.count_tokens(docs).collect()
    assert len(rows) == docs.count() and rows[0].row == 7
    for r in rows:
        assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids), r.text
    assert token_counts.count_tokens(docs.limit(0)).count() == 0


def test_long_pieces_are_counted_whole(library):
    counter = token_counts.counter(tokenizer_file(None, "byte_bpe_50k.json"))
    rnd = random.Random(5)
    for letters, n in (("a", 4001), ("abe", 3000), ("=", 2500)):
        piece = "".join(rnd.choice(letters) for _ in range(n))
        assert counter.count_piece(piece.encode()) == len(library.encode(piece).ids)


def test_settings_that_change_tokens_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.ByteLevelVocabulary.read(tokenizer_file(None, "word_bpe_49k.json"))


def _encoder():
    a = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    symbols = byte_symbols()
    b_bytes = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    def encode(text):
        if not text:
            return None
        of_a = [(i, bytes(symbols[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        of_b = [(i, b_bytes(i)) for i in b.encode(text)]
        same = all(b"".join(x for _, x in side) == (" " + text).encode() for side in (of_a, of_b))
        return (of_a, of_b) if same else None
    return encode


@pytest.mark.parametrize("range_bytes", [alignment.RANGE_BYTES, 40, 9])
def test_alignment_is_the_same_however_texts_are_cut(docs, monkeypatch, range_bytes):
    monkeypatch.setattr(alignment, "RANGE_BYTES", range_bytes)
    monkeypatch.setattr(alignment, "FAN_IN", 3 if range_bytes < 100 else alignment.FAN_IN)
    aligned = alignment.align_texts(docs).withColumn("text", F.col("groups")).drop("groups")
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.text, r.n_links, r.n_best, r.count_sum)
           for r in alignment.with_link_counts(aligned).collect()}
    assert got == plain.aligned([(r.doc_id, r.text) for r in docs.collect()], _encoder())


def test_rare_links_are_counted_without_the_broadcast(docs, monkeypatch):
    aligned = alignment.align_texts(docs)
    want = sorted(map(str, alignment.with_link_counts(aligned).collect()))
    monkeypatch.setattr(alignment, "FREQUENT_LINKS", 50)
    assert sorted(map(str, alignment.with_link_counts(aligned).collect())) == want


def test_checksums_of_joined_bytes():
    rnd = np.random.default_rng(1)
    parts = [rnd.integers(0, 256, n, dtype=np.uint8).tobytes() for n in (0, 1, 5, 31, 32, 33, 700, 5000)]
    crc = lambda x: resampling.zlib.crc32(x)
    moved = resampling.ChecksumShift().move(np.full(len(parts), crc(b"start"), dtype=np.uint32), np.array([*map(len, parts)]))
    assert [int(m) ^ crc(p) for m, p in zip(moved, parts, strict=True)] == [crc(b"start" + p) for p in parts]


def test_importance_draw_equals_plain_python(spark, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_ROWS", 16)
    rnd = random.Random(9)
    words = [f"w{i}" for i in range(60)] + ["ÉTÉ", "x-y", "A1b", "é"]
    texts = ODD + [" ".join(rnd.choice(words) for _ in range(rnd.choice([1, 2, 19, 20, 60]))) for _ in range(400)]
    rows = [(i - 200, text, 1) for i, text in enumerate(texts)]
    target = [" ".join(rnd.choice(words[:9]) for _ in range(30)) for _ in range(20)] + [None]
    docs = spark.createDataFrame(rows, "doc_id long, text string, position int").repartition(5)
    bench = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in resampling.resample(docs, bench, 30).collect()}
    assert got == plain.resampled([(i, text) for i, text, _ in rows], target, 30)


def test_importance_draw_of_repeated_rows_and_rows_without_a_key(spark):
    text = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(None, text), (None, text), (3, text), (3, text), (4, None)], "doc_id long, text string")
    empty = docs.limit(0)
    rows = resampling.resample(docs, empty, 100).collect()
    assert sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3, 4] and len(rows) == 5
    assert len({r.score for r in rows if r.doc_id == 3}) == 1
    assert resampling.resample(empty, docs).count() == 0
