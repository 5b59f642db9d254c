"""The pipeline's stages on small rows: repeated rows, rows without an id or text, and texts of no language."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storepulse.llm import bpe

# all texts here are made up for the tests
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, extra int"
SYLLABLES = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ung", "ber", "ein"], "zz": ["que", "oix", "eau", "ll"]}


def _text(rnd, lang, n=60):
    return " ".join("".join(rnd.choices(SYLLABLES[lang], k=3)) for _ in range(n))


def _row(doc_id, text, lang=None, source="s"):
    return doc_id, text, lang, source, len(text or ""), 5


@pytest.fixture(scope="module")
def docs(spark):
    rnd = random.Random(1)
    rows = [_row(i, _text(rnd, lang), lang, f"s{i % 3}") for i in range(300) for lang in [list(SYLLABLES)[i % 3]]]
    one, two, three = (_text(rnd, lang) for lang in SYLLABLES)
    passage = _text(rnd, "yy", 50)
    rows += [_row(1000, one), _row(1000, one), _row(None, two), _row(None, two, source=None), _row(1001, three), _row(1002, three),
             _row(None, three), _row(1003, None), _row(1003, None), _row(None, None), _row(1004, ""), _row(1005, "12 34"),
             _row(1006, f"{_text(rnd, 'xx')} {passage}"), _row(1007, f"{passage} {_text(rnd, 'zz')}")]
    return spark.createDataFrame(rows, COLUMNS).repartition(4).cache()


def test_one_of_equal_texts_stays(spark, docs):
    kept = corpus_pipeline.one_of_near_copies(spark, docs.where(F.col("text").rlike("[a-z]")), "")
    assert kept.columns == docs.columns
    rows = kept.where("doc_id >= 1000 or doc_id is null").collect()
    assert sorted(r.doc_id or 0 for r in rows) == [0, 1000, 1001, 1006, 1007]
    assert kept.count() == 305 and kept.select("text").distinct().count() == 305


def test_repeated_rows_without_words_are_kept_once(spark, docs):
    kept = corpus_pipeline.one_of_near_copies(spark, docs.where("text is null or text = ''"), "")
    assert sorted((r.doc_id or 0 for r in kept.collect())) == [0, 1003, 1004]


def test_texts_of_no_language_go(spark, docs, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "LEAST_CERTAINTY", 0.8)
    rnd = random.Random(2)
    # texts in which no language prevails
    noise = [_row(2000 + i, " ".join(_text(rnd, lang, 1) for _ in range(40) for lang in SYLLABLES)) for i in range(40)]
    kept = corpus_pipeline.known_language(spark, docs.unionByName(spark.createDataFrame(noise, COLUMNS)), "").cache()
    assert kept.where("doc_id < 300").count() == 300 and kept.where("text is null or not text rlike '[a-z]'").count() == 0
    assert kept.where("doc_id >= 2000").count() < 10 and kept.columns == docs.columns


def test_without_labels_all_texts_with_letters_stay(spark, docs):
    bare = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, bare, "").count() == docs.where(F.col("text").rlike("[a-z]")).count()


def test_shared_passages_go_and_other_texts_stay(spark, docs):
    unique = docs.where("doc_id < 300 or doc_id > 1005")
    before, after = ({r.doc_id: r for r in x.collect()} for x in (unique, corpus_pipeline.without_repeats(spark, unique, "")))
    assert before.keys() == after.keys() and all(before[i] == after[i] for i in range(300))
    for i in (1006, 1007):
        assert len(after[i].text.split(" ")) == 60 and after[i].text in before[i].text and after[i].n_chars == len(after[i].text)


def test_mixed_rows_are_whole_documents(spark, docs):
    mixed = corpus_pipeline.mixed(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.exceptAll(docs.unionByName(docs)).count() == 0


def test_all_stages_lose_no_text(spark, docs, tmp_root):
    # one source, so that the mix takes every document once or twice
    docs.withColumn("source", F.lit("s")).write.parquet(f"{tmp_root}/documents.parquet")
    rows = corpus_pipeline.run(spark, tmp_root)
    texts = {bytes(r.decoded).decode() for r in bpe.decode_ids(rows).select("decoded").distinct().collect()}
    want = {r.text for r in docs.where(F.col("text").rlike("[a-z]") & F.expr("doc_id is null or doc_id < 1006")).collect()}
    assert want <= texts and len(texts) == len(want) + 2


def test_empty_table(spark, docs):
    none = docs.where("doc_id = -1")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, "").count() == 0
