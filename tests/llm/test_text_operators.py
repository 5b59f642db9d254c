"""Operators on document texts against plain Python, on small rows with nulls, repeats and odd texts."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from storepulse.llm import bpe, language, mixing, near_duplicates, packing, passages, quality, sharding
from storepulse.llm import words as w

from . import plain

# all texts here are made up for the tests
ODD = ["", None, " \t\n", "one", "a b  c\x0bd", "é à 日本語 ²Ⅷ", "it's I'LL we've 'tis ''re", "x" * 3000, "ab" * 900,
       "aaa " * 400, "<|endoftext|> \n\n  end  ", " wide \x1c space\x85"]


def _prose(rnd, n, vocabulary=400):
    return " ".join(f"w{rnd.randrange(vocabulary)}" for _ in range(n))


def _collection(seed=1):
    """Odd texts, prose, exact and edited copies, and passages that several texts share."""
    rnd = random.Random(seed)
    texts = list(ODD)
    passage = _prose(rnd, 50)
    for _ in range(25):
        base = _prose(rnd, rnd.choice([4, 30, 90, 200]))
        texts += [base, base.upper()] if rnd.random() < 0.3 else [base]
        edited = base.split(" ")
        edited[rnd.randrange(len(edited))] = "edited"
        texts.append(" ".join(edited))
        if rnd.random() < 0.4:
            texts.append(f"{_prose(rnd, 20)}\n{passage}  {_prose(rnd, 15)}")
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, f"s{i % 3}" if i % 7 else None, "clash") for i, text in enumerate(_collection())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(3).cache()


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_collection()))


@pytest.fixture(scope="module")
def coder():
    return bpe.BytePairCoder(bpe.rank_file())


@pytest.fixture(scope="module")
def peer():
    import base64
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, bpe.rank_file().splitlines())}
    return tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_words_and_windows():
    words = w.scan(pa.array(ODD))
    found = [bytes(words.data[a:b]).decode() for a, b in zip(words.starts, words.ends())]
    assert found == [x for text in ODD for x in plain.words(text)]
    hashes = w.scan(pa.array(["a b c d e a b c d e"])).hashes()
    for k in range(1, 6):
        got = w.windows(hashes, k)
        assert len(got) == 11 - k and got[0] == got[5] and len(set(got[:5].tolist())) == 5


def test_ids_equal_another_encoder(coder, peer):
    rnd = random.Random(2)
    texts = ODD + ["".join(rnd.choice("' srevlltmd\n1²Ⅷé $eati") for _ in range(rnd.randrange(80))) for _ in range(1500)]
    texts.append("".join(rnd.choice("etaoinshr") for _ in range(4000)))
    ids, at = coder.encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[at[i]:at[i + 1]].tolist() == peer.encode_ordinary(text or "")
    data, at = coder.decode(ids, at)
    assert [bytes(data[a:b]).decode() for a, b in zip(at, at[1:])] == [text or "" for text in texts]


def test_digests_of_ids_and_decoded_bytes(docs, texts, peer):
    coded = bpe.decode_ids(bpe.encode_texts(docs))
    for r in bpe.with_digests(coded).collect():
        ids = peer.encode_ordinary(texts[r.doc_id] or "")
        assert r.n_tokens == len(ids) and r.ids == ids
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_packed_rows_hold_every_token_once(docs, texts, peer):
    for capacity, pool in ((64, 500), (2048, 2_000_000)):
        parts: dict[int, dict[int, list[int]]] = {}
        for r in packing.pack_tokens(bpe.encode_texts(docs), capacity=capacity, pool_tokens=pool).collect():
            ids, positions = np.frombuffer(r.row_ids, np.uint16), np.frombuffer(r.positions, np.uint16)
            assert len(ids) == capacity and r.cu_seqlens[0] == 0 and r.cu_seqlens[-1] == r.n_tokens
            for doc, offset, a, b in zip(r.doc_ids, r.doc_offsets, r.cu_seqlens, r.cu_seqlens[1:], strict=False):
                parts.setdefault(doc, {})[offset] = ids[a:b].tolist()
                assert positions[a:b].tolist() == list(range(b - a))
        for doc, text in texts.items():
            held = parts.get(doc, {})
            assert [x for at in sorted(held) for x in held[at]] == peer.encode_ordinary(text or "")


def test_best_fit_decreasing_by_plain_search():
    lengths = np.array([5, 9, 3, 3, 7, 1, 10, 2, 2, 4])
    rooms: list[int] = []
    want = {}
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fitting = [room for room in rooms if room >= lengths[i]]
        if fitting:
            rooms[rooms.index(min(fitting))] -= lengths[i]
        else:
            rooms.append(10 - lengths[i])
        want[i] = sorted(rooms)
    rows = packing.best_fit_decreasing(lengths, 10)
    assert sorted(10 - np.bincount(rows, weights=lengths).astype(int)) == sorted(rooms)


def test_groups_of_near_copies(docs, texts):
    for percent in (80, 85):
        want = plain.groups(texts, percent)
        for r in near_duplicates.near_duplicate_groups(docs, percent=percent).collect():
            assert (r.n_shingles, r.component_id) == (len(plain.shingles(texts[r.doc_id])), want[r.doc_id])
            assert r.kept == (r.component_id == r.doc_id)


def test_a_large_group_of_edited_copies_is_one_group(spark):
    rnd = random.Random(5)
    base = _prose(rnd, 150, 5000).split(" ")
    rows = [(0, " ".join(base))]
    for i in range(1, 300):
        own = list(base)
        own[rnd.randrange(150)] = f"own{i}"
        rows.append((i, " ".join(own)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.near_duplicate_groups(df).collect()} == {0}


def test_copies_far_from_the_typical_one_are_linked(spark):
    rnd = random.Random(4)
    base = [f"w{rnd.randrange(5000)}" for _ in range(300)]
    copies = {}
    for i in range(300):
        own = list(base)
        for edit in rnd.sample(range(20), 8):
            own[5 + 15 * edit] = f"edit{edit}"
        copies[i] = " ".join(own)
    df = spark.createDataFrame(list(copies.items()), "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(df, percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == plain.groups(copies, 85)


def test_pairs_right_at_the_limit_are_found(spark):
    rnd = random.Random(6)
    rows = []
    for i in range(0, 1200, 2):
        first = _prose(rnd, 94, 10 ** 6)
        rows += [(i, first), (i + 1, " ".join([*first.split(" ")[:84], *_prose(rnd, 10, 10 ** 6).split(" ")]))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(df, percent=80).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(1200)}


def test_repeated_passages_go(docs, texts):
    want = dict(zip(texts, plain.without_repeats(texts.values(), 35), strict=True))
    assert any(0 < removed < n for n, removed, _ in want.values())
    for r in passages.remove_repeated_passages(docs).collect():
        assert (r.n_words, r.n_removed, r.kept_text) == want[r.doc_id] and r.text == texts[r.doc_id]


def test_passages_in_more_texts_than_one_shard_takes(spark):
    rnd = random.Random(6)
    passage = _prose(rnd, 45)
    texts = {i: f"{_prose(rnd, 12)} {passage} {_prose(rnd, 12)}" for i in range(passages.HOT_ANCHOR + 60)}
    want = dict(zip(texts, plain.without_repeats(texts.values(), 35), strict=True))
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in passages.remove_repeated_passages(df).collect()}
    assert got == want


def _words_that_share(bits, n=300_000):
    """Two words whose hashes agree in their upper bits."""
    words = [f"w{i}" for i in range(n)]
    upper = w.scan(pa.array([" ".join(words)])).hashes() >> np.uint64(64 - bits)
    order = np.argsort(upper)
    at = np.flatnonzero(np.diff(upper[order]) == 0)[0]
    return words[order[at]], words[order[at + 1]]


def test_passages_that_differ_in_one_word_stay(spark):
    rnd = random.Random(12)
    pair = _words_that_share(32)
    texts = {}
    for i in range(0, 40, 2):
        page = _prose(rnd, 35, 10 ** 6).split(" ")
        for j, word in enumerate(pair):
            texts[i + j] = " ".join([*page[:17], word, *page[18:]])
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.n_removed for r in passages.remove_repeated_passages(df).collect()} == {0}


def test_long_words_of_two_letters_keep_apart(coder, spark):
    # letter i by the number of one-bits in i, and the other way round
    first = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    second = first.translate(str.maketrans("ab", "ba"))
    hashes = w.scan(pa.array([f"{first} {second} {first}"])).hashes()
    assert hashes[0] == hashes[2] != hashes[1]
    ids, at = coder.encode(pa.array([first, second]))
    data, ends = coder.decode(ids, at)
    assert [bytes(data[a:b]).decode() for a, b in zip(ends, ends[1:])] == [first, second]
    pages = {i: " ".join(["some", "words", word, *(f"t{j}" for j in range(40))]) for i, word in enumerate((first, second))}
    texts = {**pages, 2: first, 3: second}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(df).collect()} == plain.groups(texts, 80)
    want = dict(zip(texts, plain.without_repeats(texts.values(), 35), strict=True))
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in passages.remove_repeated_passages(df).collect()} == want
    lines = spark.createDataFrame([(1, f"{first} x y\n{second} x y\n{first} x y")], "doc_id long, text string")
    row = quality.judge_quality(lines).first()
    assert (row.n_dup_lines, row.n_repeat_words) == plain.measures(lines.first().text)[3:]


def test_suffix_automaton_finds_repeated_spans():
    rnd = random.Random(7)
    for _ in range(60):
        stretches = {tuple(rnd.choice((1, 2, 3)) for _ in range(rnd.randrange(5, 30))): rnd.choice((1, 1, 2)) for _ in range(3)}
        times: dict[tuple[int, ...], int] = {}
        for stretch, weight in stretches.items():
            for i in range(len(stretch) - 3):
                times[stretch[i:i + 4]] = times.get(stretch[i:i + 4], 0) + weight
        automaton = passages.SuffixAutomaton(stretches)
        for stretch in stretches:
            covered = {j for i in range(len(stretch) - 3) if times[stretch[i:i + 4]] > 1 for j in range(i, i + 4)}
            assert {j for a, n in automaton.repeated_spans(stretch, 4) for j in range(a, a + n)} == covered


def test_quality_measures_and_cascade_order(docs, texts):
    rows = quality.judge_quality(docs).collect()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain.measures(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        assert not (r.base_failed and r.kept)
    words = w.scan(pa.array([text or "" for text in texts.values()]))
    held = quality.Texts(words, quality.measure(words))
    verdicts = [quality.cascade(held, order).tolist() for order in (quality.RULES, quality.RULES[::-1])]
    assert verdicts[0] == verdicts[1] == np.all([rule.passes(held) for rule in quality.RULES], axis=0).tolist()


def test_mix_meets_targets_and_repeats(spark, docs):
    rows = [(i, "w " * (1 + i % 9), ("a", "b", "c", None)[i % 4 if i % 3 else 0]) for i in range(4000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(df).withColumn("taken", F.col("size") * F.col("copies")).cache()
    by_source = {r.source: r for r in mixed.groupBy("source").agg(
        F.sum("size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()}
    total = sum(r["size"] for r in by_source.values())
    assert abs(sum(r.target for r in by_source.values()) - 1.5 * total) < 1e-6 * total
    assert all(r.target <= 2 * r["size"] + 1e-6 and abs(r.taken - r.target) < 10 for r in by_source.values())
    assert mixed.where("copies > 2").count() == 0
    again = mixing.mix_sources(df.repartition(7)).select("doc_id", "copies").collect()
    assert sorted(again) == sorted(mixed.select("doc_id", "copies").collect())
    assert mixing.mix_sources(docs).schema["size"].dataType.simpleString() == "bigint"


def test_shards_are_even_and_hold_every_row(spark, docs):
    repeated = docs.unionByName(docs.limit(5)).unionByName(docs.limit(3).withColumn("doc_id", F.lit(None).cast("long")))
    rows = sharding.shuffle_into_shards(repeated, shards=7).collect()
    assert len(rows) == repeated.count()
    slots: dict[int, list[int]] = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_languages_of_held_out_texts(spark):
    rnd = random.Random(8)
    syllables = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ung", "ber", "ein"]}
    rows = [(i, " ".join("".join(rnd.choices(syllables[lang], k=3)) for _ in range(20)), lang)
            for i in range(400) for lang in [("xx", "yy")[i % 2]]]
    rows += [(1000, None, "xx"), (1001, "123 456", "yy"), (1002, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify_languages(df, F.col("doc_id") % 5 != 0).collect()
    assert {r.doc_id: r.lang_pred for r in found if r.doc_id >= 1000} == dict.fromkeys((1000, 1001, 1002), language.UNKNOWN)
    held = [r for r in found if r.doc_id < 1000 and r.doc_id % 5 == 0]
    assert sum(r.lang_pred == r.lang for r in held) > 0.97 * len(held) and all(0 <= r.score <= 1 for r in found)


def test_gradients_match_differences():
    network = language.Network.new(["a", "b", "c"], 4, 1)
    for layer in (network.forward, network.backward):
        layer.weights = [x.astype(np.float64) for x in layer.weights]
    network.output = [x.astype(np.float64) for x in network.output]
    windows = np.random.default_rng(0).integers(0, 255, (6, 5))
    known = np.ones((6, 5))
    known[4:, 2] = 0
    labels = np.array([0, 1, 2, 1, 0])
    slopes, _ = network.learn(windows, labels, known)
    for x, slope in zip(network.weights(), slopes, strict=True):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        kept, losses = x[at], []
        for step in (1e-4, -1e-4):
            x[at] = kept + step
            losses.append(network.learn(windows, labels, known)[1])
        x[at] = kept
        assert abs((losses[0] - losses[1]) / 2e-4 - slope[at]) < 1e-4


def test_empty_tables(docs):
    none = docs.where("doc_id < 0").withColumn("lang", F.lit("en"))
    for result in (bpe.encode_texts(none), packing.pack_tokens(bpe.encode_texts(none)), quality.judge_quality(none),
                   near_duplicates.near_duplicate_groups(none), passages.remove_repeated_passages(none),
                   mixing.mix_sources(none), sharding.shuffle_into_shards(none),
                   language.identify_languages(none, F.lit(True))):
        assert result.count() == 0
