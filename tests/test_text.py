"""Tokens, dictionary segmentation and entity spans."""

import random

from pyspark.sql import functions as F

from storepulse.operators import text as OT


def test_tokenize_nfkc(spark):
    docs = spark.createDataFrame([(1, "  Milk（2L）Fresh "), (2, "")], "id int, t string")
    got = [(r.position, r.token, r.norm) for r in OT.tokenize(docs, "t", ["id"]).orderBy("id", "position").collect()]
    assert got == [(0, "Milk", "milk"), (1, "2L", "2l"), (2, "Fresh", "fresh")]


def test_segment_and_keywords(spark):
    titles = spark.createDataFrame([(1, "Torvelextrarice12pcs"), (2, "Soysauce1.5L"), (3, "")], "item int, name string")
    dic = spark.createDataFrame([("rice", OT.NOUN), ("soy sauce", OT.NOUN), ("l", OT.UNIT), ("pcs", OT.UNIT)],
                                "word string, cls string")
    got = {r.item: (r.words, r.classes, r.keywords) for r in OT.keywords(OT.segment(titles, "name", "item", dic)).collect()}
    assert got[1] == (["torvelextra", "rice", "12", "pcs"], ["x", "n", "m", "q"], ["torvelextra", "rice"])
    assert got[2] == (["soysauce", "1.5", "l"], ["n", "m", "q"], ["soysauce"])
    assert got[3] == ([], [], [])


def test_fold_spans(spark):
    rows = [(1, 0, "acme", None), (1, 1, "2", "QUANTITY"), (1, 2, "kg", "QUANTITY"), (1, 3, "rice", "PRODUCT"),
            (1, 4, "x", None), (1, 5, "tea", "PRODUCT")]
    tagged = spark.createDataFrame(rows, "doc int, position int, token string, tag string")
    got = [(r.span, r.entity, r.text) for r in OT.fold_spans(tagged, "doc").orderBy("span").collect()]
    assert got == [(1, "QUANTITY", "2kg"), (2, "PRODUCT", "rice"), (3, "PRODUCT", "tea")]


def test_two_titles_of_one_item_stay_apart(spark):
    titles = spark.createDataFrame([(1, "Kanixrice2kg"), (1, "Kanixvinegar"), (2, None)], "item int, name string")
    dic = spark.createDataFrame([("rice", OT.NOUN), ("vinegar", OT.NOUN), ("kg", OT.UNIT)], "word string, cls string")
    got = sorted((r.item, r.name or "", r.words) for r in OT.segment(titles, "name", "item", dic).collect())
    assert got == [(1, "Kanixrice2kg", ["kanix", "rice", "2", "kg"]), (1, "Kanixvinegar", ["kanix", "vinegar"]), (2, "", [])]


def test_only_letters_and_digits_make_tokens(spark):
    docs = spark.createDataFrame([(1, "áb x̀ Ⅻ ½ ٣٤ 中文")], "id int, t string")
    # composed letters stay whole; a mark without a composed form and signs such as fractions separate
    assert [r.token for r in OT.tokenize(docs, "t", ["id"]).orderBy("position").collect()] == ["áb", "x", "XII", "1", "2", "٣٤", "中文"]


def _spans(tags):
    """Plain version: (first, last, label) of each span."""
    out = []
    for at, tag in enumerate(tags):
        part, _, label = (tag or "").partition("-")
        if part not in ("B", "I") or not label:
            continue
        if part == "I" and out and out[-1][1] == at - 1 and out[-1][2] == label:
            out[-1] = (out[-1][0], at, label)
        else:
            out.append((at, at, label))
    return out


def test_tagged_spans_of_whole_and_malformed_runs(spark):
    rnd = random.Random(4)
    tagged = {1: ["B-X", "I-X", "B-X"], 2: ["O", "I-X", "I-Y"], 3: [None, "B-", "I", "B-X-Y", "I-X-Y", "S-X", "I-X"]}
    tagged |= {i: [rnd.choice(["O", "B-X", "I-X", "I-Y", "B-Y", None]) for _ in range(30)] for i in range(4, 40)}
    rows = [(doc, at, f"t{at}", tag) for doc, tags in tagged.items() for at, tag in enumerate(tags)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "doc int, position int, token string, tag string")
    want = {(doc, a, b, label, " ".join(f"t{i}" for i in range(a, b + 1))) for doc, tags in tagged.items() for a, b, label in _spans(tags)}
    got = OT.tagged_spans(df, "doc").collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)
    assert set(map(tuple, OT.tagged_spans(df.where("tag != 'O'"), "doc").collect())) == want
    assert OT.tagged_spans(df.limit(0), "doc").count() == 0


def test_tagged_spans_deal_tokens_to_small_partitions(spark):
    """Tokens start in more partitions than other rows, and one long document stays whole where partitions are split."""
    tokens = spark.range(60_000).select(F.when(F.col("id") < 40_000, 0).otherwise(F.col("id") % 50 + 1).alias("doc"), F.col("id").alias("position"),
                                        F.lit("word").alias("token"), F.lit("I-X").alias("tag"))
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    old = {key: spark.conf.get(key) for key in small}
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        spans = OT.tagged_spans(tokens, "doc")
        dealt = spans.select(F.spark_partition_id().alias("at")).distinct().count()
        lengths = spans.where("doc = 0").select("first_token", "last_token", F.length("entity")).collect()
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    assert dealt > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert [tuple(row) for row in lengths] == [(0, 39_999, 5 * 40_000 - 1)]
