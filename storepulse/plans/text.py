"""Text jobs over catalog item titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import text as OT
from storepulse.plans.common import DEFAULT_DAY, catalog_day
from storepulse.sources.tables import read_table


def _titles(spark, root, day) -> DataFrame:
    return catalog_day(spark, root, day).select("item", "item_name").distinct()


def item_title_tokens(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """The day's distinct (item, title) pairs split into positioned tokens with a
    lower-case normal form."""
    return OT.tokenize(_titles(spark, root, day), "item_name", ["item"]).select(
        "item", "item_name", "position", "token", "norm")


CLASS_OF_WORD = {"product": OT.NOUN, "unit": OT.UNIT, "brand": "b", "quality": "a"}


def title_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The word list for reading unspaced titles; words without a class count as products."""
    cls = F.create_map(*(F.lit(x) for pair in CLASS_OF_WORD.items() for x in pair))
    return read_table(spark, root, "lexicon").select("word", F.coalesce(cls[F.col("word_class")], F.lit(OT.NOUN)).alias("cls"))


def title_keywords(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """Catalog titles segmented against the dictionary; ``keywords`` keeps the words that are
    not numbers, units or punctuation."""
    seg = OT.segment(_titles(spark, root, day), "item_name", "item", title_dictionary(spark, root))
    return OT.keywords(seg).select("item", "item_name", "words", "classes", "keywords")


ENTITY_OF_CLASS = {OT.NOUN: "PRODUCT", "b": "BRAND", OT.NUMBER: "QUANTITY", OT.UNIT: "QUANTITY"}


def entity_spans(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """Entity spans of every (item, title): dictionary words tag PRODUCT and BRAND, numbers and units
    tag QUANTITY (so '2' + 'kg' fold into one span '2kg'); other words are untagged."""
    seg = OT.segment(_titles(spark, root, day), "item_name", "item", title_dictionary(spark, root))
    toks = seg.select("item", "item_name", F.posexplode(F.arrays_zip(F.col("words").alias("w"), F.col("classes").alias("c")))
                      .alias("position", "t"))
    tag = F.create_map(*[x for kv in ENTITY_OF_CLASS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    tagged = toks.select("item", "item_name", F.col("position").cast("int").alias("position"), F.col("t.w").alias("token"),
                         tag[F.col("t.c")].alias("tag"))
    return OT.fold_spans(tagged, ["item", "item_name"])
