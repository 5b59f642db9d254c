"""Text operators: positioned tokens, dictionary segmentation of unspaced titles, and
gazetteer tagging folded into entity spans."""

from __future__ import annotations

import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.functions.text import WORD_PATTERN, nfkc


def tokenize(docs: DataFrame, text: str, keys: Sequence[str]) -> DataFrame:
    """One row per token: ``position`` (0-based), ``token`` (as written in the NFKC form) and
    ``norm`` (lower case). Tokens are maximal runs of letters or digits; all else separates."""
    keys = list(keys)
    norm = docs.select(*keys, text, nfkc(F.col(text)).alias("_nfkc"))
    toks = norm.select(*keys, text, F.posexplode(F.regexp_extract_all("_nfkc", F.lit(WORD_PATTERN), 0))
                       .alias("position", "token"))
    return toks.select(*keys, text, F.col("position").cast("int").alias("position"), "token",
                       F.lower("token").alias("norm"))


# Word classes of the segmenter: dictionary nouns, units, numbers, punctuation, unknown runs.
NOUN, UNIT, NUMBER, PUNCT, UNKNOWN = "n", "q", "m", "w", "x"
_PIECES = re.compile(r"(?P<m>[0-9]+(?:[.][0-9]+)?)|(?P<x>[^\W\d_])|(?P<w>\S)|\s")


def _matches(titles: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(title, hits): the longest dictionary word at each position, as (at, length, class).

    All substrings as long as some dictionary word are joined with the dictionary as whole words."""
    lengths = [r[0] for r in dictionary.select(F.length("word")).distinct().collect()]
    if not lengths:
        return titles.select("title", F.array().cast("array<struct<at:int,length:int,cls:string>>").alias("hits"))
    size = F.explode(F.array(*map(F.lit, sorted(lengths))))
    cuts = (titles.where(F.length("title") > 0).select("title", size.alias("length")).where(F.col("length") <= F.length("title"))
            .select("title", "length", F.explode(F.sequence(F.lit(0), F.length("title") - F.col("length"))).alias("at")))
    found = cuts.withColumn("word", F.substring("title", F.col("at") + 1, F.col("length"))).join(dictionary, "word")
    longest = found.groupBy("title", "at").agg(F.max(F.struct("length", "cls")).alias("m"))
    return longest.groupBy("title").agg(F.collect_list(F.struct("at", "m.length", "m.cls")).alias("hits"))


def _scan(title: str, hits: dict[int, tuple[int, str]]) -> tuple[list[str], list[str]]:
    """Words and classes of one title, from left to right."""
    words, classes, at, joined = [], [], 0, False
    while at < len(title):
        length, cls = hits.get(at, (0, ""))
        after_number = joined and classes[-1] == NUMBER
        if not length or (cls == UNIT and not after_number):
            piece = _PIECES.match(title, at)
            length, cls = piece.end() - at, piece.lastgroup
        if cls == UNKNOWN and joined and classes[-1] == UNKNOWN:
            words[-1] += title[at:at + length]
        elif cls:
            words.append(title[at:at + length])
            classes.append(cls)
        joined = bool(cls)
        at += length
    return words, classes


@F.pandas_udf(T.StructType([T.StructField(name, T.ArrayType(T.StringType())) for name in ("words", "classes")]))
def _segmented(title: pd.Series, hits: pd.Series) -> pd.DataFrame:
    rows = [_scan(t or "", {} if h is None else {x["at"]: (x["length"], x["cls"]) for x in h})
            for t, h in zip(title, hits, strict=True)]
    return pd.DataFrame(rows, columns=["words", "classes"])


def segment(titles: DataFrame, text: str, key: str, dictionary: DataFrame) -> DataFrame:
    """Greedy longest-match segmentation of unspaced text against a (word, cls) dictionary.

    Scanning left to right: a dictionary word takes its class (a unit word only right after a
    number); a digit run (with an optional decimal part) is a number; other letters gather into
    unknown runs; other symbols are punctuation and spaces separate. Text is NFKC-normalised and
    lower-cased first, and dictionary words are matched with their spaces removed. Every distinct text
    is segmented once, whatever keys carry it. Adds ``words`` and ``classes`` (aligned arrays), both
    empty for a null text.
    """
    named = titles.select(key, text, F.coalesce(F.lower(nfkc(F.col(text))), F.lit("")).alias("title"))
    dic = (dictionary.select(F.regexp_replace(F.lower(F.trim("word")), r"\s+", "").alias("word"), "cls")
           .where(F.col("word") != "").groupBy("word").agg(F.min("cls").alias("cls")))
    distinct = named.select("title").distinct()
    cut = distinct.join(_matches(distinct, dic), "title", "left").select("title", _segmented("title", "hits").alias("s"))
    return named.join(cut, "title").select(key, text, "s.words", "s.classes")


def keywords(segmented: DataFrame, drop_classes=(NUMBER, UNIT, PUNCT)) -> DataFrame:
    """Adds ``keywords``: the segmented words whose class is not dropped."""
    pairs = F.arrays_zip(F.col("words").alias("w"), F.col("classes").alias("c"))
    kept = F.filter(pairs, lambda p: ~p["c"].isin(list(drop_classes)))
    return segmented.withColumn("keywords", F.transform(kept, lambda p: p["w"]))


def fold_spans(tagged: DataFrame, doc: str | Sequence[str], position: str = "position", token: str = "token",
               tag: str = "tag", joiner: str = "") -> DataFrame:
    """Fold runs of consecutive tokens that carry the same non-null tag into entity spans.

    tagged: (doc, position, token, tag). A span starts where the tag differs from the
    previous token's; span ids are a running sum over each document's tokens. Returns
    (doc, span, entity, text, first, last) with ``text`` the tokens joined by ``joiner``.
    """
    doc = [doc] if isinstance(doc, str) else list(doc)
    w = Window.partitionBy(*doc).orderBy(position)
    prev = F.lag(tag).over(w)
    t = tagged.withColumn("_new", F.when(prev.isNull() | (prev != F.col(tag)) | F.col(tag).isNull(), 1).otherwise(0))
    t = t.withColumn("_span", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    spans = t.where(F.col(tag).isNotNull()).groupBy(*doc, "_span").agg(
        F.first(tag).alias("entity"), F.min(position).alias("first"), F.max(position).alias("last"),
        F.array_sort(F.collect_list(F.struct(position, token))).alias("_toks"))
    spans = spans.withColumn("span", F.row_number().over(Window.partitionBy(*doc).orderBy("first")).cast("int"))
    return spans.select(*doc, "span", "entity", F.array_join(F.transform("_toks", lambda x: x[token]), joiner)
                        .alias("text"), F.col("first").cast("int").alias("first"),
                        F.col("last").cast("int").alias("last"))


#: Partitions of token rows for each of ``spark.sql.shuffle.partitions``.
TOKEN_PARTITIONS = 2


def tagged_spans(tagged: DataFrame, doc: str | Sequence[str], position: str = "position", token: str = "token",
                 tag: str = "tag", joiner: str = " ") -> DataFrame:
    """Fold B-/I- tags, as entity taggers give them, into spans (doc, first_token, last_token, label, entity).

    tagged: one row per token, in any order; ``position`` counts a document's tokens. ``B-X`` starts a span of type X.
    ``I-X`` continues the span of the token right before it if that has type X, and otherwise starts one, so
    malformed runs lose no token. All other tags, null and a missing type mean that a token is in no span; such tokens
    may be left out. ``entity`` is the span's tokens joined by ``joiner``."""
    doc = [doc] if isinstance(doc, str) else list(doc)
    named = tagged.select(*doc, F.col(position).cast("int").alias("_at"), F.col(token).alias("_token"),
                          F.col(tag).startswith("B").alias("_begins"), F.regexp_extract(tag, "^[BI]-(.+)$", 1).alias("label"))
    # Tokens are many short rows, which take far more memory in the sorts below than in the shuffle. Adaptive execution
    # joins small partitions but can't split the tokens of large ones, so there are more of them to begin with.
    partitions = TOKEN_PARTITIONS * int(tagged.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    inside = named.where(F.col("label") != "").hint("rebalance", partitions, *map(F.col, doc))
    w = Window.partitionBy(*doc).orderBy("_at")
    follows = (F.lag("_at").over(w) == F.col("_at") - 1) & (F.lag("label").over(w) == F.col("label"))
    starts = F.col("_begins") | ~F.coalesce(follows, F.lit(False))
    first = F.last(F.when(F.col("_starts"), F.col("_at")), ignorenulls=True).over(w)
    spans = (inside.withColumn("_starts", starts).withColumn("first_token", first).groupBy(*doc, "first_token", "label")
             .agg(F.max("_at").alias("last_token"), F.array_sort(F.collect_list(F.struct("_at", "_token"))).alias("_tokens")))
    return spans.select(*doc, "first_token", "last_token", "label",
                        F.array_join(F.transform("_tokens", lambda x: x["_token"]), joiner).alias("entity"))
