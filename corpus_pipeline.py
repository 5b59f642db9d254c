"""Turns the documents table into encoded training text in five stages.

Each stage is (spark, docs, tables folder) -> DataFrame. run() writes every stage's result as Parquet in
the shared checkpoint folder and hands the table read back to the next stage, so a lost executor costs
at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.llm import bpe, language, mixing, near_duplicates, passages
from storepulse.llm.jobs import held_out
from storepulse.session import materialise
from storepulse.sources.tables import read_table


#: How far a text's language probability must be from chance (0) to certainty (1). Of 256,000 documents, mostly clean,
#: fewer than 1 in 1,000 fell below, while half of random letters and encoded binary data do.
LEAST_CERTAINTY = 0.2


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents whose language can be told. Null texts, those without letters and those in which the network
    finds hardly more than chance go. Repeated rows share their fate. Without any labelled document to learn
    languages from, all texts with letters stay."""
    languages = docs.where(~held_out() & language.has_letters("text")).agg(F.count_distinct("lang")).first()[0]
    if not languages:
        return docs.where(language.has_letters("text"))
    chance = 1 / languages
    floor = chance + LEAST_CERTAINTY * (1 - chance)
    found = language.identify_languages(docs, ~held_out())
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= floor)).select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of every group of near copies: the one with the smallest id, where those without an id come
    last. Of rows that are equal in id and text one stays. Texts without words are no copies of each other."""
    named = docs.withColumn("near_key", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id",
                                                 F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("digest")))
    kept = near_duplicates.near_duplicate_groups(named, key="near_key").where("kept").select("near_key").distinct()
    # the join has brought equal keys together in order, so numbering them moves no text again
    copy = F.row_number().over(Window.partitionBy("near_key").orderBy("near_key"))
    return named.join(kept, "near_key").withColumn("copy", copy).where("copy = 1").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take out passages that repeat, within a document or across documents; no copy of such a passage stays. Texts
    that nothing was taken from stay as they are, and documents of which nothing is left go."""
    cut = passages.remove_repeated_passages(docs)
    changed = F.col("n_removed") > 0
    return (cut.where(~changed | (F.col("n_removed") < F.col("n_words")))
            .withColumn("text", F.when(changed, F.col("kept_text")).otherwise(F.col("text")))
            .withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
            .select(*docs.columns))


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Bring the sources to their target weights; a document taken twice is there twice. Documents without a source
    are a source of their own, and null texts are of size 0."""
    taken = mixing.mix_sources(docs)
    return (taken.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
            .select(*docs.columns))


def encoded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Every document with its token ids; null and empty texts have none."""
    return bpe.encode_texts(docs).select("doc_id", "source", "ids")


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_near_copies),
    ("repeated_passages", without_repeats),
    ("source_mix", mixed),
    ("encode", encoded),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, tables), f"corpus-{name}")
    return docs
