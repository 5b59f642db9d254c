"""Jobs over the documents, pages and embeddings tables of a training corpus.

Each takes a session and the folder that holds the tables, applies one operator to the whole table and
returns a row per document, page or hit, with digests in place of long texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import (alignment, archive, bpe, language, mixing, near_duplicates, nearest, packing, passages,
                            quality, resampling, sharding, token_counts)
from storepulse.sources.tables import read_table


def encoded_documents(spark: SparkSession, tables: str, ranks: str | None = None) -> DataFrame:
    """Every document's token count and digests of its ids and of the bytes they decode to."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    coded = bpe.decode_ids(bpe.encode_texts(docs, path=ranks).select("doc_id", "ids"), path=ranks)
    return bpe.with_digests(coded).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page as read back from web archives, where repeated payloads are stored once."""
    read = archive.archive_and_read(read_table(spark, tables, "pages"))
    return read.select(F.col("page").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_embeddings(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The k nearest other vectors of every 20th vector."""
    return nearest.nearest_vectors(read_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0, k)


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                           (F.col("size") * F.col("copies")).alias("taken"))


def held_out(key: str = "doc_id") -> F.Column:
    """A fifth of the documents, chosen by checksum, that no model learns from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document as a network trained on the other four fifths sees it."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    found = language.identify_languages(docs, ~held_out())
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables, "documents"), percent=85)


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages that stand elsewhere too."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return passages.remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed",
                                                          F.sha2("kept_text", 256).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, tables: str, shards: int = 40) -> DataFrame:
    """The shard and slot of every document in a global shuffle; shards differ by one row at most."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffle_into_shards(docs, shards).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.judge_quality(read_table(spark, tables, "documents"))


def packed_documents(spark: SparkSession, tables: str, ranks: str | None = None) -> DataFrame:
    """All documents as token ids, packed into rows of 2,048."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return packing.pack_tokens(bpe.encode_texts(docs, path=ranks))


def document_token_counts(spark: SparkSession, tables: str, limit: int = 1024, tokenizer: str | None = None) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it is over a model's limit of tokens."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, path=tokenizer)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def aligned_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer lie over each other in every document."""
    aligned = alignment.align_texts(read_table(spark, tables, "documents"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))


def resampled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The documents most like the benchmark's texts, drawn by importance, with every document's weight."""
    return resampling.resample(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
