"""The operators of this subpackage over a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashcatalog.llm import (
    byte_bpe,
    embedding_dedup,
    language_id,
    license_scan,
    minhash_dedup,
    quality_rules,
    secret_scan,
    source_divergence,
    source_mixing,
    substring_dedup,
    suffix_dedup,
)
from hashcatalog.llm.texts import read_documents, stored
from hashcatalog.sources.tables import table_path


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a digest of the rest."""
    return substring_dedup.remove_repeated_passages(read_documents(spark, folder)).drop("kept")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes each document loses to earlier text, and a digest of the rest."""
    return suffix_dedup.remove_repeated_strings(read_documents(spark, folder)).drop("kept")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return minhash_dedup.near_duplicates(read_documents(spark, folder), size=4).drop("twin")


def rejected_by_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The measures of every document and whether it passes its source's thresholds."""
    docs = read_documents(spark, folder).select("doc_id", "text", "lang", "source")
    texts = stored(quality_rules.measured(docs).drop("text"), "measured_texts")
    return quality_rules.judged(texts, quality_rules.thresholds(texts)).select(
        F.col("doc_id").cast("long").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "kept", "lang", "source", *quality_rules.SPREADS,
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    return byte_bpe.round_trip_digests(read_documents(spark, folder), byte_bpe.read_ranks())


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = read_documents(spark, folder)
    model = language_id.learn(docs.where(~language_id.held_out("doc_id")), language_id.read_pieces())
    return language_id.identify(docs, model).select(
        "doc_id", language_id.held_out("doc_id").alias("held_out"), "lang_pred", "score"
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    docs = read_documents(spark, folder).select("doc_id", "text", "source")
    return source_mixing.mix_sources(docs).select(
        F.col("doc_id").cast("long").alias("doc_id"), "size", F.col("source_size").cast("long").alias("source_size"),
        "target", (F.col("size") * F.col("copies")).alias("taken"), "source",
    )


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every credential in the documents, with its place and score."""
    return secret_scan.find_secrets(read_documents(spark, folder), secret_scan.train())


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document names a licence, and which."""
    found = license_scan.find_notices(read_documents(spark, folder))
    exact = F.filter("places", lambda x: x["exact"])

    def names(places: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(places["label"])), ",")

    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(exact["first_word"]).alias("first_word"), F.array_max(exact["first_word"]).alias("last_word"),
        names(exact).alias("base_labels"), names(F.col("places")).alias("labels"),
        F.coalesce(F.array_max("places.score"), F.lit(0.0)).alias("score"), "places",
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with one label that point almost the same way."""
    return embedding_dedup.similar_vectors(spark.read.parquet(table_path(folder, "embeddings")))


def differing_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How the vocabulary of each source differs from its language's and from other sources'."""
    return source_divergence.compare_sources(read_documents(spark, folder))
