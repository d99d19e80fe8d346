"""Turn raw documents into training tokens, in five stages.

Each stage takes (spark, docs, folder) and works on everything that the one
before kept.  ``run`` writes every stage's result to the shared folder before
the next one reads it, so a lost executor never costs a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashcatalog.llm import byte_bpe, minhash_dedup, quality_rules, secret_scan, source_mixing
from hashcatalog.llm.texts import read_documents, stored


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that fall outside what their language and source usually hold."""
    return quality_rules.passing_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return minhash_dedup.without_near_duplicates(docs)


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Blank credentials in the texts; every document stays."""
    return secret_scan.blank_secrets(docs, secret_scan.train()).withColumn("n_chars", F.length("text").cast("long"))


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents until each source has its share."""
    return source_mixing.mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts; the tokens' offsets lead back to their bytes."""
    return byte_bpe.encode_texts(docs, byte_bpe.read_ranks()).drop("text", "n_chars")


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("secrets", secrets),
    ("source mixing", mixing),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
