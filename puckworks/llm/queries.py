"""The corpus operators applied to the tables of a folder.

Each function takes a session and a folder of Parquet tables (``documents``,
``labels``, ``embeddings``) and returns the operator's result over the whole
table, with the settings meant for production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puckworks.llm import (
    byte_pairs,
    exact_copies,
    languages,
    mixing,
    near_copies,
    neighbours,
    passages,
    secret_scan,
    text_likelihood,
    token_counts,
    whitening,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the encoded and decoded text of every document."""
    return byte_pairs.round_trip_digests(_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.scan_secrets(_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 1,024 tokens."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), limit=1024)


def mixed_order(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document when sources are mixed by tempered weights."""
    return mixing.schedule(_table(spark, folder, "documents")).drop("order_key")


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document, and the one that stays."""
    return exact_copies.find_copies(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by similar word shingles, with the smallest id of their group."""
    return near_copies.find_near_copies(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return languages.identify_languages(_table(spark, folder, "documents"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of every document that other documents hold as well."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a language model of the documents."""
    return text_likelihood.score_texts(_table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's place along the eight main components, at unit variance."""
    return whitening.whiten(_table(spark, folder, "embeddings"))
