"""From raw documents to token ids: the stages of a training corpus.

Each stage is a function of (spark, docs, folder) over everything the stage
before it kept. :func:`run` writes each result to the session's shared folder
and hands the written table to the next stage, so a lost executor never costs
more than the stage at work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from puckworks.llm import byte_pairs, exact_copies, languages, mixing, near_copies
from puckworks.llm.intermediate import stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_readable(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language can be told: those without any letter."""
    return languages.drop_unknown(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_copies.drop_copies(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that similar texts link."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put all documents in an order that holds every source at its target weight."""
    return mixing.arrange(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace each text by its token ids, with the place of each document in the mix.

    A stored table may be read in any order, so the places are worked out again
    from the documents; sorting by mix_slot and mix_key gives the mixed order.
    """
    return byte_pairs.encode(mixing.arrange(docs, places=True))


STAGES: list[tuple[str, Stage]] = [
    ("language", keep_readable),
    ("exact copies", keep_one_copy),
    ("near copies", keep_one_version),
    ("mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the ``documents`` table of a folder through all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
