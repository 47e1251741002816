"""The corpus pipeline: from raw documents to a training mix.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, data_dir)``
and returns a DataFrame that is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from celltrail.llm import decontaminate, exact_dedup, language_id, mixing, near_dedup, queries
from celltrail.sources.shared import materialize

NEAR_COPY_PCT = 80  # shared shingles from which documents count as near duplicates


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a recognisable language; texts that are null or have no letter go."""
    return language_id.drop_without_language(docs)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_copies(docs, percent=NEAR_COPY_PCT)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, queries.read(spark, data_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes, with the number of ``copies`` of each."""
    return mixing.mix_sources(docs, queries.SOURCE_WEIGHTS).where("copies > 0")


STAGES = [
    ("language", with_language),
    ("exact_copies", without_copies),
    ("near_copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("mix", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is written and read again."""
    docs = queries.read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
