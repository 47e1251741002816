"""The corpus operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet``
whole and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrail.llm import (
    chunk_dedup,
    decontaminate,
    exact_dedup,
    html_text,
    language_id,
    mixing,
    near_dedup,
    secret_scan,
    suffix_dedup,
    toxicity,
)
from celltrail.llm.spans import kept_bytes, spans_length

SOURCE_WEIGHTS = [3, 1, 2]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of 150 % of the corpus takes from each document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix_sources(docs, SOURCE_WEIGHTS, budget_share=1.5, max_repeats=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document, by kind and place."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = secret_scan.train(secret_scan.labelled_tokens(docs.toDF("id", "text")))
    found = secret_scan.find_secrets(docs, model).select("doc_id", "secrets")
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS],
        F.sha2(secret_scan.listed(of(*secret_scan.BASE_KINDS)), 256).alias("base_sha256"),
        secret_scan.listed(F.col("secrets")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.extract_text(read(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language; a quarter of the documents is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language_id.train(docs.where("NOT held_out").select(F.col("doc_id").alias("id"), "text", "lang"))
    found = language_id.identify(docs.select("doc_id", "held_out", "text"), model)
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the one that stays of those with the same text."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return exact_dedup.mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, its group of near duplicates."""
    return near_dedup.mark_near_copies(read(spark, data_dir, "documents"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the words that benchmark items share with it."""
    return decontaminate.count_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the passages that it repeats of documents with smaller ids, found by chunks."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    cut = chunk_dedup.remove_repeats(docs)
    return cut.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        spans_length(F.col("spans")).alias("n_removed"),
        F.when(F.col("spans").isNull(), 0).otherwise(F.size("spans")).cast("long").alias("n_spans"),
        F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256"),
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the bytes inside 50-byte strings that documents with smaller ids have too."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return suffix_dedup.mark_repeats(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        spans_length(F.col("spans")).alias("n_removed"),
        F.when(F.col("spans").isNull(), 0).otherwise(F.size("spans")).cast("long").alias("n_spans"),
        F.sha2(kept_bytes(F.col("text"), F.col("spans")), 256).alias("kept_sha256"),
    )


def toxic_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; a fifth of the documents is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = read(spark, data_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    labels = read(spark, data_dir, "labels").select(F.col("doc_id").alias("id"), "toxic")
    model = toxicity.train(docs.where("NOT held_out").select(F.col("doc_id").alias("id"), "text"), labels)
    return toxicity.score(docs, model).select("row.doc_id", "row.held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
