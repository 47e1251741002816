"""Exact deduplication that no large group of copies can slow down.

Copies are combined in three steps, each of which compares whole texts:
inside each input task, then inside salted parts of a digest's group, and
last among the salted parts' winners.  A text with millions of copies thus
reaches the last step as a handful of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltrail.llm.columns import packed, unpacked
from celltrail.sources.shared import materialize

SALTS = 16  # parts into which each digest's group is split
WHITE_SPACE = " \t\n\x0b\x0c\r"


def squeezed(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """row, content, digest and what ranks copies: length, then has_id and the id."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        packed(docs),
        squeezed(F.col(text_col)).alias("content"),
        F.char_length(text).alias("length"),
        F.col(id_col).isNotNull().alias("has_id"),
        F.coalesce(F.col(id_col), F.lit(0)).cast("long").alias("id"),
        F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).alias("tie"),
    ).withColumn("digest", F.coalesce(F.sha2("content", 256), F.lit("")))  # never null, so no filter computes it again


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """One row per distinct text: digest, content, n_variants, length, has_id, id, group_size.

    The kept row has the longest original text, then the smallest id (null
    last).  ``n_variants`` counts the different texts that share the digest.
    """
    # The largest rank wins: -1 - id is larger for smaller ids and can't overflow.
    rank = F.struct("length", "has_id", (F.lit(-1).cast("long") - F.col("id")).alias("order"))
    salted = (
        _keyed(docs, id_col, text_col)
        .withColumn("salt", F.pmod(F.xxhash64("id", "length"), F.lit(salts)))
        .groupBy("digest", "salt", "content")
        .agg(F.max(rank).alias("best"), F.count(F.lit(1)).alias("n"))
    )
    # Dealt by digest once, for the groups and for the count of texts in each digest.
    salted = salted.repartition("digest")
    groups = salted.groupBy("digest", "content").agg(F.max("best").alias("best"), F.sum("n").alias("group_size"))
    return groups.select(
        "digest",
        "content",
        F.count(F.lit(1)).over(Window.partitionBy("digest")).alias("n_variants"),
        "best.length",
        "best.has_id",
        (F.lit(-1).cast("long") - F.col("best.order")).alias("id"),
        "group_size",
    )


def _winners(docs: DataFrame, id_col: str, text_col: str, salts: int) -> DataFrame:
    """The groups without their texts; a text stays only where others share its digest."""
    groups = copy_groups(docs, id_col, text_col, salts)
    return materialize(
        groups.select(
            *[F.col(c).alias(f"keep_{c}") for c in ("digest", "length", "has_id", "id")],
            F.when(F.col("n_variants") > 1, F.col("content")).alias("keep_content"),
            "group_size",
        )
    )


def _joined(rows: DataFrame, winners: DataFrame, *also: Column) -> DataFrame:
    """Each row with its group's winner.

    Texts travel to this join only for digests that different texts share.
    """
    same = reduce(lambda a, b: a & b, also, F.col("digest") == F.col("keep_digest"))
    found = rows.drop("content").join(winners.where("keep_content IS NULL"), same)
    shared = winners.where("keep_content IS NOT NULL")
    if shared.isEmpty():
        return found
    return found.unionByName(rows.join(shared, same & (F.col("content") == F.col("keep_content"))).drop("content"))


def _same_row() -> Column:
    return (
        (F.col("length") == F.col("keep_length")) & (F.col("has_id") == F.col("keep_has_id")) & (F.col("id") == F.col("keep_id"))
    )


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """The rows of ``docs`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they match after all ASCII white space is deleted;
    null and empty texts are equal too.  Exactly one row of each group is
    kept, also when rows repeat in full; ``keep_id`` is null only if no row
    of the group has an id.  Input columns with the names of the four added
    ones are replaced.  An empty table gives an empty result.
    """
    winners = _winners(docs, id_col, text_col, salts)
    # Rows that agree in text, id and length compete for one place.
    rivals = Window.partitionBy("digest", "has_id", "id", "length").orderBy("tie")
    rows = _keyed(docs, id_col, text_col).withColumn("place", F.row_number().over(rivals))
    return _joined(rows, winners).select(
        *unpacked(docs, "keep_id", "group_size", "kept", "text_sha256"),
        F.when(F.col("keep_has_id"), F.col("keep_id")).alias("keep_id"),
        "group_size",
        (_same_row() & (F.col("place") == 1)).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """The rows of ``docs`` that :func:`mark_copies` keeps, with their own columns only."""
    winners = _winners(docs, id_col, text_col, salts)
    rivals = Window.partitionBy("digest", "has_id", "id", "length").orderBy("tie")
    rows = _joined(_keyed(docs, id_col, text_col), winners, _same_row())
    return rows.withColumn("place", F.row_number().over(rivals)).where("place = 1").select(*unpacked(docs))
