"""Ranges of a text's UTF-8 bytes: joining them and cutting them out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_spans(found: DataFrame, min_length: int = 1) -> DataFrame:
    """(id, spans): overlapping and touching rows (id, start, end) joined, in order, as (start, end).

    Joined spans under ``min_length`` bytes are left out.
    """
    in_text = Window.partitionBy("id").orderBy("start", "end")
    reach = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    return (
        found.withColumn("begins", F.coalesce(reach < F.col("start"), F.lit(True)).cast("long"))
        .withColumn("span", F.sum("begins").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .where(F.col("end") - F.col("start") >= min_length)
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def kept_bytes(text: Column, spans: Column) -> Column:
    """The text's UTF-8 bytes outside ``spans``, as binary; all of them where ``spans`` is null.

    Pieces are joined as Latin-1 text, which has one character for each byte.
    """
    data = F.encode(F.coalesce(text, F.lit("")), "UTF-8")
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    stops = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.octet_length(data)))
    pieces = F.zip_with(starts, stops, lambda a, b: F.decode(F.substring(data, a + 1, b - a), "ISO-8859-1"))
    return F.when(spans.isNull(), data).otherwise(F.encode(F.array_join(pieces, ""), "ISO-8859-1"))


def spans_length(spans: Column) -> Column:
    """Bytes that ``spans`` covers; 0 for null."""
    return F.coalesce(F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]), F.lit(0).cast("long"))
