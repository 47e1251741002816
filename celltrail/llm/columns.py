"""Adding result columns beside whatever columns the input has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(docs: DataFrame) -> Column:
    """All columns of a row as one struct, so that internal names cannot clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")


def unpacked(docs: DataFrame, *replaced: str) -> list[Column]:
    """The columns of ``docs`` taken out of ``row`` again, except those that ``replaced`` names."""
    taken = {c.lower() for c in replaced}
    return [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c.lower() not in taken]
