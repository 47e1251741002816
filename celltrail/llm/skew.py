"""Joins in which a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 1000  # a key with more than this part of all rows is joined apart


def join_counted(rows: DataFrame, values: DataFrame, key: str, count: str) -> DataFrame:
    """Inner join of ``rows`` with ``values``, which has one row for each key and its ``count`` of rows.

    Keys with more than a thousandth of all rows are fewer than a thousand,
    so their values are broadcast and their rows stay where they are.  Only
    the other rows are shuffled.  Both tables are read twice and should be
    stored ones.  Null keys match nothing.
    """
    total = values.agg(F.sum(count)).first()[0] or 0
    hot = values.where(F.col(count) > total / HOT_SHARE)
    cold = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(F.broadcast(hot), key).unionByName(cold.join(values, key))
