"""As-of joins: the last known value at or before a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_S = 3600  # length of a time range, whose rows of one key meet in one task
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_LEVELS = 40  # blocks of 2**level ranges; the widest hold all years from 1 to 9999
_SHIFT = 1 << (_LEVELS - 1)  # keeps range numbers before 1970 positive


def _range_of(time: str, range_s: int) -> Column:
    return F.floor(F.timestamp_diff("SECOND", F.expr(_EPOCH), F.col(time)) / range_s) + _SHIFT


def _last_before(asked: DataFrame, known: DataFrame, by: Sequence[str]) -> DataFrame:
    """For each asked (by..., range), the greatest ``latest`` of all earlier ranges.

    The ranges before number n are one block for each binary digit 1 of n, so
    every answer joins a few block maxima, however long the gap before it.
    """
    level = F.explode(F.sequence(F.lit(0), F.lit(_LEVELS - 1))).alias("level")
    blocks = known.select(*by, "range", "latest", level).withColumn("block", F.expr("shiftright(range, level)"))
    blocks = blocks.groupBy(*by, "level", "block").agg(F.max("latest").alias("latest"))
    before = asked.select(*by, "range", level).withColumn("block", F.expr("shiftright(range, level) - 1"))
    before = before.where(F.col("block") % 2 == 0)
    return before.join(blocks, [*by, "level", "block"]).groupBy(*by, "range").agg(F.max("latest").alias("carried"))


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str] = (), time: str = "ts", range_s: int = RANGE_S) -> DataFrame:
    """Every row of ``left`` with ``match``, the last row of ``right`` at or before its ``time``.

    Both have the local time ``time`` and the key columns ``by``.  ``match`` is
    a struct of right's time and other columns, null where nothing is known
    yet or where a key or the time is null.  Of right rows with the same key
    and time, the greatest counts, so their columns must be orderable.

    Rows meet by key and time range; what was last known before a range is
    carried into it by a join.  So neither a long time axis nor a key with
    most of the rows ends up in one task.
    """
    by = list(by)
    value = F.struct(time, *[c for c in right.columns if c != time and c not in by])
    known = right.dropna(subset=[time, *by]).select(*by, _range_of(time, range_s).alias("range"), value.alias("latest"))
    row = F.struct(*left.columns)
    asked = left.dropna(subset=[time, *by]).select(*by, _range_of(time, range_s).alias("range"), row.alias("row"))
    both = known.withColumn("at", F.col(f"latest.{time}")).unionByName(
        asked.withColumn("at", F.col(f"row.{time}")), allowMissingColumns=True
    )
    order = Window.partitionBy(*by, "range").orderBy("at", F.col("row").isNotNull(), "latest")
    within = F.last("latest", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = both.withColumn("within", within).where(F.col("row").isNotNull())
    ends = known.groupBy(*by, "range").agg(F.max("latest").alias("latest"))
    carried = _last_before(asked.select(*by, "range").distinct(), ends, by)
    matched = filled.join(carried, [*by, "range"], "left").select("row.*", F.coalesce("within", "carried").alias("match"))
    incomplete = F.greatest(*[F.col(c).isNull() for c in (time, *by)], F.lit(False))
    return matched.unionByName(left.where(incomplete), allowMissingColumns=True)
