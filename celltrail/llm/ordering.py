"""Places of rows in a sorted order, found without sorting any group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celltrail.llm.columns import packed, unpacked
from celltrail.sources.shared import materialize


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``group_no``, ``place`` and ``group_size``, all of them long.

    ``place`` counts a group's rows from 0 in the order of the columns
    ``order``; ``group_no`` counts the groups from 0 in the order of ``group``.
    Null comes first, and a null group is a group like any other.  Input
    columns with the names of the three are replaced.

    The rows are range-sorted once, so a group of any size spreads over many
    tasks.  What each task holds of each group is counted, and only these
    counts, one for each task and group, are put into order by windows.
    """
    sorted_rows = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    kept = materialize(sorted_rows.select(packed(rows), F.col(group).alias("in_group"), F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("row_no")))
    pieces = materialize(kept.groupBy(F.col("in_group").alias("piece_group"), F.col("task").alias("piece_task")).agg(F.count("*").alias("n"), F.min("row_no").alias("first_no")))
    in_group = Window.partitionBy("piece_group").orderBy("piece_task")
    starts = F.sum("n").over(in_group.rowsBetween(Window.unboundedPreceding, -1))
    # A group's first piece tells its number: earlier pieces of its task, and earlier tasks' groups.
    placed = pieces.select("*", F.coalesce(starts, F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy("piece_group")).alias("group_size"))
    begun = placed.where("before = 0").withColumn("in_task", F.row_number().over(Window.partitionBy("piece_task").orderBy("first_no")))
    per_task = begun.groupBy(F.col("piece_task").alias("begun_task")).agg(F.count("*").alias("begun"))
    earlier = per_task.select("begun_task", F.coalesce(F.sum("begun").over(Window.orderBy("begun_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    numbers = begun.join(earlier, F.col("piece_task") == F.col("begun_task")).select(
        F.col("piece_group").alias("numbered_group"), (F.col("earlier") + F.col("in_task") - 1).alias("group_no")
    )
    placed = materialize(placed.join(numbers, F.col("piece_group").eqNullSafe(F.col("numbered_group"))))
    return kept.join(placed, (F.col("task") == F.col("piece_task")) & F.col("in_group").eqNullSafe(F.col("piece_group"))).select(
        *unpacked(rows, "group_no", "place", "group_size"), "group_no", (F.col("row_no") - F.col("first_no") + F.col("before")).alias("place"), "group_size"
    )
