"""Tables that grow by whole days, each written on its own."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def add_days(rows: DataFrame, path: str) -> None:
    """Add the local days that ``rows`` holds (column ``day``) to the table at ``path``.

    Days already there aren't read.  A day written again replaces its earlier
    rows for readers; the files stay until the table's owner removes them.
    """
    written = rows.withColumn("written", F.lit(time.time_ns()))
    written.repartition("day").write.mode("append").partitionBy("day", "written").parquet(path)


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """Each day's rows as last written; filters on ``day`` skip the files of other days."""
    stored = spark.read.parquet(path)
    newest = stored.groupBy("day").agg(F.max("written").alias("written"))
    return stored.join(newest, ["day", "written"]).drop("written")
