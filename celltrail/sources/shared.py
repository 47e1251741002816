"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; a session without one gets a temporary folder.

    Every executor can read the configured folder, so what is written there
    survives the loss of an executor.  The temporary folder serves sessions
    on one machine only; on a cluster, its absence is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="celltrail-shared-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


ROWS_PER_TASK = 500_000  # a task that labels positions needs about 600 bytes of memory for each


def spread(df: DataFrame, *keys: str, n_rows: int | None = None, per_task: int | None = None) -> DataFrame:
    """Deal rows out by ``keys`` over as many tasks as their number asks for.

    A task's memory then doesn't grow with the table, whatever number of
    shuffle partitions is set.  Without ``n_rows``, at most how many rows
    there are, they are counted; pass a stored table then.
    """
    n_rows = df.count() if n_rows is None else n_rows
    parts = max(df.sparkSession.sparkContext.defaultParallelism, n_rows // (per_task or ROWS_PER_TASK) + 1)
    return df.repartition(parts, *keys)


def materialize(df: DataFrame, *partitions: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared folder and read it back.

    Later steps start from the files instead of repeating the work before
    them, and Spark plans joins from the files' real sizes.  With columns in
    ``partitions``, later filters on them skip the other files.  The files
    are removed when the application ends.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/table-{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    df.write.parquet(path, partitionBy=list(partitions) or None)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path)
