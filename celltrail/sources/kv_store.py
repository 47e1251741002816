"""The stored serving store: Parquet files in hash buckets of the keys.

An upsert rewrites only the buckets whose entries it changes and then adds a
small state file that names the newest files of every bucket.  Readers follow
the last complete state file, so a write that fails halfway changes nothing.

Below the store's folder, ``write-<n>-<token>`` holds the buckets rewritten by
the n-th write (``entries``) and what it changed (``changes``), and
``state-<n>`` names the files that make up the store after it.  Older ones stay
until the store's owner removes them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64  # of a new store; each should fit into one task's memory
KEY = ["db", "type", "key", "field"]
_ENTRY = "db int, type string, key string, field string, value string, version bigint"


def _states(spark: SparkSession, path: str, complete: bool = True) -> list[int]:
    """Numbers of the writes whose state files are complete, or of all begun ones, in order."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/state-*{'/_SUCCESS' if complete else ''}")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    folders = [f.getPath().getParent() if complete else f.getPath() for f in found or []]
    return sorted(int(folder.getName().rpartition("-")[2]) for folder in folders)


def _last_state(spark: SparkSession, path: str, buckets: int) -> dict:
    known = _states(spark, path)
    if not known:
        return {"buckets": buckets, "files": {}}
    return json.loads(spark.read.text(f"{path}/state-{known[-1]}").first()[0])


def _entries(spark: SparkSession, path: str, state: dict, buckets: list[int] | None = None) -> DataFrame:
    """The entries of the named buckets, or of all; files of other buckets aren't opened."""
    files = [f"{path}/{folder}/entries/bucket={b}" for b, folder in state["files"].items() if buckets is None or int(b) in buckets]
    return spark.read.schema(_ENTRY).parquet(*files) if files else spark.createDataFrame([], _ENTRY)


def read_kv_store(spark: SparkSession, path: str) -> DataFrame | None:
    """The store's current entries with the ``version`` that wrote each; None before the first write."""
    return _entries(spark, path, _last_state(spark, path, BUCKETS)) if _states(spark, path) else None


def read_changes(spark: SparkSession, path: str) -> DataFrame | None:
    """What each write changed: the entry's key, ``old_value``, ``new_value``, ``version`` and the ``write`` number.

    ``old_value`` is null for a new key.  Entries written again with the same
    value are left out.  Applied in the order of ``write``, the rows bring
    another store to the same values.  None before the first write.
    """
    known = _states(spark, path)
    if not known:
        return None
    folders = [json.loads(row[0])["folder"] for row in spark.read.text([f"{path}/state-{n}" for n in known]).collect()]
    changed = spark.read.schema(f"{_ENTRY}, old_value string, is_new boolean, write int").parquet(*[f"{path}/{f}/changes" for f in folders])
    return changed.where("is_new OR NOT value <=> old_value").select(*KEY, "old_value", F.col("value").alias("new_value"), "version", "write")


def upsert_kv_store(entries: DataFrame, path: str, version: int | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Merge ``entries`` into the store at ``path`` and return what it then holds.

    An entry replaces the stored one with its key unless that has a higher
    ``version``, which is by default the number of the write.  Of entries
    with the same key in one write, the one with the greatest value counts;
    those without a database or key are left out.
    ``buckets`` is used for a new store only.  If nothing changes, nothing is
    written.
    """
    spark = entries.sparkSession
    state = _last_state(spark, path, buckets)
    number = max(_states(spark, path, complete=False), default=0) + 1  # two writers at once can't both end
    folder = f"write-{number}-{uuid.uuid4().hex[:8]}"
    bucket = F.pmod(F.xxhash64("db", "type", "key"), F.lit(state["buckets"])).cast("int")
    new = (
        entries.where("db IS NOT NULL AND key IS NOT NULL")
        .select(F.col("db").cast("int").alias("db"), F.coalesce("type", F.lit("string")).alias("type"), "key", F.coalesce("field", F.lit("")).alias("field"), "value")
        .groupBy(*KEY)
        .agg(F.max("value").alias("value"))
        .select(*KEY, "value", F.lit(number if version is None else version).cast("bigint").alias("version"), bucket.alias("bucket"))
    )
    current = _entries(spark, path, state).select(*KEY, F.col("value").alias("old_value"), F.col("version").alias("old_version"), F.lit(False).alias("is_new"))
    wins = "old_version IS NULL OR version > old_version OR version = old_version AND NOT value <=> old_value"
    changed = new.join(current, KEY, "left").where(wins).select(*KEY, "value", "version", "old_value", F.coalesce("is_new", F.lit(True)).alias("is_new"), F.lit(number).alias("write"), "bucket")
    changed.write.parquet(f"{path}/{folder}/changes")
    changed = spark.read.schema(f"{_ENTRY}, bucket int").parquet(f"{path}/{folder}/changes")
    altered = [row[0] for row in changed.select("bucket").distinct().collect()]
    if altered:
        kept = _entries(spark, path, state, altered).join(changed, KEY, "left_anti")
        merged = kept.withColumn("bucket", bucket).unionByName(changed)
        merged.repartition("bucket").write.partitionBy("bucket").parquet(f"{path}/{folder}/entries")
        files = state["files"] | {str(b): folder for b in altered}
        state = {"buckets": state["buckets"], "folder": folder, "files": files}
        spark.createDataFrame([(json.dumps(state),)], "state string").coalesce(1).write.text(f"{path}/state-{number}")
    return _entries(spark, path, state)
