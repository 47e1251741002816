"""Publishing to an external store: everything or nothing."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from celltrail.sources.sinks import StagedWriter, publish_kv_with_client


def folder_client(folder: str):
    """A made-up store in a folder, which all tasks of the test can reach."""

    class Client:
        def stage(self, publication, part, rows):
            with open(f"{folder}/{publication}.{part}", "a") as out:
                out.writelines(json.dumps(r) + "\n" for r in rows)

        def publish(self, publication, parts):
            found = {}
            for part in parts:
                if os.path.exists(f"{folder}/{publication}.{part}"):
                    found |= {r[2]: r[4] for r in map(json.loads, open(f"{folder}/{publication}.{part}"))}
            with open(f"{folder}/published", "w") as out:
                json.dump(found, out)
            self.discard(publication)

        def discard(self, publication):
            for name in os.listdir(folder):
                if name.startswith(f"{publication}."):
                    os.remove(f"{folder}/{name}")

    return Client


def entries(spark, n, value):
    return spark.range(0, n, 1, 4).select(
        F.lit(0).alias("db"), F.lit("string").alias("type"), F.concat(F.lit("k"), "id").alias("key"), F.lit("").alias("field"), value.alias("value")
    )


def test_a_failed_task_publishes_nothing(spark, scratch):
    client = folder_client(scratch)
    publish_kv_with_client(entries(spark, 100, F.lit("old")), client, batch=7)
    before = {f"k{i}": "old" for i in range(100)}
    assert json.load(open(f"{scratch}/published")) == before
    broken = F.when(F.col("id") == 99, F.raise_error(F.lit("made to fail"))).otherwise(F.lit("new"))
    with pytest.raises(Exception, match="made to fail"):
        publish_kv_with_client(entries(spark, 100, broken), client, batch=7)
    assert json.load(open(f"{scratch}/published")) == before
    assert os.listdir(scratch) == ["published"]


def test_a_repeated_task_is_published_once(scratch):
    writer = StagedWriter(folder_client(scratch), "p", 2)
    row = lambda key, value: (0, "string", key, "", value)
    writer.write(iter([row("a", "lost"), row("only in the lost attempt", "lost")]))
    kept = writer.write(iter([row("a", "kept"), row("b", "kept"), row("c", "kept")]))
    writer.commit([kept, None])
    assert json.load(open(f"{scratch}/published")) == {"a": "kept", "b": "kept", "c": "kept"}
    assert os.listdir(scratch) == ["published"]
