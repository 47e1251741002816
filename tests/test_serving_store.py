"""The stored serving store and the entries published into it; all entries are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from celltrail.plans import queries
from celltrail.sources import kv_store

ENTRY = "db int, type string, key string, field string, value string"


def entries(spark, pairs):
    return spark.createDataFrame([(0, "string", k, "", v) for k, v in pairs], ENTRY)


def held(store):
    return {(r["key"], r["field"]): r["value"] for r in store.collect()}


def bucket_files(path):
    return {f for f in (os.path.join(d, f) for d, _, files in os.walk(path) for f in files) if "/entries/" in f and f.endswith(".parquet")}


def test_one_changed_key_rewrites_one_bucket(spark, scratch):
    path = f"{scratch}/store"
    first = {f"k{i}": str(i) for i in range(200)}
    kv_store.upsert_kv_store(entries(spark, first.items()), path, version=1, buckets=8)
    before = bucket_files(path)
    assert len(before) == 8
    store = kv_store.upsert_kv_store(entries(spark, (first | {"k7": "new"}).items()), path, version=1)
    assert len(bucket_files(path) - before) == 1
    assert held(store) == {(k, ""): v for k, v in (first | {"k7": "new"}).items()}
    after = bucket_files(path)
    again = kv_store.upsert_kv_store(entries(spark, [("k7", "new"), (None, "x")]), path, version=1)
    assert bucket_files(path) == after and held(again) == held(store)


def test_a_failed_write_changes_nothing(spark, scratch):
    path = f"{scratch}/store"
    kv_store.upsert_kv_store(entries(spark, [("a", "1"), ("b", "1")]), path)
    broken = entries(spark, [("a", "2"), ("c", "2")]).withColumn("value", F.when(F.col("key") == "c", F.raise_error(F.lit("lost"))).otherwise(F.col("value")))
    with pytest.raises(Exception, match="lost"):
        kv_store.upsert_kv_store(broken, path)
    os.makedirs(f"{path}/state-2")  # what a write leaves that ended before its state file was complete
    assert held(kv_store.read_kv_store(spark, path)) == {("a", ""): "1", ("b", ""): "1"}
    assert held(kv_store.upsert_kv_store(entries(spark, [("a", "3")]), path)) == {("a", ""): "3", ("b", ""): "1"}


def test_changes_lead_another_store_to_the_same_values(spark, scratch):
    path = f"{scratch}/store"
    for version, pairs in [(1, [("a", "1"), ("b", "1")]), (2, [("a", "1"), ("b", "2"), ("c", "2")]), (1, [("c", "old"), ("d", "1")])]:
        store = kv_store.upsert_kv_store(entries(spark, pairs), path, version=version)
    changes = sorted(tuple(r) for r in kv_store.read_changes(spark, path).select("write", "key", "old_value", "new_value", "version").collect())
    assert changes == [(1, "a", None, "1", 1), (1, "b", None, "1", 1), (2, "b", "1", "2", 2), (2, "c", None, "2", 2), (3, "d", None, "1", 1)]
    copy = {}
    for _, key, _, value, _ in changes:
        copy[key, ""] = value
    assert held(store) == copy
    assert {(r["key"], r["version"]) for r in store.collect()} == {("a", 2), ("b", 2), ("c", 2), ("d", 1)}


def test_stores_that_were_never_written(spark, scratch):
    assert kv_store.read_kv_store(spark, f"{scratch}/none") is None and kv_store.read_changes(spark, f"{scratch}/none") is None
    assert kv_store.upsert_kv_store(entries(spark, [("a", "1")]).limit(0), f"{scratch}/none").count() == 0
