"""The index of stops near each point."""

from __future__ import annotations

import datetime as dt

from celltrail.operators import serving


def test_farthest_entry_of_a_repeated_name_without_grouping(spark):
    at = dt.datetime(2018, 10, 3, 8)
    rows = [("s", at, [("a", 10), ("b", 20), ("a", 30)]), ("s", at.replace(hour=9), [("b", 5), ("c", 5)]), ("t", at, [])]
    points = spark.createDataFrame(rows, "imsi string, ts timestamp_ntz, nearest array<struct<name:string,distance_m:bigint>>")
    index = serving.nearby_index(points)
    got = sorted((r["imsi"], r["ts"].hour, r["name"], r["distance_m"]) for r in index.collect())
    assert got == [("s", 8, "a", 30), ("s", 8, "b", 20), ("s", 9, "b", 5), ("s", 9, "c", 5)]
    assert "Aggregate" not in index._jdf.queryExecution().executedPlan().toString()
