"""All analysis tasks at once against each task on its own, and tables stored for lookups."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from celltrail.operators import estimates
from celltrail.plans import queries
from celltrail.sources import daily, saved_points


def assert_same_rows(one, other):
    other = other.select(one.columns)
    assert one.exceptAll(other).count() == other.exceptAll(one).count() == 0


def test_one_second_is_looked_up_without_the_day(spark, small_dir, scratch):
    found = queries.positions(spark, small_dir).cache()
    saved_points.write_positions_by_tick(found, scratch + "/ticks")
    assert_same_rows(saved_points.read_positions_by_tick(spark, scratch + "/ticks"), found.select("ts", "imsi", "lon", "lat"))
    at = found.agg(F.max("ts")).first()[0]
    one = saved_points.read_positions_by_tick(spark, scratch + "/ticks", at)
    assert one.count() == found.where(F.col("ts") == F.lit(str(at)).cast("timestamp_ntz")).count() > 0
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(tod), EqualTo(tod," in plan and "PartitionFilters: [isnotnull(day" in plan


def test_riders_of_any_span_from_daily_sketches(spark, scratch):
    days = [dt.date(2018, 10, 8) + dt.timedelta(days=i) for i in range(3)]
    # Made-up riders: 3,000 a day at one stop, half of them the next day's too; two people at another.
    rows = [(f"r{1500 * i + j}", d, "big") for i, d in enumerate(days) for j in range(3000)]
    rows += [("x", days[0], "small"), ("x", days[2], "small"), ("y", days[2], "small"), ("y", days[2], "small")]
    observed = spark.createDataFrame(rows, "imsi string, day date, name string").withColumn("ts", F.col("day").cast("timestamp_ntz"))
    path = scratch + "/riders"
    for day in [*days, days[1]]:  # each day on its own, one of them again
        daily.add_days(estimates.daily_stop_riders(observed.where(F.col("day") == F.lit(day))), path)
    spans = estimates.runs_of_days(spark, days[0], days[2])
    found = {(r["name"], r["first_day"], r["last_day"]): r for r in estimates.stop_riders_by_span(daily.read_days(spark, path), spans).collect()}
    expected = {}
    for name in ("big", "small"):
        for i, first in enumerate(days):
            for last in days[i:]:
                inside = [r for r in rows if r[2] == name and first <= r[1] <= last]
                if inside:
                    expected[name, first, last] = (len(inside), len({r[0] for r in inside}))
    assert found.keys() == expected.keys()
    for key, (n_obs, riders) in expected.items():
        assert found[key]["n_obs"] == n_obs
        assert abs(found[key]["n_riders_est"] - riders) <= 0.05 * riders
