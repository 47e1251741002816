"""Jobs over several days: trajectories restart every day, later days replace stored entries."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from celltrail.operators import cleaning, forecast
from celltrail.operators.modes import classify
from celltrail.operators.motion import DAY_KEY, with_day_key
from celltrail.plans import pipelines, queries
from celltrail.sources import shared, tables
from test_classifier import to_points
from test_plans import plan_text
from trajectories import enrich, random_trajectories


def test_day_key_matches_separate_days(spark):
    day1 = enrich(random_trajectories(random.Random(21), 60))
    day2 = enrich(random_trajectories(random.Random(22), 60))
    for r in day2:
        r["ts"] = r["ts"] + dt.timedelta(days=1)
    both = to_points(spark, day1 + day2)
    keyed = classify(with_day_key(both), key=DAY_KEY).select("imsi", "ts", "base_mode", "mode", "damped_speed")
    separate = classify(to_points(spark, day1)).unionByName(classify(to_points(spark, day2))).select(
        "imsi", "ts", "base_mode", "mode", "damped_speed"
    )
    assert sorted(map(tuple, keyed.collect())) == sorted(map(tuple, separate.collect()))


def test_backtest_uses_earlier_days_only(spark):
    days = [dt.date(2018, 10, 8) + dt.timedelta(days=i) for i in range(3)]
    rows = [(d, n, s, 50, 50 * u) for d in days for n, s, u in [("a", "08-09", 20000), ("a", "09-10", 60000), ("b", "08-09", 90000)]]
    schema = "day date, name string, slot string, n_obs bigint, sum_u bigint"
    tested = forecast.congestion_backtest(spark.createDataFrame(rows, schema), days[0]).cache()
    later = [(d, n, s, o, u * 3 if d == days[2] else u) for d, n, s, o, u in rows] + [(days[2], "new", "10-11", 1, 5)]
    changed = forecast.congestion_backtest(spark.createDataFrame(later, schema), days[0])
    speeds = lambda t: {(r["day"], r["name"], r["slot"]): r["forecast_speed"] for r in t.collect()}
    assert speeds(tested).items() <= speeds(changed).items()
    assert speeds(changed)[days[2], "new", "10-11"] > 0
    errors = forecast.forecast_errors(tested).first()
    assert errors["forecast_rmse"] < errors["plain_rmse"]


def test_tasks_of_a_week_are_bounded_by_their_positions(spark, monkeypatch):
    rows = [(f"s{i}", dt.datetime(2018, 10, 8 + i % 7, 8, i % 60), i, "1-1", 123.3, 41.6) for i in range(2000)]
    stored = spark.createDataFrame(rows, "imsi string, ts timestamp_ntz, epoch_ms bigint, cell string, lon double, lat double")
    towers = spark.createDataFrame([("1-1", 123.3, 41.6)], "cell string, lon double, lat double")
    stops = spark.createDataFrame([(1, 123.3, 41.6, "公交", "a")], "stop_id bigint, lon double, lat double, kind string, name string")
    monkeypatch.setattr(pipelines, "POSITIONS_PER_TASK", 50)
    points = pipelines.classify_days(stored, towers, stops)
    per_task = [r["count"] for r in points.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 2000 and max(per_task) < 150


def test_first_record_of_a_local_second_wins_when_clocks_go_back(spark):
    hour = dt.datetime(2018, 10, 28, 0, 30, tzinfo=dt.UTC).timestamp()  # 02:30 in Berlin, and again an hour later
    times = [hour + 3600, hour + 0.7, hour + 0.2, hour + 86400]
    raw = spark.createDataFrame([(str(round(t * 1000)), "s", "1", c) for t in times for c in "21"], "time_ms string, imsi string, lac_id string, cell_id string")
    towers = spark.createDataFrame([("1-1", 13.4, 52.5), ("1-2", 13.5, 52.5), ("1-1", 13.3, 52.6)], "cell string, lon double, lat double")
    days, zone = (dt.date(2018, 10, 28), dt.date(2018, 10, 29)), "Europe/Berlin"
    got = cleaning.build_positions_of_days(raw, towers, *days, zone)
    want = cleaning.dedup_positions(cleaning.geocode(cleaning.clean_signals(raw, None, zone), towers))
    rows = lambda df: sorted(tuple(r[c] for c in ("imsi", "ts", "epoch_ms", "cell", "lon", "lat")) for r in df.collect())
    assert rows(got) == rows(want) and len(rows(got)) == 2
    assert "SortAggregate" not in got._jdf.queryExecution().executedPlan().toString()  # it would hold a whole scan in memory


def test_a_week_of_records_is_reduced_in_as_many_tasks_as_it_needs(spark, small_dir, monkeypatch):
    monkeypatch.setattr(shared, "ROWS_PER_TASK", 50)
    raw = tables.read_signal_records(spark, f"{small_dir}/signal_history.parquet")
    found = cleaning.build_positions_of_days(raw, queries._towers(spark, small_dir), *queries.WEEK)
    shuffles = re.findall(r"hashpartitioning\(imsi#\d+, ts#\d+, (\d+)\)", plan_text(found))
    assert shuffles == [str(raw.count() // 50 + 1)]
