"""Cases that once gave wrong answers; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from celltrail.operators import forecast, graph, spatial
from celltrail.plans import queries
from celltrail.sources import kv_store, saved_points, tables
from celltrail.sources.shared import shared_folder

STOP = "stop_id long, lon double, lat double, kind string, name string"
LINE = "460000000000001,20181003{time},{metres}.0,{gap},0.5000,1-2,113.1-28.2,{stops},{mode},}}"


def line(time="080000", metres="10", gap="20", stops="a:5.0|b:7.0", mode="驻留"):
    return LINE.format(time=time, metres=metres, gap=gap, stops=stops, mode=mode)


def saved(spark, *lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_long_chain_is_one_component_in_few_rounds(spark, monkeypatch):
    n, rounds = 5000, []
    path = [0, *range(n - 1, 0, -1)]  # two areas meet at one end
    name = "c{:05d}".format
    edges = spark.createDataFrame([(name(a), name(b)) for a, b in zip(path, path[1:])], "src string, dst string")
    step = graph.lower_labels
    monkeypatch.setattr(graph, "lower_labels", lambda *a: rounds.append(1) or step(*a))
    found = graph.connected_components(spark.createDataFrame([(name(i),) for i in range(n)], "v string"), edges)
    assert [tuple(r) for r in found.groupBy("component").count().collect()] == [(name(0), n)]
    assert len(rounds) < 20


def test_near_stay_towers_merge_at_high_latitude(spark):
    ts = dt.datetime(2018, 10, 3, 9)
    east = 0.0118  # degrees of longitude, about 450 m at 70 degrees north
    runs = spark.createDataFrame(
        [("s1", ts, "workplace", 20.0, 70.0, 700), ("s2", ts, "workplace", 20.0 + east, 70.0, 900)],
        "imsi string, start_ts timestamp_ntz, place_type string, lon double, lat double, dwell_s long",
    )
    assert graph.stay_point_clusters(runs).select("n_towers", "n_subscribers").collect() == [(2, 2)]


def test_rewritten_stops_are_read_again_and_the_date_line_is_no_border(spark, scratch):
    tower = spark.createDataFrame([(179.999, 10.0, "1-1")], "lon double, lat double, cell string")
    path = f"{scratch}/stops"
    for stop_id, lon in ((1, 179.0), (2, -179.999)):
        rows = [(stop_id, lon, 10.0, "bus", f"stop {stop_id}"), (9, 178.5, 10.0, "bus", "far")]
        spark.createDataFrame(rows, STOP).write.mode("overwrite").parquet(path)
        near = spatial.tower_nearest_stops(tower, spark.read.parquet(path), k=1).first()["nearest"]
        assert [s["stop_id"] for s in near] == [stop_id]


def test_oversized_numbers_reject_a_saved_line(spark):
    big = "9" * 20
    bad = [line(metres=big), line(gap=big), line(stops=f"a:{big}.0|b:7.0"), line(gap="20\n")]
    lines = saved(spark, line(), *bad)
    assert saved_points.parse_saved_points(lines).count() == 1
    assert {r["line"] for r in saved_points.quarantine_saved_lines(lines).collect()} == set(bad)


def test_store_keeps_the_newest_value_of_each_key(spark, scratch):
    schema = "db int, type string, key string, field string, value string"
    path = f"{scratch}/store"
    kv_store.upsert_kv_store(spark.createDataFrame([(0, "string", "a", "", "1"), (0, "string", "b", "", "1")], schema), path)
    kv_store.upsert_kv_store(spark.createDataFrame([(0, "string", "b", "", "2"), (1, "string", "b", "", "3")], schema), path)
    rows = kv_store.read_kv_store(spark, path).select("db", "key", "value").collect()
    assert sorted(map(tuple, rows)) == [(0, "a", "1"), (0, "b", "2"), (1, "b", "3")]


def test_positions_table_reads_back(spark, small_dir, scratch):
    want = queries.build_positions(spark, small_dir)
    saved_points.write_positions_table(want, f"{scratch}/positions")
    got = spark.read.parquet(f"{scratch}/positions").drop("day").select(*want.columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_main_chain_reshuffles_no_raw_rows_and_sorts_in_no_single_task(spark, small_dir):
    plan = queries.classify_trips(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION" not in plan and "SinglePartition" not in plan


def test_ordered_results(spark, small_dir):
    names = [(r["name"], r["slot"]) for r in queries.station_congestion(spark, small_dir).collect()]
    assert names == sorted(names, key=lambda x: (x[0].encode(), x[1])) or names == sorted(names, key=lambda x: (x[1], x[0].encode()))
    keys = [(int(x[0]), x[1]) for x in (re.split(",", r["line"]) for r in queries.export_point_lines(spark, small_dir).collect())]
    assert keys == sorted(keys)


def test_forecast_blends_a_slot_with_its_stop(spark):
    stops = spark.createDataFrame([(1, 113.0, 28.0, "bus", "a"), (2, 113.0, 28.0, "bus", "b")], STOP)
    slot = forecast.HOUR_SLOTS[0]
    sums = spark.createDataFrame([("a", slot, 20, 20 * 40000), ("a", forecast.HOUR_SLOTS[1], 20, 20 * 80000)], "name string, slot string, n_obs long, sum_u long")
    found = {(r["name"], r["slot"]): r["forecast_speed"] for r in forecast.congestion_forecast(sums, stops).collect()}
    assert found["a", slot] == 5.0  # 20 observations at 4 m/s and 20 at the stop's mean of 6 m/s
    assert found["b", slot] == forecast.FREE_FLOW_SPEED


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(session)
    session.conf["spark.checkpoint.dir"] = "s3://bucket/shared/"
    assert shared_folder(session) == "s3://bucket/shared"
