"""The window-based classifier against the rule tables."""

from __future__ import annotations

import random
from itertools import groupby

from pyspark.sql import functions as F

from celltrail.functions import speed
from celltrail.operators.modes import classify
from trajectories import enrich, golden, random_trajectories, expected_modes

SCHEMA = "imsi string, ts timestamp_ntz, distance_m bigint, dt_s bigint, nearest array<struct<name:string,distance_m:bigint>>"


def to_points(spark, rows):
    data = [(r["imsi"], r["ts"], r["dist"], r["dt"], [(n, d) for n, d in r["nearest"]]) for r in rows]
    df = spark.createDataFrame(data, SCHEMA)
    return df.withColumns(
        {"speed": speed("distance_m", "dt_s"), "lon": F.lit(113.0), "lat": F.lit(28.0), "cell": F.lit("c")}
    )


def spark_modes(spark, rows, corrected):
    out = classify(to_points(spark, rows), corrected=corrected).select(
        "imsi", "ts", "base_mode", "mode", "damped_speed"
    )
    return {(r["imsi"], r["ts"]): (r["base_mode"], r["mode"], r["damped_speed"]) for r in out.collect()}


def expected(rows, corrected):
    want = {}
    for _, grp in groupby(rows, key=lambda r: r["imsi"]):
        grp = list(grp)
        for r, m in zip(grp, expected_modes(grp, corrected)):
            want[(r["imsi"], r["ts"])] = m
    return want


def test_golden_trajectory(spark):
    rows = enrich(golden())
    got = spark_modes(spark, rows, corrected=False)
    got_c = spark_modes(spark, rows, corrected=True)
    final = [got[(r["imsi"], r["ts"])][1:] for r in rows]
    fixed = [got_c[(r["imsi"], r["ts"])][1:] for r in rows]
    assert final == [
        ("stay", 0.0), ("stay", 0.0), ("stay", 0.0), ("walk", 0.5), ("bus", 10.2667), ("stay", 0.0),
        ("bus", 3.0), ("bus", 0.0), ("car", 10.6333), ("bus", 2.0), ("stay", 0.0), ("car", 5.0),
        ("car", 4.0), ("subway", 21.12), ("walk", 0.0107), ("stay", 0.0), ("stay", 0.0), ("walk", 0.5),
    ]
    assert [f[0] for f in fixed] == [f[0] for f in final[:8]] + ["subway"] + [f[0] for f in final[9:13]] + ["car"] + [
        f[0] for f in final[14:]
    ]
    assert fixed[8] == ("subway", 21.2667) and fixed[13] == ("car", 10.56)
    assert got == expected(rows, False) and got_c == expected(rows, True)


def test_random_trajectories_match_the_rule_tables(spark):
    for seed in (1, 2, 3):
        rows = enrich(random_trajectories(random.Random(seed), 400))
        for corrected in (False, True):
            assert spark_modes(spark, rows, corrected) == expected(rows, corrected)


def test_input_order_and_partitioning_do_not_matter(spark):
    rows = enrich(random_trajectories(random.Random(7), 200))
    base = spark_modes(spark, rows, False)
    shuffled = list(rows)
    random.Random(8).shuffle(shuffled)
    df = to_points(spark, shuffled).repartition(5)
    out = classify(df).select("imsi", "ts", "base_mode", "mode", "damped_speed").collect()
    assert {(r["imsi"], r["ts"]): (r["base_mode"], r["mode"], r["damped_speed"]) for r in out} == base


def test_a_task_sorts_its_points_twice(spark):
    points = to_points(spark, enrich(golden()))
    plan = classify(points)._jdf.queryExecution().executedPlan().toString()
    # One sort is enough: where a run of still points ends is looked up in the same order.
    assert plan.count("Sort [") == 1
