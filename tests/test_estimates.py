"""Approximate, sampled, learned and graph queries against exact or brute-force results."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F
from celltrail.operators.graph import connected_components
from celltrail.plans import queries


def test_connected_components_brute_force(spark):
    # Made-up graph: a chain, a star, a triangle and isolated vertices.
    edges = [("c", "b"), ("b", "a"), ("d", "c"), ("x", "y"), ("x", "z"), ("p", "q"), ("q", "r"), ("r", "p")]
    verts = sorted({v for e in edges for v in e} | {"lonely", "zz"})
    comp = connected_components(
        spark.createDataFrame([(v,) for v in verts], "v string"), spark.createDataFrame(edges, "src string, dst string")
    )
    got = {r["v"]: r["component"] for r in comp.collect()}
    parent = {v: v for v in verts}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    assert got == {v: find(v) for v in verts}


def test_handover_components_cover_all_cells(spark, small_dir):
    comp = queries.handover_components(spark, small_dir)
    cells = queries.positions(spark, small_dir).select("cell").distinct().count()
    assert comp.count() == cells
    bad = comp.groupBy("component").agg(F.count(F.lit(1)).alias("n"), F.max("component_size").alias("s")).where("n != s")
    assert bad.count() == 0
    assert comp.where(F.col("component") > F.col("cell")).count() == 0


def test_sketches_within_bounds(spark, small_dir):
    est = queries.approx_tower_hour_subscribers(spark, small_dir)
    exact = queries.tower_hourly_load(spark, small_dir)
    j = est.join(exact, ["cell", "hour"])
    assert j.count() == exact.count() == est.count()
    within = j.where(F.abs(F.col("n_subscribers_est") - F.col("n_subscribers")) <= 0.05 * F.col("n_subscribers")).count()
    assert within >= 0.95 * j.count()
    top = queries.approx_top_towers(spark, small_dir).collect()
    assert len(top) == 20
    counts = {r["cell"]: r["n_records"] for r in queries.tower_hourly_load(spark, small_dir).groupBy("cell").agg(F.sum("n_records").alias("n_records")).collect()}
    assert all(counts[r["cell"]] == r["n_records_est"] for r in top)
    assert sorted(counts.values(), reverse=True)[:20] == [r["n_records_est"] for r in top]


def test_quantiles_rank_error(spark, small_dir):
    obs = queries.transit_observations(spark, small_dir)
    speeds = {}
    for r in obs.select("name", "speed").collect():
        speeds.setdefault(r["name"], []).append(r["speed"])
    for r in queries.approx_station_speed_quantiles(spark, small_dir).collect():
        vals = sorted(speeds[r["name"]])
        n = len(vals)
        assert r["n_obs"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert any(abs(k - target) <= slack for k in ranks)


def test_sampled_congestion_is_a_subset(spark, small_dir):
    sample = queries.sampled_station_congestion(spark, small_dir)
    full = queries.station_congestion_corrected(spark, small_dir)
    j = sample.join(full, ["name", "slot"])
    assert j.count() == sample.count()
    assert j.where(F.col("n_obs_sample") > F.col("n_obs")).count() == 0


def test_forecast_covers_grid(spark, small_dir):
    fc = queries.congestion_forecast(spark, small_dir)
    names = queries.station_directory(spark, small_dir).count()
    assert fc.count() == 24 * names
    assert fc.where(F.col("forecast_speed").isNull() | (F.col("forecast_speed") < 0)).count() == 0
