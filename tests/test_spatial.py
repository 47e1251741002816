"""The grid search for nearest stops against brute force."""

from __future__ import annotations

import math
import random

from celltrail.operators.spatial import nearest_stops_of_coordinates


def brute(coords, stops, k):
    def dist(a, b):
        c = math.sin(math.radians(a[1])) * math.sin(math.radians(b[1])) + math.cos(math.radians(a[1])) * math.cos(
            math.radians(b[1])
        ) * math.cos(math.radians(a[0] - b[0]))
        return math.floor(6371000.0 * math.acos(max(-1.0, min(1.0, c))) + 0.5)

    out = {}
    for lon, lat in coords:
        ranked = sorted((dist((lon, lat), (s[2], s[3])), s[0]) for s in stops)
        out[(lon, lat)] = [(sid, d) for d, sid in ranked[:k]]
    return out


def test_grid_search_is_exact(spark):
    rng = random.Random(3)
    # Made-up stops: a dense cluster, a sparse ring and a few far-away outliers.
    stops = [(i, f"s{i}", 113.2 + rng.gauss(0, 0.03), 28.2 + rng.gauss(0, 0.03)) for i in range(300)]
    stops += [(1000 + i, f"r{i}", 113.2 + 0.5 * math.cos(i), 28.2 + 0.5 * math.sin(i)) for i in range(20)]
    stops += [(2000, "far", 120.0, 40.0), (2001, "antimeridian", -179.9, 0.0), (2002, "polar", 10.0, 89.9)]
    coords = [(113.2 + rng.uniform(-1, 1), 28.2 + rng.uniform(-1, 1)) for _ in range(150)]
    coords += [(179.95, 0.0), (10.0, 89.95), (-70.0, -33.0), (113.2, 28.2)]
    stops_df = spark.createDataFrame(stops, "stop_id bigint, name string, lon double, lat double")
    coords_df = spark.createDataFrame(coords, "lon double, lat double")
    got = {
        (r["lon"], r["lat"]): [(e["stop_id"], e["distance_m"]) for e in r["nearest"]]
        for r in nearest_stops_of_coordinates(coords_df, stops_df, 6).collect()
    }
    assert got == brute(coords, stops, 6)


def test_fewer_stops_than_k(spark):
    stops_df = spark.createDataFrame([(1, "a", 10.0, 10.0), (2, "b", 11.0, 10.0)], "stop_id bigint, name string, lon double, lat double")
    coords_df = spark.createDataFrame([(10.5, 10.0)], "lon double, lat double")
    row = nearest_stops_of_coordinates(coords_df, stops_df, 6).collect()[0]
    assert [e["stop_id"] for e in row["nearest"]] == [1, 2]


def test_lone_coordinates_beside_a_dense_area(spark):
    rng = random.Random(5)
    # Made-up stops: thousands within a kilometre, right beside a square's edge at 112.5 degrees.
    stops = [(i, f"s{i}", 112.5 + rng.uniform(0, 0.01), 28.125 + rng.uniform(0, 0.01)) for i in range(2000)]
    coords = [(112.5 - rng.expovariate(20), 28.125 - rng.expovariate(20)) for _ in range(60)]
    coords += [(0.0, 0.0), (-180.0, -90.0), (180.0, 90.0), (112.505, 28.13)]
    stops_df = spark.createDataFrame(stops, "stop_id bigint, name string, lon double, lat double")
    found = nearest_stops_of_coordinates(spark.createDataFrame(coords, "lon double, lat double"), stops_df, 6).collect()
    assert {(r["lon"], r["lat"]): [(e["stop_id"], e["distance_m"]) for e in r["nearest"]] for r in found} == brute(coords, stops, 6)
