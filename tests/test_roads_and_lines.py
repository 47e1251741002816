"""Car speeds on the map and lines needed for journeys, against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

from celltrail.operators.roads import road_congestion_map
from celltrail.operators.transfers import transit_transfer_demand


def test_cars_are_observed_every_full_minute(spark):
    rng = random.Random(4)
    start = dt.datetime(2018, 10, 3, 7, 50)
    points, expected = [], defaultdict(list)
    for who in ("a", "b", "c"):
        at, before = start, None
        for _ in range(60):
            here = (at, 113 + rng.random() / 20, 28 + rng.random() / 20)
            mode, speed = rng.choice(["car", "car", "bus"]), rng.randrange(100000) / 10000
            points.append((who, *here, mode, speed))
            if before and mode == "car":
                minute = before[0].replace(second=0) + dt.timedelta(minutes=1)
                while minute <= at:
                    share = (minute - before[0]) / (at - before[0])
                    x, y = (math.floor(100 * (before[i] + share * (here[i] - before[i]))) for i in (1, 2))
                    expected[x, y, f"{minute.hour:02d}-{(minute.hour + 1) % 24:02d}"].append((who, speed))
                    minute += dt.timedelta(minutes=1)
            before, at = here, at + dt.timedelta(seconds=rng.choice([5, 30, 60, 200, 1500]))
    rows = road_congestion_map(spark.createDataFrame(points, "imsi string, ts timestamp_ntz, lon double, lat double, mode string, damped_speed double"))
    got = {(r["x"], r["y"], r["slot"]): r for r in rows.collect()}
    assert got.keys() == expected.keys()
    for square, seen in expected.items():
        row, mean = got[square], sum(s for _, s in seen) / len(seen)
        assert (row["n_obs"], row["n_cars"]) == (len(seen), len({w for w, _ in seen}))
        assert abs(row["avg_speed"] - mean) < 0.0001
        assert row["level"] == ("clear" if row["avg_speed"] > 5 else "congested" if row["avg_speed"] > 2 else "jammed")


def test_fewest_lines_between_stops(spark):
    rng = random.Random(6)
    metre = 1 / 111194.93  # degrees of latitude
    # Made-up town: 40 stops along a street, some within walking distance, each served by up to two of 14 lines.
    stops, y = [], 0
    for i in range(40):
        y += rng.choice([150, 500, 599, 601, 900, 4000])
        stops.append((i, 113.0, 28 + y * metre, f"s{i % 36}", {f"l{rng.randrange(14)}" for _ in range(rng.choice([0, 1, 1, 2]))}))
    stops.append((99, 115.0, 28.0, "island", {"ferry"}))
    served = [(i, lon, lat, name, line) for i, lon, lat, name, lines in stops for line in lines]
    names = sorted({s[3] for s in stops})
    journeys = [(a, b, 1) for a in names for b in names] + [("s1", "s2", 4), ("", "s1", 9), ("s1", "", 9)]
    links = defaultdict(set)
    for _, lon, lat, _, line in served:
        for _, lon2, lat2, _, other in served:
            if lon == lon2 and math.floor(abs(lat - lat2) / metre + 0.5) < 600:
                links[line].add(other)

    def fewest(a, b):
        if a == b:
            return 0
        reached, goal, n = {r[4] for r in served if r[3] == a}, {r[4] for r in served if r[3] == b}, 1
        while not reached & goal:
            wider = reached.union(*(links[line] for line in reached))
            if wider == reached:
                return None
            reached, n = wider, n + 1
        return n

    found = transit_transfer_demand(
        spark.createDataFrame(journeys, "from_stop string, to_stop string, n_journeys bigint"),
        spark.createDataFrame(served, "stop_id bigint, lon double, lat double, name string, line string"),
    ).collect()
    assert {(r["from_stop"], r["to_stop"]): r["n_lines"] for r in found} == {(a, b): fewest(a, b) for a in names for b in names}
    assert {r["n_journeys"] for r in found if (r["from_stop"], r["to_stop"]) == ("s1", "s2")} == {5}
