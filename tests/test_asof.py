"""As-of joins against brute force."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from celltrail.operators.asof import asof_join
from celltrail.operators.serving import resolve_snapshot_ticks

START = dt.datetime(2018, 10, 3)


def test_last_value_is_carried_over_gaps(spark):
    rng = random.Random(2)
    at = lambda: START + dt.timedelta(seconds=rng.choice([rng.randrange(7200), rng.randrange(10**6), -rng.randrange(3 * 10**9)]))
    known = [(rng.choice("abc"), at(), i) for i in range(150)] + [(None, START, -1), ("a", None, -2)]
    known += [("a", START, 500), ("a", START, 501)]
    asked = [(i, rng.choice("abcd"), at()) for i in range(300)] + [(300, None, START), (301, "a", None), (302, "a", START), (302, "a", START)]
    joined = asof_join(
        spark.createDataFrame(asked, "id int, who string, ts timestamp_ntz"),
        spark.createDataFrame(known, "who string, ts timestamp_ntz, v int"),
        by=["who"],
    )
    assert joined.columns == ["id", "who", "ts", "match"]

    def last(who, ts):
        earlier = [(t, v) for w, t, v in known if who and ts and t and w == who and t <= ts]
        return max(earlier, default=None)

    got = sorted((r["id"], r["match"] and tuple(r["match"])) for r in joined.collect())
    assert got == sorted((i, last(who, ts)) for i, who, ts in asked)


def test_requests_of_any_day_resolve_without_a_single_task_window(spark):
    rows = [("s1", START + dt.timedelta(hours=8)), ("s2", START + dt.timedelta(hours=8)), ("s1", START + dt.timedelta(days=2))]
    positions = spark.createDataFrame(rows, "imsi string, ts timestamp_ntz")
    asks = [(1, "075959", 0), (2, "080000", 0), (3, "000000", 1), (4, "235959", 9), (5, "8:00", 0), (6, None, 0)]
    requests = spark.createDataFrame(asks, "request_id bigint, time_param string, after int").selectExpr(
        "*", "'position_snapshot' AS endpoint", "date_add(DATE'2018-10-03', after) AS day"
    )
    resolved = resolve_snapshot_ticks(requests, positions, F.col("day"))
    assert {r["request_id"]: (r["valid"], r["tick"], r["n_at_tick"]) for r in resolved.collect()} == {
        1: (True, None, 0),
        2: (True, rows[0][1], 2),
        3: (True, rows[0][1], 2),
        4: (True, rows[2][1], 1),
        5: (False, None, 0),
        6: (False, None, 0),
    }
    plan = resolved._jdf.queryExecution().optimizedPlan().toString()
    assert "windowspecdefinition(range" in plan  # every window is split by time range
