"""Physical-plan checks of the main chain."""

from __future__ import annotations

import re
import uuid

from celltrail.plans import pipelines, queries
from celltrail.sources import saved_points
from celltrail.sources.shared import materialize


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_classifier_plan_shape(spark, small_dir):
    text = plan_text(queries.classify_trips(spark, small_dir))
    assert "EvalPython" not in text and "PythonUDF" not in text
    scans = re.findall(r"FileScan parquet \[([^\]]*)\][^\n]*signal_records", text)
    assert scans and all(cols.count(",") == 3 for cols in scans)
    assert "IsNotNull(imsi)" in text
    assert "SortAggregate" not in text
    # The facts cross the network twice: after the map-side dedup on (imsi, ts)
    # and once by subscriber for every trajectory window.
    fact_exchanges = re.findall(r"Exchange hashpartitioning\((imsi#\d+(?:, ts#\d+)?), \d+\)", text)
    assert sorted(len(x.split(",")) for x in fact_exchanges) == [1, 2]


def test_congestion_plan_broadcasts_dimensions(spark, small_dir):
    text = plan_text(queries.station_congestion(spark, small_dir))
    assert "EvalPython" not in text
    assert "BroadcastHashJoin" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_saved_positions_are_classified_without_a_shuffle(spark, small_dir, scratch):
    towers, stops = queries._towers(spark, small_dir), queries._stops(spark, small_dir)
    nearest = materialize(pipelines.coordinate_stops(towers, stops))
    positions = queries.build_positions(spark, small_dir)
    saved = saved_points.save_positions_by_subscriber(positions, f"positions_{uuid.uuid4().hex}", f"{scratch}/positions", 4)
    points = pipelines.classify_trips(saved, towers, stops, nearest=nearest)
    want = pipelines.classify_trips(positions, towers, stops, nearest=nearest)
    assert points.exceptAll(want).isEmpty() and want.exceptAll(points).isEmpty()
    plan = plan_text(points)
    assert "hashpartitioning(imsi" in plan_text(want)
    assert "hashpartitioning" not in plan and "Bucketed: true" in plan
