"""Steps that several analyses share, or that Spark would repeat, are done once. All points are made up for the tests."""

from __future__ import annotations

import re

from test_plans import plan_text

from celltrail.operators import learning
from celltrail.plans import pipelines, queries
from celltrail.sources import saved_points
from celltrail.sources.shared import materialize

LINES = [
    ("10,20181003080000,0.0,0,0.0000,1-2,121.5-31.2,a:10.0|b:20.0,驻留,}",),
    ("10,20181003080100,x,0,0.0000,1-2,121.5-31.2,a:10.0,驻留,}",),
    ("10,20181003080100,5.0,60,0.0833,1-2,121.5-31.2,a10.0,驻留,}",),
    ("10,20181003080100,5.0,60,,1-2,121.5-31.2,a:10.0,驻留,}",),
    ("too,short",),
    (None,),
]


def test_lines_are_exported_in_order_without_shuffling_them(spark, small_dir):
    text = plan_text(queries.export_point_lines(spark, small_dir))
    assert text.count("rangepartitioning(") == 1
    assert text.index("Window [") < text.index("rangepartitioning(")  # the positions are dealt out, before they are labelled


def test_exported_lines_are_ordered_by_number(spark):
    points = saved_points.parse_saved_points(spark.createDataFrame(LINES[:1], "line string")).withColumnRenamed("speed", "damped_speed")
    ids = spark.createDataFrame([("10",), ("9",), ("009",), ("x",)], "imsi string")
    lines = saved_points.export_point_lines(points.drop("imsi").crossJoin(ids))
    assert [r["line"].split(",")[0] for r in lines.collect()] == ["x", "009", "9", "10"]


def test_saved_lines_are_parsed_once(spark):
    lines = spark.createDataFrame(LINES, "line string")
    points = saved_points.parse_saved_points(lines)
    filters = re.findall(r"Filter [^\n]*", plan_text(points))
    assert filters and not any("regexp" in f or "split(" in f for f in filters)
    assert [(r["imsi"], [tuple(s) for s in r["nearest"]]) for r in points.collect()] == [("10", [("a", 10), ("b", 20)])]
    assert saved_points.quarantine_saved_lines(lines).count() == 5


def test_stored_features_are_not_computed_again(spark):
    points = saved_points.parse_saved_points(spark.createDataFrame(LINES, "line string"))
    features = learning.point_features(points)
    assert learning.point_features(features) is features


def test_labelled_points_get_the_other_labels_without_another_walk(spark, small_dir):
    towers, stops = queries._towers(spark, small_dir), queries._stops(spark, small_dir)
    positions = materialize(queries.build_positions(spark, small_dir))
    again = pipelines.classify_trips(materialize(pipelines.classify_trips(positions, towers, stops)), towers, stops, corrected=True)
    want = pipelines.classify_trips(positions, towers, stops, corrected=True)
    assert again.exceptAll(want).isEmpty() and want.exceptAll(again).isEmpty()
    assert plan_text(again).count("Window [") == 1


def test_the_classifier_looks_at_previous_points_once(spark, small_dir):
    assert plan_text(queries.classify_trips(spark, small_dir)).count("Window [") == 4
