"""Round trips through the text, key-value and relational boundaries."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from celltrail.plans import queries
from celltrail.sources import saved_points, tables
from compare import diff, spark_rows


def test_saved_lines_round_trip(spark, small_dir):
    points = queries.points(spark, small_dir)
    lines = saved_points.export_point_lines(points)
    back = saved_points.parse_saved_points(lines)
    want = points.select(
        "imsi", "ts", "distance_m", "dt_s", F.col("damped_speed").alias("speed"), "cell", "lon", "lat", "nearest", "mode"
    )
    assert diff(spark_rows(back), spark_rows(want)) == ""
    assert saved_points.quarantine_saved_lines(lines).count() == 0


def test_saved_lines_rejects(spark):
    # Made-up lines: one good, then truncated, unknown label, bad stamp, bad distance, empty.
    good = "460000000000009,20181003080000,737.0,60,12.2833,1-2,113.1-28.2,a:1.0|b:2.0,公交车,}"
    bad = [
        "460000000000009,20181003080000,737.0,60,12.2833,1-2,113.1-28.2",
        "460000000000009,20181003080000,737.0,60,12.2833,1-2,113.1-28.2,a:1.0,飞机,}",
        "460000000000009,20181003250000,737.0,60,12.2833,1-2,113.1-28.2,a:1.0,公交车,}",
        "460000000000009,20181003080000,737.5,60,12.2833,1-2,113.1-28.2,a:1.0,公交车,}",
        "",
    ]
    df = spark.createDataFrame([(x,) for x in [good, good] + bad], "line string")
    assert saved_points.parse_saved_points(df).count() == 1
    assert saved_points.quarantine_saved_lines(df).count() == len(bad)


def test_text_feed_and_gbk_stops(spark, scratch):
    feed = os.path.join(scratch, "feed.txt")
    with open(feed, "w", encoding="utf-8") as f:
        # Made-up records: a header line, a normal line with extra fields, a short line.
        f.write("timestamp,imsi,lac_id,cell_id,event_code\n")
        f.write("1538524800123,460000000000001,16000,100,lu,extra,fields\n")
        f.write("1538524800999,460000000000002\n")
    rows = tables.read_signal_records(spark, feed, fmt="text").collect()
    assert sorted((tuple(r) for r in rows), key=repr) == sorted(
        [
            ("timestamp", "imsi", "lac_id", "cell_id"),
            ("1538524800123", "460000000000001", "16000", "100"),
            ("1538524800999", "460000000000002", None, None),
        ],
        key=repr,
    )
    stops = os.path.join(scratch, "stops.txt")
    with open(stops, "w", encoding="gbk") as f:
        # Made-up stops in the legacy Chinese encoding.
        f.write("113.3,28.2,地铁,地铁湖平桥站,1号线\n113.4,28.3,公交,华竹街\n")
    got = tables.read_transit_stops(spark, stops, fmt="text", encoding="GBK").orderBy("stop_id").collect()
    assert [(r["kind"], r["name"], r["lon"]) for r in got] == [("地铁", "地铁湖平桥站", 113.3), ("公交", "华竹街", 113.4)]
    assert got[0]["stop_id"] < got[1]["stop_id"]


def file_client_factory(path):
    """A stand-in key-value client that appends JSON lines to a file.

    The class is built inside the factory so it travels to the Python
    workers with the closure.
    """

    def make():
        import json as js

        class FileClient:
            def __init__(self):
                self.f = open(path, "a", encoding="utf-8")

            def put_many(self, rows):
                for r in rows:
                    self.f.write(js.dumps(list(r), ensure_ascii=False) + "\n")

            def close(self):
                self.f.close()

        return FileClient()

    return make


def test_cleaning_rules_compose_to_clean_signals(spark, small_dir):
    from celltrail.functions.clock import local_time
    from celltrail.operators import cleaning

    raw = tables.read_signal_records(spark, tables.table_path(small_dir, "signal_records"))
    chained = (
        raw.transform(cleaning.drop_headers)
        .transform(cleaning.drop_bad_times)
        .transform(cleaning.drop_blank_fields)
        .transform(cleaning.drop_masked_ids)
        .transform(cleaning.filter_day)
        .transform(cleaning.with_cell_key)
        .select(
            F.col("time_ms").cast("bigint").alias("epoch_ms"),
            local_time(F.col("time_ms").cast("bigint")).alias("ts"),
            "imsi",
            "lac_id",
            "cell_id",
            "cell",
        )
    )
    assert diff(spark_rows(chained), spark_rows(cleaning.clean_signals(raw))) == ""


def test_position_lines_round_trip(spark, small_dir, scratch):
    pos = queries.positions(spark, small_dir).select("imsi", "ts", "cell", "lon", "lat")
    path = os.path.join(scratch, "positions")
    saved_points.write_position_lines(pos, path)
    back = tables.read_positions(spark, path)
    assert diff(spark_rows(back), spark_rows(pos)) == ""
    tables.register_views(back, tables.read_transit_stops(spark, tables.table_path(small_dir, "transit_stops")), "rt_")
    assert spark.sql("SELECT count(*) AS n FROM rt_positions").first()["n"] == pos.count()
