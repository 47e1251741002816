"""The main chain: raw records -> positions -> labelled points.

Each function takes and returns DataFrames and stays lazy, so Spark plans
the whole chain as one query: the signalling scan, a broadcast join to the
towers, a map-side-combined dedup, one shuffle by subscriber for every
trajectory window, and broadcast joins to the stop tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celltrail.functions.clock import DEFAULT_ZONE
from celltrail.operators.cleaning import DEFAULT_DAY, build_positions, located_towers
from celltrail.operators.modes import classify, near_subway, near_transit, with_final_mode, with_stop_facts, with_stops_before
from celltrail.operators.motion import with_motion
from celltrail.operators.spatial import K_NEAREST, nearest_stops_of_coordinates
from celltrail.sources.shared import ROWS_PER_TASK, materialize, spread

POINT_COLUMNS = [
    "imsi",
    "ts",
    "cell",
    "lon",
    "lat",
    "distance_m",
    "dt_s",
    "speed",
    "nearest",
    "base_mode",
    "mode",
    "damped_speed",
]
POSITIONS_PER_TASK = ROWS_PER_TASK  # of several days
NEAREST_TYPE = "array<struct<name:string,distance_m:bigint>>"


def coordinate_stops(towers: DataFrame, stops: DataFrame, k: int = K_NEAREST) -> DataFrame:
    """(lon, lat, nearest) for every located tower coordinate; nearest holds (name, distance_m)."""
    near = nearest_stops_of_coordinates(located_towers(towers), stops, k)
    return near.select(
        "lon",
        "lat",
        F.transform(
            "nearest", lambda e: F.struct(e["name"].alias("name"), e["distance_m"].alias("distance_m"))
        ).alias("nearest"),
    )


def coordinate_facts(near: DataFrame) -> DataFrame:
    """Per coordinate: an id of its ordered stop-name list and the two distance tests.

    The smallest row id among the coordinates with a list identifies it.
    """
    names = F.transform("nearest", lambda e: e["name"])
    keyed = near.select("lon", "lat", names.alias("names"), "nearest", F.monotonically_increasing_id().alias("row"))
    return keyed.select(
        "lon",
        "lat",
        F.min("row").over(Window.partitionBy("names")).alias("stops_key"),
        near_transit(F.col("nearest")).alias("near_transit"),
        near_subway(F.col("nearest")).alias("near_subway"),
    )


def classify_trips(
    positions: DataFrame,
    towers: DataFrame,
    stops: DataFrame,
    corrected: bool = False,
    key: str | list[str] = "imsi",
    nearest: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Label every position with motion, its six nearest stops, a travel mode and a damped speed.

    The trajectory windows carry only compact per-coordinate facts (a name
    list id and two flags); the stop lists themselves are attached once, at
    the end, by a broadcast join on the coordinate.  ``keep`` names further
    columns of ``positions`` to return.  Points labelled before keep their
    motion, stops and base modes; only what depends on ``corrected`` is
    labelled again.
    """
    if "base_mode" in positions.columns:
        return with_final_mode(with_stop_facts(positions), key, corrected).select(*POINT_COLUMNS, *keep)
    table = nearest if nearest is not None else coordinate_stops(towers, stops)
    facts = materialize(coordinate_facts(table))
    pts = positions.join(facts, ["lon", "lat"], "left").withColumns(
        {
            # A coordinate without any stop has an empty list: one shared key.
            "stops_key": F.coalesce("stops_key", F.lit(-1).cast("bigint")),
            "near_transit": F.coalesce("near_transit", F.lit(False)),
            "near_subway": F.coalesce("near_subway", F.lit(False)),
        }
    )
    labelled = classify(with_motion(with_stops_before(pts, key), key), key, corrected)
    out = labelled.join(table, ["lon", "lat"], "left").withColumn(
        "nearest", F.coalesce(F.col("nearest"), F.array().cast(NEAREST_TYPE))
    )
    return out.select(*POINT_COLUMNS, *keep)


def classify_days(positions: DataFrame, towers: DataFrame, stops: DataFrame, corrected: bool = False) -> DataFrame:
    """Labelled points of several local days, every trajectory starting afresh each day.

    Adds ``day``, the local date, and keeps ``epoch_ms``.  The positions are
    counted first, so that no task gets many more than POSITIONS_PER_TASK of
    them; pass a stored table.  The rows of a task are in the order of the
    days, and so can be written by day without another sort.
    """
    track = ["day", "imsi"]
    tracks = spread(positions.withColumn("day", F.to_date("ts")), *track, per_task=POSITIONS_PER_TASK)
    return classify_trips(tracks, towers, stops, corrected, key=track, keep=["day", "epoch_ms"])


def labelled_points(
    raw: DataFrame,
    towers: DataFrame,
    stops: DataFrame,
    corrected: bool = False,
    day: dt.date | None = DEFAULT_DAY,
    tz: str = DEFAULT_ZONE,
) -> DataFrame:
    """Raw records all the way to labelled points."""
    return classify_trips(build_positions(raw, towers, day, tz), towers, stops, corrected)
