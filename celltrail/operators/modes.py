"""Travel-mode classification of trajectories with windows only.

Every point gets a *step kind* from its predecessor:

* ``first``  no previous point;
* ``moved``  the ordered list of nearest stop names changed;
* ``drift``  same list, non-zero distance;
* ``still``  same list, zero distance.

A point is in *transit context* when it lies strictly between 06:00:00 and
22:00:00 and its nearest stop is at most 3000 m away.  The base mode follows
these rules, "previous" meaning the previous point's base mode:

=========================  ==================================  =====================
step                       in transit context                  outside it
=========================  ==================================  =====================
first                      stay                                stay
moved                      v > 11 subway, else bus             v > 1 car, else walk
drift, previous not stay   previous                            previous
drift, previous stay       v > 11 subway, v > 1 bus, else walk v > 1 car, else walk
still, run over 600 s      stay                                stay
still, shorter run         previous if bus or car, else stay   same
=========================  ==================================  =====================

The rules look recursive but are not: bus and car persist until a point that
ignores history, and every other mode turns into stay on a still point.  So
a *segment* starts at each first, moved or long-still point; each point gets
a *seed* (stay for first and still, the table value for moved, the
"previous stay" value for a drift right after a first or still point, else
nothing); and the base mode is the first bus/car seed since the segment
start, or failing that the latest seed.

The final mode relabels base modes: after the subscriber's first base car,
bus becomes car; a base subway becomes car near a subway stop (a listed name
containing the subway marker closer than 1500 m), otherwise bus before any
base car and subway after one.  With ``corrected=True`` a base subway near a
subway stop stays subway, and one far from it becomes car after a base car,
else bus.  Finally vehicle speeds are damped.

All windows share the partitioning by subscriber and the order by time, so the
whole classifier costs one shuffle and one sort of the positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltrail.functions.clock import in_service_hours, local_seconds
from celltrail.functions.rounding import ROAD_LIMIT, WALK_LIMIT, damped_speed
from celltrail.operators.motion import trajectory_window

MODES = ["stay", "walk", "bus", "subway", "car"]
SUBWAY_MARKER = "地铁"  # stop names containing this are subway stations
TRANSIT_RANGE_M = 3000  # nearest stop within this (inclusive) puts a point in transit context
SUBWAY_RANGE_M = 1500  # a subway stop closer than this (exclusive) counts as near
DWELL_S = 600  # a still run longer than this (exclusive) is a real stay


def near_transit(nearest: Column, max_m: int = TRANSIT_RANGE_M) -> Column:
    """The nearest listed stop is at most ``max_m`` metres away."""
    return F.coalesce(F.get(nearest, 0)["distance_m"] <= max_m, F.lit(False))


def near_subway(nearest: Column, max_m: int = SUBWAY_RANGE_M, marker: str = SUBWAY_MARKER) -> Column:
    """Some listed stop's name contains ``marker`` and it is closer than ``max_m``."""
    return F.exists(nearest, lambda e: e["name"].contains(marker) & (e["distance_m"] < max_m))


STOP_FACTS = ["stops_key", "near_transit", "near_subway"]


def with_stop_facts(points: DataFrame) -> DataFrame:
    """Derive the facts the classifier needs from each point's ``nearest`` list.

    ``stops_key`` identifies the ordered list of stop names (two points have
    equal keys exactly when their name lists are equal), ``near_transit`` and
    ``near_subway`` are the two distance tests.  Pipelines that know the
    stop list per tower supply these columns from a small per-coordinate
    table instead, so the windows never carry the lists.
    """
    if all(c in points.columns for c in STOP_FACTS):
        return points
    return points.withColumns(
        {
            "stops_key": F.transform("nearest", lambda e: e["name"]),
            "near_transit": near_transit(F.col("nearest")),
            "near_subway": near_subway(F.col("nearest")),
        }
    )


BEFORE = ["_before", "_stops_before"]
CAR_SO_FAR = "car_so_far"  # whether this point's or an earlier base mode is car


def with_stops_before(points: DataFrame, key: str | list[str] = "imsi") -> DataFrame:
    """Look up the previous point's stops: ``_before`` is null on the first point.

    Called just before the motion is computed, it shares that one's window.
    """
    if all(c in points.columns for c in BEFORE):
        return points
    w = trajectory_window(key)
    return points.select("*", F.lag(F.lit(1)).over(w).alias(BEFORE[0]), F.lag("stops_key").over(w).alias(BEFORE[1]))


def with_step_kind(points: DataFrame, key: str | list[str] = "imsi") -> DataFrame:
    """Add ``step``: first, moved, drift or still."""
    step = (
        F.when(F.col("_before").isNull(), F.lit("first"))
        .when(~F.col("stops_key").eqNullSafe(F.col("_stops_before")), F.lit("moved"))
        .when(F.col("distance_m") != 0, F.lit("drift"))
        .otherwise(F.lit("still"))
    )
    return with_stops_before(points, key).withColumn("step", step).drop(*BEFORE)


def with_base_mode(
    points: DataFrame,
    key: str | list[str] = "imsi",
    walk: float = WALK_LIMIT,
    fast: float = ROAD_LIMIT,
    dwell_s: int = DWELL_S,
) -> DataFrame:
    """Add ``base_mode`` from step kind, transit context, speed and dwell, and ``car_so_far``."""
    w = trajectory_window(key)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    df = with_step_kind(with_stop_facts(points), key).withColumn("_second", local_seconds("ts"))
    still = F.col("step") == "still"
    # A run of still points lasts from the point before it to its last point, which
    # is the one before the next point that isn't still, or the trajectory's last.
    df = df.withColumn("_before_move", F.when(~still, F.col("_second") - F.col("dt_s")))
    df = df.withColumns(
        {
            "_run_end": F.coalesce(F.expr("lead(_before_move) IGNORE NULLS").over(w), F.last("_second").over(whole)),
            "_run_start": F.last(F.when(~still, F.col("_second")), ignorenulls=True).over(running),
            "_prev_step": F.lag("step").over(w),
        }
    )
    long_run = still & (F.col("_run_end") - F.col("_run_start") > dwell_s)
    ctx = in_service_hours("ts") & F.col("near_transit")
    v = F.col("speed")
    moved_mode = F.when(ctx, F.when(v > fast, "subway").otherwise("bus")).otherwise(
        F.when(v > walk, "car").otherwise("walk")
    )
    restart_mode = F.when(
        ctx, F.when(v > fast, "subway").when(v > walk, "bus").otherwise("walk")
    ).otherwise(F.when(v > walk, "car").otherwise("walk"))
    seed = (
        F.when(F.col("step").isin("first", "still"), F.lit("stay"))
        .when(F.col("step") == "moved", moved_mode)
        .when(F.col("_prev_step").isin("first", "still"), restart_mode)
    )
    df = df.withColumns({"_seed": seed, "_starts": F.col("step").isin("first", "moved") | long_run})
    # Of a segment's vehicles only the first counts: none since the segment's start.
    vehicle = F.coalesce(F.col("_seed").isin("bus", "car"), F.lit(False))
    riding = F.last(F.when(F.col("_starts") | vehicle, vehicle), ignorenulls=True).over(earlier)
    df = df.withColumn("_riding", riding)
    boards = vehicle & (F.col("_starts") | ~F.coalesce("_riding", F.lit(False)))
    df = df.withColumn("_ride", F.when(boards, F.col("_seed")).when(F.col("_starts"), F.lit("none")))
    ridden = F.last("_ride", ignorenulls=True).over(running)
    # Every segment's first point has a seed, so the latest one is never an earlier segment's.
    latest = F.last("_seed", ignorenulls=True).over(running)
    car_so_far = F.coalesce(F.max(F.col("_ride") == "car").over(running), F.lit(False))
    return df.withColumns({"base_mode": F.when(ridden == "none", latest).otherwise(ridden), CAR_SO_FAR: car_so_far}).drop(
        "_second", "_before_move", "_run_end", "_run_start", "_prev_step", "_seed", "_starts", "_riding", "_ride", "step"
    )


def with_final_mode(points: DataFrame, key: str | list[str] = "imsi", corrected: bool = False) -> DataFrame:
    """Add ``mode`` (relabelled) and ``damped_speed``.

    Stored points without ``car_so_far`` get it from their base modes.
    """
    if CAR_SO_FAR not in points.columns:
        running = trajectory_window(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        points = points.withColumn(CAR_SO_FAR, F.max(F.col("base_mode") == "car").over(running))
    seen_car = F.col(CAR_SO_FAR)
    base = F.col("base_mode")
    sub = F.col("near_subway")
    if corrected:
        subway_mode = F.when(sub, "subway").when(seen_car, "car").otherwise("bus")
    else:
        subway_mode = F.when(sub, "car").when(seen_car, "subway").otherwise("bus")
    mode = (
        F.when((base == "bus") & seen_car, F.lit("car"))
        .when(base == "subway", subway_mode)
        .otherwise(base)
    )
    df = points.withColumn("mode", mode).drop(CAR_SO_FAR)
    return df.withColumn("damped_speed", damped_speed("mode", "speed"))


def classify(points: DataFrame, key: str | list[str] = "imsi", corrected: bool = False) -> DataFrame:
    """Base mode, final mode and damped speed for points carrying motion and nearest stops."""
    return with_final_mode(with_base_mode(with_stop_facts(points), key), key, corrected)
