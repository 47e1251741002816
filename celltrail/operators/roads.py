"""How fast cars move in the squares of a city."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrail.functions.clock import hour_slot
from celltrail.functions.rounding import congestion_level, div_half_even, to_units, units_to_double
from celltrail.operators.motion import trajectory_window

SQUARES_PER_DEGREE = 100
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def road_congestion_map(points: DataFrame, squares_per_degree: int = SQUARES_PER_DEGREE, key: str = "imsi") -> DataFrame:
    """Average car speed and congestion level per square of the map and hour slot.

    A point with mode car ends a drive from the subscriber's previous
    position, straight and at even pace.  The drive is observed at every full
    minute, so long drives count wherever they pass and not only where a
    phone happened to report.  Standing cars count with speed 0.
    """
    w = trajectory_window(key)
    at = F.timestamp_diff("SECOND", F.expr(_EPOCH), F.col("ts"))
    before = [F.lag(c).over(w).alias(f"{c}_before") for c in ("at", "lon", "lat")]
    drives = points.select(key, "ts", "lon", "lat", "mode", to_units("damped_speed").alias("speed_u"), at.alias("at")).select("*", *before)
    first, last = F.floor(F.col("at_before") / 60) + 1, F.floor(F.col("at") / 60)
    seen = drives.where((F.col("mode") == "car") & (first <= last)).withColumn("minute", F.explode(F.sequence(first, last)))
    share = (F.col("minute") * 60 - F.col("at_before")) / (F.col("at") - F.col("at_before"))
    square = lambda c: F.floor((F.col(f"{c}_before") + share * (F.col(c) - F.col(f"{c}_before"))) * squares_per_degree).cast("int")
    slot = hour_slot(F.timestamp_add("MINUTE", F.col("minute"), F.expr(_EPOCH)))
    # First per car, so that counting the cars needs no second shuffle of observations.
    cars = seen.groupBy(square("lon").alias("x"), square("lat").alias("y"), slot.alias("slot"), key).agg(
        F.count(F.lit(1)).alias("n"), F.sum("speed_u").alias("sum_u")
    )
    squares = cars.groupBy("x", "y", "slot").agg(
        F.sum("n").alias("n_obs"), F.count(F.lit(1)).alias("n_cars"), F.sum("sum_u").alias("sum_u")
    )
    avg = units_to_double(div_half_even("sum_u", "n_obs"))
    return squares.select("x", "y", "slot", "n_obs", "n_cars", avg.alias("avg_speed"), congestion_level(avg).alias("level"))
