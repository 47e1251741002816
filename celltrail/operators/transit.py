"""Transit use seen from the stops: journeys between stops and time spent near them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltrail.functions.clock import hour_slot
from celltrail.operators.congestion import OBSERVATION_RADIUS_M, TRANSIT_MODES


def _closest_stop(radius_m: int) -> Column:
    """Name of the point's closest listed stop; empty when none is within ``radius_m``."""
    first = F.try_element_at("nearest", F.lit(1))
    return F.coalesce(F.when(first["distance_m"] < radius_m, first["name"]), F.lit(""))


def transit_od_matrix(points: DataFrame, radius_m: int = OBSERVATION_RADIUS_M, key: str = "imsi") -> DataFrame:
    """Journeys by bus and subway per boarding stop, alighting stop and hour slot.

    A journey is a maximal run of transit points; changing between bus and
    subway doesn't end it.  It boards at the stop closest to the point before
    it and alights at the one closest to its last point.
    """
    w = Window.partitionBy(key).orderBy("ts")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = points.select(
        key, "ts", "dt_s", "distance_m", F.col("mode").isin(*TRANSIT_MODES).alias("riding"), _closest_stop(radius_m).alias("stop")
    )
    steps = steps.select(
        "*",
        F.coalesce(F.lag("stop").over(w), F.lit("")).alias("stop_before"),
        F.sum(F.when(F.col("riding"), 0).otherwise(1)).over(running).alias("journey"),
    )
    journeys = steps.where("riding").groupBy(key, "journey").agg(
        F.min_by("stop_before", "ts").alias("from_stop"),
        F.max_by("stop", "ts").alias("to_stop"),
        F.min("ts").alias("start_ts"),
        F.sum("dt_s").alias("duration_s"),
        F.sum("distance_m").alias("distance_m"),
    )
    return journeys.groupBy("from_stop", "to_stop", hour_slot("start_ts").alias("slot")).agg(
        F.count(F.lit(1)).alias("n_journeys"),
        F.countDistinct(key).alias("n_riders"),
        F.sum("duration_s").cast("bigint").alias("total_duration_s"),
        F.sum("distance_m").cast("bigint").alias("total_distance_m"),
    )


def station_dwell_at_stops(points: DataFrame, radius_m: int = OBSERVATION_RADIUS_M, key: str = "imsi") -> DataFrame:
    """Visits of transit riders to each stop name per hour slot, and how long they last.

    A visit is a maximal run of a subscriber's transit points that all list
    the name within ``radius_m``.  A visit of one point is a passing; the
    average wait leaves passings out.
    """
    numbered = points.withColumn("place", F.row_number().over(Window.partitionBy(key).orderBy("ts")))
    near = F.transform(F.filter("nearest", lambda e: e["distance_m"] < radius_m), lambda e: e["name"])
    listed = numbered.where(F.col("mode").isin(*TRANSIT_MODES)).select(
        key, "ts", "place", F.explode(F.array_distinct(near)).alias("name")
    )
    # Along consecutive points the place grows as fast as the row number within the name.
    run = F.col("place") - F.row_number().over(Window.partitionBy(key, "name").orderBy("ts"))
    visits = listed.withColumn("run", run).groupBy(key, "name", "run").agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"))
    dwell = F.timestamp_diff("SECOND", F.col("start_ts"), F.col("end_ts"))
    per_slot = visits.groupBy("name", hour_slot("start_ts").alias("slot")).agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.countDistinct(key).alias("n_riders"),
        F.count_if(dwell == 0).alias("n_passing"),
        F.sum(dwell).cast("bigint").alias("total_dwell_s"),
        F.max(dwell).cast("bigint").alias("max_dwell_s"),
    )
    waits = F.col("n_visits") - F.col("n_passing")
    return per_slot.withColumn("avg_wait_s", F.when(waits > 0, F.col("total_dwell_s") / waits))
