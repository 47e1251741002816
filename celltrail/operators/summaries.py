"""Per-subscriber, per-tower and per-hour summaries of records, positions and points."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celltrail.functions.geo import distance_m_raw
from celltrail.operators.modes import MODES

LONG_GAP_S = 3600  # a silence longer than this counts as long
BOUNCE_WINDOW_S = 60  # A -> B -> A within this many seconds is a handover bounce
TOP_SUBSCRIBERS = 100


def subscriber_daily_summary(points: DataFrame, key: str = "imsi") -> DataFrame:
    """Points, span, distance, moving time and points per mode for each subscriber."""
    per_mode = [F.count_if(F.col("mode") == m).alias(f"n_{m}") for m in MODES]
    return points.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("distance_m").cast("bigint").alias("total_distance_m"),
        F.coalesce(F.sum(F.when(F.col("mode") != "stay", F.col("dt_s"))), F.lit(0)).cast("bigint").alias("moving_s"),
        *per_mode,
    )


def mode_share_by_hour(points: DataFrame, key: str = "imsi") -> DataFrame:
    """Points, distinct subscribers and distance per (hour of day, mode)."""
    return points.groupBy(F.hour("ts").alias("hour"), "mode").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.countDistinct(key).alias("n_subscribers"),
        F.sum("distance_m").cast("bigint").alias("total_distance_m"),
    )


def transit_trip_legs(points: DataFrame, key: str = "imsi") -> DataFrame:
    """Maximal runs of consecutive points sharing one moving mode."""
    w = Window.partitionBy(key).orderBy("ts")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_mode = F.lag("mode").over(w)
    starts = prev_mode.isNull() | (prev_mode != F.col("mode"))
    legs = points.withColumn("_leg", F.sum(starts.cast("int")).over(running)).where(F.col("mode") != "stay")
    return legs.groupBy(key, "_leg").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.first("mode").alias("mode"),
        F.count(F.lit(1)).alias("n_points"),
        F.sum("dt_s").cast("bigint").alias("duration_s"),
        F.sum("distance_m").cast("bigint").alias("distance_m"),
    ).drop("_leg")


def radius_of_gyration(positions: DataFrame, key: str = "imsi") -> DataFrame:
    """Root mean squared distance (metres, unrounded) of positions from their mean coordinate."""
    per = Window.partitionBy(key)
    centred = positions.select(
        key,
        distance_m_raw("lon", "lat", F.avg("lon").over(per), F.avg("lat").over(per)).alias("d"),
    )
    return centred.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_positions"),
        F.sqrt(F.avg(F.col("d") * F.col("d"))).alias("rog_m"),
    )


def signalling_gaps(positions: DataFrame, key: str = "imsi") -> DataFrame:
    """Longest silence and number of silences over an hour, per subscriber."""
    w = Window.partitionBy(key).orderBy("ts")
    gap = F.timestamp_diff("SECOND", F.lag("ts").over(w), F.col("ts"))
    gaps = positions.select(key, gap.alias("gap"))
    return gaps.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_positions"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("bigint").alias("max_gap_s"),
        F.count_if(F.col("gap") > LONG_GAP_S).alias("n_long_gaps"),
    )


def pingpong_handovers(positions: DataFrame, window_s: int = BOUNCE_WINDOW_S, key: str = "imsi") -> DataFrame:
    """Subscribers whose cell bounces A -> B -> A within ``window_s`` seconds."""
    w = Window.partitionBy(key).orderBy("ts")
    c1, c2, t1 = F.lag("cell", 2).over(w), F.lag("cell", 1).over(w), F.lag("ts", 2).over(w)
    bounce = (c1 == F.col("cell")) & (c2 != c1) & (F.timestamp_diff("SECOND", t1, F.col("ts")) <= window_s)
    flagged = positions.select(key, F.coalesce(bounce, F.lit(False)).alias("b"))
    return (
        flagged.groupBy(key)
        .agg(F.count_if("b").alias("n_bounces"), F.count(F.lit(1)).alias("n_positions"))
        .where(F.col("n_bounces") > 0)
    )


def top_signalling_subscribers(clean: DataFrame, top: int = TOP_SUBSCRIBERS) -> DataFrame:
    """The ``top`` subscribers by valid records, ranked (ties by imsi).

    Counting is a map-side-combined aggregate; the top-k is taken per
    partition before the final merge, so no global sort of all subscribers
    happens and only ``top`` rows are ranked in one task.
    """
    counts = clean.groupBy("imsi").agg(F.count(F.lit(1)).alias("n_records"))
    best = counts.orderBy(F.col("n_records").desc(), F.col("imsi")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("n_records").desc(), F.col("imsi")))
    return best.select(rank.cast("int").alias("rank"), "imsi", "n_records")


def tower_hourly_load(clean: DataFrame) -> DataFrame:
    """Records and distinct subscribers per (cell, local hour)."""
    return clean.groupBy("cell", F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_records"), F.countDistinct("imsi").alias("n_subscribers")
    )
