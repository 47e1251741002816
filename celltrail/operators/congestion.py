"""Station congestion from transit points near stops.

An observation pairs a bus or subway point with each stop of its nearest
list closer than 600 m.  Per stop name and hour slot the damped speeds are
averaged on an exact 0.0001 grid and graded clear / congested / jammed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrail.functions.clock import hour_slot
from celltrail.functions.rounding import congestion_level, div_half_even, to_units, units_to_double

OBSERVATION_RADIUS_M = 600  # a stop closer than this (exclusive) observes the point
TRANSIT_MODES = ["bus", "subway"]
FREE_FLOW_SPEED = 8.4  # m/s assumed where a slot has no observation
HOUR_SLOTS = [f"{h:02d}-{(h + 1) % 24:02d}" for h in range(24)]


def transit_observations(
    points: DataFrame, radius_m: int = OBSERVATION_RADIUS_M, speed_col: str = "damped_speed", keep: Sequence[str] = ()
) -> DataFrame:
    """One row per transit point and listed stop closer than ``radius_m``.

    ``rank`` is the stop's 1-based position in the point's nearest list;
    ``speed`` is the point's damped speed.  ``keep`` names further columns of
    ``points`` to return.
    """
    transit = points.where(F.col("mode").isin(*TRANSIT_MODES)).select(
        "imsi", "ts", "mode", F.col(speed_col).alias("speed"), *keep, F.posexplode("nearest").alias("pos", "stop")
    )
    return transit.where(F.col("stop.distance_m") < radius_m).select(
        "imsi",
        "ts",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("stop.name").alias("name"),
        F.col("stop.distance_m").alias("distance_m"),
        "mode",
        hour_slot("ts").alias("slot"),
        "speed",
        *keep,
    )


def stop_names(stops: DataFrame) -> DataFrame:
    """Per exact stop name: how many stop rows carry it and the lowest stop_id's coordinate."""
    return stops.groupBy("name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min_by(F.struct("lon", "lat"), "stop_id").alias("coord"),
    )


def observation_sums(observations: DataFrame, stops: DataFrame, corrected: bool = False, by: list[str] | None = None) -> DataFrame:
    """Per (by..., name, slot): ``n_obs`` and ``sum_u``, the speed sum in 0.0001 units.

    With the legacy rule (the default), an observation counts once per stop row
    carrying its name, which multiplies both the sum and the count; the
    ``corrected`` form counts it once.  The weighting is a broadcast join on
    the small per-name table instead of a fan-out of observations, and the
    sums are exact integers, so partial sums can be merged in any order.
    """
    names = stop_names(stops).select("name", "rows")
    weight = F.lit(1).cast("bigint") if corrected else F.col("rows")
    weighted = observations.join(names, "name", "inner").select(
        *(by or []), "name", "slot", weight.alias("w"), (to_units("speed") * weight).alias("u")
    )
    return weighted.groupBy(*(by or []), "name", "slot").agg(
        F.sum("w").cast("bigint").alias("n_obs"), F.sum("u").cast("bigint").alias("sum_u")
    )


def grade(sums: DataFrame, stops: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Turn (by..., name, slot, n_obs, sum_u) into the congestion row with coordinate and level."""
    coords = stop_names(stops).select("name", F.col("coord.lon").alias("lon"), F.col("coord.lat").alias("lat"))
    avg = units_to_double(div_half_even("sum_u", "n_obs"))
    return sums.join(coords, "name", "inner").select(
        *by,
        "name",
        "slot",
        "lon",
        "lat",
        units_to_double("sum_u").alias("sum_speed"),
        "n_obs",
        avg.alias("avg_speed"),
        congestion_level(avg).alias("level"),
    )


def station_hour_speed(observations: DataFrame, stops: DataFrame, corrected: bool = False) -> DataFrame:
    """Per (name, slot): lon, lat, sum_speed, n_obs, avg_speed (half-even, 4 places), level."""
    return grade(observation_sums(observations, stops, corrected), stops)


def station_congestion(points: DataFrame, stops: DataFrame, corrected: bool = False) -> DataFrame:
    """Congestion per stop name and hour slot, ordered by name then slot."""
    return station_hour_speed(transit_observations(points), stops, corrected).orderBy("name", "slot")


def congestion_full_grid(congestion: DataFrame, stops: DataFrame, free_flow: float = FREE_FLOW_SPEED) -> DataFrame:
    """Every stop name in all 24 hour slots; unmeasured slots default to free flow."""
    names = stop_names(stops).select(
        "name", F.col("coord.lon").alias("lon"), F.col("coord.lat").alias("lat")
    )
    grid = names.select("name", "lon", "lat", F.explode(F.array(*[F.lit(s) for s in HOUR_SLOTS])).alias("slot"))
    measured = congestion.select(
        "name", "slot", F.col("avg_speed").alias("m_avg"), F.col("n_obs").alias("m_n"), F.col("level").alias("m_level")
    )
    joined = grid.join(measured, ["name", "slot"], "left")
    hit = F.col("m_n").isNotNull()
    return joined.select(
        "name",
        "slot",
        "lon",
        "lat",
        F.when(hit, F.col("m_avg")).otherwise(F.lit(free_flow)).alias("avg_speed"),
        F.when(hit, F.col("m_n")).otherwise(F.lit(0).cast("bigint")).alias("n_obs"),
        F.when(hit, F.col("m_level")).otherwise(F.lit("clear")).alias("level"),
        hit.alias("measured"),
    )


def station_hourly_riders(observations: DataFrame) -> DataFrame:
    """Distinct riders and observations per stop name and hour slot."""
    return observations.groupBy("name", "slot").agg(
        F.countDistinct("imsi").alias("n_riders"), F.count(F.lit(1)).alias("n_obs")
    )


def station_peak_hour(congestion: DataFrame) -> DataFrame:
    """Per stop name, the slot with the lowest average speed (earliest slot on ties)."""
    best = F.min(F.struct("avg_speed", "slot", "n_obs", "level")).alias("b")
    return congestion.groupBy("name").agg(best).select(
        "name",
        F.col("b.slot").alias("slot"),
        F.col("b.avg_speed").alias("avg_speed"),
        F.col("b.n_obs").alias("n_obs"),
        F.col("b.level").alias("level"),
    )
