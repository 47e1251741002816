"""Lookups served to clients: time axis, snapshots and nearby stops.

The serving side asks "where is everyone at time t" and "which stops are
near this subscriber at second s".  Both are answered here as joins; a
snapshot request finds its tick by an as-of join with the time axis.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltrail.functions.clock import parse_stamp, time_of_day
from celltrail.operators.asof import asof_join
from celltrail.operators.cleaning import DEFAULT_DAY
from celltrail.operators.lineage import cut_lineage
from celltrail.sources.shared import materialize

LATEST_TIME = "235959"


def time_axis(positions: DataFrame) -> DataFrame:
    """Distinct position timestamps."""
    return positions.select("ts").distinct()


def initial_positions(positions: DataFrame, key: str = "imsi") -> DataFrame:
    """Each subscriber's first position."""
    first = F.min_by(F.struct("ts", "lon", "lat"), "ts").alias("p")
    return positions.groupBy(key).agg(first).select(key, "p.ts", "p.lon", "p.lat")


def positions_by_subscriber(positions: DataFrame, key: str = "imsi") -> DataFrame:
    """Per subscriber, a map from timestamp to (lon, lat)."""
    entry = F.struct(F.col("ts"), F.struct("lon", "lat"))
    return positions.groupBy(key).agg(F.map_from_entries(F.collect_list(entry)).alias("track"))


def positions_by_tick(positions: DataFrame, key: str = "imsi") -> DataFrame:
    """Per timestamp, a map from subscriber to (lon, lat)."""
    entry = F.struct(F.col(key), F.struct("lon", "lat"))
    return positions.groupBy("ts").agg(F.map_from_entries(F.collect_list(entry)).alias("who"))


def station_directory(stops: DataFrame) -> DataFrame:
    """One row per exact stop name; the highest stop_id carrying it wins."""
    last = F.max_by(F.struct("stop_id", "lon", "lat"), "stop_id").alias("s")
    return stops.groupBy("name").agg(last).select("name", "s.stop_id", "s.lon", "s.lat")


def nearby_index(points: DataFrame, key: str = "imsi") -> DataFrame:
    """Per point and distinct stop name in its list, the largest listed distance.

    Points are unique per subscriber and second, so each list is reduced
    where it is: the entries, several times as many as the points, are never
    grouped, which would spill them to disk.
    """
    names = F.array_distinct(F.transform("nearest", lambda e: e["name"]))
    distances = lambda name: F.transform(F.filter("nearest", lambda e: e["name"] == name), lambda e: e["distance_m"])
    farthest = F.transform(names, lambda name: F.struct(name.alias("name"), F.array_max(distances(name)).alias("distance_m")))
    plain = F.transform("nearest", lambda e: F.struct(e["name"].alias("name"), e["distance_m"].alias("distance_m")))
    entries = F.when(F.size(names) == F.size("nearest"), plain).otherwise(farthest)
    return points.select(key, "ts", F.inline(entries))


def valid_time_param(p: Column) -> Column:
    """Exactly six ASCII digits HHmmss with HH <= 23, mm <= 59, ss <= 59."""
    return F.coalesce(
        p.rlike("^[0-9]{6}\\z")
        & (F.substring(p, 1, 2).cast("int") <= 23)
        & (F.substring(p, 3, 2).cast("int") <= 59)
        & (F.substring(p, 5, 2).cast("int") <= 59),
        F.lit(False),
    )


def resolve_snapshot_ticks(
    requests: DataFrame, positions: DataFrame, day: dt.date | Column = DEFAULT_DAY, key: str = "imsi"
) -> DataFrame:
    """Validate each snapshot request's time and resolve the tick it lands on.

    The tick is the last position time at or before the request's time on
    ``day``, a date or a column of ``requests``.  It may lie on an earlier
    day if ``positions`` has any.
    """
    p = F.col("time_param")
    valid = valid_time_param(p)
    part = lambda start: F.when(valid, F.substring(p, start, 2).cast("int"))
    seconds = part(1) * 3600 + part(3) * 60 + part(5)
    midnight = (day if isinstance(day, Column) else F.lit(day)).cast("timestamp_ntz")
    snaps = requests.where(F.col("endpoint") == "position_snapshot").select(
        "request_id", valid.alias("valid"), F.timestamp_add("SECOND", seconds, midnight).alias("ts")
    )
    # Positions are unique per (subscriber, second): rows per tick are its subscribers.
    # At most 86,400 rows a day, read twice, so they are written once.
    ticks = materialize(positions.groupBy("ts").agg(F.count(F.lit(1)).alias("n_at_tick")))
    return asof_join(snaps, ticks).select(
        "request_id", "valid", F.col("match.ts").alias("tick"), F.coalesce("match.n_at_tick", F.lit(0)).cast("bigint").alias("n_at_tick")
    )


def position_snapshot(positions: DataFrame, hhmmss: str = LATEST_TIME, corrected: bool = False, key: str = "imsi") -> DataFrame:
    """Where every subscriber is at a time of day.

    The tick is the latest distinct position time whose time of day is at or
    before ``hhmmss``.  Subscribers with a position exactly at the tick are
    shown there; everyone else at their first position, as the serving
    endpoint answers.  ``corrected`` shows each subscriber's last position
    at or before ``hhmmss`` instead, falling back to the first one.

    One aggregate per subscriber gives both its first position and its last
    one at or before the time; the tick is the largest of the latter, so a
    subscriber is at the tick exactly when its last such position is the
    tick (an equi-join with the one-row tick table).  The positions are read
    once; the per-subscriber table (one row per subscriber) is materialised
    because the tick and the answer both read it.
    """
    h = int(hhmmss)
    point = F.struct("ts", "lon", "lat")
    per = positions.groupBy(key).agg(
        F.min(point).alias("first"),
        F.max(F.when(time_of_day("ts") <= h, point)).alias("last"),
    )
    if not corrected:
        # Read twice (for the tick and for the answer): materialise it once.
        per = cut_lineage(per)
    if corrected:
        chosen = F.coalesce(F.col("last"), F.col("first"))
        return per.select(key, chosen["ts"].alias("ts"), chosen["lon"].alias("lon"), chosen["lat"].alias("lat"))
    tick = per.agg(F.max("last.ts").alias("tick"))
    joined = per.join(F.broadcast(tick), F.col("last.ts") == F.col("tick"), "left")
    chosen = F.when(F.col("tick").isNotNull(), F.col("last")).otherwise(F.col("first"))
    return joined.select(key, chosen["ts"].alias("ts"), chosen["lon"].alias("lon"), chosen["lat"].alias("lat"))


def nearby_lookup(requests: DataFrame, points: DataFrame, key: str = "imsi") -> DataFrame:
    """Answer nearby-stop requests for an exact (subscriber, second).

    One row per request and distinct stop name in that point's list, with
    the largest listed distance.  Unparseable stamps and unknown points give
    no rows; retries get their own rows.
    """
    asks = requests.where(F.col("endpoint") == "nearby_stations").select(
        "request_id", F.col("imsi").alias(key), parse_stamp(F.col("stamp")).alias("ts")
    ).where(F.col("ts").isNotNull() & F.col(key).isNotNull())
    hits = points.select(key, "ts", "nearest").join(asks, [key, "ts"], "inner")
    items = hits.select("request_id", F.inline("nearest"))
    return items.groupBy("request_id", "name").agg(F.max("distance_m").alias("distance_m"))
