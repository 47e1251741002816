"""Exact k-nearest transit stops for tower coordinates, without a cross join.

Stops lie in a quadtree: at level z the globe is divided into squares of
360 / 2**z degrees.  A coordinate starts one level above the finest where the
3x3 squares around it hold k stops, so dense and sparse areas alike compare it
with some dozens of stops.  No stop outside the squares can be closer than their
edge; where the k-th candidate is closer than that, the answer is final.
Otherwise its distance is a bound on the true one, and a second search among
squares wide enough for that bound settles the coordinate.  Two joins
therefore answer everything, whatever the stop density.

Positions sit on towers, so the work is bounded by the tower list, never by
the number of signalling records.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltrail.functions.geo import EARTH_RADIUS_M, distance_m
from celltrail.operators.cleaning import located_towers
from celltrail.sources.shared import materialize

K_NEAREST = 6
GLOBE_DEG = 360.0
COARSEST = 2  # three of its squares in a row still fit into one turn around the globe
FINEST = 16  # squares of about 600 m
WHOLE_GLOBE = 0  # the level whose 3x3 squares hold every stop once
_DEG = math.pi / 180.0


def _edge_deg(level: Column) -> Column:
    return F.lit(GLOBE_DEG) / F.pow(F.lit(2.0), level)


def _guaranteed_radius_m(lon: Column, lat: Column, g: Column) -> Column:
    """Lower bound in metres on the distance to any point outside the 3x3 squares of ``g`` degrees.

    Outside their latitude band the meridian arc bounds the distance;
    inside it, with |lat| <= phi on both ends, the haversine formula gives
    d >= 2R asin(cos(phi) sin(dlon/2)).
    """
    cx, cy = F.floor(lon / g), F.floor(lat / g)
    a = F.least(lat - (cy - 1) * g, (cy + 2) * g - lat)
    b = F.least(lon - (cx - 1) * g, (cx + 2) * g - lon)
    phi = F.least(F.lit(90.0), F.abs(lat) + a)
    lat_bound = F.lit(EARTH_RADIUS_M) * a * _DEG
    lon_bound = F.lit(2 * EARTH_RADIUS_M) * F.asin(
        F.greatest(F.lit(0.0), F.cos(phi * _DEG)) * F.sin(b * _DEG / 2)
    )
    return F.least(lat_bound, lon_bound)


def _squares(df: DataFrame, *columns: str) -> DataFrame:
    """The square (gx, gy) of each row's lon and lat at its level."""
    g = _edge_deg(F.col("level"))
    return df.select(*columns, "level", F.floor(F.col("lon") / g).alias("gx"), F.floor(F.col("lat") / g).alias("gy"))


def _around(squares: DataFrame) -> DataFrame:
    """Each row once for every square of the 3x3 around its own."""
    near = lambda c: F.explode(F.array(*[F.col(c) + d for d in (-1, 0, 1)])).alias(c)
    rest = [c for c in squares.columns if c not in ("gx", "gy")]
    return squares.select(*rest, near("gx"), "gy").select(*rest, "gx", near("gy"))


def _stops_in_squares(stops: DataFrame) -> DataFrame:
    """Every stop at every level; across the 180th meridian also a full turn to either side."""
    levels = F.explode(F.array(*[F.lit(z) for z in (WHOLE_GLOBE, *range(COARSEST, FINEST + 1))])).alias("level")
    turns = F.explode(F.array(*[F.lit(t) for t in (-GLOBE_DEG, 0.0, GLOBE_DEG)])).alias("turn")
    turned = stops.select("*", levels).select("*", turns).withColumn("lon", F.col("lon") + F.col("turn"))
    in_reach = F.abs("lon") <= GLOBE_DEG / 2 + 2 * _edge_deg(F.col("level"))
    placed = turned.where((F.col("turn") == 0) | (F.col("level") != WHOLE_GLOBE) & in_reach)
    return _squares(
        placed.withColumn("stop", F.struct("stop_id", "name", (F.col("lon") - F.col("turn")).alias("lon"), "lat")), "stop"
    )


def _with_start_level(coords: DataFrame, placed: DataFrame, k: int) -> DataFrame:
    """Each coordinate's level above the finest with k stops in the 3x3 squares around it, or the whole globe.

    At the finest one itself, the k-th stop is often farther away than the edge.
    """
    counts = placed.groupBy("level", "gx", "gy").agg(F.count(F.lit(1)).alias("n"))
    filled = _around(counts).groupBy("level", "gx", "gy").agg(F.sum("n").alias("n")).where(F.col("n") >= k)
    levels = F.explode(F.array(*[F.lit(z) for z in range(COARSEST, FINEST + 1)])).alias("level")
    own = _squares(coords.select("lon", "lat", levels), "lon", "lat")
    finest = own.join(filled, ["level", "gx", "gy"]).groupBy("lon", "lat").agg(F.greatest(F.max("level") - 1, F.lit(COARSEST)).alias("level"))
    return coords.join(finest, ["lon", "lat"], "left").select("lon", "lat", F.coalesce("level", F.lit(WHOLE_GLOBE)).alias("level"))


def _search(coords: DataFrame, placed: DataFrame, k: int) -> DataFrame:
    """The k best stops in the 3x3 squares around each coordinate at its level."""
    candidates = _around(_squares(coords, "lon", "lat")).join(placed, ["level", "gx", "gy"], "left")
    found = candidates.select(
        "lon",
        "lat",
        "level",
        F.when(
            F.col("stop").isNotNull(),
            F.struct(distance_m("lon", "lat", "stop.lon", "stop.lat").alias("distance_m"), "stop.stop_id", "stop.name"),
        ).alias("c"),
    )
    # The rank limit drops candidates before the shuffle; k of each coordinate are collected.
    best = Window.partitionBy("lon", "lat").orderBy(F.col("c").asc_nulls_last())
    ranked = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
    return ranked.groupBy("lon", "lat", "level").agg(F.array_sort(F.collect_list("c")).alias("items"))


def nearest_stops_of_coordinates(coords: DataFrame, stops: DataFrame, k: int = K_NEAREST) -> DataFrame:
    """Per distinct (lon, lat): up to k stops as (stop_id, name, distance_m), nearest first.

    Ties on the rounded distance go to the lower stop_id.  Stops with a null
    coordinate are skipped.  The result is written once, so later joins plan
    with its file size; jobs that classify several times pass it on.
    """
    usable = stops.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select("stop_id", "name", "lon", "lat")
    placed = _stops_in_squares(usable)
    lon, lat = F.col("lon"), F.col("lat")
    first = _search(_with_start_level(coords.select("lon", "lat").distinct(), placed, k), placed, k)
    # Rounding may hide half a metre of the k-th distance.
    kth = F.when(F.size("items") >= k, F.get("items", F.lit(k - 1))["distance_m"]) + 1
    final = (F.col("level") == WHOLE_GLOBE) | (kth < _guaranteed_radius_m(lon, lat, _edge_deg(F.col("level"))))
    wide_enough = [
        F.when(kth < _guaranteed_radius_m(lon, lat, F.lit(GLOBE_DEG / 2**z)), F.lit(z)) for z in range(COARSEST, FINEST + 1)
    ]
    next_level = F.coalesce(F.greatest(*wide_enough), F.lit(WHOLE_GLOBE))
    first = materialize(first.select("lon", "lat", "items", F.when(~F.coalesce(final, F.lit(False)), next_level).alias("next_level")))
    found = first.where("next_level IS NULL").select("lon", "lat", "items")
    open_coords = first.where("next_level IS NOT NULL").select("lon", "lat", F.col("next_level").alias("level"))
    if not open_coords.isEmpty():
        found = found.unionByName(_search(open_coords, placed, k).select("lon", "lat", "items"))
    item = lambda e: F.struct(e["stop_id"].alias("stop_id"), e["name"].alias("name"), e["distance_m"].alias("distance_m"))
    return materialize(found.select("lon", "lat", F.transform("items", item).alias("nearest")))


def tower_nearest_stops(towers: DataFrame, stops: DataFrame, k: int = K_NEAREST) -> DataFrame:
    """The k nearest stops of every distinct located (cell, lon, lat)."""
    located = located_towers(towers)
    near = nearest_stops_of_coordinates(located, stops, k)
    return located.distinct().join(near, ["lon", "lat"], "left").select(
        "cell",
        "lon",
        "lat",
        F.coalesce(
            F.col("nearest"),
            F.array().cast("array<struct<stop_id:bigint,name:string,distance_m:bigint>>"),
        ).alias("nearest"),
    )
