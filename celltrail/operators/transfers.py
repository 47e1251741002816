"""How many transit lines a journey needs."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrail.functions.geo import EARTH_RADIUS_M, distance_m
from celltrail.sources.shared import materialize

TRANSFER_RADIUS_M = 600  # riders change between stops closer than this


def linked_lines(stop_lines: DataFrame, radius_m: int = TRANSFER_RADIUS_M) -> DataFrame:
    """Pairs (line, other), both ways, of lines with a stop in common or stops closer than ``radius_m``.

    Stops meet by cubes of space as wide as the radius, which are the same
    size at every latitude, so only neighbours are compared.
    """
    lon, lat = F.radians("lon"), F.radians("lat")
    cube = lambda axis: F.floor(axis * (EARTH_RADIUS_M / radius_m))
    placed = stop_lines.where("lon IS NOT NULL AND lat IS NOT NULL").select("line", "lon", "lat").distinct().select(
        "line", "lon", "lat", cube(F.cos(lat) * F.cos(lon)).alias("x"), cube(F.cos(lat) * F.sin(lon)).alias("y"), cube(F.sin(lat)).alias("z")
    )
    around = F.explode(F.array(*[F.struct(*[F.lit(d).alias(c) for c, d in zip("xyz", step)]) for step in product((-1, 0, 1), repeat=3)]))
    probes = placed.withColumn("step", around).select(
        F.col("line").alias("other"), F.col("lon").alias("olon"), F.col("lat").alias("olat"), *[(F.col(c) + F.col(f"step.{c}")).alias(c) for c in "xyz"]
    )
    near = probes.join(placed, ["x", "y", "z"]).where(distance_m("lon", "lat", "olon", "olat") < radius_m).select("line", "other")
    same_row = stop_lines.select("stop_id", "line").join(stop_lines.select("stop_id", F.col("line").alias("other")), "stop_id")
    return near.union(same_row.select("line", "other")).where("line != other").distinct()


def lines_needed(lines: DataFrame, links: DataFrame) -> DataFrame:
    """For each of ``lines`` and every line reachable from it, the fewest lines ridden: (first, line, n_lines).

    A breadth-first search from all lines at once; each round is written, so
    none repeats the rounds before it.
    """
    reached = newest = materialize(lines.select(F.col("line").alias("first"), "line", F.lit(1).alias("n_lines")).distinct())
    links = materialize(links)
    while not newest.isEmpty():
        onward = newest.join(links, "line").select("first", F.col("other").alias("line"), (F.col("n_lines") + 1).alias("n_lines"))
        newest = materialize(onward.distinct().join(reached, ["first", "line"], "left_anti").select("first", "line", "n_lines"))
        reached = reached.unionByName(newest)
    return reached


def transit_transfer_demand(journeys: DataFrame, stop_lines: DataFrame) -> DataFrame:
    """Journeys per pair of stop names, and the fewest lines that lead from one to the other.

    ``journeys`` has from_stop, to_stop and n_journeys; those without a known
    stop at either end are left out.  ``stop_lines`` has one row per stop and
    line serving it.  ``n_lines`` is 0 within one name and null where no
    chain of lines exists.
    """
    demand = materialize(
        journeys.where("from_stop != '' AND to_stop != ''").groupBy("from_stop", "to_stop").agg(F.sum("n_journeys").alias("n_journeys"))
    )
    served = materialize(stop_lines.select("name", "line").distinct())
    boarded = served.join(demand.select(F.col("from_stop").alias("name")), "name", "left_semi")
    needed = lines_needed(boarded, linked_lines(stop_lines))
    fewest = (
        demand.where("from_stop != to_stop")
        .join(served.select(F.col("name").alias("from_stop"), F.col("line").alias("first")), "from_stop")
        .join(served.select(F.col("name").alias("to_stop"), "line"), "to_stop")
        .join(needed, ["first", "line"])
        .groupBy("from_stop", "to_stop")
        .agg(F.min("n_lines").alias("n_lines"))
    )
    n_lines = F.when(F.col("from_stop") == F.col("to_stop"), 0).otherwise(F.col("n_lines"))
    return demand.join(fewest, ["from_stop", "to_stop"], "left").select("from_stop", "to_stop", "n_journeys", n_lines.alias("n_lines"))
