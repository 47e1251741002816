"""Connected components of small graphs built from the data, as Spark jobs.

Labels start as the vertex itself.  In each round a vertex sees the labels
of its neighbours; it and the vertex that its own label names both take the
smallest, and then every label is replaced by its label's label.  Because
whole areas are lowered at their root, the number of rounds grows with the
logarithm of a chain's length.  The loop ends when no label changes.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celltrail.functions.geo import EARTH_RADIUS_M, distance_m_raw
from celltrail.operators.lineage import cut_lineage
from celltrail.sources.shared import materialize

HANDOVER_GAP_S = 300  # consecutive positions at most this far apart link their cells


def lower_labels(labels: DataFrame, both: DataFrame) -> DataFrame:
    """One round over ``labels`` (v, label) and links in both directions (src, dst)."""
    seen = both.join(labels.withColumnRenamed("v", "dst"), "dst").groupBy(F.col("src").alias("v")).agg(F.min("label").alias("near"))
    offers = labels.join(seen, "v", "left").select("v", "label", F.least("label", "near").alias("best"))
    lowered = (
        offers.select("v", F.col("best").alias("label"))
        .unionByName(offers.select(F.col("label").alias("v"), F.col("best").alias("label")))
        .groupBy("v")
        .agg(F.min("label").alias("label"))
    )
    onward = lowered.select(F.col("v").alias("label"), F.col("label").alias("next"))
    return materialize(lowered.join(onward, "label").select("v", F.col("next").alias("label")))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(v, component) where component is the smallest vertex id of v's component.

    ``vertices`` has column ``v``; ``edges`` has ``src`` and ``dst`` (either
    direction; both are used), which must be vertices.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = materialize(both.where(F.col("src") != F.col("dst")).distinct())
    labels = materialize(vertices.select("v").distinct().withColumn("label", F.col("v")))
    while True:
        lower = lower_labels(labels, both)
        changed = not lower.join(labels, ["v", "label"], "left_anti").isEmpty()
        labels = lower
        if not changed:
            return labels.withColumnRenamed("label", "component")


def handover_components(positions: DataFrame, gap_s: int = HANDOVER_GAP_S, key: str = "imsi") -> DataFrame:
    """Cells grouped into areas linked by direct moves within ``gap_s`` seconds.

    Edges are the distinct cell pairs of consecutive positions (bounded by
    the tower list, whatever the number of records).
    """
    w = Window.partitionBy(key).orderBy("ts")
    steps = positions.select(
        F.lag("cell").over(w).alias("src"),
        F.col("cell").alias("dst"),
        F.timestamp_diff("SECOND", F.lag("ts").over(w), F.col("ts")).alias("gap"),
    )
    # One pass over the positions: per distinct (previous cell, cell) pair,
    # whether any move between them was quick enough to link them.
    pairs = cut_lineage(
        steps.groupBy("src", "dst").agg(F.max((F.col("gap") <= gap_s).cast("int")).alias("linked"))
    )
    edges = pairs.where((F.col("linked") == 1) & (F.col("src") != F.col("dst"))).select("src", "dst")
    vertices = pairs.select(F.col("dst").alias("v")).distinct()
    comp = connected_components(vertices, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(F.col("v").alias("cell"), "component", "component_size")


CLUSTER_RADIUS_M = 500  # long-stay towers closer than this merge into one place


def stay_point_clusters(long_runs: DataFrame, radius_m: int = CLUSTER_RADIUS_M, key: str = "imsi") -> DataFrame:
    """Merge the towers of long stays into places, separately for workplaces and residences.

    Two stay coordinates of the same place type closer than ``radius_m`` are
    linked (an equi-join on neighbouring cubes, no cross product); a
    place is a connected component of those links.  One row per place:
    its stay-weighted centre, extent and counts.
    """
    long_runs = cut_lineage(long_runs)
    coords = long_runs.groupBy("place_type", "lon", "lat").agg(
        F.count(F.lit(1)).alias("n_stays"),
        F.sum("dwell_s").alias("dwell_s"),
    )
    # Cubes of space, not degrees: they are as wide at every latitude.
    lon, lat = F.radians("lon"), F.radians("lat")
    cube = lambda axis: F.floor(axis * (EARTH_RADIUS_M / radius_m)).cast("long")
    ids = coords.select(
        "place_type",
        "lon",
        "lat",
        F.concat_ws("|", "place_type", F.format_string("%.7f", "lon"), F.format_string("%.7f", "lat")).alias("v"),
        cube(F.cos(lat) * F.cos(lon)).alias("x"),
        cube(F.cos(lat) * F.sin(lon)).alias("y"),
        cube(F.sin(lat)).alias("z"),
    )
    around = F.array(*[F.struct(*[F.lit(d).alias(n) for n, d in zip("xyz", step)]) for step in product((-1, 0, 1), repeat=3)])
    probes = ids.withColumn("step", F.explode(around)).select(
        "place_type", "v", "lon", "lat", *[(F.col(n) + F.col(f"step.{n}")).alias(n) for n in "xyz"]
    )
    other = ids.select("place_type", F.col("v").alias("w"), F.col("lon").alias("olon"), F.col("lat").alias("olat"), "x", "y", "z")
    links = probes.join(other, ["place_type", "x", "y", "z"]).where(
        (F.col("v") < F.col("w")) & (distance_m_raw("lon", "lat", "olon", "olat") < radius_m)
    )
    comp = connected_components(ids.select("v"), links.select(F.col("v").alias("src"), F.col("w").alias("dst")))
    members = ids.join(comp, "v").join(coords, ["place_type", "lon", "lat"])
    subs = long_runs.select(key, "place_type", "lon", "lat").join(
        members.select("place_type", "lon", "lat", "component"), ["place_type", "lon", "lat"]
    ).groupBy("component").agg(F.countDistinct(key).alias("n_subscribers"))
    places = members.groupBy("component", "place_type").agg(
        (F.sum(F.col("lon") * F.col("n_stays")) / F.sum("n_stays")).alias("lon"),
        (F.sum(F.col("lat") * F.col("n_stays")) / F.sum("n_stays")).alias("lat"),
        F.count(F.lit(1)).alias("n_towers"),
        F.sum("n_stays").alias("n_stays"),
        F.sum("dwell_s").cast("bigint").alias("total_dwell_s"),
    )
    return places.join(subs, "component").select(
        F.col("component").alias("place_id"),
        "place_type",
        "lon",
        "lat",
        "n_towers",
        "n_stays",
        "n_subscribers",
        "total_dwell_s",
    )
