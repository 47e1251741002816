"""Connected components by alternating large-star and small-star steps.

A large-star step links each node's larger neighbours to the smallest node
it knows; a small-star step does the same with the smaller neighbours and the
node itself.  Alternating them turns every component into a star around its
smallest node in a number of rounds that grows with the logarithm of its
size.  Links stay distributed, and no step collects a node's neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrail.sources.shared import materialize


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("high", "low").unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.toDF("node", "other")
    hubs = both.groupBy("node").agg(F.min("other").alias("hub")).select("node", F.least("node", "hub").alias("hub"))
    return both.where("other > node").join(hubs, "node").select(F.col("other").alias("high"), F.col("hub").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    hubs = links.groupBy("high").agg(F.min("low").alias("hub"))
    moved = links.join(hubs, "high").where("low <> hub").select(F.col("low").alias("high"), F.col("hub").alias("low"))
    return moved.unionByName(hubs.withColumnRenamed("hub", "low")).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node is either the centre of a star or linked with one centre alone."""
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("low").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    roles = ends.groupBy("node").agg((F.sum("up") + F.max("down")).alias("roles"))
    return (roles.agg(F.max("roles")).first()[0] or 0) <= 1


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that occurs in ``links`` (a, b).

    ``component`` is the smallest node reachable.  Links may repeat and point
    either way; a link of a node with itself or with null is left out.
    """
    stars = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    while not _settled(stars):
        stars = materialize(_small_star(_large_star(stars)))
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
