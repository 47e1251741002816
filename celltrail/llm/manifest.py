"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Each group of rows, such as a source, has a tree over its rows' digests, and
the groups' roots have a tree of their own.  Of every tree only each
``STORED_EVERY``-th level is kept, as aligned subtrees: one row holds all
stored nodes below one node of the next stored level.  A proof needs the
levels between too; they are computed again from the stored nodes of one
subtree, give the siblings, and are forgotten.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltrail.llm.ordering import numbered
from celltrail.sources.shared import materialize

FAN_OUT = 3  # nodes that share a parent
STORED_EVERY = 6  # levels from one stored level to the next
SUBTREE = FAN_OUT**STORED_EVERY  # stored nodes below one node of the next stored level


def row_digest(columns: Sequence[str]) -> Column:
    """The SHA-256 of a row: each value as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [F.col(f"`{c}`").cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


@dataclass
class Manifest:
    """The stored levels of the groups' trees and of the tree over the groups' roots, leaves first.

    Each level has one row for each subtree: (tree, block, width, height, nodes).
    ``width`` is the number of nodes that the whole tree has at this level.
    """

    groups: list[DataFrame]
    top: list[DataFrame]


def _parents(digests: Column) -> Column:
    """The digests one level up."""
    runs = F.sequence(F.lit(1), F.size(digests), F.lit(FAN_OUT))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(digests, i, FAN_OUT), ""), 256))


def _between(nodes: Column, height: Column) -> Column:
    """All levels of a subtree, computed from its stored nodes; the last one has one digest."""
    stored = F.array(F.transform(nodes, lambda n: n["digest"]))
    return F.aggregate(F.array_repeat(F.lit(0), height), stored, lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))))


def _subtrees(nodes: DataFrame) -> DataFrame:
    """The subtrees of single nodes (tree, place, width, digest, carried)."""
    height = reduce(Column.__add__, [(F.col("width") > FAN_OUT**i).cast("int") for i in range(STORED_EVERY)])
    return (
        nodes.groupBy("tree", F.floor(F.col("place") / SUBTREE).alias("block"), "width")
        .agg(F.sort_array(F.collect_list(F.struct("place", "digest", "carried"))).alias("nodes"))
        .select("tree", "block", "width", height.alias("height"), "nodes")
    )


def _tops(level: DataFrame) -> DataFrame:
    """(tree, place, width, digest, carried): the node above each subtree, one stored level up."""
    digest = F.element_at(_between(F.col("nodes"), F.col("height")), -1)[0]
    return level.select("tree", F.col("block").alias("place"), F.ceil(F.col("width") / SUBTREE).alias("width"), digest.alias("digest"), F.lit(0).alias("carried"))


def _stored(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The stored levels above ``leaves``, and each tree's root as (tree, digest)."""
    levels, roots = [], []
    while not levels or not above.isEmpty():
        levels.append(materialize(_subtrees(above if levels else leaves)))
        tops = materialize(_tops(levels[-1]))
        roots.append(tops.where("width = 1").select("tree", "digest"))
        above = tops.where("width > 1")
    return levels, reduce(DataFrame.unionByName, roots)


def build(leaves: DataFrame) -> Manifest:
    """The manifest of ``leaves`` (group, id, digest, carried).

    Rows of a group stand in the order of their ids, and those that share an
    id in the order of their digests; groups stand in the order of their
    values.  Null comes first in both.  ``carried`` is any sortable column
    that proofs are to show beside the digest.  A lone row's digest is its
    group's root, and a lone group's root that of the table.
    """
    placed = numbered(materialize(leaves), "group", "id", "digest", "carried")  # digests are computed once
    nodes = placed.select(
        F.col("group_no").alias("tree"), "place", F.col("group_size").alias("width"), "digest", F.struct("group", "id", "carried").alias("carried")
    )
    groups, roots = _stored(nodes)
    top, _ = _stored(roots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(roots.count()).alias("width"), "digest", F.lit(0).alias("carried")))
    return Manifest(groups, top)


def _with_paths(level: DataFrame) -> DataFrame:
    """(tree, place, digest, carried, path, subroot, root) for the nodes of subtrees that know what lies above them."""
    powers = F.array(*[F.lit(FAN_OUT**i) for i in range(STORED_EVERY)])

    def siblings(digests: Column, place: Column) -> Column:
        begin = place - place % FAN_OUT
        left, right = F.slice(digests, begin + 1, place - begin), F.slice(digests, place + 2, begin + FAN_OUT - 1 - place)
        return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))

    def proven(levels: Column) -> Column:
        def path(i: Column) -> Column:
            steps = F.transform(F.slice(levels, 1, F.col("height")), lambda digests, level: siblings(digests, F.floor(i / powers[level]).cast("int")))
            return F.concat(steps, F.col("path"))

        return F.transform("nodes", lambda n, i: F.struct(n["place"].alias("place"), n["digest"].alias("digest"), n["carried"].alias("carried"), path(i).alias("path")))

    # The outer function binds the levels, so that they are computed once for each subtree.
    nodes = F.flatten(F.transform(F.array(_between(F.col("nodes"), F.col("height"))), proven))
    return level.select("tree", "subroot", "root", F.inline(nodes))


def _down(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves of trees with their paths, from what lies above each tree: (tree, path, subroot, root)."""
    nodes = None
    for level in reversed(levels):
        found = level.where(F.col("width") <= SUBTREE).join(above, "tree")
        if nodes is not None:
            upper = nodes.select("tree", F.col("place").alias("block"), "path", "subroot", "root")
            found = found.unionByName(level.where(F.col("width") > SUBTREE).join(upper, ["tree", "block"]))
        nodes = _with_paths(found)
    return nodes


def prove(manifest: Manifest) -> DataFrame:
    """(group, id, digest, carried, subroot, root, path) for every row of the manifest.

    ``path`` leads from the row to ``root``, by way of ``subroot``, its
    group's root: for each level the joined digests to the left and to the
    right of the node passed.
    """
    last = manifest.top[-1]
    root = F.element_at(_between(F.col("nodes"), F.col("height")), -1)[0]
    no_steps = F.array().cast("array<struct<left:string,right:string>>")
    whole = last.select("tree", no_steps.alias("path"), F.lit(None).cast("string").alias("subroot"), root.alias("root"))
    groups = _down(manifest.top, whole).select(F.col("place").alias("tree"), "path", F.col("digest").alias("subroot"), "root")
    return _down(manifest.groups, groups).select("carried.group", "carried.id", "digest", "carried.carried", "subroot", "root", "path")


def siblings_digest(path: Column) -> Column:
    """One digest for all siblings on a path, from the row up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that a row with ``digest`` has by its path; equal to the true root only for the true row."""
    return F.aggregate(path, digest, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))
