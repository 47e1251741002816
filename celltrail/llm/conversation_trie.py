"""A prefix trie over conversations: which of them begin alike, and what sharing the beginnings saves.

Turns are replaced by dictionary numbers, and the different conversations are
sorted by them.  Each task builds ternary search trees over runs of
neighbouring conversations.  Only a run's first and last conversation can
share a beginning with another run, so the nodes on these two paths are
merged by joins afterwards, and all others are final.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celltrail.llm.ordering import numbered
from celltrail.llm.skew import join_counted
from celltrail.sources.shared import materialize

TURNS_PER_TREE = 500_000  # a tree is closed with the conversation that reaches them
IDS_PER_BLOCK = 10_000  # ids of equal conversations that are joined to one text at once
WORD = r"[^\x20\x09-\x0D]+"

NODES = (
    "tree long, no int, last_no int, parent_no int, key binary, parent_key binary, conv_id long, parent_conv_id long, depth int, "
    "words int, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)
_ARROW = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}
_NODES_SCHEMA = pa.schema([(name, _ARROW[kind]) for name, kind in (field.split() for field in NODES.split(", "))])


class TurnTree:
    """A ternary search tree over sequences of turn numbers; node 0 is the root, which has no turn."""

    def __init__(self) -> None:
        self.turn, self.words, self.ending = [-1], [0], [None]
        self.lower, self.higher, self.next = [0], [0], [0]

    def insert(self, turns: list[int], words: list[int], ending: object) -> None:
        """Add a sequence; ``ending`` describes the conversations that end with it."""
        at = 0
        for turn, n_words in zip(turns, words, strict=True):
            link, near = self.next, at
            while link[near] and self.turn[link[near]] != turn:
                near = link[near]
                link = self.lower if turn < self.turn[near] else self.higher
            if not link[near]:
                link[near] = len(self.turn)
                self.turn.append(turn)
                self.words.append(n_words)
                self.ending.append(None)
                for links in (self.lower, self.higher, self.next):
                    links.append(0)
            at = link[near]
        self.ending[at] = ending

    def walk(self) -> Iterator[tuple[int, int, int]]:
        """(node, parent, depth) of all nodes, each before those below it, siblings by turn number."""
        yield 0, -1, 0
        waiting = [(self.next[0], 0, 1, False)]
        while waiting:
            node, parent, depth, lower_done = waiting.pop()
            if not node:
                continue
            if not lower_done:
                waiting += [(node, parent, depth, True), (self.lower[node], parent, depth, False)]
                continue
            yield node, parent, depth
            waiting += [(self.higher[node], parent, depth, False), (self.next[node], node, depth + 1, False)]


def balanced(sequences: list[dict]) -> TurnTree:
    """A tree over sorted sequences; the median goes in first, then the medians of both halves, and so on."""
    tree, halves = TurnTree(), [(0, len(sequences))]
    while halves:
        begin, end = halves.pop()
        if begin < end:
            middle = (begin + end) // 2
            row = sequences[middle]
            tree.insert(row["turns"], row["words"], row)
            halves += [(middle + 1, end), (begin, middle)]
    return tree


def _path_keys(turns: list[int]) -> list[bytes]:
    """A digest for every beginning of a sequence, the empty one included."""
    keys = [b"\0" * 16]
    for turn in turns:
        keys.append(hashlib.sha256(keys[-1] + turn.to_bytes(8, "big")).digest()[:16])
    return keys


def tree_nodes(sequences: list[dict]) -> pa.RecordBatch:
    """All nodes of the tree over neighbouring ``sequences``.

    Nodes on the first and last path have a ``key`` and are numbered in
    order.  Their leaves, children and savings are only those of nodes below
    without a key; the rest follows when they have been merged.
    """
    tree = balanced(sequences)
    order = list(tree.walk())
    size = len(tree.turn)
    keys: list[bytes | None] = [None] * size
    edges = [(row["turns"], _path_keys(row["turns"])) for row in (sequences[0], sequences[-1])]
    above, depths = [-1] * size, [0] * size
    for node, parent, depth in order:
        above[node], depths[node] = parent, depth
        for turns, path in edges:
            if depth < len(path) and (not depth or keys[parent] == path[depth - 1] and turns[depth - 1] == tree.turn[node]):
                keys[node] = path[depth]
    members, children, leaves, saved = ([0] * size for _ in range(4))
    first = [None] * size
    number, last = [None] * size, [None] * size
    for n, node in enumerate(node for node, *_ in order if keys[node]):
        number[node] = last[node] = n
    for node, parent, _ in reversed(order):
        ending = tree.ending[node]
        if ending:
            members[node] += ending["n_convs"]
            first[node] = ending["conv_id"] if first[node] is None else min(first[node], ending["conv_id"])
        if keys[node] is None:
            leaves[node] += not children[node]
            saved[node] += (members[node] - 1) * tree.words[node]
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
        elif node:
            last[parent] = max(last[parent], last[node])
        if node:
            members[parent] += members[node]
            first[parent] = first[node] if first[parent] is None else min(first[parent], first[node])
    nodes = [node for node, *_ in order]
    up = [above[node] for node in nodes]
    columns = [
        [sequences[0]["place"]] * size,
        [number[node] for node in nodes],
        [last[node] for node in nodes],
        [None if p < 0 else number[p] for p in up],
        [keys[node] for node in nodes],
        [None if p < 0 else keys[p] for p in up],
        [first[node] for node in nodes],
        [None if p < 0 else first[p] for p in up],
        [depths[node] for node in nodes],
        [tree.words[node] for node in nodes],
        *[[values[node] for node in nodes] for values in (members, children, leaves, saved)],
        [tree.ending[node] and tree.ending[node]["ends_sha256"] for node in nodes],
    ]
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _NODES_SCHEMA, strict=True)], schema=_NODES_SCHEMA)


def _grow(turns_per_tree: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, n_turns = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            waiting.append(row)
            n_turns += len(row["turns"]) + 1
            if n_turns >= turns_per_tree:
                yield tree_nodes(waiting)
                waiting, n_turns = [], 0
    if waiting:
        yield tree_nodes(waiting)


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, turns, words): each conversation as dictionary numbers of its turns, with their word counts."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    said = materialize(turns.where("conv_id IS NOT NULL").select("conv_id", "turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words")))
    known = said.groupBy("digest").agg(F.count("*").alias("n"))
    dictionary = materialize(known.select("digest", "n", F.monotonically_increasing_id().alias("number")))
    coded = join_counted(said, dictionary, "digest", "n")
    listed = coded.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "digest", "number", "words"))).alias("said"))
    found = listed.select("conv_id", F.col("said.number").alias("turns"), F.col("said.words").alias("words"))
    if conversations is None:
        return found
    silent = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().join(found.select("conv_id"), "conv_id", "left_anti")
    return found.unionByName(silent.select("conv_id", F.array().cast("array<long>").alias("turns"), F.array().cast("array<int>").alias("words")))


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the joined blocks of each place, which arrive in order."""
    open_place, digest = None, None
    for batch in batches:
        places, digests = [], []
        for place, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
            if place != open_place:
                if digest:
                    places.append(open_place)
                    digests.append(digest.hexdigest())
                open_place, digest = place, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pa.record_batch([pa.array(places, pa.int64()), pa.array(digests, pa.string())], names=["place", "ends_sha256"])
    if digest:
        yield pa.record_batch([pa.array([open_place]), pa.array([digest.hexdigest()])], names=["place", "ends_sha256"])


def _different(sequences: DataFrame) -> DataFrame:
    """(place, turns, words, conv_id, n_convs, ends_sha256): the different sequences in sorted order.

    The ids of equal conversations are joined in blocks by many tasks, so
    that the task that hashes them reads long texts in order, not rows.
    """
    placed = materialize(numbered(sequences, "turns", "conv_id"))
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    blocks = placed.groupBy(F.col("group_no").alias("place"), F.floor(F.col("place") / IDS_PER_BLOCK).alias("block")).agg(ids.alias("ids"))
    hashed = blocks.repartition("place").sortWithinPartitions("place", "block").mapInArrow(_hash_ids, "place long, ends_sha256 string")
    firsts = placed.where("place = 0").select(F.col("group_no").alias("place"), "turns", "words", "conv_id", F.col("group_size").alias("n_convs"))
    return firsts.join(hashed, "place")


def _merged(edges: DataFrame) -> DataFrame:
    """One row for each key of ``edges``, with the totals of everything below it.

    In the order of trees and numbers, what lies below a node is one run of
    rows, so its totals are differences of running sums.
    """
    at = lambda no: F.struct("tree", F.col(no).alias("no"))
    once = materialize(
        edges.groupBy("key").agg(
            *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
            *[F.min(c).alias(c) for c in ("conv_id", "depth", "words", "parent_key")],
            F.max("ends_sha256").alias("ends_sha256"),
            F.min(F.struct("tree", "no", "parent_no")).alias("begin"),
            F.max(at("last_no")).alias("end"),
        )
    )
    below = once.groupBy(F.col("parent_key").alias("of_key")).agg(F.count("*").alias("merged_children"))
    own = once.join(below, F.col("key") == F.col("of_key"), "left").withColumn("n_children", F.col("n_children") + F.coalesce("merged_children", F.lit(0)))
    own = materialize(
        own.drop("of_key", "merged_children")
        .withColumn("n_leaves", F.col("n_leaves") + (F.col("n_children") == 0).cast("long"))
        .withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words"))
    )
    counted = edges.select("tree", "no").join(own.select("begin.tree", "begin.no", "n_leaves", "saved_tokens"), ["tree", "no"], "left").fillna(0)
    trees = counted.groupBy("tree").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    earlier, so_far = Window.orderBy("tree").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("tree").orderBy("no")
    before = trees.select("tree", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("n_leaves", "saved_tokens")])
    sums = materialize(
        counted.join(before, "tree").select("tree", "no", *[(F.sum(c).over(so_far) + F.col(f"{c}_before")).alias(f"{c}_sum") for c in ("n_leaves", "saved_tokens")])
    )
    begin, end = (sums.select(F.struct("tree", "no").alias(f"{x}_at"), F.col("n_leaves_sum").alias(f"{x}_leaves"), F.col("saved_tokens_sum").alias(f"{x}_saved")) for x in ("begin", "end"))
    return (
        own.join(begin, F.struct("begin.tree", "begin.no") == F.col("begin_at"))
        .join(end, F.col("end") == F.col("end_at"))
        .withColumn("n_leaves", F.col("n_leaves") + F.col("end_leaves") - F.col("begin_leaves"))
        .withColumn("saved_tokens", F.col("saved_tokens") + F.col("end_saved") - F.col("begin_saved"))
    )


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, turns_per_tree: int = TURNS_PER_TREE) -> DataFrame:
    """One row for each different beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Columns: ``conv_id``, the smallest that begins so; ``depth``, its number
    of turns; ``parent_conv_id``, that of the beginning one turn shorter
    (null for the empty one); ``n_convs``, the conversations that begin so;
    ``n_children``; ``n_leaves``, the childless nodes from here on;
    ``saved_tokens``, the words that need not be repeated if each beginning
    from here on is stored once; and ``ends_sha256`` over the sorted ids of
    the conversations that end here.

    Turns are ordered by number, null first; turns that share a number keep a
    fixed order that depends on their content.  Null roles and texts count as
    empty, and rows without a ``conv_id`` belong to no conversation.
    ``conversations`` (conv_id) adds those without turns.  Without any
    conversation there are no nodes.  One task must hold the turn numbers of
    a conversation, though never its texts.
    """
    different = _different(_sequences(turns, conversations))
    nodes = materialize(different.repartitionByRange("place").sortWithinPartitions("place").mapInArrow(partial(_grow, turns_per_tree), NODES))
    edges = nodes.where("key IS NOT NULL")
    merged = materialize(_merged(edges))
    # Parents that were merged are found by tree and number, which no two of them share.
    parents = edges.select("tree", "no", "key").join(merged.select("key", F.col("conv_id").alias("merged_id")), "key")
    parents = materialize(parents.select("tree", F.col("no").alias("parent_no"), "merged_id"))
    columns = ["depth", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    inner = nodes.where("key IS NULL").select("tree", "parent_no", "conv_id", "parent_conv_id", *columns, "ends_sha256")
    outer = merged.select("begin.tree", "begin.parent_no", "conv_id", F.lit(None).cast("long").alias("parent_conv_id"), *columns, "ends_sha256")
    known = inner.where("parent_no IS NULL")
    asked = inner.where("parent_no IS NOT NULL").unionByName(outer).join(parents, ["tree", "parent_no"], "left").withColumn("parent_conv_id", F.col("merged_id"))
    return known.unionByName(asked.select(*known.columns)).select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        *columns[1:],
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
