"""The conversation trie against one built beginning by beginning; all chats are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from celltrail.llm.conversation_trie import build_trie

TURNS = "conv_id long, turn long, role string, text string, number int"


def trie(conversations):
    """A node for each beginning of (id -> list of turns), as build_trie returns them."""
    members, below = defaultdict(list), defaultdict(set)
    for i, said in conversations.items():
        for depth in range(len(said) + 1):
            members[said[:depth]].append(i)
            if depth:
                below[said[: depth - 1]].add(said[:depth])
    leaves, saved, out = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        n = len(members[path])
        leaves[path] = sum(leaves[k] for k in below[path]) or 1
        saved[path] = sum(saved[k] for k in below[path]) + ((n - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0)
        ends = ",".join(str(i) for i in sorted(members[path]) if conversations[i] == path)
        parent = min(members[path[:-1]]) if path else None
        out.append((min(members[path]), len(path), parent, n, len(below[path]), leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(6)
    lines = [("user", "one"), ("user", ""), ("", "one"), ("assistant", "two of them"), ("user", "a b\u00a0c \t d")]
    made = [tuple(rng.choice(lines) for _ in range(rng.choice([1, 2, 3, 3, 4, 9]))) for _ in range(150)]
    made += [(lines[0],) * 40, (lines[0],) * 41, (lines[3],), (lines[3], lines[3]), ()] + [made[3]] * 30
    ids = rng.sample(range(-50, 1000), len(made))
    return dict(zip(ids, made, strict=True))


@pytest.mark.parametrize("turns_per_tree", [1, 20, 10**6])
def test_trie(spark, conversations, turns_per_tree):
    rows = [(i, t or None, r or None, x or None, 1) for i, said in conversations.items() for t, (r, x) in enumerate(said)]
    rows.append((None, 0, "user", "lost", 1))
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in conversations] + [(None,)], "conv_id long")
    found = build_trie(spark.createDataFrame(rows, TURNS), ids, turns_per_tree)
    assert sorted((tuple(r) for r in found.collect()), key=str) == trie(conversations)


def test_many_equal_conversations(spark):
    turns = spark.range(25_000).select(F.col("id").alias("conv_id"), F.lit(1).alias("turn"), F.lit("user").alias("role"), F.lit("hello there").alias("text"))
    found = sorted((tuple(r) for r in build_trie(turns).collect()), key=str)
    assert found == trie({i: (("user", "hello there"),) for i in range(25_000)})


def test_no_conversations(spark):
    assert build_trie(spark.createDataFrame([], TURNS)).count() == 0
