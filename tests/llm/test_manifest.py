"""Merkle manifests against a tree built node by node; all rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from celltrail.llm import manifest
from celltrail.llm.ordering import numbered


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(digests):
    """The root of a list of digests, and each one's siblings by level as (left, right)."""
    paths, level, places = [[] for _ in digests], digests, list(range(len(digests)))
    while len(level) > 1:
        for path, place in zip(paths, places, strict=True):
            begin = place - place % 3
            path.append(("".join(level[begin:place]), "".join(level[place + 1 : begin + 3])))
        places = [p // 3 for p in places]
        level = [sha("".join(level[i : i + 3])) for i in range(0, len(level), 3)]
    return level[0], paths


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sizes = {None: 4, "": 1, "a": 2300, "é": 9, "z": 730, "zz": 3, "𝄞": 28, "b": 729}
    made = [(group, rng.randrange(3000), sha(str(rng.random())), "clash") for group, n in sizes.items() for _ in range(n)]
    made += [(None, None, sha("x"), None), made[7], made[7]]  # no id, and a row that is there three times
    rng.shuffle(made)
    return made


def test_rows_are_numbered_within_groups_of_any_size(spark, rows):
    found = numbered(spark.createDataFrame(rows, "group string, id long, digest string, task string").repartition(5), "group", "id", "digest")
    assert found.columns == ["group", "id", "digest", "task", "group_no", "place", "group_size"]
    key = lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])
    groups = sorted({r[0] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    want, places = [], defaultdict(int)
    for r in sorted(rows, key=key):
        want.append((*r[:3], groups.index(r[0]), places[r[0]], sum(x[0] == r[0] for x in rows)))
        places[r[0]] += 1
    assert [(*r[:3], *r[4:]) for r in sorted(found.collect(), key=lambda r: (r["group_no"], r["place"]))] == want


def test_every_row_has_its_proof(spark, rows):
    leaves = spark.createDataFrame(rows, "group string, id long, digest string, carried string")
    proofs = manifest.prove(manifest.build(leaves)).withColumn("folded", manifest.folded(F.col("digest"), F.col("path")))
    found = proofs.withColumn("other", manifest.folded(F.sha2("digest", 256), F.col("path"))).withColumn("siblings", manifest.siblings_digest(F.col("path")))
    groups = defaultdict(list)
    for group, i, digest, _ in rows:
        groups[group].append((i is not None, i or 0, digest))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subtrees = {name: tree([d for *_, d in sorted(groups[name])]) for name in names}
    root, above = tree([subtrees[name][0] for name in names])
    want = []
    for name, upper in zip(names, above, strict=True):
        for (*_, digest), path in zip(sorted(groups[name]), subtrees[name][1], strict=True):
            want.append((digest, subtrees[name][0], root, sha("".join(a + b for a, b in path + upper)), root))
    columns = ["digest", "subroot", "root", "siblings", "folded"]
    assert sorted(tuple(r) for r in found.select(*columns).collect()) == sorted(want)
    assert found.where("other = root").count() == 0


def test_small_tables(spark):
    schema = "group string, id long, digest string, carried int"
    assert manifest.prove(manifest.build(spark.createDataFrame([], schema))).count() == 0
    (only,) = manifest.prove(manifest.build(spark.createDataFrame([("a", 1, "d1", 5)], schema))).collect()
    assert (only["root"], only["subroot"], only["path"], only["carried"]) == ("d1", "d1", [], 5)


def test_row_digest_tells_null_from_text(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (1, "-"), (None, "é\n")], "id long, `a.b` string")
    found = [r[0] for r in docs.select(manifest.row_digest(docs.columns)).collect()]
    assert found == [sha("1:1-"), sha("1:10:"), sha("1:11:-"), sha("-3:é\n")]
