"""Queries without reference SQL, checked against brute-force Python on the small tables."""

from __future__ import annotations

import math
from collections import defaultdict
from celltrail.operators.graph import HANDOVER_GAP_S
from celltrail.plans import queries


def _find(parent, v):
    while parent[v] != v:
        parent[v] = parent[parent[v]]
        v = parent[v]
    return v


def _union(parent, a, b):
    ra, rb = _find(parent, a), _find(parent, b)
    if ra != rb:
        parent[max(ra, rb)] = min(ra, rb)


def test_position_maps(spark, small_dir):
    pos = queries.positions(spark, small_dir).collect()
    by_sub, by_tick = defaultdict(dict), defaultdict(dict)
    for r in pos:
        by_sub[r["imsi"]][r["ts"]] = (r["lon"], r["lat"])
        by_tick[r["ts"]][r["imsi"]] = (r["lon"], r["lat"])
    got_sub = {r["imsi"]: {k: tuple(v) for k, v in r["track"].items()} for r in queries.positions_by_subscriber(spark, small_dir).collect()}
    got_tick = {r["ts"]: {k: tuple(v) for k, v in r["who"].items()} for r in queries.positions_by_tick(spark, small_dir).collect()}
    assert got_sub == dict(by_sub)
    assert got_tick == dict(by_tick)


def test_handover_components(spark, small_dir):
    pos = sorted((r["imsi"], r["ts"], r["cell"]) for r in queries.positions(spark, small_dir).collect())
    parent = {c: c for _, _, c in pos}
    for (i1, t1, c1), (i2, t2, c2) in zip(pos, pos[1:]):
        if i1 == i2 and c1 != c2 and (t2 - t1).total_seconds() <= HANDOVER_GAP_S:
            _union(parent, c1, c2)
    want = {c: _find(parent, c) for c in parent}
    sizes = defaultdict(int)
    for c in want.values():
        sizes[c] += 1
    got = {r["cell"]: (r["component"], r["component_size"]) for r in queries.handover_components(spark, small_dir).collect()}
    assert got == {c: (m, sizes[m]) for c, m in want.items()}


def _metres(a, b):
    c = math.sin(math.radians(a[1])) * math.sin(math.radians(b[1])) + math.cos(math.radians(a[1])) * math.cos(
        math.radians(b[1])
    ) * math.cos(math.radians(a[0] - b[0]))
    return 6371000.0 * math.acos(max(-1.0, min(1.0, c)))
