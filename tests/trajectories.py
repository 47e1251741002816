"""Hand-made trajectories for classifier tests.

The rows are made up for the tests: synthetic subscribers, stop names and
distances chosen to hit each rule of the classifier.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction
from itertools import groupby, pairwise

DAY = dt.datetime(2018, 10, 3)
SUBWAY = "地铁"


def nearest_list(group: int, near: int, subway_m: int | None) -> list[tuple[str, int]]:
    """Six stops of a name group; the first at ``near`` metres, optionally a subway stop."""
    items = [(f"stop{group}-{i}", near + 10 * i) for i in range(6)]
    if subway_m is not None:
        items[1] = (f"{SUBWAY}{group}", subway_m)
    return items


def half_even(x: Fraction) -> int:
    q, r = divmod(x.numerator, x.denominator)
    twice = 2 * r
    if twice > x.denominator or (twice == x.denominator and q % 2 == 1):
        q += 1
    return q


def speed_units(dist: int, dt_s: int) -> int:
    return 0 if dt_s == 0 else half_even(Fraction(dist * 10000, dt_s))


def step_kinds(rows: list[dict]) -> list[str]:
    """first, moved (other stop names), drift (same names, some distance) or still, for each point."""
    kinds = ["first"]
    for before, here in pairwise(rows):
        kinds.append("moved" if here["names"] != before["names"] else "drift" if here["dist"] else "still")
    return kinds[: len(rows)]


def pace(row: dict) -> str:
    """fast (over 11 m/s), brisk (over 1 m/s) or slow."""
    return "fast" if row["v"] > 110000 else "brisk" if row["v"] > 10000 else "slow"


#: Mode of a point that ignores the one before, by (in transit context, pace).
AFTER_MOVE = {
    (True, "fast"): "subway", (True, "brisk"): "bus", (True, "slow"): "bus",
    (False, "fast"): "car", (False, "brisk"): "car", (False, "slow"): "walk",
}
AFTER_STAY = AFTER_MOVE | {(True, "slow"): "walk"}

#: Final mode of a base subway point, by (corrected, subway stop near, base car so far).
SUBWAY_BECOMES = {
    (False, True, False): "car", (False, True, True): "car", (False, False, False): "bus", (False, False, True): "subway",
    (True, True, False): "subway", (True, True, True): "subway", (True, False, False): "bus", (True, False, True): "car",
}
LIMITS = {"car": 110000, "bus": 110000, "subway": 220000}


def expected_modes(rows: list[dict], corrected: bool = False) -> list[tuple[str, str, float]]:
    """(base, final, damped speed) for each point of one trajectory, looked up in the rule tables."""
    kinds = step_kinds(rows)
    runs = [list(run) for _, run in groupby(range(len(rows)), key=lambda i: (kinds[i] == "still") or -i)]
    long_still = {i for run in runs if kinds[run[0]] == "still" and sum(rows[i]["dt"] for i in run) > 600 for i in run}
    base: list[str] = []
    for i, (row, kind) in enumerate(zip(rows, kinds)):
        previous = base[-1] if base else "stay"
        here = (row["ctx"], pace(row))
        base.append(
            {
                "first": "stay",
                "moved": AFTER_MOVE[here],
                "drift": AFTER_STAY[here] if previous == "stay" else previous,
                "still": previous if previous in ("bus", "car") and i not in long_still else "stay",
            }[kind]
        )
    out = []
    for i, row in enumerate(rows):
        had_car = "car" in base[: i + 1]
        final = {"bus": "car" if had_car else "bus", "subway": SUBWAY_BECOMES[corrected, row["sub"], had_car]}.get(base[i], base[i])
        limit, v = LIMITS.get(final), row["v"]
        if limit and v > limit:
            v = half_even(Fraction(limit * (v - 10000), v))
        out.append((base[i], final, v / 10000))
    return out


def golden() -> list[dict]:
    """The hand-worked trajectory: (time, kind, metres, dt, near, subway nearby)."""
    spec = [
        ("07:00:00", "first", 0, 0, 200, False),
        ("07:05:00", "still", 0, 300, 200, False),
        ("07:10:01", "still", 0, 301, 200, False),
        ("07:15:01", "drift", 150, 300, 200, False),
        ("07:16:01", "moved", 900, 60, 200, False),
        ("07:26:01", "still", 0, 600, 200, False),
        ("07:31:01", "moved", 900, 300, 200, False),
        ("07:41:01", "still", 0, 600, 200, False),
        ("07:42:01", "moved", 1800, 60, 200, True),
        ("07:47:01", "moved", 600, 300, 200, False),
        ("08:47:01", "still", 0, 3600, 200, False),
        ("08:57:01", "moved", 3000, 600, 3001, False),
        ("09:02:01", "moved", 1200, 300, 3000, False),
        ("09:03:01", "moved", 1500, 60, 2000, False),
        ("22:00:00", "moved", 500, 46619, 2000, False),
        ("22:20:00", "still", 0, 1200, 2000, False),
        ("22:40:00", "still", 0, 1200, 2000, False),
        ("22:45:00", "moved", 150, 300, 2000, False),
    ]
    rows, group = [], 0
    for t, kind, dist, dt_s, near, sub in spec:
        if kind == "moved":
            group += 1
        h, m, s = map(int, t.split(":"))
        rows.append(
            {
                "imsi": "golden",
                "ts": DAY.replace(hour=h, minute=m, second=s),
                "dist": dist,
                "dt": dt_s,
                "nearest": nearest_list(group, near, 1000 if sub else None),
            }
        )
    return rows


def enrich(rows: list[dict]) -> list[dict]:
    """Add the derived facts the rule tables need."""
    for r in rows:
        r["names"] = tuple(n for n, _ in r["nearest"])
        r["v"] = speed_units(r["dist"], r["dt"])
        tod = r["ts"].hour * 10000 + r["ts"].minute * 100 + r["ts"].second
        r["ctx"] = 60000 < tod < 220000 and r["nearest"][0][1] <= 3000
        r["sub"] = any(SUBWAY in n and d < 1500 for n, d in r["nearest"])
    return rows


def random_trajectories(rng, count: int) -> list[dict]:
    """Random trajectories over every step kind, threshold and time boundary."""
    rows = []
    gaps = [1, 30, 59, 60, 61, 299, 300, 301, 599, 600, 601, 1200, 3600, 7200]
    dists = [1, 10, 60, 300, 660, 661, 700, 900, 3000, 20000]
    nears = [10, 500, 2999, 3000, 3001, 5000]
    for t in range(count):
        ts = DAY.replace(hour=rng.choice([0, 5, 5, 6, 12, 21, 21]), minute=rng.randrange(60), second=rng.randrange(60))
        group = rng.randrange(3)
        has_subway = rng.random() < 0.5
        for i in range(rng.randrange(1, 14)):
            kind = "first" if i == 0 else rng.choice(["moved", "drift", "still", "still"])
            if i > 0:
                ts = ts + dt.timedelta(seconds=rng.choice(gaps))
                if ts.date() != DAY.date():
                    break
            if kind == "moved":
                group += 1
                has_subway = rng.random() < 0.5
            dist = 0 if kind in ("still", "first") else rng.choice(dists)
            sub_m = rng.choice([1000, 1499, 1500, 2500]) if has_subway else None
            prev = rows[-1] if i > 0 else None
            near = rng.choice(nears)
            rows.append(
                {
                    "imsi": f"t{t:04d}",
                    "ts": ts,
                    "dist": dist,
                    "dt": 0 if i == 0 else int((ts - prev["ts"]).total_seconds()),
                    "nearest": nearest_list(group, near, sub_m),
                }
            )
    return rows
