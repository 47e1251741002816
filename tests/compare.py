"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

INPUT_TABLES = [
    "signal_records",
    "cell_towers",
    "transit_stops",
    "analysis_tasks",
    "trip_point_lines",
    "lookup_requests",
]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the input tables of ``data_dir`` as views."""
    con = duckdb.connect()
    for t in INPUT_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def norm(v, places: int = 8):
    """Make nested Spark and DuckDB values comparable (floats to ``places`` significant digits)."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((norm(k, places), norm(x, places)) for k, x in v.items())) if _is_map(v) else tuple(
            norm(x, places) for x in v.values()
        )
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{places}g}") + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _is_map(d: dict) -> bool:
    # DuckDB returns MAP values as dicts keyed by the map keys, structs as dicts keyed by field names.
    return any(not isinstance(k, str) for k in d) or getattr(d, "_is_map", False)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_result, duck_result, places: int = 8, limit: int = 5) -> str:
    """Empty string when equal as multisets, else a short description."""
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    a = sorted((norm(r, places) for r in s_rows), key=repr)
    b = sorted((norm(r, places) for r in d_rows), key=repr)
    if a == b:
        return ""
    sa, sb = set(map(repr, a)), set(map(repr, b))
    only_s = [x for x in sa - sb][:limit]
    only_d = [x for x in sb - sa][:limit]
    return f"rows {len(a)} vs {len(b)}; only spark: {only_s}; only duckdb: {only_d}"
