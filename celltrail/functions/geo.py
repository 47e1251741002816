"""Great-circle distance as a native Column expression."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371000.0
_DEG = math.pi / 180.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def distance_m_raw(lon1, lat1, lon2, lat2) -> Column:
    """Unrounded spherical-law-of-cosines distance in metres.

    The cosine is clamped to [-1, 1] so identical points give 0 instead of
    NaN.  Any null coordinate gives null (the clamp is applied only to a
    non-null cosine, because ``least``/``greatest`` skip nulls).
    """
    lon1, lat1, lon2, lat2 = map(_col, (lon1, lat1, lon2, lat2))
    cosine = F.sin(lat1 * _DEG) * F.sin(lat2 * _DEG) + F.cos(lat1 * _DEG) * F.cos(
        lat2 * _DEG
    ) * F.cos((lon1 - lon2) * _DEG)
    clamped = F.when(cosine.isNull(), F.lit(None)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cosine))
    )
    return F.lit(EARTH_RADIUS_M) * F.acos(clamped)


def distance_m(lon1, lat1, lon2, lat2) -> Column:
    """Distance in whole metres, rounded half up (bigint)."""
    return F.floor(distance_m_raw(lon1, lat1, lon2, lat2) + F.lit(0.5)).cast("bigint")
