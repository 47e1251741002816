"""Speeds and averages on an exact 0.0001 grid.

Speeds are carried as whole units of 0.0001 m/s (bigint) wherever they are
summed or averaged, so results do not depend on the order in which a
distributed aggregation adds them, and half-even rounding is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS = 10000  # 0.0001 m/s per unit
WALK_LIMIT = 1.0  # m/s: above it a move is motorised
ROAD_LIMIT = 11.0  # m/s: bus and car speeds above it are damped; transit above it is subway
RAIL_LIMIT = 22.0  # m/s: subway speeds above it are damped


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div_half_even(num, den) -> Column:
    """Exact ``num / den`` rounded half to even, for num >= 0 and den > 0 (bigint)."""
    n, d = _col(num).cast("bigint"), _col(den).cast("bigint")
    q = F.call_function("div", n, d)
    twice_r = (n - q * d) * 2
    return (
        F.when(twice_r > d, q + 1)
        .when((twice_r == d) & (q % 2 == 1), q + 1)
        .otherwise(q)
    )


def to_units(value) -> Column:
    """A double on the 0.0001 grid to whole units (bigint)."""
    return F.rint(_col(value) * UNITS).cast("bigint")


def units_to_double(units) -> Column:
    """Whole 0.0001 units back to a double."""
    return _col(units).cast("double") / UNITS


def speed_units(distance_m, dt_s) -> Column:
    """distance / time in units of 0.0001 m/s, half-even; 0 when no time passed."""
    d, t = _col(distance_m), _col(dt_s)
    return F.when(t == 0, F.lit(0).cast("bigint")).otherwise(div_half_even(d * UNITS, t))


def speed(distance_m, dt_s) -> Column:
    """Speed in m/s rounded half-even to 4 places; 0 when no time passed."""
    return units_to_double(speed_units(distance_m, dt_s))


def damped_speed(mode, speed_value) -> Column:
    """Damp implausible vehicle speeds.

    car or bus above 11 m/s become 11 - 11/v; subway above 22 m/s becomes
    22 - 22/v; half-even to 4 places.  Not a clamp: 11 stays 11 while
    11.0001 drops to 10.
    """
    m = _col(mode)
    v = to_units(speed_value)
    road = F.lit(int(ROAD_LIMIT * UNITS))
    rail = F.lit(int(RAIL_LIMIT * UNITS))
    damped = (
        F.when(m.isin("car", "bus") & (v > road), div_half_even(road * (v - UNITS), v))
        .when((m == "subway") & (v > rail), div_half_even(rail * (v - UNITS), v))
        .otherwise(v)
    )
    return units_to_double(damped)


def congestion_level(avg_speed) -> Column:
    """Above 5 m/s 'clear', above 2 'congested', otherwise 'jammed'."""
    a = _col(avg_speed)
    return (
        F.when(a > 5, F.lit("clear"))
        .when(a > 2, F.lit("congested"))
        .otherwise(F.lit("jammed"))
    )
