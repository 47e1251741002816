"""Text forms used at the boundaries: saved point lines and key-value entries.

Inside the library coordinates and station lists are typed columns; they are
packed into strings only when written and unpacked when read back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from celltrail.functions.rounding import to_units


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_number(x) -> Column:
    """A double as the shortest decimal that reads back to it, without exponent.

    Spark's double-to-string cast is the shortest round-trip form but switches
    to scientific notation outside [1e-3, 1e7); those values are rewritten
    through an exact decimal.
    """
    c = _col(x)
    s = c.cast("string")
    via_decimal = F.regexp_replace(
        F.regexp_replace(s.cast("decimal(38,18)").cast("string"), "0+$", ""), "\\.$", ".0"
    )
    return F.when(s.contains("E"), via_decimal).otherwise(s)


def four_decimals(x) -> Column:
    """A non-negative double on the 0.0001 grid written with exactly four decimals."""
    u = to_units(x)
    return F.concat(
        F.call_function("div", u, F.lit(10000)).cast("string"),
        F.lit("."),
        F.lpad((u % 10000).cast("string"), 4, "0"),
    )


def pack_coord(lon, lat) -> Column:
    """``<lon>-<lat>``."""
    return F.concat(plain_number(lon), F.lit("-"), plain_number(lat))


def unpack_coord(s) -> Column:
    """Split ``<lon>-<lat>`` at the hyphen that follows a digit; struct(lon, lat)."""
    parts = F.split(_col(s), "(?<=[0-9])-", 2)
    return F.struct(
        F.try_element_at(parts, F.lit(1)).try_cast("double").alias("lon"),
        F.try_element_at(parts, F.lit(2)).try_cast("double").alias("lat"),
    )


def pack_stations(nearest) -> Column:
    """Nearest list to ``name:737.0|name:912.0|...``."""
    return F.array_join(
        F.transform(
            _col(nearest),
            lambda e: F.concat(e["name"], F.lit(":"), e["distance_m"].cast("string"), F.lit(".0")),
        ),
        "|",
    )


STATION_ITEM = "([^|]*):([^:|]*)"  # one ``name:distance`` item, split at its last colon
WHOLE_METRES_LIST = "^[0-9]+(\\.0+)?(\\|[0-9]+(\\.0+)?)*\\z"


def unpack_stations(s) -> Column:
    """``name:dist|...`` to array<struct<name, distance_m>>, each item split at its last colon.

    The result is null when any item lacks a colon, has an empty name, or has
    a distance that is not a whole number of metres or doesn't fit a long, so
    callers can reject the line.
    """
    c = _col(s)
    names = F.regexp_extract_all(c, F.lit(STATION_ITEM), 1)
    dists = F.regexp_extract_all(c, F.lit(STATION_ITEM), 2)
    joined = F.array_join(dists, "|")
    ok = (
        (F.size(names) == F.size(F.split(c, "\\|")))
        & ~F.array_contains(names, "")
        & joined.rlike(WHOLE_METRES_LIST)
    )
    metres = F.split(F.regexp_replace(joined, "\\.0+", ""), "\\|").try_cast("array<bigint>")
    zipped = F.arrays_zip(names.alias("name"), metres.alias("distance_m"))
    return F.when(ok & ~F.exists(metres, F.isnull), zipped.cast("array<struct<name:string,distance_m:bigint>>"))
