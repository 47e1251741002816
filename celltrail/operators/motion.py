"""Motion between a subscriber's consecutive positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celltrail.functions.geo import distance_m
from celltrail.functions.rounding import speed


def key_columns(key: str | list[str]) -> list[str]:
    """The columns of a trajectory key, which is one name or a list of names."""
    return [key] if isinstance(key, str) else key


def trajectory_window(key: str | list[str] = "imsi") -> Window:
    """Each subscriber's points in time order.

    Positions are unique per subscriber and second, so one subscriber holds
    at most 86,400 points a day whatever its share of the raw records.
    """
    return Window.partitionBy(key).orderBy("ts")


def with_motion(positions: DataFrame, key: str | list[str] = "imsi") -> DataFrame:
    """Add dt_s, distance_m and speed since the previous point (0 on the first).

    speed is distance_m / dt_s in m/s, rounded half-even to 4 places, and 0
    when no time passed.
    """
    w = trajectory_window(key)
    prev_ts = F.lag("ts").over(w)
    prev_lon = F.lag("lon").over(w)
    prev_lat = F.lag("lat").over(w)
    before = positions.select("*", prev_ts.alias("_ts"), prev_lon.alias("_lon"), prev_lat.alias("_lat"))
    prev_ts, prev_lon, prev_lat = F.col("_ts"), F.col("_lon"), F.col("_lat")
    first = prev_ts.isNull()
    out = before.select(
        *positions.columns,
        F.when(first, F.lit(0).cast("bigint"))
        .otherwise(F.timestamp_diff("SECOND", prev_ts, F.col("ts")))
        .alias("dt_s"),
        F.when(first | (prev_lon == F.col("lon")) & (prev_lat == F.col("lat")), F.lit(0).cast("bigint"))
        .otherwise(distance_m(prev_lon, prev_lat, F.col("lon"), F.col("lat")))
        .alias("distance_m"),
    )
    return out.withColumn("speed", speed("distance_m", "dt_s"))


DAY_KEY = "trajectory"


def with_day_key(positions: DataFrame, key: str = "imsi", name: str = DAY_KEY) -> DataFrame:
    """Add a trajectory key of subscriber and local date, for input spanning several days.

    Passing ``key=name`` to the trajectory operators then restarts motion,
    runs, segments and running flags (such as a car seen earlier) each day,
    instead of letting them leak from one day into the next.
    """
    return positions.withColumn(name, F.concat_ws("|", F.col(key), F.to_date("ts").cast("string")))
