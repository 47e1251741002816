"""How many subscribers are at each tower through the day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltrail.operators.cleaning import DEFAULT_DAY

TICK_MINUTES = 15
_CHANGES = "array<struct<place:struct<cell:string,lon:double,lat:double>,tick:int,n:int,heard:int>>"


def population_density(positions: DataFrame, day: dt.date = DEFAULT_DAY, minutes: int = TICK_MINUTES) -> DataFrame:
    """Subscribers per tower at every tick of one local day.

    A subscriber counts at the last position at or before the tick, and at
    the first position before that.  ``n_heard`` counts those with a position
    since the previous tick.  Only arrivals and departures are shuffled: a
    running sum per tower turns them into head counts, so a silent phone
    costs no row per tick.
    """
    ticks = 24 * 60 // minutes
    second = F.hour("ts") * 3600 + F.minute("ts") * 60 + F.second("ts")
    place = F.struct("cell", "lon", "lat")
    # The last position up to a tick decides it; ``ticks`` itself stands for the time after the last tick.
    per_tick = positions.groupBy("imsi", F.ceil(second / (minutes * 60)).cast("int").alias("tick")).agg(
        F.min_by(place, "ts").alias("first"), F.max_by(place, "ts").alias("last")
    )
    w = Window.partitionBy("imsi").orderBy("tick")
    spans = per_tick.select(
        "tick", "first", "last", F.lag("tick").over(w).isNull().alias("opens"), F.coalesce(F.lead("tick").over(w), F.lit(ticks)).alias("until")
    )

    def change(where: str, tick: Column, n: int, heard: int = 0) -> Column:
        return F.struct(F.col(where).alias("place"), tick.alias("tick"), F.lit(n).alias("n"), F.lit(heard).alias("heard"))

    opening = F.when(F.col("opens") & (F.col("tick") > 0), F.array(change("first", F.lit(0), 1), change("first", F.col("tick"), -1)))
    staying = F.array(change("last", F.col("tick"), 1, 1), change("last", F.col("until"), -1))
    changes = spans.select(F.explode(F.concat(F.coalesce(opening, F.array().cast(_CHANGES)), staying)).alias("c")).select("c.*")
    moved = changes.where(F.col("tick") < ticks).groupBy("place", "tick").agg(F.sum("n").alias("n"), F.sum("heard").alias("heard"))
    by_place = Window.partitionBy("place").orderBy("tick")
    levels = moved.select(
        "place",
        "tick",
        "heard",
        F.sum("n").over(by_place.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("n"),
        F.coalesce(F.lead("tick").over(by_place), F.lit(ticks)).alias("until"),
    ).where("n > 0")
    rows = levels.select("place", "n", "heard", F.col("tick").alias("since"), F.explode(F.sequence("tick", F.col("until") - 1)).alias("at"))
    return rows.select(
        F.timestamp_add("MINUTE", F.col("at") * minutes, F.lit(day).cast("timestamp_ntz")).alias("tick"),
        "place.cell",
        "place.lon",
        "place.lat",
        F.col("n").cast("bigint").alias("n_subscribers"),
        F.when(F.col("at") == F.col("since"), F.col("heard")).otherwise(0).cast("bigint").alias("n_heard"),
    )
