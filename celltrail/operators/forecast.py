"""Next-day congestion forecast per stop name and hour slot.

The forecast shrinks each slot's observed mean speed towards the stop's
all-day mean, in proportion to how few observations the slot has
(an empirical-Bayes style estimate): a slot seen a thousand times keeps its
own mean, a slot seen once leans on the stop's typical speed, and an unseen
slot takes the stop mean, or free flow for a stop never observed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltrail.functions.rounding import UNITS, congestion_level, div_half_even, units_to_double
from celltrail.operators.congestion import FREE_FLOW_SPEED, HOUR_SLOTS, stop_names
from celltrail.operators.lineage import cut_lineage

PRIOR_WEIGHT = 20  # observations the stop-level prior is worth


def congestion_forecast(sums: DataFrame, stops: DataFrame, prior_weight: int = PRIOR_WEIGHT) -> DataFrame:
    """Forecast speed and level for every stop name and slot.

    ``sums`` holds per (name, slot) ``n_obs`` and ``sum_u`` (speed sums in
    0.0001 units) from one or more observed days.
    """
    sums = cut_lineage(sums)  # small (names x slots) and read twice
    per_name = sums.groupBy("name").agg(F.sum("n_obs").alias("name_n"), F.sum("sum_u").alias("name_u"))
    names = stop_names(stops).select("name", F.col("coord.lon").alias("lon"), F.col("coord.lat").alias("lat"))
    grid = names.select("name", "lon", "lat", F.explode(F.array(*[F.lit(s) for s in HOUR_SLOTS])).alias("slot"))
    free_u = int(FREE_FLOW_SPEED * 10000)
    joined = grid.join(sums, ["name", "slot"], "left").join(per_name, "name", "left")
    n = F.coalesce("n_obs", F.lit(0)).cast("bigint")
    s = F.coalesce("sum_u", F.lit(0)).cast("bigint")
    prior_u = F.when(F.col("name_n") > 0, div_half_even("name_u", "name_n")).otherwise(F.lit(free_u))
    forecast_u = div_half_even(s + prior_u * prior_weight, n + prior_weight)
    speed = units_to_double(forecast_u)
    return joined.select(
        "name",
        "slot",
        "lon",
        "lat",
        n.alias("n_obs"),
        F.when(n > 0, units_to_double(div_half_even(s, n))).alias("observed_speed"),
        speed.alias("forecast_speed"),
        congestion_level(speed).alias("level"),
    )


def _earlier(sums: DataFrame, by: list[str], prefix: str) -> DataFrame:
    """Per (by..., day): count and speed sum of all earlier days, as ``<prefix>_n`` and ``<prefix>_u``."""
    before = Window.partitionBy(*by, F.lit(0)).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    daily = sums.groupBy(*by, "day").agg(F.sum("n_obs").alias("n"), F.sum("sum_u").alias("u"))
    total = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0)).cast("double")
    return daily.select(*by, "day", total("n").alias(f"{prefix}_n"), total("u").alias(f"{prefix}_u"))


def _shrunk(prefix: str, prior: Column, weight: int) -> Column:
    """Mean of the earlier observations, drawn towards ``prior`` as if that were ``weight`` of them."""
    return (F.col(f"{prefix}_u") + prior * weight) / (F.col(f"{prefix}_n") + weight)


def congestion_backtest(sums: DataFrame, first_day: dt.date, prior_weight: int = PRIOR_WEIGHT) -> DataFrame:
    """Each day's measured speeds beside a forecast made from the days before it.

    ``sums`` holds ``n_obs`` and ``sum_u`` per (day, name, slot).  The
    forecast is the mean of the same name and slot, drawn towards what the
    name's and the slot's own means suggest; without any earlier day it is free
    flow.  ``plain_speed`` is the mean of all earlier observations.  ``first_day``
    has no row.
    """
    sums = cut_lineage(sums)
    joined = sums
    for by, prefix in ([["name", "slot"], "own"], [["name"], "name"], [["slot"], "slot"], [[], "all"]):
        joined = joined.join(_earlier(sums, by, prefix), [*by, "day"])
    plain = F.when(F.col("all_n") > 0, F.col("all_u") / F.col("all_n")).otherwise(FREE_FLOW_SPEED * UNITS)
    expected = F.greatest(_shrunk("name", plain, prior_weight) + _shrunk("slot", plain, prior_weight) - plain, F.lit(0.0))
    forecast = F.when(F.col("all_n") > 0, F.round(_shrunk("own", expected, prior_weight)) / UNITS).otherwise(FREE_FLOW_SPEED)
    actual = units_to_double(div_half_even("sum_u", "n_obs"))
    return joined.where(F.col("day") > F.lit(first_day)).select(
        "day",
        "name",
        "slot",
        "n_obs",
        actual.alias("actual_speed"),
        congestion_level(actual).alias("actual_level"),
        forecast.alias("forecast_speed"),
        congestion_level(forecast).alias("forecast_level"),
        (plain / UNITS).alias("plain_speed"),
    )


def forecast_errors(backtest: DataFrame) -> DataFrame:
    """One row: root mean square error of the forecast and of the plain mean, weighted by observations."""
    error = lambda c: F.sqrt(F.sum(F.col("n_obs") * F.pow(F.col(c) - F.col("actual_speed"), 2)) / F.sum("n_obs"))
    return backtest.agg(error("forecast_speed").alias("forecast_rmse"), error("plain_speed").alias("plain_rmse"))
