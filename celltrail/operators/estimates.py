"""Cheap estimates for previews: sketches and subscriber sampling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01  # relative standard deviation of the distinct-count sketch
QUANTILE_ACCURACY = 10000  # rank error at most n / accuracy
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42
TOP_TOWERS = 20
SKETCH_LG_K = 12  # 4,096 registers: a merged distinct count has a standard error of 1.6 %


def approx_tower_hour_subscribers(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact records and sketched distinct subscribers per (cell, hour).

    The HyperLogLog sketch merges map-side, so no (cell, hour, subscriber)
    triple is ever shuffled.
    """
    return clean.groupBy("cell", F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.approx_count_distinct("imsi", rsd).alias("n_subscribers_est"),
    )


def approx_station_speed_quantiles(observations: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact observation count and approximate median and 90th percentile speed per stop name."""
    q = F.percentile_approx("speed", [0.5, 0.9], accuracy)
    return observations.groupBy("name").agg(F.count(F.lit(1)).alias("n_obs"), q.alias("q")).select(
        "name", "n_obs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def sample_subscribers(df: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED, key: str = "imsi") -> DataFrame:
    """Keep each subscriber independently with probability ``fraction``, with all its rows.

    The decision is a hash of the subscriber id, so it needs no shuffle and
    is the same in every job that samples with the same seed.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    return df.where(u < fraction)


def approx_top_towers(clean: DataFrame, top: int = TOP_TOWERS) -> DataFrame:
    """The ``top`` busiest cells by valid records.

    Per-cell counts combine map-side and the cell count is bounded by the
    tower list, so the counts are exact; the top-k is taken per partition
    before the final merge.
    """
    counts = clean.groupBy("cell").agg(F.count(F.lit(1)).alias("n_records_est"))
    return counts.orderBy(F.col("n_records_est").desc(), F.col("cell")).limit(top)


def daily_stop_riders(observations: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per local day and stop name: exact observations and a mergeable sketch of the riders."""
    return observations.groupBy(F.to_date("ts").alias("day"), "name").agg(
        F.count(F.lit(1)).alias("n_obs"), F.hll_sketch_agg("imsi", lg_k).alias("riders")
    )


def runs_of_days(spark: SparkSession, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Every run of consecutive days between two dates, as (first_day, last_day)."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("first_day"))
    return days.select("first_day", F.explode(F.sequence("first_day", F.lit(last_day))).alias("last_day"))


def stop_riders_by_span(daily: DataFrame, spans: DataFrame) -> DataFrame:
    """Observations and estimated distinct riders per stop name and span of days.

    ``daily`` holds the rows of :func:`daily_stop_riders` and ``spans`` the
    columns first_day and last_day, both inclusive.  Someone who rides on
    several days of a span counts once.
    """
    days = spans.distinct().select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    return daily.join(days, "day").groupBy("name", "first_day", "last_day").agg(
        F.sum("n_obs").alias("n_obs"), F.hll_sketch_estimate(F.hll_union_agg("riders")).alias("n_riders_est")
    )
