"""Named queries over a data folder.

Every function takes ``(spark, data_dir)``, reads the tables it needs from
``<data_dir>/<table>.parquet`` and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrail.operators import (
    cleaning,
    congestion,
    density,
    estimates,
    forecast,
    graph,
    learning,
    roads,
    serving,
    spatial,
    summaries,
    transfers,
    transit,
)
from celltrail.operators.motion import with_motion
from celltrail.plans import pipelines
from celltrail.sources import daily, kv_store, saved_points, tables
from celltrail.sources.shared import materialize

log = logging.getLogger(__name__)

DEFAULT_TASK_TYPE = "trip_mode"  # without a task id, the first travel-mode task with a time window is run
SNAPSHOT_TIME = "235959"
WEEK = (dt.date(2018, 10, 8), dt.date(2018, 10, 14))  # first and last local day of signal_history


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_signal_records(spark, tables.table_path(data_dir, "signal_records"))


def _towers(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_cell_towers(spark, tables.table_path(data_dir, "cell_towers"))


def _stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_transit_stops(spark, tables.table_path(data_dir, "transit_stops"))


def _tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_analysis_tasks(spark, tables.table_path(data_dir, "analysis_tasks"))


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_lookup_requests(spark, tables.table_path(data_dir, "lookup_requests"))


def _saved(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = tables.read_trip_point_lines(spark, tables.table_path(data_dir, "trip_point_lines"))
    return saved_points.parse_saved_points(lines)


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.build_positions(_raw(spark, data_dir), _towers(spark, data_dir))


def points(spark: SparkSession, data_dir: str, corrected: bool = False) -> DataFrame:
    return pipelines.classify_trips(
        positions(spark, data_dir), _towers(spark, data_dir), _stops(spark, data_dir), corrected
    )


def clean_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, locally timed records before geocoding (repeats kept)."""
    return cleaning.clean_signals(_raw(spark, data_dir))


def build_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, geocoded positions, one per subscriber and second."""
    return positions(spark, data_dir)


def signal_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records counted by the first rule that rejects them."""
    return cleaning.signal_quality_report(_raw(spark, data_dir), _towers(spark, data_dir))


def unknown_cell_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell keys that valid records use but the tower list cannot place."""
    return cleaning.unknown_cell_report(_raw(spark, data_dir), _towers(spark, data_dir))


def position_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds, metres and speed between consecutive positions."""
    return with_motion(positions(spark, data_dir)).select(
        "imsi", "ts", "lon", "lat", "dt_s", "distance_m", "speed"
    )


def tower_nearest_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six nearest transit stops of every tower location."""
    return spatial.tower_nearest_stops(_towers(spark, data_dir), _stops(spark, data_dir))


def classify_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled points: motion, nearest stops, travel mode, damped speed."""
    return points(spark, data_dir)


def classify_trips_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled points with the subway check fixed."""
    return points(spark, data_dir, corrected=True)


def transit_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bus and subway points paired with each listed stop closer than 600 m."""
    return congestion.transit_observations(points(spark, data_dir))


def station_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congestion per stop name and hour slot, with the legacy weighting."""
    return congestion.station_congestion(points(spark, data_dir), _stops(spark, data_dir))


def station_congestion_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congestion per stop name and hour slot, each observation counted once."""
    return congestion.station_congestion(
        points(spark, data_dir, corrected=True), _stops(spark, data_dir), corrected=True
    )


def congestion_full_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congestion for every stop name and all 24 slots, free flow where unmeasured."""
    stops = _stops(spark, data_dir)
    measured = congestion.station_hour_speed(
        congestion.transit_observations(points(spark, data_dir)), stops
    )
    return congestion.congestion_full_grid(measured, stops)


def station_hourly_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct riders and observations per stop name and hour slot."""
    return congestion.station_hourly_riders(congestion.transit_observations(points(spark, data_dir)))


def station_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stop name, the hour slot with the slowest average transit speed."""
    stops = _stops(spark, data_dir)
    measured = congestion.station_hour_speed(
        congestion.transit_observations(points(spark, data_dir, corrected=True)), stops, corrected=True
    )
    return congestion.station_peak_hour(measured)


def subscriber_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscriber: points, span, distance, moving time, points per mode."""
    return summaries.subscriber_daily_summary(points(spark, data_dir))


def mode_share_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel mode mix by hour of day."""
    return summaries.mode_share_by_hour(points(spark, data_dir))


def transit_trip_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of one moving mode."""
    return summaries.transit_trip_legs(points(spark, data_dir))


def radius_of_gyration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How widely each subscriber ranged."""
    return summaries.radius_of_gyration(positions(spark, data_dir))


def signalling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest silence and silences over an hour per subscriber."""
    return summaries.signalling_gaps(positions(spark, data_dir))


def pingpong_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers bouncing between two cells within a minute."""
    return summaries.pingpong_handovers(positions(spark, data_dir))


def top_signalling_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred subscribers with the most valid records."""
    return summaries.top_signalling_subscribers(cleaning.clean_signals(_raw(spark, data_dir)))


def tower_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and distinct subscribers per cell and local hour."""
    return summaries.tower_hourly_load(cleaning.clean_signals(_raw(spark, data_dir)))


def parse_saved_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved trajectory lines read back as typed points."""
    return _saved(spark, data_dir)


def export_point_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled points as saved text lines, ordered by numeric subscriber id and time."""
    in_order = saved_points.by_subscriber_number(positions(spark, data_dir))
    labelled = pipelines.classify_trips(
        in_order, _towers(spark, data_dir), _stops(spark, data_dir), key=saved_points.LINE_ORDER, keep=saved_points.LINE_ORDER[:1]
    )
    return saved_points.export_point_lines(labelled)


def congestion_from_saved_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station congestion restarted from saved lines."""
    return congestion.station_hour_speed(
        congestion.transit_observations(_saved(spark, data_dir), speed_col="speed"), _stops(spark, data_dir)
    ).orderBy("name", "slot")


def time_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct position timestamps."""
    return serving.time_axis(positions(spark, data_dir))


def initial_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscriber's first position."""
    return serving.initial_positions(positions(spark, data_dir))


def positions_by_subscriber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscriber, timestamp -> coordinate."""
    return serving.positions_by_subscriber(positions(spark, data_dir))


def positions_by_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per timestamp, subscriber -> coordinate."""
    return serving.positions_by_tick(positions(spark, data_dir))


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One coordinate per stop name (last listed row wins)."""
    return serving.station_directory(_stops(spark, data_dir))


def nearby_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per point, each nearby stop name with its distance."""
    return serving.nearby_index(points(spark, data_dir))


def nearby_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged nearby-station requests answered from the labelled points."""
    return serving.nearby_lookup(_requests(spark, data_dir), points(spark, data_dir))


def position_snapshot(spark: SparkSession, data_dir: str, hhmmss: str = SNAPSHOT_TIME) -> DataFrame:
    """Everyone's position at a time of day, as the serving endpoint answers."""
    return serving.position_snapshot(positions(spark, data_dir), hhmmss)


def position_snapshot_corrected(spark: SparkSession, data_dir: str, hhmmss: str = SNAPSHOT_TIME) -> DataFrame:
    """Everyone's last known position at or before a time of day."""
    return serving.position_snapshot(positions(spark, data_dir), hhmmss, corrected=True)


def resolve_snapshot_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged snapshot requests validated and resolved to ticks."""
    return serving.resolve_snapshot_ticks(_requests(spark, data_dir), positions(spark, data_dir))


def handover_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells grouped into areas linked by direct moves within five minutes."""
    return graph.handover_components(positions(spark, data_dir))


def approx_tower_hour_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and sketched distinct subscribers per cell and hour."""
    return estimates.approx_tower_hour_subscribers(cleaning.clean_signals(_raw(spark, data_dir)))


def approx_station_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile transit speed per stop name."""
    return estimates.approx_station_speed_quantiles(congestion.transit_observations(points(spark, data_dir)))


def sampled_station_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected station congestion from a hashed tenth of subscribers."""
    sample = estimates.sample_subscribers(positions(spark, data_dir))
    stops = _stops(spark, data_dir)
    pts = pipelines.classify_trips(sample, _towers(spark, data_dir), stops, corrected=True)
    measured = congestion.station_hour_speed(congestion.transit_observations(pts), stops, corrected=True)
    return measured.select("name", "slot", F.col("n_obs").alias("n_obs_sample"), "avg_speed", "level")


def approx_top_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty busiest cells by valid records."""
    return estimates.approx_top_towers(cleaning.clean_signals(_raw(spark, data_dir)))


def congestion_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day speed and level per stop name and slot from the observed day."""
    stops = _stops(spark, data_dir)
    labelled = pipelines.classify_trips(positions(spark, data_dir), _towers(spark, data_dir), stops, corrected=True)
    sums = congestion.observation_sums(congestion.transit_observations(labelled), stops, corrected=True)
    return forecast.congestion_forecast(sums, stops)


def transit_od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bus and subway journeys per boarding stop, alighting stop and hour slot."""
    return transit.transit_od_matrix(points(spark, data_dir))


def station_dwell_at_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long transit riders stay near each stop name, per hour slot."""
    return transit.station_dwell_at_stops(points(spark, data_dir))


def population_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers at each tower every quarter hour, silent phones at their last known place."""
    return density.population_density(positions(spark, data_dir))


def road_congestion_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast cars move in every square of the city, per hour slot."""
    return roads.road_congestion_map(points(spark, data_dir, corrected=True))


def transit_transfer_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines riders need for the journeys they make."""
    lines = tables.read_stop_lines(spark, tables.table_path(data_dir, "transit_stops"))
    return transfers.transit_transfer_demand(transit_od_matrix(spark, data_dir), lines)
