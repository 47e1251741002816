"""Validation of raw signalling records and their placement on towers.

A record survives when time_ms is only ASCII digits (which also drops the
header lines embedded in the feed), the subscriber id carries none of the
masking characters ``* ^ #``, none of time_ms, imsi, lac_id, cell_id is null,
empty or a single space, and its local time falls on the requested day.
Survivors are geocoded by an exact equi-join on ``<lac_id>-<cell_id>`` and
reduced to one position per subscriber and second.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltrail.functions.clock import DEFAULT_ZONE, epoch_bounds_of_day, local_time
from celltrail.sources.shared import materialize, spread

DEFAULT_DAY = dt.date(2018, 10, 3)
MASK_PATTERN = "[*^#]"  # characters that mark a masked subscriber id
HEADER_TIME = "timestamp"  # first field of a header line

# Rejection reasons, in the order the rules are applied.
REASONS = [
    "header",
    "bad_time",
    "blank_field",
    "masked_id",
    "other_day",
    "unknown_cell",
    "same_second",
    "kept",
]


def _blank(c: Column) -> Column:
    return c.isNull() | c.isin("", " ")


def with_validation(raw: DataFrame, day: dt.date | None = DEFAULT_DAY, tz: str = DEFAULT_ZONE) -> DataFrame:
    """Add ``epoch_ms``, ``ts``, ``cell`` and ``reason``, the first rule a record fails.

    ``reason`` is null for records that pass every rule checked before the
    tower join.  ``day=None`` keeps every day.
    """
    t = F.col("time_ms")
    digits = F.coalesce(t.rlike("^[0-9]+\\z"), F.lit(False))
    epoch = F.when(digits, t.try_cast("bigint"))
    if day is None:
        on_day = epoch.isNotNull()
    else:
        start, end = epoch_bounds_of_day(day, tz)
        on_day = (epoch >= start) & (epoch < end)
    on_day = F.coalesce(on_day, F.lit(False))
    blank = _blank(t) | _blank(F.col("imsi")) | _blank(F.col("lac_id")) | _blank(F.col("cell_id"))
    reason = (
        F.when(t == HEADER_TIME, F.lit("header"))
        .when(t.isNotNull() & ~digits, F.lit("bad_time"))
        .when(blank, F.lit("blank_field"))
        .when(F.col("imsi").rlike(MASK_PATTERN), F.lit("masked_id"))
        .when(~on_day, F.lit("other_day"))
    )
    return raw.select(
        "time_ms",
        "imsi",
        "lac_id",
        "cell_id",
        epoch.alias("epoch_ms"),
        F.when(on_day, local_time(epoch, tz)).alias("ts"),
        F.concat(F.col("lac_id"), F.lit("-"), F.col("cell_id")).alias("cell"),
        reason.alias("reason"),
    )


def drop_headers(raw: DataFrame) -> DataFrame:
    """Drop header lines embedded in the feed, wherever they appear."""
    return raw.where(F.coalesce(F.col("time_ms") != HEADER_TIME, F.lit(True)))


def drop_bad_times(raw: DataFrame) -> DataFrame:
    """Keep records whose time_ms is only ASCII digits."""
    return raw.where(F.col("time_ms").rlike("^[0-9]+\\z"))


def drop_blank_fields(raw: DataFrame) -> DataFrame:
    """Drop records with time_ms, imsi, lac_id or cell_id null, empty or one space."""
    blank = reduce(lambda a, b: a | b, [_blank(F.col(c)) for c in ("time_ms", "imsi", "lac_id", "cell_id")])
    return raw.where(~blank)


def drop_masked_ids(raw: DataFrame, pattern: str = MASK_PATTERN) -> DataFrame:
    """Drop records whose subscriber id carries a masking character."""
    return raw.where(~F.col("imsi").rlike(pattern))


def filter_day(raw: DataFrame, day: dt.date | None = DEFAULT_DAY, tz: str = DEFAULT_ZONE) -> DataFrame:
    """Keep records of one local calendar day (a half-open epoch range); None keeps all."""
    if day is None:
        return raw
    start, end = epoch_bounds_of_day(day, tz)
    e = F.col("time_ms").try_cast("bigint")
    return raw.where((e >= start) & (e < end))


def with_cell_key(df: DataFrame) -> DataFrame:
    """Add the tower key ``<lac_id>-<cell_id>``."""
    return df.withColumn("cell", F.concat(F.col("lac_id"), F.lit("-"), F.col("cell_id")))


def clean_signals(raw: DataFrame, day: dt.date | None = DEFAULT_DAY, tz: str = DEFAULT_ZONE) -> DataFrame:
    """Typed, locally timed records that pass validation; repeats are kept.

    The rules are those of :func:`with_validation`, each as a filter of its
    own, so that every field is tested once.  The null checks reach the
    Parquet scan (row groups whose statistics show only nulls are skipped).
    """
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ("time_ms", "imsi", "lac_id", "cell_id")])
    valid = drop_masked_ids(drop_bad_times(drop_blank_fields(raw.where(present))))
    epoch = F.col("time_ms").try_cast("bigint")
    return with_cell_key(filter_day(valid, day, tz).where(epoch.isNotNull())).select(
        epoch.alias("epoch_ms"), local_time(epoch, tz).alias("ts"), "imsi", "lac_id", "cell_id", "cell"
    )


def quarantine_signals(raw: DataFrame, day: dt.date | None = DEFAULT_DAY, tz: str = DEFAULT_ZONE) -> DataFrame:
    """Records rejected before geocoding, verbatim, with the reason they failed."""
    return (
        with_validation(raw, day, tz)
        .where(F.col("reason").isNotNull())
        .select("time_ms", "imsi", "lac_id", "cell_id", "reason")
    )


def located_towers(towers: DataFrame) -> DataFrame:
    """Tower rows that can place a record: non-null cell, lon and lat."""
    return towers.where(
        F.col("cell").isNotNull() & F.col("lon").isNotNull() & F.col("lat").isNotNull()
    ).select("cell", "lon", "lat")


def geocode(clean: DataFrame, towers: DataFrame) -> DataFrame:
    """Inner equi-join of records to towers on the exact cell key.

    A key listed on several tower rows yields one candidate per row.  Spark
    broadcasts the tower list when its files are small enough.
    """
    return clean.join(located_towers(towers), "cell", "inner")


def dedup_positions(candidates: DataFrame, key: str = "imsi") -> DataFrame:
    """One row per (subscriber, second): lowest epoch_ms, then cell, lon, lat.

    Written as an aggregate rather than a ranking window so Spark combines
    candidates map-side before the shuffle; a subscriber holding a large
    share of all records then costs no more than its distinct seconds.
    """
    best = F.min(F.struct("epoch_ms", "cell", "lon", "lat")).alias("best")
    return candidates.groupBy(key, "ts").agg(best).select(
        key,
        "ts",
        F.col("best.epoch_ms").alias("epoch_ms"),
        F.col("best.cell").alias("cell"),
        F.col("best.lon").alias("lon"),
        F.col("best.lat").alias("lat"),
    )


RANK_BITS = 36  # tower ranks below 2**36; the day offset in ms takes the 27 bits above
ROW_BITS = 24  # of these, rows in one sorted partition
FURTHEST_ZONE_MS = 18 * 3_600_000  # no local time is further from UTC


def ranked_towers(towers: DataFrame) -> DataFrame:
    """One row per cell, the lowest (lon, lat), with ranks in the order of the cells.

    No other row of a cell can win a second.  The cells are sorted in ranges;
    a rank is the range's number followed by the row's number in it, so no
    task sees the whole list.  The table is written once because both joins
    of :func:`build_positions` must see the same ranks.
    """
    lowest = located_towers(towers).groupBy("cell").agg(F.min(F.struct("lon", "lat")).alias("place")).orderBy("cell")
    place = F.monotonically_increasing_id()  # partition number above 33 bits of row number
    row = place.bitwiseAND(F.lit((1 << 33) - 1))
    return materialize(
        lowest.select("cell", "place.lon", "place.lat", (F.shiftleft(F.shiftright(place, 33), ROW_BITS) + row).alias("rank"))
    )


def build_positions(
    raw: DataFrame, towers: DataFrame, day: dt.date | None = DEFAULT_DAY, tz: str = DEFAULT_ZONE
) -> DataFrame:
    """Raw records to clean, geocoded positions, unique on (imsi, ts).

    For one day the winner per (imsi, ts), lowest (epoch_ms, cell, lon, lat),
    is found as the minimum of one packed long: the record's millisecond
    offset into the day above the rank of its tower row in (cell, lon, lat)
    order.  A long minimum is hash-aggregated and combined map-side, so the
    raw records are never sorted; the winning rank is decoded with a second
    join to the numbered towers.  Without a day bound the struct
    minimum of :func:`dedup_positions` is used.
    """
    clean = clean_signals(raw, day, tz)
    if day is None:
        return dedup_positions(geocode(clean, towers))
    start, _ = epoch_bounds_of_day(day, tz)
    return _first_of_each_second(clean, towers, F.lit(start))


def _first_of_each_second(clean: DataFrame, towers: DataFrame, start: Column, n_rows: int | None = None) -> DataFrame:
    """The winner per (imsi, ts) by packed longs; ``start`` is an epoch_ms less than 37 hours before the record's.

    ``start`` may depend on ``ts`` but on no other column.  With ``n_rows``, at
    most how many records there are, they are dealt out by second first.
    """
    ranked = ranked_towers(towers)
    packed = F.shiftleft(F.col("epoch_ms") - start, RANK_BITS) + F.col("rank")
    placed = clean.join(ranked.select("cell", "rank"), "cell", "inner").select("imsi", "ts", packed.alias("k"))
    if n_rows is not None:
        placed = spread(placed, "imsi", "ts", n_rows=n_rows)
    best = placed.groupBy("imsi", "ts").agg(F.min("k").alias("k"))
    decoded = best.select(
        "imsi",
        "ts",
        (F.shiftright("k", RANK_BITS) + start).alias("epoch_ms"),
        (F.col("k") - F.shiftleft(F.shiftright("k", RANK_BITS), RANK_BITS)).alias("rank"),
    )
    return decoded.join(ranked, "rank", "inner").select("imsi", "ts", "epoch_ms", "cell", "lon", "lat")


def build_positions_of_days(
    raw: DataFrame, towers: DataFrame, first_day: dt.date, last_day: dt.date, tz: str = DEFAULT_ZONE
) -> DataFrame:
    """Positions of all local days from ``first_day`` to ``last_day``, as :func:`build_positions` gives each.

    The packed longs hold the milliseconds since the local second as read on
    a UTC clock, 18 hours earlier; no zone is further from UTC than that.
    The records are dealt out by second before they are reduced, so that the
    memory of a task grows neither with the files nor with the days.
    """
    start, end = epoch_bounds_of_day(first_day, tz)[0], epoch_bounds_of_day(last_day, tz)[1]
    clean = clean_signals(raw, None, tz).where((F.col("epoch_ms") >= start) & (F.col("epoch_ms") < end))
    on_utc_clock = F.timestamp_diff("SECOND", F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), F.col("ts")) * 1000
    return _first_of_each_second(clean, towers, on_utc_clock - FURTHEST_ZONE_MS, raw.count())


def signal_quality_report(
    raw: DataFrame, towers: DataFrame, day: dt.date | None = DEFAULT_DAY, tz: str = DEFAULT_ZONE
) -> DataFrame:
    """Records per first failing rule, plus 'same_second' and 'kept'.

    One scan: each record is tagged with its rejection reason (or
    'unknown_cell' through a left join with the placeable cell keys).
    Records that reach a position are grouped by (imsi, ts) so that 'kept'
    is the number of groups and 'same_second' the remainder.
    """
    cells = located_towers(towers).select("cell").distinct().withColumn("known", F.lit(True))
    tagged = with_validation(raw, day, tz).join(
        cells, "cell", "left"
    )
    reason = F.coalesce(
        F.col("reason"),
        F.when(F.col("known").isNull(), F.lit("unknown_cell")),
        F.lit("placed"),
    )
    placed = reason == "placed"
    per_group = tagged.groupBy(
        reason.alias("r"),
        F.when(placed, F.col("imsi")).alias("g_imsi"),
        F.when(placed, F.col("ts")).alias("g_ts"),
    ).agg(F.count(F.lit(1)).alias("n"))
    per_reason = per_group.groupBy("r").agg(
        F.sum("n").alias("n_records"), F.count(F.lit(1)).alias("n_groups")
    )
    # One output row per reason; the placed records split into the kept
    # record of each (imsi, ts) and the rest, all from the same aggregate.
    placed_rows = F.array(
        F.struct(F.lit("same_second").alias("reason"), (F.col("n_records") - F.col("n_groups")).alias("n_records")),
        F.struct(F.lit("kept").alias("reason"), F.col("n_groups").alias("n_records")),
    )
    other_rows = F.array(F.struct(F.col("r").alias("reason"), F.col("n_records").alias("n_records")))
    rows = per_reason.select(
        F.explode(F.when(F.col("r") == "placed", placed_rows).otherwise(other_rows)).alias("row")
    )
    return rows.select("row.reason", F.col("row.n_records").cast("bigint").alias("n_records")).where(
        F.col("n_records") > 0
    )


def unknown_cell_report(
    raw: DataFrame, towers: DataFrame, day: dt.date | None = DEFAULT_DAY, tz: str = DEFAULT_ZONE
) -> DataFrame:
    """Cell keys used by valid records that no tower row with coordinates places."""
    cells = located_towers(towers).select("cell").distinct()
    unknown = clean_signals(raw, day, tz).join(cells, "cell", "left_anti")
    return unknown.groupBy("cell").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("imsi").alias("n_subscribers"),
    )
