"""The saved trajectory-line format, both directions.

A line is ``imsi,stamp,distance,dt,speed,cell,lon-lat,stations,mode,}``:
stamp ``yyyyMMddHHmmss`` local time, distance whole metres written like
``737.0``, dt seconds, speed with four decimals, the six nearest stops as
``name:distance`` items joined by ``|`` and a Chinese mode label.  Writing
and reading round-trip exactly (speed comes back as the damped speed).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrail.functions.clock import format_stamp, parse_stamp, time_of_day
from celltrail.functions.codecs import four_decimals, pack_coord, pack_stations, unpack_coord, unpack_stations
from celltrail.functions.labels import MODE_LABELS, from_label, to_label

MIN_FIELDS = 9
WHOLE_METRES = "^[0-9]+(\\.0+)?\\z"
POINT_FIELDS = ["imsi", "ts", "distance_m", "dt_s", "speed", "cell", "lon", "lat", "nearest", "mode"]


def _once(value: F.Column, name: str) -> F.Column:
    """``value`` as a column that filters and later columns read instead of evaluating it again."""
    return F.explode(F.array(value)).alias(name)


def _parsed(lines: DataFrame) -> DataFrame:
    f = F.col("_f")

    def field(i: int) -> F.Column:
        return F.try_element_at(f, F.lit(i))

    dist_txt = field(3)
    split = lines.select("line", _once(F.split("line", ","), "_f"))
    typed = F.struct(
        field(1).alias("imsi"),
        parse_stamp(field(2)).alias("ts"),
        F.when(dist_txt.rlike(WHOLE_METRES), F.regexp_extract(dist_txt, "^([0-9]+)", 1).try_cast("bigint")).alias("distance_m"),
        F.when(field(4).rlike("^[0-9]+\\z"), field(4).try_cast("bigint")).alias("dt_s"),
        F.when(field(5).rlike("^[0-9]+(\\.[0-9]+)?\\z"), field(5).try_cast("double")).alias("speed"),
        field(6).alias("cell"),
        unpack_coord(field(7)).alias("coord"),
        unpack_stations(field(8)).alias("nearest"),
        from_label(field(9), MODE_LABELS).alias("mode"),
    )
    fields = F.slice(f, 1, MIN_FIELDS)
    parsed = split.select("line", ((F.size(f) >= MIN_FIELDS) & ~F.array_contains(fields, "")).alias("_full"), _once(typed, "_p"))
    values = {c: F.col(f"_p.coord.{c}" if c in ("lon", "lat") else f"_p.{c}") for c in POINT_FIELDS}
    ok = reduce(lambda x, y: x & y, [v.isNotNull() for v in values.values()], F.col("_full"))
    return parsed.select("line", *[v.alias(c) for c, v in values.items()], F.coalesce(ok, F.lit(False)).alias("_ok"))


def parse_saved_points(lines: DataFrame) -> DataFrame:
    """Valid saved lines as typed points; identical lines yield one row."""
    return _parsed(lines.select("line").distinct()).where("_ok").select(*POINT_FIELDS)


def quarantine_saved_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot be read back, verbatim."""
    return _parsed(lines.select("line")).where(~F.col("_ok")).select("line")


def point_lines(points: DataFrame, speed_col: str = "damped_speed") -> DataFrame:
    """Labelled points as saved lines (column ``line``), in no particular order."""
    line = F.concat_ws(
        ",",
        F.col("imsi"),
        format_stamp("ts"),
        F.concat(F.col("distance_m").cast("string"), F.lit(".0")),
        F.col("dt_s").cast("string"),
        four_decimals(F.col(speed_col)),
        F.col("cell"),
        pack_coord("lon", "lat"),
        pack_stations("nearest"),
        to_label(F.col("mode"), MODE_LABELS),
        F.lit("}"),
    )
    return points.select(line.alias("line"), *[c for c in [*LINE_ORDER, "ts"] if c in points.columns])


LINE_ORDER = ["imsi_number", "imsi"]  # of the subscribers in a folder of lines; their points are in time order


def _with_number(df: DataFrame) -> DataFrame:
    return df if LINE_ORDER[0] in df.columns else df.withColumn(LINE_ORDER[0], F.col("imsi").try_cast("decimal(38,0)"))


def by_subscriber_number(positions: DataFrame) -> DataFrame:
    """Positions dealt out by ranges of LINE_ORDER, whose number column is added.

    Trajectories keyed by LINE_ORDER then come out in the order of
    :func:`export_point_lines`, which needn't shuffle the long lines, nor
    label the points a first time to find the ranges.
    """
    return _with_number(positions).repartitionByRange(*LINE_ORDER)


def export_point_lines(points: DataFrame, speed_col: str = "damped_speed") -> DataFrame:
    """Saved lines ordered by subscriber id read as a number, then time."""
    return (
        point_lines(_with_number(points), speed_col)
        .orderBy(*LINE_ORDER, "ts")
        .select("line")
    )


def write_point_lines(points: DataFrame, path: str, speed_col: str = "damped_speed") -> None:
    """Write the saved-line text folder (a distributed sort, then text part files in order)."""
    export_point_lines(points, speed_col).write.mode("overwrite").text(path)


def write_points_table(points: DataFrame, path: str) -> None:
    """Write labelled points as a typed Parquet table partitioned by local hour."""
    points.withColumn("hour", F.hour("ts")).write.mode("overwrite").partitionBy("hour").parquet(path)


def write_positions_table(positions: DataFrame, path: str) -> None:
    """Write positions as a typed Parquet table partitioned by local day.

    Days that ``positions`` holds replace the same days in the folder; the
    other days stay, and readers can skip them.
    """
    by_day = positions.withColumn("day", F.to_date("ts"))
    by_day.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def read_positions_table(spark: SparkSession, path: str, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Positions of the local days from ``first_day`` to ``last_day``; the files of other days are skipped."""
    schema = "imsi string, ts timestamp_ntz, epoch_ms bigint, cell string, lon double, lat double, day date"
    return spark.read.schema(schema).parquet(path).where(F.col("day").between(F.lit(first_day), F.lit(last_day))).drop("day")


def save_positions_by_subscriber(positions: DataFrame, table: str, path: str, buckets: int) -> DataFrame:
    """Save positions as the catalog table ``table`` at ``path``, bucketed by subscriber and sorted by time.

    Returns the table.  Whatever follows subscribers through the day then
    reads each of them whole in one task and shuffles no positions, however
    many analyses are run.  Choose ``buckets`` so that each fits into a
    task's memory.  An existing table isn't replaced.
    """
    spread = positions.repartition(buckets, "imsi")  # one file for each bucket
    spread.write.bucketBy(buckets, "imsi").sortBy("imsi", "ts").option("path", path).saveAsTable(table)
    return positions.sparkSession.table(table)


def write_positions_by_tick(positions: DataFrame, path: str) -> None:
    """Write who is where at each second: one row per subscriber and second, in time order.

    Folders by day and hour, and files sorted by time, let a reader open only
    the pages that hold the wanted second.  A busy second can span files.
    """
    ticks = positions.select("ts", "imsi", "lon", "lat", F.to_date("ts").alias("day"), F.hour("ts").alias("hour"), time_of_day("ts").alias("tod"))
    in_order = ticks.repartitionByRange("ts", "imsi").sortWithinPartitions("day", "hour", "ts", "imsi")
    in_order.write.partitionBy("day", "hour").parquet(path)


def read_positions_by_tick(spark: SparkSession, path: str, at: dt.datetime | None = None) -> DataFrame:
    """The rows of :func:`write_positions_by_tick`, or those of the local second ``at`` alone."""
    rows = spark.read.schema("ts timestamp_ntz, imsi string, lon double, lat double, tod int, day date, hour int").parquet(path)
    if at is not None:
        tod = at.hour * 10000 + at.minute * 100 + at.second
        rows = rows.where((F.col("day") == F.lit(at.date())) & (F.col("hour") == at.hour) & (F.col("tod") == tod))
    return rows.select("ts", "imsi", "lon", "lat")


def write_position_lines(positions: DataFrame, path: str) -> None:
    """Write positions as ``imsi,yyyyMMddHHmmss,cell,lon,lat`` text lines."""
    from celltrail.functions.codecs import plain_number

    line = F.concat_ws(",", "imsi", format_stamp("ts"), "cell", plain_number(F.col("lon")), plain_number(F.col("lat")))
    positions.select(line.alias("value")).write.mode("overwrite").text(path)
