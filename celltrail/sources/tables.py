"""Readers for the input tables.

Each reader returns a typed DataFrame with a fixed column list, whatever the
storage form: a Parquet table, a folder of comma-separated text lines, or a
catalog table.  Raw signalling records stay strings here; validation is the
job of :mod:`celltrail.operators.cleaning`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SIGNAL_FIELDS = ["time_ms", "imsi", "lac_id", "cell_id"]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def _text_fields(spark: SparkSession, path: str, names: list[str], encoding: str | None = None) -> DataFrame:
    """Positional comma-separated fields of text lines; extra fields are ignored.

    No quoting: the data is split on every comma, as the feeds are written.
    Missing trailing fields read as null.
    """
    reader = spark.read
    if encoding and encoding.upper() not in ("UTF-8", "UTF8"):
        # Spark 4 accepts legacy charsets such as GBK only behind this flag.
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
        lines = reader.option("encoding", encoding).option("lineSep", "\n").csv(
            path, schema="value string", sep="\u0000", quote="", escape=""
        )
    else:
        lines = reader.text(path)
    parts = F.split(F.col("value"), ",")
    return lines.select(
        *[F.try_element_at(parts, F.lit(i + 1)).alias(n) for i, n in enumerate(names)]
    )


def read_signal_records(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Raw signalling records as strings: time_ms, imsi, lac_id, cell_id.

    ``fmt`` is ``parquet`` (a table with those columns, extra columns pruned),
    ``text`` (comma-separated lines, first four fields by position) or
    ``table`` (a catalog table name, e.g. a Hive table).
    """
    if fmt == "parquet":
        return spark.read.parquet(source).select(*SIGNAL_FIELDS)
    if fmt == "table":
        return spark.table(source).select(*[F.col(c).cast("string") for c in SIGNAL_FIELDS])
    if fmt == "text":
        return _text_fields(spark, source, SIGNAL_FIELDS)
    raise ValueError(f"unknown signal record format: {fmt}")


def read_cell_towers(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Tower list: lon double, lat double, cell string (``<lac_id>-<cell_id>``)."""
    if fmt == "parquet":
        df = spark.read.parquet(source)
    elif fmt == "table":
        df = spark.table(source)
    elif fmt == "text":
        df = _text_fields(spark, source, ["lon", "lat", "cell"])
    else:
        raise ValueError(f"unknown tower format: {fmt}")
    return df.select(
        F.col("lon").try_cast("double").alias("lon"),
        F.col("lat").try_cast("double").alias("lat"),
        F.col("cell").cast("string").alias("cell"),
    )


def read_transit_stops(
    spark: SparkSession, source: str, fmt: str = "parquet", encoding: str = "UTF-8"
) -> DataFrame:
    """Bus and subway stops: stop_id, lon, lat, kind, name.

    A text source is ``lon,lat,kind,name[,...]`` lines (often GBK encoded);
    its ``stop_id`` is the line order, which breaks distance ties.
    """
    if fmt == "parquet":
        df = spark.read.parquet(source)
    elif fmt == "table":
        df = spark.table(source)
    elif fmt == "text":
        df = _text_fields(spark, source, ["lon", "lat", "kind", "name"], encoding).withColumn(
            "stop_id", F.monotonically_increasing_id()
        )
    else:
        raise ValueError(f"unknown stop format: {fmt}")
    return df.select(
        F.col("stop_id").cast("bigint").alias("stop_id"),
        F.col("lon").try_cast("double").alias("lon"),
        F.col("lat").try_cast("double").alias("lat"),
        F.col("kind").cast("string").alias("kind"),
        F.col("name").cast("string").alias("name"),
    )


def read_stop_lines(spark: SparkSession, source: str) -> DataFrame:
    """One row per stop and transit line serving it: stop_id, lon, lat, name, line.

    The Parquet column ``lines`` lists a stop's lines, separated by ``;``.
    """
    line = F.explode(F.array_distinct(F.split("lines", ";"))).alias("line")
    return spark.read.parquet(source).select("stop_id", "lon", "lat", "name", line).where("line != ''")


def read_analysis_tasks(spark: SparkSession, source: str, fmt: str = "parquet", **jdbc_options) -> DataFrame:
    """Analysis task rows: task_id, task_name, times, task_type, task_status, task_params.

    ``fmt='jdbc'`` reads table ``source`` from the relational store given by
    ``jdbc_options`` (``url`` and driver properties).
    """
    if fmt == "parquet":
        return spark.read.parquet(source)
    if fmt == "table":
        return spark.table(source)
    if fmt == "jdbc":
        url = jdbc_options.pop("url")
        return spark.read.jdbc(url, source, properties={k: str(v) for k, v in jdbc_options.items()})
    raise ValueError(f"unknown task format: {fmt}")


def read_trip_point_lines(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Saved trajectory lines, one string column ``line``."""
    if fmt == "parquet":
        return spark.read.parquet(source).select(F.col("line").cast("string"))
    if fmt == "text":
        return spark.read.text(source).select(F.col("value").alias("line"))
    raise ValueError(f"unknown saved-line format: {fmt}")


def read_lookup_requests(spark: SparkSession, source: str) -> DataFrame:
    """Logged serving requests."""
    return spark.read.parquet(source).select(
        "request_id", "requested_at", "endpoint", "time_param", "imsi", "stamp"
    )


def read_positions(spark: SparkSession, source: str) -> DataFrame:
    """Cleaned position lines ``imsi,yyyyMMddHHmmss,cell,lon,lat`` as a positions table.

    Lines with a bad stamp or coordinate are dropped.
    """
    from celltrail.functions.clock import parse_stamp

    f = _text_fields(spark, source, ["imsi", "stamp", "cell", "lon", "lat"])
    out = f.select(
        "imsi",
        parse_stamp(F.col("stamp")).alias("ts"),
        "cell",
        F.col("lon").try_cast("double").alias("lon"),
        F.col("lat").try_cast("double").alias("lat"),
    )
    return out.where(
        F.col("imsi").isNotNull() & F.col("ts").isNotNull() & F.col("lon").isNotNull() & F.col("lat").isNotNull()
    )


def register_views(positions: DataFrame, stops: DataFrame, prefix: str = "") -> None:
    """Publish positions and stops to SQL as temporary views ``positions`` and ``stops``."""
    positions.createOrReplaceTempView(f"{prefix}positions")
    stops.createOrReplaceTempView(f"{prefix}stops")
