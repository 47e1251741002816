"""Boundary cases of the scalar functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from celltrail.functions import (
    congestion_level,
    damped_speed,
    distance_m,
    hour_slot,
    in_service_hours,
    is_deep_night,
    local_time,
    parse_stamp,
    place_type,
    speed,
)
from celltrail.functions.codecs import four_decimals, plain_number, unpack_coord, unpack_stations
from celltrail.operators.modes import near_subway, near_transit


def one(spark, col):
    return spark.range(1).select(col.alias("x")).collect()[0]["x"]


def test_local_time(spark):
    assert one(spark, local_time(F.lit(1538524800123))) == dt.datetime(2018, 10, 3, 8, 0, 0)
    assert one(spark, local_time(F.lit(10**18))) is None


def test_distance(spark):
    assert one(spark, distance_m(F.lit(123.3417969), F.lit(41.66085815), F.lit(123.3346634), F.lit(41.66479874))) == 737
    assert one(spark, distance_m(F.lit(1.5), F.lit(2.5), F.lit(1.5), F.lit(2.5))) == 0
    assert one(spark, distance_m(F.lit(0.0), F.lit(0.0), F.lit(1.0), F.lit(0.0))) == 111195
    assert one(spark, distance_m(F.lit(179.5), F.lit(0.0), F.lit(-179.5), F.lit(0.0))) == 111195
    assert one(spark, distance_m(F.lit(0.0), F.lit(0.0), F.lit(180.0), F.lit(0.0))) == 20015087
    assert one(spark, distance_m(F.lit(None).cast("double"), F.lit(0.0), F.lit(1.0), F.lit(0.0))) is None


def test_speed(spark):
    assert one(spark, speed(F.lit(100), F.lit(0))) == 0.0
    assert one(spark, speed(F.lit(100), F.lit(3))) == 33.3333
    # 1/32 = 0.03125 is a tie and rounds to even.
    assert one(spark, speed(F.lit(1), F.lit(32))) == 0.0312
    assert one(spark, speed(F.lit(3), F.lit(32))) == 0.0938


def test_clock_windows(spark):
    def at(h, m, s):
        return F.lit(dt.datetime(2018, 10, 3, h, m, s)).cast("timestamp_ntz")

    assert [one(spark, in_service_hours(at(*t))) for t in [(6, 0, 0), (6, 0, 1), (21, 59, 59), (22, 0, 0)]] == [
        False,
        True,
        True,
        False,
    ]
    assert [one(spark, place_type(at(*t))) for t in [(6, 0, 0), (21, 0, 0), (6, 0, 1), (20, 59, 59)]] == [
        "residence",
        "residence",
        "workplace",
        "workplace",
    ]
    assert [one(spark, is_deep_night(at(*t))) for t in [(1, 0, 0), (4, 0, 0), (1, 0, 1), (3, 59, 59)]] == [
        False,
        False,
        True,
        True,
    ]
    assert [one(spark, hour_slot(at(h, 0, 0))) for h in (0, 9, 23)] == ["00-01", "09-10", "23-00"]


def test_levels_and_damping(spark):
    assert [one(spark, congestion_level(F.lit(v))) for v in (5.0001, 5.0, 2.0001, 2.0)] == [
        "clear",
        "congested",
        "congested",
        "jammed",
    ]
    cases = [("bus", 11.0, 11.0), ("bus", 11.0001, 10.0), ("car", 22.0, 10.5), ("subway", 22.0, 22.0), ("subway", 44.0, 21.5), ("walk", 30.0, 30.0)]
    for mode, v, want in cases:
        assert one(spark, damped_speed(F.lit(mode), F.lit(v))) == want


def test_nearest_predicates(spark):
    def lst(*items):
        return F.array(*[F.struct(F.lit(n).alias("name"), F.lit(d).cast("bigint").alias("distance_m")) for n, d in items])

    assert one(spark, near_transit(lst(("a", 3000)))) is True
    assert one(spark, near_transit(lst(("a", 3001)))) is False
    assert one(spark, near_transit(F.array().cast("array<struct<name:string,distance_m:bigint>>"))) is False
    assert one(spark, near_subway(lst(("公交", 10), ("地铁站", 1499)))) is True
    assert one(spark, near_subway(lst(("地铁站", 1500)))) is False


def test_codecs(spark):
    assert one(spark, four_decimals(F.lit(0.0))) == "0.0000"
    assert one(spark, four_decimals(F.lit(10.2667))) == "10.2667"
    assert one(spark, plain_number(F.lit(113.3000733))) == "113.3000733"
    assert one(spark, plain_number(F.lit(1e7))) == "10000000.0"
    c = one(spark, unpack_coord(F.lit("113.28-28.22")))
    assert (c["lon"], c["lat"]) == (113.28, 28.22)
    c = one(spark, unpack_coord(F.lit("-70.5--33.4")))
    assert (c["lon"], c["lat"]) == (-70.5, -33.4)
    items = one(spark, unpack_stations(F.lit("a:b:12.0|c:7")))
    assert [(i["name"], i["distance_m"]) for i in items] == [("a:b", 12), ("c", 7)]


def test_parse_stamp(spark):
    assert one(spark, parse_stamp(F.lit("20181003235959"))) == dt.datetime(2018, 10, 3, 23, 59, 59)
    for bad in ["20181003240000", "20181003235960", "2018100323595", " 20181003235959", "2018100323595x"]:
        assert one(spark, parse_stamp(F.lit(bad))) is None
