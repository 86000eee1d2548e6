"""Scalar helpers: text, numbers, flags, epoch conversions and window floors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aviolake.functions import (
    clean_text,
    epoch_to_timestamp,
    file_stamp_seconds,
    matches_poll_file_name,
    parse_double,
    parse_flag,
    parse_long,
    snapshot_seconds,
    timestamp_to_epoch,
    window_start,
)


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_numbers(spark):
    assert _one(spark, parse_double("v"), "245.3") == 245.3
    assert _one(spark, parse_double("v"), "N/A") is None
    assert _one(spark, parse_double("v"), "NaN") is None
    assert _one(spark, parse_double("v"), "Infinity") is None
    assert _one(spark, parse_long("v"), "1783944000.9") == 1783944000
    assert _one(spark, parse_long("v"), "unknown") is None


def test_flags_and_text(spark):
    assert _one(spark, parse_flag("v"), "TRUE") is True
    assert _one(spark, parse_flag("v"), "False") is False
    assert _one(spark, parse_flag("v"), "yes") is None
    assert _one(spark, clean_text("v"), "  Corvania\t\n") == "Corvania"
    assert _one(spark, clean_text("v"), " None ") is None
    assert _one(spark, clean_text("v"), "\u200bX") == "\u200bX"  # a zero-width space is not white space


def test_epoch_round_trip_and_windows(spark):
    ts = _one(spark, epoch_to_timestamp(F.col("v")), 1783944299, "v bigint")
    assert ts == dt.datetime(2026, 7, 13, 12, 4, 59)
    assert _one(spark, timestamp_to_epoch(F.col("v")), ts, "v timestamp_ntz") == 1783944299
    assert _one(spark, window_start(F.col("v")), 1783944299, "v bigint") == dt.datetime(2026, 7, 13, 12, 0)
    assert _one(spark, window_start(F.col("v")), 1783944300, "v bigint") == dt.datetime(2026, 7, 13, 12, 5)
    assert _one(spark, window_start(F.col("v")), -1, "v bigint") == dt.datetime(1969, 12, 31, 23, 55)


def test_file_names(spark):
    assert _one(spark, file_stamp_seconds("v"), "flights_20260713120000_f00.json") == 1783944000
    assert _one(spark, file_stamp_seconds("v"), "poll_20260713120000_f00.json") is None
    assert _one(spark, file_stamp_seconds("v"), "flights_20261399000000_f00.json") is None
    df = spark.createDataFrame([(None, "flights_20260713120000_f00.json")], "t bigint, n string")
    assert df.select(snapshot_seconds("t", "n")).first()[0] == 1783944000
    names = ["flights_x.json", "flights_x.json.part", "poll_x.json", "flights_x.JSON", "Flights_x.json"]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "v string")
           .select(matches_poll_file_name("v")).collect()]
    assert got == [True, False, False, False, False]
