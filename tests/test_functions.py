"""Scalar functions: epoch times, calendar parts, parsing, rounding, keys."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from cadence.functions import (
    calendar_columns, epoch_ms_to_second, epoch_ms_to_timestamp, parse_decimal_text, parse_epoch_text,
    parse_int_text, round_whole, songplay_md5,
)


def test_epoch_ms_keeps_and_truncates_milliseconds(spark):
    df = spark.createDataFrame([(1541106106796,), (None,)], "ts long")
    rows = df.select(epoch_ms_to_timestamp("ts").alias("a"), epoch_ms_to_second("ts").alias("b")).collect()
    assert rows[0]["a"] == datetime.datetime(2018, 11, 1, 21, 1, 46, 796000)
    assert rows[0]["b"] == datetime.datetime(2018, 11, 1, 21, 1, 46)
    assert rows[1]["a"] is None and rows[1]["b"] is None


def test_epoch_ms_ignores_session_zone_in_a_daylight_saving_gap(spark):
    # 2026-03-08 02:44:10 UTC does not exist as a Los Angeles wall-clock time.
    df = spark.createDataFrame([(28, 1772937850403)], "sid int, ts long")
    row = df.select(
        epoch_ms_to_timestamp("ts").alias("t"),
        songplay_md5(F.col("sid"), epoch_ms_to_second("ts")).alias("k"),
        F.md5(F.lit("282026-03-08 02:44:10")).alias("want"),
    ).first()
    assert row["t"] == datetime.datetime(2026, 3, 8, 2, 44, 10, 403000)
    assert row["k"] == row["want"]


def test_md5_key_example_and_nulls(spark):
    df = spark.createDataFrame([(139, 1541106106796), (None, 1541106106796), (139, None)], "sid int, ts long")
    keys = [r[0] for r in df.select(songplay_md5(F.col("sid"), epoch_ms_to_second("ts"))).collect()]
    assert keys == ["e30eb65b5ce5534fed9764a7996916ec", None, None]


def test_calendar_parts_under_three_weekday_numberings(spark):
    # Sunday 2018-11-04, and 2018-12-31, which is ISO week 1.
    df = spark.createDataFrame([(1541332800000,), (1546257600000,)], "ts long")
    t = df.select(epoch_ms_to_timestamp("ts").alias("t"))
    got = {}
    for conv in ("mon0", "sun0", "sun1"):
        got[conv] = [tuple(r) for r in t.select(*calendar_columns("t", conv)).collect()]
    assert got["mon0"][0] == (12, 4, 44, 11, 2018, 6)
    assert got["sun0"][0][-1] == 0 and got["sun1"][0][-1] == 1
    assert got["mon0"][1][2] == 1 and got["mon0"][1][4] == 2018


def test_parse_int_accepts_only_minus_and_digits(spark):
    values = ["12", "-7", " 12", "+12", "anon-12", "", "1.5", "99999999999", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_int_text("v")).collect()]
    assert got == [12, -7, None, None, None, None, None, None, None]


def test_parse_decimal_and_epoch_text(spark):
    df = spark.createDataFrame([("495.3073", "1.77232E+12"), ("unknown", "1772320000123"), ("", "x")],
                               "l string, t string")
    got = [tuple(r) for r in df.select(parse_decimal_text("l"), parse_epoch_text("t")).collect()]
    assert got == [(Decimal("495.30730"), 1772320000000), (None, 1772320000123), (None, None)]


def test_round_whole_halves_away_from_zero(spark):
    df = spark.createDataFrame([(246.5,), (-90.5,), (0.4,), (None,)], "x double")
    got = [r[0] for r in df.select(round_whole("x")).collect()]
    assert got == [Decimal(247), Decimal(-91), Decimal(0), None]
