"""Column expressions on small tables built in the tests."""

import datetime as dt

import pytest
from tallow.functions.timefmt import date_epoch_seconds, to_date_strict, transaction_key, utc_date
from tallow.functions.trend import recency_factor, round1, weight_tenths


def test_compact_dates(spark):
    df = spark.createDataFrame([("20181201",), ("00000000",), ("2018-12-05",), ("20180231",), (None,)], "d string")
    got = [r.t for r in df.select(date_epoch_seconds("d").alias("t")).collect()]
    assert got == [1543622400, None, None, None, None]


def test_iso_dates_are_strict(spark):
    df = spark.createDataFrame([("2018-12-05",), ("2018-12-5",), ("2018/12/05",), ("20180-12-05",)], "d string")
    got = [r.x for r in df.select(to_date_strict("d").alias("x")).collect()]
    assert got == [dt.date(2018, 12, 5), None, None, None]


def test_utc_date_and_key(spark):
    df = spark.createDataFrame([(1517443199, "c"), (1517443200, "c"), (None, "c")], "t long, card string")
    rows = df.select(utc_date("t").alias("d"), transaction_key("card", "t").alias("k")).collect()
    assert [r.d for r in rows] == [dt.date(2018, 1, 31), dt.date(2018, 2, 1), None]
    assert rows[0].k == "c~1517443199"


def test_recency_and_weights(spark):
    df = spark.createDataFrame([(0,), (25,), (50,), (75,)], "x int")
    assert [r.f for r in df.select(recency_factor("x").alias("f")).collect()] == [1, 1, 4, 8]
    two_days = spark.createDataFrame([(0,), (75,), (125,), (175,)], "x int")
    assert [r.f for r in two_days.select(recency_factor("x", 2).alias("f")).collect()] == [1, 1, 8, 16]
    w = spark.createDataFrame([(2, 6.0, 3.7), (6, 6.0, 3.7), (10, 6.0, 3.7)], "y long, m double, s double")
    assert [r.w for r in w.select(weight_tenths("y", "m", "s").alias("w")).collect()] == [9, None, 9]
    halves = spark.createDataFrame([(0.25,), (0.35,), (-0.05,)], "v double")
    assert [r.r for r in halves.select(round1("v").alias("r")).collect()] == [0.3, 0.4, 0.0]
