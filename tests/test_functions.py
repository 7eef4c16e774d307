"""Column functions on hand-worked cases, including odd inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from nowcast.functions.weather import calendar_columns, condition_label, dew_point, facet_columns, trim_unicode, weather_id_to_code


def test_dew_point_cases(spark):
    rows = [(30.8, 69.0), (20.0, 100.0), (0.0, 50.0), (-10.0, 80.0), (25.0, 0.0), (None, 50.0), (20.0, None)]
    df = spark.createDataFrame(rows, "t double, rh double").select(dew_point(F.col("t"), F.col("rh")).alias("d"))
    got = [r.d for r in df.collect()]
    assert got[0] == pytest.approx(24.437892, abs=1e-6)
    assert got[1] == pytest.approx(20.0, abs=1e-9)
    assert got[2] == pytest.approx(-9.172173, abs=1e-6)
    assert got[3] == pytest.approx(-12.783854, abs=1e-6)
    assert got[4:] == [None, None, None]


def test_weather_id_to_code_boundaries(spark):
    ids = [199, 200, 299, 300, 400, 500, 600, 700, 799, 800, 801, 899, 900, None]
    df = spark.createDataFrame([(i,) for i in ids], "i int").select(weather_id_to_code(F.col("i")).alias("c"))
    assert [r.c for r in df.collect()] == [0, 95, 95, 51, 0, 61, 71, 45, 45, 0, 3, 3, 0, None]


def test_condition_label_truncates_and_misses(spark):
    codes = spark.createDataFrame([(0, "Clear sky"), (1, "Mainly clear"), (99, "Thunderstorm with heavy hail")], "code int, label string")
    df = spark.createDataFrame([(1, 0.0), (2, 1.9), (3, 4.0), (4, 99.0), (5, None), (6, 1e12)], "k int, coco double")
    out = {r.k: r.condition for r in condition_label(df, "coco", codes).collect()}
    assert out == {1: "Clear sky", 2: "Mainly clear", 3: "Unknown", 4: "Thunderstorm with heavy hail", 5: "Unknown", 6: "Unknown"}


def test_trim_unicode_strips_tabs_and_no_break_spaces(spark):
    # Made-up place names with odd white space for the test.
    vals = ["\t Arinby  ", "San  Dalumor", "　Coräfield\n", "", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string").select(trim_unicode(F.col("s")).alias("t"))
    got = [r.t for r in df.collect()]
    assert got == ["Arinby", "San  Dalumor", "Coräfield", "", None]
    twice = spark.createDataFrame([(v,) for v in vals], "s string").select(trim_unicode(trim_unicode(F.col("s"))).alias("t"))
    assert [r.t for r in twice.collect()] == got


def test_calendar_and_facets(spark):
    ts = [dt.datetime(2024, 1, 1, 13, 5), dt.datetime(2024, 4, 7, 0, 0), dt.datetime(2023, 12, 31, 23, 59)]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp")
    cal = df.select(*[v.alias(k) for k, v in calendar_columns(F.col("ts")).items()]).collect()
    assert [(r.hour, r.day, r.month, r.weekday) for r in cal] == [(13, 1, 1, 0), (0, 7, 4, 6), (23, 31, 12, 6)]
    fac = df.select(*[v.alias(k) for k, v in facet_columns(F.col("ts")).items()]).collect()
    assert [r.month_name for r in fac] == ["January", "April", "December"]
    assert [r.year for r in fac] == [2024, 2024, 2023]
