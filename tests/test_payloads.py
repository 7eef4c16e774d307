"""Payload decoders on made-up payloads, including malformed and ragged ones."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from nowcast.sources import payloads

T = dt.datetime(2024, 5, 1, 12, 0)


def _current(spark, items):
    return spark.createDataFrame([(i, "Arinby", T, p) for i, p in enumerate(items)], "fetch_id long, city string, time timestamp, payload string")


def test_decode_current_defaults_and_flags(spark):
    # Made-up current-conditions payloads for the test.
    ok_no_wind = json.dumps({"main": {"temp": 20.0, "humidity": 100, "pressure": 1010}, "weather": [{"id": 801}]})
    full = json.dumps({"main": {"temp": 30.8, "humidity": 69, "pressure": 996}, "wind": {"speed": 13, "deg": 160, "gust": 2}, "rain": {"1h": 0.4}, "weather": [{"id": 201}]})
    empty_weather = json.dumps({"main": {"temp": 1, "humidity": 50, "pressure": 1000}, "weather": []})
    no_temp = json.dumps({"main": {"humidity": 50, "pressure": 1000}, "weather": [{"id": 800}]})
    dry_air = json.dumps({"main": {"temp": 25, "humidity": 0, "pressure": 1000}, "weather": [{"id": 999}]})
    items = [ok_no_wind, full, empty_weather, no_temp, '{"main": {"temp": 1', "[1, 2]", dry_air]
    out = {r.fetch_id: r for r in payloads.decode_current(_current(spark, items)).collect()}
    a = out[0]
    assert (a.wspd, a.wpgt, a.wdir, a.prcp, a.coco, a.error) == (0.0, 0.0, 0.0, 0.0, 3.0, None)
    assert abs(a.dwpt - 20.0) < 1e-9
    b = out[1]
    assert (b.wspd, b.wpgt, b.wdir, b.prcp, b.coco) == (13.0, 2.0, 160.0, 0.4, 95.0)
    assert abs(b.dwpt - 24.437892) < 1e-6
    assert out[2].error == "missing_weather" and out[2].temp is None
    assert out[3].error == "missing_main"
    assert out[4].error == "bad_json" and out[5].error == "bad_json"
    assert out[6].error is None and out[6].dwpt is None and out[6].coco == 0.0
    good, bad = payloads.split_flagged(payloads.decode_current(_current(spark, items)))
    assert good.count() == 3 and bad.count() == 4


def test_decode_daily_ragged_and_valid(spark):
    # Made-up forecast payloads for the test.
    variables = {v: [1.0, None] for v in payloads.DAILY_VARIABLES}
    valid = json.dumps({"latitude": 1.0, "daily": {"time": ["2024-03-10", "2024-03-11"], **variables}})
    short = dict(variables, uv_index_max=[1.0])
    ragged = json.dumps({"daily": {"time": ["2024-03-10", "2024-03-11"], **short}})
    null_array = json.dumps({"daily": {"time": ["2024-03-10"], **dict({v: [1.0] for v in payloads.DAILY_VARIABLES}, cloudcover_mean=None)}})
    empty = json.dumps({"daily": {"time": [], **{v: [] for v in payloads.DAILY_VARIABLES}}})
    rows = [(1, 0.0, 0.0, valid), (2, 0.0, 0.0, ragged), (3, 0.0, 0.0, null_array), (4, 0.0, 0.0, "not json"), (5, 0.0, 0.0, empty), (6, 0.0, 0.0, '{"hourly": {}}')]
    df = spark.createDataFrame(rows, "fetch_id long, latitude double, longitude double, payload string")
    out = payloads.decode_daily(df).collect()
    by = {}
    for r in out:
        by.setdefault(r.fetch_id, []).append(r)
    assert len(by[1]) == 2 and {r.date for r in by[1]} == {dt.date(2024, 3, 10), dt.date(2024, 3, 11)}
    assert [r.temperature_2m_max for r in sorted(by[1], key=lambda r: r.date)] == [1.0, None]
    assert [r.error for r in by[2]] == ["ragged"] and by[2][0].date is None
    assert [r.error for r in by[3]] == ["ragged"]
    assert [r.error for r in by[4]] == ["bad_json"]
    assert 5 not in by
    assert [r.error for r in by[6]] == ["bad_json"]


def test_expand_series(spark):
    rows = [
        (1, 0, 7200, 3600, [1.0, None], [50.0, 60.0]),
        (2, 0, 7200, 3600, [1.0], [50.0, 60.0]),
        (3, 100, 100, 3600, [], []),
        (4, 0, 5400, 3600, [1.0, 2.0], [3.0, 4.0]),
    ]
    df = spark.createDataFrame(rows, "block_id long, start_epoch long, end_epoch long, step_seconds int, temperature_2m array<double>, relative_humidity_2m array<double>")
    out = payloads.expand_series(df).collect()
    one = sorted([r for r in out if r.block_id == 1], key=lambda r: r.time)
    assert [r.time for r in one] == [dt.datetime(1970, 1, 1, 0, 0), dt.datetime(1970, 1, 1, 1, 0)]
    assert one[1].temperature_2m is None and one[1].relative_humidity_2m == 60.0
    assert [r.error for r in out if r.block_id == 2] == ["length_mismatch"]
    assert not [r for r in out if r.block_id == 3]
    assert len([r for r in out if r.block_id == 4]) == 2


def test_forecast_location_not_object(spark):
    df = spark.createDataFrame([('{"latitude": 1.5, "timezone": "Etc/GMT+2", "utc_offset_seconds": -7200}',), ("[1]",)], "payload string")
    out = df.select(payloads.forecast_location(F.col("payload")).alias("l")).collect()
    assert out[0].l.latitude == 1.5 and out[0].l.utc_offset_seconds == -7200 and out[0].l.timezone == "Etc/GMT+2"
    assert out[1].l is None
