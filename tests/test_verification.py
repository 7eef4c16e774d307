"""Forecast and model checks against comparisons of all pairs of rows in memory."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from nowcast import schemas
from nowcast.plans import verification
from nowcast.sources import payloads

START = datetime(2024, 5, 1)


def forecast(fetch_id: int, fetched: float, offset: int | None, temps: list, latitude: float = 1.0) -> tuple:
    """A made-up landed hourly forecast that starts at midnight local time."""
    hours = [(START + timedelta(hours=h)).strftime("%Y-%m-%dT%H:%M") for h in range(len(temps))]
    hourly = {"time": hours} | {v: temps for v in payloads.HOURLY_VARIABLES}
    text = json.dumps({"hourly": hourly} | ({} if offset is None else {"utc_offset_seconds": offset}))
    return fetch_id, latitude, 2.0, START + timedelta(hours=fetched), text


@pytest.fixture(scope="module")
def forecasts():
    temps = [10.0, 11.0, None, 13.0, 12.0, 9.0, 8.0, 8.5]
    return [
        forecast(1, -1, 0, temps),
        forecast(2, 2.5, 0, [t and t + 1 for t in temps]),
        forecast(3, -3, 5400, temps),
        forecast(4, -3, None, temps),
        forecast(5, -3, 0, temps, latitude=7.0),
        (6, 1.0, 2.0, START, '{"hourly": '),
    ]


def test_forecast_skill_equals_all_pairs(spark, forecasts):
    """Made-up reports: on and off the hour, corrected ones, missing values, and two stations at one place."""
    stations = [(1, "a", 1.0, 2.0, None), (2, "a", 1.0, 2.0, 5.0), (3, "b", 1.0, 3.0, None)]
    reports = [(10 * s + h, s, START + timedelta(hours=h, minutes=20 * (s - 1)), 10.0 + h * s, None, 1.0, 2.0, START + timedelta(hours=h + 1)) for s in (1, 2, 3) for h in range(-2, 9)]
    reports += [(500, 1, START + timedelta(hours=3), math.nan, None, 4.0, 2.0, START + timedelta(hours=9))]
    reports += [(501, 1, START + timedelta(hours=4), 99.0, None, 4.0, 2.0, START + timedelta(hours=5))]

    last = {}
    for r in sorted(reports, key=lambda r: (r[7], r[0])):
        last[r[1], r[2]] = r
    pairs = defaultdict(list)
    for _, latitude, longitude, fetched, text in forecasts[:5]:
        payload = json.loads(text)
        for station, _, lat, lon, _ in stations:
            for (own, time), r in last.items():
                if own != station or (lat, lon) != (latitude, longitude) or time <= fetched or "utc_offset_seconds" not in payload:
                    continue
                local = (time + timedelta(seconds=payload["utc_offset_seconds"])).strftime("%Y-%m-%dT%H:00")
                if local in payload["hourly"]["time"]:
                    value = payload["hourly"]["temperature_2m"][payload["hourly"]["time"].index(local)]
                    for measure, seen in zip(schemas.REPORT_MEASURES, r[3:7]):
                        if value is not None and seen is not None and not math.isnan(seen):
                            pairs[int((time - fetched).total_seconds() // 3600), measure].append((value - seen) ** 2)
    found = verification.forecast_skill(
        spark.createDataFrame(forecasts, schemas.FORECASTS),
        spark.createDataFrame(stations, schemas.STATIONS),
        spark.createDataFrame(reports, schemas.STATION_REPORTS),
    ).collect()
    assert {(r.lead_hours, r.measure): r.n for r in found} == {k: len(v) for k, v in pairs.items()}
    for r in found:
        errors = pairs[r.lead_hours, r.measure]
        assert r.rmse == pytest.approx(math.sqrt(sum(errors) / len(errors)))


def test_predictions_meet_the_forecast_at_hand(spark, forecasts):
    """Made-up predictions before, between and after two forecasts, and one for an unknown place."""
    columns = "id long, city string, timestamp timestamp, pred_temp double, pred_hum double, pred_pres double, actual_temp double, actual_hum double, actual_pres double"
    hours, cities = (-2.0, 0.5, 2.6, 3.5, 20.0), ("Town", " town", "TOWN", "Town", "Town")
    log = [(i, c, START + timedelta(hours=h), 10.0, None, 1.0, 12.0, 5.0, 1.0) for i, (h, c) in enumerate(zip(hours, cities))]
    log += [(9, "Elsewhere", START, 10.0, 1.0, 1.0, 12.0, 1.0, 1.0)]
    gazetteer = spark.createDataFrame([("Town", 1.0, 2.0, None, "x", 5)], schemas.GAZETTEER)
    usable = spark.createDataFrame([f for f in forecasts if f[0] in (1, 2, 5)], schemas.FORECASTS)
    found = {r.target: r for r in verification.compare_with_forecasts(spark.createDataFrame(log, columns), gazetteer, usable).collect()}
    # Forecast 1 gives 11 for 01:30, and forecast 2 gives 14 for 03:36 and 13 for 04:30.
    assert (found["temp"].n, found["hum"].n, found["pres"].n) == (3, 0, 3)
    assert found["temp"].forecast_rmse == pytest.approx(math.sqrt((1 + 4 + 1) / 3))
    assert found["temp"].own_rmse == 2.0 and found["hum"].own_rmse is None


def test_input_shift(spark):
    """Made-up inputs in other units, of a new city, and without spread in training."""
    training = [("a", float(t), 5.0) for t in (1, 2, 3)] + [("b", 1.0, math.nan)]
    live = [("a", 12.0, 7.0), ("a", None, 7.0), ("c", 3.0, 4.0)]
    rest = [f"0.0D {c}" for c in schemas.MEASURES[2:]], [f"0.0D {c}" for c in schemas.LOG_INPUTS[2:]]
    sides = (
        spark.createDataFrame(rows, f"city string, {names[0]} double, {names[1]} double").selectExpr("*", *others)
        for rows, names, others in ((training, schemas.MEASURES, rest[0]), (live, schemas.LOG_INPUTS, rest[1]))
    )
    found = {(r.city, r.feature): r for r in verification.input_shift(*sides).collect()}
    assert len(found) == 3 * len(schemas.MEASURES)
    assert found["a", "temp"].shift == 10.0 and found["a", "temp"].live_n == 1
    assert found["a", "dwpt"].shift is None
    assert (found["b", "dwpt"].train_n, found["b", "dwpt"].train_mean, found["b", "dwpt"].live_n) == (0, None, 0)
    assert (found["c", "temp"].train_n, found["c", "temp"].shift) == (0, None)
