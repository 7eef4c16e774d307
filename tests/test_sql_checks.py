"""Each job against its DuckDB check SQL, as multisets of rounded rows."""

from __future__ import annotations

import datetime as dt

import pytest

from nowcast.plans import ledger
from tests.compare import assert_same
from tests.conftest import data_dir

SCALES = ["sf0.001", "odd"]


def test_dashboard_filters_match_sql(spark):
    d = data_dir("sf0.01")
    first = spark.read.parquet(f"{d}/predictions.parquet").orderBy("id").first()
    city, day = first.city, first.timestamp[:10]
    month = dt.date.fromisoformat(day).strftime("%B")
    job = ledger.prediction_dashboard(spark, d, city=city, year=int(day[:4]), month=month, date=day)
    sql = ledger.PREDICTION_DASHBOARD_SQL.replace(
        "FROM m", f"FROM m WHERE city = '{city}' AND strftime(timestamp, '%Y-%m-%d') = '{day}'"
    )
    assert job.count() >= 1
    assert_same(job, sql, d)
