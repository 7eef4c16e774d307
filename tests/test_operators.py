"""Operators on small hand-built tables, against brute-force or closed-form answers."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nowcast import schemas
from nowcast.operators import cleaning, labels, profile
from nowcast.operators.ordering import month_bucket, next_row_values, position_within
from nowcast.operators.selection import exact_quantiles

T0 = dt.datetime(2024, 3, 1, 0, 0)


def _hist(spark, rows):
    cols = ["city", "time", *schemas.MEASURES, *schemas.CALENDAR]
    full = []
    for city, hour, temp, wpgt in rows:
        t = T0 + dt.timedelta(hours=hour)
        full.append((city, t, temp, 5.0, 80.0, 0.0, 10.0, 3.0, wpgt, 1010.0, 1.0, t.hour, t.day, t.month, t.weekday()))
    schema = "city string, time timestamp, " + ", ".join(f"{c} double" for c in schemas.MEASURES) + ", " + ", ".join(f"{c} int" for c in schemas.CALENDAR)
    return spark.createDataFrame(full, schema).select(*cols)


def test_clean_then_label_hand_worked(spark):
    rows = [
        ("Dubai", 0, 10.0, None),
        ("Dubai", 1, None, 5.0),
        ("Dubai", 2, 99.0, None),
        ("Dubai", 3, 12.0, None),
        ("Dubai", 3, 12.0, 0.0),
        ("London", 0, 14.0, None),
        ("London", 1, 16.0, 7.0),
        ("London", 2, 13.0, None),
    ]
    h = _hist(spark, rows)
    imputed = cleaning.impute_median(cleaning.fill_gust(h), ["temp"])
    assert imputed.where(F.col("temp").isNull()).count() == 0
    assert imputed.agg(F.median("temp")).first()[0] is not None
    dedup = cleaning.deduplicate(imputed)
    assert dedup.count() == 7
    b = cleaning.iqr_bounds(dedup).first()
    assert (b.q1, b.q3, b.lower, b.upper) == (12.5, 15.0, 8.75, 18.75)
    clean = cleaning.filter_iqr(dedup)
    assert clean.where(F.col("temp") == 99.0).count() == 0
    lab = {(r.city, r.time.hour): r.target_temp for r in labels.next_hour_targets(clean).collect()}
    assert lab == {("Dubai", 0): 13.0, ("Dubai", 1): 12.0, ("Dubai", 3): None, ("London", 0): 16.0, ("London", 1): 13.0, ("London", 2): None}
    strict = {(r.city, r.time.hour): r.target_temp for r in labels.next_hour_targets(clean, strict=True).collect()}
    assert strict[("Dubai", 1)] is None and strict[("Dubai", 0)] == 13.0


def test_iqr_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "temp double")
    b = cleaning.iqr_bounds(df.where(F.col("temp").isNotNull())).first()
    assert (b.q1, b.q3) == (1.75, 4.75)


def test_next_row_matches_window_lead_across_buckets(spark):
    rnd = random.Random(7)
    rows = []
    for city in ["a", "b", "c"]:
        for _ in range(300):
            rows.append((city, T0 + dt.timedelta(hours=rnd.randrange(0, 24 * 120)), float(rnd.randrange(0, 50))))
    df = spark.createDataFrame(rows, "city string, time timestamp, v double").repartition(5)
    got = next_row_values(df, ["city"], ["time", "v"], ["v"], month_bucket("time"), prefix="n_")
    want = sorted(rows)
    expect = {}
    for i, r in enumerate(want):
        nxt = want[i + 1] if i + 1 < len(want) and want[i + 1][0] == r[0] else None
        expect.setdefault((r[0], r[1], r[2]), []).append(nxt[2] if nxt else None)
    out = {}
    for r in got.collect():
        out.setdefault((r.city, r.time, r.v), []).append(r.n_v)
    assert {k: sorted(v, key=str) for k, v in out.items()} == {k: sorted(v, key=str) for k, v in expect.items()}


def test_positions_are_a_permutation(spark):
    rnd = random.Random(3)
    rows = [(c, T0 + dt.timedelta(hours=rnd.randrange(0, 24 * 90)), float(i)) for i, c in enumerate(rnd.choice("xyz") for _ in range(500))]
    df = spark.createDataFrame(rows, "city string, time timestamp, v double").repartition(7)
    pos = position_within(df, [], ["city", "time", "v"], F.struct("city", month_bucket("time")), out="p").collect()
    assert sorted(r.p for r in pos) == list(range(1, 501))
    by_p = [(r.city, r.time, r.v) for r in sorted(pos, key=lambda r: r.p)]
    assert by_p == sorted(rows)


def test_correlation_pairwise_complete(spark):
    df = spark.createDataFrame([("c", 1.0, 1.0, 5.0), ("c", 2.0, None, 5.0), ("c", 3.0, 2.0, 5.0), ("c", 4.0, 7.0, 5.0)], "city string, x double, y double, k double")
    out = {(r.a, r.b): (r.n, r.r) for r in profile.pairwise_correlation(df, ["x", "y", "k"], "city").collect()}
    assert out[("x", "y")][0] == 3 and out[("x", "y")][1] == pytest.approx(0.848555, abs=1e-6)
    assert out[("y", "x")] == out[("x", "y")]
    assert out[("x", "k")][1] is None and out[("k", "k")][1] is None
    assert out[("x", "x")][1] == pytest.approx(1.0)


def test_exact_quantiles_equal_sorting_all_values(spark):
    """Ties, gaps, both signs, tiny and huge values, one value, and a column without any."""
    draw = random.Random(8)
    columns = {
        "close": [1013.0 + draw.randint(0, 40) / 1000 for _ in range(501)],
        "signs": [draw.choice([-1, 1]) * 10 ** draw.uniform(-12, 12) for _ in range(501)],
        "ties": [draw.choice([0.0, -0.5, 2.0, None]) for _ in range(501)],
        "one": [None] * 500 + [7.5],
        "none": [None] * 501,
    }
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns)).repartition(3)
    shares = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    found = {r["column"]: r for r in exact_quantiles(df, list(columns), shares).collect()}
    assert found.keys() == columns.keys() - {"none"}
    for name, row in found.items():
        values = [v for v in columns[name] if v is not None]
        assert row.n == len(values)
        assert row.quantiles == pytest.approx(np.quantile(values, shares).tolist(), rel=1e-12)
    medians = cleaning.column_medians(df, ["ties", "none"]).first()
    assert medians["none"] is None and medians.ties == np.median([v for v in columns["ties"] if v is not None])
    assert cleaning.iqr_bounds(df, "none").first().q1 is None


def test_cleaning_reads_rows_without_repeats_from_where_they_are_stored(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [("A", start + dt.timedelta(hours=h // 2), *[float(h // 2)] * 9, h // 2 % 24, 1, 1, 0) for h in range(60)]
    schema = T.StructType([f for f in schemas.TRAINING_SCHEMA.fields if f.name not in schemas.TARGETS.values()])
    history, stored = spark.createDataFrame(rows, schema), []

    def store(distinct):
        stored.append(distinct.collect())
        return spark.createDataFrame(stored[-1], distinct.schema)

    cleaned = cleaning.clean_history(history, store)
    assert [len(found) for found in stored] == [30]
    assert "Aggregate" not in cleaned._jdf.queryExecution().toString()
    assert sorted(cleaned.collect()) == sorted(cleaning.clean_history(history).collect())
