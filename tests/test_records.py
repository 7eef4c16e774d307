"""Reply records and feature vectors against records built in plain Python."""

from __future__ import annotations

import json
import math

import pandas as pd
from pyspark.sql import functions as F

from nowcast import schemas
from nowcast.operators.encoding import encode
from nowcast.plans import ledger
from nowcast.plans.history import training_table


def _num(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)


def test_prediction_json_matches_python(spark, sf_small):
    got = {r.id: json.loads(r.record) for r in ledger.prediction_json(spark, sf_small).collect()}
    preds = pd.read_parquet(f"{sf_small}/predictions.parquet").drop_duplicates("id")
    codes = dict(pd.read_parquet(f"{sf_small}/condition_codes.parquet")[["code", "label"]].itertuples(index=False))
    names = dict(zip(["temp", "dwpt", "hum", "prcp", "wdir", "wspd", "wpgt", "pres", "coco"], schemas.MEASURES))
    assert set(got) == set(preds["id"])
    for row in preds.itertuples(index=False):
        rec = got[row.id]
        coco = _num(row.current_coco)
        label = codes.get(int(coco), "Unknown") if coco is not None else "Unknown"
        want = {
            "city": row.city,
            "current_weather": {dst: _num(getattr(row, f"current_{src}")) for src, dst in names.items()},
            "predicted": {
                "temperature": _num(row.pred_temp),
                "humidity": _num(row.pred_hum),
                "pressure": _num(row.pred_pres),
                "wind_speed": _num(row.pred_wspd),
                "condition": label,
            },
        }
        assert rec == want


def test_encode_features_one_hot_and_unseen(spark, sf_small):
    t = training_table(spark, sf_small)
    cities = sorted({r.city for r in t.select("city").distinct().collect()}, key=lambda c: c.encode("utf-8"))
    rows = encode(t, t).select("city", "features").collect()
    for r in rows[:200]:
        assert len(r.features) == 13 + len(cities)
        slots = r.features[13:]
        assert slots[cities.index(r.city)] == 1.0 and sum(slots) == 1.0
    unseen = t.limit(3).withColumn("city", F.lit("Nowhere at all"))
    for r in encode(unseen, t).collect():
        assert r.features[13:] == [0.0] * len(cities)
