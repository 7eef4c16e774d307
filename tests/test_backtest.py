"""Monthly retraining against separate least-squares fits of each month."""

from __future__ import annotations

import numpy as np
import pytest

from nowcast import schemas
from nowcast.plans import backtest
from nowcast.plans.history import training_table


def separate_fits(rows) -> dict:
    """Fit each month on all earlier rows with NumPy; constant features stay out."""
    rows = rows.assign(period=rows["time"].dt.to_period("M"))
    found = {}
    for month in sorted(rows["period"].unique())[1:]:
        train, test = rows[rows["period"] < month], rows[rows["period"] == month]
        x, z = (part[schemas.EXPERIMENT_FEATURES].to_numpy(float) for part in (train, test))
        varies = x.max(axis=0) > x.min(axis=0)
        for target, label in schemas.TARGETS.items():
            y, actual = train[label].to_numpy(), test[label].to_numpy()
            coefficients = np.linalg.lstsq((x - x.mean(axis=0))[:, varies], y - y.mean(), rcond=None)[0]
            missed = actual - y.mean() - (z - x.mean(axis=0))[:, varies] @ coefficients
            sst = ((actual - actual.mean()) ** 2).sum()
            stays = np.sqrt(((actual - test[target]) ** 2).mean())
            found[str(month), target] = len(train), len(test), np.sqrt((missed**2).mean()), 1 - (missed**2).sum() / sst if sst else None, stays
    return found


def test_monthly_retraining_equals_separate_fits(spark, sf_small):
    rows = training_table(spark, sf_small)
    found = {(str(r.month)[:7], r.target): tuple(r[2:]) for r in backtest.monthly_retraining(spark, sf_small).collect()}
    expected = separate_fits(rows.toPandas())
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        assert found[key] == pytest.approx(row, rel=1e-6), key


def test_months_without_earlier_rows_have_no_models(spark, sf_small):
    none = training_table(spark, sf_small).limit(0)
    assert backtest.retrain_monthly(none) == ([], [])
