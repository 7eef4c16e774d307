"""Backtests: models retrained every month, as a live service would, and judged on the month that follows.

Least squares needs only sums of products, so one scan sums them by month.  Running totals of
these sums give the fit before each month, and the month's own sums give its errors.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nowcast import schemas
from nowcast.plans.history import training_table
from nowcast.session import output_path, table_exists

FEATURES = schemas.EXPERIMENT_FEATURES
LABELS = list(schemas.TARGETS.values())
COLUMNS = [*FEATURES, *LABELS]
#: Directions of the features with less than this share of the largest spread are rounding errors.
LEAST_SPREAD = 1e-12


@dataclass
class Sums:
    """Sums over some rows of ``COLUMNS``, less an offset: their number, totals, products, least and greatest values."""

    n: float
    total: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def __add__(self, other: Sums) -> Sums:
        return Sums(
            self.n + other.n,
            self.total + other.total,
            self.products + other.products,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    def spread(self) -> np.ndarray:
        """Products of the differences from the mean."""
        return self.products - np.outer(self.total, self.total) / self.n


def sums_by_month(rows: DataFrame) -> tuple[np.ndarray, dict[datetime.date, Sums]]:
    """The offset (one row's values, which keeps the sums small and exact), and each month's sums in order of time."""
    data = rows.select(F.trunc("time", "month").alias("trained_for"), *[F.col(c).cast("double") for c in COLUMNS])
    one = data.select(*COLUMNS).first()
    offset, width = np.array(one or [0.0] * len(COLUMNS), dtype=float), len(COLUMNS)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[datetime.date, Sums] = {}
        for batch in batches:
            values = np.column_stack([batch[c].to_numpy(zero_copy_only=False) for c in COLUMNS]) - offset
            months, own = np.unique(batch["trained_for"].to_numpy(zero_copy_only=False), return_inverse=True)
            for k, month in enumerate(months):
                x = values[own == k]
                part = Sums(len(x), x.sum(axis=0), x.T @ x, x.min(axis=0), x.max(axis=0))
                found[month] = found[month] + part if month in found else part
        for month, part in found.items():
            total = np.concatenate([[part.n], part.total, part.products.ravel()])
            low, high = (np.pad(x, (1, width**2), constant_values=0.0) for x in (part.low, part.high))
            columns = [pa.array(np.full(len(total), month)).cast(pa.date32()), pa.array(np.arange(len(total), dtype=np.int32)), *map(pa.array, (total, low, high))]
            yield pa.RecordBatch.from_arrays(columns, ["month", "place", "total", "low", "high"])

    parts = data.mapInArrow(add_up, "month date, place int, total double, low double, high double")
    added = parts.groupBy("month", "place").agg(F.sum("total").alias("total"), F.min("low").alias("low"), F.max("high").alias("high"))
    # One number for each month and product of two columns.
    table = added.orderBy("month", "place").toPandas()
    found = {}
    for month, part in table.groupby("month"):
        total, low, high = (part[c].to_numpy() for c in ("total", "low", "high"))
        ends = slice(1, width + 1)
        found[month] = Sums(total[0], total[ends], total[width + 1 :].reshape(width, width), low[ends], high[ends])
    return offset, found


def least_squares(sums: Sums, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients (features by targets) and intercepts of the fit with the smallest coefficients."""
    p = len(FEATURES)
    spread = sums.spread()
    varies = sums.high[:p] > sums.low[:p]
    coefficients = np.zeros((p, len(LABELS)))
    if varies.any():
        inverse = np.linalg.pinv(spread[:p, :p][np.ix_(varies, varies)], rcond=LEAST_SPREAD, hermitian=True)
        coefficients[varies] = inverse @ spread[:p, p:][varies]
    mean = sums.total / sums.n + offset
    return coefficients, mean[p:] - mean[:p] @ coefficients


def squared_error(sums: Sums, offset: np.ndarray, weights: np.ndarray, constant: float) -> float:
    """The sum of (``weights`` times a row's ``COLUMNS`` + ``constant``) squared over all rows."""
    constant = constant + weights @ offset
    return max(0.0, weights @ sums.products @ weights + 2 * constant * (weights @ sums.total) + sums.n * constant**2)


def retrain_monthly(rows: DataFrame) -> tuple[list[tuple], list[tuple]]:
    """For each month after the first: its models' terms, and how they did on it."""
    offset, months = sums_by_month(rows)
    terms, errors, earlier, p = [], [], None, len(FEATURES)
    for month, own in months.items():
        if earlier is not None:
            coefficients, intercepts = least_squares(earlier, offset)
            for k, target in enumerate(schemas.TARGETS):
                terms += [(month, target, name, float(c)) for name, c in zip([*FEATURES, "intercept"], [*coefficients[:, k], intercepts[k]])]
                label = np.eye(len(COLUMNS))[p + k]
                missed = squared_error(own, offset, label - np.pad(coefficients[:, k], (0, len(LABELS))), -intercepts[k])
                stays = squared_error(own, offset, label - np.eye(len(COLUMNS))[FEATURES.index(target)], 0.0)
                around_mean = own.spread()[p + k, p + k] if own.high[p + k] > own.low[p + k] else 0.0
                r2 = float(1 - missed / around_mean) if around_mean > 0 else None
                errors.append((month, target, int(earlier.n), int(own.n), float(np.sqrt(missed / own.n)), r2, float(np.sqrt(stays / own.n))))
        earlier = own if earlier is None else earlier + own
    return terms, errors


def monthly_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's error of linear models trained on all earlier months, beside that of expecting no change.

    The four models of a month are saved in a folder of its own, ``month=<first day>``.
    """
    terms, errors = retrain_monthly(training_table(spark, data_dir))
    path = output_path(spark, data_dir, "models", "monthly", reads=schemas.HISTORY_TABLES)
    if not table_exists(spark, path):
        spark.createDataFrame(terms, "month date, target string, term string, coefficient double").write.partitionBy("month").mode("overwrite").parquet(path)
    return spark.createDataFrame(
        errors, "month date, target string, n_train long, n_test long, rmse double, r2 double, baseline_rmse double"
    )
