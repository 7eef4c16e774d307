"""Feature vectors for the service models: 13 numeric inputs, then one slot per city.

The encoder's cities are the distinct cities of the fitting rows in code-point order.
The one-hot part is built with ``transform(sequence(...))`` from the city's index, a
single JVM-side expression whatever the number of cities, and the index comes from a
join with the (small, counted) city list.  A city the encoder has not seen gets all
slots 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nowcast import schemas
from nowcast.operators.ordering import BROADCAST_ROW_LIMIT


def city_index(fit_rows: DataFrame, key: str = "city") -> DataFrame:
    cities = fit_rows.select(key).where(F.col(key).isNotNull()).distinct()
    # The city list is small (one row per station); one ordered window over it.
    return cities.select(key, (F.row_number().over(Window.orderBy(F.col(key).cast("binary"))) - 1).alias("_slot"))


def encode(rows: DataFrame, fit_rows: DataFrame, key: str = "city", out: str = "features") -> DataFrame:
    idx = city_index(fit_rows, key)
    # The number of slots is part of the encoder, so it is fixed when the encoder is built.
    k = idx.count()
    side = F.broadcast(idx) if k <= BROADCAST_ROW_LIMIT else idx
    with_idx = rows.join(side, on=key, how="left")
    if k > 0:
        slots = F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: F.when(i == F.col("_slot"), F.lit(1.0)).otherwise(F.lit(0.0)))
    else:
        slots = F.array().cast("array<double>")
    numeric = F.array(*[F.col(c).cast("double") for c in schemas.NUMERIC_FEATURES])
    return with_idx.withColumn(out, F.concat(numeric, slots)).drop("_slot")


def align_to_contract(df: DataFrame, contract: dict) -> DataFrame:
    """Columns in the contract's order (numeric features, then categorical ones); extra
    columns are dropped and absent ones become NULL."""
    cols = []
    for c in contract["numeric_features"]:
        cols.append(F.col(c).cast("double").alias(c) if c in df.columns else F.lit(None).cast("double").alias(c))
    for c in contract.get("categorical_features", []):
        cols.append(F.col(c).cast("string").alias(c) if c in df.columns else F.lit(None).cast("string").alias(c))
    return df.select(*cols)
