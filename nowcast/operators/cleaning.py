"""Cleaning of the tagged hourly history, in the order the models were built on:
fill gusts, impute medians, drop exact repeats, cut temperature outliers.

Statistics are exact (quantiles interpolate linearly at p(n-1)) and pooled
over all cities unless ``by`` is given.  Each single-row statistic is computed by one
aggregation job and enters the row stream as literals: the chain never re-embeds its
upstream plan (as nested scalar subqueries would, once per statistic and per level),
so the history is scanned once per statistic, not once per use.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nowcast import schemas
from nowcast.operators.selection import exact_quantiles

IQR_FENCE = 1.5


def drop_sparse_columns(df: DataFrame, columns: Sequence[str] = tuple(schemas.SPARSE)) -> DataFrame:
    """Drop the mostly-empty columns by name; absent names are ignored."""
    return df.drop(*[c for c in columns if c in df.columns])


def fill_gust(df: DataFrame, column: str = "wpgt") -> DataFrame:
    """Missing gusts become 0.0 (no gust reported means no gust)."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(0.0)))


def column_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with the exact median of each column (NULL for a column with no values)."""
    medians = exact_quantiles(df, columns, [0.5])
    return medians.agg(*[F.max(F.when(F.col("column") == c, F.col("quantiles")[0])).alias(c) for c in columns])


def approx_column_medians(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """One row per column: exact value count and an approximate median (rank error <= 1/accuracy)."""
    row = df.agg(
        *[F.count(F.col(c)).alias(f"n_{c}") for c in columns],
        *[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(f"m_{c}") for c in columns],
    )
    return row.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"n_{c}").alias("n"), F.col(f"m_{c}").alias("median")) for c in columns])
        ).alias("s")
    ).select("s.*")


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill NULLs of each column with its exact median over all rows of ``df``."""
    medians = column_medians(df, columns).first().asDict()
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(medians[c]).cast("double")) for c in columns})


def deduplicate(df: DataFrame) -> DataFrame:
    """Rows equal in every column appear once (NULLs compare equal)."""
    return df.distinct()


def iqr_bounds(df: DataFrame, column: str = "temp", by: Sequence[str] = ()) -> DataFrame:
    """Exact Q1 and Q3 (linear interpolation), IQR and the 1.5-IQR fences, optionally per group."""
    by = list(by)
    if by:
        q = F.percentile(F.col(column), F.array(F.lit(0.25), F.lit(0.75)))
        base = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    else:
        base = exact_quantiles(df, [column], [0.25, 0.75]).agg(F.max("quantiles").alias("_q"))
    out = base.select(
        *by,
        *(["n"] if by else []),
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    return out.withColumn("lower", F.col("q1") - IQR_FENCE * F.col("iqr")).withColumn(
        "upper", F.col("q3") + IQR_FENCE * F.col("iqr")
    )


def filter_iqr(df: DataFrame, column: str = "temp", bounds: DataFrame | None = None) -> DataFrame:
    """Keep rows with lower <= value <= upper, one pair of fences for all rows."""
    row = (iqr_bounds(df, column) if bounds is None else bounds).first()
    if row is None or row["lower"] is None:
        return df.where(F.lit(False))
    return df.where(F.col(column).between(F.lit(row["lower"]), F.lit(row["upper"])))


def clean_history(history: DataFrame, store: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """fill_gust -> impute_median -> deduplicate -> filter_iqr over a history without source_file.

    The rows without repeats are read for the quartiles and again for the result.  ``store`` may
    write them and return them read back, so that repeats are looked for once.
    """
    filled = fill_gust(history)
    imputed = impute_median(filled, [c for c in schemas.MEASURES if c != "wpgt"])
    return filter_iqr(store(deduplicate(imputed)))
