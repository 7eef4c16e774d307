"""Profiles of the raw tagged history: missing values, summaries, correlations, quality.

Every profile is one grouped aggregation with partial (map-side) aggregation, so a
city with most of the rows costs one pre-aggregated row per task, not one hot task.
Correlations come from sums over pairs of columns (``nowcast.operators.pair_sums``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nowcast.operators.pair_sums import pair_sums

GLITCH_LOW = -90.0
GLITCH_HIGH = 60.0


def _long(df: DataFrame, id_cols: Sequence[str], structs: list[Column]) -> DataFrame:
    return df.select(*id_cols, F.explode(F.array(*structs)).alias("_s")).select(*id_cols, "_s.*")


def _missing(c: str, dtype: str) -> Column:
    col = F.col(c)
    return col.isNull() | F.isnan(col) if dtype in ("double", "float") else col.isNull()


def null_counts(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Rows and missing values (NULL or NaN) per column, optionally per group."""
    by = list(by)
    types = dict(df.dtypes)
    g = df.groupBy(*by) if by else df
    agg = g.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(_missing(c, types[c])).alias(f"_n_{c}") for c in columns])
    structs = [F.struct(F.lit(c).alias("column"), F.col("rows"), F.col(f"_n_{c}").alias("nulls")) for c in columns]
    return _long(agg, by, structs)


def describe(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max of one column."""
    c = F.col(column)
    q = F.percentile(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (
        df.groupBy(*by)
        .agg(
            F.count(c).alias("count"),
            F.avg(c).alias("mean"),
            F.stddev_samp(c).alias("std"),
            F.min(c).alias("min"),
            q.alias("_q"),
            F.max(c).alias("max"),
        )
        .select(*by, "count", "mean", "std", "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max")
    )


def approx_quartiles(df: DataFrame, column: str, by: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quartiles (rank error <= 1/accuracy) per group."""
    c = F.col(column)
    q = F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy)
    out = df.where(c.isNotNull()).groupBy(*by).agg(F.count(c).alias("n"), q.alias("_q"))
    return out.select(*by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q2"), F.col("_q")[2].alias("q3"))


def mean_by(df: DataFrame, column: str, by: Sequence[str], out: str) -> DataFrame:
    c = F.col(column)
    return df.groupBy(*by).agg(F.count(c).alias("n"), F.avg(c).alias(out))


def pairwise_correlation(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Pearson r for every ordered pair (diagonal included) over pairwise-complete rows of each group.

    NULL when fewer than two rows or a column is constant over them; clamped to [-1, 1] against rounding.
    """
    sums, _ = pair_sums(df, by, columns)
    n = F.nullif(F.col("n"), F.lit(0.0))
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    defined = (n >= 2) & (vx > F.lit(1e-12) * F.col("sxx")) & (vy > F.lit(1e-12) * F.col("syy"))
    r = F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cxy / F.sqrt(vx * vy))))
    names = F.array(*[F.lit(c) for c in columns])
    x, y = F.get(names, F.col("i")), F.get(names, F.col("j"))
    both_orders = F.array(F.struct(x.alias("a"), y.alias("b")), F.struct(y.alias("a"), x.alias("b")))
    out = sums.select(by, F.col("n").cast("long").alias("n"), r.alias("r"), F.explode(F.array_distinct(both_orders)).alias("_ab"))
    return out.select(by, "_ab.a", "_ab.b", "n", "r")


def data_quality(df: DataFrame, key: str = "city", time_col: str = "time", temp_col: str = "temp") -> DataFrame:
    """Per key: rows, distinct rows, hours with conflicting rows, time span, missing hours, glitches.

    Three grouped steps, each pre-aggregated: distinct rows with their multiplicity,
    then per (key, hour), then per key.
    """
    cols = df.columns
    t = F.col(temp_col)
    glitch = (t.isNotNull() & ((t < GLITCH_LOW) | (t > GLITCH_HIGH))).cast("long")
    distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_mult")).withColumn("_gl", glitch * F.col("_mult"))
    hours = distinct_rows.groupBy(key, time_col).agg(
        F.count(F.lit(1)).alias("_nd"), F.sum("_mult").alias("_rows"), F.sum("_gl").alias("_gl")
    )
    hr = F.date_trunc("hour", F.col(time_col))
    per_key = hours.groupBy(key).agg(
        F.sum("_rows").alias("rows"),
        F.sum("_nd").alias("distinct_rows"),
        F.count_if(F.col("_nd") >= 2).alias("conflicting_hours"),
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
        F.count_distinct(hr).alias("_present"),
        F.sum("_gl").alias("glitches"),
    )
    span = (F.unix_seconds(F.date_trunc("hour", F.col("last_time"))) - F.unix_seconds(F.date_trunc("hour", F.col("first_time")))) / 3600 + 1
    return per_key.select(
        key,
        F.col("rows").cast("long"),
        F.col("distinct_rows").cast("long"),
        "conflicting_hours",
        "first_time",
        "last_time",
        (span.cast("long") - F.col("_present")).alias("missing_hours"),
        F.col("glitches").cast("long"),
    )
