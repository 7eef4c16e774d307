"""Exact quantiles without a buffer that grows with the number of distinct values.

Values are counted, the counts are added up by narrow ranges, and running totals over the ranges
tell which of them hold the wanted ranks.  Only the values of those ranges are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges for each doubling of a value; one is 0.017 % wide.
RANGES = 4096
#: Below this size, ranges are equally wide.
SMALL = 1e-6


def _range(value: Column) -> Column:
    """The number of the range that holds a value; it never falls as values rise."""
    return F.signum(value) * F.floor(F.log2(F.lit(1.0) + F.abs(value) / SMALL) * RANGES)


def exact_quantiles(rows: DataFrame, columns: Sequence[str], shares: Sequence[float]) -> DataFrame:
    """For each ``column`` that holds a value: the number ``n`` of its values, and its ``quantiles``.

    A quantile between two values is interpolated, as ``percentile`` does.  NULLs are left out, and NaN is
    greater than any number.  The exchange of counted values is used twice, so rows are read once.
    """
    each = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])
    values = rows.select(F.explode(each).alias("_v")).select("_v.*").where("value IS NOT NULL")
    counts = values.groupBy("column", "value").agg(F.count("*").alias("times")).withColumn("range", _range(F.col("value")))

    def before(within: list[str], order: str) -> Column:
        return F.sum("times").over(Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)) - F.col("times")

    ranges = counts.groupBy("column", "range").agg(F.sum("times").alias("times"))
    ranges = ranges.select("*", before(["column"], "range").alias("before"), F.sum("times").over(Window.partitionBy("column")).alias("n"))
    places = [F.lit(float(share)) * (F.col("n") - 1) for share in shares]
    ends = [(F.floor(place), F.ceil(place)) for place in places]

    def holds(rank: Column) -> Column:
        return (rank >= F.col("before")) & (rank < F.col("before") + F.col("times"))

    wanted = F.lit(False)
    for rank in (rank for pair in ends for rank in pair):
        wanted = wanted | holds(rank)
    near = counts.join(ranges.where(wanted).drop("times"), ["column", "range"])
    near = near.withColumn("before", F.col("before") + before(["column", "range"], "value"))
    found = [F.max(F.when(holds(rank), F.col("value"))).alias(f"_{k}_{side}") for k, pair in enumerate(ends) for side, rank in enumerate(pair)]
    table = near.groupBy("column").agg(F.max("n").alias("n"), *found)
    quantiles = []
    for k, (place, (low, high)) in enumerate(zip(places, ends)):
        a, b = F.col(f"_{k}_0"), F.col(f"_{k}_1")
        quantiles.append(F.when(a == b, a).otherwise((high - place) * a + (place - low) * b))
    return table.select("column", "n", F.array(*quantiles).alias("quantiles"))
