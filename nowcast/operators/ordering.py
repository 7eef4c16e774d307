"""Order-dependent operators that stay parallel when one key holds most rows.

A window partitioned by city alone would put a whole station (or, for a global
order, the whole table) into one task.  These operators split every key into
time buckets instead:

1. the window runs per ``(key, bucket)`` -- many small, evenly spread partitions;
2. a per-bucket summary (one row per key and bucket, tiny next to the data) carries
   what crosses bucket edges: row counts for positions, the first row for "next row";
3. the summary is joined back on ``(key, bucket)``; adaptive execution broadcasts it
   when its materialised size is under the broadcast threshold and keeps a
   sort-merge join otherwise.

All results are exact: rows are never dropped or sampled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest summary (rows) that is broadcast; beyond it the join shuffles.
BROADCAST_ROW_LIMIT = 2_000_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left", limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a lookup read from storage, broadcasting it only when its counted size is bounded.

    Counting a stored lookup is a cheap metadata-backed job.  For summaries derived
    in the same plan use ``join_summary`` instead, which never evaluates them twice.
    """
    n = small.count()
    side = F.broadcast(small) if n <= limit else small
    return big.join(side, on=on, how=how)


def join_summary(big: DataFrame, summary: DataFrame, on, how: str = "left") -> DataFrame:
    """Join a summary derived in the same plan, sized at run time.

    Adaptive execution materialises the summary's shuffle stage first and turns the
    join into a broadcast only when that stage is under
    ``spark.sql.adaptive.autoBroadcastJoinThreshold``; a larger summary stays a
    sort-merge join.  Nothing is computed twice to find its size.
    """
    return big.join(summary, on=on, how=how)


def _sort_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _bucket(df: DataFrame, bucket: Column) -> DataFrame:
    return df.withColumn("_bkt", bucket)


def month_bucket(time_col: str = "time") -> Column:
    """Default time bucket: the calendar month (bounded rows per station)."""
    return F.date_trunc("month", F.col(time_col))


def day_bucket(time_col: str = "time") -> Column:
    return F.date_trunc("day", F.col(time_col))


def position_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    out: str = "position",
    count_out: str | None = None,
    first_by: Sequence[str] = (),
) -> DataFrame:
    """1-based row number within each key, in ``order`` (ascending), computed per bucket.

    ``bucket`` must be non-decreasing along ``order`` (for example a truncation of the
    first order column).  With no keys the position is global.  ``count_out`` adds the
    key's total row count.

    ``first_by`` names columns that come first in the order, before ``order``.  Buckets are then
    added up for each of their values, and these totals in a second step, so that no window
    puts all buckets in order.  ``count_out`` then counts within those values too.
    """
    outer, keys = list(keys), [*keys, *first_by]
    b = _bucket(df, bucket)
    counts = b.groupBy(*keys, "_bkt").agg(F.count(F.lit(1)).alias("_bn"))
    w_off = Window.partitionBy(*keys).orderBy("_bkt") if keys else Window.orderBy("_bkt")
    offsets = counts.select(
        *keys,
        "_bkt",
        (F.sum("_bn").over(w_off.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_bn")).alias("_off"),
        *([F.sum("_bn").over(w_off.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(count_out)] if count_out else []),
    )
    if first_by:
        totals = counts.groupBy(*keys).agg(F.sum("_bn").alias("_total"))
        earlier = Window.partitionBy(*outer).orderBy(*first_by).rowsBetween(Window.unboundedPreceding, -1)
        starts = totals.select(*keys, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
        offsets = offsets.join(starts, on=keys).withColumn("_off", F.col("_off") + F.col("_start")).drop("_start")
    w_in = Window.partitionBy(*keys, "_bkt").orderBy(*_sort_cols(order))
    ranked = b.withColumn("_rn", F.row_number().over(w_in))
    joined = join_summary(ranked, offsets, on=[*keys, "_bkt"], how="inner")
    return joined.withColumn(out, (F.col("_off") + F.col("_rn")).cast("long")).drop("_bkt", "_rn", "_off")


def next_row_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    bucket: Column,
    prefix: str = "next_",
) -> DataFrame:
    """For each row, the ``values`` of the next row of its key in ``order`` (NULL for the last).

    Equivalent to ``lead(v).over(Window.partitionBy(keys).orderBy(order))`` but never
    puts a whole key into one task.  The first order column must never be NULL.
    """
    keys = list(keys)
    order = list(order)
    values = list(values)
    carried = list(dict.fromkeys(order + values))
    b = _bucket(df, bucket)
    w_in = Window.partitionBy(*keys, "_bkt").orderBy(*_sort_cols(order))
    with_lead = b.select(
        "*",
        *[F.lead(F.col(c)).over(w_in).alias(f"_ld_{c}") for c in carried],
    )
    # First row of each bucket, then the first row of the following non-empty bucket.
    firsts = b.groupBy(*keys, "_bkt").agg(F.min(F.struct(*[F.col(c) for c in carried])).alias("_first"))
    w_b = Window.partitionBy(*keys).orderBy("_bkt")
    nexts = firsts.select(*keys, "_bkt", F.lead("_first").over(w_b).alias("_nb"))
    joined = join_summary(with_lead, nexts, on=[*keys, "_bkt"], how="left")
    last_in_bucket = F.col(f"_ld_{order[0]}").isNull()
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[
            F.when(last_in_bucket, F.col("_nb")[c]).otherwise(F.col(f"_ld_{c}")).alias(prefix + c)
            for c in carried
        ],
    )
    keep = [prefix + c for c in values]
    drop = [prefix + c for c in carried if prefix + c not in keep]
    return out.drop(*drop)
