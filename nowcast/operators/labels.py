"""Next-hour labels: each row gets the measures of the next row of its city.

"Next hour" means the next row in ``(time, temp, rhum, pres, wspd)`` order, however far
ahead it is, matching how the models were trained.  ``strict=True`` keeps a label only
when that row is exactly one hour later.  The work is split by city and month so a
station with most of the rows still spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nowcast import schemas
from nowcast.operators.ordering import month_bucket, next_row_values


def next_hour_targets(
    df: DataFrame,
    measures: Sequence[str] = tuple(schemas.TARGETS),
    key: str = "city",
    strict: bool = False,
) -> DataFrame:
    """Add ``target_<m>`` for each measure from the next row of the same key."""
    measures = list(measures)
    values = list(dict.fromkeys(["time", *measures]))
    nxt = next_row_values(df, [key], schemas.ROW_ORDER, values, month_bucket("time"), prefix="_nx_")
    if strict:
        ok = F.col("_nx_time") == F.col("time") + F.expr("INTERVAL 1 HOUR")
        targets = {f"target_{m}": F.when(ok, F.col(f"_nx_{m}")) for m in measures}
    else:
        targets = {f"target_{m}": F.col(f"_nx_{m}") for m in measures}
    return nxt.withColumns(targets).drop(*[f"_nx_{c}" for c in values])


def drop_unlabelled(df: DataFrame, targets: Sequence[str] = tuple(schemas.TARGETS.values())) -> DataFrame:
    return df.dropna(subset=list(targets))
