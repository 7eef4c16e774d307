"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = [
    "observations",
    "city_files",
    "gazetteer",
    "condition_codes",
    "current_fetches",
    "predictions",
    "actual_updates",
    "daily_forecasts",
    "hourly_forecasts",
    "series_blocks",
    "forecast_requests",
]


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).tz_localize(None).isoformat() if pd.Timestamp(v).tzinfo else pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def rows(df: pd.DataFrame, columns) -> Counter:
    out = Counter()
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out[tuple(None if (x is pd.NaT or (not isinstance(x, (str, bytes, list, dict)) and pd.isna(x))) else _norm(x) for x in rec)] += 1
    return out


def assert_same(spark_df, sql: str, data_dir: str) -> None:
    got = spark_df.toPandas()
    want = duck(sql, data_dir)
    assert list(got.columns) == [c for c in got.columns]
    missing = [c for c in got.columns if c not in want.columns]
    assert not missing, f"SQL result lacks columns {missing}"
    a, b = rows(got, got.columns), rows(want, got.columns)
    if a != b:
        extra = list((a - b).items())[:5]
        lack = list((b - a).items())[:5]
        raise AssertionError(f"{sum((a - b).values())} unexpected rows, e.g. {extra}; {sum((b - a).values())} missing rows, e.g. {lack}")
