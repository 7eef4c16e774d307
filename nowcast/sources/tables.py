"""Declared-schema access to a folder of input tables (one Parquet dataset per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nowcast import schemas
from nowcast.session import use_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema; never inferred."""
    use_utc(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))
