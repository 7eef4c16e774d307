"""Headed CSV exchange of the training table (what a CSV-based training job receives)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Microsecond timestamps survive the round trip; doubles are written in full precision.
# White space and empty text are kept, so NULL has a mark of its own.
FORMAT = {
    "header": True,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV, no index column; NULL is written as ``\\N``."""
    df.write.mode("overwrite").options(**FORMAT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV with a declared schema, never an inferred one."""
    return spark.read.schema(schema).options(**FORMAT).option("mode", "FAILFAST").csv(path)
