"""Scalar weather and calendar expressions.

Each function returns a ``Column`` built from ``pyspark.sql.functions`` only, so batch
and streaming jobs share the same JVM-side, whole-stage-codegen expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Magnus formula constants for the dew point over water (°C).
MAGNUS_A = 17.27
MAGNUS_B = 237.7

# Service weather-id ranges and the condition codes they map to, as
# (lowest id, highest id, code); any other id maps to OTHER_WEATHER_CODE.
WEATHER_ID_RANGES = [
    (200, 299, 95),
    (300, 399, 51),
    (500, 599, 61),
    (600, 699, 71),
    (700, 799, 45),
    (800, 800, 0),
    (801, 899, 3),
]
OTHER_WEATHER_CODE = 0

UNKNOWN_CONDITION = "Unknown"

# Characters of the Unicode White_Space property, matched by Java regex.
_WHITE_SPACE = r"\p{IsWhite_Space}"


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, passes unchanged."""
    return F.nanvl(c, F.lit(None).cast("double"))


def dew_point(temp: Column, rhum: Column) -> Column:
    """Magnus dew point in °C; NULL for missing input, rh <= 0 or a zero denominator."""
    g = F.lit(MAGNUS_A) * temp / (F.lit(MAGNUS_B) + temp) + F.ln(rhum / F.lit(100.0))
    valid = (rhum > 0) & ((F.lit(MAGNUS_B) + temp) != 0)
    return F.when(valid, F.try_divide(F.lit(MAGNUS_B) * g, F.lit(MAGNUS_A) - g))


def weather_id_to_code(weather_id: Column) -> Column:
    """Service weather id to the models' condition code; NULL only for a NULL id."""
    expr = None
    for low, high, code in WEATHER_ID_RANGES:
        cond = weather_id.between(low, high)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return F.when(weather_id.isNull(), F.lit(None).cast("int")).otherwise(expr.otherwise(F.lit(OTHER_WEATHER_CODE)))


def condition_label(df: DataFrame, coco_col: str, codes: DataFrame, out_col: str = "condition") -> DataFrame:
    """Add the label of ``coco`` truncated toward zero, looked up in a code table.

    The code table is a fixed lookup (a few dozen rows); it is broadcast.  A miss or
    a NULL code gives ``Unknown``.
    """
    lookup = codes.select(F.col("code").alias("_cl_code"), F.col("label").alias("_cl_label")).dropDuplicates(["_cl_code"])
    keyed = df.withColumn("_cl_key", F.col(coco_col).try_cast("int"))
    joined = keyed.join(F.broadcast(lookup), keyed["_cl_key"] == lookup["_cl_code"], "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_cl_label"), F.lit(UNKNOWN_CONDITION))).drop(
        "_cl_key", "_cl_code", "_cl_label"
    )


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Hour, day of month, month and weekday (Monday 0 ... Sunday 6) of a timestamp."""
    return {
        "hour": F.hour(ts),
        "day": F.dayofmonth(ts),
        "month": F.month(ts),
        "weekday": F.weekday(ts),
    }


def facet_columns(ts: Column) -> dict[str, Column]:
    """Dashboard filter parts: year, English month name, month number, ISO date."""
    return {
        "year": F.year(ts),
        "month_name": F.date_format(ts, "MMMM"),
        "month": F.month(ts),
        "date": F.to_date(ts),
    }


def parse_iso_time(text: Column) -> Column:
    """ISO text ``yyyy-MM-ddTHH:mm:ss`` (naive, UTC) to a timestamp."""
    return F.to_timestamp(text, "yyyy-MM-dd'T'HH:mm:ss")


def trim_unicode(text: Column) -> Column:
    """Strip leading and trailing Unicode White_Space (tabs, no-break spaces, line breaks)."""
    return F.regexp_replace(text, f"^{_WHITE_SPACE}+|{_WHITE_SPACE}+$", "")


def round_for_report(x: Column, digits: int = 2) -> Column:
    """Half-up rounding for display: predictions to 2 decimals, metrics to 3.

    Written as floor(x * 10^d + 0.5) / 10^d so that every engine agrees on ties.
    """
    scale = 10.0**digits
    return F.floor(x * F.lit(scale) + F.lit(0.5)) / F.lit(scale)
