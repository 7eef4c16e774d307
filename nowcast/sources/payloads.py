"""Decoders for landed JSON payloads and regular series blocks.

Every decoder is a ``select`` over ``from_json`` with a declared schema, so it runs the
same way on a batch table and on a stream, inside whole-stage codegen.  A payload
that cannot be used is never dropped and never fails the job: it keeps one row with
an ``error`` code and NULL values, which ``split_flagged`` routes to a quarantine.

Parallel arrays are exploded in one pass: a valid payload explodes its zipped arrays,
a flagged payload explodes a one-element array holding a NULL row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nowcast.functions.weather import dew_point, weather_id_to_code
from nowcast.session import output_path, table_exists
from nowcast.sources.tables import read_table

CURRENT_SCHEMA = T.StructType(
    [
        T.StructField(
            "main",
            T.StructType(
                [T.StructField("temp", T.DoubleType()), T.StructField("humidity", T.DoubleType()), T.StructField("pressure", T.DoubleType())]
            ),
        ),
        T.StructField(
            "wind",
            T.StructType([T.StructField("speed", T.DoubleType()), T.StructField("deg", T.DoubleType()), T.StructField("gust", T.DoubleType())]),
        ),
        T.StructField("rain", T.StructType([T.StructField("1h", T.DoubleType())])),
        T.StructField("weather", T.ArrayType(T.StructType([T.StructField("id", T.LongType())]))),
    ]
)

# Variables of the daily and hourly forecast views, in payload order.
DAILY_VARIABLES = [
    "temperature_2m_max",
    "temperature_2m_min",
    "precipitation_sum",
    "windspeed_10m_max",
    "winddirection_10m_dominant",
    "cloudcover_mean",
    "uv_index_max",
]
HOURLY_VARIABLES = [
    "temperature_2m",
    "relative_humidity_2m",
    "dewpoint_2m",
    "apparent_temperature",
    "windspeed_10m",
    "winddirection_10m",
    "precipitation",
    "precipitation_probability",
    "pressure_msl",
    "cloudcover",
    "uv_index",
]

LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("utc_offset_seconds", T.IntegerType()),
        T.StructField("timezone", T.StringType()),
    ]
)

CURRENT_MEASURES = ["temp", "dwpt", "rhum", "prcp", "wdir", "wspd", "wpgt", "pres", "coco"]


def is_json_object(payload: Column) -> Column:
    return F.json_object_keys(payload).isNotNull()


def split_flagged(df: DataFrame, error_col: str = "error") -> tuple[DataFrame, DataFrame]:
    """(decoded rows, quarantined rows) of a decoder's output."""
    return df.where(F.col(error_col).isNull()), df.where(F.col(error_col).isNotNull())


def decode_current(df: DataFrame, payload: str = "payload", wind_factor: float = 1.0, flagged_as: str | None = None) -> DataFrame:
    """Current-conditions payload to the nine model inputs plus ``error``.

    ``main.*`` and the first weather id are required; wind and rain default to 0.
    ``wind_factor`` converts wind units (1.0 passes them through).  Input columns
    other than the payload are kept; with ``flagged_as``, a flagged payload is kept under that name.
    """
    m, w = F.col("_j.main"), F.col("_j.wind")
    error = (
        F.when(F.col("_j").isNull(), F.lit("bad_json"))
        .when(m["temp"].isNull() | m["humidity"].isNull() | m["pressure"].isNull(), F.lit("missing_main"))
        .when(F.get(F.col("_j.weather"), 0)["id"].isNull(), F.lit("missing_weather"))
    )
    parsed = F.when(is_json_object(F.col(payload)), F.from_json(F.col(payload), CURRENT_SCHEMA))
    staged = df.withColumn("_j", parsed).withColumn("error", error)
    ok = F.col("error").isNull()
    temp, rhum = m["temp"], m["humidity"]
    values = {
        "temp": temp,
        "dwpt": dew_point(temp, rhum),
        "rhum": rhum,
        "prcp": F.coalesce(F.col("_j.rain")["1h"], F.lit(0.0)),
        "wdir": F.coalesce(w["deg"], F.lit(0.0)),
        "wspd": F.coalesce(w["speed"], F.lit(0.0)) * F.lit(wind_factor),
        "wpgt": F.coalesce(w["gust"], F.lit(0.0)) * F.lit(wind_factor),
        "pres": m["pressure"],
        "coco": weather_id_to_code(F.get(F.col("_j.weather"), 0)["id"]).cast("double"),
    }
    keep = [c for c in df.columns if c != payload]
    flagged = [F.when(~ok, F.col(payload)).alias(flagged_as)] if flagged_as else []
    return staged.select(*keep, *[F.when(ok, v).cast("double").alias(k) for k, v in values.items()], "error", *flagged)


def decoded_apart(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """One table's distinct payloads, decoded once and written in two parts.

    ``source`` is ``current``, ``daily`` or ``hourly``.  Decoded rows and flagged payloads are in
    folders of their own; the result holds both, told apart by ``flagged``.  Flagged rows
    have the ``payload`` to the last character, so that it can be decoded again after a fix.
    """
    table = "current_fetches" if source == "current" else f"{source}_forecasts"
    landed = read_table(spark, data_dir, table)
    if source == "current":
        # Decoded first, so that removing redeliveries moves a dozen numbers instead of the payload.
        rows = decode_current(landed.select("fetch_id", "city", F.col("fetched_at").alias("time"), "payload"), flagged_as="payload")
        rows = rows.dropDuplicates(["fetch_id"])
    else:
        decode, keep = (decode_daily, ["latitude", "longitude"]) if source == "daily" else (decode_hourly, [])
        rows = decode(landed.dropDuplicates(["fetch_id"]), keep=["fetch_id", *keep, "fetched_at"], flagged_as="payload")
    rows = rows.withColumn("flagged", F.col("error").isNotNull())
    path = output_path(spark, data_dir, "decoded", source, reads=(table,))
    if not table_exists(spark, path):
        rows.write.partitionBy("flagged").mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def first_weather_id(payload: Column) -> Column:
    """Integer id of the first weather element; NULL when absent or not JSON."""
    j = F.from_json(payload, CURRENT_SCHEMA)
    return F.get(j["weather"], 0)["id"].try_cast("int")


def _decode_arrays(
    df: DataFrame,
    view: str,
    variables: Sequence[str],
    keep: Sequence[str],
    payload: str = "payload",
    flagged_as: str | None = None,
) -> DataFrame:
    """Shared decoder for forecast views: one row per element of ``view.time``."""
    schema = T.StructType(
        [
            T.StructField(
                view,
                T.StructType(
                    [T.StructField("time", T.ArrayType(T.StringType()))]
                    + [T.StructField(v, T.ArrayType(T.DoubleType())) for v in variables]
                ),
            )
        ]
    )
    obj = F.from_json(F.col(payload), schema)[view]
    staged = df.select(*keep, F.when(is_json_object(F.col(payload)), obj).alias("_v"), F.col(payload).alias("_raw"))
    arrays = ["time", *variables]
    n = F.size(F.col("_v.time"))
    ragged = F.col("_v.time").isNull()
    for v in variables:
        ragged = ragged | F.col(f"_v.{v}").isNull() | (F.size(F.col(f"_v.{v}")) != n)
    error = F.when(F.col("_v").isNull(), F.lit("bad_json")).when(ragged, F.lit("ragged"))
    flagged = [F.when(F.col("error").isNotNull(), F.col("_raw")).alias(flagged_as)] if flagged_as else []
    keep = [*keep, *([flagged_as] if flagged_as else [])]
    staged = staged.withColumn("error", error).select(*keep[: len(keep) - len(flagged)], *flagged, "error", *[F.col(f"_v.{a}").alias(a) for a in arrays])
    zipped = F.arrays_zip(*[F.col(a) for a in arrays])
    elem_type = staged.select(zipped.alias("z")).schema["z"].dataType
    rows = F.when(F.col("error").isNull(), zipped).otherwise(F.array(F.lit(None).cast(elem_type.elementType)))
    return staged.select(*keep, "error", F.explode(rows).alias("_e")).select(
        *keep, *[F.col("_e")[a].alias(a) for a in arrays], "error"
    )


def decode_daily(df: DataFrame, keep: Sequence[str] = ("fetch_id", "latitude", "longitude"), flagged_as: str | None = None) -> DataFrame:
    """Daily forecast payload to one row per day (``date``), or one flagged row."""
    out = _decode_arrays(df, "daily", DAILY_VARIABLES, list(keep), flagged_as=flagged_as)
    flagged = [flagged_as] if flagged_as else []
    return out.select(*keep, F.try_to_date(F.col("time"), "yyyy-MM-dd").alias("date"), *DAILY_VARIABLES, "error", *flagged)


def decode_hourly(df: DataFrame, keep: Sequence[str] = ("fetch_id",), flagged_as: str | None = None) -> DataFrame:
    """Hourly forecast payload to one row per local hour (``datetime``, ``date``), or one flagged row."""
    out = _decode_arrays(df, "hourly", HOURLY_VARIABLES, list(keep), flagged_as=flagged_as)
    flagged = [flagged_as] if flagged_as else []
    local = F.try_to_timestamp(F.col("time"), F.lit("yyyy-MM-dd'T'HH:mm")).cast("timestamp_ntz")
    return out.select(*keep, local.alias("datetime"), F.to_date(local).alias("date"), *HOURLY_VARIABLES, "error", *flagged)


def expand_series(df: DataFrame) -> DataFrame:
    """Regular series blocks to timestamped rows over [start, end) at their step.

    The expected length is ceil((end - start) / step), or 0 for an empty range; a block
    whose arrays have another length gives one ``length_mismatch`` row.
    """
    span = F.col("end_epoch") - F.col("start_epoch")
    count = F.when(span > 0, F.ceil(span / F.col("step_seconds"))).otherwise(F.lit(0)).cast("long")
    ok = (F.size("temperature_2m") == count) & (F.size("relative_humidity_2m") == count)
    staged = df.withColumn("error", F.when(~ok, F.lit("length_mismatch")))
    zipped = F.arrays_zip(F.col("temperature_2m"), F.col("relative_humidity_2m"))
    elem = T.StructType([T.StructField("temperature_2m", T.DoubleType()), T.StructField("relative_humidity_2m", T.DoubleType())])
    rows = F.when(F.col("error").isNull(), zipped).otherwise(F.array(F.lit(None).cast(elem)))
    exploded = staged.select("block_id", "start_epoch", "step_seconds", "error", F.posexplode(rows).alias("_p", "_e"))
    time = F.when(
        F.col("error").isNull(),
        F.timestamp_seconds(F.col("start_epoch") + F.col("_p") * F.col("step_seconds")),
    )
    return exploded.select(
        "block_id",
        time.alias("time"),
        F.col("_e.temperature_2m").alias("temperature_2m"),
        F.col("_e.relative_humidity_2m").alias("relative_humidity_2m"),
        "error",
    )


def forecast_location(payload: Column) -> Column:
    """Top-level grid latitude, longitude, elevation, UTC offset and time zone (NULLs if not an object)."""
    return F.when(is_json_object(payload), F.from_json(payload, LOCATION_SCHEMA))
