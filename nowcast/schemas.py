"""Declared schemas of the input tables and the model feature contract.

Every reader uses these; nothing is inferred.  Zone-less Parquet timestamps are
declared as ``timestamp`` and read in the UTC session (see ``nowcast.session``).
"""

from __future__ import annotations

from pyspark.sql import types as T

MEASURES = ["temp", "dwpt", "rhum", "prcp", "wdir", "wspd", "wpgt", "pres", "coco"]
CALENDAR = ["hour", "day", "month", "weekday"]
SPARSE = ["snow", "tsun"]
RAW_MEASURES = ["temp", "dwpt", "rhum", "prcp", "snow", "wdir", "wspd", "wpgt", "pres", "tsun", "coco"]

OBSERVATIONS = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("time", T.TimestampType())]
    + [T.StructField(c, T.DoubleType()) for c in RAW_MEASURES]
    + [T.StructField(c, T.IntegerType()) for c in CALENDAR]
)

CITY_FILES = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("city", T.StringType())])

GAZETTEER = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("population", T.LongType()),
    ]
)

CONDITION_CODES = T.StructType([T.StructField("code", T.IntegerType()), T.StructField("label", T.StringType())])

CURRENT_FETCHES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

LOG_INPUTS = ["current_" + c for c in ["temp", "dwpt", "hum", "prcp", "wdir", "wspd", "wpgt", "pres", "coco"]]
LOG_PREDICTIONS = ["pred_temp", "pred_hum", "pred_pres", "pred_wspd"]
LOG_ACTUALS = ["actual_temp", "actual_hum", "actual_pres", "actual_wspd"]

PREDICTIONS = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("city", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in LOG_INPUTS + LOG_PREDICTIONS]
    + [T.StructField("timestamp", T.StringType())]
)

ACTUAL_UPDATES = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in LOG_ACTUALS]
    + [T.StructField("updated_at", T.TimestampType())]
)

FORECASTS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

SERIES_BLOCKS = T.StructType(
    [
        T.StructField("block_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("utc_offset_seconds", T.IntegerType()),
        T.StructField("start_epoch", T.LongType()),
        T.StructField("end_epoch", T.LongType()),
        T.StructField("step_seconds", T.IntegerType()),
        T.StructField("temperature_2m", T.ArrayType(T.DoubleType())),
        T.StructField("relative_humidity_2m", T.ArrayType(T.DoubleType())),
    ]
)

FORECAST_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("view", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

STATIONS = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
    ]
)

REPORT_MEASURES = ["temp", "rhum", "wspd", "pres"]

STATION_REPORTS = T.StructType(
    [T.StructField("report_id", T.LongType()), T.StructField("station_id", T.LongType()), T.StructField("time", T.TimestampType())]
    + [T.StructField(c, T.DoubleType()) for c in REPORT_MEASURES]
    + [T.StructField("received_at", T.TimestampType())]
)

TABLES = {
    "observations": OBSERVATIONS,
    "city_files": CITY_FILES,
    "gazetteer": GAZETTEER,
    "condition_codes": CONDITION_CODES,
    "current_fetches": CURRENT_FETCHES,
    "predictions": PREDICTIONS,
    "actual_updates": ACTUAL_UPDATES,
    "daily_forecasts": FORECASTS,
    "hourly_forecasts": FORECASTS,
    "series_blocks": SERIES_BLOCKS,
    "forecast_requests": FORECAST_REQUESTS,
    "stations": STATIONS,
    "station_reports": STATION_REPORTS,
}

# The tables that the station history, and what is trained on it, follows from.
HISTORY_TABLES = ("observations", "city_files")

# History table written by ingestion: city first, sparse columns dropped.
HISTORY_COLUMNS = ["city", "source_file", "time"] + MEASURES + CALENDAR

# Next-hour targets: measure -> label column.
TARGETS = {"temp": "target_temp", "rhum": "target_rhum", "pres": "target_pres", "wspd": "target_wspd"}
TRAINING_COLUMNS = ["city", "time"] + MEASURES + CALENDAR + list(TARGETS.values())

TRAINING_SCHEMA = T.StructType(
    [T.StructField("city", T.StringType()), T.StructField("time", T.TimestampType())]
    + [T.StructField(c, T.DoubleType()) for c in MEASURES]
    + [T.StructField(c, T.IntegerType()) for c in CALENDAR]
    + [T.StructField(c, T.DoubleType()) for c in TARGETS.values()]
)

# Feature contract of the deployed models: numeric inputs in this order, then city one-hot.
NUMERIC_FEATURES = MEASURES + CALENDAR
CATEGORICAL_FEATURES = ["city"]

# Feature set of the model-family experiments.
EXPERIMENT_FEATURES = ["temp", "rhum", "pres", "wspd", "wpgt", "hour", "day", "month", "weekday"]

# Ordering used wherever "next row" or "position" within a city is meant: time, then
# the four target measures, then the other measures so that ties are broken the same
# way on every run and layout (cleaned rows are distinct).
ROW_ORDER = ["time", "temp", "rhum", "pres", "wspd", "dwpt", "prcp", "wdir", "wpgt", "coco"]

# Log measure names against the feature names they come from.
LOG_MEASURES = {"temp": "temp", "hum": "rhum", "pres": "pres", "wspd": "wspd"}
