"""Forecasts against what stations observed later, own predictions against forecasts, and inputs against the training table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nowcast import schemas
from nowcast.functions.weather import nan_to_null
from nowcast.operators import lookup, metrics
from nowcast.plans.history import training_table
from nowcast.plans.ledger import distinct_predictions, merged_log
from nowcast.sources import payloads
from nowcast.sources.tables import read_table

#: Measure, its column in station reports, and the forecast variable that foretells it.
FORECAST_MEASURES = {"temp": "temperature_2m", "rhum": "relative_humidity_2m", "pres": "pressure_msl", "wspd": "windspeed_10m"}
HOUR = "INTERVAL 1 HOUR"


def local_hour(time: Column, offset: Column) -> Column:
    """The clock hour at a place whose time is ``offset`` seconds ahead of UTC, without a zone."""
    return F.date_trunc("hour", F.timestamp_micros(F.unix_micros(time) + offset.cast("long") * 1_000_000)).cast("timestamp_ntz")


def forecast_hours(forecasts: DataFrame) -> DataFrame:
    """Decoded hours of usable hourly forecasts, with place, ``fetched_at`` and the place's ``offset`` from UTC."""
    offset = payloads.forecast_location(F.col("payload"))["utc_offset_seconds"].alias("offset")
    keep = ["fetch_id", "latitude", "longitude", "fetched_at", "offset"]
    landed = forecasts.select("*", offset)
    return payloads.decode_hourly(landed, keep=keep).where("error IS NULL").select(*keep, "datetime", *FORECAST_MEASURES.values())


def valid_reports(reports: DataFrame) -> DataFrame:
    """The report that counts for each station and time: the one received last."""
    last = F.max_by(F.struct(*schemas.REPORT_MEASURES), F.struct("received_at", "report_id"))
    return reports.groupBy("station_id", "time").agg(last.alias("_r")).select("station_id", "time", "_r.*")


def forecast_skill(forecasts: DataFrame, stations: DataFrame, reports: DataFrame) -> DataFrame:
    """Error of hourly forecasts by hours of lead and measure, over all pairs of forecast and later report.

    A forecast hour begins at some instant of UTC and covers parts of at most two clock hours
    there, so pairs are found by place and clock hour, whatever offset the place has.
    """
    begins = F.unix_micros(F.col("datetime").cast("timestamp")) - F.col("offset").cast("long") * 1_000_000
    hours = forecast_hours(forecasts).where("offset IS NOT NULL").withColumn("begins", F.timestamp_micros(begins))
    first = F.date_trunc("hour", "begins")
    hours = hours.withColumn("clock_hour", F.explode(F.array_distinct(F.array(first, F.date_trunc("hour", F.col("begins") + F.expr(HOUR) - F.expr("INTERVAL 1 MICROSECOND"))))))
    seen = valid_reports(reports).join(stations.select("station_id", "latitude", "longitude"), "station_id")
    seen = seen.withColumn("clock_hour", F.date_trunc("hour", "time"))
    pairs = hours.join(seen, ["latitude", "longitude", "clock_hour"]).where(
        (F.col("time") >= F.col("begins")) & (F.col("time") < F.col("begins") + F.expr(HOUR)) & (F.col("time") > F.col("fetched_at"))
    )
    lead = F.floor((F.unix_micros("time") - F.unix_micros("fetched_at")) / 3_600_000_000).cast("int")
    values = [nan_to_null(F.col(c)).alias(c) for c in [*FORECAST_MEASURES, *FORECAST_MEASURES.values()]]
    compared = {measure: (variable, measure) for measure, variable in FORECAST_MEASURES.items()}
    long = metrics.long_pairs(pairs.select(lead.alias("lead_hours"), *values), ["lead_hours"], compared, name="measure")
    return metrics.accuracy(long, ["lead_hours", "measure"])


def forecast_vs_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill of all landed hourly forecasts by lead time."""
    forecasts = read_table(spark, data_dir, "hourly_forecasts").dropDuplicates(["fetch_id"])
    return forecast_skill(forecasts, read_table(spark, data_dir, "stations"), read_table(spark, data_dir, "station_reports"))


def compare_with_forecasts(log: DataFrame, gazetteer: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Errors of the service's next-hour predictions and of the forecast at hand for the same hour, over the same rows.

    Each prediction first chooses its forecast by place and time; only chosen payloads are decoded.
    """
    targets = {"temp": "temperature_2m", "hum": "relative_humidity_2m", "pres": "pressure_msl"}
    placed = lookup.geocode(log, gazetteer).where("found")
    chosen = lookup.latest_forecast(placed, forecasts, time_col="timestamp").where("fetch_id IS NOT NULL")
    wanted = forecasts.join(chosen.select("fetch_id").distinct(), "fetch_id", "left_semi").dropDuplicates(["fetch_id"])
    hours = forecast_hours(wanted).select("fetch_id", "offset", "datetime", *targets.values())
    offsets = hours.where("offset IS NOT NULL").select("fetch_id", "offset").distinct()
    due = chosen.join(offsets, "fetch_id").withColumn("datetime", local_hour(F.col("timestamp") + F.expr(HOUR), F.col("offset")))
    both = due.drop("offset").join(hours.drop("offset"), ["fetch_id", "datetime"])
    values = [
        F.struct(F.lit(t).alias("target"), *[nan_to_null(F.col(c)).alias(k) for k, c in (("own", f"pred_{t}"), ("forecast", v), ("actual", f"actual_{t}"))])
        for t, v in targets.items()
    ]
    rows = both.select(F.explode(F.array(*values)).alias("v")).select("v.*").dropna()
    rmse = [F.sqrt(F.avg(F.pow(F.col(c) - F.col("actual"), 2))).alias(f"{c}_rmse") for c in ("own", "forecast")]
    found = rows.groupBy("target").agg(F.count("*").alias("n"), *rmse)
    every = log.sparkSession.createDataFrame([(t,) for t in targets], "target string")
    return every.join(found, "target", "left").select("target", F.coalesce("n", F.lit(0)).alias("n"), "own_rmse", "forecast_rmse")


def nowcast_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the logged predictions beat the landed hourly forecasts."""
    tables = (read_table(spark, data_dir, name) for name in ("gazetteer", "hourly_forecasts"))
    return compare_with_forecasts(merged_log(spark, data_dir), *tables)


def _moments(rows: DataFrame, columns: dict[str, str], side: str) -> DataFrame:
    """Count, mean, standard deviation and whether values differ, for each city and feature; one aggregation over the rows."""
    aggregates = []
    for feature, column in columns.items():
        x = nan_to_null(F.col(column).cast("double"))
        parts = F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"), (F.max(x) > F.min(x)).alias("varies")
        aggregates.append(F.struct(F.lit(feature).alias("feature"), *parts).alias(f"_{feature}"))
    long = rows.groupBy("city").agg(*aggregates).select("city", F.explode(F.array(*[f"_{f}" for f in columns])).alias("m"))
    return long.select("city", "m.feature", *[F.col(f"m.{c}").alias(f"{side}_{c}") for c in ("n", "mean", "std", "varies")])


def input_shift(training: DataFrame, live: DataFrame) -> DataFrame:
    """How far each logged input lies from the training values of its city, in their standard deviations."""
    logged = dict(zip(schemas.MEASURES, schemas.LOG_INPUTS))
    sides = _moments(training, {c: c for c in logged}, "train"), _moments(live, logged, "live")
    shift = F.when(F.col("train_varies"), F.try_divide(F.col("live_mean") - F.col("train_mean"), F.col("train_std")))
    counts = {f"{side}_n": F.coalesce(f"{side}_n", F.lit(0)) for side in ("train", "live")}
    return (
        sides[0].join(sides[1], ["city", "feature"], "full")
        .withColumns({**counts, "shift": shift})
        .select("city", "feature", *[f"{side}_{c}" for side in ("train", "live") for c in ("n", "mean", "std")], "shift")
    )


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged inputs beside the training table, by city and feature."""
    return input_shift(training_table(spark, data_dir), distinct_predictions(spark, data_dir))
