"""Profiling jobs over the raw, city-tagged history (before cleaning)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nowcast import schemas
from nowcast.operators import profile
from nowcast.plans.history import RAW_TAGGED_SQL
from nowcast.sources.observations import ingest_history, raw_tagged
from nowcast.sources.tables import read_table

PROFILE_COLUMNS = ["time", *schemas.RAW_MEASURES, *schemas.CALENDAR]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_tagged(read_table(spark, data_dir, "observations"), read_table(spark, data_dir, "city_files"))


def null_counts_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_counts(_raw(spark, data_dir), PROFILE_COLUMNS, by=["city"])


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_counts(_raw(spark, data_dir), PROFILE_COLUMNS)


def describe_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe(_raw(spark, data_dir), "temp", ["city"])


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.mean_by(_raw(spark, data_dir), "temp", ["city", "hour"], "mean_temp")


def correlation_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir).withColumn("time", F.unix_seconds(F.col("time")).cast("double"))
    return profile.pairwise_correlation(raw, PROFILE_COLUMNS, "city")


def month_coverage(history: DataFrame) -> DataFrame:
    """Share of clock hours with a row per city and month, months without any row included."""
    hours = history.select("city", F.date_trunc("hour", "time").alias("hour")).distinct()
    found = hours.groupBy("city", F.trunc("hour", "month").alias("month")).agg(F.count("*").alias("n"))
    months = found.groupBy("city").agg(
        F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    present = F.coalesce("n", F.lit(0)).cast("long")
    in_month = (24 * F.dayofmonth(F.last_day("month"))).cast("int")
    return months.join(found, ["city", "month"], "left").select(
        "city", "month", present.alias("hours_present"), in_month.alias("hours_in_month"), (present / in_month).alias("share")
    )


def station_coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How complete each station's months are, to pick training windows."""
    return month_coverage(ingest_history(read_table(spark, data_dir, "observations"), read_table(spark, data_dir, "city_files")))


def temperature_trend(spark: SparkSession, data_dir: str, city: str | None = None) -> DataFrame:
    """One city's raw (time, temp) series; by default the first city of the manifest."""
    raw = _raw(spark, data_dir)
    if city is None:
        wanted = read_table(spark, data_dir, "city_files").select(F.min("city")).scalar()
    else:
        wanted = F.lit(city)
    return raw.where(F.col("city") == wanted).select("time", "temp")


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_history(read_table(spark, data_dir, "observations"), read_table(spark, data_dir, "city_files"))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.data_quality(_history(spark, data_dir).drop("source_file"))


def approx_temperature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_quartiles(_history(spark, data_dir), "temp", ["city"])


# ---- check SQL: the same results stated in DuckDB, over views named as the input tables ----


NULL_COUNTS_BY_CITY_SQL = f"WITH raw AS ({RAW_TAGGED_SQL}) " + " UNION ALL ".join(
    f"SELECT city, '{c}' AS \"column\", count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM raw GROUP BY city"
    for c in PROFILE_COLUMNS
)

NULL_COUNTS_SQL = f"WITH raw AS ({RAW_TAGGED_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM raw" for c in PROFILE_COLUMNS
)

DESCRIBE_BY_CITY_SQL = f"""WITH raw AS ({RAW_TAGGED_SQL})
SELECT city, count(temp) AS count, avg(temp) AS mean, stddev_samp(temp) AS std, min(temp) AS min,
       quantile_cont(temp, 0.25) AS q25, quantile_cont(temp, 0.5) AS q50, quantile_cont(temp, 0.75) AS q75, max(temp) AS max
FROM raw GROUP BY city"""

DIURNAL_PROFILE_SQL = f"""WITH raw AS ({RAW_TAGGED_SQL})
SELECT city, hour, count(temp) AS n, avg(temp) AS mean_temp FROM raw GROUP BY city, hour"""

TEMPERATURE_TREND_SQL = f"""WITH raw AS ({RAW_TAGGED_SQL})
SELECT time, temp FROM raw WHERE city = (SELECT min(city) FROM city_files)"""

DATA_QUALITY_REPORT_SQL = f"""WITH raw AS ({RAW_TAGGED_SQL}),
hist AS (SELECT city, time, temp, dwpt, rhum, prcp, wdir, wspd, wpgt, pres, coco, hour, day, month, weekday FROM raw),
d AS (SELECT *, count(*) AS mult FROM hist GROUP BY ALL),
h AS (SELECT city, time, count(*) AS nd, sum(mult) AS rows,
             sum(CASE WHEN temp IS NOT NULL AND (temp < -90 OR temp > 60) THEN mult ELSE 0 END) AS gl
      FROM d GROUP BY city, time)
SELECT city, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(nd) AS BIGINT) AS distinct_rows,
       count(*) FILTER (WHERE nd >= 2) AS conflicting_hours, min(time) AS first_time, max(time) AS last_time,
       CAST(date_diff('hour', date_trunc('hour', min(time)), date_trunc('hour', max(time))) + 1
            - count(DISTINCT date_trunc('hour', time)) AS BIGINT) AS missing_hours,
       CAST(sum(gl) AS BIGINT) AS glitches
FROM h GROUP BY city"""
