"""History jobs: ingest the exports, clean them and build the labelled training table.

Each job reads the input tables from ``data_dir`` and returns a lazy DataFrame; the
jobs that the contract says write a table write it under the session's checkpoint
folder and return the table read back, which also cuts the lineage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nowcast import schemas
from nowcast.operators import cleaning, labels
from nowcast.session import output_path
from nowcast.sources import exchange
from nowcast.sources.observations import ingest_history, raw_tagged
from nowcast.sources.observations import tag_city as _tag_city
from nowcast.sources.tables import read_table

IMPUTED_MEASURES = [c for c in schemas.MEASURES if c != "wpgt"]
DEDUP_COLUMNS = ["city", "time", *schemas.MEASURES, *schemas.CALENDAR]


def _obs(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "observations"), read_table(spark, data_dir, "city_files")


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, city-tagged history (not written)."""
    return ingest_history(*_obs(spark, data_dir))


def tag_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """source_file, time, temp as exported, and the manifest's city."""
    return _tag_city(*_obs(spark, data_dir)).select("source_file", "time", "temp", "city")


def ingest_observation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed history table and return it read back."""
    from nowcast.session import materialize

    return materialize(spark, history(spark, data_dir), output_path(spark, data_dir, "history", reads=schemas.HISTORY_TABLES))


def fill_gust(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fill_gust(history(spark, data_dir)).select("city", "source_file", "time", "wspd", "wpgt")


def column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact pooled median of every numeric raw column, one row per column."""
    raw = raw_tagged(*_obs(spark, data_dir))
    cols = schemas.RAW_MEASURES + schemas.CALENDAR
    row = cleaning.column_medians(raw, cols)
    return row.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("median")) for c in cols])).alias("m")
    ).select("m.*")


def approx_column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians (1e-4 rank error) for histories too large for exact ranking."""
    return cleaning.approx_column_medians(raw_tagged(*_obs(spark, data_dir)), schemas.MEASURES)


def imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.impute_median(cleaning.fill_gust(history(spark, data_dir)), IMPUTED_MEASURES)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return imputed(spark, data_dir).select("city", "source_file", "time", *schemas.MEASURES)


def deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.deduplicate(imputed(spark, data_dir).select(*DEDUP_COLUMNS))


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicated(spark, data_dir)


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.iqr_bounds(deduplicated(spark, data_dir))


def iqr_bounds_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.iqr_bounds(deduplicated(spark, data_dir), by=["city"])


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_iqr(deduplicated(spark, data_dir))


def filter_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned(spark, data_dir)


def next_hour_target(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = labels.next_hour_targets(cleaned(spark, data_dir), measures=["temp", "rhum", "pres", "wspd"])
    return labelled.select("city", "time", "temp", "target_temp")


def strict_next_hour_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = labels.next_hour_targets(cleaned(spark, data_dir), strict=True)
    return labelled.select("city", "time", *schemas.TARGETS.values())


def training_rows(history_df: DataFrame, store: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Clean and label a typed history; the training table's rows (not written, but see ``clean_history`` for ``store``)."""
    base = history_df.select(*DEDUP_COLUMNS)
    labelled = labels.next_hour_targets(cleaning.clean_history(base, store))
    return labels.drop_unlabelled(labelled).select(*schemas.TRAINING_COLUMNS)


def training_table_path(spark: SparkSession, data_dir: str) -> str:
    return output_path(spark, data_dir, "training_table", reads=schemas.HISTORY_TABLES)


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table (Parquet, and a headed CSV export) and return it read back."""
    from nowcast.session import materialize, table_exists

    distinct_path = output_path(spark, data_dir, "distinct_history", reads=schemas.HISTORY_TABLES)
    rows = training_rows(history(spark, data_dir), lambda distinct: materialize(spark, distinct, distinct_path))
    table = materialize(spark, rows, training_table_path(spark, data_dir))
    csv_path = output_path(spark, data_dir, "training_csv", reads=schemas.HISTORY_TABLES)
    if not table_exists(spark, csv_path):
        exchange.write_csv(table, csv_path)
    return table


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written training table, built first when it is not there yet."""
    from nowcast.session import table_exists

    path = training_table_path(spark, data_dir)
    if not table_exists(spark, path):
        return build_training_table(spark, data_dir)
    return spark.read.schema(schemas.TRAINING_SCHEMA).parquet(path)


def reload_training_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training table as headed CSV and read it back with the declared schema."""
    from nowcast.session import table_exists

    path = output_path(spark, data_dir, "training_csv_roundtrip", reads=schemas.HISTORY_TABLES)
    if not table_exists(spark, path):
        exchange.write_csv(training_table(spark, data_dir), path)
    return exchange.read_csv(spark, path, schemas.TRAINING_SCHEMA)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    t = training_table(spark, data_dir)
    return t.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("n_columns", F.lit(len(t.columns)).cast("int"))


# ---- check SQL: the same results stated in DuckDB, over views named as the input tables ----

_NAN_FREE = ",\n    ".join(f"CASE WHEN isnan(o.{c}) THEN NULL ELSE o.{c} END AS {c}" for c in schemas.RAW_MEASURES)

# Raw history tagged with its manifest city, NaN as NULL.
RAW_TAGGED_SQL = f"""
SELECT c.city, o.source_file, o.time,
    {_NAN_FREE},
    o.hour, o.day, o.month, o.weekday
FROM observations o JOIN city_files c ON o.source_file = c.source_file
"""

_IMPUTED_MEASURES = ", ".join(IMPUTED_MEASURES)
_MED = ", ".join(f"median({c}) AS {c}" for c in IMPUTED_MEASURES)
_FILL = ", ".join(f"coalesce(h.{c}, m.{c}) AS {c}" for c in IMPUTED_MEASURES)

# The cleaning chain: fill gusts, impute medians, deduplicate, cut at the IQR fences.
CLEANING_CTES_SQL = f"""
raw AS ({RAW_TAGGED_SQL}),
gust AS (SELECT * REPLACE (coalesce(wpgt, 0.0) AS wpgt) FROM raw),
med AS (SELECT {_MED} FROM gust),
imputed AS (SELECT h.city, h.source_file, h.time, {_FILL}, h.wpgt, h.hour, h.day, h.month, h.weekday FROM gust h, med m),
dedup AS (SELECT DISTINCT city, time, temp, dwpt, rhum, prcp, wdir, wspd, wpgt, pres, coco, hour, day, month, weekday FROM imputed),
bounds AS (
    SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
    FROM (SELECT quantile_cont(temp, 0.25) AS q1, quantile_cont(temp, 0.75) AS q3 FROM dedup)
),
cleaned AS (SELECT d.* FROM dedup d, bounds b WHERE d.temp BETWEEN b.lower AND b.upper)
"""

TAG_CITY_SQL = """
SELECT o.source_file, o.time, o.temp, c.city
FROM observations o JOIN city_files c ON o.source_file = c.source_file
"""

FILL_GUST_SQL = f"WITH {CLEANING_CTES_SQL} SELECT city, source_file, time, wspd, wpgt FROM gust"

COLUMN_MEDIANS_SQL = "WITH raw AS (" + RAW_TAGGED_SQL + ") " + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST(median({c}) AS DOUBLE) AS median FROM raw" for c in schemas.RAW_MEASURES + schemas.CALENDAR
)

IMPUTE_MEDIAN_SQL = f"""WITH {CLEANING_CTES_SQL}
SELECT city, source_file, time, temp, dwpt, rhum, prcp, wdir, wspd, wpgt, pres, coco FROM imputed"""

DEDUPLICATE_SQL = f"WITH {CLEANING_CTES_SQL} SELECT * FROM dedup"

IQR_BOUNDS_SQL = f"WITH {CLEANING_CTES_SQL} SELECT * FROM bounds"

FILTER_IQR_SQL = f"WITH {CLEANING_CTES_SQL} SELECT * FROM cleaned"

IQR_BOUNDS_BY_CITY_SQL = f"""WITH {CLEANING_CTES_SQL}
SELECT city, n, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM (SELECT city, count(*) AS n, quantile_cont(temp, 0.25) AS q1, quantile_cont(temp, 0.75) AS q3 FROM dedup GROUP BY city)"""

_NEXT = f"OVER (PARTITION BY city ORDER BY {', '.join(schemas.ROW_ORDER)})"

# Labelled training rows: the next row's measures within the city; the last row is dropped.
TRAINING_TABLE_SQL = f"""WITH {CLEANING_CTES_SQL},
labelled AS (
    SELECT *, lead(temp) {_NEXT} AS target_temp, lead(rhum) {_NEXT} AS target_rhum,
           lead(pres) {_NEXT} AS target_pres, lead(wspd) {_NEXT} AS target_wspd
    FROM cleaned
)
SELECT * FROM labelled WHERE target_temp IS NOT NULL"""

TABLE_SHAPE_SQL = f"SELECT count(*) AS n_rows, 19 AS n_columns FROM ({TRAINING_TABLE_SQL})"

NEXT_HOUR_TARGET_SQL = f"""WITH {CLEANING_CTES_SQL}
SELECT city, time, temp, lead(temp) {_NEXT} AS target_temp FROM cleaned"""

STRICT_NEXT_HOUR_TARGETS_SQL = f"""WITH {CLEANING_CTES_SQL},
n AS (SELECT *, lead(time) {_NEXT} AS nt, lead(temp) {_NEXT} AS t1, lead(rhum) {_NEXT} AS r1,
             lead(pres) {_NEXT} AS p1, lead(wspd) {_NEXT} AS w1 FROM cleaned)
SELECT city, time,
       CASE WHEN nt = time + INTERVAL 1 HOUR THEN t1 END AS target_temp,
       CASE WHEN nt = time + INTERVAL 1 HOUR THEN r1 END AS target_rhum,
       CASE WHEN nt = time + INTERVAL 1 HOUR THEN p1 END AS target_pres,
       CASE WHEN nt = time + INTERVAL 1 HOUR THEN w1 END AS target_wspd
FROM n"""

RELOAD_TRAINING_CSV_SQL = TRAINING_TABLE_SQL
