"""Prediction-log jobs: merge delayed actuals, reconcile with station history, measure
realised accuracy and serve the dashboard.

The log is append-only.  ``predictions`` holds what was predicted (replays are
identical rows) and ``actual_updates`` holds every recorded outcome; the merged
19-column log is a join of the latest update per id onto the distinct predictions.
Both sides are keyed by id, so the join reuses the partitioning of the two
de-duplications instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nowcast import schemas
from nowcast.functions.weather import (
    calendar_columns,
    condition_label,
    dew_point as dew_point_expr,
    facet_columns,
    parse_iso_time,
    weather_id_to_code as weather_code_expr,
)
from nowcast.operators import metrics
from nowcast.operators.asof import asof_backward
from nowcast.operators.ordering import join_small, position_within
from nowcast.session import output_path
from nowcast.sources import payloads
from nowcast.sources.observations import ingest_history
from nowcast.sources.tables import read_table

MEASURE_PAIRS = {m: (f"pred_{m}", f"actual_{m}") for m in schemas.LOG_MEASURES}
ALL = "All"


def distinct_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per prediction id, issue time parsed (replayed rows are identical)."""
    return read_table(spark, data_dir, "predictions").dropDuplicates(["id"]).withColumn("issued_at", parse_iso_time(F.col("timestamp")))


def latest_updates(updates: DataFrame) -> DataFrame:
    """The latest recorded actuals per id (last write wins)."""
    latest = F.max_by(F.struct(*schemas.LOG_ACTUALS, "updated_at"), F.col("updated_at"))
    return updates.groupBy("id").agg(latest.alias("_u")).select("id", "_u.*")


def merge_actuals(predictions: DataFrame, updates: DataFrame) -> DataFrame:
    """Distinct predictions with their latest actuals; pending ones have NULL actuals."""
    merged = predictions.join(latest_updates(updates), on="id", how="left")
    return merged.select(
        "id",
        "city",
        *schemas.LOG_INPUTS,
        *schemas.LOG_PREDICTIONS,
        *schemas.LOG_ACTUALS,
        F.col("issued_at").alias("timestamp"),
        "updated_at",
    )


def apply_actual_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged log as a table and return it read back.

    Actuals that streams have recorded can be merged with ``merge_actuals`` in the same way;
    see ``nowcast.streaming.jobs.streamed_updates``.
    """
    merged = merge_actuals(distinct_predictions(spark, data_dir), read_table(spark, data_dir, "actual_updates"))
    from nowcast.session import materialize

    return materialize(spark, merged, output_path(spark, data_dir, "prediction_log", reads=("predictions", "actual_updates")))


def merged_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_actuals(distinct_predictions(spark, data_dir), read_table(spark, data_dir, "actual_updates"))


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    long = metrics.long_pairs(merged_log(spark, data_dir), ["id", "city", "timestamp"], MEASURE_PAIRS, name="measure")
    return long


def orphan_actual_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    per_id = read_table(spark, data_dir, "actual_updates").groupBy("id").agg(
        F.count(F.lit(1)).alias("n"), F.min("updated_at").alias("first_update"), F.max("updated_at").alias("last_update")
    )
    ids = read_table(spark, data_dir, "predictions").select("id").distinct()
    return per_id.join(ids, on="id", how="left_anti")


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    long = metrics.long_pairs(merged_log(spark, data_dir), [], MEASURE_PAIRS)
    return metrics.accuracy(long, ["target"])


def prediction_accuracy_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    long = metrics.long_pairs(merged_log(spark, data_dir), ["city"], MEASURE_PAIRS)
    return metrics.accuracy(long, ["city", "target"])


# ---- dashboard -----------------------------------------------------------------------

DASHBOARD_COLUMNS = ["id", "city", "timestamp", *schemas.LOG_INPUTS, *schemas.LOG_PREDICTIONS, *schemas.LOG_ACTUALS]


def filter_log(log: DataFrame, city: str = ALL, year: str | int = ALL, month: str = ALL, date: str = ALL) -> DataFrame:
    """AND of the active filters; ``'All'`` turns a filter off."""
    parts = facet_columns(F.col("timestamp"))
    cond = F.lit(True)
    if city != ALL:
        cond = cond & (F.col("city") == F.lit(city))
    if str(year) != ALL:
        cond = cond & (parts["year"] == F.lit(int(year)))
    if month != ALL:
        cond = cond & (parts["month_name"] == F.lit(month))
    if date != ALL:
        cond = cond & (F.date_format(F.col("timestamp"), "yyyy-MM-dd") == F.lit(str(date)))
    return log.where(cond)


def newest_first(df: DataFrame) -> DataFrame:
    """``position`` 1.. by timestamp descending then id descending, without a global window.

    Rows are ranked inside day buckets (newest day first) and offset by the counts of
    newer days, so no task holds the whole log.
    """
    keyed = df.withColumn("_neg_day", -F.unix_date(F.to_date("timestamp"))).withColumn("_neg_ts", -F.unix_micros("timestamp")).withColumn("_neg_id", -F.col("id"))
    ranked = position_within(keyed, [], ["_neg_ts", "_neg_id"], F.col("_neg_day"), out="position")
    return ranked.withColumn("position", F.col("position").cast("int")).drop("_neg_day", "_neg_ts", "_neg_id")


def _prefilter_predictions(predictions: DataFrame, city: str, year, date: str) -> DataFrame:
    """Filters that may run before de-duplication (copies of an id are identical rows),
    written so Parquet can apply them in the scan: city equality and ISO-text prefixes."""
    cond = F.lit(True)
    if city != ALL:
        cond = cond & (F.col("city") == F.lit(city))
    if str(year) != ALL:
        cond = cond & F.col("timestamp").startswith(f"{int(year):04d}-")
    if date != ALL:
        cond = cond & F.col("timestamp").startswith(f"{date}T")
    return predictions.where(cond)


def prediction_dashboard(
    spark: SparkSession, data_dir: str, city: str = ALL, year: str | int = ALL, month: str = ALL, date: str = ALL
) -> DataFrame:
    raw = _prefilter_predictions(read_table(spark, data_dir, "predictions"), city, year, date)
    p = raw.dropDuplicates(["id"]).withColumn("issued_at", parse_iso_time(F.col("timestamp")))
    log = merge_actuals(p, read_table(spark, data_dir, "actual_updates"))
    filtered = filter_log(log, city, year, month, date).select(*DASHBOARD_COLUMNS)
    return newest_first(filtered).select("position", *DASHBOARD_COLUMNS)


def dashboard_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct years, month names, dates and cities of the log, each in display order."""
    log = read_table(spark, data_dir, "predictions").select("city", parse_iso_time(F.col("timestamp")).alias("ts"))
    rows = log.select(
        F.explode(
            F.array(
                F.struct(F.lit("year").alias("facet"), F.year("ts").cast("string").alias("value"), F.lpad((F.lit(9999) - F.year("ts")).cast("string"), 4, "0").alias("_k")),
                F.struct(F.lit("month").alias("facet"), F.date_format("ts", "MMMM").alias("value"), F.lpad(F.month("ts").cast("string"), 2, "0").alias("_k")),
                F.struct(F.lit("date").alias("facet"), F.date_format("ts", "yyyy-MM-dd").alias("value"), F.lit(None).cast("string").alias("_k")),
                F.struct(F.lit("city").alias("facet"), F.col("city").alias("value"), F.lit(None).cast("string").alias("_k")),
            )
        ).alias("f")
    ).select("f.*").where(F.col("value").isNotNull())
    distinct = rows.groupBy("facet", "value").agg(F.min("_k").alias("_k"))
    # Facet value sets are small (years, months, days, stations): one window per facet.
    w = Window.partitionBy("facet").orderBy(
        F.when(F.col("facet") == "date", F.col("value")).desc_nulls_last(),
        F.col("_k").asc_nulls_last(),
        F.when(F.col("facet") == "city", F.col("value")),
    )
    return distinct.select("facet", "value", F.row_number().over(w).alias("position"))


# ---- log-level functions ---------------------------------------------------------------


def facet_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    p = distinct_predictions(spark, data_dir)
    parts = facet_columns(F.col("issued_at"))
    return p.select("id", "issued_at", *[v.alias(k) for k, v in parts.items()])


def dew_point(spark: SparkSession, data_dir: str) -> DataFrame:
    p = distinct_predictions(spark, data_dir)
    return p.select("id", "current_temp", "current_hum", dew_point_expr(F.col("current_temp"), F.col("current_hum")).alias("dew_point"))


def prediction_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested reply record of each logged prediction, as JSON text."""
    p = condition_label(distinct_predictions(spark, data_dir), "current_coco", read_table(spark, data_dir, "condition_codes"))
    current = F.struct(
        *[F.col(f"current_{src}").alias(dst) for src, dst in zip(["temp", "dwpt", "hum", "prcp", "wdir", "wspd", "wpgt", "pres", "coco"], schemas.MEASURES)]
    )
    predicted = F.struct(
        F.col("pred_temp").alias("temperature"),
        F.col("pred_hum").alias("humidity"),
        F.col("pred_pres").alias("pressure"),
        F.col("pred_wspd").alias("wind_speed"),
        F.col("condition"),
    )
    record = F.to_json(F.struct(F.col("city"), current.alias("current_weather"), predicted.alias("predicted")), {"ignoreNullFields": "false"})
    return p.select("id", record.alias("record"))


def feature_rows_from_log(p: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Model feature rows rebuilt from logged inputs, in the feature contract's order
    (``carry`` names extra log columns to keep at the end)."""
    srcs = ["temp", "dwpt", "hum", "prcp", "wdir", "wspd", "wpgt", "pres", "coco"]
    feats = {dst: F.coalesce(F.col(f"current_{src}"), F.lit(1.0 if dst == "coco" else 0.0)) for src, dst in zip(srcs, schemas.MEASURES)}
    cal = calendar_columns(F.col("issued_at"))
    return p.select("id", *[v.alias(k) for k, v in feats.items()], *[v.alias(k) for k, v in cal.items()], "city", *carry)


def log_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_rows_from_log(distinct_predictions(spark, data_dir))


def _distinct_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "current_fetches").dropDuplicates(["fetch_id"])


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _distinct_fetches(spark, data_dir)
    return f.select("fetch_id", *[v.alias(k) for k, v in calendar_columns(F.col("fetched_at")).items()])


def weather_id_to_code(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _distinct_fetches(spark, data_dir).select("fetch_id", payloads.first_weather_id(F.col("payload")).alias("weather_id"))
    return f.select("fetch_id", "weather_id", weather_code_expr(F.col("weather_id")).alias("code"))


def decode_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded current conditions, one row per fetch id; flagged payloads are written apart."""
    return payloads.decoded_apart(spark, data_dir, "current").drop("payload", "flagged")


def condition_label_table(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = ingest_history(read_table(spark, data_dir, "observations"), read_table(spark, data_dir, "city_files"))
    labelled = condition_label(hist.select("city", "time", "coco"), "coco", read_table(spark, data_dir, "condition_codes"))
    return labelled.select("city", "time", "coco", "condition")


# ---- reconciliation with the station history --------------------------------------------


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_history(read_table(spark, data_dir, "observations"), read_table(spark, data_dir, "city_files"))


def current_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest observation of the prediction's city at or before its issue time."""
    p = distinct_predictions(spark, data_dir).select("id", "city", "issued_at")
    obs = _history(spark, data_dir).select("city", "time", "temp", "rhum", "pres", "wspd")
    m = asof_backward(p, obs, ["city"], "issued_at", "time", ["temp", "rhum", "pres", "wspd"], out="_m")
    return m.select("id", "issued_at", F.col("_m.time").alias("observed_at"), *[F.col(f"_m.{c}").alias(c) for c in ["temp", "rhum", "pres", "wspd"]])


def reconcile(predictions: DataFrame, history: DataFrame) -> DataFrame:
    """Latest same-city observation in (issued_at, issued_at + 1 hour]; NULLs when none."""
    p = predictions.select("id", "city", "issued_at").withColumn("_due", F.col("issued_at") + F.expr("INTERVAL 1 HOUR"))
    obs = history.select("city", "time", "temp", "rhum", "pres", "wspd")
    m = asof_backward(p, obs, ["city"], "_due", "time", ["temp", "rhum", "pres", "wspd"], out="_m")
    hit = F.col("_m.time") > F.col("issued_at")
    return m.select(
        "id",
        "city",
        "issued_at",
        F.when(hit, F.col("_m.time")).alias("observed_at"),
        *[F.when(hit, F.col(f"_m.{src}")).alias(dst) for src, dst in zip(["temp", "rhum", "pres", "wspd"], schemas.LOG_ACTUALS)],
    )


def _append_updates(spark: SparkSession, data_dir: str, rows: DataFrame, updated_at) -> str:
    """Append reconciled actuals to the job's actual-updates table (idempotent per id)."""
    path = output_path(spark, data_dir, "reconciled_updates", reads=("predictions", *schemas.HISTORY_TABLES))
    new = rows.where(F.col("observed_at").isNotNull()).select("id", *schemas.LOG_ACTUALS, updated_at.alias("updated_at"))
    from nowcast.session import table_exists

    if table_exists(spark, path):
        seen = spark.read.schema(new.schema).parquet(path).select("id")
        new = new.join(seen, on="id", how="left_anti")
    new.write.mode("append").parquet(path)
    return path


def reconcile_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = reconcile(distinct_predictions(spark, data_dir), _history(spark, data_dir))
    from nowcast.session import materialize

    out = materialize(spark, rows, output_path(spark, data_dir, "reconciled", reads=("predictions", *schemas.HISTORY_TABLES)))
    _append_updates(spark, data_dir, out, F.col("observed_at"))
    return out


def recover_pending_actuals(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Predictions past due (issued_at + 1 hour <= cutoff) with no recorded update,
    reconciled from the station history.  The default cutoff is the latest recorded update.
    """
    updates = read_table(spark, data_dir, "actual_updates")
    cut = updates.select(F.max("updated_at")).scalar() if cutoff is None else F.lit(cutoff).cast("timestamp")
    p = distinct_predictions(spark, data_dir)
    pending = p.join(updates.select("id").distinct(), on="id", how="left_anti").where(
        F.col("issued_at") + F.expr("INTERVAL 1 HOUR") <= cut
    )
    rows = reconcile(pending, _history(spark, data_dir))
    from nowcast.session import materialize

    token = "latest-update" if cutoff is None else str(cutoff).replace(" ", "T").replace(":", "-")
    out = materialize(spark, rows, output_path(spark, data_dir, "recovered", token, reads=("predictions", "actual_updates", *schemas.HISTORY_TABLES)))
    _append_updates(spark, data_dir, out, F.col("observed_at"))
    return out


def complete_log(merged: DataFrame, history: DataFrame) -> DataFrame:
    """The merged log with actuals for every prediction that has any: recorded, else recovered from ``history``.

    ``actual_source`` tells which; values of the two are never mixed in one row.
    """
    pending = merged.where("updated_at IS NULL").select("id", "city", F.col("timestamp").alias("issued_at"))
    recovered = reconcile(pending, history).where("observed_at IS NOT NULL")
    recovered = recovered.select("id", "observed_at", *[F.col(c).alias(f"_{c}") for c in schemas.LOG_ACTUALS])
    recorded = F.col("updated_at").isNotNull()
    source = F.when(recorded, "recorded").when(F.col("observed_at").isNotNull(), "recovered").otherwise("pending")
    return merged.join(recovered, "id", "left").select(
        "id",
        "city",
        *schemas.LOG_INPUTS,
        *schemas.LOG_PREDICTIONS,
        *[F.when(recorded, F.col(c)).otherwise(F.col(f"_{c}")).alias(c) for c in schemas.LOG_ACTUALS],
        F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss").alias("timestamp"),
        source.alias("actual_source"),
    )


def complete_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged prediction with what was observed an hour later, however it became known."""
    return complete_log(apply_actual_updates(spark, data_dir), _history(spark, data_dir))


def model_drift_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly realised error per target, to decide when to retrain."""
    log = apply_actual_updates(spark, data_dir).withColumn("week", F.date_trunc("week", "timestamp").cast("date"))
    return metrics.accuracy(metrics.long_pairs(log, ["week"], MEASURE_PAIRS), ["week", "target"]).select("week", "target", "n", "rmse")


# ---- check SQL: the same results stated in DuckDB, over views named as the input tables ----

_PRED_COLS = ", ".join(["p.city", *[f"p.{c}" for c in schemas.LOG_INPUTS + schemas.LOG_PREDICTIONS]])

DISTINCT_PREDICTIONS_SQL = """
SELECT DISTINCT ON (id) *, strptime("timestamp", '%Y-%m-%dT%H:%M:%S') AS issued_at FROM predictions ORDER BY id
"""

MERGED_LOG_SQL = f"""
WITH p AS ({DISTINCT_PREDICTIONS_SQL}),
u AS (SELECT id, arg_max(struct_pack(actual_temp, actual_hum, actual_pres, actual_wspd, updated_at), updated_at) AS s
      FROM actual_updates GROUP BY id)
SELECT p.id, {_PRED_COLS},
       u.s.actual_temp AS actual_temp, u.s.actual_hum AS actual_hum, u.s.actual_pres AS actual_pres, u.s.actual_wspd AS actual_wspd,
       p.issued_at AS "timestamp", u.s.updated_at AS updated_at
FROM p LEFT JOIN u ON p.id = u.id
"""

APPLY_ACTUAL_UPDATES_SQL = MERGED_LOG_SQL

PREDICTED_VS_ACTUAL_SQL = f"WITH m AS ({MERGED_LOG_SQL}) " + " UNION ALL ".join(
    f"SELECT id, city, \"timestamp\", '{k}' AS measure, pred_{k} AS predicted, actual_{k} AS actual FROM m" for k in schemas.LOG_MEASURES
)

ORPHAN_ACTUAL_UPDATES_SQL = """
SELECT id, count(*) AS n, min(updated_at) AS first_update, max(updated_at) AS last_update
FROM actual_updates WHERE id NOT IN (SELECT id FROM predictions) GROUP BY id
"""

_LONG = f"WITH m AS ({MERGED_LOG_SQL}), l AS (" + " UNION ALL ".join(
    f"SELECT city, '{k}' AS target, pred_{k} AS p, actual_{k} AS a FROM m" for k in schemas.LOG_MEASURES
) + ") "

_ACC = """count(*) AS n, sqrt(avg((a - p) * (a - p))) AS rmse,
       CASE WHEN regr_syy(a, p) > 0 THEN 1 - sum((a - p) * (a - p)) / regr_syy(a, p) END AS r2"""

PREDICTION_ACCURACY_SQL = _LONG + f"SELECT target, {_ACC} FROM l WHERE a IS NOT NULL AND p IS NOT NULL GROUP BY target"

PREDICTION_ACCURACY_BY_CITY_SQL = _LONG + f"SELECT city, target, {_ACC} FROM l WHERE a IS NOT NULL AND p IS NOT NULL GROUP BY city, target"

PREDICTION_DASHBOARD_SQL = f"""WITH m AS ({MERGED_LOG_SQL})
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, id DESC) AS INTEGER) AS position,
       id, city, "timestamp", {", ".join(schemas.LOG_INPUTS + schemas.LOG_PREDICTIONS + schemas.LOG_ACTUALS)}
FROM m"""

DASHBOARD_FACETS_SQL = """
WITH t AS (SELECT city, strptime("timestamp", '%Y-%m-%dT%H:%M:%S') AS ts FROM predictions),
y AS (SELECT DISTINCT year(ts) AS v FROM t),
mo AS (SELECT DISTINCT month(ts) AS m, strftime(ts, '%B') AS v FROM t),
d AS (SELECT DISTINCT strftime(ts, '%Y-%m-%d') AS v FROM t),
c AS (SELECT DISTINCT city AS v FROM t)
SELECT 'year' AS facet, CAST(v AS VARCHAR) AS value, CAST(row_number() OVER (ORDER BY v DESC) AS INTEGER) AS position FROM y
UNION ALL SELECT 'month', v, CAST(row_number() OVER (ORDER BY m) AS INTEGER) FROM mo
UNION ALL SELECT 'date', v, CAST(row_number() OVER (ORDER BY v DESC) AS INTEGER) FROM d
UNION ALL SELECT 'city', v, CAST(row_number() OVER (ORDER BY v) AS INTEGER) FROM c
"""

FACET_PARTS_SQL = f"""WITH p AS ({DISTINCT_PREDICTIONS_SQL})
SELECT id, issued_at, year(issued_at) AS year, strftime(issued_at, '%B') AS month_name, month(issued_at) AS month,
       CAST(issued_at AS DATE) AS date FROM p"""

DEW_POINT_SQL = f"""WITH p AS ({DISTINCT_PREDICTIONS_SQL}),
g AS (SELECT id, current_temp, current_hum,
             CASE WHEN current_hum > 0 AND 237.7 + current_temp <> 0
                  THEN 17.27 * current_temp / (237.7 + current_temp) + ln(current_hum / 100.0) END AS g FROM p)
SELECT id, current_temp, current_hum, CASE WHEN 17.27 - g <> 0 THEN 237.7 * g / (17.27 - g) END AS dew_point FROM g"""

LOG_FEATURE_ROWS_SQL = f"""WITH p AS ({DISTINCT_PREDICTIONS_SQL})
SELECT id, coalesce(current_temp, 0.0) AS temp, coalesce(current_dwpt, 0.0) AS dwpt, coalesce(current_hum, 0.0) AS rhum,
       coalesce(current_prcp, 0.0) AS prcp, coalesce(current_wdir, 0.0) AS wdir, coalesce(current_wspd, 0.0) AS wspd,
       coalesce(current_wpgt, 0.0) AS wpgt, coalesce(current_pres, 0.0) AS pres, coalesce(current_coco, 1.0) AS coco,
       CAST(hour(issued_at) AS INTEGER) AS hour, CAST(day(issued_at) AS INTEGER) AS day, CAST(month(issued_at) AS INTEGER) AS month,
       CAST(isodow(issued_at) - 1 AS INTEGER) AS weekday, city
FROM p"""

CALENDAR_FEATURES_SQL = """
SELECT DISTINCT fetch_id, CAST(hour(fetched_at) AS INTEGER) AS hour, CAST(day(fetched_at) AS INTEGER) AS day,
       CAST(month(fetched_at) AS INTEGER) AS month, CAST(isodow(fetched_at) - 1 AS INTEGER) AS weekday
FROM current_fetches
"""

WEATHER_ID_TO_CODE_SQL = """
WITH f AS (SELECT DISTINCT fetch_id,
                  CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                       THEN TRY_CAST(json_extract(payload, '$.weather[0].id') AS INTEGER) END AS weather_id
           FROM current_fetches)
SELECT fetch_id, weather_id,
       CASE WHEN weather_id IS NULL THEN NULL
            WHEN weather_id BETWEEN 200 AND 299 THEN 95 WHEN weather_id BETWEEN 300 AND 399 THEN 51
            WHEN weather_id BETWEEN 500 AND 599 THEN 61 WHEN weather_id BETWEEN 600 AND 699 THEN 71
            WHEN weather_id BETWEEN 700 AND 799 THEN 45 WHEN weather_id = 800 THEN 0
            WHEN weather_id BETWEEN 801 AND 899 THEN 3 ELSE 0 END AS code
FROM f
"""

CONDITION_LABEL_SQL = """
SELECT c.city, o.time, CASE WHEN isnan(o.coco) THEN NULL ELSE o.coco END AS coco, coalesce(k.label, 'Unknown') AS condition
FROM observations o JOIN city_files c ON o.source_file = c.source_file
LEFT JOIN condition_codes k ON k.code = TRY_CAST(trunc(CASE WHEN isnan(o.coco) THEN NULL ELSE o.coco END) AS INTEGER)
"""

# DuckDB evaluates both CASE branches, so JSON functions read a payload made safe first.
_J = "CASE WHEN obj THEN TRY_CAST(json_extract(safe, '{path}') AS DOUBLE) END"

DECODE_CURRENT_SQL = f"""
WITH f AS (SELECT DISTINCT ON (fetch_id) fetch_id, city, fetched_at AS time, payload FROM current_fetches ORDER BY fetch_id),
j0 AS (SELECT *, coalesce(json_valid(payload), false) AS valid FROM f),
j AS (SELECT *, CASE WHEN valid THEN payload ELSE '{{}}' END AS safe,
             valid AND json_type(CASE WHEN valid THEN payload ELSE '{{}}' END) = 'OBJECT' AS obj FROM j0),
v AS (
    SELECT fetch_id, city, time, obj,
           {_J.format(path="$.main.temp")} AS t, {_J.format(path="$.main.humidity")} AS h, {_J.format(path="$.main.pressure")} AS p,
           {_J.format(path="$.wind.speed")} AS ws, {_J.format(path="$.wind.gust")} AS wg, {_J.format(path="$.wind.deg")} AS wd,
           {_J.format(path="$.rain.1h")} AS r,
           CASE WHEN obj THEN TRY_CAST(json_extract(safe, '$.weather[0].id') AS BIGINT) END AS wid
    FROM j
),
e AS (
    SELECT *, CASE WHEN NOT obj THEN 'bad_json'
                   WHEN t IS NULL OR h IS NULL OR p IS NULL THEN 'missing_main'
                   WHEN wid IS NULL THEN 'missing_weather' END AS error
    FROM v
),
g AS (SELECT *, CASE WHEN h > 0 AND 237.7 + t <> 0 THEN 17.27 * t / (237.7 + t) + ln(h / 100.0) END AS g FROM e)
SELECT fetch_id, city, time,
       CASE WHEN error IS NULL THEN t END AS temp,
       CASE WHEN error IS NULL AND 17.27 - g <> 0 THEN 237.7 * g / (17.27 - g) END AS dwpt,
       CASE WHEN error IS NULL THEN h END AS rhum,
       CASE WHEN error IS NULL THEN coalesce(r, 0.0) END AS prcp,
       CASE WHEN error IS NULL THEN coalesce(wd, 0.0) END AS wdir,
       CASE WHEN error IS NULL THEN coalesce(ws, 0.0) END AS wspd,
       CASE WHEN error IS NULL THEN coalesce(wg, 0.0) END AS wpgt,
       CASE WHEN error IS NULL THEN p END AS pres,
       CASE WHEN error IS NULL THEN CAST(CASE WHEN wid BETWEEN 200 AND 299 THEN 95 WHEN wid BETWEEN 300 AND 399 THEN 51
            WHEN wid BETWEEN 500 AND 599 THEN 61 WHEN wid BETWEEN 600 AND 699 THEN 71 WHEN wid BETWEEN 700 AND 799 THEN 45
            WHEN wid = 800 THEN 0 WHEN wid BETWEEN 801 AND 899 THEN 3 ELSE 0 END AS DOUBLE) END AS coco,
       error
FROM g
"""
