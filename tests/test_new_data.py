"""Written tables follow their inputs, and small rules that odd values once broke.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F
from nowcast.plans import history, ledger, profiling
from nowcast.session import output_path, table_exists
from nowcast.sources import exchange

T0 = dt.datetime(2024, 3, 3, 23, 59)


@pytest.fixture()
def landing(sf_small, tmp_path):
    """A private copy of the tables whose observations and updates are folders, so that files can land."""
    for name in ("city_files", "condition_codes", "predictions"):
        shutil.copy(f"{sf_small}/{name}.parquet", tmp_path / f"{name}.parquet")
    for name in ("observations", "actual_updates"):
        (tmp_path / f"{name}.parquet").mkdir()
        shutil.copy(f"{sf_small}/{name}.parquet", tmp_path / f"{name}.parquet" / "a.parquet")
    return tmp_path


def test_new_files_reach_written_tables(spark, landing, sf_small):
    jobs = [history.ingest_observation_files, ledger.apply_actual_updates]
    before = [job(spark, str(landing)) for job in jobs]
    n = [df.count() for df in before]
    shutil.copy(f"{sf_small}/observations.parquet", landing / "observations.parquet" / "b.parquet")
    update = spark.read.parquet(f"{sf_small}/actual_updates.parquet").limit(1)
    late = update.withColumn("actual_temp", F.lit(77.0)).withColumn("updated_at", F.lit("2030-01-01").cast("timestamp_ntz"))
    late.write.mode("append").parquet(str(landing / "actual_updates.parquet"))
    after = [job(spark, str(landing)) for job in jobs]
    assert after[0].count() == 2 * n[0] and before[0].count() == n[0]
    assert after[1].where("actual_temp = 77").count() == 1 and before[1].where("actual_temp = 77").count() == 0


def test_half_written_table_does_not_count(spark, sf_small):
    path = output_path(spark, sf_small, "broken-off")
    df = spark.range(3)
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").mode("overwrite").parquet(path)
    assert not table_exists(spark, path)


def test_csv_keeps_white_space_and_empty_text(spark, tmp_path):
    df = spark.createDataFrame([(" Dubai ", 1.5), ("", None), (None, 2.0)], "city string, temp double")
    exchange.write_csv(df, str(tmp_path / "t"))
    back = exchange.read_csv(spark, str(tmp_path / "t"), df.schema)
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))


def test_years_are_listed_newest_first(spark, tmp_path):
    rows = [(i, "a", f"{y}-05-01T00:00:00") for i, y in enumerate((2023, 2025, 2024))]
    spark.createDataFrame(rows, "id long, city string, timestamp string").write.parquet(str(tmp_path / "predictions.parquet"))
    facets = ledger.dashboard_facets(spark, str(tmp_path)).where("facet = 'year'").orderBy("position")
    assert [r.value for r in facets.collect()] == ["2025", "2024", "2023"]


def test_month_coverage_counts_hours_once_and_fills_gaps(spark):
    times = ["2024-01-31 23:00", "2024-01-31 23:30", "2024-03-01 00:00"]
    df = spark.createDataFrame([("a", t) for t in times], "city string, t string").select("city", F.to_timestamp("t").alias("time"))
    found = [tuple(r) for r in profiling.month_coverage(df).orderBy("month").collect()]
    assert found == [
        ("a", dt.date(2024, 1, 1), 1, 744, 1 / 744),
        ("a", dt.date(2024, 2, 1), 0, 696, 0.0),
        ("a", dt.date(2024, 3, 1), 1, 744, 1 / 744),
    ]


def test_complete_log_and_weekly_drift_agree_with_accuracy(spark, sf_small):
    log = ledger.complete_prediction_log(spark, sf_small)
    assert log.count() == log.select("id").distinct().count() == ledger.distinct_predictions(spark, sf_small).count()
    sources = {r.actual_source: r["count"] for r in log.groupBy("actual_source").count().collect()}
    assert sources["recorded"] > 0 and set(sources) <= {"recorded", "recovered", "pending"}
    weekly = {r.target: r.n for r in ledger.model_drift_by_week(spark, sf_small).groupBy("target").agg(F.sum("n").alias("n")).collect()}
    assert weekly == {r.target: r.n for r in ledger.prediction_accuracy(spark, sf_small).collect()}
