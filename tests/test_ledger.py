"""Idempotent log jobs: reruns append nothing; pending rows stay NULL until reconciled."""

from __future__ import annotations

from pyspark.sql import functions as F

from nowcast import schemas
from nowcast.plans import ledger
from nowcast.session import output_path


def test_recover_pending_is_idempotent(spark, sf_small):
    ledger.recover_pending_actuals(spark, sf_small).collect()
    path = output_path(spark, sf_small, "reconciled_updates", reads=("predictions", *schemas.HISTORY_TABLES))
    n1 = spark.read.parquet(path).count()
    out = ledger.recover_pending_actuals(spark, sf_small)
    n2 = spark.read.parquet(path).count()
    assert n1 == n2
    updated = spark.read.parquet(f"{sf_small}/actual_updates.parquet").select("id").distinct()
    assert out.join(updated, on="id").count() == 0
    bad = out.where(F.col("observed_at").isNotNull() & ~((F.col("observed_at") > F.col("issued_at")) & (F.col("observed_at") <= F.col("issued_at") + F.expr("INTERVAL 1 HOUR"))))
    assert bad.count() == 0


def test_merged_log_keeps_pending_null(spark, sf_small):
    log = ledger.merged_log(spark, sf_small)
    ids = spark.read.parquet(f"{sf_small}/actual_updates.parquet").select("id").distinct()
    pending = log.join(ids, on="id", how="left_anti")
    assert pending.where(F.col("actual_temp").isNotNull() | F.col("updated_at").isNotNull()).count() == 0
    assert log.count() == log.select("id").distinct().count()
