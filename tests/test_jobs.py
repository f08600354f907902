"""Write-side jobs: rerun safety of partitioned ingestion and lazy fold materialisation."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortstack.plans.jobs import ingest_calls_job, ingest_clinical_job


def test_ingest_rerun_leaves_one_copy(spark, sf0001, tmp_path):
    out = str(tmp_path / "ingest")
    first = ingest_calls_job(spark, sf0001, out).count()
    second = ingest_calls_job(spark, sf0001, out).count()
    assert first == second > 0
    q = spark.read.parquet(f"{out}/quarantine")
    assert q.where(F.col("reason").isNull()).count() == 0


def test_clinical_rejects(spark, sf0001, tmp_path):
    out = str(tmp_path / "clin")
    rec = ingest_clinical_job(spark, sf0001, out)
    rej = spark.read.parquet(f"{out}/rejects")
    assert rej.count() == rec.where(~F.col("matched")).count()
