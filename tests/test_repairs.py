"""Interrupted replacements, samples without panel calls, and people who share a flattened ID. All rows are made up."""

from __future__ import annotations

import os
from cohortstack.operators.mltable import recode_additive
from cohortstack.streaming.phenotypes import upsert_batch

CALLS = "cohort string, fid string, iid string, snp string, dosage int"


def test_history_survives_a_stop_between_renames(spark, tmp_path):
    schema = "fid string, iid string, cohort string, label_name string, pheno int, recorded_at timestamp"
    batch = spark.sql("select 'f' fid, 'a' iid, 'C' cohort, 'DISEASE' label_name, 1 pheno, timestamp'2020-01-01' recorded_at").to(
        spark.createDataFrame([], schema).schema
    )
    history, current = str(tmp_path / "history"), str(tmp_path / "current")
    upsert_batch(spark, batch, history, current)
    os.rename(history, f"{history}.__old-x")  # as a stop after the first rename leaves it
    upsert_batch(spark, batch.selectExpr("fid", "'b' iid", "cohort", "label_name", "pheno", "recorded_at"), history, current)
    assert {r.iid for r in spark.read.parquet(current).collect()} == {"a", "b"}


def test_samples_without_panel_calls_stay(spark):
    calls = spark.createDataFrame([("C", "f", "a", "s1", 2), ("C", "f", "b", "s2", 1)], CALLS)
    wide, names = recode_additive(calls, spark.createDataFrame([("s1", "A")], "snp string, counted_allele string"))
    assert {r.iid: r[names[0]] for r in wide.collect()} == {"a": 2, "b": None}
