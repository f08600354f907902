"""ML-table jobs against reference SQL, plus store and export round trips."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from cohortstack.plans import mltable as mt
from cohortstack.plans import mltable_sql as mts
from cohortstack.sources.tables import Study
from tests.compare import assert_same


@pytest.mark.parametrize("job,sql", [(mt.recode_additive, mts.RECODE_ADDITIVE_SQL), (mt.build_ml_table, mts.BUILD_ML_TABLE_SQL),
                                     (mt.panel_coverage, mts.PANEL_COVERAGE_SQL)])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_panel_tables_match_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert assert_same(job(spark, root), root, sql) > 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_munge_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = mt.munge(spark, root)
    feats = [c for c in got.columns if c not in ("cohort", "id", "role", "pheno")]
    long = got.select("cohort", "id", "role", "pheno", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"`{c}`").alias("z")) for c in feats
    ])).alias("f")).select("cohort", "id", "role", "pheno", "f.feature", "f.z")
    assert assert_same(long, root, mts.MUNGE_SQL, tol=1e-5) > 0


def test_store_round_trip(spark, sf001, tmp_path):
    src = mt.build_ml_table(spark, sf001)
    back = mt.store_ml_table(spark, sf001, str(tmp_path / "ml"))
    assert back.schema == src.schema
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    again = mt.store_ml_table(spark, sf001, str(tmp_path / "ml"))
    assert again.count() == src.count()


def test_export_counts_and_round_trip(spark, sf001, tmp_path):
    out = {r["kind"]: r for r in mt.export_delimited(spark, sf001, str(tmp_path / "x")).collect()}
    assert set(out) == {"ml_table", "pheno", "panel"}
    assert out["pheno"]["rows"] == out["ml_table"]["rows"] > 0
    back = spark.read.option("sep", "\t").option("header", "true").option("nullValue", "NA").csv(str(tmp_path / "x" / "ml_table"))
    assert len(back.columns) == out["ml_table"]["columns"]
    assert not math.isnan(float(back.first()["pc1"] or 0.0))


def test_only_panel_calls_are_searched_for_repeats(spark, sf0001):
    table = mt.study_ml_table(Study.load(spark, sf0001)).df
    lines = table._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = [re.search("[A-Za-z]", line).start() for line in lines]
    at = next(i for i, line in enumerate(lines) if "min(dosage" in line)
    end = next((i for i in range(at + 1, len(lines)) if depth[i] <= depth[at]), len(lines))
    assert any("InMemoryRelation [snp" in line for line in lines[at:end]), "calls of all variants are aggregated"
