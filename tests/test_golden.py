"""Golden cases for metrics, intervals, splits, alignment, unions and the portable hash.

All inputs are small made-up rows built here.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cohortstack.functions.hashing import unit_hash, unit_hash_py
from cohortstack.operators import cohort as C
from cohortstack.operators import metrics as M
from cohortstack.operators import splits as S
from cohortstack.sources.packed import decode_file_bytes, pack_variant, unpack_variant


def scored(spark):
    y = [1, 1, 1, 1, 0, 0, 0, 0, 0, 0]
    p = [0.9, 0.8, 0.6, 0.3, 0.7, 0.6, 0.5, 0.3, 0.2, 0.1]
    return spark.createDataFrame([("c", str(i), y[i], p[i]) for i in range(10)], "cohort string, id string, pheno int, probability double")


def test_confusion_metrics_golden(spark):
    r = M.confusion_metrics(scored(spark)).first()
    assert (r.tp, r.fn, r.fp, r.tn) == (3, 1, 2, 4)
    assert r.accuracy_percent == pytest.approx(70.0)
    assert r.balanced_accuracy_percent == pytest.approx(70.8333333, abs=1e-5)
    assert r.sensitivity == pytest.approx(0.75) and r.specificity == pytest.approx(0.6666667, abs=1e-6)
    assert r.ppv == pytest.approx(0.6) and r.npv == pytest.approx(0.8)
    assert r.kappa == pytest.approx(0.4)
    assert r.log_loss == pytest.approx(0.554189, abs=1e-6)


def test_auc_golden_and_monotone_invariance(spark):
    df = scored(spark)
    assert M.roc_auc(df).first().auc_percent == pytest.approx(79.1666667, abs=1e-5)
    cubed = df.withColumn("probability", F.pow("probability", 3))
    assert M.roc_auc(cubed).first().auc_percent == pytest.approx(79.1666667, abs=1e-5)


def test_roc_curve_is_monotone(spark):
    rows = M.roc_curve(scored(spark)).orderBy("threshold").collect()
    assert len(rows) == 8
    for a, b in zip(rows, rows[1:]):
        assert b.tpr <= a.tpr and b.fpr <= a.fpr


def test_hash_golden(spark):
    assert unit_hash_py("42:F1_I1") == pytest.approx(0.020848034881055355)
    got = spark.range(1).select(unit_hash(F.lit("42"), F.lit("F1_I1")).alias("u")).first().u
    assert got == pytest.approx(0.020848034881055355)


def rows_df(spark, n, cases=0):
    return spark.createDataFrame([("c", f"s{i:03d}", 1 if i < cases else 0) for i in range(n)], "cohort string, id string, pheno int")


def test_holdout_sizes_and_repeatability(spark):
    df = rows_df(spark, 11)
    a = S.holdout_split(df, 0.3, 7)
    assert a.where("role = 'test'").count() == 4
    b = S.holdout_split(df.repartition(5), 0.3, 7)
    assert sorted(r.id for r in a.where("role='test'").collect()) == sorted(r.id for r in b.where("role='test'").collect())


def test_balanced_holdout_sizes_and_failure(spark):
    out = S.balanced_holdout(rows_df(spark, 105, 30), 0.2, 2020)
    counts = {(r.pheno, r.role): r["count"] for r in out.groupBy("pheno", "role").count().collect()}
    assert counts[(1, "test")] == 10 and counts[(0, "test")] == 10
    assert out.where("role = 'train'").count() == 85
    with pytest.raises(ValueError):
        S.balanced_holdout(rows_df(spark, 105, 9), 0.2, 2020)


def test_kfold_and_shards(spark):
    folds = S.kfold_assign(rows_df(spark, 11), 3)
    assert [r["count"] for r in folds.groupBy("fold").count().orderBy("fold").collect()] == [4, 4, 3]
    first = [r.id for r in folds.where("fold = 1").orderBy("id").collect()]
    assert first == ["s000", "s001", "s002", "s003"]
    shards = S.shard_rows(rows_df(spark, 11), 3, 5)
    assert [r["count"] for r in shards.groupBy("shard").count().orderBy("shard").collect()] == [3, 3, 5]


def test_number_rows_gap_free_across_partitions(spark):
    df = spark.range(0, 500).select(F.lit("c").alias("cohort"), F.format_string("%05d", (F.col("id") * 7919) % 500).alias("id"))
    out = S.number_in_order(df.repartition(7), ("cohort", "id")).collect()
    assert sorted(r.row_number for r in out) == list(range(1, 501))
    assert all(int(r.id) + 1 == r.row_number for r in out)


def test_sentinel_alignment_union_overlap(spark):
    ages = spark.createDataFrame([(60,), (-9,), (None,)], "age int")
    assert sorted((r.age for r in C.drop_unknown_age(ages).collect()), key=lambda v: (v is None, v)) == [60, None]
    row = spark.createDataFrame([(3, 1, 9)], "c int, a int, z int")
    assert tuple(C.align_columns(row, ["a", "b", "c"]).first()) == (1, 0, 3)
    u = C.union_by_name([spark.createDataFrame([(1,), (2,)], "x int"), spark.createDataFrame([(3, 4), (5, 6), (7, 8)], "x int, y int")])
    assert u.count() == 5 and u.where("y is null").count() == 2
    s = spark.createDataFrame([("A", "1", "1"), ("A", "2", "2"), ("B", "2", "2"), ("B", "3", "3"), ("C", "4", "4")],
                              "cohort string, fid string, iid string")
    pairs = C.cohort_overlap(s).collect()
    assert [(r.cohort_a, r.cohort_b, r.shared) for r in pairs] == [("A", "B", 1)]


def test_packed_genotype_golden():
    assert list(unpack_variant(bytes([0x78]), 4)[:3]) == [2.0, 1.0, 0.0]
    assert math.isnan(unpack_variant(bytes([0x78]), 4)[3])
    assert pack_variant([2, 1, 0, None], 4) == bytes([0x78])
    full = decode_file_bytes(bytes([0x6C, 0x1B, 0x01, 0x78]), 4, 1)
    assert full.shape == (1, 4)
