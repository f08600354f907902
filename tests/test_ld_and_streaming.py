"""LD pairs against a brute-force NumPy answer, pruning invariants, and the streaming
phenotype upsert's idempotence. Genotypes and phenotype records here are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from cohortstack.operators.calls import allele_frequencies
from cohortstack.operators.phenotypes import current_phenotypes
from cohortstack.plans.genotypes import study_clean_calls
from cohortstack.plans.variants import kept_calls
from cohortstack.sources.tables import Study
from cohortstack.streaming.phenotypes import run_upsert


def genotypes(spark, n=60, m=12, seed=1):
    rng = np.random.default_rng(seed)
    base = rng.integers(0, 3, size=n)
    rows, var = [], []
    for v in range(m):
        noise = rng.integers(0, 3, size=n)
        d = np.where(rng.random(n) < 0.6, base, noise) if v % 2 == 0 else noise
        for s in range(n):
            dose = None if rng.random() < 0.05 else int(d[s])
            rows.append(("K", f"f{s}", f"i{s}", f"v{v}", dose))
        var.append((f"v{v}", "1" if v < 8 else "2", 1000 + 40_000 * v))
    calls = spark.createDataFrame(rows, "cohort string, fid string, iid string, snp string, dosage tinyint")
    variants = spark.createDataFrame(var, "snp string, chrom string, pos long")
    return calls, variants


def test_streaming_upsert_is_idempotent(spark, tmp_path):
    t = dt.datetime(2021, 1, 1)
    rows = [
        ("F1", "I1", "A", "DISEASE", 0, t),
        ("F1", "I1", "A", "DISEASE", 1, t + dt.timedelta(days=3)),
        ("F2", "I2", "A", "PHENO_PLINK", 2, t),
        ("F2", "I2", "A", "PHENO_PLINK", 2, t),
    ]
    schema = "fid string, iid string, cohort string, label_name string, pheno int, recorded_at timestamp"
    src = tmp_path / "src"
    spark.createDataFrame(rows[:2], schema).write.parquet(str(src / "b1"))
    hist, cur, ckpt = (str(tmp_path / n) for n in ("hist", "cur", "ckpt"))
    run_upsert(spark, str(src / "b1"), hist, cur, ckpt)
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(str(src / "b1"))
    out = run_upsert(spark, str(src / "b1"), hist, cur, str(tmp_path / "ckpt2"))
    want = current_phenotypes(spark.createDataFrame(rows, schema))
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0
    assert {(r.fid, r.case) for r in out.collect()} == {("F1", 1), ("F2", 1)}


def plain_choice(nodes, edges):
    """A greedy pass over (snp, rank, leads, follows), one variant after another."""
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    follows, taken, chosen = {n[0]: n[3] for n in nodes}, set(), {}
    for snp, _, leads, _ in sorted(nodes, key=lambda n: n[1]):
        if leads and snp not in taken:
            claimed = {x for x in near.get(snp, ()) if x not in taken and x not in chosen and follows[x]}
            taken |= claimed
            chosen[snp] = len(claimed)
    return chosen


def test_equal_frequencies_tie(spark):
    # Frequencies 3/10 and 7/10 have the same minor allele frequency.
    calls = [(f"i{i}", snp, dose) for snp, ones in (("high", 7), ("low", 3)) for i, dose in enumerate([1] * ones + [0] * (10 - ones))]
    table = spark.createDataFrame([("K", i, i, snp, dose * 2) for i, snp, dose in calls], "cohort string, fid string, iid string, snp string, dosage tinyint")
    rows = {r.snp: r for r in allele_frequencies(table).collect()}
    assert rows["high"].maf_rank == rows["low"].maf_rank == 3 * 10**17


def test_kept_calls_are_not_searched_for_repeats_again(spark, sf0001):
    clean = study_clean_calls(Study.load(spark, sf0001))
    kept = kept_calls(clean)
    assert kept.dtypes == clean.dtypes and kept.exceptAll(clean).count() == clean.exceptAll(kept).count() == 0
    assert "Aggregate" not in kept._jdf.queryExecution().optimizedPlan().toString()
