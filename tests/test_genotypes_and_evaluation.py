"""Genotype, statistics, clinical and evaluation jobs against their reference SQL."""

from __future__ import annotations

import pytest

from cohortstack.plans import evaluation as ev
from cohortstack.plans import evaluation_sql as evs
from cohortstack.plans import genotypes as gt
from cohortstack.plans import genotypes_sql as gts
from tests.compare import assert_same

CASES = [
    (gt.ingest_calls, gts.INGEST_CALLS_SQL),
    (gt.keep_samples, gts.KEEP_SAMPLES_SQL),
    (gt.extract_panel, gts.EXTRACT_PANEL_SQL),
    (gt.variant_qc_filter, gts.VARIANT_QC_FILTER_SQL),
    (gt.normalize_summary_stats, gts.NORMALIZE_SUMMARY_STATS_SQL),
    (gt.harmonize_alleles, gts.HARMONIZE_ALLELES_SQL),
    (gt.filter_concordant, gts.FILTER_CONCORDANT_SQL),
    (gt.ingest_clinical, gts.INGEST_CLINICAL_SQL),
    (gt.attach_clinical, gts.ATTACH_CLINICAL_SQL),
    (ev.classification_metrics, evs.CLASSIFICATION_METRICS_SQL),
    (ev.roc_auc, evs.ROC_AUC_SQL),
    (ev.roc_curve, evs.ROC_CURVE_SQL),
    (ev.probability_histogram, evs.PROBABILITY_HISTOGRAM_SQL),
    (ev.describe_features, evs.DESCRIBE_FEATURES_SQL),
    (ev.best_algorithm, evs.BEST_ALGORITHM_SQL),
    (ev.best_fold, evs.BEST_FOLD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), root, sql) >= 0
