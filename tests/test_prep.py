"""Preparation jobs against their reference SQL on the clean and the odd tables."""

from __future__ import annotations

import pytest

from cohortstack.plans import prep, prep_sql
from tests.compare import assert_same

CASES = [
    (prep.upsert_phenotypes, prep_sql.UPSERT_PHENOTYPES_SQL),
    (prep.open_cohort, prep_sql.OPEN_COHORT_SQL),
    (prep.audit_cohort, prep_sql.AUDIT_COHORT_SQL),
    (prep.with_sample_id, prep_sql.WITH_SAMPLE_ID_SQL),
    (prep.as_ml_table, prep_sql.AS_ML_TABLE_SQL),
    (prep.drop_unknown_age, prep_sql.DROP_UNKNOWN_AGE_SQL),
    (prep.drop_incomplete_rows, prep_sql.DROP_INCOMPLETE_ROWS_SQL),
    (prep.encode_labels, prep_sql.ENCODE_LABELS_SQL),
    (prep.assemble_features, prep_sql.ASSEMBLE_FEATURES_SQL),
    (prep.drop_pc_columns, prep_sql.DROP_PC_COLUMNS_SQL),
    (prep.class_counts, prep_sql.CLASS_COUNTS_SQL),
    (prep.cohort_overlap, prep_sql.COHORT_OVERLAP_SQL),
    (prep.number_rows, prep_sql.NUMBER_ROWS_SQL),
    (prep.holdout_split, prep_sql.HOLDOUT_SPLIT_SQL),
    (prep.balanced_holdout, prep_sql.BALANCED_HOLDOUT_SQL),
    (prep.kfold_assign, prep_sql.KFOLD_ASSIGN_SQL),
    (prep.shard_cohort, prep_sql.SHARD_COHORT_SQL),
    (prep.exclude_heldout, prep_sql.EXCLUDE_HELDOUT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), root, sql) >= 0
