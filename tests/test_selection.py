"""Competition, tuning and stacking laws on small made-up data."""

from __future__ import annotations

import inspect

import numpy as np
import pytest

from cohortstack.operators import metrics as M
from cohortstack.operators import selection as SEL
from cohortstack.operators.learners import LEARNERS
from cohortstack.plans import stacking, variants
from tests.test_learners import make


def test_competition_matches_each_learner_and_rejects_unknown(spark):
    df = make(spark, 300, seed=11)
    train, test = df.where("role='train'"), df.where("role='test'")
    feats = ["a", "b", "c"]
    log, entries = SEL.compete(train, test, feats, ["lda", "logistic"], 42)
    rows = {r.algorithm: r for r in log.collect()}
    assert [r.algorithm for r in log.collect()] == ["lda", "logistic"]
    for e in entries:
        own = M.roc_auc(e.model.transform(test)).first().auc_percent
        assert rows[e.algorithm].auc_percent == pytest.approx(own)
    with pytest.raises(ValueError):
        SEL.compete(train, test, feats, ["lda", "no_such_learner"], 42)


def test_pick_prefers_earlier_position_on_ties(spark):
    log = spark.createDataFrame([("x", 1, 70.0), ("y", 2, 70.0), ("z", 3, None)], "algorithm string, position int, auc_percent double")
    assert SEL.pick(log, "AUC").first().algorithm == "x"


def test_tuning_is_bounded_and_repeatable(spark):
    df = make(spark, 200, seed=4).where("role='train'")
    a = SEL.tune(df, ["a", "b", "c"], "qda", max_tune=2, folds=3, seed=5)
    b = SEL.tune(df, ["a", "b", "c"], "qda", max_tune=2, folds=3, seed=5)
    assert a.settings == 2 and (a.params, a.tuned_mean) == (b.params, b.tuned_mean)
    assert a.kept == (a.tuned_mean > a.untuned_mean)


@pytest.mark.parametrize("name", ["logistic", "modified_huber", "lda", "qda"])
def test_folds_fitted_together_equal_separate_fits(spark, name):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(90, 3))
    label = (x[:, 0] - x[:, 1] + rng.normal(size=90) > 0).astype(int)
    rows = [("A", str(i), int(y), i % 3 + 1, *map(float, v)) for i, (y, v) in enumerate(zip(label, x))]
    df = spark.createDataFrame(rows, "cohort string, id string, pheno int, _fold int, a double, b double, c double")
    settings = [{}, SEL.SEARCH_SPACES[name][0]]
    together = type(SEL.learner(name)).fit_folds(df, ["a", "b", "c"], settings, 3)
    assert len(together) == 6
    for setting, fold in [(0, 1), (1, 3)]:
        alone = SEL.learner(name, **settings[setting]).fit(df.where(f"_fold <> {fold}"), ["a", "b", "c"])
        assert np.allclose(together[setting, fold].scores(x), alone.scores(x), atol=1e-5)


def test_every_learner_has_settings_to_try():
    SEL.learner("knn")
    assert set(LEARNERS) <= {name for name, space in SEL.SEARCH_SPACES.items() if space}


def test_stacking_jobs_tune_by_default():
    jobs = [
        stacking.fit_algorithm_experts, stacking.single_source_metaset, stacking.fit_meta_expert, stacking.predict_stack,
        stacking.baseline_experiment, stacking.single_source_experiment, stacking.fit_cohort_experts,
        stacking.multi_source_metaset, stacking.private_metaset, stacking.multi_source_experiment,
        variants.validate_external, variants.cross_cohort_study,
    ]
    assert all(inspect.signature(job).parameters["max_tune"].default == 10 for job in jobs)
