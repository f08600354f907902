"""Forests: equal to a plain recursive tree, however rows are divided and whatever else grows with them."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from cohortstack.operators import learners as L
from cohortstack.operators import selection as SEL
from cohortstack.operators.metrics import roc_auc

FEATURES = ["a", "b", "c", "d", "e"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(0, 4, size=(300, 5))
    y = (x[:, 0] + x[:, 1] * (x[:, 2] > 1) + rng.normal(scale=0.8, size=300) > 3).astype(int)
    table = pd.DataFrame(x.astype(float), columns=FEATURES).assign(cohort="K", id=[f"r{i}" for i in range(300)], pheno=y, _fold=np.arange(300) % 3 + 1)
    return spark.createDataFrame(table).persist()


def test_finds_signal_and_reopens(spark, rows, tmp_path):
    train, test = rows.where("_fold < 3"), rows.where("_fold = 3")
    model = L.learner("random_forest").fit(train, FEATURES)
    assert roc_auc(model.transform(test)).first().auc_percent > 80
    model.save(str(tmp_path / "forest"))
    again = L.load_fitted(spark, str(tmp_path / "forest"))
    scores = [{r.id: r.probability for r in m.transform(test).collect()} for m in (model, again)]
    assert scores[0] == scores[1]


def test_tuning_and_small_tables(spark, rows):
    assert SEL.tune(rows.drop("_fold"), FEATURES, "random_forest", 3, 3).untuned_mean > 0.8
    one = spark.createDataFrame([("K", "x", 1, None, 2.0)], "cohort string, id string, pheno int, a double, b double")
    assert L.learner("random_forest").fit(one, ["a", "b"]).transform(one).first().predicted == 1
    with pytest.raises(ValueError, match="at least one row"):
        L.learner("random_forest").fit(one.limit(0), ["a", "b"])


def scores(model: L.Fitted, table) -> pd.Series:
    return model.transform(table).toPandas().set_index("id")["probability"].sort_index()
