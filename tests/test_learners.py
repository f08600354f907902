"""Learners on small made-up data: planted signal is found, permuted labels give chance,
k-NN matches a brute-force search, and a saved model scores identically after loading."""

from __future__ import annotations

import dataclasses

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortstack.operators import learners as L
from cohortstack.operators.metrics import roc_auc


def make(spark, n=400, seed=0, permute=False):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    y = (x[:, 0] - 0.7 * x[:, 1] + rng.normal(scale=0.7, size=n) > 0).astype(int)
    if permute:
        y = rng.permutation(y)
    rows = [("c", f"r{i:04d}", int(y[i]), *map(float, x[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "cohort string, id string, pheno int, a double, b double, c double")
    role = F.when(F.col("id") < "r0280", "train").otherwise("test")
    return df.withColumn("role", role)


@pytest.mark.parametrize("name", ["logistic", "lda", "qda", "modified_huber", "adaboost"])
def test_signal_and_chance(spark, name):
    for permute, check in ((False, lambda a: a > 65), (True, lambda a: 30 < a < 70)):
        df = make(spark, permute=permute)
        model = L.learner(name).fit(df.where("role='train'"), ["a", "b", "c"])
        auc = roc_auc(model.transform(df.where("role='test'"))).first().auc_percent
        assert check(auc), (name, permute, auc)


def test_logistic_matches_ridge_optimum(spark):
    df = make(spark, 200, seed=3)
    model = L.learner("logistic").fit(df, ["a", "b", "c"])
    pdf = df.toPandas()
    x = np.hstack([np.ones((len(pdf), 1)), pdf[["a", "b", "c"]].to_numpy()])
    y = pdf["pheno"].to_numpy()
    w = np.array([model.intercept, *model.weights])
    p = 1 / (1 + np.exp(-x @ w))
    grad = x.T @ (p - y) + np.concatenate([[0.0], w[1:]])
    assert np.abs(grad).max() < 1e-4


def test_knn_matches_brute_force(spark):
    df = make(spark, 120, seed=5)
    train, test = df.where("role='train'"), df.where("role='test'")
    got = {r.id: r.probability for r in L.learner("knn").fit(train, ["a", "b", "c"]).transform(test).collect()}
    tr, te = train.toPandas(), test.toPandas()
    xt = tr[["a", "b", "c"]].to_numpy()
    for _, row in te.iterrows():
        d = ((xt - row[["a", "b", "c"]].to_numpy(dtype=float)) ** 2).sum(1)
        order = sorted(range(len(d)), key=lambda j: (d[j], tr["cohort"][j], tr["id"][j]))[:5]
        assert got[row["id"]] == pytest.approx(tr["pheno"].to_numpy()[order].mean())


def test_knn_finds_the_nearest_rows_across_tiles(spark):
    df = make(spark, 900, seed=8)
    train, test = df.where("id < 'r0300'"), df.where("id >= 'r0300'")
    whole = L.learner("knn").fit(train, ["a", "b", "c"])
    tiled = dataclasses.replace(whole, tile=64)
    joined = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(joined)
    spark.conf.set(joined, "false")  # tiles of small tables would all meet in one task
    try:
        scores = [{r.id: r.probability for r in model.transform(test).collect()} for model in (whole, tiled)]
    finally:
        spark.conf.set(joined, before)
    x, y = (np.array([r[1:4] for r in part.select("id", "a", "b", "c").orderBy("id").collect()]) for part in (train, test))
    cases = np.array([r.pheno for r in train.orderBy("id").collect()])
    nearest = np.argsort(((y[:, None] - x) ** 2).sum(2), axis=1)[:, :5]
    expected = dict(zip((r.id for r in test.select("id").orderBy("id").collect()), cases[nearest].mean(1)))
    assert scores == [pytest.approx(expected)] * 2


def test_saved_model_scores_identically(spark, tmp_path):
    df = make(spark, 200, seed=7)
    model = L.learner("lda").fit(df.where("role='train'"), ["a", "b", "c"])
    model.save(str(tmp_path / "lda"))
    loaded = L.load_fitted(spark, str(tmp_path / "lda"))
    test = df.where("role='test'")
    a = {r.id: r.probability for r in model.transform(test).collect()}
    b = {r.id: r.probability for r in loaded.transform(test.select("id", "pheno", "c", "b", "a", "cohort")).collect()}
    assert a == pytest.approx(b)


def test_saved_spark_model_scores_identically(spark, tmp_path):
    df = make(spark, 200, seed=9)
    model = L.learner("decision_tree", depth=4).fit(df.where("role='train'"), ["a", "b", "c"])
    model.save(str(tmp_path / "tree"))
    loaded = L.load_fitted(spark, str(tmp_path / "tree"))
    test = df.where("role='test'")
    a = {r.id: r.probability for r in model.transform(test).collect()}
    b = {r.id: r.probability for r in loaded.transform(test).collect()}
    assert a == pytest.approx(b)


@pytest.mark.parametrize("name", ["random_forest", "logistic", "modified_huber", "qda"])
@pytest.mark.parametrize("only", [0, 1])
def test_rows_of_one_class_predict_that_class(spark, name, only):
    rows = spark.createDataFrame([("K", str(i), only, float(i % 5), float(i % 3)) for i in range(12)], "cohort string, id string, pheno int, a double, b double")
    model = L.learner(name).fit(rows, ["a", "b"], 1)
    assert {r.predicted for r in model.transform(rows).collect()} == {only}


@pytest.mark.parametrize("kind", ["logistic", "modified_huber"])
def test_linear_fits_do_not_depend_on_where_the_steps_are_made(spark, kind):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(80, 3))
    y = (x[:, 0] + rng.normal(size=80) > 0).astype(int)
    data = spark.createDataFrame([(list(map(float, v)), int(c), i % 3 + 1) for i, (v, c) in enumerate(zip(x, y))], "_x array<double>, _y int, _fold int")
    problems = [(fold, lambda rows, r=ridge: r) for fold in (None, 1, 3) for ridge in (0.01, 0.1)]
    in_tasks = L.newton_linear(data, 3, kind, problems, 50)
    in_passes = L.newton_linear(data, 3, kind, problems, 50, bytes_in_task=0)
    assert np.allclose(in_tasks, in_passes, atol=1e-6)
    assert not np.allclose(in_tasks[2], in_tasks[4], atol=1e-3)


def test_ten_thousand_people_are_fitted_without_passes_over_all_rows(spark, monkeypatch):
    monkeypatch.setattr(L, "grouped_sums", None)
    data = spark.range(10_000).selectExpr(
        "transform(sequence(1, 103), j -> hash(id, j) / 2147483648D) AS _x", "cast(id % 2 AS int) AS _y", "cast(id % 5 AS int) + 1 AS _fold")
    assert len(L.newton_linear(data, 103, "logistic", [(1, lambda rows: 0.1)], 25)[0]) == 104
