"""Model selection: competitions, k-fold evaluation, refits and bounded tuning.

Fits run one after another or a few at a time from driver threads (Spark runs
concurrent jobs); every fit and every score is a distributed job. Metrics of
all candidates are computed in one grouped aggregation over the union of their
scored rows.
"""

from __future__ import annotations

import random
import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortstack.operators import metrics as M
from cohortstack.operators.learners import Fitted, feature_array, learner
from cohortstack.operators.moments import feature_matrix
from cohortstack.operators.mltable import fit_scaling
from cohortstack.operators.splits import holdout_split, kfold_assign, shuffled_numbers

DEFAULT_TWELVE = [
    "logistic", "random_forest", "adaboost", "gradient_boosting", "modified_huber", "rbf_svm",
    "mlp", "knn", "lda", "qda", "bagging", "newton_boosting",
]
V2_LEARNERS = ["random_forest", "logistic", "modified_huber", "qda"]
METRIC_COLUMNS = {
    "AUC": "auc_percent",
    "Balanced_Accuracy": "balanced_accuracy_percent",
    "Sensitivity": "sensitivity",
    "Specificity": "specificity",
}

# Search spaces for tuning: a handful of settings per learner around its defaults.
SEARCH_SPACES = {
    "logistic": [{"c": c} for c in (0.01, 0.1, 0.3, 3.0, 10.0, 100.0)],
    "random_forest": [
        {"trees": 50, "depth": 10}, {"trees": 100, "depth": 5}, {"trees": 200, "depth": 30},
        {"trees": 100, "depth": 30, "subset": "log2"}, {"trees": 100, "depth": 8, "subset": "onethird"},
    ],
    "modified_huber": [{"alpha": a} for a in (1e-5, 1e-3, 1e-2, 1e-1)],
    "qda": [{"reg": r} for r in (1e-4, 1e-2, 0.1, 0.5)],
    "gradient_boosting": [{"rounds": 50, "depth": 2}, {"rounds": 100, "depth": 4, "rate": 0.05}, {"rounds": 150, "depth": 3, "rate": 0.05}],
    "decision_tree": [{"depth": d} for d in (3, 5, 8, 12)],
    "bagging": [{"trees": 20}, {"trees": 50}],
    "mlp": [{"hidden": 50}, {"hidden": 100, "iters": 100}],
    "lda": [{"shrink": s} for s in (0.05, 0.2, 0.5)],
    "knn": [{"k": k} for k in (3, 9, 15)],
    "adaboost": [{"rounds": 25}, {"rounds": 50, "rate": 0.5}],
    "rbf_svm": [{"c": 0.1}, {"c": 10.0}],
    "newton_boosting": [{"rounds": 50, "depth": 3, "rate": 0.1}, {"rounds": 100, "depth": 3}],
    "lasso_logistic": [{"path": 12}],
    "complement_nb": [{"smoothing": s} for s in (0.1, 10.0)],
}


def label_rows(scored: DataFrame, algorithm: str, position: int) -> DataFrame:
    return scored.select(
        F.lit(algorithm).alias("algorithm"), F.lit(position).alias("position"),
        "cohort", "id", "pheno", "probability", "predicted",
    )


def metric_table(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Confusion metrics and exact AUC per key, one grouped job each."""
    conf = M.confusion_metrics(scored, keys, predicted="predicted")
    auc = M.roc_auc(scored, keys)
    return conf.join(auc.select(*keys, "auc_percent"), list(keys), "left")


@dataclass
class Entry:
    algorithm: str
    position: int
    model: Fitted
    runtime: float


def fit_many(train: DataFrame, features: Sequence[str], names: Sequence[str], seed: int,
             params: dict | None = None, threads: int = 8) -> list[Entry]:
    """Fit each named learner on the same training rows; unknown names raise before any fit."""
    makers = [(i + 1, n, learner(n, **(params or {}).get(n, {}))) for i, n in enumerate(names)]
    train = train.persist()

    def one(item):
        pos, name, est = item
        t0 = time.time()
        model = est.fit(train, features, seed)
        return Entry(name, pos, model, time.time() - t0)

    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(makers)))) as pool:
        return list(pool.map(one, makers))


def compete(train: DataFrame, test: DataFrame, features: Sequence[str], names: Sequence[str], seed: int = 42,
            threads: int = 8, auc: bool = True) -> tuple[DataFrame, list[Entry]]:
    """Competition log: one metric row per learner on the test rows, in list order, with runtime.

    Without ``auc`` the log has no AUC, which needs a sort of all scores.
    """
    entries = fit_many(train, features, names, seed, threads=threads)
    scored = None
    for e in entries:
        part = label_rows(e.model.transform(test), e.algorithm, e.position)
        scored = part if scored is None else scored.unionByName(part)
    keys = ["algorithm", "position"]
    log = metric_table(scored, keys) if auc else M.confusion_metrics(scored, keys, predicted="predicted")
    spark = train.sparkSession
    runtimes = spark.createDataFrame([(e.algorithm, float(e.runtime)) for e in entries], "algorithm string, runtime_seconds double")
    log = log.join(runtimes, "algorithm").orderBy("position")
    return log, entries


def competition_columns(log: DataFrame) -> DataFrame:
    return log.select(
        "algorithm",
        F.col("auc_percent").cast("double"),
        F.col("accuracy_percent").cast("double"),
        F.col("balanced_accuracy_percent").cast("double"),
        F.col("log_loss").cast("double"),
        "sensitivity", "specificity", "ppv", "npv", "runtime_seconds",
    )


def pick(log: DataFrame, metric: str = "AUC", group_by: Sequence[str] = ()) -> DataFrame:
    """Top row by a selection metric; the earlier list position wins ties; null metrics lose."""
    col = METRIC_COLUMNS.get(metric, metric)
    w = Window.partitionBy(*group_by).orderBy(F.col(col).desc_nulls_last(), F.col("position"))
    return log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def cross_validate(table: DataFrame, features: Sequence[str], names: Sequence[str], k: int = 5, seed: int = 42,
                   order: Sequence[str] = ("cohort", "id")) -> DataFrame:
    """Metrics per learner and fold: contiguous folds, scaling refitted on each fold's training rows."""
    folds = kfold_assign(table, k, order).persist()
    scored = None
    for f in range(1, k + 1):
        tr = folds.where(F.col("fold") != f)
        te = folds.where(F.col("fold") == f)
        scaling = fit_scaling(tr, features)
        trs, tes = scaling.apply(tr), scaling.apply(te)
        for e in fit_many(trs, features, names, seed):
            part = label_rows(e.model.transform(tes), e.algorithm, e.position).withColumn("fold", F.lit(f))
            scored = part if scored is None else scored.unionByName(part)
    conf = metric_table(scored, ["algorithm", "position", "fold"])
    counts = scored.groupBy("algorithm", "fold").agg(F.count(F.lit(1)).alias("test_rows"))
    return conf.join(counts, ["algorithm", "fold"])


def cv_folds(train: DataFrame, folds: int, seed: int) -> DataFrame:
    """Random (seeded) fold numbers 1..folds of nearly equal size."""
    ranked = shuffled_numbers(train, seed, "tune")
    return ranked.withColumn("_fold", ((F.col("_rank") - 1) % folds + 1).cast("int")).drop("_rank")


def _held_out_scores(data: DataFrame, features: Sequence[str], models: dict) -> DataFrame:
    """Rows (setting, fold, pheno, probability, predicted) of every model on the fold it left out, in one pass."""
    def score(batches):
        for pdf in batches:
            x = feature_matrix(pdf, "_x")
            for (setting, fold), model in models.items():
                rows = np.flatnonzero(pdf["_fold"] == fold)
                if len(rows):
                    yield pd.DataFrame({"setting": setting, "fold": fold, "pheno": pdf["_y"].to_numpy()[rows],
                                        "probability": model.scores(x[rows])})

    rows = data.select(feature_array(features).alias("_x"), F.col("pheno").cast("int").alias("_y"), "_fold")
    scored = rows.mapInPandas(score, "setting int, fold int, pheno int, probability double")
    return scored.withColumn("predicted", M.predicted_from(F.col("probability")))


def setting_scores(data: DataFrame, features: Sequence[str], name: str, settings: Sequence[dict], folds: int,
                   metric: str, seed: int, threads: int = 8) -> list[float | None]:
    """Mean fold metric (as a fraction) of each setting on ``data`` with fold numbers in ``_fold``.

    Learners with ``fit_folds`` fit all folds and settings together, those with
    ``score_folds`` also score them where they were fitted; the others run several
    fits at a time. One grouped job measures all of them.
    """
    together, scored_together = (getattr(learner(name), way, None) for way in ("fit_folds", "score_folds"))
    if scored_together:
        scored = scored_together(data, features, settings, folds, seed)
        scored = scored.withColumn("predicted", M.predicted_from(F.col("probability")))
    elif together:
        scored = _held_out_scores(data, features, together(data, features, settings, folds, seed))
    else:
        def one(job):
            i, f = job
            model = learner(name, **settings[i]).fit(data.where(F.col("_fold") != f), features, seed)
            rows = model.transform(data.where(F.col("_fold") == f))
            return rows.select(F.lit(i).alias("setting"), F.lit(f).alias("fold"), "pheno", "probability", "predicted")

        jobs = [(i, f) for i in range(len(settings)) for f in range(1, folds + 1)]
        with ThreadPoolExecutor(max_workers=max(1, min(threads, len(jobs)))) as pool:
            scored = reduce(DataFrame.unionByName, pool.map(one, jobs))
    column = METRIC_COLUMNS.get(metric, metric)
    keys = ["setting", "fold"]
    measured = metric_table(scored, keys) if metric == "AUC" else M.confusion_metrics(scored, keys, predicted="predicted")
    means = {r["setting"]: r["mean"] for r in measured.groupBy("setting").agg(F.avg(column).alias("mean")).collect()}
    return [None if means.get(i) is None else means[i] / 100.0 for i in range(len(settings))]


@dataclass
class TuneResult:
    algorithm: str
    settings: int
    untuned_mean: float | None
    tuned_mean: float | None
    kept: bool
    params: dict
    model: Fitted | None


def tune(train: DataFrame, features: Sequence[str], name: str, max_tune: int = 50, folds: int = 5,
         metric: str = "AUC", seed: int = 42, threads: int = 8) -> TuneResult:
    """Bounded random search scored by mean fold metric; keep the best only if it beats the default.

    At most ``max_tune`` settings from the learner's search space are drawn
    with the seed; the untuned setting is scored on the same folds. The kept
    setting is refitted on all training rows.
    """
    space = SEARCH_SPACES.get(name, [])
    settings = random.Random(seed).sample(space, min(max_tune, len(space)))
    data = cv_folds(train, folds, seed).persist()
    candidates = [{}] + settings
    scores = setting_scores(data, features, name, candidates, folds, metric, seed, threads)
    untuned = scores[0]
    best_i, best = None, None
    for i, s in enumerate(scores[1:], 1):
        if s is not None and (best is None or s > best):
            best_i, best = i, s
    kept = best is not None and (untuned is None or best > untuned)
    model = learner(name, **candidates[best_i]).fit(train, features, seed) if kept else None
    data.unpersist()
    return TuneResult(name, len(settings), untuned, best, kept, candidates[best_i] if kept else {}, model)


def split_for_training(table: DataFrame, seed: int = 42, test_size: float = 0.3) -> tuple[DataFrame, DataFrame]:
    """The trainer's own 70/30 split of its input rows."""
    s = holdout_split(table.drop("role") if "role" in table.columns else table, test_size, seed, stage="trainer")
    return s.where(F.col("role") == "train").drop("role"), s.where(F.col("role") == "test").drop("role")
