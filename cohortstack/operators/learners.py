"""Classifiers with one contract: fit on a table, then a case probability per row.

Every learner takes a DataFrame with a 0/1 label and named numeric feature
columns and returns a fitted model whose ``transform`` adds ``probability``
(of case) and ``predicted`` (1 iff probability > 0.5). Training rows are never
collected: MLlib estimators run as Spark jobs, and the custom estimators here
reduce per-partition NumPy sums with Spark aggregations, so only model
parameters reach the driver. Fitted models keep their ordered feature list.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from cohortstack.operators.metrics import predicted_from
from cohortstack.operators.moments import feature_matrix, grouped_sums

LABEL = "pheno"


def _filled(feature: str, fill: float = 0.0) -> str:
    """SQL for a feature as double, with nulls and NaN as ``fill``."""
    name = feature.replace("`", "``")
    return f"coalesce(nanvl(cast(`{name}` as double), {float(fill)}D), {float(fill)}D)"


def feature_array(features: Sequence[str], fill: float = 0.0) -> Column:
    """Ordered double array of the named features; nulls and NaN become ``fill``.

    One SQL text takes a single call to the JVM; with many features, building the
    same from column objects takes longer than a small fit.
    """
    return F.expr(f"cast(array({', '.join(_filled(c, fill) for c in features)}) as array<double>)")


def _with_x(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumn("_x", feature_array(features))


def training_order(df: DataFrame, key: Sequence[str] = ("cohort", "id")) -> DataFrame:
    """Fixed partitioning and row order, so seeded MLlib fits repeat exactly; Spark joins small partitions."""
    keys = [k for k in key if k in df.columns]
    return df.repartition(*keys).sortWithinPartitions(*keys) if keys else df


class Fitted:
    """A fitted classifier and its ordered feature list (``name``, ``features``)."""

    def probability(self, df: DataFrame) -> DataFrame:
        raise NotImplementedError

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``predicted`` to every row (features aligned by name)."""
        out = self.probability(df)
        return out.withColumn("predicted", predicted_from(F.col("probability")))

    def save(self, path: str) -> None:
        raise NotImplementedError

    def _meta(self, kind: str, **extra) -> dict:
        return {"name": self.name, "kind": kind, "features": list(self.features), **extra}


# ---------------------------------------------------------------- MLlib-backed


@dataclass
class SparkFitted(Fitted):
    name: str
    features: list[str]
    model: PipelineModel
    extra: dict = field(default_factory=dict)

    def probability(self, df: DataFrame) -> DataFrame:
        scored = self.model.transform(_with_x(df, self.features))
        p = F.coalesce(F.get(vector_to_array(F.col("_prob")), 1), F.lit(0.0))  # no second class if all rows are controls
        return scored.withColumn("probability", p.cast("double")).drop("_x", "_vec", "_prob", "_raw", "_pred")

    def save(self, path: str) -> None:
        self.model.write().save(f"{path}/pipeline")
        _write_meta(None, path, self._meta("spark", extra=self.extra))


def _write_meta(sc, path: str, meta: dict) -> None:
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("errorifexists").text(f"{path}/meta")


def _read_meta(spark, path: str) -> dict:
    return json.loads(spark.read.text(f"{path}/meta").first()[0])


def _spark_pipeline(estimator) -> Pipeline:
    return Pipeline(stages=[
        _ArrayToVector(),
        estimator.setFeaturesCol("_vec").setLabelCol("_label").setProbabilityCol("_prob")
        .setRawPredictionCol("_raw").setPredictionCol("_pred"),
    ])


class _ArrayToVector(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Turns the ordered feature array ``_x`` into the vector ``_vec`` MLlib expects."""

    def _transform(self, dataset):
        return dataset.withColumn("_vec", array_to_vector(F.col("_x")))


@dataclass
class SparkLearner:
    """A learner backed by a stock MLlib probabilistic classifier."""

    name: str
    make: object  # callable(d, seed, **params) -> estimator
    params: dict = field(default_factory=dict)

    def fit(self, train: DataFrame, features: Sequence[str], seed: int = 42) -> Fitted:
        data = training_order(_with_x(train, features).withColumn("_label", F.col(LABEL).cast("double")))
        est = self.make(len(features), seed, **self.params)
        model = _spark_pipeline(est).fit(data)
        return SparkFitted(self.name, list(features), model)


def _gbt(d, seed, rounds=100, depth=3, rate=0.1):
    return GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=rate, lossType="logistic", seed=seed)


def _tree(d, seed, depth=30, min_leaf=1):
    return DecisionTreeClassifier(impurity="gini", maxDepth=depth, minInstancesPerNode=min_leaf, seed=seed)


def _mlp(d, seed, hidden=100, iters=200):
    return MultilayerPerceptronClassifier(layers=[d, hidden, 2], maxIter=iters, seed=seed)


# ---------------------------------------------------------------- custom, moment-based


def _fold_data(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """Feature array, label and fold number of each row; fold 0 where the rows have none."""
    fold = F.col("_fold") if "_fold" in train.columns else F.lit(0)
    return _with_x(train, features).select("_x", F.col(LABEL).cast("int").alias("_y"), fold.alias("_fold"))


def fold_moments(train: DataFrame, features: Sequence[str]) -> dict:
    """Per fold and class: count, feature sums and the sum of outer products in one vector (one distributed pass)."""
    d = len(features)

    def partial(pdf):
        x = feature_matrix(pdf, "_x")
        out = {}
        for (fold, cls), rows in pdf.groupby(["_fold", "_y"]).indices.items():
            xs = x[rows]
            out[f"{fold},{cls}"] = np.concatenate([[len(xs)], xs.sum(0), (xs.T @ xs).ravel()])
        return out

    sums = grouped_sums(_fold_data(train, features), 1 + d + d * d, partial, ["_x", "_y", "_fold"])
    return {tuple(int(part) for part in key.split(",")): v for key, v in sums.items()}


def class_moments(sums: dict, d: int, left_out: int | None = None) -> dict:
    """Per class: count, mean and scatter matrix over the folds of ``fold_moments`` but the one left out."""
    res = {}
    for cls in (0, 1):
        kept = [v for (fold, c), v in sums.items() if c == cls and fold != left_out]
        if not kept:
            continue
        v = np.sum(kept, axis=0)
        mean = v[1:1 + d] / v[0]
        res[cls] = (v[0], mean, v[1 + d:].reshape(d, d) - v[0] * np.outer(mean, mean))
    return res


class GaussianLearner:
    """A learner that needs only class moments, so one pass serves every fold and setting."""

    def fit(self, train: DataFrame, features: Sequence[str], seed: int = 42) -> Fitted:
        return self.from_moments(class_moments(fold_moments(train, features), len(features)), list(features))

    @classmethod
    def fit_folds(cls, data: DataFrame, features: Sequence[str], settings: Sequence[dict], folds: int, seed: int = 42) -> dict:
        """{(setting index, fold): model fitted on the other folds}."""
        sums = fold_moments(data, features)
        moments = {f: class_moments(sums, len(features), f) for f in range(1, folds + 1)}
        return {(i, f): cls(**s).from_moments(m, list(features)) for i, s in enumerate(settings) for f, m in moments.items()}


@dataclass
class GaussianFitted(Fitted):
    """Gaussian class-conditional model (shared or per-class covariance)."""

    name: str
    features: list[str]
    priors: list[float]
    means: list[list[float]]
    precisions: list[list[list[float]]]
    logdets: list[float]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Case probability of each row of a feature matrix."""
        logp = []
        for prior, mean, precision, logdet in zip(self.priors, self.means, self.precisions, self.logdets):
            if prior <= 0:
                logp.append(np.full(len(x), -np.inf))
                continue
            diff = x - np.asarray(mean)
            logp.append(math.log(prior) - 0.5 * logdet - 0.5 * ((diff @ np.asarray(precision)) * diff).sum(1))
        a, b = logp
        m = np.maximum(a, b)
        return np.exp(b - m) / (np.exp(a - m) + np.exp(b - m))

    def probability(self, df: DataFrame) -> DataFrame:
        @pandas_udf(DoubleType())
        def score(xs: pd.Series) -> pd.Series:
            return pd.Series(self.scores(np.vstack(xs.to_numpy())) if len(xs) else [], dtype=float)

        return _with_x(df, self.features).withColumn("probability", score(F.col("_x"))).drop("_x")

    def save(self, path: str) -> None:
        _write_meta(None, path, self._meta("gaussian", priors=self.priors, means=self.means,
                                          precisions=self.precisions, logdets=self.logdets))


class LDALearner(GaussianLearner):
    """Linear discriminant analysis: pooled covariance (divisor n - 2), pseudo-inverse if singular.

    ``shrink`` moves the covariance towards a multiple of the identity.
    """

    name = "lda"

    def __init__(self, shrink: float = 0.0):
        self.shrink = shrink

    def from_moments(self, mom: dict, features: list[str]) -> Fitted:
        d = len(features)
        n = sum(m[0] for m in mom.values())
        pooled = sum(m[2] for m in mom.values()) / max(n - 2, 1)
        if self.shrink:
            pooled = (1 - self.shrink) * pooled + self.shrink * np.trace(pooled) / d * np.eye(d)
        prec = np.linalg.pinv(pooled) if d else np.zeros((0, 0))
        priors = [mom[c][0] / n if c in mom else 0.0 for c in (0, 1)]
        means = [mom[c][1].tolist() if c in mom else [0.0] * d for c in (0, 1)]
        return GaussianFitted(self.name, features, priors, means, [prec.tolist()] * 2, [0.0, 0.0])


class QDALearner(GaussianLearner):
    """Quadratic discriminant analysis with a small ridge so constant or collinear features fit."""

    name = "qda"

    def __init__(self, reg: float = 1e-3):
        self.reg = reg

    def from_moments(self, mom: dict, features: list[str]) -> Fitted:
        d = len(features)
        n = sum(m[0] for m in mom.values())
        priors, means, precs, logdets = [], [], [], []
        for c in (0, 1):
            if c not in mom:
                priors.append(0.0), means.append([0.0] * d), precs.append(np.eye(d).tolist()), logdets.append(0.0)
                continue
            nc, mu, scatter = mom[c]
            cov = scatter / max(nc - 1, 1)
            cov = (1 - self.reg) * cov + self.reg * np.eye(d)
            sign, logdet = np.linalg.slogdet(cov)
            priors.append(nc / n), means.append(mu.tolist())
            precs.append(np.linalg.pinv(cov).tolist()), logdets.append(float(logdet))
        return GaussianFitted(self.name, features, priors, means, precs, logdets)


@dataclass
class LinearFitted(Fitted):
    """A linear decision function with a probability link."""

    name: str
    features: list[str]
    weights: list[float]
    intercept: float
    link: str  # "clip" for modified Huber, "sigmoid" otherwise

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Case probability of each row of a feature matrix."""
        f = x @ np.asarray(self.weights) + self.intercept
        return (np.clip(f, -1.0, 1.0) + 1.0) / 2.0 if self.link == "clip" else 1.0 / (1.0 + np.exp(-f))

    def decision(self, df: DataFrame) -> Column:
        terms = [f"({float(w)!r}D) * {_filled(c)}" for c, w in zip(self.features, self.weights)]
        return F.expr(" + ".join([f"({float(self.intercept)!r}D)", *terms]))

    def probability(self, df: DataFrame) -> DataFrame:
        f = self.decision(df)
        if self.link == "clip":
            p = (F.least(F.greatest(f, F.lit(-1.0)), F.lit(1.0)) + 1.0) / 2.0
        else:
            p = 1.0 / (1.0 + F.exp(-f))
        return df.withColumn("probability", p)

    def save(self, path: str) -> None:
        _write_meta(None, path, self._meta("linear", weights=self.weights, intercept=self.intercept, link=self.link))


BYTES_IN_TASK = 32_000_000  # rows of up to this size are fitted by one task per left-out fold
NO_FOLD = -1
STEPS = np.array([1.0, 0.5, 0.25, 0.125, 0.0625, 0.03125, 1e-2, 1e-3, 0.0])


def _margin_loss(kind: str, z: np.ndarray) -> np.ndarray:
    if kind == "modified_huber":
        return np.where(z >= -1, np.maximum(0.0, 1 - z) ** 2, -4 * z)
    return np.logaddexp(0.0, -z)


def _margin_derivatives(kind: str, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if kind == "modified_huber":
        d1 = np.where(z >= -1, -2 * np.maximum(0.0, 1 - z), -4.0)
        d2 = ((z >= -1) & (z < 1)).astype(float) * 2.0
        return d1, d2
    s = 1.0 / (1.0 + np.exp(z))
    return -s, s * (1 - s)


def _margin_rows(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features after a constant 1, labels as -1 and 1, and fold numbers."""
    x = feature_matrix(pdf, "_x")
    return np.hstack([np.ones((len(x), 1)), x]), np.where(pdf["_y"].to_numpy() == 1, 1.0, -1.0), pdf["_fold"].to_numpy()


def _margin_sums(rows: tuple, kind: str, left_out: Sequence, moves: dict) -> dict:
    """Per problem: losses at every step length, then first and second derivatives at the full step, summed over its rows."""
    x, y, fold = rows
    out = {}
    for j, (w, step) in moves.items():
        kept = slice(None) if left_out[j] is None else fold != left_out[j]
        xs, ys = x[kept], y[kept]
        start, change = ys * (xs @ w), ys * (xs @ step)
        d1, d2 = _margin_derivatives(kind, start + change)
        losses = [_margin_loss(kind, start + t * change).sum() for t in STEPS]
        curved = np.flatnonzero(d2)  # modified Huber loss is straight or flat for most rows
        bent = xs[curved] if len(curved) < len(xs) else xs
        out[j] = np.concatenate([losses, (d1 * ys) @ xs, ((bent * d2[curved, None]).T @ bent).ravel()])
    return out


def newton_steps(n: Sequence[int], ridges: Sequence[float], d: int, max_iter: int, measure: Callable[[dict], dict]) -> list[np.ndarray | None]:
    """Minimise mean margin loss + 0.5 sum(ridge w^2) over (intercept, weights) for problems of ``n`` rows side by side.

    ``measure`` maps {problem: (weights, step)} to the sums of ``_margin_sums``.
    They hold the objective at every candidate step length and the derivatives
    at the full step, so only a shortened step is measured twice. A problem that
    hasn't converged after ``max_iter`` steps gives None.
    """
    pen = [np.append(0.0, np.full(d, ridge)) for ridge in ridges]
    weights = [np.zeros(d + 1) for _ in ridges]
    k = len(STEPS)
    still = np.zeros(d + 1)
    seen = measure({j: (w, still) for j, w in enumerate(weights)})
    for _ in range(max_iter):
        moves = {}
        for j, v in seen.items():
            grad = v[k:k + d + 1] / n[j] + pen[j] * weights[j]
            if np.linalg.norm(grad) >= 1e-9:
                hess = v[k + d + 1:].reshape(d + 1, d + 1) / n[j] + np.diag(pen[j]) + 1e-10 * np.eye(d + 1)
                moves[j] = (weights[j], -np.linalg.lstsq(hess, grad, rcond=None)[0])
        if not moves:
            return weights
        tried, seen, shortened = measure(moves), {}, {}
        for j, (w, step) in moves.items():
            objs = [tried[j][i] / n[j] + 0.5 * float(np.sum(pen[j] * (w + t * step) ** 2)) for i, t in enumerate(STEPS)]
            best = int(np.argmin(objs))
            weights[j] = w + STEPS[best] * step
            if objs[-1] - objs[best] <= 1e-9 * max(1.0, abs(objs[-1])):
                continue
            if STEPS[best] == 1.0:
                seen[j] = tried[j]
            else:
                shortened[j] = (weights[j], still)
        if shortened:
            seen |= measure(shortened)
    return [None if j in seen else w for j, w in enumerate(weights)]


def newton_linear(data: DataFrame, d: int, kind: str, problems: Sequence[tuple], max_iter: int,
                  bytes_in_task: int = BYTES_IN_TASK) -> list[np.ndarray]:
    """Weights (intercept first) of each of the ``problems``: left-out fold or None, and ridge penalty by number of rows.

    Problems of large tables advance together in distributed passes over
    ``data`` (_x, _y, _fold). Where the rows take at most ``bytes_in_task``, each
    left-out fold has one task that makes all steps of its problems.
    """
    counts = {(r["_fold"], r["_y"]): r["count"] for r in data.groupBy("_fold", "_y").count().collect()}
    cases, controls = ([sum(n for (fold, y), n in counts.items() if fold != out and y == label) for out, _ in problems] for label in (1, 0))
    # Without both classes there is no optimum to find: the model always predicts the one there is.
    weights = [np.append((1.0 if kind == "modified_huber" else 40.0) * (1 if some else -1), np.zeros(d)) for some in cases]
    open_ = [j for j in range(len(problems)) if cases[j] and controls[j]]
    n = [cases[j] + controls[j] for j in open_]
    ridges = [problems[j][1](rows) for j, rows in zip(open_, n)]
    left_out = [problems[j][0] for j in open_]

    def passes(moves: dict) -> dict:
        def partial(pdf):
            return {str(j): v for j, v in _margin_sums(_margin_rows(pdf), kind, left_out, moves).items()} if len(pdf) else {}

        sums = grouped_sums(data, len(STEPS) + (d + 1) * (d + 2), partial, ["_x", "_y", "_fold"])
        return {int(j): v for j, v in sums.items()}

    def in_one_task(pdf: pd.DataFrame) -> pd.DataFrame:
        own = [j for j, out in enumerate(left_out) if (NO_FOLD if out is None else out) == pdf["_out"][0]]
        rows = _margin_rows(pdf)
        found = newton_steps([n[j] for j in own], [ridges[j] for j in own], d, max_iter,
                             lambda moves: _margin_sums(rows, kind, [None] * len(own), moves))
        return pd.DataFrame({"problem": own, "weights": found})

    if not open_:
        return weights
    if sum(counts.values()) * (d + 2) * 8 <= bytes_in_task:
        outs = sorted({NO_FOLD if out is None else out for out in left_out})
        copies = data.withColumn("_out", F.explode(F.array(*map(F.lit, outs)))).where("_fold <> _out")
        solved = copies.groupBy("_out").applyInPandas(in_one_task, "problem int, weights array<double>").collect()
        found = [w and np.array(w) for _, w in sorted(solved)]
    else:
        found = newton_steps(n, ridges, d, max_iter, passes)
    for j, w in zip(open_, found):
        if w is None:
            raise RuntimeError(f"{kind} did not converge in {max_iter} Newton steps")
        weights[j] = w
    return weights


class LinearLearner:
    """A linear model found by Newton steps; all folds and settings are fitted in the same passes."""

    def fit(self, train: DataFrame, features: Sequence[str], seed: int = 42) -> Fitted:
        return self._fit_all(train.drop("_fold"), features, [(self, None)])[0]

    @classmethod
    def fit_folds(cls, data: DataFrame, features: Sequence[str], settings: Sequence[dict], folds: int, seed: int = 42) -> dict:
        """{(setting index, fold): model fitted on the other folds}."""
        keys = [(i, f) for i in range(len(settings)) for f in range(1, folds + 1)]
        return dict(zip(keys, cls._fit_all(data, features, [(cls(**settings[i]), f) for i, f in keys])))

    @classmethod
    def _fit_all(cls, train: DataFrame, features: Sequence[str], jobs: Sequence[tuple]) -> list[Fitted]:
        data = _fold_data(train, features).persist()
        problems = [(fold, one.ridge) for one, fold in jobs]
        found = newton_linear(data, len(features), cls.name, problems, max(one.max_iter for one, _ in jobs))
        data.unpersist()
        return [LinearFitted(cls.name, list(features), w[1:].tolist(), float(w[0]), cls.link) for w in found]


class ModifiedHuberLearner(LinearLearner):
    """Linear model with modified Huber loss and ridge alpha (sklearn-style per-row penalty)."""

    name = "modified_huber"
    link = "clip"

    def __init__(self, alpha: float = 1e-4, max_iter: int = 300):
        self.alpha = alpha
        self.max_iter = max_iter

    def ridge(self, rows: int) -> float:
        return self.alpha


class LogisticLearner(LinearLearner):
    """Ridge logistic regression with C = 1: 0.5 ||w||^2 + summed log loss, intercept free.

    Newton's method reaches the unique optimum in a few distributed passes.
    """

    name = "logistic"
    link = "sigmoid"

    def __init__(self, c: float = 1.0, max_iter: int = 25):
        self.c = c
        self.max_iter = max_iter

    def ridge(self, rows: int) -> float:
        return 1.0 / (self.c * rows)


# ---------------------------------------------------------------- registry

LEARNERS = {
    "logistic": LogisticLearner,
    "gradient_boosting": lambda **p: SparkLearner("gradient_boosting", _gbt, p),
    "decision_tree": lambda **p: SparkLearner("decision_tree", _tree, p),
    "mlp": lambda **p: SparkLearner("mlp", _mlp, p),
    "lda": LDALearner,
    "qda": QDALearner,
    "modified_huber": ModifiedHuberLearner,
}


def register(name: str, factory) -> None:
    """Add a learner factory (keyword parameters in, learner with ``fit`` out)."""
    LEARNERS[name] = factory


def learner(name: str, **params):
    """The learner registered under ``name`` with its parameters; unknown names are an error."""
    import cohortstack.operators.forest  # these two register the remaining learners
    import cohortstack.operators.learners_extra

    if name not in LEARNERS:
        raise ValueError(f"unknown learner {name!r}; known: {sorted(LEARNERS)}")
    return LEARNERS[name](**params)


def load_fitted(spark, path: str) -> Fitted:
    """Load a model saved by ``Fitted.save``."""
    meta = _read_meta(spark, path)
    kind = meta["kind"]
    if kind == "spark":
        return SparkFitted(meta["name"], meta["features"], PipelineModel.load(f"{path}/pipeline"), meta.get("extra", {}))
    if kind == "gaussian":
        return GaussianFitted(meta["name"], meta["features"], meta["priors"], meta["means"], meta["precisions"], meta["logdets"])
    if kind == "linear":
        return LinearFitted(meta["name"], meta["features"], meta["weights"], meta["intercept"], meta["link"])
    if kind == "forest":
        from cohortstack.operators.forest import load_forest

        return load_forest(spark, meta, path)
    return _load_extra(spark, meta, path)


def _load_extra(spark, meta, path):
    from cohortstack.operators.learners_extra import load_extra

    return load_extra(spark, meta, path)

