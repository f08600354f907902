"""Jobs that fit, compare, tune, save and apply classifiers on the munged discovery table.

The munged table carries the trainer's 70/30 roles (seed 42); every learner is
fitted on its train rows and scored on its test rows.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortstack.operators import learners as L
from cohortstack.operators import metrics as M
from cohortstack.operators import mltable as ML
from cohortstack.operators import selection as SEL
from cohortstack.operators.cohort import align_columns
from cohortstack.plans.genotypes import study_clean_calls
from cohortstack.plans.mltable import default_panel, munged_table, study_ml_table
from cohortstack.sources import sinks
from cohortstack.sources.tables import Study

SCORE_COLUMNS = ["cohort", "id", "pheno", "probability", "predicted"]


def _munged(spark: SparkSession, root: str):
    df, feats = munged_table(Study.load(spark, root))
    df = df.persist()
    return df, feats, df.where(F.col("role") == "train"), df.where(F.col("role") == "test")


def fit_and_score(spark: SparkSession, root: str, name: str, seed: int = 42, **params) -> DataFrame:
    """Fit learner ``name`` on the munged train rows and score the test rows."""
    _, feats, train, test = _munged(spark, root)
    model = L.learner(name, **params).fit(train, feats, seed)
    return model.transform(test).select(*SCORE_COLUMNS)


def fit_logistic(spark, root):
    """Ridge logistic regression (C = 1) scored on held-out rows."""
    return fit_and_score(spark, root, "logistic")


def fit_random_forest(spark, root):
    """Random forest of 100 Gini trees, square-root feature sampling."""
    return fit_and_score(spark, root, "random_forest")


def fit_adaboost(spark, root):
    """AdaBoost of 50 decision stumps."""
    return fit_and_score(spark, root, "adaboost")


def fit_gradient_boosting(spark, root):
    """Gradient-boosted trees: 100 depth-3 trees at rate 0.1."""
    return fit_and_score(spark, root, "gradient_boosting")


def fit_modified_huber(spark, root):
    """Linear classifier with modified Huber loss, probability from the clipped margin."""
    return fit_and_score(spark, root, "modified_huber")


def fit_rbf_svm(spark, root):
    """RBF-kernel SVM (random-feature approximation) with Platt probabilities."""
    return fit_and_score(spark, root, "rbf_svm")


def fit_mlp(spark, root):
    """One-hidden-layer network of 100 units."""
    return fit_and_score(spark, root, "mlp")


def knn_classify(spark, root):
    """Exact vote of the five nearest training rows."""
    return fit_and_score(spark, root, "knn")


def fit_lda(spark, root):
    """Linear discriminant analysis with pooled covariance."""
    return fit_and_score(spark, root, "lda")


def fit_qda(spark, root):
    """Quadratic discriminant analysis with lightly regularised covariances."""
    return fit_and_score(spark, root, "qda")


def fit_bagging(spark, root):
    """Bagging of ten bootstrap trees over all features."""
    return fit_and_score(spark, root, "bagging")


def fit_newton_boosting(spark, root):
    """Second-order boosted trees: 100 depth-6 trees at step 0.3."""
    return fit_and_score(spark, root, "newton_boosting")


def fit_decision_tree(spark, root):
    """One fully grown Gini tree."""
    return fit_and_score(spark, root, "decision_tree")


def fit_lasso_logistic(spark, root):
    """Lasso logistic regression with the penalty chosen by inner 3-fold log loss."""
    _, feats, train, test = _munged(spark, root)
    model = L.learner("lasso_logistic").fit(train, feats)
    nonzero = sum(1 for w in model.weights if w != 0.0)
    return model.transform(test).select(*SCORE_COLUMNS, F.lit(nonzero).cast("int").alias("nonzero"))


def fit_complement_nb(spark, root):
    """Complement naive Bayes on panel allele counts (missing as 0), munge rows and roles."""
    st = Study.load(spark, root)
    t = study_ml_table(st)
    munged, _ = munged_table(st)
    roles = munged.select("cohort", "id", "role").distinct()
    raw = t.df.join(roles, ["cohort", "id"], "inner").persist()
    feats = list(t.panel)
    model = L.learner("complement_nb").fit(raw.where(F.col("role") == "train"), feats)
    return model.transform(raw.where(F.col("role") == "test")).select(*SCORE_COLUMNS)


def compete_classifiers(spark: SparkSession, root: str, algorithms=tuple(SEL.DEFAULT_TWELVE), seed: int = 42) -> DataFrame:
    """One metric row per named learner on the munged 70/30 split, with runtime."""
    _, feats, train, test = _munged(spark, root)
    log, _ = SEL.compete(train, test, feats, list(algorithms), seed)
    return SEL.competition_columns(log)


def _competition(spark, root, algorithms, seed):
    df, feats, train, test = _munged(spark, root)
    log, entries = SEL.compete(train, test, feats, list(algorithms), seed)
    return df, feats, train, test, log.persist(), entries


def cross_validate(spark: SparkSession, root: str, k: int = 5, algorithms=("random_forest", "logistic", "decision_tree"), seed: int = 42) -> DataFrame:
    """Metrics per learner and contiguous fold, with scaling refitted inside each fold."""
    st = Study.load(spark, root)
    t = study_ml_table(st)
    cv = SEL.cross_validate(t.df.persist(), t.features, list(algorithms), k, seed)
    return cv.select(
        "algorithm", F.col("fold").cast("int"), F.col("test_rows").cast("long"),
        "auc_percent", "balanced_accuracy_percent", "kappa", "log_loss",
    )


def refit_best(spark: SparkSession, root: str, metric: str = "AUC", algorithms=tuple(SEL.DEFAULT_TWELVE),
               seed: int = 42, model_path: str | None = None) -> DataFrame:
    """The competition winner, its test metrics and trained mean; the model is saved with its columns."""
    _, feats, train, test, log, entries = _competition(spark, root, algorithms, seed)
    best = SEL.pick(log, metric).first()
    entry = next(e for e in entries if e.algorithm == best["algorithm"])
    path = model_path or sinks.scratch_path(spark, "refit")
    entry.model.save(path)
    return spark.createDataFrame(
        [(best["algorithm"], best["auc_percent"], best["balanced_accuracy_percent"], best["balanced_accuracy_percent"])],
        "algorithm string, auc_percent double, balanced_accuracy_percent double, trained_mean double",
    )


def tune_best(spark: SparkSession, root: str, max_tune: int = 50, folds: int = 5, metric: str = "AUC",
              seed: int = 42, algorithms=tuple(SEL.DEFAULT_TWELVE), model_path: str | None = None) -> DataFrame:
    """Bounded search over the winner's settings; the tuned model is kept (and saved) only if it beats the default."""
    _, feats, train, test, log, _ = _competition(spark, root, algorithms, seed)
    winner = SEL.pick(log, metric).first()["algorithm"]
    res = SEL.tune(train, feats, winner, max_tune, folds, metric, seed)
    if res.kept and res.model is not None:
        res.model.save(f"{model_path or sinks.scratch_path(spark, 'tuned')}/tuned")
    return spark.createDataFrame(
        [(res.algorithm, res.settings, res.untuned_mean, res.tuned_mean, res.kept)],
        "algorithm string, settings int, untuned_mean double, tuned_mean double, kept boolean",
    )


def prediction_rows(model: L.Fitted, df: DataFrame) -> DataFrame:
    out = model.transform(df)
    return out.select(
        "cohort", "id", "role",
        F.col("pheno").alias("case_reported"),
        F.col("probability").alias("case_probability"),
        F.col("predicted").alias("case_predicted"),
    )


def prediction_table(spark: SparkSession, root: str) -> DataFrame:
    """LDA predictions for every munged row, withheld and training, told apart by role."""
    df, feats, train, _ = _munged(spark, root)
    model = L.learner("lda").fit(train, feats)
    return prediction_rows(model, df)


def train_classifiers(spark: SparkSession, root: str, folder: str | None = None,
                      algorithms=tuple(SEL.DEFAULT_TWELVE), metric: str = "AUC", seed: int = 42) -> DataFrame:
    """Whole training job: competition, winner refit, predictions, ROC, histogram and results written."""
    df, feats, train, test, log, entries = _competition(spark, root, algorithms, seed)
    folder = folder or sinks.scratch_path(spark, "train")
    best = SEL.pick(log, metric).first()
    entry = next(e for e in entries if e.algorithm == best["algorithm"])
    entry.model.save(f"{folder}/model")
    SEL.competition_columns(log).write.mode("errorifexists").option("header", "true").csv(f"{folder}/competition")
    spark.createDataFrame([(best["algorithm"], best["balanced_accuracy_percent"])], "best_algorithm string, trained_mean double") \
        .write.mode("errorifexists").option("header", "true").csv(f"{folder}/best")
    preds = prediction_rows(entry.model, df).persist()
    preds.write.mode("errorifexists").parquet(f"{folder}/predictions")
    scored = preds.select("role", F.col("case_reported").alias("pheno"), F.col("case_probability").alias("probability"))
    M.roc_curve(scored.where(F.col("role") == "test")).write.mode("errorifexists").parquet(f"{folder}/roc")
    M.probability_histogram(scored, by=["role"]).write.mode("errorifexists").parquet(f"{folder}/histogram")
    return log.select(
        "algorithm", "auc_percent", "balanced_accuracy_percent", (F.col("algorithm") == best["algorithm"]).alias("winner")
    )


def save_with_scaling(model: L.Fitted, scaling: ML.Scaling, path: str, spark: SparkSession) -> None:
    """Save a model together with the training statistics its inputs were scaled with."""
    model.save(f"{path}/model")
    spark.createDataFrame([(json.dumps(scaling.to_json()),)], "s string").coalesce(1).write.mode("errorifexists").text(f"{path}/scaling")


def load_with_scaling(spark: SparkSession, path: str) -> tuple[L.Fitted, ML.Scaling]:
    """Load a saved model, preferring the tuned one when it was saved."""
    scaling = ML.Scaling.from_json(json.loads(spark.read.text(f"{path}/scaling").first()[0]))
    tuned = f"{path}/tuned"
    target = tuned if sinks.path_exists(spark, f"{tuned}/meta") else f"{path}/model"
    return L.load_fitted(spark, target), scaling


def score_saved_model(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Score external cohorts with a saved LDA: saved scaling, then columns aligned to the model's list."""
    st = Study.load(spark, root)
    panel = default_panel(st)
    disc = study_ml_table(st, "discovery", panel)
    munged, feats = munged_table(st)
    raw_train = disc.df.join(munged.where(F.col("role") == "train").select("cohort", "id"), ["cohort", "id"], "left_semi")
    scaling = ML.fit_scaling(raw_train, disc.features)
    model = L.learner("lda").fit(munged.where(F.col("role") == "train"), feats)
    path = path or sinks.scratch_path(spark, "lda")
    save_with_scaling(model, scaling, path, spark)
    loaded, sc = load_with_scaling(spark, path)
    ext = study_ml_table(st, "external", panel).df
    aligned = align_columns(ext, ["cohort", "id", "pheno", *loaded.features])
    return loaded.transform(sc.apply(aligned)).select(*SCORE_COLUMNS)


def _regression_metrics(scored: DataFrame, name: str, runtime: float) -> DataFrame:
    err = F.col("prediction") - F.col("target")
    agg = scored.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("sse"), F.var_pop("target").alias("vt"), F.count(F.lit(1)).alias("n"),
        F.var_pop(err).alias("ve"),
    )
    return agg.select(
        F.lit(name).alias("algorithm"), "rmse", "mae",
        (1.0 - F.col("sse") / (F.col("vt") * F.col("n"))).alias("r2"),
        (1.0 - F.col("ve") / F.col("vt")).alias("explained_variance"),
        F.lit(float(runtime)).alias("runtime_seconds"),
    )


def compete_regressors(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Continuous counterpart of the competition: predict the smell-test score from munged features."""
    import time

    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor

    from cohortstack.operators.clinical import one_record_per_id

    st = Study.load(spark, root)
    df, feats = munged_table(st)
    clin = one_record_per_id(st.clinical, st.samples).select("id", F.col("upsit").cast("double").alias("target"))
    data = df.join(clin.where(F.col("target").isNotNull()), "id", "inner").withColumn(
        "_vec", array_to_vector(L.feature_array(feats))).persist()
    train, test = data.where(F.col("role") == "train"), data.where(F.col("role") == "test")
    learners = [
        ("linear", LinearRegression(featuresCol="_vec", labelCol="target", regParam=0.0)),
        ("random_forest", RandomForestRegressor(featuresCol="_vec", labelCol="target", numTrees=100, seed=seed)),
        ("gradient_boosting", GBTRegressor(featuresCol="_vec", labelCol="target", maxIter=100, maxDepth=3, stepSize=0.1, seed=seed)),
    ]
    out = None
    for name, est in learners:
        t0 = time.time()
        model = est.fit(L.training_order(train))
        runtime = time.time() - t0
        part = _regression_metrics(model.transform(test), name, runtime)
        out = part if out is None else out.unionByName(part)
    return out


def rank_features(spark: SparkSession, root: str, num_trees: int = 50, top_k: int = 50, seed: int = 42) -> DataFrame:
    """Forest importance of every munged feature; the top k are selected."""
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.functions import array_to_vector
    from pyspark.sql import Window

    df, feats = munged_table(Study.load(spark, root))
    train = L.training_order(df.where(F.col("role") == "train")).select(
        array_to_vector(L.feature_array(feats)).alias("_vec"), F.col("pheno").cast("double").alias("_label"))
    model = RandomForestClassifier(featuresCol="_vec", labelCol="_label", numTrees=num_trees, seed=seed).fit(train)
    imp = model.featureImportances.toArray().tolist()
    rows = spark.createDataFrame([(f, float(v)) for f, v in zip(feats, imp)], "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))  # one row per feature: small
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("selected", F.col("rank") <= top_k)


def materialize_folds(spark: SparkSession, root: str, k: int = 5, folder: str | None = None, lazy: bool = True) -> DataFrame:
    """Write samples, covariates, current phenotypes and clean calls per fold and role of the largest cohort."""
    from cohortstack.operators.phenotypes import current_phenotypes
    from cohortstack.operators.splits import kfold_assign
    from cohortstack.plans.mltable import largest_discovery_cohort
    from cohortstack.plans.prep import labelled_samples
    from cohortstack.sources.folds import materialize

    st = Study.load(spark, root)
    cohort = largest_discovery_cohort(st)
    lab = labelled_samples(st).where(F.col("cohort") == cohort)
    assignment = kfold_assign(lab.select("cohort", "id", "fid", "iid"), k).persist()
    key = ["cohort", "fid", "iid"]
    tables = {
        "samples": assignment.select(*key, "id"),
        "covariates": st.covariates.where(F.col("cohort") == cohort),
        "phenotypes": current_phenotypes(st.phenotypes).where(F.col("cohort") == cohort),
        "calls": study_clean_calls(st).where(F.col("cohort") == cohort),
    }
    folder = folder or sinks.scratch_path(spark, "folds")
    return materialize(spark, folder, assignment.select(*key, "fold"), tables, k, lazy)
