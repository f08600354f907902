"""Variant selection jobs: LD pairs, pruning, clumping, polygenic scores and panels,
plus cohort preparation over a chosen panel and external validation of a stack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortstack.operators import calls as K
from cohortstack.operators import gwas as G
from cohortstack.operators import ld as LD
from cohortstack.operators import metrics as M
from cohortstack.operators import mltable as ML
from cohortstack.operators import prs as P
from cohortstack.operators import stacking as STK
from cohortstack.operators.phenotypes import SAMPLE_KEY
from cohortstack.operators.splits import holdout_split
from cohortstack.plans.genotypes import genotyped_people, study_clean_calls
from cohortstack.plans.mltable import known_panel, study_ml_table
from cohortstack.plans.prep import labelled_samples
from cohortstack.session import cut_lineage
from cohortstack.sources import sinks
from cohortstack.sources.tables import Study

COVARIATES = ["age", "sex", *[f"pc{i}" for i in range(1, 11)]]


def discovery_calls(study: Study, clean: DataFrame | None = None) -> DataFrame:
    """Clean calls of the discovery cohorts (not cached: the calls are the largest table)."""
    clean = study_clean_calls(study) if clean is None else clean
    disc = study.cohorts.where(F.col("role") == "discovery").select("cohort")
    return clean.join(disc, "cohort", "left_semi")


def kept_calls(clean: DataFrame) -> DataFrame:
    """The same calls from a Parquet copy in the shared scratch folder, for jobs that read them several times.

    The calls are then validated and searched for repeats once, and the copy
    takes a few bytes a call, far less than checkpointed rows.
    """
    path = sinks.scratch_path(clean.sparkSession, "clean-calls")
    clean.write.parquet(path)
    return clean.sparkSession.read.schema(clean.schema).parquet(path)


def ld_pairs(spark: SparkSession, root: str, window: int = 250_000, min_r2: float = 0.0) -> DataFrame:
    """Pairs of variants within ``window`` bp and their squared dosage correlation over discovery samples."""
    st = Study.load(spark, root)
    v = K.unique_variants(st.variants)
    out = LD.ld_pairs(v, kept_calls(discovery_calls(st)), window, min_r2)
    return out.select("chrom", "snp_a", "snp_b", "pos_a", "pos_b", "n", "r2")


def prune_candidates(study: Study, clean: DataFrame, maf: float = 0.01) -> DataFrame:
    qc = K.ranked_variants(clean, study.variants, maf)
    return qc.join(K.unique_variants(study.variants).select("snp"), "snp", "left_semi")


def ld_prune(spark: SparkSession, root: str, window: int = 10_000, r2: float = 0.1) -> DataFrame:
    """Variants kept by greedy LD pruning (maf >= 0.01, unique identifiers)."""
    st = Study.load(spark, root)
    clean = kept_calls(study_clean_calls(st))
    cands = prune_candidates(st, clean)
    return LD.ld_prune(cands, discovery_calls(st, clean), window, r2)


def clump_candidates(study: Study) -> DataFrame:
    h = G.kept(G.harmonize_alleles(study.gwas_stats, study.variants))
    return h.groupBy("snp", "chrom", "pos").agg(F.min("p").alias("p"))


def ld_clump(spark: SparkSession, root: str, p1: float = 1e-5, p2: float = 1e-5, window: int = 250_000, r2: float = 0.1) -> DataFrame:
    """Index variants of association clumps and how many neighbours each claimed."""
    st = Study.load(spark, root)
    candidates = known_panel(clump_candidates(st).where(F.col("p") <= max(p1, p2)))
    calls = kept_calls(discovery_calls(st, study_clean_calls(st, candidates)))
    return LD.ld_clump(candidates, calls, p1, p2, window, r2)


def people_to_score(study: Study) -> DataFrame:
    """Labelled discovery samples with a clean call: key, id, label and covariates."""
    discovery = study.cohorts.where(F.col("role") == "discovery").select("cohort")
    return labelled_samples(study).join(discovery, "cohort", "left_semi").join(genotyped_people(study), ["cohort", "fid", "iid"], "left_semi")


def _effects(study: Study) -> DataFrame:
    h = G.kept(G.harmonize_alleles(study.gwas_stats, study.variants))
    return h.select("snp", "beta_a1", "p")


def _scores(study: Study, people: DataFrame) -> DataFrame:
    """Polygenic scores of ``people``. Only their calls of variants with an effect are searched for repeats."""
    effects, people = known_panel(_effects(study)), known_panel(people)
    calls = K.keep_samples(K.extract_variants(study.calls, effects), people, SAMPLE_KEY)
    return P.polygenic_scores(effects, K.clean_calls(calls, study.samples, study.variants), people)


def polygenic_scores(spark: SparkSession, root: str) -> DataFrame:
    """Standardised polygenic scores of the ML-table samples at 69 p-value thresholds."""
    st = Study.load(spark, root)
    scores = _scores(st, people_to_score(st))
    return scores.select("cohort", "id", "level", "variants", "score")


def _complete_covariates(df: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in COVARIATES:
        x = F.col(c).cast("double")
        cond = cond & x.isNotNull() & ~F.isnan(x)
    return df.where(cond & (F.col("age") != -9))


def best_prs_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Per threshold, Nagelkerke R^2 the score adds to covariates; the best level flagged."""
    st = Study.load(spark, root)
    people = people_to_score(st).persist()
    return P.best_threshold(_scores(st, people), _complete_covariates(people), COVARIATES)


def prs_permutation_pvalue(spark: SparkSession, root: str, permutations: int = 10_000, seed: int = 42) -> DataFrame:
    """Empirical p-value of the best threshold's added R^2 under label permutation."""
    st = Study.load(spark, root)
    people = people_to_score(st).persist()
    scores = _scores(st, people).persist()
    return P.permutation_pvalue(scores, _complete_covariates(people), COVARIATES, permutations, seed)


def select_panel(study: Study, method: str, clean: DataFrame, people: DataFrame) -> DataFrame:
    """Panel (snp, counted_allele) by PRUNE or PRSICE over the given clean calls and labelled ``people``.

    PRSICE: clumping at p = 1 gives index variants; scores over them pick the
    best threshold L; the panel is the clump indexes at p1 = p2 = L.

    Both methods read the clean calls several times (QC and LD, or two clumping
    passes and a scoring pass). The clean calls come out of validation joins and
    a de-duplicating aggregation, so they are written once to the shared
    scratch folder instead of being rebuilt by every pass.
    """
    clean = kept_calls(clean)
    a1 = study.variants.select("snp", F.col("a1").alias("counted_allele")).dropDuplicates(["snp"])
    if method == "PRUNE":
        kept = LD.ld_prune(prune_candidates(study, clean), clean)
        return kept.select("snp").join(a1, "snp")
    if method == "PRSICE":
        cands = clump_candidates(study)
        index = LD.ld_clump(cands, clean, 1.0, 1.0).select("snp")
        eff = _effects(study).join(index, "snp", "left_semi")
        scores = P.polygenic_scores(eff, clean, people)
        best = P.best_threshold(scores, _complete_covariates(people), COVARIATES).where("best").first()
        if best is None:
            raise ValueError("no threshold could be scored, so no panel can be selected")
        level = best["level"]
        panel = LD.ld_clump(cands, clean, level, level).select("snp")
        return panel.join(a1, "snp")
    raise ValueError(f"unknown selection method {method!r}")


def select_variants(spark: SparkSession, root: str, method: str = "PRSICE") -> DataFrame:
    """Variant panel with counted alleles by PRUNE or PRSICE over the discovery cohorts."""
    st = Study.load(spark, root)
    if method == "PRUNE":
        a1 = K.unique_variants(st.variants).select("snp", F.col("a1").alias("counted_allele"))
        return ld_prune(spark, root).join(a1, "snp").select(F.lit(method).alias("method"), "snp", "counted_allele")
    clean = discovery_calls(st)
    panel = select_panel(st, method, clean, people_to_score(st).persist())
    return panel.select(F.lit(method).alias("method"), "snp", "counted_allele")


def prepared_tables(study: Study, method: str = "PRSICE", test_size: float = 0.25, seed: int = 42,
                    first: str | None = None, panel: DataFrame | None = None):
    """Split every discovery cohort, select a panel on the first cohort's train part only,
    and build ML tables with roles train, test and external over that panel."""
    clean = study_clean_calls(study)
    lab = labelled_samples(study)
    disc = study.cohorts.where(F.col("role") == "discovery").select("cohort")
    disc_lab = lab.join(disc, "cohort", "left_semi")
    if first is None:
        first = disc_lab.groupBy("cohort").count().orderBy(F.col("count").desc(), "cohort").first()["cohort"]
    roles = holdout_split(disc_lab.select("cohort", "id", "fid", "iid"), test_size, seed, per_cohort=True)
    key = ["cohort", "fid", "iid"]
    first_train = roles.where((F.col("cohort") == first) & (F.col("role") == "train")).select(*key)
    if panel is None:
        people = people_to_score(study).join(first_train, key, "left_semi").persist()
        panel = select_panel(study, method, clean.join(first_train, key, "left_semi"), people).persist()
    d = study_ml_table(study, "discovery", panel, ("fid", "iid"))
    e = study_ml_table(study, "external", panel)
    dr = d.df.join(roles.select(*key, "role"), key).drop("fid", "iid")
    er = e.df.withColumn("role", F.lit("external"))
    both = dr.unionByName(er)
    cols = ["cohort", "id", "role", "pheno", "age", "sex", *[f"pc{i}" for i in range(1, 11)], *d.panel]
    return both.select(*[F.col(f"`{c}`") for c in cols]), d.features, panel


def prepare_cohort(spark: SparkSession, root: str, method: str = "PRSICE", seed: int = 42) -> DataFrame:
    """Train, test and external ML tables over a panel chosen on the first cohort's train rows."""
    df, _, _ = prepared_tables(Study.load(spark, root), method, seed=seed)
    return df


def _stack_on_prepared(study: Study, method: str, seed: int, mode: str, max_tune: int):
    df, feats, panel = prepared_tables(study, method, seed=seed)
    df = df.persist()
    train = df.where(F.col("role") == "train")
    scaling = ML.fit_scaling(train, feats)
    scaled = scaling.apply(df).persist()
    tr = scaled.where(F.col("role") == "train").drop("role")
    meta_rows = scaled.where(F.col("role") == "test").drop("role")
    if mode == "1SmE":
        experts = STK.fit_algorithm_experts(tr, feats, ["random_forest", "logistic", "modified_huber", "qda"], seed, max_tune)
        passthrough = list(feats)
    else:
        from cohortstack.plans.stacking import group_experts

        res = group_experts(tr, feats, "cohort", seed, max_tune, labelled=tr.unionByName(meta_rows), keep_meta=False)
        experts = [e for _, e, _ in res]
        passthrough = []
    metaset = STK.meta_set(meta_rows, experts, passthrough).persist()
    meta_feats = [f"pred_{e.name}" for e in experts] + passthrough
    meta = STK.fit_meta(metaset, meta_feats, ["random_forest", "logistic", "modified_huber", "qda"], seed, max_tune)
    stack = STK.Stack(experts, meta, passthrough)
    external = scaled.where(F.col("role") == "external").drop("role")
    return stack, external, panel


def _external_report(scored: DataFrame) -> DataFrame:
    conf = M.confusion_metrics(scored, ["cohort"], predicted="predicted")
    auc = M.roc_auc(scored, ["cohort"])
    j = conf.join(auc.select("cohort", "auc_percent"), "cohort", "left")
    return j.select(
        "cohort", (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("n"),
        (F.col("auc_percent") / 100.0).alias("auc"), (F.col("accuracy_percent") / 100.0).alias("accuracy"),
        (F.col("balanced_accuracy_percent") / 100.0).alias("balanced_accuracy"), "kappa", "log_loss",
        "tn", "fp", "fn", "tp",
    )


def validate_external(spark: SparkSession, root: str, method: str = "PRSICE", seed: int = 42, max_tune: int = 10) -> DataFrame:
    """Per external cohort: metrics of the stack trained on the discovery cohorts."""
    stack, external, _ = _stack_on_prepared(Study.load(spark, root), method, seed, "1SmE", max_tune)
    return _external_report(stack.transform(external))


def cross_cohort_study(spark: SparkSession, root: str, mode: str = "1SmE", method: str = "PRSICE", seed: int = 42,
                       max_tune: int = 10, folder: str | None = None) -> DataFrame:
    """Panel, experts and stack on the discovery cohorts, then a report per external cohort (written out)."""
    stack, external, panel = _stack_on_prepared(Study.load(spark, root), method, seed, mode, max_tune)
    folder = folder or sinks.scratch_path(spark, "study")
    panel.write.mode("errorifexists").parquet(f"{folder}/panel")
    stack.save(f"{folder}/stack")
    report = _external_report(stack.transform(external)).persist()
    report.write.mode("errorifexists").parquet(f"{folder}/report")
    return report.select("cohort", "n", "auc", "balanced_accuracy", "kappa", "log_loss")


def _shrunken(study: Study, clean: DataFrame, heritability: float) -> DataFrame:
    from cohortstack.operators.shrink import shrink_effects as shrink

    h = G.kept(G.harmonize_alleles(study.gwas_stats, study.variants))
    norm = G.normalize_summary_stats(study.gwas_stats).groupBy("snp").agg(F.max("n").alias("n"))
    # Of several rows for one variant, the most significant counts.
    one = h.join(norm, "snp").groupBy("snp").agg(F.min(F.struct(F.coalesce("p", F.lit(2.0)), "se", "beta_a1", "chrom", "pos", "n")).alias("row"))
    return shrink(one.select("snp", *[f"row.{c}" for c in ("chrom", "pos", "beta_a1", "se", "n")]), clean, heritability)


def shrink_effects(spark: SparkSession, root: str, heritability: float = 0.5) -> DataFrame:
    """LD-aware ridge re-estimate of matched association effects per 1 Mb block (discovery samples)."""
    st = Study.load(spark, root)
    return _shrunken(st, kept_calls(discovery_calls(st)), heritability)


def select_variants_shrunken(spark: SparkSession, root: str, cutoff: float = 1.0, heritability: float = 0.5,
                             window: int = 10_000, r2: float = 0.1, path: str | None = None) -> DataFrame:
    """Panel by shrunken effects: keep variants whose effect holds its sign and is strong after
    shrinking (in standard errors), then prune linked ones. The panel is written."""
    st = Study.load(spark, root)
    clean = kept_calls(discovery_calls(st))
    effects = cut_lineage(_shrunken(st, clean, heritability))
    strong = G.filter_concordant(effects.withColumn("strength", F.col("beta_shrunk") / F.col("se")), "beta_a1", "strength", cutoff)
    candidates = strong.select("snp", "chrom", "pos").join(K.allele_frequencies(clean), "snp")
    kept = LD.ld_prune(candidates, clean.join(candidates, "snp", "left_semi"), window, r2).select("snp")
    a1 = st.variants.select("snp", F.col("a1").alias("counted_allele")).distinct()
    panel = effects.join(kept, "snp", "left_semi").join(a1, "snp").select("snp", "counted_allele", F.col("beta_a1").alias("raw"), F.col("beta_shrunk").alias("shrunken"))
    path = path or sinks.scratch_path(spark, "shrunken-panel")
    panel.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def select_variants_prune_panel(spark: SparkSession, root: str) -> DataFrame:
    """Per chromosome, how many variants enter linkage pruning and how many are kept."""
    st = Study.load(spark, root)
    clean = kept_calls(study_clean_calls(st))
    candidates = cut_lineage(prune_candidates(st, clean))
    kept = LD.ld_prune(candidates, discovery_calls(st, clean)).select("snp", F.lit(1).alias("kept"))
    return candidates.join(kept, "snp", "left").groupBy("chrom").agg(F.count(F.lit(1)).alias("candidates"), F.count("kept").alias("kept"))
