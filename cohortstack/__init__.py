"""Spark-native cohort stacking: genotype and clinical tables to stacked classifiers.

The package turns multi-cohort case-control tables (long genotype calls, variant
annotations, association statistics, sample sheets, covariates, phenotypes and
clinical records) into model-ready tables, selects variants by linkage pruning,
clumping and polygenic scoring, makes exact repeatable splits, fits and tunes
classifiers, stacks them into two-level models and reports metrics, all as
Spark DataFrame and Spark ML jobs.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
