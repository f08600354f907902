"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortstack.llm.columns import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every end of ``edges`` (a, b); a component is named by its smallest id.

    Each round, a node takes the smallest label around it and then the label of
    that label, so the number of rounds grows with the logarithm of the longest
    path. Rounds are written to the shared checkpoint folder.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("m")).select("id", F.least("id", "m").alias("component")), "labels")
    while True:
        near = both.join(labels.select(F.col("id").alias("b"), F.col("component").alias("near")), "b")
        nearest = near.groupBy(F.col("a").alias("id")).agg(F.min("near").alias("near"))
        step = labels.join(nearest, "id").select(
            "id", F.col("component").alias("before"), F.least("component", "near").alias("label")
        )
        jump = labels.select(F.col("id").alias("label"), F.col("component").alias("further"))
        after = stored(
            step.join(jump, "label", "left").select("id", "before", F.least("label", "further").alias("component")), "labels"
        )
        changed = after.where("component <> before").limit(1).count()
        labels = after.select("id", "component")
        if not changed:
            return labels
