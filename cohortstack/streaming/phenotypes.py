"""Incremental phenotype upsert on Structured Streaming.

New phenotype files land in a folder; each micro-batch is merged into the
stored distinct history (union + distinct, so replays and reorderings change
nothing) and the current-label table is rewritten from it. The stream's
checkpoint makes a restart resume where it stopped; because the merge is
idempotent, a batch replayed after a failure yields the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortstack.operators.phenotypes import current_phenotypes, merge_phenotypes
from cohortstack.sources.sinks import path_exists, restore_interrupted, write_table_atomic


def upsert_batch(spark: SparkSession, batch: DataFrame, history_path: str, current_path: str) -> None:
    """Merge one batch into the history table and rewrite the current table (both atomically)."""
    restore_interrupted(spark, history_path)
    if path_exists(spark, history_path):
        old = spark.read.parquet(history_path)
        merged = merge_phenotypes(old, batch)
    else:
        merged = merge_phenotypes(batch.limit(0), batch)
    staged = merged.persist()
    staged.count()
    write_table_atomic(staged, history_path)
    write_table_atomic(current_phenotypes(spark.read.parquet(history_path)), current_path)
    staged.unpersist()


def run_upsert(spark: SparkSession, source: str, history_path: str, current_path: str, checkpoint: str) -> DataFrame:
    """Process every phenotype file available in ``source`` and return the current table."""
    schema = spark.read.parquet(source).schema
    stream = spark.readStream.schema(schema).parquet(source)

    def each(batch: DataFrame, epoch: int) -> None:
        upsert_batch(batch.sparkSession, batch, history_path, current_path)

    q = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return spark.read.parquet(current_path)
