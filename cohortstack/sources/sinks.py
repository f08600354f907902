"""Sinks: atomic Parquet tables, delimited text exports and resumable partitioned writes.

Paths are arguments. Scratch output of the registered jobs goes under the
session's shared checkpoint folder, never a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortstack.session import checkpoint_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for this run's outputs."""
    return f"{checkpoint_dir(spark).rstrip('/')}/cohortstack-out/{name}-{uuid.uuid4().hex[:12]}"


# Tables swapped in by this process. A superseded version is deleted only when
# this process wrote it; a version from an earlier run is kept beside the table.
_WRITTEN_THIS_RUN: set[str] = set()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def restore_interrupted(spark: SparkSession, path: str) -> None:
    """Bring back a table whose replacement stopped after the old version was set aside."""
    fs, target, jvm = _fs(spark, path)
    if fs.exists(target):
        return
    kept = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}.__old-*")) or []
    versions = sorted(kept, key=lambda status: status.getModificationTime())
    if versions:
        fs.rename(versions[-1].getPath(), target)


def write_table_atomic(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write Parquet to a staging folder, then swap it into ``path`` by renames.

    Readers see either the old or the new table, never a half-written one. The
    replaced version is removed only when this process wrote it earlier in the
    same run; a version left by another run is kept as ``<path>.__old-<tag>``.
    """
    spark = df.sparkSession
    restore_interrupted(spark, path)
    tag = uuid.uuid4().hex[:12]
    staging = f"{path.rstrip('/')}.__staging-{tag}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    fs, target, jvm = _fs(spark, path)
    staged = jvm.org.apache.hadoop.fs.Path(staging)
    old = None
    if fs.exists(target):
        old = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}.__old-{tag}")
        fs.rename(target, old)
    fs.rename(staged, target)
    if old is not None and path in _WRITTEN_THIS_RUN:
        fs.delete(old, True)
    _WRITTEN_THIS_RUN.add(path)
    return path


def computed_once(spark: SparkSession, folder: str, schema: str, compute: Callable[[], DataFrame]) -> DataFrame:
    """Rows of ``compute()``, written below ``folder`` on first use and read from there ever after.

    Each attempt writes a folder of its own and counts once Spark has marked it
    as finished, so whatever a stopped run left half-written is never read.
    """
    fs, target, jvm = _fs(spark, folder)
    attempts = sorted(str(status.getPath()) for status in fs.listStatus(target)) if fs.exists(target) else []
    path = next((a for a in attempts if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{a}/_SUCCESS"))), None)
    if path is None:
        path = f"{folder.rstrip('/')}/attempt-{uuid.uuid4().hex[:12]}"
        compute().write.mode("errorifexists").parquet(path)
    return spark.read.schema(schema).parquet(path)


def write_delimited(df: DataFrame, path: str, sep: str, header: bool = True) -> None:
    """Delimited text with a header per part file and NA for missing values."""
    (
        df.write.mode("errorifexists")
        .option("sep", sep)
        .option("header", str(header).lower())
        .option("nullValue", "NA")
        .option("emptyValue", "")
        .csv(path)
    )


def read_delimited(spark: SparkSession, path: str, sep: str, schema) -> DataFrame:
    """Read back a delimited export with the schema it was written with."""
    return spark.read.option("sep", sep).option("header", "true").option("nullValue", "NA").schema(schema).csv(path)


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """One value per line, no header."""
    df.select(column).write.mode("errorifexists").text(path)
