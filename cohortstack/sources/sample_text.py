"""Text tables of samples: fields between blanks, with a header line in each file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_sample_text(spark: SparkSession, paths: str | Sequence[str], schema: str, missing: str = "NA") -> tuple[DataFrame, DataFrame]:
    """Rows of text files with the columns of ``schema``, and the lines that were set aside.

    The first line of a file that isn't empty names its columns, in any order and
    case; a column that a file lacks is null. Fields lie between spaces or tabs,
    however many. ``missing`` stands for null. Empty lines are no rows.

    Rows also have ``file``. Lines set aside (file, line, reason) have another
    number of fields than their header, or a value that is not of its column's type.
    """
    columns = T._parse_datatype_string(schema).fields
    trimmed = F.regexp_replace("value", "^[ \t]+|[ \t]+$", "")
    lines = spark.read.text(paths).select(
        trimmed.alias("line"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("at")
    ).where(F.col("line") != "")
    # Lines of one block are numbered in order, and one block of each file starts at 0.
    first = F.min(F.struct("at", "line"))
    headers = lines.where("start = 0").groupBy("file").agg(first.alias("header")).select(
        "file", F.col("header.at").alias("header_at"), F.split(F.lower("header.line"), "[ \t]+").alias("names"))
    fields = lines.join(headers, "file").where(F.col("at") != F.col("header_at")).withColumn("fields", F.split("line", "[ \t]+"))

    def text(name: str):
        found = F.get("fields", F.array_position("names", name.lower()).cast("int") - 1)
        return F.when(found != missing, found)

    values = {c.name: text(c.name).try_cast(c.dataType) for c in columns}
    mistyped = [text(name).isNotNull() & value.isNull() for name, value in values.items()]
    reason = F.when(F.size("fields") != F.size("names"), "field count").when(F.array_contains(F.array(*mistyped), True), "type")
    judged = fields.withColumn("reason", reason)
    rows = judged.where("reason is null").select("file", *[value.alias(name) for name, value in values.items()])
    return rows, judged.where("reason is not null").select("file", "line", "reason")
