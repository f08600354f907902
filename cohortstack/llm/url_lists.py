"""Filter web captures by the list entries that were active when they were fetched.

Lists of addresses change: entries are added and removed at some date. The dated
changes become validity intervals, and an as-of join evaluates every capture
against the intervals that hold its fetch time. An entry names a domain, which
covers its subdomains, or a domain with the beginning of a path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortstack.llm.html_text import host_of


def validity_intervals(changes: DataFrame) -> DataFrame:
    """(list, domain, path, valid_from, valid_to) from dated changes (list, entry, action, changed_at).

    ``action`` is ``add`` or ``remove``. An entry is active from an addition to
    the next removal (null: still active); of changes at one time a removal
    counts. Rows with a null value take no part; repeated rows change nothing.
    """
    rows = changes.select("list", F.lower(F.regexp_replace("entry", r"^(?:[a-z]+://)?(?:www\.)?", "")).alias("entry"), "action", "changed_at")
    state = rows.dropna().groupBy("list", "entry", "changed_at").agg(F.max(F.col("action") == "remove").alias("removed"))
    order = Window.partitionBy("list", "entry").orderBy("changed_at")
    until = F.lead("changed_at").over(order)
    parts = F.split("entry", "/", 2)
    return (
        state.withColumn("valid_to", until)
        .where(~F.col("removed"))
        .select(
            "list",
            parts[0].alias("domain"),
            F.regexp_replace(F.coalesce(F.get(parts, F.lit(1)), F.lit("")), "/+$", "").alias("path"),
            F.col("changed_at").alias("valid_from"),
            "valid_to",
        )
    )


def _domains(host: Column) -> Column:
    """The host and all domains above it."""
    labels = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )


def active_lists(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` (url, fetched_at and any others) with ``lists``: the sorted lists that held the address when it was fetched.

    Equal captures are evaluated once. Captures without a host or a fetch time
    are on no list. A present column ``lists`` is replaced.
    """
    asked = captures.select(F.col("url").alias("c_url"), F.col("fetched_at").alias("c_at")).dropna().distinct()
    path = F.lower(F.regexp_extract("c_url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]+/*([^?#]*)", 1))
    keyed = asked.withColumn("host", host_of("c_url")).where(F.col("host").isNotNull())
    keyed = keyed.select("c_url", "c_at", F.concat(path, F.lit("/")).alias("c_path"), F.explode(_domains(F.col("host"))).alias("domain"))
    active = (F.col("c_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("c_at") < F.col("valid_to")))
    below = (F.col("path") == "") | F.startswith(F.col("c_path"), F.concat("path", F.lit("/")))
    hits = keyed.join(validity_intervals(changes), "domain").where(active & below)
    held = hits.groupBy("c_url", "c_at").agg(F.array_sort(F.collect_set("list")).alias("c_lists"))
    rows = captures.drop("lists")
    joined = rows.join(held, (rows["url"] == held["c_url"]) & (rows["fetched_at"] == held["c_at"]), "left")
    return joined.withColumn("lists", F.coalesce("c_lists", F.array().cast("array<string>"))).drop("c_url", "c_at", "c_lists")
