"""How far the sources of each language differ in their words.

Each task counts the terms of its texts with Arrow's compute functions; Spark
merges these partial counts. Terms are then dealt into shards, columnar tables
of a bounded size, and every shard gives the divergence of each pair of sources
over its own terms. Sums over the shards are the result.

All shares are whole numbers (billionths), so results do not depend on the order
of additions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortstack.llm.columns import slices, stored

#: What separates terms: all ASCII characters but letters.
_SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"

#: So many counts at most, on average, are compared by one task.
SHARD_ROWS = 500_000

#: Bytes of text counted together; larger slices leave fewer partial counts to merge.
_SLICE = 8 << 20

#: Cells of the matrix (terms by sources) that is in memory at once.
_CELLS = 1 << 20


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, n_docs) for each slice of texts."""
    for batch in batches:
        for start, stop in slices(batch.column("text"), _SLICE):
            part = batch.slice(start, stop - start)
            split = pc.split_pattern_regex(pc.ascii_lower(part.column("text")), _SEPARATORS)
            terms = pc.list_flatten(split).dictionary_encode()
            found = pa.table({"row": pc.list_parent_indices(split), "term": terms.indices})
            # A text that starts or ends with a separator has an empty piece there.
            found = found.filter(pc.not_equal(terms.dictionary, "").take(terms.indices))
            per_text = found.group_by(["row", "term"]).aggregate([([], "count_all")])
            groups = {name: part.column(name).dictionary_encode() for name in ("lang", "source")}
            for name, values in groups.items():
                per_text = per_text.append_column(name, values.indices.take(per_text["row"]))
            merged = per_text.group_by(["lang", "source", "term"]).aggregate([("count_all", "sum"), ([], "count_all")])
            named = {name: values.dictionary.take(merged[name]) for name, values in {**groups, "term": terms}.items()}
            yield from pa.table({**named, "n": merged["count_all_sum"], "n_docs": merged["count_all"]}).to_batches()


def _share(n: str | Column, total: str, terms: str) -> Column:
    """Smoothed share of a term in billionths, from 1: 1 + floor(10^9 (n + 2) / (total + 2 terms))."""
    count = F.col(n) if isinstance(n, str) else n
    scaled = (count + 2).cast("decimal(20,0)") * F.lit(10**9).cast("decimal(10,0)")
    return F.call_function("div", scaled, (F.col(total) + 2 * F.col(terms)).cast("decimal(20,0)")) + 1


def _pair_sums(counts: pa.Table, groups: pa.Table) -> pa.Table:
    """Divergence of each pair of one language's sources over the terms of one shard."""
    absent = groups["absent"].to_numpy()
    sources, n = groups["source"].combine_chunks(), len(groups)
    column = pc.index_in(counts["source"], sources).to_numpy()
    term = counts["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.argsort(term, kind="stable")
    term, column, share = term[order], column[order], counts["share"].to_numpy()[order]
    sums = np.zeros((n, n), np.int64)
    height = max(1, _CELLS // n)
    for top in range(0, int(term[-1]) + 1 if len(term) else 0, height):
        a, b = np.searchsorted(term, [top, top + height])
        shares = np.repeat(absent[:, None], min(height, term[-1] + 1 - top), axis=1)
        shares[column[a:b], term[a:b] - top] = share[a:b]
        for i in range(n - 1):
            apart = shares[i + 1 :] - shares[i]
            sums[i, i + 1 :] += (apart * apart // (shares[i + 1 :] + shares[i])).sum(1)
    sums += sums.T
    one, other = np.nonzero(~np.eye(n, dtype=bool))
    lang = pa.repeat(groups["lang"][0], len(one))
    return pa.table({"lang": lang, "source": sources.take(pa.array(one)), "item": sources.take(pa.array(other)), "value": sums[one, other]})


def source_divergence(documents: DataFrame, min_docs: int = 10, top: int = 10, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(lang, source, part, item, value, rank) over ``documents`` (text, lang, source).

    Terms are runs of letters and non-ASCII characters with A-Z lower-cased;
    those in at least ``min_docs`` documents of a language are compared. With p
    and q a term's shares in billionths, its divergence is
    floor((p - q)^2 / (p + q)).

    * Part ``pair``: every other source of the language with the sum over all terms.
    * Part ``term``: the ``top`` terms that a source uses more than its language does.

    Ranks start at 1 in each part of a source: highest value first, then the
    item in byte order. Nulls count as empty strings, so they form a language or
    source of their own. A source without terms is compared too. Repeated rows
    count each; an empty table gives no rows; other columns are ignored.
    """
    texts = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    partial = texts.mapInArrow(_term_counts, "lang string, source string, term string, n long, n_docs long")
    merged = partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    users = F.collect_list(F.struct("source", "n")).alias("users")  # at most one entry for each source
    kept = merged.groupBy("lang", "term").agg(users, F.sum("n").alias("lang_n"), F.sum("n_docs").alias("n_docs")).where(F.col("n_docs") >= min_docs)
    kept = stored(kept.drop("n_docs"), "terms")
    counts = kept.select("lang", "term", "lang_n", F.inline("users"))

    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = stored(groups.na.fill(0, ["terms", "total", "lang_total"]), "sources")
    shared = counts.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total", "terms"))

    rows = kept.agg(F.sum(F.size("users"))).first()[0] or 0
    shards = 1 + rows // shard_rows
    dealt = shared.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), F.lit(shards)).cast("long").alias("shard"))
    absent = F.when(F.col("terms") > 0, _share(F.lit(0), "total", "terms")).otherwise(F.lit(1))
    everywhere = groups.select("lang", "source", absent.alias("absent"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"))
    pairs = dealt.groupBy("lang", "shard").cogroup(everywhere.groupBy("lang", "shard")).applyInArrow(_pair_sums, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    p, q = F.col("share"), F.col("usual")
    typical = shared.withColumn("usual", _share("lang_n", "lang_total", "terms")).where(p > q)
    typical = typical.select("lang", "source", F.col("term").alias("item"), F.call_function("div", (p - q) * (p - q), p + q).alias("value"))
    return (
        pairs.withColumn("rank", F.row_number().over(ranked)).withColumn("part", F.lit("pair"))
        .unionByName(typical.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top).withColumn("part", F.lit("term")))
        .select("lang", "source", "part", "item", "value", "rank")
    )
