"""Near-duplicate documents by BagMinHash over multisets of word shingles.

Each shingle owns Poisson processes of points, one for every doubling of its
weight (its number of occurrences). A point has a time, a register and a weight
level, and counts for a document that holds the shingle at least so often. The
first point of each register is the document's signature: two signatures agree
in a register with the chance of the weighted Jaccard similarity. Points are
drawn in order of time and only while they can still come first.

Bands of registers bring likely pairs together. Each group is first compared with
its most central member. Texts of groups that this leaves in several classes are
then joined on their rarest shingles, which finds every similar pair among them
without expanding a group into all its pairs. Every candidate pair is verified on
the full multisets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortstack.llm.columns import bound_batches, by_slices, lists, mix, stored, words
from cohortstack.llm.components import connected_components

#: 26 bands of 5 registers: a pair with similarity 0.8 shares none with a chance of 1 in 30,000.
BANDS, ROWS = 26, 5
REGISTERS = BANDS * ROWS

#: So many of the most frequent shingles are put in order of frequency; rarer ones come before them.
FREQUENT = 1 << 20

#: Texts are joined by classes of length, each so much longer than the one before.
LENGTH_STEP = 1.02


def shingles(column: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts: row, hash and number of occurrences; a shorter text is one shingle."""
    found = words(column)
    n = len(found.hashes)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    end = found.bounds[found.row + 1]
    at = np.arange(n)
    code = np.zeros(n, np.uint64)
    for k in range(size):
        word = np.where(at + k < end, found.hashes[np.minimum(at + k, n - 1)], np.uint64(k))
        code = mix(code * np.uint64(0x9E3779B97F4A7C15) + word)
    starts = (at + size <= end) | (at == found.bounds[found.row])
    row, code = found.row[starts], code[starts]
    order = np.lexsort([code, row])
    row, code = row[order], code[order]
    new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (code[1:] != code[:-1])]))
    return row[new], code[new], np.diff(np.append(new, len(row)))


def signatures(row: np.ndarray, code: np.ndarray, weight: np.ndarray, rows: int) -> np.ndarray:
    """BagMinHash registers (the time of their first point) of ``rows`` weighted sets."""
    first = np.full(rows * REGISTERS, np.inf)
    doublings = np.ceil(np.log2(weight)).astype(np.int64) + 1
    row, weight, state = (np.repeat(x, doublings) for x in (row, weight, code))
    process = np.arange(len(row)) - np.repeat(np.cumsum(doublings) - doublings, doublings)
    # Process 0 is the first occurrence, process k covers occurrences 2^(k-1) + 1 to 2^k.
    levels = np.where(process > 0, 2.0 ** (process - 1), 1.0)
    state = mix(state + process.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    time = np.zeros(len(row))
    while len(row):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / (levels * REGISTERS)
        place = mix(state ^ np.uint64(0xA0761D6478BD642F))
        register = (place % np.uint64(REGISTERS)).astype(np.int64)
        level = np.floor((place >> np.uint64(11)).astype(float) * 2.0**-53 * levels) + 1 + np.where(process > 0, levels, 0)
        counts = level <= weight
        np.minimum.at(first, row[counts] * REGISTERS + register[counts], time[counts])
        open_ = time < first.reshape(rows, REGISTERS).max(1)[row]
        row, weight, state, process, levels, time = (x[open_] for x in (row, weight, state, process, levels, time))
    return first.reshape(rows, REGISTERS)


def _bands(column: pa.Array) -> pa.Array:
    """Band keys of each text; none for a text without words."""
    row, code, weight = shingles(column)
    times = signatures(row, code, weight, len(column))
    keys = np.zeros((len(column), BANDS), np.uint64)
    for k in range(ROWS):
        keys = mix(keys * np.uint64(31) + times[:, k::ROWS].copy().view(np.uint64))
    keys = mix(keys + np.arange(BANDS, dtype=np.uint64))
    worded = np.isin(np.arange(len(column)), row)
    return lists(keys[worded].ravel().view(np.int64), np.concatenate([[0], np.cumsum(worded * BANDS)]), pa.int64())


def _contents(column: pa.Array) -> pa.Array:
    """The multiset of each text as sorted numbers: the n-th occurrence of a shingle has its own."""
    row, code, weight = shingles(column)
    nth = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
    row, code = np.repeat(row, weight), mix(np.repeat(code, weight) + nth.astype(np.uint64)).view(np.int64)
    order = np.lexsort([code, row])
    return lists(code[order], np.searchsorted(row, np.arange(len(column) + 1)), pa.int64())


def _similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of two multisets."""
    out = []
    for i in range(len(a)):
        x, y = (side[i].values.to_numpy() for side in (a, b))
        shared = len(np.intersect1d(x, y, assume_unique=True))
        out.append(shared / max(1, len(x) + len(y) - shared))
    return pa.array(out, pa.float64())


def _central_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of each member of a group (id, key) with the group's most central member."""
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    grouped = stored(members.select("id", "key").join(sizes, "key"), "groups")
    # The original of many copies shares more, and larger, groups than they do.
    weight = F.sum("n").over(Window.partitionBy("id"))
    hubs = grouped.withColumn("weight", weight).groupBy("key").agg(F.max_by("id", F.struct("weight", -F.col("id"))).alias("hub"))
    linked = grouped.join(hubs, "key").where("id <> hub")
    return linked.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))


def _links(pairs: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` whose multisets in ``bags`` (id, bag) are similar enough."""
    sides = [bags.select(F.col("id").alias(side), F.col("bag").alias(f"bag_{side}")) for side in "ab"]
    alike = F.arrow_udf(_similarity, "double")
    measured = pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", alike("bag_a", "bag_b").alias("alike"))
    return measured.where(F.col("alike") >= similarity).select("a", "b")


def _frequent(members: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent elements of the multisets in ``members``, sorted, and the number of texts with each."""
    counts = stored(members.select(F.explode("bag").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "frequencies")
    least, total = 2**62, 0
    for row in counts.groupBy("n").agg(F.count(F.lit(1)).alias("codes")).orderBy(F.desc("n")).toLocalIterator():
        total += row["codes"]
        if total > FREQUENT:
            break
        least = row["n"]
    found = counts.where(F.col("n") >= least).toArrow()
    code, n = found["code"].to_numpy(), found["n"].to_numpy()
    order = np.argsort(code)
    return code[order], n[order]


def _similar_candidates(members: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of ``members`` (id, label, bag) with different labels; none that is similar enough is missing.

    Multisets of m and n elements with this similarity share at least
    ``share * (m + n)`` of them. With all elements in one order, rare ones first,
    the first shared one therefore has at least so many elements from it on in
    both. Texts are joined on elements for which this holds.
    """
    share = similarity / (1 + similarity)
    frequent = members.sparkSession.sparkContext.broadcast(_frequent(members))

    def first(column: pa.Array) -> pa.Array:
        codes, counts = frequent.value
        out = []
        for bag in column:
            own = bag.values.to_numpy()
            place = np.searchsorted(codes, own)
            known = place < len(codes)
            known[known] = codes[place[known]] == own[known]
            count = np.zeros(len(own), np.int64)
            count[known] = counts[place[known]]
            out.append(own[np.lexsort([own, count])][: int(len(own) * (1 - similarity) + 1e-6) + 1])
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in out], dtype=np.int64)])
        return lists(np.concatenate([np.zeros(0, np.int64), *out]), bounds, pa.int64())

    rarest = F.posexplode(F.arrow_udf(first, "array<bigint>")("bag")).alias("at", "code")
    placed = stored(members.select("id", "label", F.size("bag").alias("n"), rarest).withColumn("left", F.col("n") - F.col("at")).drop("at"), "rarest")
    several = placed.groupBy("code").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("code")
    placed = stored(placed.join(several, "code"), "shared")

    step = lambda n: F.floor(F.log(n) / float(np.log(LENGTH_STEP)) + 1e-9)
    # A text looks for those that are not longer, up to the length at which this element can be the first shared one.
    longest = F.least(F.col("n").cast("double"), F.col("left") / share - F.col("n") + 1e-6)
    shortest = F.col("n") * similarity - 1e-6
    longer = placed.where(longest >= shortest).select(
        "code", *[F.col(x).alias(f"{x}_a") for x in ("id", "label", "n", "left")], F.explode(F.sequence(step(shortest), step(longest))).alias("step")
    )
    shorter = placed.where(F.col("left") >= 2 * share * F.col("n") - 1e-6).withColumn("step", step(F.col("n")))
    least = share * (F.col("n_a") + F.col("n")) - 1e-6
    found = longer.join(shorter, ["code", "step"]).where(
        (F.col("label_a") != F.col("label")) & (F.struct("n", "id") < F.struct("n_a", "id_a")) & (F.least("left_a", "left") >= least)
    )
    return found.select(F.least("id_a", "id").alias("a"), F.greatest("id_a", "id").alias("b")).distinct()


def _linked_texts(texts: DataFrame, documents: DataFrame, similarity: float) -> DataFrame:
    """(id, component) of every text of ``texts`` (id, bands) that is linked to another one.

    Members of one component need no further pairs, so only the texts of groups
    that hold several components are searched further.
    """
    keyed = texts.select("id", F.explode("bands").alias("key"))
    pairs = stored(_central_pairs(keyed).distinct(), "pairs")
    ends = pairs.select(F.col("a").alias("id")).union(pairs.select(F.col("b").alias("id"))).distinct()
    contents = F.arrow_udf(lambda column: by_slices(_contents, column), "array<bigint>")
    # Every member of any group is an end of one of these pairs, so the further search finds its contents here.
    bags = stored(
        documents.withColumnRenamed("doc_id", "id").join(stored(ends, "ends"), "id", "left_semi").select("id", contents("text").alias("bag")),
        "contents",
    )
    components = connected_components(_links(pairs, bags, similarity))
    labelled = keyed.join(components, "id", "left").select("id", "key", F.coalesce("component", "id").alias("label"))
    groups = labelled.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("label").alias("low"), F.max("label").alias("high"))
    unsettled = labelled.join(groups.where("n > 2 and low < high").select("key"), "key").select("id", "label").distinct()
    members = stored(unsettled.join(bags, "id"), "unsettled")
    pairs = stored(_similar_candidates(members, similarity), "pairs")
    return connected_components(_links(pairs, bags, similarity).union(components.select("id", "component")))


def near_duplicate_classes(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, class_id) for every row of ``documents`` (doc_id, text); doc_id must be unique.

    Texts whose multisets of five-word shingles have a weighted Jaccard
    similarity of at least ``similarity`` are linked; linked texts form a class,
    named by its smallest doc_id. Equal texts, empty ones too, are one class.
    A null text is a class of its own.
    """
    bound_batches(documents)
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    bands = F.arrow_udf(lambda column: by_slices(_bands, column), "array<bigint>")
    key = F.when(F.col("text").isNotNull(), F.xxhash64("text", F.octet_length("text"))).otherwise(F.xxhash64("doc_id"))
    signed = stored(
        docs.select("doc_id", key.alias("k1"), F.hash("text", F.lit(7)).alias("k2"), F.col("text").isNull().alias("k3"), bands("text").alias("bands")),
        "signatures",
    )
    copies = ["k1", "k2", "k3"]
    texts = stored(signed.groupBy(*copies).agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")), "texts")
    classes = _linked_texts(texts.select("id", "bands"), docs, similarity)
    named = texts.join(classes, "id", "left").select(*copies, F.coalesce("component", "id").alias("class_id"))
    return signed.select("doc_id", *copies).join(named, copies).select("doc_id", "class_id")
