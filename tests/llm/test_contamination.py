"""Benchmark hits against a plain word-by-word search."""

from __future__ import annotations

import random
import re

from cohortstack.llm.contamination import benchmark_hits

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def plain_hits(text, items, size):
    own, hit, found = plain_words(text), set(), set()
    for item, source in items:
        theirs = plain_words(source)
        n = min(size, len(theirs))
        windows = {tuple(theirs[i : i + n]) for i in range(len(theirs) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(item))
    return len(own), sorted(hit), sorted(found)


def test_hits_match_a_plain_search(spark):
    rng = random.Random(5)
    word = lambda: rng.choice(["a", "B", "été", "x1", "ÉT", "c", "dd", "the"])
    text = lambda n: " ".join(word() + rng.choice(["", ",", "\n", " -"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 3, 5, 8, 14]))) for i in range(12)] + [(50, None), (51, ""), (52, "..."), (7, "a a a a a a a")]
    docs = [text(rng.randint(0, 60)) for _ in range(60)] + [None, "", "?!", "a " * 3000, items[4][1] + "X", "q " + items[5][1]]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)], "doc_id long, text string, items string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block in (10**9, 40):
        rows = {r.doc_id: r for r in benchmark_hits(table, bench, 5, block).collect()}
        for i, t in enumerate(docs):
            got = [w for a, b in zip(rows[i].starts, rows[i].ends, strict=True) for w in range(a, b)]
            assert (rows[i].n_words, got, rows[i]["items"]) == plain_hits(t, items, 5), t


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), "item_id long, text string"
    row = benchmark_hits(docs, spark.createDataFrame([], none)).first()
    assert (row.n_words, row.starts, row["items"]) == (2, [], [])
    assert benchmark_hits(docs.limit(0), spark.createDataFrame([(1, "a b")], none)).count() == 0
