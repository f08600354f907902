"""Spelling variants against a search over all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from cohortstack.llm.spelling import SuffixRanks, near_words, one_error_matches, spelling_variants

SCHEMA = "doc_id long, text string, word string, n long, form string"


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts):
    runs = re.findall("[A-Za-zÀ-ÿ]+", "\n".join(t or "" for t in texts))
    lower = Counter(re.sub("[A-Z]", lambda c: c[0].lower(), r) for r in runs)
    counts = {w: n for w, n in lower.items() if len(w) >= 5 and n >= 3}
    rows = {}
    for word, n in counts.items():
        near = sorted((w for w in counts if one_apart(word, w)), key=lambda w: (-counts[w], w))
        form = near[0] if near and counts[near[0]] >= 2 * n else None
        rows[word] = [form, word, n, len(near), counts[form] if form else None]
    for word, row in rows.items():
        while rows[row[1]][0]:
            row[1] = rows[row[1]][0]
    return {w: tuple(row) for w, row in rows.items()}


def test_variants_match_a_search_over_all_pairs(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abÉ") for _ in range(rng.randint(4, 7))) for _ in range(150)] + ["A" * 40, "a" * 41, "ÿ×÷ÿ×"]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=60)) for _ in range(60)]
    texts += [None, "", "12 ?", "aaaaa-aaaaa1aaaaa", texts[0], texts[0], " ".join(words[-3:] * 4)]
    table = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in enumerate(texts)], SCHEMA)
    expected = plain_variants(texts)
    assert sum(row[0] is not None for row in expected.values()) > 20
    for shard_words in (50_000, 7):  # with 7, the words that share a half are divided
        got = spelling_variants(table, shard_words=shard_words).collect()
        assert len(got) == len(expected)
        assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == expected


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(1, None, "", 1, "")], SCHEMA)).count() == 0
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_words_of_real_words(spark):
    table = spark.createDataFrame([("colour", 9), ("color", 30), ("colours", 4), ("dolour", 1), ("velour", 2)], "word string, n long")
    found = {(r.word, r.near, r.near_n) for r in near_words(table).collect()}
    expected = {("colour", "color"), ("colour", "colours"), ("colour", "dolour")}
    counts = {r.word: r.n for r in table.collect()}
    assert found == {(a, b, counts[b]) for pair in expected for a, b in (pair, pair[::-1])}


def test_letters_that_the_index_lacks():
    index = SuffixRanks(["house", "mouse", "hose"])
    query, word = one_error_matches(index, ["xouse", "house"], np.array([3, 3]))
    assert sorted(zip(query.tolist(), word.tolist(), strict=True)) == [(0, 0), (0, 1), (1, 1)]
