"""Near-duplicate classes against all pairs, and the signature's estimate."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from cohortstack.llm import near_duplicates
from cohortstack.llm.near_duplicates import near_duplicate_classes, signatures
from tests.llm.test_contamination import plain_words


def bag(text):
    own = plain_words(text)
    return Counter(tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))) if own else Counter()


def similarity(a, b):
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_signatures_estimate_the_weighted_similarity():
    rng = np.random.default_rng(3)
    code = rng.integers(0, 2**63, 200).astype(np.uint64)
    a, b = rng.integers(1, 40, 200), rng.integers(1, 40, 200)
    truth = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    same = []
    for trial in range(30):
        codes = np.tile(code + np.uint64(trial), 2)
        found = signatures(np.repeat([0, 1], 200), codes, np.concatenate([a, b]), 2)
        same.append((found[0] == found[1]).mean())
    assert abs(np.mean(same) - truth) < 0.03


@pytest.mark.parametrize("frequent", [1 << 20, 100])
def test_classes_match_all_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(near_duplicates, "FREQUENT", frequent)
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(4))
    texts = [" ".join(word() for _ in range(rng.randint(30, 200))) for _ in range(25)]
    for original in list(texts):
        for _ in range(60 if original is texts[0] else 4):
            own = original.split()
            for _ in range(rng.randint(0, max(1, len(own) // 40))):
                own[rng.randrange(len(own))] = word()
            texts.append(" ".join(own))
    texts += [texts[3]] * 50 + [texts[3].upper() + "!"] + [None, None, "", "", "?", "a b", "A b", "x " * 5000, "x " * 4900]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, id int")
    got = dict(near_duplicate_classes(docs).collect())
    bags, parent = [bag(t) for t in texts], list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if texts[i] is not None and (texts[i] == texts[j] or bags[i] and similarity(bags[i], bags[j]) >= 0.8):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    assert got == {i: root(i) for i in range(len(texts))}
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_pairs_within_a_large_family_are_found(spark):
    """Pages with one template are just below the threshold to each other; some have a copy just above it."""
    rng = random.Random(4)
    fresh = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    template = fresh(260)
    pages = [template + fresh(33) for _ in range(2000)]
    copies = [page[:130] + fresh(28) + page[158:] for page in pages[:1000]]
    texts = [" ".join(page) for page in pages + copies]
    assert similarity(bag(texts[0]), bag(texts[1])) < 0.8 <= similarity(bag(texts[0]), bag(texts[2000])) < 0.81
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = dict(near_duplicate_classes(docs).collect())
    assert got == {i: i % 2000 for i in range(3000)}
