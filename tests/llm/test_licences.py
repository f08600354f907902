"""Licence phrases against a plain search, and notices with changed words."""

from __future__ import annotations

import random

from cohortstack.llm.licences import NOTICES, PHRASES, licence_scan
from tests.llm.test_contamination import plain_words


def test_phrases_match_a_plain_search(spark):
    rng = random.Random(4)
    bits = ["GNU", "general", "Public", "license", "apache", "cc", "by", "mit", "x", "CC-BY-4.0", "the", "of", "free software"]
    texts = [" ".join(rng.choice(bits) for _ in range(rng.randint(0, 80))) for _ in range(200)]
    texts += [None, "", "MIT LICENSE", "cc", "mit license " * 2000, *NOTICES.values()]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, places int")
    found = {r.doc_id: r.found for r in docs.withColumn("found", licence_scan(docs)).collect()}
    for i, text in enumerate(texts):
        own = plain_words(text)
        want = sorted(
            (start, label)
            for phrase, label in PHRASES.items()
            for start in range(len(own))
            if own[start : start + len(phrase.split())] == phrase.split()
        )
        assert found[i].n_words == len(own)
        assert sorted((p.start, p.label) for p in found[i].places) == want, text


def test_notices_are_covered_despite_changes(spark):
    rows = []
    for label, text in NOTICES.items():
        parts = text.split()
        parts[len(parts) // 2] = "changed"
        rows.append((label, "Some words before. " + " ".join(parts) + " and after"))
    docs = spark.createDataFrame([*rows, ("", "It is hereby granted that the rain falls free of charge.")], "label string, text string")
    for row in docs.withColumn("found", licence_scan(docs)).collect():
        covers = row.found.covers
        assert [c.label for c in covers] == ([row.label] if row.label else [])
        assert all(c.start == 3 and 0.6 <= c.share <= 1 for c in covers)
