"""Pattern matches against the plain expressions, and repeated mentions. All personal data here is made up."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from cohortstack.llm.personal_data import KINDS, FieldWeights, _luhn, _nodes, label_chances, masked, pattern_spans, personal_data, train_field

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for k, kind in enumerate(KINDS):
        for m in re.finditer(PLAIN[kind], text):
            digits = re.sub(r"[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": kind != "ip" or all(int(part) <= 255 for part in m[0].split(".")),
                "card": 13 <= len(digits) <= 19 and _luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((k, m.start(), m.end()))
    return found


def test_patterns_match_the_plain_expressions():
    rng = random.Random(6)
    bits = ["@", ".", "a", "b-c", "1", "22", "255", "256", "007", " ", "-", "+", "(", ")", "é", "4111 1111 1111 1111", "%", "٣", "\n", "12.3.4.5", "x@y.zz"]
    assert _luhn("4111111111111111")
    for _ in range(30_000):
        text = "".join(rng.choice(bits) for _ in range(rng.randint(0, 24)))
        assert pattern_spans(text) == plain_spans(text), text
    for text in ("a" * 300_000, "1" * 300_000, "1." * 100_000, "a@" * 100_000, "+1 " * 100_000):
        pattern_spans(text)  # long runs must not take quadratic time


def test_repeated_mentions_are_found(spark):
    rng = random.Random(8)
    number = lambda: f"{rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
    rows = []
    for i in range(400):
        n, year = number(), 1900 + i % 100
        rows.append((i, f"In {year} call +1 (499) {n} or write to u{i}@mail.example.com now. Section {i} of 12. Or +1 (499) {n}.", n))
    rows += [(1000, "Call +1 (499) 555-6503 today. Again: 555-6503, since 1999.", ""), (1001, None, ""), (1002, "", ""), (1003, "Nothing in 2001 here", "")]
    rows += [(1004, "Call +1 (499) 555-6503 today." + " Again: 555-6503, since 1999." * 50, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = docs.withColumn("found", personal_data(docs, train_field(docs)))
    got = {r.doc_id: r for r in found.where("doc_id >= 1000").withColumn("clean", masked("text", "found.spans")).collect()}
    assert [s.kind for s in got[1000].found.base] == ["phone"]
    assert got[1000].clean == "Call [PHONE] today. Again: [PHONE], since 1999."
    assert got[1004].clean == "Call [PHONE] today." + " Again: [PHONE], since 1999." * 50
    assert got[1001].found.spans == got[1002].found.spans == got[1003].found.spans == []
    assert got[1001].clean is None and got[1003].clean == "Nothing in 2001 here"
    assert found.where(F.size("found.spans") != 3).where("doc_id < 1000").count() == 0


def test_a_match_reaches_every_repeat():
    text = "Call +1 (499) 555-6503 today." + " Again: 555-6503, since then." * 50
    nodes = _nodes([text], [pattern_spans(text)])
    none = len(KINDS)
    weights = FieldWeights(np.zeros((1024, none + 1)), np.zeros((none + 1, none + 1)), 4 * np.eye(none + 1))
    weights.shape[:, none] = 0.3  # by themselves, tokens are rather no personal data
    repeats = label_chances(nodes, weights)[-50:, KINDS.index("phone")]
    assert repeats.min() > 0.9 and np.ptp(repeats) < 1e-6
