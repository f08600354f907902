"""Top-k search against all products."""

from __future__ import annotations

import math
import random

from cohortstack.llm import inner_product
from cohortstack.llm.inner_product import top_products, whole_vectors


def check(spark, rows, k=10):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    whole = whole_vectors(table)
    good = {r.vec_id: r.v for r in whole.collect()}
    queries = [i for i in good if i % 5 == 0]
    want = set()
    for q in queries:
        order = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q)
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(order[:k])}
    got = {tuple(r) for r in top_products(whole, whole.where("vec_id % 5 = 0"), k).collect()}
    assert got == want
    return good


def test_all_products_agree(spark, monkeypatch):
    monkeypatch.setattr(inner_product, "BUCKET", 64)
    rng = random.Random(2)
    near = [rng.gauss(0, 1) for _ in range(8)]
    rows = [(i, [(x + rng.gauss(0, 0.1)) * rng.choice([0.1, 1, 4]) for x in near], "z") for i in range(300)]
    rows += [(i, [rng.gauss(0, 1) * rng.choice([0.01, 1]) for _ in range(8)], "z") for i in range(300, 600)]
    rows += [(600 + i, [0.5] * 8, "z") for i in range(60)] + [(700, [0.0] * 8, "z"), (705, [0.0] * 8, "z")]
    check(spark, rows)


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 2.0], "a"), (1, None, "a"), (2, [math.nan, 1.0], "a"), (3, [None, 1.0], "a"), (5, [math.inf, 0.0], "a"), (4, [-1.0, 3.0], "a")]
    assert set(check(spark, rows)) == {0, 4}
    assert check(spark, []) == {}
