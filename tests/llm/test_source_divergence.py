"""Divergence of sources against plain Python arithmetic."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from cohortstack.llm.source_divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "text string, lang string, source string, term string, n int"


def plain_divergence(rows, min_docs, top):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ([v or "" for v in row] for row in rows):
        terms = TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text))
        groups[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    share = lambda n, total, v: 1 + 10**9 * (n + 2) // (total + 2 * v)
    f = lambda p, q: (p - q) ** 2 // (p + q)
    for lang in docs.keys() | {lang for lang, _ in groups}:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        own = {s: counts for (l, s), counts in groups.items() if l == lang}
        shares = {s: {t: share(c[t], sum(c[k] for k in kept), len(kept)) for t in kept} for s, c in own.items()}
        total = {t: sum(c[t] for c in own.values()) for t in kept}
        usual = {t: share(total[t], sum(total.values()), len(kept)) for t in kept}
        for s in own:
            pairs = [(-sum(f(shares[s][t], shares[o][t]) for t in kept), o.encode(), o) for o in own if o != s]
            terms = [(-f(shares[s][t], usual[t]), t.encode(), t) for t in kept if own[s][t] and shares[s][t] > usual[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(ranked, 1)}
    return out


def test_values_match_plain_arithmetic(spark):
    rng = random.Random(4)
    terms = ["the", "THE", "été", "ÉTÉ", "b", "c", "dd", "你", "x", "rare", "q"]
    text = lambda: "".join(rng.choice(terms[rng.randint(0, 5) :]) + rng.choice([" ", "1", "\x00", "-\n"]) for _ in range(rng.randint(0, 30)))
    rows = [(text(), rng.choice(["en", "de", None]), rng.choice(["a", "a", "b", "é", "", None])) for _ in range(150)]
    rows += [("once only", "fr", "a"), (None, "fr", "b"), ("12", "en", "no terms"), ("-the", "en", "z"), ("the " * 50_000, "en", "z"), rows[0], rows[0]]
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    expected = plain_divergence(rows, 10, 4)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    for shard_rows, joined in ((500_000, "true"), (5, "false")):  # with and without several partitions
        spark.conf.set(coalesce, joined)
        got = source_divergence(table, top=4, shard_rows=shard_rows).collect()
        assert len(got) == len(expected)
        assert {tuple(row) for row in got} == expected
    spark.conf.unset(coalesce)


def test_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
