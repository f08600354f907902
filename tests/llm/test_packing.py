"""Packing: exact ids, whole coverage, little padding."""

from __future__ import annotations

from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from cohortstack.llm.packing import cut_points, cutting_patterns, pack_documents


def test_patterns_meet_the_demand_exactly_with_little_waste():
    rng = np.random.default_rng(1)
    demand = {int(n): int(rng.integers(1, 900)) for n in [*range(1, 128), *range(128, 2049, 64)]}
    patterns = cutting_patterns(demand, 2048)
    got = dict.fromkeys(demand, 0)
    for copies, pattern in patterns:
        assert sum(n * k for n, k in pattern.items()) <= 2048
        for n, k in pattern.items():
            got[n] += copies * k
    assert got == demand
    assert sum(copies for copies, _ in patterns) <= sum(n * k for n, k in demand.items()) / 2048 + 2


def test_cut_points_leave_no_scrap():
    for tokens in range(1, 9000, 7):
        cuts = cut_points(tokens, 2048)
        sizes = np.diff(cuts)
        assert cuts[0] == 0 and cuts[-1] == tokens and sizes.max() <= 2048
        assert len(sizes) == 1 or tokens % 2048 <= 64 or sizes.min() >= 64


def test_pieces_hold_every_id_once(spark, tokenizer_file):
    texts = [
        "", None, "It's a blank  and\n\ntwo lines, l’été 12½ 🎉", "same words again " * 900, "same words again " * 900,
        "a<|endoftext|>b", "x" * 5000, " ", *[f"row {i} " * (i % 40) for i in range(200)],
    ]
    docs = spark.createDataFrame(
        [(i, t, "z", 1) for i, t in enumerate(texts)], "doc_id long, text string, length string, ids_crc32 int"
    )
    rows = pack_documents(docs, tokenizer_file).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    ends = dict.fromkeys(ids, 0)
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert row.start == ends[row.doc_id] and row.doc_tokens == len(ids[row.doc_id])
        ends[row.doc_id] += row.length
        piece = ids[row.doc_id][row.start : row.start + row.length]
        assert row.ids_crc32 == crc32(np.array(piece, "<u4").tobytes())
    assert ends == {i: len(v) for i, v in ids.items()}
    sequences: dict[int, int] = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    assert max(sequences.values()) <= 2048
    assert len(sequences) <= sum(ends.values()) / 2048 + 2


def test_empty_table(spark, tokenizer_file):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file).count() == 0
