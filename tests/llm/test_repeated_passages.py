"""Removed bytes against a plain search of every window."""

from __future__ import annotations

import random

import pyarrow as pa

from cohortstack.llm.repeated_passages import _pieces, phrases, without_repeats


def plain(texts, length):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            window = data[i : i + length]
            if window in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(window)
        out.append((len(data), bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    return out


def test_removed_bytes_match_a_plain_search(spark):
    rng = random.Random(7)
    make = lambda n: "".join(rng.choice("abcdé  \n") for _ in range(n))
    shared = [make(n) for n in (90, 99, 100, 101, 150, 400, 3000)]
    texts = []
    for _ in range(150):
        parts = [rng.choice([make(rng.randint(0, 200)), rng.choice(shared), rng.choice(shared)[rng.randint(0, 80) :]]) for _ in range(rng.randint(0, 6))]
        texts.append("".join(parts))
    texts += [None, "", "x" * 4000, "x" * 99, "ab" * 2000, "ab" * 700, texts[3], texts[4] + "!", shared[6] * 3, *[shared[5]] * 30]
    rows = [(i, t, "z") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    got = {r.doc_id: r for r in without_repeats(docs).collect()}
    want = plain(texts, 100)
    assert len(got) == len(texts)
    for i, (size, kept) in enumerate(want):
        assert (got[i].n_bytes, bytes(got[i].kept)) == (size, kept), i
        assert sum(b - a for a, b in zip(got[i].starts, got[i].ends, strict=True)) == size - len(kept)
    assert without_repeats(docs.limit(0)).count() == 0


def test_equal_windows_meet_in_pieces_smaller_than_their_hashes():
    rng = random.Random(3)
    make = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    shared = make(150)
    texts = [make(2000) + shared + make(2000) for _ in range(2)]
    found, windows = [], 0
    for text in texts:
        _, start, count, trigger, _ = phrases(pa.array([text]), 100)
        found.append([{"start": int(s), "windows": int(n), "trigger": int(t)} for s, n, t in zip(start, count, trigger.view("int64"), strict=True)])
        windows += int(count.sum())
    pieces = _pieces(pa.array(texts), pa.array(found), 100).to_pylist()
    by_window = [{piece["content"][i : i + 100]: piece["key"] for piece in own for i in range(len(piece["content"]) - 99)} for own in pieces]
    assert sum(map(len, by_window)) == windows
    common = by_window[0].keys() & by_window[1].keys()
    assert len(common) == 51 and all(by_window[0][w] == by_window[1][w] for w in common)
    assert sum(len(piece["content"]) for own in pieces for piece in own) < 8 * windows
