"""Licence scans with a generalised suffix automaton of licence texts.

The automaton accepts every run of words of every licence text and phrase.
Streaming a document through it gives, at each word, the longest run that ends
there and stands in some licence (matching statistics). Long runs are chained
into spans that cover a licence text; short fixed phrases are found on the way.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortstack.llm.columns import by_slices, words

#: Phrases that name a licence, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Characteristic paragraphs of licence notices, by label.
NOTICES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction, including without limitation the rights to "
        "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the "
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or any later version"
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met"
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/"
    ),
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
}

#: Runs of fewer words are chance; runs further apart do not belong together; spans covering less are not named.
LEAST_RUN, WIDEST_GAP, LEAST_SHARE = 5, 20, 0.6

_FOUND = (
    "struct<n_words: bigint, places: array<struct<label: string, start: int, end: int>>, "
    "covers: array<struct<label: string, start: int, end: int, share: double>>>"
)


class SuffixAutomaton:
    """Every run of words of several texts; words are given as numbers."""

    def __init__(self, texts: Sequence[Sequence[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[tuple[int, int]] = []
        for number, text in enumerate(texts):
            state = 0
            for word in text:
                state = self._extend(state, word)
                ends.append((state, number))
        #: The texts that hold each state's runs.
        self.holders: list[set[int]] = [set() for _ in self.next]
        for state, number in ends:
            while state > 0 and number not in self.holders[state]:
                self.holders[state].add(number)
                state = self.link[state]

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state of runs that end in ``word`` after ``state``: ``target``, or a copy for its shorter runs."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.next[last][word])
        return new

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """The longest run after one more word."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        if word in self.next[state]:
            return self.next[state][word], length + 1
        return 0, 0


class LicenceIndex:
    """The automaton, with the words and pairs of words it knows."""

    def __init__(self, phrases: Mapping[str, str], notices: Mapping[str, str]):
        self.labels = [*phrases.values(), *notices]
        found = words(pa.array([*phrases, *notices.values()]))
        self.vocabulary = np.unique(found.hashes)
        numbers = np.searchsorted(self.vocabulary, found.hashes) + 1
        texts = [numbers[a:b].tolist() for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True)]
        if any(len(text) < 2 for text in texts):
            raise ValueError("licence phrases and notices need two words or more")
        self.sizes = [len(text) for text in texts]
        self.pairs = np.unique([a * (len(self.vocabulary) + 1) + b for t in texts for a, b in zip(t[:-1], t[1:], strict=True)])
        self.automaton = SuffixAutomaton(texts)
        self.phrases: dict[int, list[int]] = {}  # by state: phrases that its runs end with
        last = {}
        for number in range(len(phrases)):
            state = 0
            for word in texts[number]:
                state = self.automaton.next[state][word]
            last.setdefault(state, []).append(number)
        for state in range(len(self.automaton.next)):
            at, held = state, []
            while at > 0:
                held += last.get(at, [])
                at = self.automaton.link[at]
            if held:
                self.phrases[state] = held
        self.first_notice = len(phrases)

    def scan(self, numbers: list[int]) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
        """Phrase places (phrase, start, end), and long runs (notice, start, end), within one stretch of known words."""
        automaton, state, length, places, runs = self.automaton, 0, 0, [], []

        def keep(end: int) -> None:
            if length >= LEAST_RUN:
                runs.extend((t, end - length, end) for t in automaton.holders[state] if t >= self.first_notice)

        for i, word in enumerate(numbers):
            after = automaton.step(state, length, word)
            if after[1] <= length:
                keep(i)
            state, length = after
            places += [(p, i + 1 - self.sizes[p], i + 1) for p in self.phrases.get(state, ()) if length >= self.sizes[p]]
        keep(len(numbers))
        return places, runs

    def chain(self, runs: list[tuple[int, int, int]]) -> list[dict]:
        """Join runs of one notice that stand near each other; ``share`` is the part of its words they cover."""
        covers: list[dict] = []
        spans: dict[int, list[int]] = {}

        def close(notice: int) -> None:
            start, end, covered = spans.pop(notice)
            share = min(1.0, covered / self.sizes[notice])
            covers.append({"label": self.labels[notice], "start": start, "end": end, "share": share})

        for notice, start, end in sorted(runs, key=lambda run: (run[1], run[2])):
            if notice in spans and start - spans[notice][1] > WIDEST_GAP:
                close(notice)
            span = spans.setdefault(notice, [start, start, 0])
            span[2] += max(0, end - max(start, span[1]))
            span[1] = max(span[1], end)
        for notice in list(spans):
            close(notice)
        return sorted((c for c in covers if c["share"] >= LEAST_SHARE), key=lambda c: (c["start"], c["label"]))


def _scan(column: pa.Array, index: LicenceIndex) -> pa.Array:
    found = words(column)
    rows = [{"n_words": n, "places": [], "covers": []} for n in np.diff(found.bounds).tolist()]
    if len(found.hashes) > 1:
        at = np.minimum(np.searchsorted(index.vocabulary, found.hashes), len(index.vocabulary) - 1)
        numbers = np.where(index.vocabulary[at] == found.hashes, at + 1, 0)
        pair = np.isin(numbers[:-1] * (len(index.vocabulary) + 1) + numbers[1:], index.pairs)
        pair &= found.row[1:] == found.row[:-1]
        # Only stretches of pairs that stand in a licence can hold runs of two words or more.
        edges = np.flatnonzero(np.diff(np.concatenate([[0], pair.astype(np.int8), [0]])))
        runs: dict[int, list[tuple[int, int, int]]] = {}
        for a, b in edges.reshape(-1, 2).tolist():
            row = int(found.row[a])
            start = a - int(found.bounds[row])
            places, long_runs = index.scan(numbers[a : b + 1].tolist())
            rows[row]["places"] += [{"label": index.labels[p], "start": start + x, "end": start + y} for p, x, y in places]
            runs.setdefault(row, []).extend((t, start + x, start + y) for t, x, y in long_runs)
        for row, every in runs.items():
            rows[row]["covers"] = index.chain(every)
    return pa.array(rows, _ARROW)


_PLACE = [("label", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("places", pa.list_(pa.struct(_PLACE))),
        ("covers", pa.list_(pa.struct([*_PLACE, ("share", pa.float64())]))),
    ]
)


def licence_scan(
    documents: DataFrame, text: str = "text", phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES
) -> Column:
    """A struct per whole text: n_words, places of phrases, and spans that cover a notice.

    Places and spans count words from 0, end exclusive, in the order of the
    text. Null and empty texts have no words and neither places nor spans.
    """
    shared = documents.sparkSession.sparkContext.broadcast(LicenceIndex(phrases, notices))
    scan = F.arrow_udf(lambda column: by_slices(lambda part: _scan(part, shared.value), column), _FOUND)
    return scan(F.col(text).cast("string"))
