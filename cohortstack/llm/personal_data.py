"""Personal data by patterns and a skip-chain conditional random field.

Patterns find e-mail and network addresses, card and telephone numbers. They
miss mentions in another form: a number repeated without its prefix, say. A
conditional random field over the tokens with a digit or an at sign labels
those too: neighbouring tokens share potentials, and so do all tokens of a document
that repeat the same characters, through one shared node. Loopy message passing
spreads the labels until they no longer change. Its weights are learned from the pattern matches
of a bounded sample of documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortstack.llm.columns import bound_batches, by_slices

KINDS = ("email", "ip", "card", "phone")

_LOCAL_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

Span = tuple[int, int, int]  # kind, start, end


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Matches of the four patterns, by kind and start; each kind is searched by itself, without overlaps."""
    found: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            found.append((0, start, domain.end()))
            done = domain.end()
        at = text.find("@", max(at + 1, done))
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            found.append((1, m.start(), m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append((2, m.start(), m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_DIGIT.findall(m[0])) <= 15:
                found.append((3, m.start(), m.end()))
    return found


_NODE = re.compile(r"[^\s]*[0-9@][^\s]*")
_EDGE = "\"'`.,;:!?()[]{}<>*#$%&|="

#: Nodes have one of the kinds, or none of them.
_LABELS = len(KINDS) + 1
_NONE = len(KINDS)

#: Columns of a node's features: hashed shapes.
_SHAPES = 1024


class Nodes(NamedTuple):
    """Tokens with a digit or an at sign, over several texts."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    shape: np.ndarray  # (n, 3) hashed features
    label: np.ndarray  # by patterns
    next_to: np.ndarray  # previous node if only a blank lies between, else -1
    like: np.ndarray  # previous node of the text with the same characters, else -1


def _hashed(value: str) -> int:
    code = 0
    for char in value:
        code = (code * 131 + ord(char)) % 1_000_003
    return code % _SHAPES


def _nodes(texts: list[str], spans: list[list[Span]]) -> Nodes:
    rows: list[tuple] = []
    for row, (text, own) in enumerate(zip(texts, spans, strict=True)):
        if not ("@" in text or _DIGIT.search(text)):
            continue
        seen: dict[str, int] = {}
        by_start, last, before = sorted(own, key=lambda s: s[1]), 0, -2
        for m in _NODE.finditer(text):
            core = m[0].strip(_EDGE)
            if not core:
                continue
            start = m.start() + m[0].index(core)
            end = start + len(core)
            while last < len(by_start) and by_start[last][2] <= start:
                last += 1
            label = by_start[last][0] if last < len(by_start) and by_start[last][1] < end else _NONE
            shape = re.sub(r"[A-Za-z]+", "a", re.sub(r"[0-9]", "9", core[:40]))
            digits = sum(c == "9" for c in shape)
            features = (_hashed(shape), _hashed("n" + str(digits)), _hashed("k" + re.sub(r"9+", "9", shape)))
            this = len(rows)
            rows.append((row, start, end, *features, label, this - 1 if before == start - 1 else -1, seen.get(core, -1)))
            if len(core) >= 6:  # shorter tokens repeat by chance
                seen[core] = this
            before = end
    table = np.array(rows, np.int64).reshape(-1, 9)
    return Nodes(table[:, 0], table[:, 1], table[:, 2], table[:, 3:6], table[:, 6], table[:, 7], table[:, 8])


class FieldWeights(NamedTuple):
    """Log potentials: of features and labels, of neighbours, and of repeated tokens."""

    shape: np.ndarray
    next_to: np.ndarray
    like: np.ndarray


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def fit_weights(nodes: Nodes, steps: int = 150) -> FieldWeights:
    """Maximise the pseudo-likelihood of the labels: each node given the labels of those it is tied to."""
    # Repeated tokens lean towards one label even where the sample holds none.
    weights = FieldWeights(np.zeros((_SHAPES, _LABELS)), np.zeros((_LABELS, _LABELS)), 2 * np.eye(_LABELS))
    n = len(nodes.label)
    if not n:
        return weights
    truth = np.eye(_LABELS)[nodes.label]
    ties = [(np.flatnonzero(link >= 0), link[link >= 0]) for link in (nodes.next_to, nodes.like)]
    squares = [np.full_like(w, 1e-8) for w in weights]
    for _ in range(steps):
        scores = weights.shape[nodes.shape].sum(1)
        for table, (a, b) in zip(weights[1:], ties, strict=True):
            np.add.at(scores, a, table[nodes.label[b]])
            np.add.at(scores, b, table[:, nodes.label[a]].T)
        rest = truth - _softmax(scores)
        slopes = [np.zeros_like(w) for w in weights]
        for k in range(nodes.shape.shape[1]):
            np.add.at(slopes[0], nodes.shape[:, k], rest)
        for slope, (a, b) in zip(slopes[1:], ties, strict=True):
            np.add.at(slope, nodes.label[b], rest[a])
            np.add.at(slope.T, nodes.label[a], rest[b])
        for table, slope, square in zip(weights, slopes, squares, strict=True):
            slope = slope / n - 1e-4 * table
            square += slope**2
            table += 0.3 * slope / np.sqrt(square)
    return weights


def label_chances(nodes: Nodes, weights: FieldWeights, tolerance: float = 1e-4) -> np.ndarray:
    """Chances of each node's labels after loopy message passing; pattern matches are given.

    All mentions of a repeated token are tied to one shared node. A pattern match
    of any mention gives its label, so it reaches every other mention directly.
    """
    n = len(nodes.label)
    own = _softmax(weights.shape[nodes.shape].sum(1))
    given = nodes.label != _NONE
    own[given] = np.eye(_LABELS)[nodes.label[given]] * (1 - 1e-6) + 1e-6 / _LABELS
    first = np.where(nodes.like >= 0, nodes.like, np.arange(n))
    while (first[first] != first).any():
        first = first[first]
    matches = np.zeros((n, _LABELS))
    np.add.at(matches, first[given], np.eye(_LABELS)[nodes.label[given]])
    matches = matches[first]
    known = matches.sum(1) > 0
    told = known & ~given
    own[told] *= matches[told] / matches[told].sum(1, keepdims=True) @ np.exp(weights.like)
    repeated = np.flatnonzero(~known & (np.bincount(first, minlength=n)[first] > 1))
    tokens, shared = np.unique(first[repeated], return_inverse=True)
    beside = np.flatnonzero(nodes.next_to >= 0)
    later = np.concatenate([beside, repeated])
    earlier = np.concatenate([nodes.next_to[beside], n + shared])
    tables = np.concatenate([np.broadcast_to(np.exp(t), (len(a), _LABELS, _LABELS)) for a, t in ((beside, weights.next_to), (repeated, weights.like))])
    forth = np.full((len(later), _LABELS), 1 / _LABELS)  # from the earlier token or shared node to the later token
    back = forth.copy()
    belief = np.log(np.concatenate([own, np.full((len(tokens), _LABELS), 1 / _LABELS)]))
    rounds, change = 0, 1.0
    while len(later) and change > tolerance:
        total = belief.copy()
        np.add.at(total, later, np.log(forth))
        np.add.at(total, earlier, np.log(back))
        from_earlier, from_later = _softmax(total[earlier] - np.log(back)), _softmax(total[later] - np.log(forth))
        new = np.einsum("eab,ea->eb", tables, from_earlier), np.einsum("eab,eb->ea", tables, from_later)
        # Messages that swing to and fro settle with smaller and smaller steps.
        step = 0.5 ** (rounds // 50)
        moves = [step * (x / x.sum(1, keepdims=True) + 1e-9 - old) for x, old in zip(new, (forth, back), strict=True)]
        forth, back = forth + moves[0], back + moves[1]
        change = max(np.abs(move).max() for move in moves)
        rounds += 1
    np.add.at(belief, later, np.log(forth))
    np.add.at(belief, earlier, np.log(back))
    return _softmax(belief[:n])


def train_field(documents: DataFrame, text: str = "text", sample: int = 4000) -> FieldWeights:
    """Learn the potentials from the pattern matches of about ``sample`` documents, spread over the table by a hash."""
    bound_batches(documents)
    rows = documents.where(F.col(text).isNotNull()).select(F.col(text).cast("string").alias("text"))
    total = rows.count()
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * min(1.0, sample / max(1, total)))
    names = [f"c{i}" for i in range(9)]

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column("text").to_pylist():
                nodes = _nodes([value], [pattern_spans(value)])
                columns = [nodes.row, nodes.start, nodes.end, *nodes.shape.T, nodes.label, nodes.next_to, nodes.like]
                yield pa.record_batch([pa.array([np.stack(columns, 1).astype("<i8").tobytes()], pa.binary())], ["nodes"])

    tables, size = [], 0
    for part in chosen.mapInArrow(collect, "nodes binary").toArrow()["nodes"].to_pylist():
        table = np.frombuffer(part, "<i8").reshape(-1, len(names)).copy()
        table[:, 7:] += np.where(table[:, 7:] >= 0, size, 0)
        tables.append(table)
        size += len(table)
    every = np.concatenate([np.zeros((0, 9), np.int64), *tables])
    return fit_weights(Nodes(every[:, 0], every[:, 1], every[:, 2], every[:, 3:6], every[:, 6], every[:, 7], every[:, 8]))


_SPANS = "struct<base: array<struct<kind: string, start: int, end: int>>, spans: array<struct<kind: string, start: int, end: int>>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _with_field(texts: list[str], weights: FieldWeights, certain: float) -> tuple[list[list[Span]], list[list[Span]]]:
    """Pattern spans per text, and these with the spans that the field adds outside them."""
    base = [pattern_spans(text) for text in texts]
    every = [list(spans) for spans in base]
    nodes = _nodes(texts, base)
    if len(nodes.row):
        chances = label_chances(nodes, weights)
        best = chances[:, :_NONE].argmax(1)
        for i in np.flatnonzero((nodes.label == _NONE) & (chances[np.arange(len(best)), best] >= certain)).tolist():
            every[int(nodes.row[i])].append((int(best[i]), int(nodes.start[i]), int(nodes.end[i])))
    return base, [sorted(spans) for spans in every]


def personal_data(documents: DataFrame, weights: FieldWeights, text: str = "text", certain: float = 0.9) -> Column:
    """A struct per whole text: ``base`` (pattern matches) and ``spans`` (these and the field's own).

    Spans count code points from 0, end exclusive, ordered by kind (email, ip,
    card, phone) and start. Null and empty texts have none.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def find(column: pa.Array) -> pa.Array:
        both = _with_field([value or "" for value in column.to_pylist()], shared.value, certain)
        named = [[[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans] for spans in rows] for rows in both]
        return pa.StructArray.from_arrays([pa.array(rows, _ARROW_SPANS) for rows in named], ["base", "spans"])

    return F.arrow_udf(lambda column: by_slices(find, column), _SPANS)(F.col(text).cast("string"))


def masked(text: str = "text", spans: str = "spans") -> Column:
    """The text with every span replaced by its kind in square brackets; of overlapping spans the first counts."""

    def mask(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for value, own in zip(texts.to_pylist(), found.to_pylist(), strict=True):
            if value and own:
                parts, at = [], 0
                for span in sorted(own, key=lambda s: (s["start"], -s["end"])):
                    if span["start"] >= at:
                        parts += [value[at : span["start"]], f"[{span['kind'].upper()}]"]
                    at = max(at, span["end"])
                value = "".join([*parts, value[at:]])
            out.append(value)
        return pa.array(out, pa.string())

    return F.arrow_udf(mask, "string")(text, spans)
