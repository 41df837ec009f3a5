"""Personal data in text, by patterns and a skip-chain random field.

Patterns find what is complete: e-mail and IP addresses, card and phone
numbers. A conditional random field then labels every word with a digit or an
at sign, all that such data can consist of. Neighbouring words share a
potential, and so do words that repeat, or end in the same seven digits,
however far apart: the skip edges. What the patterns found is given. Loopy
message passing carries it along the edges, so that a number that is plain
once is also found where it is written short. Texts in which the patterns find
nothing are labelled too, by what their words look like. The field is trained on a
bounded sample, with the patterns as its teacher.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Documents that the field is trained on, about, and words of each at most.
SAMPLE = 20_000
SAMPLE_WORDS = 200
#: Probability from which a word is taken for personal data.
SURE = 0.9
ROUNDS = 10

DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARKED = re.compile(r"[0-9@]")
EDGES = ".,;:!?\"'<>[]{}#*$%&|="

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and start; ends are exclusive.

    Matches of one kind don't overlap. A match with an IP part over 255, with
    other than 16 to 19 digits or a wrong check digit in a card number, or
    with other than 8 to 15 digits in a phone number is dropped.
    """
    found: list[Span] = []
    if not MARKED.search(text):
        return found
    end = 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            end = m.end()
            found.append(("email", start, end))
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    cards = ((m, digits_of(m[0])) for m in CARD.finditer(text) if m.end() - m.start() >= 16)
    found += [("card", *m.span()) for m, digits in cards if 16 <= len(digits) <= 19 and luhn(digits)]
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]
    return found


class Graph(NamedTuple):
    """The words of a text that may be personal data, and their edges."""

    spans: list[tuple[int, int]]
    features: np.ndarray
    labels: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def describe(word: str) -> list[bool]:
    """What the field looks at in a word."""
    digits, parts = digits_of(word), word.split(".")
    n = len(digits)
    quad = len(parts) == 4 and all(p.isascii() and p.isdigit() for p in parts)
    return [
        True, "@" in word, "@" in word and "." in word.rpartition("@")[2], n < 4, 4 <= n < 7, 7 <= n < 11, 11 <= n < 16,
        16 <= n < 20, n >= 20, quad, quad and all(len(p) < 4 and int(p) < 256 for p in parts), word.startswith("+"),
        any(c.isalpha() for c in word), 16 <= n < 20 and luhn(digits), "(" in word or ")" in word, "-" in word,
    ]


def build_graph(text: str, spans: list[Span]) -> Graph:
    """Words, features, labels by the patterns, and edges of one text.

    A word has one edge to the next word, if that has a digit or an at sign
    too, and one to the last word before it of the same spelling or ending.
    """
    words, chain, skip, last = [], [], [], {}
    before = -1
    for m in re.finditer(r"\S+", text):
        if not MARKED.search(m[0]):
            continue
        word = m[0].strip(EDGES)
        start = m.start() + len(m[0]) - len(m[0].lstrip(EDGES))
        if not word:
            continue
        at, digits = len(words), digits_of(word)
        if before >= 0 and text[before : m.start()].isspace():
            chain.append((at - 1, at))
        before = m.end()
        keys = {word.lower(), digits[-7:]} if len(digits) >= 7 and not any(c.isalpha() for c in word) else {word.lower()}
        skip += {(last[k], at) for k in keys if k in last}
        last |= dict.fromkeys(keys, at)
        words.append((start, start + len(word), word))
    labels, ordered, k = np.zeros(len(words), int), sorted((s, e, KINDS.index(kind) + 1) for kind, s, e in spans), 0
    for at, (start, end, _) in enumerate(words):
        while k < len(ordered) and ordered[k][1] <= start:
            k += 1
        if k < len(ordered) and ordered[k][0] < end:
            labels[at] = ordered[k][2]
    pairs = lambda edges: np.array(edges, int).reshape(-1, 2)
    features = np.array([describe(w) for *_, w in words], float).reshape(len(words), len(describe("")))
    return Graph([(s, e) for s, e, _ in words], features, labels, pairs(chain), pairs(skip))


class Field(NamedTuple):
    """Potentials of a word's features, of neighbours and of skip edges."""

    words: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def probabilities(self, graph: Graph) -> np.ndarray:
        """Of each label for each word, by loopy message passing."""
        own = graph.features @ self.words
        own[np.arange(len(own)), graph.labels] += 10.0 * (graph.labels > 0)
        edges = np.concatenate([graph.chain, graph.skip])
        pair = np.concatenate([np.broadcast_to(p, (len(e), *p.shape)) for p, e in ((self.chain, graph.chain), (self.skip, graph.skip))])
        start, end = np.r_[edges[:, 0], edges[:, 1]], np.r_[edges[:, 1], edges[:, 0]]
        pair = np.concatenate([pair, pair.transpose(0, 2, 1)])
        back = np.r_[len(edges) : 2 * len(edges), : len(edges)]
        sent = np.zeros((len(start), own.shape[1]))
        for _ in range(ROUNDS if len(edges) else 0):
            belief = own.copy()
            np.add.at(belief, end, sent)
            new = np.logaddexp.reduce((belief[start] - sent[back])[:, :, None] + pair, axis=1)
            sent = (sent + new - new.max(axis=1, keepdims=True)) / 2
        np.add.at(own, end, sent)
        raised = np.exp(own - own.max(axis=1, keepdims=True))
        return raised / raised.sum(axis=1, keepdims=True)


def train_field(rows: np.ndarray, steps: int = 3000, rate: float = 0.5, prior: float = 4.0, seed: int = 5) -> Field:
    """Fit the field by pseudo-likelihood: each word given its neighbours.

    A row holds a word's label, then its features, then how many neighbours
    of each label it has before it, after it and over skip edges. Features
    are left out at random, so that the edges have to carry weight as well.
    Without evidence, words joined by a skip edge tend to the same label.
    """
    k = len(KINDS) + 1
    f = len(describe(""))
    own, chain, start = np.zeros((f, k)), np.zeros((k, k)), prior * np.eye(k)
    skip = start.copy()
    if not len(rows):
        own[0, 0] = 5.0
        return Field(own, chain, skip)
    rng, y = np.random.default_rng(seed), np.eye(k)[rows[:, 0].astype(int)]
    x, left, right, far = np.split(rows[:, 1:].astype(float), [f, f + k, f + 2 * k], axis=1)
    for _ in range(steps):
        seen = x * (rng.random(x.shape) > 0.2)
        scores = seen @ own + left @ chain + right @ chain.T + far @ skip
        chances = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = (chances / chances.sum(axis=1, keepdims=True) - y) / len(y)
        own -= rate * (seen.T @ error + 1e-4 * own)
        chain -= rate * (left.T @ error + (right.T @ error).T + 1e-3 * chain)
        both = far.T @ error
        skip -= rate * ((both + both.T) / 2 + 1e-3 * (skip - start))
    return Field(own, chain, skip)


def learn_field(docs: DataFrame, text_col: str = "text") -> Field:
    """Train on about SAMPLE documents, picked by the hash of their text."""
    k = len(KINDS) + 1

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                graph = build_graph(text, pattern_spans(text))
                n = len(graph.labels)
                given, near = np.eye(k)[graph.labels], np.zeros((3, n, k))
                np.add.at(near[0], graph.chain[:, 1], given[graph.chain[:, 0]])
                np.add.at(near[1], graph.chain[:, 0], given[graph.chain[:, 1]])
                np.add.at(near[2], graph.skip[:, 1], given[graph.skip[:, 0]])
                np.add.at(near[2], graph.skip[:, 0], given[graph.skip[:, 1]])
                rows = np.column_stack([graph.labels, graph.features, *near])
                found += rows[:: n // SAMPLE_WORDS + 1].astype(int).tolist()
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32()))], ["row"])

    share = SAMPLE / max(docs.count(), 1)
    texts = docs.select(docs[text_col].alias("text")).dropna()
    drawn = texts.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).filter(F.col("text").rlike("[0-9@]"))
    rows = [r["row"] for r in drawn.mapInArrow(collect, "row array<int>").distinct().collect()]
    return train_field(np.array(sorted(rows)))


def added_spans(text: str, spans: list[Span], field: Field) -> list[Span]:
    """What the field finds beside the spans of the patterns."""
    if not MARKED.search(text):
        return []
    graph = build_graph(text, spans)
    if not graph.spans:
        return []
    chances = field.probabilities(graph)
    best, joined = chances.argmax(axis=1), {int(b) for _, b in graph.chain}
    found: list[Span] = []
    for at in np.flatnonzero((graph.labels == 0) & (best > 0) & (chances.max(axis=1) >= SURE)):
        kind, (start, end) = KINDS[best[at] - 1], graph.spans[at]
        if found and int(at) in joined and found[-1][0] == kind and found[-1][2] == graph.spans[at - 1][1]:
            found[-1] = (kind, found[-1][1], end)
        else:
            found.append((kind, start, end))
    return found


def written(spans: list[Span]) -> str:
    """Spans as kind:start:end, by kind, then start, joined by commas."""
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (KINDS.index(x[0]), *x[1:])))


def find_personal_data(docs: DataFrame, field: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every whole text.

    Returns one row per input row: id, the number of pattern matches of each
    kind, base_spans (those matches) and spans (with what the field adds).
    Offsets count code points. Null texts count as empty.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                base = pattern_spans(text)
                more = added_spans(text, base, field)
                rows.append([*(sum(s[0] == k for s in base) for k in KINDS), written(base), written(base + more)])
            columns = [pa.array(c, pa.int64()) for c in list(zip(*rows))[:4]] + [pa.array(c, pa.string()) for c in list(zip(*rows))[4:]]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", *(f"n_{k}" for k in KINDS), "base_spans", "spans"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return rows.mapInArrow(find, f"id {rows.schema['id'].dataType.simpleString()}, {counts}, base_spans string, spans string")
