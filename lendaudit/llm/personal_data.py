"""Personal data: fixed patterns, completed by a skip-chain conditional random field.

E-mail addresses, IP addresses, card and phone numbers are found by patterns and checks
(``pattern_spans``).  A document often repeats such an item in a form that no
pattern fits, such as a phone number without its plus sign.  So every token with a
digit or an at sign becomes a node of a random field with a label for its kind.
Neighbouring tokens share a potential, and so do distant tokens with the same digits or
letters (the skip edges).  Numbers written in groups are joined first, and linked to the card or phone number
whose last digits they share.  Loopy message passing makes their labels consistent.
A token that no pattern covers is reported when its label is sure and a linked
token elsewhere in the document is covered by a pattern of that kind.

The field's weights are fitted here on at most ``FIT_DOCS`` documents, with the pattern spans as
labels; the patterns' own evidence is hidden for a part of the tokens, so that
the field learns to rely on the linked ones.  Null and empty texts hold nothing.
Repeated rows are searched one by one.  Other columns are never read.
"""

from __future__ import annotations

import hashlib
import pickle
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
FIT_DOCS = 8000
HIDDEN = 0.3
SURE = 0.8
ROUNDS = 10
#: Shorter digit strings and words repeat by chance and make no skip edge.
LINK_CHARS = 7
MOST_DIGITS = 19

_SOME = re.compile("[0-9@]")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Patterns start where a run of their characters starts, which keeps the search linear.
_EMAIL_START = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<![^\x20\x09-\x0D])[^0-9@\x20\x09-\x0D]*+[0-9@][^\x20\x09-\x0D]*")
_NOT_DIGITS = re.compile("[^0-9]+")
#: A group of a number's digits, and what may stand between two groups.
_GROUP = re.compile(r"[^\w@]*[0-9][^A-Za-z@]*")
_GAP = re.compile(r"[ \t./-]{1,3}")


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(2 * int(d) - 9 * (d > "4") for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[re.Match]:
    found = _EMAIL_START.search(text)
    while found:
        yield found
        # The next match may start within the run that this one ends in.
        found = _EMAIL.match(text, found.end()) or _EMAIL_START.search(text, found.end())


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every pattern match that passes its check, in order; kinds count from 0 as in ``KINDS``."""
    if not _SOME.search(text):
        return []
    out = [(m.start(), 0, m.end()) for m in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            out.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _NOT_DIGITS.sub("", m[0])) <= 19 and _luhn(digits):
            out.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


class Graph:
    """The tokens of one text that may be personal data, with their features, pattern labels and edges."""

    def __init__(self, text: str, spans: list[tuple[int, int, int]]):
        tokens = [(m.start(), m.end()) for m in _TOKEN.finditer(text)]
        self.places = np.array(tokens, np.int64).reshape(-1, 2)
        self.labels = np.zeros(len(tokens), np.int64)
        begins = self.places[:, 0]
        for start, kind, end in reversed(spans):
            first = max(np.searchsorted(begins, start, "right") - 1, 0)
            inside = np.arange(first, np.searchsorted(begins, end))
            self.labels[inside[self.places[inside, 1] > start]] = kind + 1
        words = [text[a:b] for a, b in tokens]
        digits = [_NOT_DIGITS.sub("", w) for w in words]
        self.features = np.array([_shape(w, d) for w, d in zip(words, digits)], float).reshape(len(words), -1)
        near = np.flatnonzero(begins[1:] - self.places[:-1, 1] == 1)
        self.chain = np.stack([near, near + 1], 1)
        last: dict[str, int] = {}
        links = []
        for i, (word, number) in enumerate(zip(words, digits)):
            key = number if len(number) >= LINK_CHARS else word.lower().strip(".,;:!?()<>[]\"'")
            if len(key) >= LINK_CHARS:
                if key in last:
                    links.append((last[key], i))
                last[key] = i
        self.joined = np.zeros(len(tokens), bool)
        links += self._grouped(text, spans, words)
        self.skip = np.array(links, np.int64).reshape(-1, 2)

    def _grouped(self, text: str, spans: list[tuple[int, int, int]], words: list[str]) -> list[tuple[int, int]]:
        """Links from the tokens of card and phone numbers to those that repeat their last digits, however grouped."""
        begins, known, links = self.places[:, 0], {}, []
        for start, kind, end in spans:
            if KINDS[kind] in ("card", "phone"):
                at = [i for i in range(start, end) if "0" <= text[i] <= "9"]
                number = "".join(text[i] for i in at)
                known[number[-LINK_CHARS:]] = number, (np.searchsorted(begins, at, "right") - 1).tolist()
        run: list[tuple[str, int]] = []
        for i, word in enumerate(words if known else ()):
            if i and (self.labels[i - 1] or _GAP.fullmatch(text, self.places[i - 1, 1], begins[i]) is None):
                run = []
            if self.labels[i] or not _GROUP.fullmatch(word):
                run = []
                continue
            run = (run + [(d, i) for d in _NOT_DIGITS.sub("", word)])[-2 * MOST_DIGITS:]
            number, owner = known.get("".join(d for d, _ in run[-LINK_CHARS:]), ("", []))
            same = 0
            while same < min(len(number), len(run)) and run[-1 - same][0] == number[-1 - same]:
                same += 1
            # A group belongs to the number if all its digits do, but for zeros before them.
            cut = {t for d, t in run[:len(run) - same] if d != "0"}
            groups = {t for _, t in run[len(run) - same:]} - cut
            # The number agrees as a whole, so each of its digits is a link for every group.
            links += [(o, t) for t in sorted(groups) for o in owner[len(owner) - same:]]
            self.joined[[t for t in groups if t - 1 in groups]] = True
        return links


def _shape(word: str, digits: str) -> list[bool]:
    n = len(digits)
    return [True, "@" in word, "@" in word and "." in word[word.index("@"):], word[0] == "+", "(" in word, "-" in word,
            word.count(".") == 3 and n >= 4, any(c.isalpha() for c in word), n <= 3, 4 <= n <= 9, 10 <= n <= 13, 14 <= n <= 19, n > 19]


class Field:
    """Weights of the field and its inference."""

    def __init__(self, graphs: list[Graph]):
        graphs = [g for g in graphs if len(g.labels)]
        size = len(KINDS) + 1
        self.chain, self.skip = self._agreement(graphs, "chain"), self._agreement(graphs, "skip")
        self.weights = np.zeros((graphs[0].features.shape[1] + size if graphs else 0, size))
        if not graphs:
            return
        labels = np.concatenate([g.labels for g in graphs])
        x = self._evidence(np.concatenate([g.features for g in graphs]), labels)
        x[np.random.default_rng(0).random(len(x)) < HIDDEN, -size:] = 0
        wanted = np.eye(size)[labels]
        for _ in range(400):
            guess = np.exp(_normal(x @ self.weights))
            self.weights += 2.0 * (x.T @ (wanted - guess) / len(x) - 1e-4 * self.weights)

    @staticmethod
    def _evidence(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return np.concatenate([features, np.eye(len(KINDS) + 1)[labels]], 1)

    @staticmethod
    def _agreement(graphs: list[Graph], edges: str) -> np.ndarray:
        """How much more often two labels meet on an edge than by chance, as a logarithm."""
        size = len(KINDS) + 1
        both = np.full((size, size), 0.1) + np.eye(size)
        for g in graphs:
            a, b = getattr(g, edges).T
            if edges == "skip":
                # A repeat that no pattern covers does not tell that the two differ in kind.
                sure = (g.labels[a] > 0) == (g.labels[b] > 0)
                a, b = a[sure], b[sure]
            np.add.at(both, (g.labels[a], g.labels[b]), 1)
        both = (both + both.T) / both.sum() / 2
        return np.log(both / both.sum(0) / both.sum(1)[:, None])

    def beliefs(self, g: Graph) -> np.ndarray:
        """Each token's label probabilities after passing messages along all edges."""
        own = _normal(self._evidence(g.features, g.labels) @ self.weights)
        # A token without a pattern has no evidence of its own against being linked data.
        bare = g.labels == 0
        own[bare] = _normal(np.concatenate([g.features, np.zeros((len(bare), len(KINDS) + 1))], 1)[bare] @ self.weights)
        edges = np.concatenate([g.chain, g.skip])
        source, target = np.concatenate([edges, edges[:, ::-1]]).T
        half = len(edges)
        back = np.concatenate([np.arange(half, 2 * half), np.arange(half)])
        shared = np.concatenate([np.repeat(self.chain[None], len(g.chain), 0), np.repeat(self.skip[None], len(g.skip), 0)])
        shared = np.concatenate([shared, shared])
        sent = np.zeros((2 * half, len(KINDS) + 1))
        total = own
        for _ in range(ROUNDS if half else 0):
            new = np.logaddexp.reduce((total[source] - sent[back])[:, :, None] + shared, axis=1)
            sent = (sent + _normal(new)) / 2
            total = own.copy()
            np.add.at(total, target, sent)
        return np.exp(_normal(total))

    def more_spans(self, text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Spans that no pattern covers but a linked token gives away."""
        if not spans or not len(self.weights):
            return []
        g = Graph(text, spans)
        if not len(g.skip) or (g.labels[g.skip[:, 0]] == g.labels[g.skip[:, 1]]).all():
            return []
        belief = self.beliefs(g)
        label = np.where(g.labels > 0, 0, belief.argmax(1) * (belief.max(1) >= SURE))
        given = np.zeros((len(label), len(KINDS) + 1), bool)
        for a, b in np.concatenate([g.skip, g.skip[::-1, ::-1]]):
            given[b, g.labels[a]] = True
            given[b] |= given[a]
        joined = g.joined.copy()
        joined[g.chain[:, 1]] = True
        out, i = [], 0
        while i < len(label):
            end = i + 1
            while label[i] and end < len(label) and joined[end] and label[end] == label[i]:
                end += 1
            if label[i] and given[i:end, label[i]].any():
                start, stop = int(g.places[i, 0]), int(g.places[end - 1, 1])
                own = text[start:stop]
                start += len(own) - len(own.lstrip("\"'<[,;:"))
                out.append((start, int(label[i]) - 1, stop - len(own) + len(own.rstrip("\"'>],;:.!?"))))
            i = end
        return out


def _normal(scores: np.ndarray) -> np.ndarray:
    return scores - np.logaddexp.reduce(scores, axis=-1, keepdims=True)


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text") -> Field:
    """Fit the field on up to ``FIT_DOCS`` documents, drawn by a hash of their key."""
    keys = docs.select(key).where(F.col(key).isNotNull()).distinct().orderBy(F.xxhash64(key)).limit(FIT_DOCS)

    def graphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pickle.dumps(Graph(t, pattern_spans(t))) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["graph"])

    rows = (docs.join(F.broadcast(keys), key, "left_semi").where(F.col(text).rlike("[0-9@]")).select(text)
            .mapInArrow(graphs, "graph binary").collect())
    return Field([pickle.loads(r.graph) for r in rows])


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``key``, how many spans of each kind the patterns find, their checksum, and all ``spans``.

    Spans are written kind:start:end in code points, with the end exclusive.
    """
    kind = docs.schema[key].dataType.simpleString()
    names = [key, *[f"n_{k}" for k in KINDS], "base_sha256", "spans"]
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, key, text))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, sums, spans = np.zeros((batch.num_rows, len(KINDS)), np.int64), [], []
            for i in range(batch.num_rows):
                own = batch.column(1)[i].as_py() or ""
                base = pattern_spans(own)
                for _, k, _ in base:
                    counts[i, k] += 1
                sums.append(hashlib.sha256(written(base).encode()).hexdigest())
                spans.append(written(sorted(base + shared.value.more_spans(own, base))))
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c) for c in counts.T.copy()], pa.array(sums, pa.string()),
                                              pa.array(spans, pa.string())], names=names)

    return docs.select(key, text).mapInArrow(
        rows, f"`{key}` {kind}, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string")
