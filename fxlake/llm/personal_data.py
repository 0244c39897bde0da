"""Personal data in texts: fixed patterns, and a conditional random field for what patterns miss.

Patterns find e-mail addresses, IPv4 addresses, payment card numbers and
international phone numbers.  A linear-chain conditional random field over
word shapes adds access keys and bank account numbers, which have no fixed
form.  It learns in numpy from a small table of marked sentences and is
decoded with Viterbi for thousands of word sequences at a time.

Spans are ``kind:start:end`` in code points, the end exclusive.  A span of the
random field that overlaps a pattern's span is left out.  Null and empty texts
have no spans.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.llm.textarrays import SPACED, pieces, words

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PATTERN_KINDS = ("email", "ip", "card", "phone")
MODEL_KINDS = ("key", "account")
KINDS = PATTERN_KINDS + MODEL_KINDS

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*\Z")
# a match begins where its digits do, so a long run of digits is read once
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Marked sentences, made up for training: keys in square brackets, account numbers in braces.
MARKED = """
api_key = "[9f8e7d6c5b4a39281706f5e4d3c2b1a0]" was left in the file
the token = "[a1b2c3d4e5f60718293a4b5c6d7e8f9012345678]" must go
access key [AKQX7Z3M9P2LW8RT5VBN] belongs to the build user
secret: [ghk_8Jd92kLmQ0pZx71VbN4tYw6Rc3Sf5Ha]
use [xoxz-7381920455-Kd83hsLq09Zm] for the bot
password [Tr8vB2nQ7x] then log in
set KEY=[c4ca4238a0b923820dcc509a6f75849b] in the shell
[eyJhbGci0iJIUzI1NiJ9x7Kq2] is the session
id 4f with [0b1c2d3e4f5061728394a5b6c7d8e9f0a1b2c3d4] inside
pay to {DE12500105170648489890} by Friday
account {GB33BUKB20201555555555} was closed
IBAN {FR7630006000011234567890189} for the rent
transfer 200 to {ES9121000418450200051332} today
{NL91ABNA0417164300} is the account of the club
The meeting is on 12 May 2021 at 10:30 in room 4b
She bought 3 apples, 12 pears and 250 g of flour.
Version 2.10.3 was released, see section 4.2 (page 117).
THIS IS AN OFFER!! BUY NOW!! ONLY 99 LEFT!!
name | size | colour | 42 | blue
It was the best of times, it was the worst of times
Einundzwanzig Wörter standen auf der Tafel, l'été était beau
call +1 (555) 010-9999 or write to info@example.org now
the server 10.0.0.1 answered and card 4111111111111111 was refused
the*** word### with$$$ odd&&& marks%%% after it
Covid19 and B2B are words, mp3 and H2O too
los años 1990s fueron buenos, dijo ella
http://www.example.com/en/42?page=2 is a link
"""


def _pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Leftmost non-overlapping matches of each pattern that pass its check."""
    found = []
    end = at = 0
    while (at := text.find("@", max(at, end))) >= 0:
        # the match would start where the run of permitted characters before the sign does
        start = _run_start(text, at, end)
        match = _EMAIL.match(text, start) if start < at else None
        if match:
            found.append((match.start(), match.end(), "email"))
            end = match.end()
        at += 1
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((match.start(), match.end(), "ip"))
    for match in _CARD.finditer(text):
        if len(match[0]) >= 14 and _is_card(match[0]):
            found.append((match.start(), match.end(), "card"))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in match[0]) <= 15:
                found.append((match.start(), match.end(), "phone"))
    return found


def _run_start(text: str, at: int, least: int) -> int:
    """Start of the run of local-part characters that ends at ``at``, not before ``least``."""
    size = 64
    while True:
        start = max(least, at - size)
        begins = _LOCAL_PART.search(text[start:at]).start() + start
        if begins > start or start == least:
            return begins
        size *= 4


def _is_card(written: str) -> bool:
    """14 to 19 digits with a valid Luhn checksum."""
    digits = [int(c) for c in written if c.isdigit()]
    doubled = [d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))]
    return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0


_LOWER, _UPPER, _DIGIT, _MARK, _OTHER = range(5)
_CLASS = np.full(256, _OTHER, np.uint8)
_CLASS[33:127] = _MARK
_CLASS[48:58], _CLASS[65:91], _CLASS[97:123] = _DIGIT, _UPPER, _LOWER
_SIZES = (32, 8, 8, 8, 32, 32)


def word_shapes(found) -> np.ndarray:
    """Shape features of every word, one column each: classes of characters, length, digits, changes, neighbours' classes."""
    kind = _CLASS[found.data]
    sums = np.zeros((5, len(kind) + 1), np.int32)
    for k in range(5):
        np.cumsum(kind == k, out=sums[k, 1:])
    counts = sums[:, found.end] - sums[:, found.start]
    changed = np.zeros(len(kind) + 1, np.int32)
    changed[2:] = np.cumsum((kind[1:] != kind[:-1]) & (np.maximum(kind[1:], kind[:-1]) <= _DIGIT))
    changes = changed[found.end] - changed[np.minimum(found.start + 1, found.end)]
    classes = ((counts > 0) * (1 << np.arange(5))[:, None]).sum(axis=0)
    length = found.end - found.start

    def step(values: np.ndarray) -> np.ndarray:
        return np.minimum(np.ceil(np.log2(values + 1)), 7).astype(np.int64)

    before, after = np.zeros_like(classes), np.zeros_like(classes)
    before[1:], after[:-1] = classes[:-1], classes[1:]
    before[1:][found.row[1:] != found.row[:-1]] = 0
    after[:-1][found.row[1:] != found.row[:-1]] = 0
    return np.stack([classes, step(length), step(counts[_DIGIT]), step(changes), before, after], axis=1)


class ShapeField:
    """Linear-chain conditional random field with states 0 (nothing) and one per kind."""

    def __init__(self, states: int):
        self.features = [np.zeros((size, states)) for size in _SIZES]
        self.moves = np.zeros((states, states))

    def emissions(self, shapes: np.ndarray) -> np.ndarray:
        return sum(weights[shapes[:, k]] for k, weights in enumerate(self.features))

    def train(self, sentences: list[tuple[np.ndarray, np.ndarray]], steps: int = 300, rate: float = 0.5,
              decay: float = 2e-3) -> None:
        """Gradient ascent on the likelihood of ``(shapes, states)`` pairs."""
        n = len(self.moves)
        for _ in range(steps):
            features, moves = [np.zeros_like(w) for w in self.features], np.zeros_like(self.moves)
            for shapes, states in sentences:
                score = self.emissions(shapes)
                forward, backward = score.copy(), np.zeros_like(score)
                for t in range(1, len(score)):
                    forward[t] += np.logaddexp.reduce(forward[t - 1][:, None] + self.moves, axis=0)
                for t in range(len(score) - 2, -1, -1):
                    backward[t] = np.logaddexp.reduce(self.moves + score[t + 1] + backward[t + 1], axis=1)
                whole = np.logaddexp.reduce(forward[-1])
                off = np.eye(n)[states] - np.exp(forward + backward - whole)
                for k, gradient in enumerate(features):
                    np.add.at(gradient, shapes[:, k], off)
                pairs = forward[:-1, :, None] + self.moves + (score + backward)[1:, None, :] - whole
                np.add.at(moves, (states[:-1], states[1:]), 1)
                moves -= np.exp(pairs).sum(axis=0)
            self.moves += rate * (moves / len(sentences) - decay * self.moves)
            self.features = [w + rate * (g / len(sentences) - decay * w) for w, g in zip(self.features, features)]

    def decode(self, shapes: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The best state of every word: Viterbi over all sequences at once.

        A word whose own score for "nothing" outweighs any neighbours has that state on every best path, so the paths
        are followed only between such words, whatever the length of a text.
        """
        score, states = self.emissions(shapes), np.zeros(len(row), np.int64)
        open_words = score[:, 0] - score[:, 1:].max(axis=1) <= 2 * (self.moves.max() - self.moves.min())
        beside = row[1:] == row[:-1]
        followed = open_words.copy()
        followed[1:] |= open_words[:-1] & beside
        followed[:-1] |= open_words[1:] & beside
        at = np.flatnonzero(followed)
        if not len(at):
            return states
        start = at[np.append(True, (np.diff(at) > 1) | (np.diff(row[at]) != 0))]
        length = np.diff(np.append(np.searchsorted(at, start), len(at)))
        order = np.argsort(-length, kind="stable")
        start, length = start[order], length[order]
        best, came = score[start], []
        alive = len(start)
        for t in range(1, int(length.max(initial=0))):
            alive = int(np.searchsorted(-length, -t, "left"))
            ways = best[:alive, :, None] + self.moves
            came.append(ways.argmax(axis=1))
            best[:alive] = ways.max(axis=1) + score[start[:alive] + t]
        now = best.argmax(axis=1)
        for t in range(int(length.max(initial=1)) - 1, -1, -1):
            here = int(np.searchsorted(-length, -t, "left"))
            states[start[:here] + t] = now[:here]
            if t:
                now[:here] = came[t - 1][np.arange(here), now[:here]]
        return states


def marked_sentences(marked: str) -> list[tuple[str, list[int]]]:
    """Sentences without their marks, and the state of every word."""
    out = []
    for line in marked.strip().splitlines():
        states = [1 if "[" in word else 2 if "{" in word else 0 for word in line.split()]
        out.append((re.sub(r"[\[\]{}]", "", line), states))
    return out


@cache
def trained_field(marked: str = MARKED) -> ShapeField:
    """The random field learned from marked sentences."""
    field, sentences = ShapeField(1 + len(MODEL_KINDS)), []
    for sentence, states in marked_sentences(marked):
        found = words(pa.array([sentence]), SPACED)
        sentences.append((word_shapes(found), np.array(states)))
    field.train(sentences)
    return field


_EDGES = re.compile(rb"^[^A-Za-z0-9]*(?:[A-Za-z_]+=[^A-Za-z0-9]*)?|[^A-Za-z0-9]+$")


def _model_spans(texts: pa.Array, field: ShapeField) -> dict[int, list[tuple[int, int, str]]]:
    """Words that the field marks, without quotes, a leading ``name=`` and punctuation around them, by row."""
    found = words(texts, SPACED)
    states = field.decode(word_shapes(found), found.row)
    spans: dict[int, list[tuple[int, int, str]]] = {}
    for at in np.flatnonzero(states).tolist():
        row, start, end = int(found.row[at]), int(found.start[at]), int(found.end[at])
        word = found.data[start:end].tobytes()
        edges = [m.span() for m in _EDGES.finditer(word)]
        left = edges[0][1] if edges and edges[0][0] == 0 else 0
        right = edges[-1][0] if edges and edges[-1][1] == len(word) and edges[-1][0] > 0 else len(word)
        if left < right:
            before = len(found.data[found.bounds[row]:start + left].tobytes().decode())
            size = len(word[left:right].decode())
            spans.setdefault(row, []).append((before, before + size, MODEL_KINDS[states[at] - 1]))
    return spans


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id``, the patterns' spans ``base``, and ``spans`` with those of the random field added.

    Both are lists of ``(start, end, kind)``, by start and then by kind.
    """
    field = trained_field()
    weights = documents.sparkSession.sparkContext.broadcast((field.features, field.moves))

    def by_start(spans: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
        return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = ShapeField(1 + len(MODEL_KINDS))
        learned.features, learned.moves = weights.value
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        for batch in batches:
            for first, texts in pieces(batch.column(1)):
                added = _model_spans(texts, learned)
                base, spans = [], []
                for row, text in enumerate(texts.to_pylist()):
                    fixed = _pattern_spans(text) if text else []
                    more = [s for s in added.get(row, []) if all(s[1] <= f[0] or s[0] >= f[1] for f in fixed)]
                    base.append([dict(zip(("start", "end", "kind"), s)) for s in by_start(fixed)])
                    spans.append([dict(zip(("start", "end", "kind"), s)) for s in by_start(fixed + more)])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(base, kind),
                                                  pa.array(spans, kind)], names=["id", "base", "spans"])

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    span = "array<struct<start: long, end: long, kind: string>>"
    return rows.mapInArrow(scan, f"id long, base {span}, spans {span}")
