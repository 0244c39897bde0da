"""Whole text columns as numpy arrays: bytes, words, word hashes and n-gram hashes.

Python workers receive text as Arrow batches.  ``pieces`` cuts a batch into
runs of whole rows of bounded size, so memory follows the longest single text
and not the batch.  ``words`` then finds every word of a run at once and
gives each a 64-bit hash, without a Python object per word.  A null text
counts as an empty one.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Tasks carry this module's code with them, so workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE_BYTES = 1 << 20
_STEP = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class WordRule:
    """Which UTF-8 bytes belong to words; A-Z always count as a-z."""

    member: np.ndarray

    @classmethod
    def all_but(cls, *ranges: tuple[int, int]) -> "WordRule":
        member = np.ones(256, dtype=bool)
        for low, high in ranges:
            member[low:high + 1] = False
        return cls(member)


#: Runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
SPACED = WordRule.all_but((0x20, 0x20), (0x09, 0x0D))
#: Runs of digits, ASCII letters and everything beyond ASCII.
ALPHANUMERIC = WordRule.all_but((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def lower_bytes(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any subset of bits or the order can serve as random."""
    h = h ^ (h >> np.uint64(32))
    h = h * _MIX
    h ^= h >> np.uint64(29)
    h = h * _MIX
    return h ^ (h >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(data, bounds)``: row ``i`` is ``data[bounds[i]:bounds[i + 1]]`` in UTF-8."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]


def pieces(texts: pa.Array | pa.ChunkedArray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """``(first row, rows)`` of consecutive runs of whole rows, each of ``limit`` bytes or a single row."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield first, texts.slice(first, last - first)
        first = last


_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(way: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the hash step, or of its inverse modulo 2**64."""
    if len(_powers[way]) < n:
        base = _STEP if way == "up" else pow(_STEP, -1, 1 << 64)
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _powers[way] = np.cumprod(steps, dtype=np.uint64)
    return _powers[way][:n]


@dataclass
class Words:
    """All words of a run of rows, in order: row number, byte span within the run, and hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.bincount(self.row, minlength=len(self.bounds) - 1)

    def text(self, first: int, last: int) -> bytes:
        """Words ``first`` to ``last`` (exclusive), lower-cased and joined by a space."""
        return b" ".join(self.data[s:e].tobytes().lower() for s, e in
                         zip(self.start[first:last].tolist(), self.end[first:last].tolist()))


def words(texts: pa.Array, rule: WordRule) -> Words:
    """Every word of the rows.  Equal words have equal hashes wherever they stand."""
    data, bounds = text_bytes(texts)
    n = len(data)
    inside = rule.member[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[bounds] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:n]
    ends[:-1] &= ~inside[1:] | edge[1:n]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((lower_bytes(data).astype(np.uint64) + np.uint64(1)) * _power("up", n), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _power("down", n + 1)[start]) if n else sums[:0]
    return Words(np.searchsorted(bounds, start, "right") - 1, start, end, hashes, data, bounds)


def grams(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``(first word, hash)`` of every run of ``n`` consecutive words within one row."""
    size = len(found.hash) - n + 1
    if size <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(size, np.uint64)
    for k in range(n):
        total = total * np.uint64(_STEP) + found.hash[k:k + size]
    whole = np.flatnonzero(found.row[:size] == found.row[n - 1:])
    return whole, mix(total[whole])
