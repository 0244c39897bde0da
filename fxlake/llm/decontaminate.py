"""Benchmark decontamination: find and remove test passages in training documents.

The benchmark's word windows go to every task as a sorted array of hashes.
Tasks slide over the whole text of each document, look up every window, and
compare the words themselves wherever a hash matches, so a hit is exact.
Documents are read once and never shuffled.

A window is ``width`` consecutive words of an item; an item with fewer words
is a single window of its own length, and an item without words matches
nothing.  Null texts have no words.  A null item id still marks words but is
not listed.  Rows may repeat; every row is judged by itself.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.llm.textarrays import ALPHANUMERIC, Words, grams, pieces, words

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WIDTH = 10
#: The most benchmark text that is sent to every task.
MAX_BENCHMARK_BYTES = 256 << 20


@dataclass(frozen=True)
class WindowIndex:
    """The benchmark's windows as arrays: per length the sorted hashes, the item of each and where its words stand.

    ``texts`` holds the words of all items, lower-cased and joined by a space.
    """

    windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    texts: bytes
    names: list[str | None]

    @classmethod
    def build(cls, benchmark: Iterable[tuple[object, str]], width: int) -> "WindowIndex":
        parts, texts, names, held = defaultdict(list), [], [], 0
        for item, text in benchmark:
            found = words(pa.array([text], pa.string()), ALPHANUMERIC)
            size = min(width, len(found.hash))
            if size:
                first, hashed = grams(found, size)
                ends = np.cumsum(found.end - found.start + 1) + held
                starts = ends - (found.end - found.start + 1)
                parts[size].append((hashed, np.full(len(first), len(names), np.int32), starts[first], ends[first + size - 1] - 1))
                texts.append(found.text(0, len(found.hash)))
                names.append(None if item is None else str(item))
                held = int(ends[-1])
        windows = {}
        for size, held_parts in parts.items():
            columns = [np.concatenate(c) for c in zip(*held_parts)]
            order = np.argsort(columns[0], kind="stable")
            windows[size] = tuple(c[order] for c in columns)
        return cls(windows, b" ".join(texts), names)

    def hits(self, found: Words) -> list[tuple[int, int, set[str]]]:
        """``(first word, end word, items)`` of every window occurrence in a run of documents."""
        out = []
        for size, (known, item, start, end) in self.windows.items():
            first, hashed = grams(found, size)
            low = np.searchsorted(known, hashed)
            for i in np.flatnonzero(known[np.minimum(low, len(known) - 1)] == hashed).tolist():
                text = found.text(first[i], first[i] + size)
                same = [k for k in range(low[i], int(np.searchsorted(known, hashed[i], "right")))
                        if self.texts[start[k]:end[k]] == text]
                if same:
                    out.append((int(first[i]), int(first[i]) + size, {self.names[item[k]] for k in same} - {None}))
        return out


def window_index(benchmark: DataFrame, width: int = WIDTH) -> WindowIndex:
    """Index a benchmark ``(item_id, text)``; its total size is checked before it is gathered."""
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark holds {size} bytes of text; index it in parts of {MAX_BENCHMARK_BYTES}")
    return WindowIndex.build(benchmark.select("item_id", "text").toLocalIterator(), width)


def _marked(found: Words, hits: list[tuple[int, int, set[str]]]) -> np.ndarray:
    """Which words stand inside a window occurrence."""
    edges = np.zeros(len(found.hash) + 1, np.int64)
    if hits:
        np.add.at(edges, [h[0] for h in hits], 1)
        np.add.at(edges, [h[1] for h in hits], -1)
    return np.cumsum(edges)[:-1] > 0


REPORT = "id long, n_words long, n_hit long, items array<string>"


def contamination(documents: DataFrame, benchmark: DataFrame, width: int = WIDTH, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per document: number of words, of words inside benchmark windows, and the items that occur in it."""
    index = documents.sparkSession.sparkContext.broadcast(vars(window_index(benchmark, width)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WindowIndex(**index.value)
        for batch in batches:
            for first, texts in pieces(batch.column(1)):
                found = words(texts, ALPHANUMERIC)
                hits = known.hits(found)
                items: list[set[str]] = [set() for _ in range(len(texts))]
                for at, _, names in hits:
                    items[found.row[at]] |= names
                n_hit = np.bincount(found.row[_marked(found, hits)], minlength=len(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(found.counts(), pa.int64()),
                     pa.array(n_hit, pa.int64()), pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
                    names=["id", "n_words", "n_hit", "items"])

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scan, REPORT)


def _without(found: Words, row: int, first: int, marked: np.ndarray) -> str:
    """A document's text without its marked words and what stands between two of them."""
    data = found.data[found.bounds[row]:found.bounds[row + 1]]
    keep = np.ones(len(data), dtype=bool)
    runs = np.flatnonzero(np.diff(np.concatenate(([0], marked.view(np.int8), [0]))))
    for a, b in zip(runs[::2].tolist(), runs[1::2].tolist()):
        keep[found.start[first + a] - found.bounds[row]:found.end[first + b - 1] - found.bounds[row]] = False
    return data[keep].tobytes().decode()


def decontaminate(documents: DataFrame, benchmark: DataFrame, remove: str = "documents", width: int = WIDTH,
                  text_col: str = "text") -> DataFrame:
    """The documents without benchmark passages, with the same columns.

    A passage is ``width`` consecutive words of an item, or a shorter item that makes up a whole document: short
    items such as "yes" stand in many clean texts.  ``remove="documents"`` drops every document that holds a passage;
    ``remove="spans"`` keeps all documents and cuts the passages out of their texts.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    index = documents.sparkSession.sparkContext.broadcast(vars(window_index(benchmark, width)))
    at = documents.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WindowIndex(**index.value)
        for batch in batches:
            for first, texts in pieces(batch.column(at)):
                part = batch.slice(first, len(texts))
                found = words(texts, ALPHANUMERIC)
                counts = found.counts()
                marked = _marked(found, [h for h in known.hits(found) if h[1] - h[0] in (width, counts[found.row[h[0]]])])
                hit = np.unique(found.row[marked])
                if remove == "documents":
                    keep = np.ones(len(texts), dtype=bool)
                    keep[hit] = False
                    part = part.filter(pa.array(keep))
                elif len(hit):
                    starts = np.concatenate(([0], np.cumsum(counts)))
                    cut = texts.to_pylist()
                    for row in hit.tolist():
                        cut[row] = _without(found, row, starts[row], marked[starts[row]:starts[row + 1]])
                    columns = part.columns
                    columns[at] = pa.array(cut, texts.type)
                    part = pa.RecordBatch.from_arrays(columns, schema=part.schema)
                yield part

    return documents.mapInArrow(clean, documents.schema)
