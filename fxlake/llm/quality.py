"""Quality scores from a byte-level convolutional network.

Filters of a few bytes slide over the whole text.  Their strongest responses
are pooled over overlapping chunks, then averaged and maximised over all
chunks, and a logistic unit turns them into one probability.  A filter is a
table of one weight per position and byte, so a response is a sum of lookups.

The network learns in numpy from a bounded, balanced sample of labelled texts.
Scoring streams over the documents without a shuffle.  An empty or null text
has no responses and gets the score of the bias alone; without a sample of
both labels every score is one half.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.llm.textarrays import pieces, text_bytes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Half of a chunk, in bytes; neighbouring chunks overlap by this much.
HALF = 256


@dataclass
class QualityNet:
    """``table[position, byte, filter]`` and the logistic weights of averaged and maximal responses."""

    table: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: float

    def responses(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(row, first byte, strongest responses)`` of every half chunk; texts end in zero bytes for the filters."""
        width = len(self.table)
        total = self.table[0][data]
        for k in range(1, min(width, len(data))):
            total[:-k] += self.table[k][data[k:]]
        halves = -(-np.diff(bounds) // HALF)
        row = np.repeat(np.arange(len(halves)), halves)
        first = bounds[row] + (np.arange(len(row)) - (np.cumsum(halves) - halves)[row]) * HALF
        top = np.maximum.reduceat(total, first, axis=0) if len(first) else np.zeros((0, len(self.bias)), np.float32)
        return row, first, np.maximum(top + self.bias, 0), total

    def pooled(self, data: np.ndarray, bounds: np.ndarray) -> tuple:
        row, first, top, total = self.responses(data, bounds)
        after = np.zeros_like(top)
        if len(row) > 1:
            after[:-1] = np.where((row[1:] == row[:-1])[:, None], top[1:], 0)
        chunk = np.maximum(top, after)
        n = len(bounds) - 1
        counts = np.bincount(row, minlength=n)
        mean, most = np.zeros((n, top.shape[1]), np.float32), np.zeros((n, top.shape[1]), np.float32)
        held = np.flatnonzero(counts)
        if len(held):
            starts = (np.cumsum(counts) - counts)[held]
            mean[held] = np.add.reduceat(chunk, starts, axis=0) / counts[held][:, None]
            most[held] = np.maximum.reduceat(chunk, starts, axis=0)
        return np.hstack([mean, most]), row, first, top, after, most, counts, total

    def scores(self, texts: pa.Array) -> np.ndarray:
        features = self.pooled(*text_bytes(texts))[0]
        return 1 / (1 + np.exp(-(features @ self.out + self.out_bias).astype(np.float64)))


class _Adam:
    def __init__(self, rate: float):
        self.rate, self.moments = rate, {}

    def step(self, name: str, value: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        first, second, n = self.moments.get(name, (0.0, 0.0, 0))
        first, second, n = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2, n + 1
        self.moments[name] = first, second, n
        return value - self.rate * (first / (1 - 0.9 ** n)) / (np.sqrt(second / (1 - 0.99 ** n)) + 1e-8)


def train(texts: list[str], labels: list[int], filters: int = 16, width: int = 5, passes: int = 12,
          batch: int = 64, seed: int = 1) -> QualityNet | None:
    """Fit by gradient descent; None unless both labels occur."""
    if len(set(labels)) < 2:
        return None
    rng = np.random.default_rng(seed)
    net = QualityNet(rng.normal(0, 0.15, (width, 256, filters)).astype(np.float32), np.zeros(filters, np.float32),
                     rng.normal(0, 0.1, 2 * filters).astype(np.float32), 0.0)
    target, adam = np.array(labels, np.float32), _Adam(0.01)
    for _ in range(passes):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            data, bounds = text_bytes(pa.array([texts[i] for i in chosen], pa.string()))
            features, row, first, top, after, most, counts, total = net.pooled(data, bounds)
            missed = (1 / (1 + np.exp(-(features @ net.out + net.out_bias))) - target[chosen]) / len(chosen)
            pull = missed[:, None] * net.out
            # what each half chunk's strongest response contributes, as part of its own and of the previous chunk
            chunk = np.maximum(top, after)
            share = pull[:, :filters][row] / np.maximum(counts[row], 1)[:, None] \
                + pull[:, filters:][row] * (chunk == most[row])
            grow = share * (top >= after)
            grow[1:] += (share * (top < after))[:-1]
            grow *= top > 0
            table = np.zeros_like(net.table)
            ends = np.append(first[1:], len(data))
            for h, f in zip(*np.nonzero(grow)):
                spot = first[h] + int(total[first[h]:ends[h], f].argmax())
                for k in range(min(width, len(data) - spot)):
                    table[k, data[spot + k], f] += grow[h, f]
            net.table = adam.step("table", net.table, table + 1e-5 * net.table).astype(np.float32)
            net.bias = adam.step("bias", net.bias, grow.sum(axis=0)).astype(np.float32)
            net.out = adam.step("out", net.out, missed @ features + 1e-4 * net.out).astype(np.float32)
            net.out_bias = float(adam.step("out_bias", np.float64(net.out_bias), missed.sum()))
    return net


def fit(documents: DataFrame, labels: DataFrame, per_label: int = 500, max_chars: int = 10_000, id_col: str = "doc_id",
        text_col: str = "text", label_col: str = "quality") -> QualityNet | None:
    """Train on at most ``per_label`` texts of each label, chosen by hash, none longer than ``max_chars``."""
    labelled = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    by_hash = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    chosen = labelled.withColumn("nth", F.row_number().over(by_hash)).where(F.col("nth") <= per_label).drop("nth")
    rows = (documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
            .where(F.length("text").between(1, max_chars)).collect())
    rows.sort(key=lambda r: (r.id, r.label, r.text))
    return train([r.text for r in rows], [r.label for r in rows])


def score_quality(documents: DataFrame, net: QualityNet | None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per row: ``id`` and ``score``, the probability of label 1."""
    shared = documents.sparkSession.sparkContext.broadcast(net and vars(net))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = shared.value and QualityNet(**shared.value)
        for batch in batches:
            for first, texts in pieces(batch.column(1)):
                scores = learned.scores(texts) if learned else np.full(len(texts), 0.5)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(scores)],
                                                 names=["id", "score"])

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, "id long, score double")
