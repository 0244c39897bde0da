"""Language identification with string kernels.

Texts are cut into chunks of about a thousand bytes.  Two chunks are as
similar as the byte n-grams (one to three bytes) present in both, normalised
to one: a blended-spectrum presence kernel.  A few training chunks serve as
Nystrom landmarks; a chunk is described by its kernel values with them, and
one kernel ridge regression per language scores it.  A document's score is
the mean over all its chunks, so every part of a long text counts.

Training reads a bounded sample of labelled rows.  Scoring is two matrix
products per run of texts and never shuffles.  Texts that are null or hold no
letter get ``und`` with score 0, and so does every text when nothing was
learned from.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.llm.textarrays import lower_bytes, mix, pieces, text_bytes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNDETERMINED = "und"
CHUNK = 1024
DIMENSIONS = 8192


def presence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(row of each chunk, chunk-by-gram matrix)``: the hashed n-grams present in each chunk, each row of length one."""
    data, bounds = text_bytes(texts)
    data = lower_bytes(data)
    sizes = np.diff(bounds)
    counts = -(-sizes // CHUNK)
    rows = np.repeat(np.arange(len(sizes)), counts)
    first = np.cumsum(counts) - counts
    row_of_byte = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.arange(len(data)) - bounds[row_of_byte]
    chunk = first[row_of_byte] + inside * counts[row_of_byte] // np.maximum(sizes[row_of_byte], 1)
    grid = np.zeros((len(rows), DIMENSIONS), np.float32)
    code = np.zeros(len(data), np.uint64)
    for n in range(1, 4):
        size = len(data) - n + 1
        if size <= 0:
            break
        code = code[:size] * np.uint64(256) + data[n - 1:]
        within = row_of_byte[:size] == row_of_byte[n - 1:]
        cell = (mix(code + np.uint64(n << 40)) % np.uint64(DIMENSIONS)).astype(np.int64)
        grid[chunk[:size][within], cell[within]] = 1
    grid /= np.sqrt(np.maximum(grid.sum(axis=1, keepdims=True), 1))
    return rows, grid


@dataclass
class LanguageModel:
    """Landmark chunks, and for each language the weights of their kernel values."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray
    sharpness: float = 6.0

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """One row per text, one column per language; rows sum to one."""
        rows, grid = presence(texts)
        scores = (grid @ self.landmarks.T) @ self.weights
        total = np.zeros((len(texts), len(self.languages)))
        np.add.at(total, rows, scores)
        mean = total / np.maximum(np.bincount(rows, minlength=len(texts)), 1)[:, None]
        odds = np.exp(self.sharpness * (mean - mean.max(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)


def train(texts: list[str], languages: list[str], landmarks: int = 96, ridge: float = 1e-2) -> LanguageModel | None:
    """Fit on texts with their languages; None without any text."""
    names = sorted(set(languages))
    rows, grid = presence(pa.array(texts, pa.string()))
    if not len(rows):
        return None
    target = np.array([names.index(x) for x in languages])[rows]
    order = np.argsort(mix(np.arange(len(rows), dtype=np.uint64)))
    share = max(1, landmarks // len(names))
    chosen = grid[np.concatenate([order[target[order] == k][:share] for k in range(len(names))])]
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(np.float64))
    large = values > 1e-6 * values[-1]
    whiten = vectors[:, large] / np.sqrt(values[large])
    mapped = (grid @ chosen.T) @ whiten
    signs = np.where(target[:, None] == np.arange(len(names)), 1.0, -1.0)
    weight = 1 / np.bincount(target, minlength=len(names))[target]
    left = (mapped * weight[:, None]).T
    solved = np.linalg.solve(left @ mapped + ridge * np.eye(mapped.shape[1]), left @ signs)
    return LanguageModel(names, chosen, (whiten @ solved).astype(np.float32))


def fit(labelled: DataFrame, per_language: int = 200, excerpt: int = 4096, id_col: str = "doc_id",
        text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Train on at most ``per_language`` rows of each language, with at most ``excerpt`` characters of each.

    Rows and the place of each excerpt are chosen by hash, so a rerun learns the same model.
    """
    rows = labelled.where(F.col(lang_col).isNotNull())
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (rows.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
              .withColumn("nth", F.row_number().over(by_hash)).where(F.col("nth") <= per_language)
              .select("id").distinct())
    start = 1 + F.pmod(F.xxhash64("id"), F.greatest(F.lit(1), F.length("text") - excerpt)).cast("int")
    sample = (rows.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
              .join(F.broadcast(chosen), "id").where(F.length("text") > 0)
              .select("id", "lang", F.substring("text", start, F.lit(excerpt)).alias("text")).collect())
    sample.sort(key=lambda r: (r.id, r.lang, r.text))
    return train([r.text for r in sample], [r.lang for r in sample]) if sample else None


def identify(documents: DataFrame, model: LanguageModel | None, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Per row: ``id``, the most likely language and its probability."""
    shared = documents.sparkSession.sparkContext.broadcast(model and vars(model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = shared.value and LanguageModel(**shared.value)
        for batch in batches:
            for first, texts in pieces(batch.column(1)):
                names, scores = _predict(texts, learned)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), names, scores],
                                                 names=["id", "lang_pred", "score"])

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, "id long, lang_pred string, score double")


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)


def _predict(texts: pa.Array, model: LanguageModel | None) -> tuple[pa.Array, pa.Array]:
    known = _has_letter(texts) if model else np.zeros(len(texts), dtype=bool)
    if not known.any():
        return pa.array([UNDETERMINED] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))
    odds = model.probabilities(texts)
    best = np.array(model.languages, dtype=object)[odds.argmax(axis=1)]
    return pa.array(np.where(known, best, UNDETERMINED), pa.string()), pa.array(np.where(known, odds.max(axis=1), 0.0))


def keep_identified(documents: DataFrame, model: LanguageModel | None, text_col: str = "text",
                    lang_col: str = "lang") -> DataFrame:
    """The documents whose language can be told, with the same columns.

    Rows that come out as ``und`` go.  A missing language is filled in with the
    predicted one; a given language stays.  Without a model, texts that hold a
    letter stay as they are.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model and vars(model))
    text_at, lang_at = documents.columns.index(text_col), documents.columns.index(lang_col)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = shared.value and LanguageModel(**shared.value)
        for batch in batches:
            for first, texts in pieces(batch.column(text_at)):
                part = batch.slice(first, len(texts))
                if learned is None:
                    yield part.filter(pa.array(_has_letter(texts)))
                    continue
                names, _ = _predict(texts, learned)
                columns = part.columns
                columns[lang_at] = pc.coalesce(columns[lang_at], names.cast(columns[lang_at].type))
                yield pa.RecordBatch.from_arrays(columns, schema=part.schema).filter(pc.not_equal(names, UNDETERMINED))

    return documents.mapInArrow(choose, documents.schema)
