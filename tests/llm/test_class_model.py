"""Language-model scores: counts against plain Python, probabilities that sum to one, and gains on held-out texts."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from fxlake.llm import class_model, queries


def _tokens(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [""]


def _expected(rows: list[tuple]) -> dict:
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    counts = Counter(t for i, text in rows if not held[i] for t in _tokens(text))
    n = sum(counts.values())
    return {i: (held[i], len(_tokens(text)), sum(counts[t] > 0 for t in _tokens(text)), n,
                sum(math.log10((counts[t] + 1) / (n + len(counts) + 1)) for t in _tokens(text))) for i, text in rows}


def _check(spark, folder: str) -> list:
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    found, expected = queries.text_probabilities(spark, folder).collect(), _expected(rows)
    assert len(found) == len(rows)
    for r in found:
        assert tuple(r)[1:5] == expected[r.doc_id][:4]
        assert r.base_score == pytest.approx(expected[r.doc_id][4], rel=1e-9, abs=1e-9)
        assert r.score <= 1e-9
    return found


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_scores_of_given_documents(spark, data_dir, sf):
    found = [r for r in _check(spark, os.path.join(data_dir, sf)) if r.held_out]
    assert sum(r.score for r in found) > sum(r.base_score for r in found)


@pytest.mark.parametrize("texts", [[], [None, "", " \t", "One one ONE", "one two"], [None], ["x" * 100_000 + " y" * 50_000]])
def test_scores_of_small_tables(spark, lake_dir, texts):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, words string, chunk int").write.parquet(f"{lake_dir}/documents.parquet")
    _check(spark, lake_dir)


def test_chunks_and_buckets_change_nothing(spark, data_dir, monkeypatch):
    folder = os.path.join(data_dir, "sf0.001")
    whole = {tuple(r)[:5]: (r.base_score, r.score) for r in queries.text_probabilities(spark, folder).collect()}
    monkeypatch.setattr(class_model, "CHUNK", 5000)
    monkeypatch.setattr(class_model, "BUCKET", 3000)
    parts = {tuple(r)[:5]: (r.base_score, r.score) for r in queries.text_probabilities(spark, folder).collect()}
    assert parts.keys() == whole.keys()
    for key, scores in parts.items():
        assert scores == pytest.approx(whole[key], rel=1e-9)


def test_probabilities_sum_to_one():
    known = np.array([0, 5, 9, 12, 40], np.uint64)  # 0 stands for the end of a text
    totals = np.array([3, 7, 6, 1, 0])
    follows = np.random.default_rng(1).integers(0, 9, (class_model.STATES,) * 2)
    model = class_model.ClassModel(known[1:3], totals[1:3], np.array([4, 4]), 17, 4, follows)
    assert (10 ** model.log_transitions()).sum(axis=1) == pytest.approx(np.ones(class_model.STATES))
    of_word = 10 ** model.log_probabilities(known, totals)
    assert of_word[[1, 2]].sum() == pytest.approx(1)
    assert of_word[0] == 1


def test_exchange_finds_classes():
    """Words of two kinds that take turns end up in classes of one kind each."""
    rng = random.Random(2)
    kinds = np.array([rng.randrange(2) for _ in range(60)])
    classes = np.arange(60) % class_model.CLASSES
    for _ in range(6):
        beside = np.zeros((60, 2, class_model.STATES))
        for word in range(60):
            for other in np.flatnonzero(kinds != kinds[word]):
                beside[word, :, classes[other]] += 10
        classes = class_model.exchange(classes, beside)
    assert not set(classes[kinds == 0]) & set(classes[kinds == 1])
