"""Source targets, dependent rounding, even shards, and the pipeline's stages."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from fxlake.llm.mixing import mix_sources, take_mixture
from fxlake.llm.sharding import shard_documents


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 60)), rng.choice(["a", "a", "a", "b", "c", None]), 1) for i in range(900)]
    rows += [(900, None, "a", 1), (901, " ", "b", 1), (902, "copy " * 9, "z", 1), (902, "copy " * 9, "z", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")


def test_sources_come_near_their_targets(documents):
    rows = mix_sources(documents).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mix_sources(documents).collect()))
    assert len(rows) == documents.count()
    taken, targets = Counter(), {}
    for r in rows:
        assert 0 <= r.copies <= 2
        taken[r.source_size] += r.size * r.copies
        targets[r.source_size] = r.target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(targets))
    for size, target in targets.items():
        assert target <= 2 * size + 1e-6
        assert abs(taken[size] - target) <= 20
    got = take_mixture(documents)
    assert got.columns == documents.columns
    assert got.count() == sum(r.copies for r in rows)


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [f"text {i}" for i in range(500)] + [f"pair {i % 60}" for i in range(180)] + ["hot"] * 400 + [None] * 3
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(5, "text 5", "x")]
    out = shard_documents(spark.createDataFrame(rows, "doc_id long, text string, shard string"), 8).collect()
    assert len(out) == len(rows)
    sizes = Counter(r.shard for r in out)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in out} == {(s, k) for s, n in sizes.items() for k in range(n)}
    homes = Counter()
    for pair in range(60):
        homes[len({r.shard for r in out if r.text == f"pair {pair}"})] += 1
    assert homes[1] >= 50
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string"), 8).count() == 0


def test_documents_without_an_id_stay(spark):
    rows = [(None if i % 10 == 0 else i, f"text {i}", "a") for i in range(100)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = take_mixture(documents, volume=2.0)
    assert Counter(r.text for r in mixed.collect()) == {text: 2 for _, text, _ in rows}
    sharded = shard_documents(documents, 8).collect()
    assert sorted(r.text for r in sharded) == sorted(text for _, text, _ in rows)
    assert len({(r.shard, r.slot) for r in sharded}) == len(rows)
