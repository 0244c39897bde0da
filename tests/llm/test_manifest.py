"""The Merkle manifest against one built in plain Python."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import defaultdict

import pytest

from fxlake.llm import queries


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(values) -> str:
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(leaves: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The top and each leaf's siblings (left, right), level by level."""
    paths, members, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        parents, joined = [], []
        for at in range(0, len(nodes), 8):
            run = nodes[at:at + 8]
            for k in range(len(run)):
                for i in members[at + k]:
                    paths[i].append((run[:k], run[k + 1:]))
            parents.append(_hash(*run))
            joined.append([i for m in members[at:at + 8] for i in m])
        nodes, members = parents, joined
    return nodes[0], paths


def _lowered(text: str | None) -> str | None:
    return text and "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def expected_manifest(rows: list[tuple]) -> set[tuple]:
    """``rows`` are (doc_id, source, lang, n_chars, text)."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for g in order:
        groups[g].sort(key=lambda r: (r[0] is not None, r[0] or 0, bytes.fromhex(_leaf(r))))
        trees[g] = _tree([_leaf(r) for r in groups[g]])
    root, above = _tree([trees[g][0] for g in order]) if order else (None, [])
    out = set()
    for g, rest in zip(order, above):
        for row, path in zip(groups[g], trees[g][1]):
            path = path + rest
            tampered = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0
            node = _leaf((*row[:4], _lowered(row[4])) if tampered else row)
            for left, right in path:
                node = _hash(*left, node, *right)
            proof = _hash(*[x for left, right in path for x in left + right])
            out.add((row[0], _leaf(row), trees[g][0], root, proof, node, node == root))
    return out


def _check(spark, folder: str) -> None:
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    rows = [tuple(r) for r in documents.select("doc_id", "source", "lang", "n_chars", "text").collect()]
    found = [tuple(r) for r in queries.dataset_manifest(spark, folder).collect()]
    assert len(found) == len(rows)
    assert set(found) == expected_manifest(rows)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_manifest_of_given_documents(spark, data_dir, sf):
    _check(spark, os.path.join(data_dir, sf))


SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, slot0 string, path int"  # clashing names


@pytest.mark.parametrize("rows", [
    [],
    [(1, "Alone", None, None, None, "x", 1)],
    [(i, "Text %d" % i, "l%d" % (i % 11), "s", i, "x", i) for i in range(400)],
    [(i, None if i % 5 else "", None if i % 2 else "en", None, None, None, None) for i in range(9)]
    + [(None, "No id", "en", "s", 1, None, None), (3, "Same", "de", "s", 1, "x", 1), (3, "Same", "de", "s", 1, "x", 1)],
])
def test_manifest_of_small_tables(spark, lake_dir, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{lake_dir}/documents.parquet")
    _check(spark, lake_dir)
