"""The prefix trie of conversations against one built in plain Python.  All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from fxlake.llm import queries, turn_trie


def _trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(re.findall(r"[^ \t-\r]+", node[-1][1])) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    out = set()
    for node, held in members.items():
        ends = ",".join(str(c) for c in held if len(conversations[c]) == len(node))
        out.add((held[0], len(node), members[node[:-1]][0] if node else None, len(held), len(children[node]), leaves[node],
                 saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def _rebuilt(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    out = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 4
        out[c] = own.get(c - c % 20, [])[:h] + turns[h:]
    return out


def _check(spark, folder: str) -> None:
    given = spark.read.parquet(f"{folder}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()
    found = [tuple(r) for r in queries.shared_beginnings(spark, folder).collect()]
    expected = _trie(_rebuilt([tuple(r) for r in given]))
    assert len(found) == len(expected)
    assert set(found) == expected


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_trie_of_given_conversations(spark, data_dir, sf):
    _check(spark, os.path.join(data_dir, sf))


SCHEMA = "conv_id long, turn int, role string, text string, range int, key string"  # the last two clash with names inside


@pytest.mark.parametrize("rows", [
    [],
    [(21, 0, "user", "lone", 1, "x")],  # it loses its turn and has no one to take an opening from
    [(c, t, "user", "hello there" if c % 3 else f"turn {t}", 1, None) for c in range(300) for t in range(c % 4)],
    [(7, t, None, None if t % 2 else "a  b\tc", None, None) for t in range(40)] + [(8, None, "user", "", 1, "x")] * 2,
])
def test_trie_of_small_tables(spark, lake_dir, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{lake_dir}/conversations.parquet")
    _check(spark, lake_dir)


def test_nodes_that_span_ranges(spark):
    """Many copies of a few conversations, over more ranges than there are different ones."""
    rng = random.Random(3)
    kinds = [[("user", f"w{rng.randrange(3)} x")] * rng.randrange(1, 25) + [("bot", f"{k}")] * (k % 3) for k in range(6)]
    given = {c: kinds[min(c % 11, 5)] for c in range(2000)}
    rows = [(c, t, *turn) for c, turns in given.items() for t, turn in enumerate(turns)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps all ranges
    try:
        found = {tuple(r) for r in turn_trie.prefix_trie(turn_trie.turn_sequences(frame)).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert found == _trie(given)


def test_rows_sort_like_lists():
    rng = np.random.default_rng(5)
    lists = [rng.integers(0, 2, (rng.integers(0, 30), 2)).tolist() for _ in range(300)] + [[[1, 1]] * n for n in range(40)]
    ids = rng.permutation(len(lists))
    bounds = np.append(0, np.cumsum([len(x) for x in lists]))
    order, shared = turn_trie.sorted_rows(ids, np.array([t for x in lists for t in x]).reshape(-1, 2), bounds)
    assert order.tolist() == sorted(range(len(lists)), key=lambda i: (lists[i], ids[i]))
    for i in range(1, len(lists)):
        one, two = lists[order[i - 1]], lists[order[i]]
        assert shared[i] == next((k for k, (x, y) in enumerate(zip(one, two)) if x != y), min(len(one), len(two)))
