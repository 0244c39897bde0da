"""The prefix trie of all conversations: how many begin alike, and what caching their common turns would save.

Spark sorts whole conversations, as sequences of turn digests, into ranges.
Within a range, numpy sorts them by padded matrices of turns, a few columns at
a time.  Where a column of the sorted matrix changes, all later ones count as
changed, and these marks are where nodes of the trie begin.  A node is thus a
run of rows at its depth, and its figures are sums over the run.

A node whose run goes on in the next range is put together from its parts.
Each range learns beforehand how many turns its first and last conversation
share with their neighbours, so nothing is counted twice.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.llm.joins import narrow_side

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD = r"[^ \t-\r]+"
#: Turns that are compared at once.
PANEL = 8
#: Below every turn digest, so that a shorter conversation comes first.
PAD = np.iinfo(np.int64).min
#: Conversations whose ids are joined in one row when a node's list is put together.
PIECE = 256
NO_ENDS = hashlib.sha256().hexdigest()


def turn_sequences(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """Per conversation ``conv_id`` and its ``turns`` in order, each a digest of role and text in two parts and its words.

    A null turn number comes first; equal ones are ordered by role and text.
    Null roles and texts count as empty.  A conversation must fit in a task.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("text"))
    gathered = conversations.groupBy(F.col(id_col).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return gathered.select("conv_id", F.transform("turns", lambda t: F.struct(
        F.xxhash64(t["role"], t["text"]).bitwiseOR(1).alias("a"), F.xxhash64(F.lit(1), t["role"], t["text"]).alias("b"),
        F.regexp_count(t["text"], F.lit(WORD)).cast("long").alias("words"))).alias("turns"))


def _panel(turns: np.ndarray, bounds: np.ndarray, rows: np.ndarray, first: int) -> np.ndarray:
    """Turns ``first`` to ``first + PANEL`` of some conversations as a padded matrix, two columns a turn."""
    at = bounds[rows][:, None] + first + np.arange(PANEL)
    inside = at < bounds[rows + 1][:, None]
    out = np.full((len(rows), PANEL, 2), PAD)
    out[inside] = turns[at[inside]]
    return out.reshape(len(rows), 2 * PANEL)


def sorted_rows(ids: np.ndarray, turns: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(order, shared)``: the rows by turns and then id, and how many turns each shares with the one before it.

    Row ``i`` has the turns ``bounds[i]`` to ``bounds[i + 1]``.  Only rows that are still equal need the next columns.
    """
    size = np.diff(bounds)
    order = np.argsort(ids, kind="stable")
    begins = np.arange(len(ids)) == 0
    shared = np.zeros(len(ids), np.int64)
    for first in range(0, int(size.max(initial=0)), PANEL):
        tied = ~begins
        tied[:-1] |= ~begins[1:]
        at = np.flatnonzero(tied)
        if not (size[order[at]] > first).any():
            break
        panel = _panel(turns, bounds, order[at], first)
        group = np.cumsum(begins)[at]
        by = np.lexsort((ids[order[at]], *panel.T[::-1], group))
        order[at], panel = order[at][by], panel[by]
        changed = np.logical_or.accumulate(panel[1:] != panel[:-1], axis=1)
        equal = np.append(0, PANEL - changed[:, 1::2].sum(axis=1))
        again = ~begins[at]
        shared[at[again]] += equal[again]
        begins[at[again]] = equal[again] < PANEL
    return order, np.minimum(shared, size[order])


def _prefix_keys(turns: np.ndarray) -> list[bytes]:
    """A digest of the first 0, 1, 2, ... turns."""
    running, keys = hashlib.blake2b(digest_size=16), []
    for turn in turns:
        keys.append(running.copy().digest())
        running.update(turn.tobytes())
    return [*keys, running.digest()]


NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends_sha256 string, key binary, parent_key binary, range int, piece int, ends string")


def range_nodes(ids: np.ndarray, turns: np.ndarray, words: np.ndarray, bounds: np.ndarray, before: int, after: int,
                number: int = 0) -> Iterator[pa.RecordBatch]:
    """The nodes of one range of conversations, depth by depth.

    ``before`` and ``after`` are the turns shared with the neighbouring ranges, -1 without one.  Nodes that also lie
    in another range have a ``key`` and the figures of this range only, and their ends follow in pieces.
    """
    order, shared = sorted_rows(ids, turns, bounds)
    ids, size, start = ids[order], np.diff(bounds)[order], bounds[:-1][order]
    shared[0] = before
    leaf = np.append(shared[1:], after) < size
    spent = np.append(0, np.cumsum(words))
    first_keys = _prefix_keys(turns[start[0]:start[0] + size[0]])
    last_keys = _prefix_keys(turns[start[-1]:start[-1] + size[-1]])
    schema = pa.schema([(c.split()[0], {"long": pa.int64(), "int": pa.int32(), "string": pa.string(),
                                        "binary": pa.binary()}[c.split()[1]]) for c in NODE.split(", ")])
    rows, above = np.arange(len(ids)), None
    for depth in range(int(size.max()) + 1):
        rows = rows[size[rows] >= depth]
        held = ids[rows]
        begins = shared[rows] < depth
        at = np.flatnonzero(begins | (np.arange(len(rows)) == 0))
        low = start[rows] + max(depth - 1, 0)
        repeated = np.where(begins, 0, spent[start[rows] + np.maximum(shared[rows], 0)] - spent[low])
        deeper = (size[rows] > depth) & (shared[rows] <= depth)
        least = np.minimum.reduceat(held, at)
        key = np.full(len(at), None, object)
        if not begins[0]:
            key[0] = first_keys[depth]
        if rows[-1] == len(ids) - 1 and after >= depth:
            key[-1] = last_keys[depth]
        parent, parent_key = pa.nulls(len(at), pa.int64()), np.full(len(at), None, object)
        if above:
            up = np.searchsorted(above[0], rows[at], "right") - 1
            parent_key = above[2][up]
            parent = pa.array(above[1][up], mask=np.array([k is not None for k in parent_key]))
        ending = np.add.reduceat(size[rows] == depth, at, dtype=np.int64)
        ends = np.full(len(at), NO_ENDS, object)
        pieces = []
        for i in np.flatnonzero(ending).tolist():
            listed = held[at[i]:at[i] + ending[i]].tolist()
            if key[i] is None:
                ends[i] = hashlib.sha256(",".join(map(str, listed)).encode()).hexdigest()
            else:
                pieces += [(key[i], k // PIECE, ",".join(map(str, listed[k:k + PIECE]))) for k in range(0, len(listed), PIECE)]
        n = len(at)
        sums = [np.add.reduceat(x, at, dtype=np.int64) for x in (np.ones(len(rows), np.int64), deeper, leaf[rows], repeated)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(least), pa.array(np.full(n, depth)), parent, *map(pa.array, sums), pa.array(ends, pa.string()),
             pa.array(key, pa.binary()), pa.array(parent_key, pa.binary()), pa.array(np.full(n, number), pa.int32()),
             pa.nulls(n, pa.int32()), pa.nulls(n, pa.string())], schema=schema)
        if pieces:
            keys, numbers, texts = zip(*pieces)
            columns = {"key": pa.array(keys, pa.binary()), "range": pa.array([number] * len(keys), pa.int32()),
                       "piece": pa.array(numbers, pa.int32()), "ends": pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(len(keys), f.type)) for f in schema], schema=schema)
        above = rows[at], least, key


def _ranges(sequences: DataFrame) -> DataFrame:
    """Conversations sorted into ranges, with the number of turns that each range shares with its neighbours."""
    rows = sequences.select("conv_id", F.flatten(F.transform("turns", lambda t: F.array(t["a"], t["b"]))).alias("turns"),
                            F.col("turns.words").alias("words"))
    ranged = (rows.repartitionByRange("turns", "conv_id").withColumn("range", F.spark_partition_id()).checkpoint())
    # one row per range from here on
    edges = (ranged.groupBy("range").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
             .withColumn("previous", F.expr("lag(last) OVER (ORDER BY range)")))
    same = F.array_position(F.zip_with("previous", "first", lambda x, y: x.eqNullSafe(y)), False)
    before = F.when(F.col("previous").isNull(), -1).when(same == 0, F.size("first") / 2).otherwise(F.floor((same - 1) / 2))
    edges = edges.select(F.col("range").alias("number"), before.cast("int").alias("before"))
    edges = edges.withColumn("after", F.expr("coalesce(lead(before) OVER (ORDER BY number), -1)"))
    return ranged.join(F.broadcast(edges), F.col("range") == F.col("number")).drop("number")


def _joined_ends(pieces: DataFrame) -> DataFrame:
    """Per key the digest of its pieces in order, read as a stream: a node's list can be longer than memory."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, running = None, None
        for batch in batches:
            done = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(3).to_pylist()):
                if key != now:
                    done += [(now, running.hexdigest())] if running else []
                    now, running = key, hashlib.sha256(text.encode())
                else:
                    running.update(b"," + text.encode())
            yield pa.RecordBatch.from_pylist([{"ended": k, "ends": h} for k, h in done], schema=schema)
        if running:
            yield pa.RecordBatch.from_pylist([{"ended": now, "ends": running.hexdigest()}], schema=schema)

    schema = pa.schema([("ended", pa.binary()), ("ends", pa.string())])
    return (pieces.select("key", "range", "piece", "ends").repartition("key").sortWithinPartitions("key", "range", "piece")
            .mapInArrow(digest, "ended binary, ends string"))


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations of ``turn_sequences``, the empty one included.

    ``conv_id`` is the least conversation with this beginning, ``depth`` its turns, ``parent_conv_id`` that of the
    beginning one turn shorter, ``n_convs`` the conversations with it, ``n_children`` the beginnings one turn longer,
    ``n_leaves`` the whole conversations under it that no other one continues, ``saved_tokens`` the words that need no
    second reading if all beginnings under it are kept, and ``ends_sha256`` the digest of the ids of those
    conversations that end here.  An empty table has no beginnings.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        held = pa.Table.from_batches(batches).combine_chunks()
        lists, words = (held[c].chunk(0) for c in ("turns", "words"))
        bounds = np.append(0, np.cumsum(np.diff(words.offsets.to_numpy()))).astype(np.int64)
        number, before, after = (held[c][0].as_py() for c in ("range", "before", "after"))
        yield from range_nodes(held["conv_id"].to_numpy(), lists.flatten().to_numpy().reshape(-1, 2),
                               words.flatten().to_numpy(), bounds, before, after, number)

    nodes = _ranges(sequences).mapInArrow(summarise, NODE).checkpoint()
    figures = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    shape = ["conv_id", "depth", "parent_conv_id", *figures, "ends_sha256", "parent_key"]
    parts = nodes.where("key IS NOT NULL")
    ends = _joined_ends(parts.where("piece IS NOT NULL"))
    merged = (parts.where("piece IS NULL").groupBy("key")
              .agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *[F.sum(c).alias(c) for c in figures],
                   F.first("parent_key").alias("parent_key"))
              .join(ends, F.col("key") == F.col("ended"), "left")
              .withColumn("ends_sha256", F.coalesce("ends", F.lit(NO_ENDS)))
              .withColumn("parent_conv_id", F.lit(None).cast("long")).checkpoint())
    every = nodes.where("key IS NULL").select(shape).unionByName(merged.select(shape))
    parents = narrow_side(merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("least")))
    found = every.where("parent_key IS NOT NULL").join(parents, "parent_key").withColumn("parent_conv_id", F.col("least"))
    return every.where("parent_key IS NULL").select(shape[:-1]).unionByName(found.select(shape[:-1]))
