"""Exact similarity join on word shingles, and the groups that the links form.

Two documents link when the Jaccard similarity of their shingle sets reaches
a threshold.  The join is a T-occurrence search split between Spark and its
tasks:

1. Documents with equal sets form one class; one set of each class goes on.
2. Shingles are put in one order for all documents, frequent ones last.
   Linked sets must share several of their first shingles, so only those are
   shuffled.  Short inverted lists give pairs with the number of shingles
   they share; a long list joins those of its documents that stand in many
   long lists to its first one.  This yields clusters that contain every link.
3. Each cluster is searched in blocks with DivideSkip: the short inverted
   lists of a query are merged, and only candidates with enough occurrences
   are looked up in the long lists by binary search.  Every cell of two blocks
   returns a spanning forest of its links, never all pairs.

No candidate is dropped, whatever the size of a list, class or cluster.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.llm.components import connected_components
from fxlake.llm.joins import narrow_side
from fxlake.llm.textarrays import SPACED, grams, mix, pieces, words

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Share of all documents in which a shingle counts as frequent.
FREQUENT = 0.0001
#: Lists up to this length are joined pair by pair.
SHORT_LIST = 64
#: How often long lists are reduced to the documents that stand in many of them.
LIST_ROUNDS = 3
#: Shingles that one side of a search cell holds.
BLOCK_SHINGLES = 1 << 20
_COUNTED = 1 << 22
_LAST = np.uint64(1 << 63)


def shingle_sets(texts: pa.Array, n: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, shingle)`` for every distinct shingle of each row, by row and then frequent shingles last.

    A text with fewer than ``n`` words is one shingle of all its words.
    """
    found = words(texts, SPACED)
    first, hashed = grams(found, n)
    rows, values = [found.row[first]], [hashed]
    counts = found.counts()
    for short in range(1, n):
        first, hashed = grams(found, short)
        whole = counts[found.row[first]] == short
        rows.append(found.row[first][whole])
        values.append(hashed[whole])
    row, value = np.concatenate(rows), np.concatenate(values) >> np.uint64(1)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, value), len(frequent) - 1)
        value = np.where(frequent[at] == value, value | _LAST, value)
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]


def frequent_shingles(documents: DataFrame, n: int) -> np.ndarray:
    """Shingles found in at least one in ten thousand documents, sorted.

    There are at most ten thousand times the mean set size of them, however
    many documents there are.  Tasks count in bounded buffers and drop what
    occurs once in a buffer; the join is exact for any choice of frequent
    shingles, the counts only decide its speed.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, none = [], 0, np.zeros(0, np.uint64)

        def repeated() -> pa.RecordBatch:
            value, times = np.unique(np.concatenate(held or [none]), return_counts=True)
            often = times > 1
            return pa.RecordBatch.from_arrays([pa.array(value[often].view(np.int64)), pa.array(times[often])],
                                              names=["shingle", "n"])

        for batch in batches:
            for _, texts in pieces(batch.column(0)):
                held.append(shingle_sets(texts, n, none)[1])
                size += len(held[-1])
                if size >= _COUNTED:
                    yield repeated()
                    held, size = [], 0
        yield repeated()

    counted = documents.select("text").mapInArrow(count, "shingle long, n long")
    least = max(SHORT_LIST // 4, FREQUENT * documents.count())
    rows = counted.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("shingle").collect()
    return np.sort(np.array([r[0] for r in rows], np.int64).view(np.uint64))


def _signatures(documents: DataFrame, n: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """Per document: set size, a 128-bit digest of the set, and its first shingles in the common order."""
    fewest = _fewest(percent)
    known = documents.sparkSession.sparkContext.broadcast(frequent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in pieces(batch.column(1)):
                row, value = shingle_sets(texts, n, known.value)
                size = np.bincount(row, minlength=len(texts))
                start = np.cumsum(size) - size
                digests = []
                for salt in (np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)):
                    sums = np.concatenate(([np.uint64(0)], np.cumsum(mix((value & ~_LAST) ^ salt), dtype=np.uint64)))
                    digests.append((sums[start + size] - sums[start]).view(np.int64))
                # the set must hold enough shingles for a different one to reach the threshold
                length = np.where(size * (100 - percent) >= percent,
                                  np.minimum(size, size - -(-size * percent // 100) + np.maximum(fewest, size // 20)), 0)
                kept = np.arange(len(row)) - start[row] < length[row]
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(length))), pa.int32()),
                                                 pa.array(value[kept].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(size, pa.int64()),
                     pa.array(digests[0]), pa.array(digests[1]), lists], names=["id", "size", "lo", "hi", "leading"])

    return documents.mapInArrow(sign, "id long, size long, lo long, hi long, leading array<long>")


def _fewest(percent: int) -> int:
    """How many leading shingles two different linked sets share at least, whatever their size.

    Larger sets have longer leading parts, which share at least a twentieth of the set.
    """
    return max(1, min(3, percent // max(1, 100 - percent)))


def _clusters(classes: DataFrame, percent: int) -> DataFrame:
    """``(node, component)``: groups of classes such that every link lies within one group.

    By chance, a long list may hold documents from everywhere.  So it goes on
    only with those of which half the shingles that a link needs stand in long
    lists; any other document shares more than half of them with its link in
    short lists.  Lists that this makes short are joined pair by pair as well.
    """
    fewest = F.lit(_fewest(percent))
    # the smallest set that this one can link with needs the fewest common shingles
    needed = F.greatest(fewest, F.floor(F.col("size") * percent / 2000))
    postings = classes.select("id", "size", F.explode("leading").alias("shingle"))
    short = []
    for _ in range(LIST_ROUNDS):
        lists = postings.groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("least")).where("n > 1")
        listed = postings.join(lists, "shingle").checkpoint()
        short.append(listed.where(F.col("n") <= SHORT_LIST).select("shingle", "id", "size"))
        long = listed.where(F.col("n") > SHORT_LIST)
        crowded = long.groupBy("id", "size").agg(F.count("*").alias("n")).where(F.col("n") * 2 >= needed).select("id")
        long = long.join(crowded, "id", "left_semi")
        postings = long.select("id", "size", "shingle")
    short = reduce(DataFrame.union, short)
    pairs = (short.alias("x").join(short.alias("y"), "shingle")
             .where("x.id < y.id").where(F.least("x.size", "y.size") * 100 >= F.greatest("x.size", "y.size") * percent)
             .groupBy(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
             .agg(F.count("*").alias("n"), F.min(F.least("x.size", "y.size")).alias("size"))
             .where(F.col("n") * 2 > F.greatest(fewest, F.floor(F.col("size") / 20))).select("a", "b"))
    stars = long.select(F.col("id").alias("a"), F.col("least").alias("b"))
    return connected_components(pairs.union(stars))


class _Forest:
    """Union-find over the rows of a cell."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, x: int, y: int) -> bool:
        x, y = self.root(x), self.root(y)
        self.parent[x] = y
        return x != y


def divide_skip(query: np.ndarray, lists: np.ndarray, starts: np.ndarray, n_rows: int, needed: int,
                above: int = -1) -> tuple[np.ndarray, np.ndarray]:
    """Rows after ``above`` that occur in at least ``needed`` of the query's inverted lists, and how often.

    ``lists[starts[s]:starts[s + 1]]`` are the rows that hold shingle ``s``, ascending.
    """
    lengths = starts[query + 1] - starts[query]
    query = query[np.argsort(lengths, kind="stable")]
    longest = max(2, int(lengths.max(initial=0)))
    n_long = min(needed - 1, int(needed / (0.01 * np.log2(longest) + 1)))
    short, long = query[:len(query) - n_long], query[len(query) - n_long:]
    merged = np.concatenate([lists[starts[s]:starts[s + 1]] for s in short.tolist()])
    times = np.bincount(merged, minlength=n_rows)
    rows = np.flatnonzero(times >= needed - n_long)
    rows = rows[rows > above]
    times = times[rows]
    for left, s in zip(range(n_long, 0, -1), long.tolist()):
        alive = times + left >= needed
        rows, times = rows[alive], times[alive]
        if not len(rows):
            break
        held = lists[starts[s]:starts[s + 1]]
        if len(held):
            at = np.minimum(np.searchsorted(held, rows), len(held) - 1)
            times = times + (held[at] == rows)
    enough = times >= needed
    return rows[enough], times[enough]


def linked_rows(row: np.ndarray, shingle: np.ndarray, side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between sets.

    ``row`` and ``shingle`` list the sets' members; ``side`` names the block of
    each set.  With two blocks, only sets of different blocks are compared.
    """
    n_rows = len(side)
    size = np.bincount(row, minlength=n_rows)
    _, local = np.unique(shingle, return_inverse=True)
    across = len(np.unique(side)) > 1
    indexed = side[row] == side.max() if across else np.ones(len(row), dtype=bool)
    order = np.lexsort((row[indexed], local[indexed]))
    lists = row[indexed][order]
    starts = np.concatenate(([0], np.cumsum(np.bincount(local[indexed], minlength=local.max(initial=-1) + 1))))
    bounds = np.concatenate(([0], np.cumsum(size)))
    forest, found = _Forest(n_rows), []
    for q in range(n_rows):
        if size[q] == 0 or across and side[q] == side.max():
            continue
        rows, shared = divide_skip(local[bounds[q]:bounds[q + 1]], lists, starts, n_rows,
                                   -(-int(size[q]) * percent // 100), above=-1 if across else q)
        linked = 100 * shared >= percent * (size[q] + size[rows] - shared)
        found += [(q, r) for r in rows[linked].tolist() if forest.join(q, r)]
    return found


def _search(cells: DataFrame, n: int, percent: int) -> DataFrame:
    """Links within each cell ``(component, i, j)`` of rows ``(id, text, block)``."""
    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        rows, values, first = [], [], 0
        for first, texts in pieces(table["text"]):
            row, value = shingle_sets(texts, n, np.zeros(0, np.uint64))
            rows.append(row + first)
            values.append(value)
        found = linked_rows(np.concatenate(rows), np.concatenate(values), table["block"].to_numpy(), percent)
        ids = table["id"].to_numpy()
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    return cells.groupBy("component", "i", "j").applyInArrow(search, "a long, b long")


def _links(documents: DataFrame, clusters: DataFrame, classes: DataFrame, n: int, percent: int) -> DataFrame:
    """Spanning links between the classes of each cluster."""
    sized = classes.select("id", "size").join(clusters, F.col("id") == F.col("node")).select("node", "component", "size")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = narrow_side(clusters.join(blocks, "component"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    cells = (documents.join(members, F.col("id") == F.col("node")).withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("component", "id", "text", "block", F.least("block", "other").alias("i"),
                     F.greatest("block", "other").alias("j")))
    return _search(cells, n, percent)


def similar_groups(documents: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Per document: ``id``, ``n_shingles`` and ``component_id``, the least id reachable over links.

    Two documents link when ``100 * shared >= percent * union`` for their sets
    of ``n``-word shingles.  Words are separated by whitespace and A-Z count
    as a-z.  Null, empty and blank texts have no shingles and link with
    nothing, so each is its own component.  Repeated rows are kept.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = _signatures(rows, n, percent, frequent_shingles(rows, n)).checkpoint()
    classes = signed.where("size > 0").groupBy("lo", "hi", "size").agg(F.min("id").alias("id")).checkpoint()
    first = signed.join(narrow_side(classes.select("id")), "id", "left_semi").select("id", "size", "leading")
    links = _links(rows, _clusters(first, percent), classes, n, percent)
    joined = connected_components(links)
    groups = (classes.select("lo", "hi", "size", F.col("id").alias("node")).join(joined, "node", "left")
              .select("lo", "hi", "size", F.coalesce("component", "node").alias("component_id")))
    return (signed.join(groups, ["lo", "hi", "size"], "left")
            .select("id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))


def keep_one_per_group(documents: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The documents without near copies: of each group only the document with the least id stays."""
    groups = similar_groups(documents, n, percent, id_col, text_col)
    others = narrow_side(groups.where("id <> component_id").select(F.col("id").alias(id_col)))
    return documents.join(others, id_col, "left_anti").select(*documents.columns)
