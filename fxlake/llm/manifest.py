"""A Merkle manifest of a dataset: one digest vouches for every row, and each row has a proof.

Rows are the leaves of one tree per group, ordered within it.  Every eight
consecutive nodes become one parent until one node remains, the group's
subroot; the subroots form a last tree with the dataset's root.  A parent is
one row with a column per child (its slots): all slots joined and hashed give
the parent, and all but a child's own slot are what its proof needs.

Places are numbered without gathering a group: rows are sorted into ranges,
and each range starts after the rows of the ranges before it.  Every level is
checkpointed, so a lost executor repeats one level at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.llm.joins import narrow_side

FANOUT = 8
_SLOTS = [f"slot{i}" for i in range(FANOUT)]
_PATH = "array<struct<left: binary, right: binary>>"


def _bytes(slot: Column | str | None = None) -> Column:
    """A digest, or nothing for a slot without a child."""
    return F.lit(b"") if slot is None else F.coalesce(slot, F.lit(b""))


def _hashed(digests: Column) -> Column:
    """The digest of digests that stand one after the other, each taken as lower-case hex text."""
    return F.unhex(F.sha2(F.lower(F.hex(digests)).cast("binary"), 256))


def row_digest(*values: Column) -> Column:
    """The SHA-256 of a row's values: each as its length in bytes, a colon and the value, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                                     for t in texts]).cast("binary"), 256))


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """The rows with their ``place``, from 0, in the order of some columns (nulls first)."""
    at = F.col("_at")
    placed = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_at", F.monotonically_increasing_id()).checkpoint())
    # the upper bits of the generated ids are the partition's number, so this has one row per partition
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (placed.groupBy(F.shiftright(at, 33).alias("_part")).agg(F.count("*").alias("_rows"))
              .select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")))
    return (placed.join(F.broadcast(before), F.shiftright(at, 33) == F.col("_part"))
            .select(*rows.columns, (F.col("_before") + at.bitwiseAND((1 << 33) - 1)).alias("place")))


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels of parents above ``(tree, place, n, digest)``, and each tree's top ``(tree, height, digest)``.

    ``n`` is how many nodes the tree has on a level.
    """
    levels, tops = [], nodes.where("n = 1").select("tree", F.lit(0).alias("height"), "digest")
    left = nodes.agg(F.max("n")).first()[0] or 1
    while left > 1:
        slots = [F.max(F.when(F.col("place") % FANOUT == i, F.col("digest"))).alias(s) for i, s in enumerate(_SLOTS)]
        nodes = (nodes.where("n > 1")
                 .groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place"), F.ceil(F.col("n") / FANOUT).alias("n"))
                 .agg(*slots)
                 .withColumn("digest", _hashed(F.concat(*[_bytes(s) for s in _SLOTS]))).checkpoint())
        levels.append(nodes)
        tops = tops.unionByName(nodes.where("n = 1").select("tree", F.lit(len(levels)).alias("height"), "digest"))
        left = -(-left // FANOUT)
    return levels, tops


def _descend(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The nodes with ``subroot`` and ``path``: what stands left and right of them and of each node above, from below.

    ``tops`` has the rest of the path above each tree's top.
    """
    slot = F.col("place") % FANOUT
    family = [_bytes(f"family.{s}") for s in _SLOTS]
    siblings = F.struct(F.concat(*[F.when(slot > i, s).otherwise(_bytes()) for i, s in enumerate(family)]).alias("left"),
                        F.concat(*[F.when(slot < i, s).otherwise(_bytes()) for i, s in enumerate(family)]).alias("right"))
    parents = None
    for height, level in reversed(list(enumerate([nodes, *levels]))):
        above = tops.where(F.col("height") == height).select(
            "tree", F.lit(0).cast("long").alias("up"), F.col("path").alias("rest"), "subroot",
            F.lit(None).cast(f"struct<{', '.join(s + ': binary' for s in _SLOTS)}>").alias("family"))
        above = above if parents is None else above.unionByName(parents)
        level = (level.withColumn("up", F.floor(F.col("place") / FANOUT)).join(above, ["tree", "up"])
                 .withColumn("path", F.when(F.col("family").isNull(), F.col("rest"))
                             .otherwise(F.concat(F.array(siblings), F.col("rest")))))
        if height:
            parents = level.select("tree", F.col("place").alias("up"), F.col("path").alias("rest"), "subroot",
                                   F.struct(*_SLOTS).alias("family"))
    return level.drop("up", "rest", "family")


def with_proofs(rows: DataFrame, group: str, order: Sequence[str], digest: str) -> DataFrame:
    """The rows with the digests ``subroot`` and ``root`` and the ``path`` from their own digest to the root.

    Trees and the leaves of each are in ascending order, nulls first.  A lone
    leaf is its group's subroot, and a lone subroot is the root.  Rows that are
    equal in the order columns and the digest are interchangeable.  An empty
    table gives an empty one.
    """
    leaves = numbered(rows.select(F.struct("*").alias("row"), F.col(group).alias("group"), F.col(digest).alias("digest"),
                                  *[F.col(c).alias(f"order{i}") for i, c in enumerate(order)]),
                      "group", *[f"order{i}" for i in range(len(order))], "digest")
    trees = numbered(leaves.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("n")), "group")
    trees = narrow_side(trees.select(F.col("group").alias("known"), "first", "n", F.col("place").alias("tree")))
    leaves = (leaves.join(trees, F.col("group").eqNullSafe(F.col("known")))
              .select("tree", (F.col("place") - F.col("first")).alias("place"), "n", "digest", "row"))
    levels, tops = _grow(leaves.drop("row"))
    tops = tops.checkpoint()
    subroots = tops.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                           F.lit(tops.count()).alias("n"), "digest", F.col("height").alias("own_height"))
    last_levels, top = _grow(subroots)
    root = top.first()
    top = top.select("tree", "height", F.array().cast(_PATH).alias("path"), F.lit(None).cast("binary").alias("subroot"))
    tops = (_descend(subroots, last_levels, top)
            .select(F.col("place").alias("tree"), F.col("own_height").alias("height"), "path", F.col("digest").alias("subroot"))
            .checkpoint())
    return (_descend(leaves, levels, tops)
            .select("row.*", "subroot", F.lit(root and bytes(root["digest"])).cast("binary").alias("root"), "path"))


def folded(digest: str, path: str = "path") -> Column:
    """The root that follows from a row's digest and its path; another one than the manifest's if the row changed."""
    return F.aggregate(path, F.col(digest), lambda node, x: _hashed(F.concat(x["left"], node, x["right"])))


def proof_digest(path: str = "path") -> Column:
    """The digest of all siblings on a path, from below and left to right."""
    return _hashed(F.aggregate(path, _bytes(), lambda joined, x: F.concat(joined, x["left"], x["right"])))
