"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the least node among them and itself."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    linked = edges.join(least, "a")
    if larger_only:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (linked.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", F.col("least").alias("b"))).where("a <> b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``; a component is named by its least node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, and then its smaller ones, to the least node it knows.  Each
    step keeps the number of edges linear and leaves stars around the least
    nodes in a logarithmic number of rounds.  Rounds are checkpointed, so a
    lost executor costs one round at most.  Loops, repeated edges and an
    empty table are fine; null ends are ignored.
    """
    now = edges.select("a", "b").where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (state := now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = _towards_least(both, larger_only=True).distinct()
        now = _towards_least(stars, larger_only=False).distinct().checkpoint()
    roots = now.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
