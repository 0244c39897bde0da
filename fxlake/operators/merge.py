"""Null-safe key matching for upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_on(left: str, right: str, keys: Sequence[str]):
    """Join condition matching keys with ``<=>``, so NULL key parts match NULL."""
    cond = None
    for k in keys:
        c = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = c if cond is None else cond & c
    return cond


def unmatched(existing: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows whose key is not in the batch (anti join, NULL matches NULL).

    The batch side is only probed, so repeats in it need no removal; when it
    is small, adaptive execution broadcasts it and the stored side is not shuffled.
    """
    bk = batch.select(*keys)
    return existing.alias("_e").join(bk.alias("_b"), null_safe_on("_e", "_b", keys), "left_anti")


def matched(existing: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows whose key is in the batch (semi join, NULL matches NULL)."""
    bk = batch.select(*keys)
    return existing.alias("_e").join(bk.alias("_b"), null_safe_on("_e", "_b", keys), "left_semi")


def merge_rows(existing: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Surviving stored rows plus the batch, matched by column name.

    The two sides must have the same column set; the result keeps the stored
    column order.
    """
    if set(existing.columns) != set(batch.columns):
        raise ValueError(f"column sets differ: {sorted(existing.columns)} vs {sorted(batch.columns)}")
    return unmatched(existing, batch, keys).unionByName(batch.select(*existing.columns))
