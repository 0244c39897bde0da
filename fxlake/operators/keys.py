"""Per-key reduction: ambiguity resolution, keep-last and identical-row collapse.

All reductions are aggregations, so Spark combines rows before the shuffle: a
key holding a large share of the rows is reduced inside each input task
instead of being gathered into one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.functions.measures import nan_to_null


def resolve_unique(df: DataFrame, keys: Sequence[str], value: str, out: str | None = None,
                   row: Sequence[str] = ()) -> DataFrame:
    """One row per key with its value, or NULL when the key's rows disagree.

    Rows disagree when they differ in ``value`` or in a column of ``row``.  NaN
    is read as NULL and NULL counts as a value.  Identical repeats count once.
    """
    read = {c: nan_to_null(c) if df.schema[c].dataType.typeName() == "double" else F.col(c) for c in (value, *row)}
    # a column's nulls do not enter a hash, so whether it is null does
    whole = F.xxhash64(*[part for v in read.values() for part in (v, v.isNull())])
    agg = df.groupBy(*keys).agg(F.min(read[value]).alias("_v"), F.min(whole).alias("_lo"), F.max(whole).alias("_hi"))
    return agg.select(*keys, F.when(F.col("_lo") == F.col("_hi"), F.col("_v")).alias(out or value))


def unique_valid(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """One row per key among rows with a non-NULL, non-NaN value; keys whose
    remaining values differ are left out, identical repeats count once."""
    v = nan_to_null(value)
    agg = (df.where(v.isNotNull()).groupBy(*keys)
           .agg(F.min(v).alias("_lo"), F.max(v).alias("_hi")))
    return agg.where(F.col("_lo") == F.col("_hi")).select(*keys, F.col("_lo").alias(value))


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """The whole row with the greatest ``order_by`` tuple per key (NULL keys group together)."""
    cols = df.columns
    order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])
    return (df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)])
            .agg(F.max_by(F.struct(*cols), order).alias("_w"))
            .select([F.col("_w")[c].alias(c) for c in cols]))


def conflicting_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys held by more than one distinct row."""
    return df.distinct().groupBy(*keys).count().where(F.col("count") > 1).drop("count")


def collapse_identical(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse exact repeats; raise ``ValueError`` if a key holds differing rows."""
    out = df.distinct()
    # At most one offending key is fetched, to name it in the error.
    bad = conflicting_keys(out, keys).limit(1).collect()
    if bad:
        raise ValueError(f"batch holds conflicting rows for key {bad[0].asDict()}; pass order_by to pick one")
    return out
