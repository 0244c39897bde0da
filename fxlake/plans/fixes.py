"""Applying a correction batch to the stored rate table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.operators.merge import matched, null_safe_on, unmatched
from fxlake.plans.common import Inputs, Lake, ensure_store_tables, lake_rates
from fxlake.sources.lake import upsert
from fxlake.sources.store import fixes_reduced
from fxlake.tables import EXCHANGE_RATE, RATE_KEYS

RATE_COLUMNS = EXCHANGE_RATE.columns


def dedup_rate_fixes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The correction batch reduced to one whole row per rate key (latest received wins)."""
    return fixes_reduced(Inputs(spark, source_dir).fixes())


def preview_merge(stored: DataFrame, fixes: DataFrame) -> DataFrame:
    """The stored rates after the corrections, each row tagged with its ``origin``."""
    batch = fixes_reduced(fixes).select(*RATE_COLUMNS)
    keys = list(RATE_KEYS)
    kept = unmatched(stored, batch, keys).select(*RATE_COLUMNS, F.lit("stored").alias("origin"))
    # Stored keys the batch hits: the large stored side is only streamed past the small batch.
    hit = matched(stored.select(*keys), batch, keys)
    replaced = matched(batch, hit, keys).select(*RATE_COLUMNS, F.lit("replaced").alias("origin"))
    inserted = unmatched(batch, hit, keys).select(*RATE_COLUMNS, F.lit("inserted").alias("origin"))
    return kept.unionByName(replaced).unionByName(inserted)


def upsert_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored rate table as the corrections would leave it, without writing."""
    inp = Inputs(spark, source_dir)
    return preview_merge(inp.rates(), inp.fixes())


def rows_replaced_by_fixes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored rows the corrections would overwrite, old and new values side by side."""
    inp = Inputs(spark, source_dir)
    batch = fixes_reduced(inp.fixes())
    j = inp.rates().alias("_e").join(batch.alias("_b"), null_safe_on("_e", "_b", list(RATE_KEYS)), "inner")
    old, new = F.col("_e.rate"), F.col("_b.rate")
    same = (old.isNull() & new.isNull()) | (old.isNotNull() & new.isNotNull() & ~F.isnan(old) & ~F.isnan(new)
                                            & (old == new))
    return j.select(F.col("_e.asof_dt").alias("asof_dt"), F.col("_e.currency").alias("currency"),
                    F.col("_e.tenor_days").alias("tenor_days"), old.alias("old_rate"), new.alias("new_rate"),
                    (~same).alias("changed"), F.col("_b.fix_id").alias("fix_id"))


def apply_fixes(spark: SparkSession, fixes: DataFrame, lake: Lake) -> list:
    """Upsert a correction batch into the lake's ``exchange_rate``; returns the rewritten years."""
    return upsert(spark, fixes, EXCHANGE_RATE, lake.exchange_rate, keys=list(RATE_KEYS),
                  order_by=["received_at", "fix_id"])


def apply_rate_fixes(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Upsert the correction batch into the stored rate table and return the table.

    The lake starts from the stored ``rate_store`` rows when it has no
    ``exchange_rate`` yet.  Only the years the batch touches are rewritten.
    """
    inp = Inputs(spark, source_dir)
    lake = Lake.open(spark, lake_dir)
    ensure_store_tables(spark, inp, lake)
    apply_fixes(spark, inp.fixes(), lake)
    return lake_rates(spark, lake)


# DuckDB statements of the correction jobs, used by the tests as independent checks.
_REDUCED = """
red AS (SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY asof_dt, currency, tenor_days
                                    ORDER BY received_at DESC, fix_id DESC) AS rk FROM rate_fixes) WHERE rk = 1)"""

DEDUP_FIXES_SQL = "WITH " + _REDUCED + " SELECT * REPLACE (received_at AT TIME ZONE 'UTC' AS received_at) FROM red"

UPSERT_PREVIEW_SQL = "WITH " + _REDUCED + """
SELECT asof_dt, currency, tenor_days, tenor, rate, UnitPerUSD, 'stored' AS origin FROM rate_store s
WHERE NOT EXISTS (SELECT 1 FROM red b WHERE b.asof_dt IS NOT DISTINCT FROM s.asof_dt
                  AND b.currency IS NOT DISTINCT FROM s.currency AND b.tenor_days IS NOT DISTINCT FROM s.tenor_days)
UNION ALL
SELECT asof_dt, currency, tenor_days, tenor, rate, UnitPerUSD,
       CASE WHEN EXISTS (SELECT 1 FROM rate_store s WHERE b.asof_dt IS NOT DISTINCT FROM s.asof_dt
                         AND b.currency IS NOT DISTINCT FROM s.currency
                         AND b.tenor_days IS NOT DISTINCT FROM s.tenor_days)
            THEN 'replaced' ELSE 'inserted' END
FROM red b
"""

APPLY_FIXES_SQL = "SELECT * EXCLUDE (origin) FROM (" + UPSERT_PREVIEW_SQL + ")"

ROWS_REPLACED_SQL = "WITH " + _REDUCED + """
SELECT s.asof_dt, s.currency, s.tenor_days, s.rate AS old_rate, b.rate AS new_rate,
       NOT ((s.rate IS NULL AND b.rate IS NULL)
            OR (s.rate IS NOT NULL AND b.rate IS NOT NULL AND NOT isnan(s.rate) AND NOT isnan(b.rate)
                AND s.rate = b.rate)) AS changed,
       b.fix_id
FROM rate_store s JOIN red b ON b.asof_dt IS NOT DISTINCT FROM s.asof_dt
  AND b.currency IS NOT DISTINCT FROM s.currency AND b.tenor_days IS NOT DISTINCT FROM s.tenor_days
"""
