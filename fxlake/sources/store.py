"""Readers of the stored ``exchange_rate`` and ``fx_carry`` tables.

The stored tables may hold stale duplicate keys.  ``*_resolved`` readers give
one value per key, NULL where the key's rows disagree (NaN read as NULL).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from fxlake.operators.keys import keep_last, resolve_unique
from fxlake.operators.panel import currency_filter, date_filter, tenor_filter
from fxlake.tables import EXCHANGE_RATE_SCHEMA, FX_CARRY_SCHEMA, RATE_FIXES_SCHEMA, RATE_KEYS


#: Columns in which the rows of one rate key must agree.
RATE_ROW = ("tenor", "rate", "UnitPerUSD")


def read_rates(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EXCHANGE_RATE_SCHEMA).parquet(path)


def read_carry_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FX_CARRY_SCHEMA).parquet(path)


def read_fixes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RATE_FIXES_SCHEMA).parquet(path)


def resolved_rate(
    rates: DataFrame,
    tenor_days: int | Sequence[int] | None,
    value: str = "UnitPerUSD",
    out: str | None = None,
    start: date | str | None = None,
    end: date | str | None = None,
    ccys: Sequence[str] | None = None,
) -> DataFrame:
    """One value per ``(asof_dt, currency, tenor_days)`` for the requested tenors.

    ``tenor_days=0`` selects spot, ``None`` every forward tenor.  Rows with a
    NULL date are ignored; a key whose rows disagree gets NULL.
    """
    sel = rates.where(date_filter(start, end) & currency_filter(ccys) & tenor_filter(tenor_days))
    return _resolve(sel, tenor_days, value, out or value, RATE_ROW)


def _resolve(sel: DataFrame, tenor_days, value: str, out: str, row: Sequence[str] = ()) -> DataFrame:
    # With one tenor, grouping by (asof_dt, currency) leaves the result hash
    # partitioned on the keys the spot/carry/forward joins use, so they need
    # no further shuffle.
    if isinstance(tenor_days, int):
        one = resolve_unique(sel, ["asof_dt", "currency"], value, out, row)
        return one.select("asof_dt", "currency", F.lit(tenor_days).cast("int").alias("tenor_days"), out)
    return resolve_unique(sel, list(RATE_KEYS), value, out, row)


def resolved_carry(
    carry: DataFrame,
    tenor_days: int | Sequence[int] | None,
    start: date | str | None = None,
    end: date | str | None = None,
    ccys: Sequence[str] | None = None,
) -> DataFrame:
    """One stored carry per ``(asof_dt, currency, tenor_days)``, NULL where rows disagree."""
    sel = carry.where(date_filter(start, end) & currency_filter(ccys) & tenor_filter(tenor_days))
    return _resolve(sel, tenor_days, "carry", "carry")


def spot_panel(rates: DataFrame, start=None, end=None, ccys=None) -> DataFrame:
    """``(asof_dt, currency, spot)``: resolved spot in units per dollar."""
    return resolved_rate(rates, 0, "UnitPerUSD", "spot", start, end, ccys).drop("tenor_days")


def fixes_reduced(fixes: DataFrame) -> DataFrame:
    """The correction batch with one row per rate key: latest ``received_at``, then highest ``fix_id``."""
    return keep_last(fixes, list(RATE_KEYS), ["received_at", "fix_id"])

