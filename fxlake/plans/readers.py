"""Research readers of the stored tables, in long or wide form, and their defaults.

Filters are column predicates pushed into the Parquet scan.  Omitted bounds
are simply left out of the predicate; nothing is collected to build them.
With ``lake_dir`` they read the tables that the jobs maintain there, if any.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.functions.measures import nan_to_null
from fxlake.operators.calendar import observation_calendar as calendar_of
from fxlake.operators.panel import (
    agreed_dates, currency_filter, date_filter, pivot_by_currency, select_quote, tenor_filter)
from fxlake.plans import sql_parts as sql
from fxlake.plans.common import Inputs
from fxlake.sources.store import resolved_carry, spot_panel

Dates = date | str | None


def spot(rates: DataFrame, start: Dates = None, end: Dates = None, ccys: Sequence[str] | None = None,
         per_usd: bool = True) -> DataFrame:
    """``(asof_dt, currency, spot)`` for every stored spot row in the slice, duplicates kept."""
    rows = rates.where((F.col("tenor_days") == 0) & date_filter(start, end) & currency_filter(ccys))
    return select_quote(rows, per_usd, "spot")


def forward(rates: DataFrame, start: Dates = None, end: Dates = None, ccys: Sequence[str] | None = None,
            tenor_days: int | Sequence[int] | None = None, per_usd: bool = True) -> DataFrame:
    """``(asof_dt, currency, tenor_days, forward)`` for the requested forward tenors."""
    rows = rates.where(tenor_filter(tenor_days) & (F.col("tenor_days") > 0)
                       & date_filter(start, end) & currency_filter(ccys))
    return select_quote(rows, per_usd, "forward", extra=["tenor_days"])


def carry(carry_table: DataFrame, start: Dates = None, end: Dates = None, ccys: Sequence[str] | None = None,
          tenor_days: int = 90) -> DataFrame:
    """``(asof_dt, currency, carry)`` of one tenor, NaN as NULL, duplicates kept."""
    rows = carry_table.where((F.col("tenor_days") == tenor_days) & date_filter(start, end) & currency_filter(ccys))
    return rows.select("asof_dt", "currency", nan_to_null("carry").alias("carry"))


def read_spot(spark: SparkSession, source_dir: str, start: Dates = None, end: Dates = None,
              ccys: Sequence[str] | None = None, per_usd: bool = True, lake_dir: str | None = None) -> DataFrame:
    """Spot rates for a date range and currency list, in long form."""
    return spot(Inputs(spark, source_dir, lake_dir).rates(), start, end, ccys, per_usd)


def read_spot_wide(spark: SparkSession, source_dir: str, start: Dates = None, end: Dates = None,
                   ccys: Sequence[str] | None = None, lake_dir: str | None = None) -> DataFrame:
    """Spot per dollar, one column per currency and one row per date.

    A cell with differing stored values fails the job and is named in the error.
    """
    rows = spot(Inputs(spark, source_dir, lake_dir).rates(), start, end, ccys, True)
    return pivot_by_currency(rows, "spot", ccys)


def read_forward(spark: SparkSession, source_dir: str, start: Dates = None, end: Dates = None,
                 ccys: Sequence[str] | None = None, tenor_days: int | Sequence[int] | None = None,
                 per_usd: bool = True, lake_dir: str | None = None) -> DataFrame:
    """Outright forwards for one or several tenors, in long form, with ``tenor_days``."""
    return forward(Inputs(spark, source_dir, lake_dir).rates(), start, end, ccys, tenor_days, per_usd)


def read_forward_wide(spark: SparkSession, source_dir: str, start: Dates = None, end: Dates = None,
                      ccys: Sequence[str] | None = None, tenor_days: int = 90,
                      lake_dir: str | None = None) -> DataFrame:
    """One forward tenor per dollar, one column per currency and one row per date."""
    rows = forward(Inputs(spark, source_dir, lake_dir).rates(), start, end, ccys, tenor_days, True)
    return pivot_by_currency(rows, "forward", ccys)


def read_carry(spark: SparkSession, source_dir: str, start: Dates = None, end: Dates = None,
               ccys: Sequence[str] | None = None, tenor_days: int = 90, lake_dir: str | None = None) -> DataFrame:
    """Stored carry for one tenor, in long form."""
    return carry(Inputs(spark, source_dir, lake_dir).carry(), start, end, ccys, tenor_days)


def read_carry_wide(spark: SparkSession, source_dir: str, start: Dates = None, end: Dates = None,
                    ccys: Sequence[str] | None = None, tenor_days: int = 90,
                    lake_dir: str | None = None) -> DataFrame:
    """Stored carry for one tenor, one column per currency and one row per date."""
    rows = carry(Inputs(spark, source_dir, lake_dir).carry(), start, end, ccys, tenor_days)
    return pivot_by_currency(rows, "carry", ccys)


def agreed_spot_wide(spark: SparkSession, source_dir: str, ccys: Sequence[str] = ("EUR", "JPY")) -> DataFrame:
    """Spot of a few currencies side by side, on the dates whose stored values agree."""
    return pivot_by_currency(agreed_dates(read_spot(spark, source_dir, ccys=ccys), "spot"), "spot", ccys)


def agreed_forward_wide(spark: SparkSession, source_dir: str, ccys: Sequence[str] = ("EUR", "MXN"),
                        tenor_days: int = 90) -> DataFrame:
    """One forward tenor of a few currencies side by side, on the dates whose stored values agree."""
    rows = read_forward(spark, source_dir, ccys=ccys, tenor_days=tenor_days)
    return pivot_by_currency(agreed_dates(rows, "forward"), "forward", ccys)


def agreed_carry_wide(spark: SparkSession, source_dir: str, ccys: Sequence[str] = ("GBP", "JPY"),
                      tenor_days: int = 90) -> DataFrame:
    """Stored carry of a few currencies side by side, on the dates whose stored values agree."""
    rows = read_carry(spark, source_dir, ccys=ccys, tenor_days=tenor_days)
    return pivot_by_currency(agreed_dates(rows, "carry"), "carry", ccys)


def date_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last date and row count per stored table and tenor."""
    inp = Inputs(spark, source_dir)
    both = (inp.rates().select(F.lit("rate_store").alias("table_name"), "tenor_days", "asof_dt")
            .unionByName(inp.carry().select(F.lit("carry_store").alias("table_name"), "tenor_days", "asof_dt")))
    return both.groupBy("table_name", "tenor_days").agg(
        F.min("asof_dt").alias("first_dt"), F.max("asof_dt").alias("last_dt"), F.count(F.lit(1)).alias("n_rows"))


def currency_universe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currencies and tenors present in the stored rates, with their coverage."""
    rates = Inputs(spark, source_dir).rates()
    return rates.groupBy("currency", "tenor_days").agg(
        F.count_distinct("asof_dt").alias("n_dates"),
        F.count(nan_to_null("rate")).alias("n_values"),
        F.min("asof_dt").alias("first_dt"),
        F.max("asof_dt").alias("last_dt"),
    )


def observation_calendar(spark: SparkSession, source_dir: str, n_days: int = 1, tenor_days: int = 90) -> DataFrame:
    """The calendar of the spot and carry panel, each date with its ``n_days``-step prior date."""
    inp = Inputs(spark, source_dir)
    s = spot_panel(inp.rates())
    c = resolved_carry(inp.carry(), tenor_days).drop("tenor_days")
    panel = s.join(c, ["asof_dt", "currency"], "inner")
    counts = panel.groupBy("asof_dt").agg(F.count_distinct("currency").alias("n_ccy"))
    return calendar_of(panel, n_days).join(counts, "asof_dt").select("asof_dt", "step", "prev_dt", "n_ccy")


# DuckDB statements of the readers' default runs, used by the tests as independent checks.
READ_SPOT_SQL = f"""
SELECT asof_dt, currency, {sql.num('UnitPerUSD')} AS spot FROM rate_store
WHERE tenor_days = 0 AND asof_dt IS NOT NULL
"""

READ_FORWARD_SQL = f"""
SELECT asof_dt, currency, tenor_days, {sql.num('UnitPerUSD')} AS forward FROM rate_store
WHERE tenor_days > 0 AND asof_dt IS NOT NULL
"""

READ_CARRY_SQL = f"""
SELECT asof_dt, currency, {sql.num('carry')} AS carry FROM carry_store
WHERE tenor_days = 90 AND asof_dt IS NOT NULL
"""

DATE_BOUNDS_SQL = """
SELECT 'rate_store' AS table_name, tenor_days, min(asof_dt) AS first_dt, max(asof_dt) AS last_dt,
       count(*) AS n_rows FROM rate_store GROUP BY tenor_days
UNION ALL
SELECT 'carry_store', tenor_days, min(asof_dt), max(asof_dt), count(*) FROM carry_store GROUP BY tenor_days
"""

CURRENCY_UNIVERSE_SQL = f"""
SELECT currency, tenor_days, count(DISTINCT asof_dt) AS n_dates, count({sql.num('rate')}) AS n_values,
       min(asof_dt) AS first_dt, max(asof_dt) AS last_dt
FROM rate_store GROUP BY currency, tenor_days
"""

OBSERVATION_CALENDAR_SQL = f"""
WITH s AS ({sql.resolved('rate_store', 'UnitPerUSD', 'tenor_days = 0')}),
c AS ({sql.resolved('carry_store', 'carry', 'tenor_days = 90')}),
panel AS (SELECT asof_dt, s.currency FROM s JOIN c USING (asof_dt, currency)),
d AS (SELECT asof_dt, count(DISTINCT currency) AS n_ccy FROM panel GROUP BY asof_dt)
SELECT asof_dt, row_number() OVER (ORDER BY asof_dt) AS step, lag(asof_dt, 1) OVER (ORDER BY asof_dt) AS prev_dt,
       n_ccy FROM d
"""
