"""Spot, carry and total returns on the shared observation calendar.

The panel is the inner join of resolved spot (units per dollar) and stored
carry on ``(asof_dt, currency)``.  The calendar is the panel's distinct
dates in ascending order and "prior" means exactly ``n_days`` calendar steps
earlier, so a currency missing on that date gets no return.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxlake.functions.measures import annualized_carry, return_columns, unit_per_usd
from fxlake.operators.calendar import observation_calendar, with_prior, with_step
from fxlake.operators.panel import currency_filter, date_filter, drop_incomplete
from fxlake.plans.common import Inputs, Lake, lake_returns, tenor_params
from fxlake.sources.lake import upsert, write_run_log
from fxlake.sources.store import resolved_carry, spot_panel
from fxlake.plans import sql_parts as sql
from fxlake.tables import FX_RETURN, TENOR_DAYS, TRADING_DAYS, TableSpec

RETURN_COLUMNS = ["asof_dt", "currency", "spot_return", "carry_return", "total_return", "year"]


def returns_on_panel(spot: DataFrame, carry: DataFrame, n_days: int = 1, tenor: str = "3M",
                     year_fraction: float | None = None, keep_inputs: bool = False) -> DataFrame:
    """Returns from ``(asof_dt, currency, spot)`` and ``(asof_dt, currency, carry)``.

    Rows with a NULL or NaN input or output are dropped.  ``year_fraction``
    defaults to ``tenor_days / 360`` of the tenor.  ``keep_inputs`` also
    returns ``spot``, ``spot_prev``, ``carry``, ``carry_prev`` and ``step``.
    """
    days, trading = tenor_params(tenor)
    frac = days / 360.0 if year_fraction is None else year_fraction
    panel = spot.join(carry, ["asof_dt", "currency"], "inner")
    stepped = with_step(panel, observation_calendar(panel, n_days))
    joined = with_prior(stepped, ["spot", "carry"], n_days)
    measures = return_columns("spot_prev", "spot", "carry_prev", "carry", n_days, trading, frac)
    out = joined.select("asof_dt", "currency", "step", "spot", "spot_prev", "carry", "carry_prev",
                        *[c.alias(k) for k, c in measures.items()])
    out = drop_incomplete(out)
    if keep_inputs:
        return out.withColumn("year", F.year("asof_dt").cast("int"))
    return out.select("asof_dt", "currency", "spot_return", "carry_return", "total_return",
                      F.year("asof_dt").cast("int").alias("year"))


def returns_from_store(rates: DataFrame, carry: DataFrame, n_days: int = 1, tenor: str = "3M",
                       start: date | str | None = None, end: date | str | None = None,
                       ccys: Sequence[str] | None = None, keep_inputs: bool = False) -> DataFrame:
    """Returns from the stored rate and carry tables, carry read at the tenor's days."""
    days, _ = tenor_params(tenor)
    spot = spot_panel(rates, start, end, ccys)
    c = resolved_carry(carry, days, start, end, ccys).drop("tenor_days")
    return returns_on_panel(spot, c, n_days, tenor, keep_inputs=keep_inputs)


def build_return_table(spark: SparkSession, source_dir: str, n_days: int = 1, tenor: str = "3M",
                       start=None, end=None, ccys=None, lake_dir: str | None = None) -> DataFrame:
    """Daily returns from stored spot and carry, upserted into ``fx_return``.

    Rates and carry come from the lake once it holds them.
    Each tenor and horizon has its own return table.  Returns the rows of the
    run's slice as stored.
    """
    lake = Lake.open(spark, lake_dir)
    inp = Inputs(spark, source_dir, lake)
    rows = returns_from_store(inp.rates(), inp.carry(), n_days, tenor, start, end, ccys)
    upsert(spark, rows, FX_RETURN, lake.fx_return(tenor, n_days), unique=True)
    return lake_returns(spark, lake, tenor, n_days).where(date_filter(start, end) & currency_filter(ccys))


def weekly_returns(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Five-observation 3M returns: five calendar steps back, five days of accrual."""
    return build_return_table(spark, source_dir, n_days=5, lake_dir=lake_dir)


def monthly_returns(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Twenty-one-observation 3M returns, the monthly rebalancing horizon."""
    return build_return_table(spark, source_dir, n_days=21, lake_dir=lake_dir)


def returns_all_tenors(rates: DataFrame, carry: DataFrame, tenors: Sequence[str] = tuple(TENOR_DAYS),
                       n_days: int = 1) -> DataFrame:
    """Returns for several forward tenors in one plan, with a ``tenor`` column.

    Each tenor has its own panel (spot joined with that tenor's carry) and
    its own calendar; the calendars are one small table with a row per tenor
    and date, and prior values come from a window per tenor and currency.
    The carry fraction is ``tenor_days / 360`` and ``T`` the tenor's trading days.
    """
    for t in tenors:
        tenor_params(t)
    label = F.create_map(*[x for t in tenors for x in (F.lit(TENOR_DAYS[t]), F.lit(t))])
    trading = F.create_map(*[x for t in tenors for x in (F.lit(TENOR_DAYS[t]), F.lit(TRADING_DAYS[t]))])
    spot = spot_panel(rates)
    c = resolved_carry(carry, [TENOR_DAYS[t] for t in tenors])
    panel = c.join(spot, ["asof_dt", "currency"], "inner")
    dates = panel.select("tenor_days", "asof_dt").distinct()
    cal = dates.select("tenor_days", "asof_dt", F.row_number().over(
        Window.partitionBy("tenor_days").orderBy("asof_dt")).cast("long").alias("step"))
    # One row per tenor and date: bounded by the date span, so it is broadcast.
    stepped = panel.join(F.broadcast(cal), ["tenor_days", "asof_dt"])
    joined = with_prior(stepped, ["spot", "carry"], n_days, by=("tenor_days", "currency"))
    measures = return_columns("spot_prev", "spot", "carry_prev", "carry", n_days,
                              F.element_at(trading, F.col("tenor_days")),
                              F.col("tenor_days").cast("double") / F.lit(360.0))
    out = drop_incomplete(joined.select("tenor_days", "asof_dt", "currency", "spot", "spot_prev", "carry",
                                        "carry_prev", *[m.alias(k) for k, m in measures.items()]))
    return out.select(F.element_at(label, F.col("tenor_days")).alias("tenor"), "asof_dt", "currency",
                      "spot_return", "carry_return", "total_return", F.year("asof_dt").cast("int").alias("year"))


def returns_by_tenor(spark: SparkSession, source_dir: str, tenors: Sequence[str] = tuple(TENOR_DAYS),
                     n_days: int = 1, lake_dir: str | None = None) -> DataFrame:
    """Daily returns for each forward tenor from its own carry, panel and calendar.

    All tenors are computed in one plan and written once as a run log; each
    tenor's rows are then upserted into its own return table.  The result
    stacks the tables with a ``tenor`` column.
    """
    lake = Lake.open(spark, lake_dir)
    inp = Inputs(spark, source_dir, lake)
    stacked_spec = TableSpec("fx_return_by_tenor", T.StructType(
        [T.StructField("tenor", T.StringType()), *FX_RETURN.schema.fields]), ("tenor", *FX_RETURN.keys))
    rows = write_run_log(spark, returns_all_tenors(inp.rates(), inp.carry(), tenors, n_days),
                         lake.runs("returns_by_tenor"), stacked_spec)
    out = None
    for tenor in tenors:
        upsert(spark, rows.where(F.col("tenor") == tenor).drop("tenor"), FX_RETURN, lake.fx_return(tenor, n_days),
               unique=True, materialized=True)
        stored = lake_returns(spark, lake, tenor, n_days).select(F.lit(tenor).alias("tenor"), *RETURN_COLUMNS)
        out = stored if out is None else out.unionByName(stored)
    return out


def spot_returns_only(spark: SparkSession, source_dir: str, n_days: int = 1) -> DataFrame:
    """Spot-only returns for every currency with stored spot, on the calendar of spot dates."""
    spot = spot_panel(Inputs(spark, source_dir).rates())
    stepped = with_step(spot, observation_calendar(spot, n_days))
    joined = with_prior(stepped, ["spot"], n_days)
    usable = (F.col("spot").isNotNull() & (F.col("spot") != 0)
              & F.col("spot_prev").isNotNull() & (F.col("spot_prev") != 0))
    return joined.where(usable).select(
        "asof_dt", "currency", (F.try_divide(F.col("spot_prev"), F.col("spot")) - 1).alias("spot_return"),
        F.year("asof_dt").cast("int").alias("year"))


def returns_from_quotes(quotes: DataFrame, n_days: int = 1, tenor: str = "3M") -> DataFrame:
    """Returns from a market-convention quote panel ``(asof_dt, currency, spot, fwd_points)``.

    Spot and outright forward are converted to units per dollar, carry is
    ``ln(forward/spot) * 360 / tenor_days``, then returns follow the shared
    calendar rules.
    """
    days, _ = tenor_params(tenor)
    per_usd = quotes.select(
        "asof_dt", "currency",
        unit_per_usd("currency", "spot").alias("spot"),
        unit_per_usd("currency", F.col("spot") + F.col("fwd_points")).alias("forward"),
    )
    spot = per_usd.select("asof_dt", "currency", "spot")
    carry = per_usd.select("asof_dt", "currency", annualized_carry("forward", "spot", days).alias("carry"))
    return returns_on_panel(spot, carry, n_days, tenor)


def returns_wide_panel(spark: SparkSession, source_dir: str, ccys: Sequence[str] | None = None,
                       n_days: int = 1, tenor: str = "3M") -> DataFrame:
    """Daily total returns, one column per currency (sorted; all by default) and one row per date."""
    inp = Inputs(spark, source_dir)
    rows = returns_from_store(inp.rates(), inp.carry(), n_days, tenor)
    if ccys is not None:
        rows = rows.where(currency_filter(ccys))
        values = sorted(set(ccys))
    else:
        # One value per currency: the pivot's column list, bounded by the currency universe.
        values = sorted(r[0] for r in rows.select("currency").distinct().collect())
    return rows.groupBy("asof_dt").pivot("currency", values).agg(F.first("total_return")).orderBy("asof_dt")


def euro_yen_returns_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily total returns of the two most traded currencies side by side."""
    return returns_wide_panel(spark, source_dir, ccys=["EUR", "JPY"])


# DuckDB statements of the return jobs, used by the tests as independent checks.
DAILY_RETURNS_SQL = sql.daily_returns_sql(1) + """
SELECT asof_dt, currency, spot_return, carry_return, total_return, year FROM ret"""

WEEKLY_RETURNS_SQL = sql.daily_returns_sql(5) + """
SELECT asof_dt, currency, spot_return, carry_return, total_return, year FROM ret"""

MONTHLY_RETURNS_SQL = sql.daily_returns_sql(21) + """
SELECT asof_dt, currency, spot_return, carry_return, total_return, year FROM ret"""

RETURNS_BY_TENOR_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS tenor, * FROM ({sql.daily_returns_sql(1, TENOR_DAYS[t], TRADING_DAYS[t])} "
    f"SELECT asof_dt, currency, spot_return, carry_return, total_return, year FROM ret)"
    for t in TENOR_DAYS)

SPOT_RETURNS_SQL = f"""
WITH s AS ({sql.resolved('rate_store', 'UnitPerUSD', 'tenor_days = 0')}),
cal AS (SELECT asof_dt, row_number() OVER (ORDER BY asof_dt) AS step FROM (SELECT DISTINCT asof_dt FROM s)),
p AS (SELECT s.*, cal.step FROM s JOIN cal USING (asof_dt))
SELECT c.asof_dt, c.currency, o.val / c.val - 1 AS spot_return, CAST(year(c.asof_dt) AS INTEGER) AS year
FROM p c JOIN p o ON o.currency = c.currency AND o.step = c.step - 1
WHERE c.val IS NOT NULL AND c.val <> 0 AND o.val IS NOT NULL AND o.val <> 0
"""
