"""Ranged recomputation of carry and returns after corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxlake.functions.measures import return_columns
from fxlake.operators.calendar import observation_calendar, with_prior, with_step
from fxlake.operators.panel import currency_filter, date_filter, drop_incomplete
from fxlake.plans.carry import carry_rows
from fxlake.plans.common import Inputs, Lake, ensure_store_tables, lake_carry, lake_rates, lake_returns, tenor_params
from fxlake.plans.fixes import apply_fixes
from fxlake.plans.returns import returns_on_panel
from fxlake.sources.lake import replace_dates, table_exists, upsert
from fxlake.sources.store import resolved_carry, spot_panel
from fxlake.tables import FX_CARRY, FX_RETURN


def _affected_dates(cal: DataFrame, changed: DataFrame, n_days: int) -> DataFrame:
    """The changed dates, and the calendar dates whose prior value or prior date depends on them.

    A date that entered or left the calendar shifts the prior date of the
    ``n_days`` steps from its place on, so these count as well.
    """
    # One row per date, so a single task can order them.
    from_here = Window.orderBy("asof_dt").rowsBetween(0, Window.unboundedFollowing)
    placed = (cal.select("asof_dt", "step").join(changed.withColumn("changed", F.lit(True)), "asof_dt", "full")
              .withColumn("place", F.first("step", ignorenulls=True).over(from_here))
              .where(F.col("changed") & F.col("place").isNotNull()))
    steps = placed.select(F.explode(F.sequence("place", F.col("place") + n_days)).alias("step")).distinct()
    return cal.join(steps, "step").select("asof_dt").union(changed).distinct()


def refresh_returns(spark: SparkSession, lake: Lake, dates: DataFrame, n_days: int = 1, tenor: str = "3M",
                    ccys: Sequence[str] | None = None) -> None:
    """Recompute the returns that depend on the given dates, and replace the stored ones.

    The calendar is that of the whole stored panel, so the result equals a
    full rebuild on those dates: returns that no longer follow from the rates
    go.  Only the partitions from the first affected date's prior on are read.
    """
    days, trading = tenor_params(tenor)
    panel = spot_panel(lake_rates(spark, lake)).join(
        resolved_carry(lake_carry(spark, lake), days).drop("tenor_days"), ["asof_dt", "currency"])
    cal = observation_calendar(panel, n_days).checkpoint()
    changed = dates.where(F.col("asof_dt").isNotNull()).select("asof_dt").distinct()
    affected = _affected_dates(cal, changed, n_days).checkpoint()
    # Two numbers: the first and last calendar step to read again.
    lo, hi = cal.join(affected, "asof_dt").agg(F.min("step"), F.max("step")).first()
    if lo is None:
        return
    lo_dt, hi_dt = cal.where(F.col("step").between(lo - n_days, hi)).agg(F.min("asof_dt"), F.max("asof_dt")).first()
    sliced = (spot_panel(lake_rates(spark, lake, lo_dt, hi_dt), ccys=ccys)
              .join(resolved_carry(lake_carry(spark, lake, lo_dt, hi_dt), days, ccys=ccys).drop("tenor_days"),
                    ["asof_dt", "currency"]))
    joined = with_prior(with_step(sliced, cal), ["spot", "carry"], n_days).join(affected, "asof_dt", "left_semi")
    measures = return_columns("spot_prev", "spot", "carry_prev", "carry", n_days, trading, days / 360.0)
    out = drop_incomplete(joined.select("asof_dt", "currency", "spot", "spot_prev", "carry", "carry_prev",
                                        *[c.alias(k) for k, c in measures.items()]))
    rows = out.select("asof_dt", "currency", "spot_return", "carry_return", "total_return",
                      F.year("asof_dt").cast("int").alias("year"))
    replace_dates(spark, rows, FX_RETURN, lake.fx_return(tenor, n_days), affected, ccys)


def ensure_returns(spark: SparkSession, lake: Lake, n_days: int = 1, tenor: str = "3M") -> None:
    """Build the return table from the lake's rates and carry unless it exists."""
    path = lake.fx_return(tenor, n_days)
    if not table_exists(spark, path):
        carry = resolved_carry(lake_carry(spark, lake), tenor_params(tenor)[0]).drop("tenor_days")
        rows = returns_on_panel(spot_panel(lake_rates(spark, lake)), carry, n_days, tenor)
        upsert(spark, rows, FX_RETURN, path, unique=True)


def refresh_dates(spark: SparkSession, lake: Lake, dates: DataFrame, n_days: int = 1, tenor: str = "3M",
                  ccys: Sequence[str] | None = None) -> None:
    """Recompute carry on the given dates, and the returns that depend on them."""
    lo, hi = dates.agg(F.min("asof_dt"), F.max("asof_dt")).first()
    if lo is None:
        return
    rates = lake_rates(spark, lake, lo, hi).join(dates.select("asof_dt").distinct(), "asof_dt", "left_semi")
    upsert(spark, carry_rows(rates, None, ccys=ccys), FX_CARRY, lake.fx_carry, unique=True)
    refresh_returns(spark, lake, dates, n_days, tenor, ccys)


def refresh_date_range(spark: SparkSession, source_dir: str, start=None, end=None,
                       ccys: Sequence[str] | None = None, n_days: int = 1, tenor: str = "3M",
                       lake_dir: str | None = None) -> DataFrame:
    """Apply the corrections of one slice, then recompute its carry and returns.

    The lake starts from the stored rate and carry tables (and a full return
    build) when it does not hold them yet.  With bounds or currencies, only
    corrections inside them are applied and all their dates recomputed;
    without bounds, the corrected dates are.  Returns are also recomputed on
    the dates after, as far as they depend on the slice.  Rows outside stay
    as they are.  Returns the return table after the refresh.
    """
    lake = Lake.open(spark, lake_dir)
    inp = Inputs(spark, source_dir)
    ensure_store_tables(spark, inp, lake, carry=True)
    ensure_returns(spark, lake, n_days, tenor)
    fixes = inp.fixes()
    if start is not None or end is not None or ccys:
        fixes = fixes.where(date_filter(start, end) & currency_filter(ccys))
    apply_fixes(spark, fixes, lake)
    dates = fixes.select("asof_dt").where(F.col("asof_dt").isNotNull())
    if start is not None or end is not None:
        dates = dates.union(lake_rates(spark, lake, start, end).select("asof_dt"))
    refresh_dates(spark, lake, dates.distinct().checkpoint(), n_days, tenor, ccys)
    return lake_returns(spark, lake, tenor, n_days)
