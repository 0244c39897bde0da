"""Currency signals for strategy research, and their backtest as long-short portfolios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxlake.operators.calendar import observation_calendar
from fxlake.plans import sql_parts as sql
from fxlake.plans.common import Inputs, Lake
from fxlake.plans.returns import returns_from_store
from fxlake.sources.lake import read_table, rebuild_table
from fxlake.sources.store import resolved_carry, spot_panel
from fxlake.tables import SIGNALS

#: Momentum signals and the number of daily returns that each compounds.
MOMENTUM = {"mom_1m": 21, "mom_3m": 65, "mom_1y": 260}


def signal_inputs(rates: DataFrame, carry: DataFrame) -> DataFrame:
    """Daily 3M returns, with the day's carry, that can be compounded."""
    rows = returns_from_store(rates, carry, keep_inputs=True)
    return (rows.where((F.abs("total_return") < float("inf")) & (F.col("spot_return") > -1))
            .select("asof_dt", "currency", "carry", "total_return"))


def research_inputs(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The signal inputs, checkpointed, and the calendar of the return jobs."""
    inp = Inputs(spark, source_dir, lake_dir)
    rates, carry = inp.rates(), inp.carry()
    panel = spot_panel(rates).join(resolved_carry(carry, 90), ["asof_dt", "currency"])
    return signal_inputs(rates, carry).checkpoint(), observation_calendar(panel)


def momentum(n: int) -> Column:
    """The currency's latest ``n`` returns compounded, or null while it has fewer."""
    latest = Window.partitionBy("currency").orderBy("asof_dt").rowsBetween(1 - n, 0)
    return F.when(F.count("*").over(latest) == n, F.product(1 + F.col("total_return")).over(latest) - 1)


def standardised(rows: DataFrame) -> DataFrame:
    """Rows ``(asof_dt, currency, signal, value)`` with z-scores across the currencies of each date and signal."""
    peers = Window.partitionBy("asof_dt", "signal")
    value = F.col("value")
    score = F.try_divide(value - F.avg(value).over(peers), F.stddev_samp(value).over(peers))
    return rows.select("asof_dt", "currency", "signal", "value", F.count("*").over(peers).alias("n_ccy"),
                       F.when(F.min(value).over(peers) < F.max(value).over(peers), score).alias("zscore"))


def signal_rows(inputs: DataFrame) -> DataFrame:
    """Carry and momentum per date and currency, standardised across the currencies of the date.

    Momentum compounds the currency's latest returns; gaps are skipped, and
    there is no row before it has enough of them.
    """
    values = inputs.select("asof_dt", "currency", "carry", *[momentum(n).alias(name) for name, n in MOMENTUM.items()])
    return standardised(values.unpivot(["asof_dt", "currency"], ["carry", *MOMENTUM], "signal", "value")
                        .where("value IS NOT NULL"))


def build_signal_table(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Write the signals as ``features/signals`` in place of an earlier build; returns the table."""
    lake = Lake.open(spark, lake_dir)
    inp = Inputs(spark, source_dir, lake)
    rebuild_table(spark, signal_rows(signal_inputs(inp.rates(), inp.carry())), SIGNALS, lake.features("signals"))
    return read_table(spark, SIGNALS, lake.features("signals"))


def holding_periods(calendar: DataFrame) -> DataFrame:
    """Number the periods between resets, which fall on each month's last calendar date.

    ``period`` counts the resets before a date, ``is_reset`` marks resets and
    ``is_first`` the first date after one.
    """
    dates = Window.orderBy("asof_dt")
    month = F.trunc("asof_dt", "month")
    marked = calendar.select("asof_dt", (~month.eqNullSafe(F.lead(month).over(dates))).alias("is_reset"))
    earlier = dates.rowsBetween(Window.unboundedPreceding, -1)
    return marked.select("asof_dt", "is_reset", F.coalesce(F.lag("is_reset").over(dates), F.lit(False)).alias("is_first"),
                         F.coalesce(F.count_if("is_reset").over(earlier), F.lit(0)).alias("period"))


def reset_weights(signals: DataFrame, periods: DataFrame) -> DataFrame:
    """Each currency's weight ``(signal, currency, period, weight)`` in the period that follows a reset."""
    total = F.sum(F.abs("zscore")).over(Window.partitionBy("signal", "asof_dt"))
    return (signals.where("zscore IS NOT NULL").join(F.broadcast(periods.where("is_reset")), "asof_dt")
            .select("signal", "currency", (F.col("period") + 1).alias("period"),
                    F.try_divide("zscore", total).alias("weight")))


def backtest(inputs: DataFrame, signals: DataFrame, calendar: DataFrame,
             names: Sequence[str] = ("carry", *MOMENTUM)) -> DataFrame:
    """Daily results of one portfolio per signal in ``names``, weighted by z-score and reset monthly.

    A currency's weight is its z-score on the reset date over the sum of all
    absolute ones, held from the next date up to the next reset.  A missing
    return counts as 0.  Rows start after the first reset with any weight.
    """
    periods = F.broadcast(holding_periods(calendar))
    weights = reset_weights(signals, periods).checkpoint()
    closed = weights.select("signal", "currency", (F.col("period") + 1).alias("period"), (-F.col("weight")).alias("weight"))
    turnover = (weights.union(closed).groupBy("signal", "currency", "period").agg(F.abs(F.sum("weight")).alias("change"))
                .groupBy("signal", "period").agg(F.sum("change").alias("change")))
    earned = (inputs.join(periods, "asof_dt").join(weights, ["period", "currency"]).groupBy("signal", "asof_dt")
              .agg(F.sum(F.col("weight") * F.col("total_return")).alias("earned")))
    starts = weights.where("weight <> 0").groupBy("signal").agg(F.min("period").alias("start"))
    days = (periods.select("*", F.explode(F.lit(list(names))).alias("signal")).join(F.broadcast(starts), "signal")
            .where("period >= start").join(earned, ["signal", "asof_dt"], "left")
            .join(turnover, ["signal", "period"], "left")
            .select("signal", "asof_dt", F.coalesce("earned", F.lit(0.0)).alias("portfolio_return"),
                    F.when(F.col("is_first"), F.coalesce("change", F.lit(0.0))).otherwise(0.0).alias("turnover")))
    so_far = Window.partitionBy("signal").orderBy("asof_dt").rowsBetween(Window.unboundedPreceding, 0)
    levels = days.withColumn("level", F.product(1 + F.col("portfolio_return")).over(so_far) * 100)
    highest = F.greatest(F.lit(100.0), F.max("level").over(so_far))
    return levels.select("signal", "asof_dt", "portfolio_return", "level",
                         (F.col("level") / highest - 1).alias("drawdown"), "turnover")


def backtest_signals(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Backtest every signal on the stored rates and carry; returns daily return, level, drawdown and turnover."""
    inputs, calendar = research_inputs(spark, source_dir, lake_dir)
    return backtest(inputs, signal_rows(inputs), calendar)


# DuckDB statements of the jobs, used by the tests as independent checks.
SIGNAL_ROWS_SQL = sql.daily_returns_sql(1) + """,
i AS (SELECT * FROM ret WHERE isfinite(total_return) AND spot_return > -1),
m AS (SELECT asof_dt, currency, c1 AS carry,
             CASE WHEN count(*) OVER a = 21 THEN product(1 + total_return) OVER a - 1 END AS mom_1m,
             CASE WHEN count(*) OVER b = 65 THEN product(1 + total_return) OVER b - 1 END AS mom_3m,
             CASE WHEN count(*) OVER c = 260 THEN product(1 + total_return) OVER c - 1 END AS mom_1y
      FROM i WINDOW a AS (PARTITION BY currency ORDER BY asof_dt ROWS 20 PRECEDING),
                    b AS (PARTITION BY currency ORDER BY asof_dt ROWS 64 PRECEDING),
                    c AS (PARTITION BY currency ORDER BY asof_dt ROWS 259 PRECEDING)),
l AS (SELECT * FROM m UNPIVOT (value FOR signal IN (carry, mom_1m, mom_3m, mom_1y))),
sig AS (SELECT asof_dt, currency, signal, value, count(*) OVER d AS n_ccy,
               CASE WHEN min(value) OVER d < max(value) OVER d
                    THEN (value - avg(value) OVER d) / stddev_samp(value) OVER d END AS zscore
        FROM l WINDOW d AS (PARTITION BY asof_dt, signal))"""

SIGNALS_SQL = SIGNAL_ROWS_SQL + " SELECT * FROM sig"

# Daily portfolio returns of the signals in a CTE ``sig``, on the returns in ``i`` and the dates in ``cal``.
PORTFOLIOS_SQL = """
resets AS (SELECT reset_dt, lag(reset_dt) OVER (ORDER BY reset_dt) AS before
           FROM (SELECT max(asof_dt) AS reset_dt FROM cal GROUP BY date_trunc('month', asof_dt))),
w AS (SELECT signal, reset_dt, currency, zscore / sum(abs(zscore)) OVER (PARTITION BY signal, reset_dt) AS weight
      FROM sig JOIN resets ON asof_dt = reset_dt WHERE zscore IS NOT NULL),
days AS (SELECT s.signal, c.asof_dt, r.reset_dt, r.before, r.reset_dt = c.prev_dt AS is_first
         FROM (SELECT asof_dt, lag(asof_dt) OVER (ORDER BY asof_dt) AS prev_dt FROM cal) c
         ASOF JOIN resets r ON r.reset_dt < c.asof_dt
         JOIN (SELECT signal, min(reset_dt) AS start FROM w WHERE weight <> 0 GROUP BY signal) s ON r.reset_dt >= s.start),
earned AS (SELECT d.signal, d.asof_dt, sum(weight * total_return) AS earned
           FROM days d JOIN w USING (signal, reset_dt) JOIN i ON i.asof_dt = d.asof_dt AND i.currency = w.currency
           GROUP BY d.signal, d.asof_dt),
turned AS (SELECT signal, asof_dt, sum(abs(change)) AS turnover FROM (
             SELECT signal, asof_dt, currency, sum(weight) AS change FROM (
               SELECT d.signal, d.asof_dt, currency, weight FROM days d JOIN w USING (signal, reset_dt) WHERE is_first
               UNION ALL
               SELECT d.signal, d.asof_dt, currency, -weight FROM days d
               JOIN w ON w.signal = d.signal AND w.reset_dt = d.before WHERE is_first)
             GROUP BY signal, asof_dt, currency) GROUP BY signal, asof_dt),
daily AS (SELECT signal, asof_dt, coalesce(earned, 0) AS portfolio_return, coalesce(turnover, 0) AS turnover
          FROM days LEFT JOIN earned USING (signal, asof_dt) LEFT JOIN turned USING (signal, asof_dt))"""

BACKTEST_SQL = SIGNAL_ROWS_SQL + "," + PORTFOLIOS_SQL + """,
v AS (SELECT *, 100 * product(1 + portfolio_return) OVER (PARTITION BY signal ORDER BY asof_dt) AS level FROM daily)
SELECT signal, asof_dt, portfolio_return, level,
       level / greatest(100, max(level) OVER (PARTITION BY signal ORDER BY asof_dt)) - 1 AS drawdown, turnover FROM v"""
