"""Research on the signals: how well they foretell returns, and which momentum settings past performance favours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxlake.plans.signals import PORTFOLIOS_SQL, SIGNAL_ROWS_SQL, backtest, momentum, research_inputs, signal_rows, standardised

#: Calendar dates over which a signal's later return is compounded.
HORIZONS = (1, 5, 21, 65)
#: Fewest currencies whose ranking on a date is judged.
MIN_CURRENCIES = 5
#: Momentum settings: returns compounded, and latest returns left out.
LOOKBACKS = (21, 65, 130, 260)
SKIPS = (0, 5, 21)
#: Fewest past portfolio returns on which a setting is judged.
MIN_PAST = 65


def later_returns(inputs: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each row's return over the next dates of the calendar, one row per horizon that the calendar covers.

    Dates without a row of the currency are skipped.
    """
    numbered = F.broadcast(calendar.select("asof_dt", "step", F.max("step").over(Window.partitionBy()).alias("last")))
    series = Window.partitionBy("currency").orderBy("step")
    returns = [F.when(F.col("step") + h <= F.col("last"),
                      F.product(1 + F.col("total_return")).over(series.rangeBetween(1, h)) - 1).alias(str(h)) for h in HORIZONS]
    return (inputs.join(numbered, "asof_dt").select("asof_dt", "currency", *returns)
            .unpivot(["asof_dt", "currency"], [str(h) for h in HORIZONS], "horizon", "later")
            .where("later IS NOT NULL").withColumn("horizon", F.col("horizon").cast("int")))


def forecast_power(signals: DataFrame, later: DataFrame) -> DataFrame:
    """Mean and spread of the daily rank correlation between a signal and the later returns.

    Ranks are doubled, which makes shared ones whole, so the sign of a
    correlation is exact.  A value's ties stand beside it in the order that
    ranks it, so each side of a day is sorted once.
    """
    day = ["signal", "horizon", "asof_dt"]

    def doubled_rank(name: str) -> F.Column:
        order = Window.partitionBy(*day).orderBy(name)
        return 2 * F.rank().over(order) + F.count("*").over(order.rangeBetween(0, 0)) - 1

    ranked = (signals.select("asof_dt", "currency", "signal", "value").join(later, ["asof_dt", "currency"])
              .select(*day, doubled_rank("value").alias("x"), doubled_rank("later").alias("y")))
    n, x, y = F.count("*"), F.col("x"), F.col("y")
    daily = (ranked.groupBy(*day).agg(n.alias("n"), (n * F.sum(x * y) - F.sum(x) * F.sum(y)).alias("xy"),
                                      (n * F.sum(x * x) - F.sum(x) * F.sum(x)).alias("xx"),
                                      (n * F.sum(y * y) - F.sum(y) * F.sum(y)).alias("yy"))
             .where((F.col("n") >= MIN_CURRENCIES) & (F.col("xx") > 0) & (F.col("yy") > 0))
             .withColumn("ic", F.col("xy") / (F.sqrt("xx") * F.sqrt("yy"))))
    return daily.groupBy("signal", "horizon").agg(
        F.count("*").alias("n_dates"), F.avg("ic").alias("mean_ic"), F.stddev_samp("ic").alias("sd_ic"),
        F.avg((F.col("xy") > 0).cast("int")).alias("share_positive"))


def signal_forecast_power(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Judge each signal by how well its ranking of currencies foretells their later returns."""
    inputs, calendar = research_inputs(spark, source_dir, lake_dir)
    return forecast_power(signal_rows(inputs), later_returns(inputs, calendar))


def momentum_settings(inputs: DataFrame) -> DataFrame:
    """Signal rows of every momentum setting, named ``lookback_skip``."""
    latest = inputs.select("asof_dt", "currency", *[momentum(n).alias(str(n)) for n in LOOKBACKS])
    series = Window.partitionBy("currency").orderBy("asof_dt")
    values = latest.select("asof_dt", "currency", *[F.lag(str(n), skip).over(series).alias(f"{n}_{skip}")
                                                    for n in LOOKBACKS for skip in SKIPS])
    return standardised(values.unpivot(["asof_dt", "currency"], values.columns[2:], "signal", "value")
                        .where("value IS NOT NULL"))


def walk_forward(daily: DataFrame) -> DataFrame:
    """Yearly result of every setting's portfolio, and the setting that all earlier years favour.

    ``past_ratio`` is the mean of the earlier returns over their standard
    deviation; a year's own returns never decide what is chosen for it.
    """
    value = F.col("portfolio_return")
    earlier = Window.partitionBy("signal").orderBy("year").rangeBetween(Window.unboundedPreceding, -1)
    ratio = F.when((F.count(value).over(earlier) >= MIN_PAST) & (F.min(value).over(earlier) < F.max(value).over(earlier)),
                   F.try_divide(F.avg(value).over(earlier), F.stddev_samp(value).over(earlier)))
    setting = F.split("signal", "_")
    years = (daily.withColumn("year", F.year("asof_dt")).withColumn("past_ratio", ratio).groupBy("signal", "year")
             .agg(F.count("*").alias("n_days"), (F.product(1 + value) - 1).alias("year_return"),
                  F.first("past_ratio").alias("past_ratio"))
             .select("year", setting[0].cast("int").alias("lookback"), setting[1].cast("int").alias("skip"),
                     "n_days", "year_return", "past_ratio"))
    best = Window.partitionBy("year").orderBy(F.desc_nulls_last("past_ratio"), "lookback", "skip")
    return years.withColumn("chosen", F.col("past_ratio").isNotNull() & (F.row_number().over(best) == 1))


def walk_forward_momentum(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Choose the momentum settings of each year from past performance only, beside how every setting then did."""
    inputs, calendar = research_inputs(spark, source_dir, lake_dir)
    names = [f"{n}_{skip}" for n in LOOKBACKS for skip in SKIPS]
    return walk_forward(backtest(inputs, momentum_settings(inputs), calendar, names))


# DuckDB statements of the jobs, used by the tests as independent checks.
FORECAST_POWER_SQL = SIGNAL_ROWS_SQL + """,
later AS (SELECT a.asof_dt, a.currency, h.horizon, product(1 + b.total_return) - 1 AS later
          FROM i a CROSS JOIN (VALUES (1), (5), (21), (65)) h(horizon)
          JOIN i b ON b.currency = a.currency AND b.step > a.step AND b.step <= a.step + h.horizon
          WHERE a.step + h.horizon <= (SELECT max(step) FROM cal) GROUP BY ALL),
ranks AS (SELECT signal, horizon, asof_dt,
                 rank() OVER (d ORDER BY value) + (count(*) OVER (PARTITION BY signal, horizon, asof_dt, value) - 1) / 2 AS x,
                 rank() OVER (d ORDER BY later) + (count(*) OVER (PARTITION BY signal, horizon, asof_dt, later) - 1) / 2 AS y
          FROM sig JOIN later USING (asof_dt, currency) WINDOW d AS (PARTITION BY signal, horizon, asof_dt)),
ics AS (SELECT signal, horizon, round(corr(x, y), 14) AS ic FROM ranks GROUP BY signal, horizon, asof_dt
        HAVING count(*) >= 5 AND min(x) < max(x) AND min(y) < max(y))
SELECT signal, horizon, count(*) AS n_dates, avg(ic) AS mean_ic, stddev_samp(ic) AS sd_ic,
       avg(CAST(ic > 0 AS INTEGER)) AS share_positive FROM ics GROUP BY signal, horizon"""

WALK_FORWARD_SQL = SIGNAL_ROWS_SQL.split(",\nm AS")[0] + """,
numbered AS (SELECT *, row_number() OVER (PARTITION BY currency ORDER BY asof_dt) AS k FROM i),
sets AS (SELECT * FROM (VALUES (21), (65), (130), (260)) a(lookback), (VALUES (0), (5), (21)) b(skip)),
l AS (SELECT n.asof_dt, n.currency, lookback || '_' || skip AS signal, product(1 + p.total_return) - 1 AS value
      FROM numbered n CROSS JOIN sets
      JOIN numbered p ON p.currency = n.currency AND p.k BETWEEN n.k - skip - lookback + 1 AND n.k - skip
      GROUP BY ALL HAVING count(*) = any_value(lookback)),
sig AS (SELECT *, CASE WHEN min(value) OVER d < max(value) OVER d
                       THEN (value - avg(value) OVER d) / stddev_samp(value) OVER d END AS zscore
        FROM l WINDOW d AS (PARTITION BY asof_dt, signal)),""" + PORTFOLIOS_SQL + """,
years AS (SELECT signal, year(asof_dt) AS year, count(*) AS n_days, product(1 + portfolio_return) - 1 AS year_return
          FROM daily GROUP BY ALL),
past AS (SELECT y.*, (SELECT CASE WHEN count(*) >= 65 AND min(portfolio_return) < max(portfolio_return)
                                  THEN avg(portfolio_return) / stddev_samp(portfolio_return) END
                      FROM daily d WHERE d.signal = y.signal AND year(d.asof_dt) < y.year) AS past_ratio FROM years y),
named AS (SELECT *, CAST(split_part(signal, '_', 1) AS INTEGER) AS lookback, CAST(split_part(signal, '_', 2) AS INTEGER) AS skip
          FROM past)
SELECT year, lookback, skip, n_days, year_return, past_ratio, past_ratio IS NOT NULL AND
       row_number() OVER (PARTITION BY year ORDER BY past_ratio DESC NULLS LAST, lookback, skip) = 1 AS chosen FROM named"""
