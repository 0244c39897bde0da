"""Risk of the signal portfolios, and the common factors behind the currencies' returns."""

from __future__ import annotations

from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxlake.plans.signals import (PORTFOLIOS_SQL, SIGNAL_ROWS_SQL, backtest, holding_periods, research_inputs, reset_weights,
                                  signal_rows)

#: Latest calendar dates whose returns serve as scenarios.
SCENARIOS = 260
#: Fewest returns of a currency that takes part in the factors.
MIN_RETURNS = 20


def portfolio_risk(inputs: DataFrame, signals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Value at risk and expected shortfall of each portfolio at every reset, and how often it was exceeded until the next.

    The new weights are applied to the returns of the latest dates up to the
    reset.  A missing return counts as 0.
    """
    periods = holding_periods(calendar).join(calendar.select("asof_dt", "step"), "asof_dt").checkpoint()
    weights = reset_weights(signals, periods).where("weight <> 0").checkpoint()
    resets = periods.where("is_reset").select((F.col("period") + 1).alias("period"), F.col("asof_dt").alias("reset_dt"),
                                              F.least("step", F.lit(SCENARIOS)).alias("n_scenarios"), "step")
    windows = resets.select("period", F.explode(F.sequence(F.col("step") - F.col("n_scenarios") + 1, "step")).alias("step"))
    dated = windows.join(periods.select("asof_dt", "step"), "step").select("period", "asof_dt")
    values = (inputs.join(F.broadcast(dated), "asof_dt").join(weights, ["period", "currency"])
              .groupBy("signal", "period", "asof_dt").agg(F.sum(F.col("weight") * F.col("total_return")).alias("value"))
              .groupBy("signal", "period").agg(F.collect_list("value").alias("found")))
    n = F.col("n_scenarios")
    unmoved = F.array_repeat(F.lit(0.0), (n - F.size("found")).cast("int"))
    tail = F.slice("sorted", 1, F.ceil(n / 40).cast("int"))
    measured = (values.join(F.broadcast(resets), "period").withColumn("sorted", F.array_sort(F.concat("found", unmoved)))
                .select("signal", "period", "reset_dt", "n_scenarios",
                        (-F.element_at("sorted", F.ceil(n / 100).cast("int"))).alias("var_99"),
                        (-F.aggregate(tail, F.lit(0.0), lambda total, x: total + x) / F.size(tail)).alias("shortfall_975")))
    held = (backtest(inputs, signals, calendar).join(F.broadcast(periods.select("asof_dt", "period")), "asof_dt")
            .select("signal", "period", "portfolio_return"))
    return (measured.join(held, ["signal", "period"], "left").groupBy("signal", F.col("reset_dt").alias("asof_dt"))
            .agg(F.first("n_scenarios").alias("n_scenarios"), F.first("var_99").alias("var_99"),
                 F.first("shortfall_975").alias("shortfall_975"), F.count("portfolio_return").alias("n_held"),
                 F.count_if(F.col("portfolio_return") < -F.col("var_99")).alias("n_breaches")))


def portfolio_risk_report(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Risk of each signal portfolio at every rebalance, from returns known at that time."""
    inputs, calendar = research_inputs(spark, source_dir, lake_dir)
    return portfolio_risk(inputs, signal_rows(inputs).checkpoint(), calendar)


def risk_factors(inputs: DataFrame, k: int = 3) -> DataFrame:
    """Loadings of the ``k`` leading principal components of the standardised returns, strongest first.

    A missing return counts as the currency's mean.  Currencies with few or
    constant returns are left out.  Loadings sum to 0 or more.  The model
    holds one square matrix over the currencies, however many dates there are.
    """
    value, series = F.col("total_return"), Window.partitionBy("currency")
    scores = (inputs.withColumn("n", F.count("*").over(series))
              .withColumn("varies", F.min(value).over(series) < F.max(value).over(series))
              .withColumn("z", F.try_divide(value - F.avg(value).over(series), F.stddev_samp(value).over(series)))
              .where((F.col("n") >= MIN_RETURNS) & F.col("varies")).select("asof_dt", "currency", "z").checkpoint())
    names = sorted(r[0] for r in scores.select("currency").distinct().collect())
    schema = "factor int, currency string, loading double, explained double"
    if not names:
        return inputs.sparkSession.createDataFrame([], schema)
    wide = scores.groupBy("asof_dt").pivot("currency", names).agg(F.first("z")).na.fill(0.0)
    vectors = VectorAssembler(inputCols=names, outputCol="z").transform(wide).select("z")
    model = PCA(k=min(k, len(names)), inputCol="z", outputCol="factors").fit(vectors)
    loadings, rows = model.pc.toArray(), []
    for factor, explained in enumerate(model.explainedVariance.toArray().tolist()):
        column = loadings[:, factor] * (-1 if loadings[:, factor].sum() < 0 else 1)
        rows += [(factor + 1, name, loading, explained) for name, loading in zip(names, column.tolist())]
    return inputs.sparkSession.createDataFrame(rows, schema)


def currency_risk_factors(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """The three common factors that explain most of the currencies' daily returns, with each currency's exposure."""
    return risk_factors(research_inputs(spark, source_dir, lake_dir)[0])


# DuckDB statement of the job, used by the tests as an independent check.
PORTFOLIO_RISK_SQL = SIGNAL_ROWS_SQL + "," + PORTFOLIOS_SQL + """,
res AS (SELECT DISTINCT signal, reset_dt, step FROM w JOIN cal ON asof_dt = reset_dt WHERE weight <> 0),
val AS (SELECT r.signal, r.reset_dt, c.asof_dt, coalesce(sum(w.weight * i.total_return), 0) AS v
        FROM res r JOIN cal c ON c.step BETWEEN r.step - 259 AND r.step
        JOIN w ON w.signal = r.signal AND w.reset_dt = r.reset_dt
        LEFT JOIN i ON i.asof_dt = c.asof_dt AND i.currency = w.currency GROUP BY ALL),
placed AS (SELECT *, row_number() OVER (PARTITION BY signal, reset_dt ORDER BY v) AS place,
                  count(*) OVER (PARTITION BY signal, reset_dt) AS n FROM val),
risk AS (SELECT signal, reset_dt, max(n) AS n_scenarios, -max(v) FILTER (place = ceil(n / 100)) AS var_99,
                -avg(v) FILTER (place <= ceil(n / 40)) AS shortfall_975 FROM placed GROUP BY ALL)
SELECT k.signal, k.reset_dt AS asof_dt, n_scenarios, var_99, shortfall_975, count(d.asof_dt) AS n_held,
       count(*) FILTER (p.portfolio_return < -var_99) AS n_breaches
FROM risk k LEFT JOIN days d ON d.signal = k.signal AND d.reset_dt = k.reset_dt
LEFT JOIN daily p ON p.signal = d.signal AND p.asof_dt = d.asof_dt GROUP BY ALL"""
