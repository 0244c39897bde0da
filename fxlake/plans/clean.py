"""Cleaned rates: one usable rate per key, with short gaps bridged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxlake.operators.calendar import observation_calendar, with_step
from fxlake.plans.common import Inputs, Lake
from fxlake.sources.lake import read_table, rebuild_table
from fxlake.tables import CLEAN_RATES, RATE_KEYS


def usable_rates(rates: DataFrame, finite: Sequence[str] = ("rate", "UnitPerUSD")) -> DataFrame:
    """One row per key whose stored rows are identical, with finite rates above 0."""
    row = F.struct("tenor", "rate", "UnitPerUSD")
    agreed = (rates.where(F.col("asof_dt").isNotNull()).groupBy(*RATE_KEYS)
              .agg(F.min(row).alias("row"), F.max(row).alias("most")).where(F.col("row").eqNullSafe(F.col("most")))
              .select(*RATE_KEYS, "row.*"))
    # NaN is greater than infinity in Spark, so the upper bound excludes it too
    return agreed.where(" AND ".join(f"{c} > 0 AND {c} < double('infinity')" for c in finite))


def clean_rates(rates: DataFrame, max_steps: int = 5) -> DataFrame:
    """Usable rates, each repeated until the next one of its series but for ``max_steps`` calendar steps at most.

    The calendar holds every date of ``rates``.  ``source_dt`` is the date that a row's rate was quoted for.
    """
    if max_steps < 0:
        raise ValueError("max_steps must not be negative")
    calendar = observation_calendar(rates)
    series = Window.partitionBy("currency", "tenor_days").orderBy("step")
    last = F.least(F.col("step") + max_steps, F.lead("step").over(series) - 1)
    held = (with_step(usable_rates(rates), calendar).withColumn("last", last)
            .select(F.explode(F.sequence("step", "last")).alias("step"), F.col("asof_dt").alias("source_dt"),
                    "currency", "tenor_days", "tenor", "rate", "UnitPerUSD"))
    return held.join(F.broadcast(calendar.select("step", "asof_dt")), "step").select(*CLEAN_RATES.columns)


def build_clean_rates(spark: SparkSession, source_dir: str, max_steps: int = 5, lake_dir: str | None = None) -> DataFrame:
    """Write the cleaned rates as ``processed/clean_rates`` in place of an earlier build; returns the table."""
    lake = Lake.open(spark, lake_dir)
    path = lake.processed("clean_rates")
    rebuild_table(spark, clean_rates(Inputs(spark, source_dir, lake).rates(), max_steps), CLEAN_RATES, path)
    return read_table(spark, CLEAN_RATES, path)


# DuckDB statement of the job, used by the tests as an independent check.
CLEAN_RATES_SQL = """
WITH cal AS (SELECT asof_dt, row_number() OVER (ORDER BY asof_dt) AS step
             FROM (SELECT DISTINCT asof_dt FROM rate_store WHERE asof_dt IS NOT NULL)),
k AS (SELECT asof_dt, currency, tenor_days, min(tenor) AS tenor, min(rate) AS rate, min(UnitPerUSD) AS UnitPerUSD
      FROM (SELECT DISTINCT * FROM rate_store) GROUP BY asof_dt, currency, tenor_days HAVING count(*) = 1),
u AS (SELECT k.*, cal.step FROM k JOIN cal USING (asof_dt)
      WHERE isfinite(rate) AND rate > 0 AND isfinite(UnitPerUSD) AND UnitPerUSD > 0)
SELECT cal.asof_dt, currency, tenor_days, tenor, rate, UnitPerUSD, u.asof_dt AS source_dt
FROM cal JOIN u ON u.step BETWEEN cal.step - 5 AND cal.step
QUALIFY row_number() OVER (PARTITION BY cal.asof_dt, currency, tenor_days ORDER BY u.step DESC) = 1
"""
