"""Forward rates to standard IMM settlement dates, read off the stored tenors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.functions.dates import imm_date
from fxlake.functions.measures import annualized_carry, unit_per_usd
from fxlake.plans import sql_parts as sql
from fxlake.plans.clean import usable_rates
from fxlake.plans.common import Inputs, Lake
from fxlake.sources.lake import read_table, rebuild_table
from fxlake.tables import IMM_FORWARDS

#: IMM dates ahead of each observation date.
QUARTERS = 4


def imm_forwards(rates: DataFrame) -> DataFrame:
    """Each currency's forward rate and carry to the next IMM dates, on straight lines between its quoted tenors.

    A date's tenors are few, so they travel as one sorted list.  Dates beyond
    the longest tenor have no row, and carry is null without a spot rate.
    """
    quoted = (usable_rates(rates, ["rate"]).where("tenor_days >= 0").groupBy("asof_dt", "currency")
              .agg(F.array_sort(F.collect_list(F.struct("tenor_days", "rate"))).alias("curve")))
    ahead = F.explode(F.array(*[imm_date("asof_dt", i) for i in range(QUARTERS)])).alias("imm_dt")
    dated = (quoted.select("*", ahead).withColumn("days", F.datediff("imm_dt", "asof_dt"))
             .withColumn("below", F.try_element_at(F.filter("curve", lambda q: q["tenor_days"] <= F.col("days")), F.lit(-1)))
             .withColumn("above", F.get(F.filter("curve", lambda q: q["tenor_days"] >= F.col("days")), F.lit(0)))
             .where("below IS NOT NULL AND above IS NOT NULL"))
    share = F.try_divide(F.col("days") - F.col("below.tenor_days"), F.col("above.tenor_days") - F.col("below.tenor_days"))
    rate = F.col("below.rate") + (F.col("above.rate") - F.col("below.rate")) * F.coalesce(share, F.lit(0.0))
    spot = F.get("curve", F.lit(0))
    return (dated.withColumn("rate", rate)
            .withColumn("spot", F.when(spot["tenor_days"] == 0, unit_per_usd("currency", spot["rate"])))
            .withColumn("UnitPerUSD", unit_per_usd("currency", "rate"))
            .withColumn("carry", annualized_carry("UnitPerUSD", "spot", "days")).select(*IMM_FORWARDS.columns))


def build_imm_forwards(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Write the IMM curve as ``features/imm_forwards`` in place of an earlier build; returns the table."""
    lake = Lake.open(spark, lake_dir)
    path = lake.features("imm_forwards")
    rebuild_table(spark, imm_forwards(Inputs(spark, source_dir, lake).rates()), IMM_FORWARDS, path)
    return read_table(spark, IMM_FORWARDS, path)


# DuckDB statement of the job, used by the tests as an independent check.
IMM_FORWARDS_SQL = f"""
WITH k AS (SELECT asof_dt, currency, tenor_days, min(rate) AS rate FROM (SELECT DISTINCT * FROM rate_store)
           WHERE asof_dt IS NOT NULL AND tenor_days >= 0 GROUP BY ALL HAVING count(*) = 1),
u AS (SELECT *, CASE WHEN currency IN ('EUR', 'GBP', 'AUD', 'NZD') THEN 1 / rate ELSE rate END AS per_usd
      FROM k WHERE isfinite(rate) AND rate > 0),
d AS (SELECT asof_dt, currency, {sql.imm('asof_dt', 'o')} AS imm_dt
      FROM (SELECT DISTINCT asof_dt, currency FROM u), range(0, 4) AS t(o)),
b AS (SELECT d.asof_dt, d.currency, imm_dt, CAST(imm_dt - d.asof_dt AS INTEGER) AS days,
             max(tenor_days) FILTER (tenor_days <= imm_dt - d.asof_dt) AS low,
             min(tenor_days) FILTER (tenor_days >= imm_dt - d.asof_dt) AS high
      FROM d JOIN u USING (asof_dt, currency) GROUP BY ALL),
r AS (SELECT b.*, CASE WHEN low = high THEN l.rate ELSE l.rate + (h.rate - l.rate) * (days - low) / (high - low) END AS rate
      FROM b JOIN u l ON l.asof_dt = b.asof_dt AND l.currency = b.currency AND l.tenor_days = low
             JOIN u h ON h.asof_dt = b.asof_dt AND h.currency = b.currency AND h.tenor_days = high),
p AS (SELECT *, CASE WHEN currency IN ('EUR', 'GBP', 'AUD', 'NZD') THEN 1 / rate ELSE rate END AS UnitPerUSD FROM r)
SELECT p.asof_dt, p.currency, imm_dt, days, p.rate, UnitPerUSD, ln(UnitPerUSD / s.per_usd) * 360 / days AS carry
FROM p LEFT JOIN u s ON s.asof_dt = p.asof_dt AND s.currency = p.currency AND s.tenor_days = 0
"""
