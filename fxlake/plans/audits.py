"""Data-quality audits of the stored rate table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxlake.functions.measures import nan_to_null
from fxlake.operators.calendar import observation_calendar, with_prior, with_step
from fxlake.operators.keys import unique_valid
from fxlake.plans import sql_parts as sql
from fxlake.plans.common import Inputs
from fxlake.sources.store import spot_panel
from fxlake.tables import RATE_KEYS


def duplicate_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored rate keys held by more than one row, and whether the copies agree.

    Copies are compared as ``(tenor, rate, UnitPerUSD)`` triples, where NULL
    equals NULL and NaN equals NaN.
    """
    rates = Inputs(spark, source_dir).rates()
    r = nan_to_null("rate")
    agg = rates.groupBy(*RATE_KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct("tenor", "rate", "UnitPerUSD")).alias("n_distinct"),
        F.min(r).alias("min_rate"),
        F.max(r).alias("max_rate"),
    )
    return agg.where(F.col("n_rows") >= 2)


def panel_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar dates inside a currency's spot span with no usable spot.

    ``kind`` is 'missing' when the currency has no spot row that date and
    'empty' when its rows hold only NULL or NaN.  Missing dates are generated
    only from the gaps between a currency's consecutive rows, so the work
    follows the size of the panel and of the result.
    """
    rates = Inputs(spark, source_dir).rates().where((F.col("tenor_days") == 0) & F.col("asof_dt").isNotNull())
    present = rates.groupBy("currency", "asof_dt").agg(
        F.max(nan_to_null("rate").isNotNull().cast("int")).alias("has_value"))
    cal = observation_calendar(present, 1)
    stepped = with_step(present, cal)
    empty = stepped.where(F.col("has_value") == 0).select("currency", "asof_dt", F.lit("empty").alias("kind"))
    w = Window.partitionBy("currency").orderBy("step")
    gaps = (stepped.select("currency", "step", F.lag("step").over(w).alias("prev_step"))
            .where(F.col("step") - F.col("prev_step") > 1)
            .select("currency", F.explode(F.sequence(F.col("prev_step") + 1, F.col("step") - 1)).alias("step")))
    missing = gaps.join(F.broadcast(cal.select("step", "asof_dt")), "step").select(
        "currency", "asof_dt", F.lit("missing").alias("kind"))
    return empty.unionByName(missing)


def stale_quote_runs(spark: SparkSession, source_dir: str, min_len: int = 5) -> DataFrame:
    """Runs of at least ``min_len`` consecutive observations with an unchanged spot rate."""
    rates = Inputs(spark, source_dir).rates().where((F.col("tenor_days") == 0) & F.col("asof_dt").isNotNull())
    series = unique_valid(rates, ["currency", "asof_dt"], "rate")
    w = Window.partitionBy("currency").orderBy("asof_dt")
    prev = F.lag("rate").over(w)
    flagged = series.withColumn("_new", F.when(prev.isNull() | (prev != F.col("rate")), 1).otherwise(0))
    runs = flagged.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (runs.groupBy("currency", "_run")
            .agg(F.min("asof_dt").alias("start_dt"), F.max("asof_dt").alias("end_dt"),
                 F.count(F.lit(1)).cast("int").alias("run_len"), F.first("rate").alias("rate"))
            .where(F.col("run_len") >= min_len)
            .select("currency", "start_dt", "end_dt", "run_len", "rate"))


def spot_jump_outliers(spark: SparkSession, source_dir: str, threshold: float = 0.1) -> DataFrame:
    """Daily spot moves beyond ``threshold`` on the shared calendar of spot dates."""
    spot = spot_panel(Inputs(spark, source_dir).rates())
    stepped = with_step(spot, observation_calendar(spot, 1))
    joined = with_prior(stepped, ["spot"], 1)
    move = F.try_divide(F.col("spot_prev"), F.col("spot")) - 1
    ok = (F.col("spot") > 0) & (F.col("spot_prev") > 0)
    return (joined.where(ok).select("asof_dt", "currency", F.col("spot_prev").alias("prev_spot"), "spot",
                                    move.alias("move"))
            .where(F.abs(F.col("move")) > F.lit(threshold)))


# DuckDB statements of the audits, used by the tests as independent checks.
DUPLICATE_KEYS_SQL = f"""
SELECT asof_dt, currency, tenor_days, count(*) AS n_rows,
       count(DISTINCT (tenor, rate, UnitPerUSD)) AS n_distinct,
       min({sql.num('rate')}) AS min_rate, max({sql.num('rate')}) AS max_rate
FROM rate_store GROUP BY asof_dt, currency, tenor_days HAVING count(*) >= 2
"""

SPOT_JUMPS_SQL = f"""
WITH s AS ({sql.resolved('rate_store', 'UnitPerUSD', 'tenor_days = 0')}),
cal AS (SELECT asof_dt, row_number() OVER (ORDER BY asof_dt) AS step FROM (SELECT DISTINCT asof_dt FROM s)),
p AS (SELECT s.*, cal.step FROM s JOIN cal USING (asof_dt)),
j AS (SELECT c.asof_dt, c.currency, o.val AS prev_spot, c.val AS spot, o.val / c.val - 1 AS move
      FROM p c JOIN p o ON o.currency = c.currency AND o.step = c.step - 1 WHERE c.val > 0 AND o.val > 0)
SELECT * FROM j WHERE abs(move) > 0.1
"""

STALE_RUNS_SQL = f"""
WITH v AS (SELECT currency, asof_dt, {sql.num('rate')} AS r FROM rate_store WHERE tenor_days = 0 AND asof_dt IS NOT NULL),
u AS (SELECT currency, asof_dt, min(r) AS rate FROM v WHERE r IS NOT NULL GROUP BY currency, asof_dt
      HAVING min(r) = max(r)),
f AS (SELECT *, CASE WHEN lag(rate) OVER w IS NULL OR lag(rate) OVER w <> rate THEN 1 ELSE 0 END AS new_run
      FROM u WINDOW w AS (PARTITION BY currency ORDER BY asof_dt)),
g AS (SELECT *, sum(new_run) OVER (PARTITION BY currency ORDER BY asof_dt ROWS UNBOUNDED PRECEDING) AS run FROM f)
SELECT currency, min(asof_dt) AS start_dt, max(asof_dt) AS end_dt, CAST(count(*) AS INTEGER) AS run_len,
       min(rate) AS rate FROM g GROUP BY currency, run HAVING count(*) >= 5
"""

PANEL_GAPS_SQL = f"""
WITH s AS (SELECT currency, asof_dt, max(CASE WHEN {sql.num('rate')} IS NOT NULL THEN 1 ELSE 0 END) AS has_value
           FROM rate_store WHERE tenor_days = 0 AND asof_dt IS NOT NULL GROUP BY currency, asof_dt),
cal AS (SELECT DISTINCT asof_dt FROM s),
span AS (SELECT currency, min(asof_dt) AS lo, max(asof_dt) AS hi FROM s GROUP BY currency),
grid AS (SELECT span.currency, cal.asof_dt FROM span JOIN cal ON cal.asof_dt BETWEEN span.lo AND span.hi)
SELECT g.currency, g.asof_dt, CASE WHEN s.currency IS NULL THEN 'missing' ELSE 'empty' END AS kind
FROM grid g LEFT JOIN s USING (currency, asof_dt) WHERE s.currency IS NULL OR s.has_value = 0
"""
