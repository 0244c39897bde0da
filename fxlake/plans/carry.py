"""Annualised carry from stored rates, and the carry tables and signals built on it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxlake.functions.measures import annualized_carry, nan_to_null
from fxlake.plans import sql_parts as sql
from fxlake.operators.keys import resolve_unique, unique_valid
from fxlake.operators.panel import currency_filter, date_filter, tenor_filter
from fxlake.plans.common import Inputs, Lake, lake_carry
from fxlake.sources.lake import upsert
from fxlake.sources.store import resolved_rate
from fxlake.tables import FX_CARRY, RATE_KEYS


def carry_rows(
    rates: DataFrame,
    tenor_days: int | Sequence[int] | None = (90,),
    start: date | str | None = None,
    end: date | str | None = None,
    ccys: Sequence[str] | None = None,
) -> DataFrame:
    """``(asof_dt, currency, tenor_days, carry)``: one row per forward key.

    Both rates are units per dollar; a forward with no spot row is kept with
    a NULL carry.  ``tenor_days=None`` means every forward tenor present.
    """
    fwd = resolved_rate(rates, tenor_days, "UnitPerUSD", "forward", start, end, ccys)
    spot = resolved_rate(rates, 0, "UnitPerUSD", "spot", start, end, ccys).drop("tenor_days")
    return (fwd.join(spot, ["asof_dt", "currency"], "left")
            .select("asof_dt", "currency", "tenor_days",
                    annualized_carry("forward", "spot", "tenor_days").alias("carry")))


def build_carry_table(spark: SparkSession, source_dir: str, tenor_days: int | Sequence[int] | None = (90,),
                      start=None, end=None, ccys=None, lake_dir: str | None = None) -> DataFrame:
    """Compute carry from the stored rates and upsert it into ``fx_carry``.

    Rates come from the lake once it holds them.  Rows with a NULL carry are
    written too.  Returns the stored rows of the requested slice.
    """
    lake = Lake.open(spark, lake_dir)
    rows = carry_rows(Inputs(spark, source_dir, lake).rates(), tenor_days, start, end, ccys)
    upsert(spark, rows, FX_CARRY, lake.fx_carry, unique=True)
    return lake_carry(spark, lake).where(date_filter(start, end) & currency_filter(ccys) & tenor_filter(tenor_days))


def carry_all_tenors(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """The carry curve: every forward tenor stored, each row keeping its own tenor."""
    return build_carry_table(spark, source_dir, tenor_days=None, lake_dir=lake_dir)


def carry_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forward keys of the stored rates with no stored carry row yet."""
    inp = Inputs(spark, source_dir)
    fwd_keys = inp.rates().where(F.col("asof_dt").isNotNull() & (F.col("tenor_days") > 0)).select(*RATE_KEYS)
    carry_keys = inp.carry().select(*RATE_KEYS)
    return fwd_keys.join(carry_keys, list(RATE_KEYS), "left_anti").distinct()


def carry_consistency_check(spark: SparkSession, source_dir: str, tol: float = 1e-6) -> DataFrame:
    """Stored carries that disagree with carry recomputed from the stored rates.

    A key with several stored values is compared once per distinct value.
    """
    inp = Inputs(spark, source_dir)
    recomputed = carry_rows(inp.rates(), None).withColumnRenamed("carry", "recomputed")
    stored = inp.carry().select(*RATE_KEYS, nan_to_null("carry").alias("stored")).distinct()
    j = stored.join(recomputed, list(RATE_KEYS), "inner")
    s, r = F.col("stored"), F.col("recomputed")
    one_null = s.isNull() != r.isNull()
    return (j.where(one_null | (F.abs(s - r) > F.lit(tol)))
            .select("asof_dt", "currency", "tenor_days", "stored", "recomputed"))


def carry_curve_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored carry at 1M, 3M, 6M and 1Y side by side, with the 1Y-1M slope.

    A cell is NULL if the tenor is absent, its carry is NULL or NaN, or its
    rows disagree.  Computed as one aggregation per ``(asof_dt, currency)``.
    """
    carry = Inputs(spark, source_dir).carry()
    per_key = resolve_unique(carry, list(RATE_KEYS), "carry")
    cols = {"c1m": 30, "c3m": 90, "c6m": 180, "c1y": 360}
    wide = per_key.groupBy("asof_dt", "currency").agg(
        *[F.max(F.when(F.col("tenor_days") == d, F.col("carry"))).alias(name) for name, d in cols.items()])
    return wide.withColumn("slope", F.col("c1y") - F.col("c1m"))


def ranked_carry(carry: DataFrame, tenor_days: int = 90) -> DataFrame:
    """Cross-sectional carry ranks per date (highest carry is rank 1)."""
    rows = unique_valid(carry.where(F.col("tenor_days") == tenor_days), ["asof_dt", "currency"], "carry")
    by_date = Window.partitionBy("asof_dt")
    ranked = rows.select(
        "asof_dt", "currency", "carry",
        F.rank().over(by_date.orderBy(F.desc("carry"))).cast("int").alias("rank_desc"),
        F.count(F.lit(1)).over(by_date).alias("n_ccy"),
    )
    pct = F.when(F.col("n_ccy") == 1, F.lit(0.0)).otherwise(
        (F.col("rank_desc") - 1).cast("double") / (F.col("n_ccy") - 1).cast("double"))
    return ranked.withColumn("pct", pct)


def carry_rank_by_date(spark: SparkSession, source_dir: str, tenor_days: int = 90) -> DataFrame:
    """Rank currencies by stored 3M carry on each date: the input to carry signals."""
    return ranked_carry(Inputs(spark, source_dir).carry(), tenor_days)


def carry_spread_by_date(spark: SparkSession, source_dir: str, k: int = 3, tenor_days: int = 90) -> DataFrame:
    """Average carry of the ``k`` highest minus the ``k`` lowest currencies, per date."""
    if k < 1:
        raise ValueError("k must be at least 1")
    rows = ranked_carry(Inputs(spark, source_dir).carry(), tenor_days)
    by_date = Window.partitionBy("asof_dt")
    pos = rows.select(
        "asof_dt", "carry", "n_ccy",
        F.row_number().over(by_date.orderBy(F.desc("carry"))).alias("hi_pos"),
        F.row_number().over(by_date.orderBy(F.asc("carry"))).alias("lo_pos"),
    )
    agg = pos.where(F.col("n_ccy") >= 2 * k).groupBy("asof_dt").agg(
        F.first("n_ccy").alias("n_ccy"),
        F.avg(F.when(F.col("hi_pos") <= k, F.col("carry"))).alias("top_avg"),
        F.avg(F.when(F.col("lo_pos") <= k, F.col("carry"))).alias("bottom_avg"),
    )
    return agg.withColumn("spread", F.col("top_avg") - F.col("bottom_avg"))


def approx_median_carry(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median stored carry across currencies per date and tenor."""
    carry = Inputs(spark, source_dir).carry()
    v = nan_to_null("carry")
    return (carry.where(v.isNotNull()).groupBy("asof_dt", "tenor_days")
            .agg(F.count(F.lit(1)).alias("n_obs"),
                 F.percentile_approx(v, 0.5, accuracy).alias("median_carry")))


def implied_points_from_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forward points (forward minus spot, market convention) implied by the stored rates."""
    rates = Inputs(spark, source_dir).rates()
    fwd = resolved_rate(rates, None, "rate", "forward_rate")
    spot = resolved_rate(rates, 0, "rate", "spot_rate").drop("tenor_days")
    return (fwd.join(spot, ["asof_dt", "currency"], "left")
            .select("asof_dt", "currency", "tenor_days", "spot_rate", "forward_rate",
                    (F.col("forward_rate") - F.col("spot_rate")).alias("points")))



# DuckDB statements of the carry jobs, used by the tests as independent checks.
def _carry_sql(tenor_where: str) -> str:
    return (f"WITH r AS ({sql.resolved('rate_store', 'UnitPerUSD')}), "
            f"f AS (SELECT * FROM r WHERE {tenor_where}), s AS (SELECT asof_dt, currency, val AS spot FROM r "
            f"WHERE tenor_days = 0) "
            f"SELECT f.asof_dt, f.currency, f.tenor_days, CASE WHEN s.spot <> 0 AND f.val / s.spot > 0 "
            f"THEN ln(f.val / s.spot) * (360.0 / f.tenor_days) END AS carry "
            f"FROM f LEFT JOIN s USING (asof_dt, currency)")


CARRY_3M_SQL = _carry_sql("tenor_days = 90")
CARRY_ALL_TENORS_SQL = _carry_sql("tenor_days > 0")

CARRY_BACKLOG_SQL = """
SELECT DISTINCT asof_dt, currency, tenor_days FROM rate_store r
WHERE asof_dt IS NOT NULL AND tenor_days > 0
  AND NOT EXISTS (SELECT 1 FROM carry_store c WHERE c.asof_dt = r.asof_dt AND c.currency = r.currency
                  AND c.tenor_days = r.tenor_days)
"""

CARRY_CURVE_WIDE_SQL = f"""
WITH k AS ({sql.resolved('carry_store', 'carry')})
SELECT asof_dt, currency,
       max(CASE WHEN tenor_days = 30 THEN val END) AS c1m, max(CASE WHEN tenor_days = 90 THEN val END) AS c3m,
       max(CASE WHEN tenor_days = 180 THEN val END) AS c6m, max(CASE WHEN tenor_days = 360 THEN val END) AS c1y,
       max(CASE WHEN tenor_days = 360 THEN val END) - max(CASE WHEN tenor_days = 30 THEN val END) AS slope
FROM k GROUP BY asof_dt, currency
"""

_RANKED = f"""
WITH v AS (SELECT asof_dt, currency, {sql.num('carry')} AS c FROM carry_store WHERE tenor_days = 90),
u AS (SELECT asof_dt, currency, min(c) AS carry FROM v WHERE c IS NOT NULL GROUP BY asof_dt, currency
      HAVING min(c) = max(c)),
ranked AS (SELECT asof_dt, currency, carry,
                  CAST(rank() OVER (PARTITION BY asof_dt ORDER BY carry DESC) AS INTEGER) AS rank_desc,
                  count(*) OVER (PARTITION BY asof_dt) AS n_ccy FROM u)"""

CARRY_RANK_SQL = _RANKED + """
SELECT asof_dt, currency, carry, rank_desc, n_ccy,
       CASE WHEN n_ccy = 1 THEN 0.0 ELSE CAST(rank_desc - 1 AS DOUBLE) / CAST(n_ccy - 1 AS DOUBLE) END AS pct
FROM ranked
"""

CARRY_SPREAD_SQL = _RANKED + """,
pos AS (SELECT *, row_number() OVER (PARTITION BY asof_dt ORDER BY carry DESC) AS hi,
               row_number() OVER (PARTITION BY asof_dt ORDER BY carry ASC) AS lo FROM ranked)
SELECT asof_dt, max(n_ccy) AS n_ccy, avg(CASE WHEN hi <= 3 THEN carry END) AS top_avg,
       avg(CASE WHEN lo <= 3 THEN carry END) AS bottom_avg,
       avg(CASE WHEN hi <= 3 THEN carry END) - avg(CASE WHEN lo <= 3 THEN carry END) AS spread
FROM pos WHERE n_ccy >= 6 GROUP BY asof_dt
"""

IMPLIED_POINTS_SQL = f"""
WITH r AS ({sql.resolved('rate_store', 'rate')})
SELECT f.asof_dt, f.currency, f.tenor_days, s.val AS spot_rate, f.val AS forward_rate, f.val - s.val AS points
FROM (SELECT * FROM r WHERE tenor_days > 0) f
LEFT JOIN (SELECT * FROM r WHERE tenor_days = 0) s USING (asof_dt, currency)
"""

CARRY_CONSISTENCY_SQL = f"""
WITH rec AS ({_carry_sql('tenor_days > 0')}),
st AS (SELECT DISTINCT asof_dt, currency, tenor_days, {sql.num('carry')} AS stored FROM carry_store)
SELECT st.asof_dt, st.currency, st.tenor_days, st.stored, rec.carry AS recomputed
FROM st JOIN rec USING (asof_dt, currency, tenor_days)
WHERE (st.stored IS NULL) <> (rec.carry IS NULL) OR abs(st.stored - rec.carry) > 1e-6
"""
