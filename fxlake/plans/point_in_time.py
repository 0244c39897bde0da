"""Returns as they could be computed on the day itself, beside the final ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxlake.functions.dates import utc_date
from fxlake.functions.measures import annualized_carry, forward_rate, nan_to_null, return_columns, unit_per_usd
from fxlake.operators.calendar import observation_calendar, with_prior
from fxlake.plans import sql_parts as sql
from fxlake.plans.common import Inputs, tenor_params
from fxlake.sources.feed import FEED_ORDER, stageable


def known_and_final_returns(feed: DataFrame, tenor: str = "3M") -> DataFrame:
    """``known_return`` and ``final_return`` per date and currency with at least one of them.

    The known one uses only records that arrived by the end of the date (UTC),
    for the prior date as well.  One aggregation of the feed finds the latest
    quotes as seen in the end, on their own date, and on the next calendar date.
    """
    days, trading = tenor_params(tenor)
    quotes = stageable(feed).where(F.col("tenor").isin("SPOT", tenor))
    both = quotes.groupBy("asof_dt", "currency").agg(F.count_distinct("tenor").alias("n")).where("n = 2")
    calendar = observation_calendar(both).withColumn("next_dt", F.lead("asof_dt").over(Window.orderBy("asof_dt")))
    arrived = utc_date("received_at")
    seen = {"final": F.lit(True), "same": arrived <= F.col("asof_dt"), "next": arrived <= F.col("next_dt")}

    def latest(label: str, in_time: Column) -> Column:
        return F.max_by("quote", F.when((F.col("tenor") == label) & in_time, F.struct(*FEED_ORDER)))

    latest_quotes = (quotes.join(F.broadcast(calendar), "asof_dt").groupBy("asof_dt", "step", "currency")
                     .agg(*[latest(label, in_time).alias(f"{name}_{part}") for name, in_time in seen.items()
                            for label, part in (("SPOT", "quote"), (tenor, "points"))]))
    columns = {}
    for name in seen:
        spot = unit_per_usd("currency", f"{name}_quote")
        forward = unit_per_usd("currency", forward_rate(f"{name}_quote", f"{name}_points"))
        columns |= {f"{name}_spot": spot, f"{name}_carry": annualized_carry(forward, spot, days)}
    panel = latest_quotes.select("asof_dt", "step", "currency", *[c.alias(name) for name, c in columns.items()])
    paired = with_prior(panel, ["final_spot", "final_carry", "next_spot", "next_carry"], 1)

    def total(before: str, now: str) -> Column:
        measures = return_columns(f"{before}_spot_prev", f"{now}_spot", f"{before}_carry_prev", f"{now}_carry",
                                  1, trading, days / 360.0)
        return nan_to_null(measures["total_return"])

    return (paired.select("asof_dt", "currency", total("next", "same").alias("known_return"),
                          total("final", "final").alias("final_return"))
            .where("known_return IS NOT NULL OR final_return IS NOT NULL"))


def point_in_time_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily 3M total returns as known on the day and as corrected since, from the vendor feed."""
    return known_and_final_returns(Inputs(spark, source_dir).feed())


# DuckDB statement of the job, used by the tests as an independent check.
POINT_IN_TIME_SQL = "WITH " + sql.FEED_WINNERS + f""",
cal AS (SELECT asof_dt, lag(asof_dt) OVER (ORDER BY asof_dt) AS prev_dt FROM (
          SELECT DISTINCT s.asof_dt FROM win s JOIN win f USING (asof_dt, currency)
          WHERE s.tenor = 'SPOT' AND f.tenor = '3M')),
views AS (SELECT asof_dt AS view_dt, asof_dt AS quoted_dt, 1 AS now FROM cal
          UNION ALL SELECT asof_dt, prev_dt, 0 FROM cal WHERE prev_dt IS NOT NULL),
seen AS (SELECT k.known, v.view_dt, v.now, r.currency, r.tenor, {sql.num('r.quote')} AS quote
         FROM views v JOIN valid r ON r.asof_dt = v.quoted_dt CROSS JOIN (VALUES (TRUE), (FALSE)) k(known)
         WHERE NOT k.known OR r.received_at < CAST(v.view_dt + 1 AS TIMESTAMP)
         QUALIFY row_number() OVER (PARTITION BY k.known, v.view_dt, v.now, r.currency, r.tenor
                                    ORDER BY r.received_at DESC, r.quote_id DESC) = 1),
rates AS (SELECT known, view_dt, now, currency, 0 AS fwd, quote AS rate FROM seen WHERE tenor = 'SPOT'
          UNION ALL
          SELECT s.known, s.view_dt, s.now, s.currency, 1, s.quote + f.quote
          FROM seen s JOIN seen f USING (known, view_dt, now, currency) WHERE s.tenor = 'SPOT' AND f.tenor = '3M'),
usd AS (SELECT known, view_dt, now, currency, fwd, {sql.PER_USD} AS usd FROM rates),
x AS (SELECT known, view_dt, now, currency, s.usd AS spot,
             CASE WHEN f.usd / s.usd > 0 THEN ln(f.usd / s.usd) * 4 END AS carry
      FROM usd s JOIN usd f USING (known, view_dt, now, currency) WHERE s.fwd = 0 AND f.fwd = 1),
r AS (SELECT b.known, b.view_dt, b.currency,
             a.spot / b.spot - exp(b.carry * 0.25 * 64 / 65 - a.carry * 0.25) AS total_return
      FROM x b JOIN x a USING (known, view_dt, currency) WHERE b.now = 1 AND a.now = 0)
SELECT view_dt AS asof_dt, currency, max(total_return) FILTER (known) AS known_return,
       max(total_return) FILTER (NOT known) AS final_return
FROM r WHERE total_return IS NOT NULL GROUP BY view_dt, currency
"""
