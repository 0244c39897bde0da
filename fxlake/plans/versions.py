"""The revision history of the rates: every rate as it was known at any past moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxlake.functions.measures import nan_to_null, unit_per_usd
from fxlake.operators.keys import keep_last
from fxlake.plans.common import Inputs, Lake
from fxlake.plans.feed import tenor_days_of
from fxlake.sources.feed import stageable
from fxlake.sources.lake import read_table, rebuild_table
from fxlake.tables import RATE_VERSIONS, SPOT_TENOR

_DAY = ["asof_dt", "currency"]


def rate_versions(feed: DataFrame) -> DataFrame:
    """One row per rate and stretch of time in which it stays the same, from the feed's records in order of arrival.

    A forward changes with its points and with its date's spot, so spot
    records also count as events of every forward of the same date.  Copies
    and records that change nothing add no row.
    """
    quoted = F.struct(nan_to_null("quote").alias("quote"))
    events = (keep_last(stageable(feed).select("quote_id", *_DAY, "tenor", "quote", "received_at"),
                        [*_DAY, "tenor", "received_at"], ["quote_id"])
              .select(*_DAY, "tenor", "received_at", quoted.alias("known")))
    spot = events.where("tenor = 'SPOT'").drop("tenor")
    points = events.where("tenor <> 'SPOT'")
    moved = (points.select(*_DAY, "tenor").distinct()
             .join(spot.withColumnRenamed("known", "spot"), _DAY))
    series = [*_DAY, "tenor"]
    so_far = Window.partitionBy(*series).orderBy("received_at")
    forwards = (points.withColumnRenamed("known", "points").unionByName(moved, allowMissingColumns=True)
                .groupBy(*series, "received_at").agg(F.max("points").alias("points"), F.max("spot").alias("spot"))
                .withColumn("points", F.last("points", ignorenulls=True).over(so_far))
                .withColumn("spot", F.last("spot", ignorenulls=True).over(so_far)).where("points IS NOT NULL")
                .select(*_DAY, tenor_days_of("tenor").cast("int").alias("tenor_days"), "tenor", "received_at",
                        (F.col("spot.quote") + F.col("points.quote")).alias("rate")))
    spots = spot.select(*_DAY, F.lit(0).alias("tenor_days"), F.lit(SPOT_TENOR).alias("tenor"), "received_at",
                        F.col("known.quote").alias("rate"))
    in_turn = Window.partitionBy(*_DAY, "tenor_days").orderBy("received_at")
    changed = F.lag(F.struct("rate")).over(in_turn).isNull() | ~F.lag("rate").over(in_turn).eqNullSafe(F.col("rate"))
    return (spots.unionByName(forwards).withColumn("changed", changed).where("changed")
            .select(*_DAY, "tenor_days", "tenor", "rate", unit_per_usd("currency", "rate").alias("UnitPerUSD"),
                    F.col("received_at").alias("valid_from"), F.lead("received_at").over(in_turn).alias("valid_to")))


def build_rate_versions(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Write the history as ``processed/rate_versions`` in place of an earlier build; returns the table."""
    lake = Lake.open(spark, lake_dir)
    path = lake.processed("rate_versions")
    rebuild_table(spark, rate_versions(Inputs(spark, source_dir).feed()), RATE_VERSIONS, path)
    return read_table(spark, RATE_VERSIONS, path)


# DuckDB statement of the job, used by the tests as an independent check.
RATE_VERSIONS_SQL = """
WITH w AS (SELECT asof_dt, currency, tenor, received_at, CASE WHEN NOT isnan(quote) THEN quote END AS quote FROM quote_feed
           WHERE asof_dt IS NOT NULL AND regexp_full_match(currency, '[A-Z]{3}') AND tenor IN ('SPOT', '1M', '3M', '6M', '1Y')
           QUALIFY row_number() OVER (PARTITION BY asof_dt, currency, tenor, received_at ORDER BY quote_id DESC) = 1),
s AS (SELECT * FROM w WHERE tenor = 'SPOT'),
f AS (SELECT * FROM w WHERE tenor <> 'SPOT'),
t AS (SELECT asof_dt, currency, tenor, received_at FROM f
      UNION SELECT s.asof_dt, s.currency, f.tenor, s.received_at
            FROM s JOIN (SELECT DISTINCT asof_dt, currency, tenor FROM f) f USING (asof_dt, currency)),
k AS (SELECT t.*, f.quote AS points FROM t ASOF JOIN f ON t.asof_dt = f.asof_dt AND t.currency = f.currency
        AND t.tenor = f.tenor AND t.received_at >= f.received_at),
r AS (SELECT k.asof_dt, k.currency, CASE k.tenor WHEN '1M' THEN 30 WHEN '3M' THEN 90 WHEN '6M' THEN 180 ELSE 360 END AS tenor_days,
             k.tenor, s.quote + points AS rate, k.received_at
      FROM k ASOF LEFT JOIN s ON k.asof_dt = s.asof_dt AND k.currency = s.currency AND k.received_at >= s.received_at
      UNION ALL SELECT asof_dt, currency, 0, 'spot', quote, received_at FROM s),
c AS (SELECT * FROM r WINDOW k AS (PARTITION BY asof_dt, currency, tenor_days ORDER BY received_at)
      QUALIFY row_number() OVER k = 1 OR lag(rate) OVER k IS DISTINCT FROM rate)
SELECT asof_dt, currency, tenor_days, tenor, rate,
       CASE WHEN rate <> 0 THEN CASE WHEN currency IN ('EUR', 'GBP', 'AUD', 'NZD') THEN 1 / rate ELSE rate END END AS UnitPerUSD,
       received_at AT TIME ZONE 'UTC' AS valid_from,
       lead(received_at) OVER (PARTITION BY asof_dt, currency, tenor_days ORDER BY received_at) AT TIME ZONE 'UTC' AS valid_to
FROM c
"""
