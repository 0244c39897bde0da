"""Physical plan checks: pushdown, pruning, no Python row UDFs, no cartesian products."""

from __future__ import annotations

import os

import pytest

from fxlake.plans import carry, fixes, readers, returns, strategy
from fxlake.plans.common import Inputs


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_reader_filters_reach_the_scan(spark, sf):
    df = readers.read_spot(spark, sf, start="2024-06-01", end="2024-06-30", ccys=["EUR", "JPY"])
    text = _formatted(df)
    assert "PushedFilters" in text
    for frag in ("EqualTo(tenor_days,0)", "GreaterThanOrEqual(asof_dt", "LessThanOrEqual(asof_dt",
                 "In(currency"):
        assert frag in text, frag
    assert "ReadSchema: struct<asof_dt:date,currency:string,tenor_days:int,UnitPerUSD:double>" in text


def test_return_job_reads_only_needed_columns(spark, sf):
    df = returns.returns_from_store(Inputs(spark, sf).rates(), Inputs(spark, sf).carry())
    text = _formatted(df)
    assert "ReadSchema: struct<asof_dt:date,currency:string,tenor_days:int,tenor:string,rate:double,UnitPerUSD:double>" in text
    assert "ReadSchema: struct<asof_dt:date,currency:string,tenor_days:int,carry:double>" in text
    assert "EqualTo(tenor_days,90)" in text and "EqualTo(tenor_days,0)" in text


def test_lake_reads_prune_partitions(spark, sf, lake_dir):
    from fxlake.plans.common import Lake, ensure_store_tables
    from fxlake.sources.lake import read_table
    from fxlake.tables import EXCHANGE_RATE
    lake = Lake(lake_dir)
    ensure_store_tables(spark, Inputs(spark, sf), lake)
    df = read_table(spark, EXCHANGE_RATE, lake.exchange_rate, start="2025-01-01", end="2025-03-31")
    text = _formatted(df)
    assert "PartitionFilters: [isnotnull(year" in text and "isnotnull(month" in text
    assert df.count() > 0


def test_return_job_shuffles_at_scale(spark, sf):
    """With broadcast joins off (as for large inputs) the return job's main path shuffles three
    times: resolving spot and carry keys, and once by currency for the prior-value window (the
    spot/carry join reuses the resolution's partitioning).  The calendar branch adds four small
    shuffles over key-only scans: two resolutions, the distinct dates and their numbering."""
    prev = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        df = returns.returns_from_store(Inputs(spark, sf).rates(), Inputs(spark, sf).carry())
        plan = _plan(df)
    finally:
        for k, v in prev.items():
            spark.conf.set(k, v)
    shuffles = [line.strip() for line in plan.split("\n") if "Exchange hashpartitioning" in line
                or "Exchange SinglePartition" in line]
    assert len([s for s in shuffles if "hashpartitioning(currency" in s]) == 1
    assert len([s for s in shuffles if "SinglePartition" in s]) == 1
    assert len(shuffles) == 7, shuffles
    assert len([s for s in shuffles if "hashpartitioning(asof_dt" in s and "currency" in s]) == 4
    assert "SortMergeJoin" in plan and "BroadcastNestedLoopJoin" not in plan


def test_backfill_month_filter_is_pushed(spark, sf):
    import datetime as dt

    from pyspark.sql import functions as F
    feed = Inputs(spark, sf).feed()
    m, nxt = dt.date(2024, 6, 1), dt.date(2024, 7, 1)
    text = _formatted(feed.where((F.col("asof_dt") >= F.lit(m)) & (F.col("asof_dt") < F.lit(nxt))))
    assert "GreaterThanOrEqual(asof_dt,2024-06-01)" in text and "LessThan(asof_dt,2024-07-01)" in text


def test_forecast_power_sorts_each_side_of_a_day_once(spark):
    signals = spark.range(9).selectExpr("current_date() AS asof_dt", "string(id) AS currency", "'carry' AS signal", "double(id) AS value")
    later = spark.range(9).selectExpr("current_date() AS asof_dt", "string(id) AS currency", "1 AS horizon", "double(-id) AS later")
    plan = strategy.forecast_power(signals, later)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 2
