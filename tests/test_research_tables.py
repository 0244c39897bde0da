"""Cleaned rates, signals and point-in-time returns on small tables made up for these tests."""

from __future__ import annotations

import datetime as dt
import math

from fxlake.plans.clean import clean_rates
from fxlake.plans.point_in_time import known_and_final_returns
from fxlake.plans.signals import backtest, signal_rows
from fxlake.sources.lake import read_table, rebuild_table
from fxlake.tables import CLEAN_RATES, EXCHANGE_RATE_SCHEMA, QUOTE_FEED_SCHEMA

DAYS = [dt.date(2024, 1, 29) + dt.timedelta(days=i) for i in range(8)]


def _rate(day: int, currency: str, rate: float | None, per_usd: float | None = None):
    return DAYS[day], currency, 0, "spot", rate, rate if per_usd is None else per_usd


def test_gaps_are_bridged_from_earlier_dates_only(spark):
    rows = [_rate(i, "CAD", 1.0 + i) for i in range(8)]
    rows += [_rate(1, "JPY", 150.0), _rate(1, "JPY", 150.0), _rate(2, "JPY", math.nan), _rate(3, "JPY", 1.0),
             _rate(3, "JPY", 2.0), _rate(4, "JPY", 0.0), _rate(5, "JPY", math.inf), _rate(6, "JPY", None)]
    got = clean_rates(spark.createDataFrame(rows, EXCHANGE_RATE_SCHEMA), max_steps=2).where("currency = 'JPY'").collect()
    assert sorted((r.asof_dt, r.rate, r.source_dt) for r in got) == [(DAYS[i], 150.0, DAYS[1]) for i in (1, 2, 3)]


def test_a_rebuilt_table_holds_only_the_new_rows(spark, lake_dir):
    rates = spark.createDataFrame([_rate(i, c, 2.0) for i in range(3) for c in ("CAD", "JPY")], EXCHANGE_RATE_SCHEMA)
    for rows in (rates, rates.where("currency = 'CAD'")):
        rebuild_table(spark, clean_rates(rows), CLEAN_RATES, f"{lake_dir}/clean")
    assert {r.currency for r in read_table(spark, CLEAN_RATES, f"{lake_dir}/clean").collect()} == {"CAD"}


def test_backtest_weights_turn_over_at_month_ends(spark):
    schema = "asof_dt date, currency string, carry double, total_return double"
    rows = [(day, "CAD", 0.03, 0.01) for day in DAYS] + [(day, "JPY", 0.01, 0.02) for day in DAYS[:5]]
    inputs = spark.createDataFrame(rows, schema)
    scores = {(r.asof_dt, r.currency): r.zscore for r in signal_rows(inputs).collect()}
    assert math.isclose(scores[DAYS[0], "CAD"], math.sqrt(0.5)) and scores[DAYS[7], "CAD"] is None
    got = sorted(backtest(inputs, signal_rows(inputs), inputs.select("asof_dt").distinct().selectExpr("asof_dt")).collect(),
                 key=lambda r: r.asof_dt)
    # the reset is on 31 January: half long CAD, half short JPY, whose returns end on 2 February
    assert [(r.signal, r.asof_dt) for r in got] == [("carry", day) for day in DAYS[3:]]
    assert [round(r.portfolio_return, 12) for r in got] == [-0.005, -0.005, 0.005, 0.005, 0.005]
    assert [round(r.turnover, 12) for r in got] == [1.0, 0, 0, 0, 0]
    assert math.isclose(got[1].drawdown, 0.995 ** 2 - 1)


def test_later_corrections_change_only_the_final_return(spark):
    def quote(i, day, tenor, value, received):
        return i, DAYS[day], "CAD", tenor, value, dt.datetime.combine(DAYS[received], dt.time(21)), None

    rows = [quote(1, 0, "SPOT", 1.30, 0), quote(2, 0, "3M", 0.0, 0), quote(3, 1, "SPOT", 1.25, 1), quote(4, 1, "3M", 0.0, 1),
            quote(5, 0, "SPOT", 1.40, 1), quote(6, 1, "SPOT", 1.20, 2)]
    got = known_and_final_returns(spark.createDataFrame(rows, QUOTE_FEED_SCHEMA)).collect()
    assert [(r.asof_dt, round(r.known_return, 9), round(r.final_return, 9)) for r in got] == \
        [(DAYS[1], round(1.40 / 1.25 - 1, 9), round(1.40 / 1.20 - 1, 9))]
