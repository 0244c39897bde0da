"""Restart, resume and refresh properties of the writing jobs."""

from __future__ import annotations

import os
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import diff, duck
from fxlake.plans import carry as carry_plans
from fxlake.plans import fixes, refresh, returns
from fxlake.plans.common import Inputs, Lake, lake_returns
from fxlake.plans.returns import returns_on_panel
from fxlake.sources import lake as lake_tables
from fxlake.sources.lake import adopt_table, create_table, read_table, replace_dates, upsert
from fxlake.sources.store import resolved_carry, spot_panel
from fxlake.tables import EXCHANGE_RATE, FX_CARRY, FX_RETURN


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def con(sf):
    return duck(sf)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_upsert_writes_a_new_month_once(spark, lake_dir, monkeypatch):
    def rates(*rows):
        return spark.createDataFrame([(day, "EUR", 0, "SPOT", rate, rate) for day, rate in rows], EXCHANGE_RATE.schema)

    path = f"{lake_dir}/rates"
    upsert(spark, rates((date(2024, 1, 5), 1.1)), EXCHANGE_RATE, path)
    with monkeypatch.context() as patched:
        patched.setattr(lake_tables, "_replace_partitions", None)
        upsert(spark, rates((date(2024, 2, 5), 1.2)), EXCHANGE_RATE, path)
    upsert(spark, rates((date(2024, 2, 6), 1.3)), EXCHANGE_RATE, path)
    stored = read_table(spark, EXCHANGE_RATE, path).orderBy("asof_dt").select("asof_dt", "rate")
    assert _rows(stored) == [(date(2024, 1, 5), 1.1), (date(2024, 2, 5), 1.2), (date(2024, 2, 6), 1.3)]


@pytest.fixture(scope="module")
def feed_parts(spark, sf, tmp_path_factory):
    """The feed split into arrival-ordered files, as a vendor would deliver it."""
    folder = tmp_path_factory.mktemp("feed_parts")
    f = Inputs(spark, sf).feed().orderBy("received_at", "quote_id").toArrow()  # keeps NaN apart from null
    chunks = 5
    size = (len(f) + chunks - 1) // chunks
    paths = []
    for i in range(chunks):
        p = folder / f"part-{i:03d}.parquet"
        pq.write_table(f.slice(i * size, size), p, coerce_timestamps="us")
        paths.append(p)
    return folder, paths


def test_apply_fixes_twice_is_idempotent(spark, sf, con, lake_dir):
    fixes.apply_rate_fixes(spark, sf, lake_dir=lake_dir)
    out = fixes.apply_rate_fixes(spark, sf, lake_dir=lake_dir)
    assert diff(_rows(out), con.execute(fixes.APPLY_FIXES_SQL).fetchall(), out.columns, keeps_nan=True) is None


@pytest.mark.parametrize("n_days", [1, 3])
def test_refresh_equals_a_full_rebuild(spark, sf, lake_dir, n_days):
    inp = Inputs(spark, sf)
    lake = Lake(lake_dir)
    adopt_table(spark, inp.rates(), EXCHANGE_RATE, lake.exchange_rate)
    create_table(spark, carry_plans.carry_rows(inp.rates(), None), FX_CARRY, lake.fx_carry, unique=True)
    refreshed = refresh.refresh_date_range(spark, sf, n_days=n_days, lake_dir=lake_dir)
    fixed = fixes.preview_merge(inp.rates(), inp.fixes()).drop("origin")
    carry = resolved_carry(carry_plans.carry_rows(fixed, None), 90).drop("tenor_days")
    rebuilt = returns_on_panel(spot_panel(fixed), carry, n_days)
    assert rebuilt.count() > 0
    assert diff(_rows(refreshed), _rows(rebuilt), refreshed.columns) is None


def test_a_month_without_returns_left_is_emptied(spark, lake_dir):
    path = f"{lake_dir}/returns"
    rows = spark.createDataFrame([(date(2024, m, d), c, 0.1, 0.1, 0.2, 2024) for m in (1, 2, 3) for d in (1, 2) for c in ("EUR", "JPY")],
                                 FX_RETURN.schema)
    create_table(spark, rows, FX_RETURN, path)
    gone = rows.where("month(asof_dt) = 2")
    replace_dates(spark, rows.limit(0), FX_RETURN, path, gone, ["EUR"])
    assert read_table(spark, FX_RETURN, path).where("month(asof_dt) = 2").count() == 2
    replace_dates(spark, rows.limit(0), FX_RETURN, path, gone)
    assert {r.asof_dt.month for r in read_table(spark, FX_RETURN, path).collect()} == {1, 3}
    replace_dates(spark, gone, FX_RETURN, path, gone)
    assert diff(_rows(read_table(spark, FX_RETURN, path)), _rows(rows), FX_RETURN.columns) is None


def test_readers_use_an_unfinished_replacement_and_write_nothing(spark, lake_dir, monkeypatch):
    path = f"{lake_dir}/returns"
    rows = spark.createDataFrame([(date(2024, m, 1), "EUR", 0.1, 0.1, 0.2, 2024) for m in (1, 2, 3)], FX_RETURN.schema)
    create_table(spark, rows, FX_RETURN, path)

    def stopped(*args):
        raise OSError("the executor is gone")

    changed = rows.where("month(asof_dt) = 1").withColumn("spot_return", F.lit(0.5))
    with monkeypatch.context() as patched:
        patched.setattr(lake_tables, "_apply", stopped)
        with pytest.raises(OSError):
            replace_dates(spark, changed, FX_RETURN, path, rows.where("month(asof_dt) < 3"))
    expected = [(date(2024, 1, 1), 0.5), (date(2024, 3, 1), 0.1)]
    folder = lake_dir.removeprefix("file:")
    before = {os.path.join(d, f) for d, _, files in os.walk(folder) for f in files}
    assert sorted((r.asof_dt, r.spot_return) for r in read_table(spark, FX_RETURN, path).collect()) == expected
    assert before and before == {os.path.join(d, f) for d, _, files in os.walk(folder) for f in files}
    upsert(spark, rows.where("month(asof_dt) = 3"), FX_RETURN, path)
    assert sorted((r.asof_dt, r.spot_return) for r in read_table(spark, FX_RETURN, path).collect()) == expected


def test_each_horizon_has_its_own_table(spark, sf, lake_dir):
    returns.build_return_table(spark, sf, n_days=1, lake_dir=lake_dir)
    returns.build_return_table(spark, sf, n_days=5, lake_dir=lake_dir)
    lake = Lake(lake_dir)
    one, five = lake_returns(spark, lake, "3M", 1), lake_returns(spark, lake, "3M", 5)
    assert one.count() > five.count() > 0
    assert one.join(five, ["asof_dt", "currency"]).where(
        F.abs(one.total_return - five.total_return) > 0).count() > 0


def test_unknown_tenor_is_rejected(spark, sf):
    with pytest.raises(ValueError):
        returns.returns_from_store(Inputs(spark, sf).rates(), Inputs(spark, sf).carry(), tenor="2W")


def test_forward_reader_accepts_int_list_or_none(spark, sf):
    from fxlake.plans import readers
    one = readers.read_forward(spark, sf, tenor_days=90)
    two = readers.read_forward(spark, sf, tenor_days=[30, 90])
    every = readers.read_forward(spark, sf)
    assert {r[0] for r in one.select("tenor_days").distinct().collect()} == {90}
    assert {r[0] for r in two.select("tenor_days").distinct().collect()} == {30, 90}
    assert {r[0] for r in every.select("tenor_days").distinct().collect()} == {30, 90, 180, 360}
    assert readers.read_spot(spark, sf, ccys=[]).count() == 0


def test_stale_runs_found_on_a_small_store(spark, tmp_path):
    import datetime as dt

    from fxlake.plans import audits
    from fxlake.tables import EXCHANGE_RATE_SCHEMA
    # A made-up stored spot series: JPY repeats 150.0 on six observations, with a duplicate
    # identical row, a date holding two different rates (dropped), and a NaN (skipped).
    days = [dt.date(2024, 1, d) for d in (2, 3, 4, 5, 8, 9, 10, 11, 12)]
    rates = [149.0, 150.0, 150.0, 150.0, float("nan"), 150.0, 150.0, 150.0, 151.0]
    rows = [(d, "JPY", 0, "spot", r, r) for d, r in zip(days, rates)]
    rows += [(days[2], "JPY", 0, "spot", 150.0, 150.0), (days[8], "JPY", 0, "spot", 152.0, 152.0)]
    rows += [(d, "EUR", 0, "spot", 1.1, 0.9) for d in days[:4]]
    spark.createDataFrame(rows, EXCHANGE_RATE_SCHEMA).write.parquet(str(tmp_path / "rate_store.parquet"))
    got = [tuple(r) for r in audits.stale_quote_runs(spark, str(tmp_path)).collect()]
    assert got == [("JPY", dt.date(2024, 1, 3), dt.date(2024, 1, 11), 6, 150.0)]
    assert audits.stale_quote_runs(spark, str(tmp_path), min_len=4) \
        .where("currency = 'EUR'").count() == 1


def test_ranged_refresh_leaves_other_rows_alone(spark, sf, lake_dir):
    import datetime as dt
    inp = Inputs(spark, sf)
    lake = Lake(lake_dir)
    adopt_table(spark, inp.rates(), EXCHANGE_RATE, lake.exchange_rate)
    create_table(spark, carry_plans.carry_rows(inp.rates(), None), FX_CARRY, lake.fx_carry, unique=True)
    c = resolved_carry(carry_plans.carry_rows(inp.rates(), None), 90).drop("tenor_days")
    create_table(spark, returns_on_panel(spot_panel(inp.rates()), c), FX_RETURN, lake.fx_return(), unique=True)
    before = {(r.asof_dt, r.currency): r.total_return for r in lake_returns(spark, lake).collect()}
    dates = sorted({d for d, _ in before})
    start, end = dates[len(dates) // 3], dates[len(dates) // 2]
    after = {(r.asof_dt, r.currency): r.total_return
             for r in refresh.refresh_date_range(spark, sf, start=start, end=end, ccys=["EUR"],
                                                 lake_dir=lake_dir).collect()}
    # Only EUR rows from the slice start up to one calendar step past its end may change.
    limit = dates[dates.index(end) + 1] if dates.index(end) + 1 < len(dates) else end + dt.timedelta(days=7)
    for k, v in before.items():
        if not (k[1] == "EUR" and start <= k[0] <= limit):
            assert after.get(k) == v, k
    assert set(before) <= set(after)
