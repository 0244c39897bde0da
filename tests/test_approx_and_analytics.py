"""Queries without an exact statement: checked against brute force on the same rows."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import numpy as np
import pytest

from compare import duck
from fxlake.plans import carry, readers


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def sf(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not present")
    return path


def test_median_carry_within_rank_tolerance(spark, sf):
    con = duck(sf)
    rows = con.execute("SELECT asof_dt, tenor_days, carry FROM carry_store WHERE carry IS NOT NULL "
                       "AND NOT isnan(carry)").fetchall()
    by = defaultdict(list)
    for d, t, c in rows:
        by[(d, t)].append(c)
    got = carry.approx_median_carry(spark, sf).collect()
    assert len(got) == len(by)
    for r in got:
        xs = sorted(by[(r.asof_dt, r.tenor_days)])
        assert r.n_obs == len(xs)
        ranks = [i + 1 for i, x in enumerate(xs) if x == r.median_carry]
        assert ranks
        assert min(abs(k - math.ceil(len(xs) / 2)) for k in ranks) <= max(1, 0.01 * len(xs))


def test_wide_spot_equals_long_reader_pivoted(spark, sf):
    wide = readers.agreed_spot_wide(spark, sf, ccys=["EUR", "JPY"])
    assert wide.columns == ["asof_dt", "EUR", "JPY"]
    long = readers.read_spot(spark, sf, ccys=["EUR", "JPY"]).collect()
    cells = defaultdict(set)
    for r in long:
        cells[(r.asof_dt, r.currency)].add(r.spot)
    bad_dates = {d for (d, _), vs in cells.items() if len(vs) > 1}
    rows = wide.collect()
    assert [r.asof_dt for r in rows] == sorted({d for d, _ in cells} - bad_dates)
    for r in rows:
        for c in ("EUR", "JPY"):
            vs = cells.get((r.asof_dt, c))
            assert getattr(r, c) == (None if vs is None else next(iter(vs)))


def test_wide_reader_fails_on_conflicting_cell(spark, sf):
    with pytest.raises(Exception, match="conflicting values for cell"):
        readers.read_spot_wide(spark, sf).collect()


def test_wide_carry_and_forward_readers_have_sorted_columns(spark, sf):
    assert readers.agreed_carry_wide(spark, sf, ccys=["JPY", "GBP"]).columns == ["asof_dt", "GBP", "JPY"]
    assert readers.agreed_forward_wide(spark, sf, ccys=["MXN", "EUR"]).columns == ["asof_dt", "EUR", "MXN"]
