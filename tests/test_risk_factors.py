"""The common factors of the currencies' returns against a full decomposition, on small tables made up for these tests."""

from __future__ import annotations

import datetime as dt

import numpy as np

from fxlake.plans.risk import risk_factors

SCHEMA = "asof_dt date, currency string, carry double, total_return double"


def _table(spark, returns: dict[str, np.ndarray]):
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), name, 0.0, float(x))
            for name, series in returns.items() for i, x in enumerate(series) if not np.isnan(x)]
    return spark.createDataFrame(rows, SCHEMA)


def test_factors_explain_as_much_as_the_decomposition(spark):
    random = np.random.default_rng(5)
    common = random.normal(size=(60, 2))
    returns = {name: common @ random.normal(size=2) + 0.3 * random.normal(size=60) for name in ("CAD", "EUR", "JPY", "MXN", "NOK")}
    returns["EUR"][10:15] = np.nan
    returns |= {"DKK": np.full(60, 0.01), "SEK": random.normal(size=19)}  # constant, and too short
    got = risk_factors(_table(spark, returns)).collect()
    names = ["CAD", "EUR", "JPY", "MXN", "NOK"]
    z = np.column_stack([np.nan_to_num((returns[n] - np.nanmean(returns[n])) / np.nanstd(returns[n], ddof=1)) for n in names])
    loadings = np.array([[next(r.loading for r in got if (r.factor, r.currency) == (k, n)) for n in names] for k in (1, 2, 3)])
    assert len(got) == 15
    assert np.allclose(loadings @ loadings.T, np.eye(3), atol=1e-9) and (loadings.sum(axis=1) >= 0).all()
    best = np.linalg.svd(z, compute_uv=False) ** 2 / (z ** 2).sum()
    assert np.allclose([next(r.explained for r in got if r.factor == k) for k in (1, 2, 3)], best[:3])
    assert np.allclose(((z @ loadings.T) ** 2).sum(axis=0) / (z ** 2).sum(), best[:3])


def test_few_or_no_currencies(spark):
    got = risk_factors(_table(spark, {"CAD": np.arange(30) / 100})).collect()
    assert [(r.factor, r.currency, round(r.loading, 9), round(r.explained, 9)) for r in got] == [(1, "CAD", 1.0, 1.0)]
    assert risk_factors(spark.createDataFrame([], SCHEMA)).collect() == []
