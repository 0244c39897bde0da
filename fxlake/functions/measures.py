"""Quote-convention, carry and return expressions.

Division goes through ``try_divide`` so that a zero rate gives NULL rather
than failing the job under ANSI mode, and NaN inputs are turned into NULL
with ``nanvl``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fxlake.tables import INVERTED_CURRENCIES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """The value, with NaN read as NULL."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def finite(c: Column | str) -> Column:
    """Whether the value is a number other than NaN and the infinities."""
    return F.coalesce(F.abs(_col(c)) < float("inf"), F.lit(False))  # NaN is greater than infinity


def unit_per_usd(
    currency: Column | str, rate: Column | str, inverted: Sequence[str] = INVERTED_CURRENCIES
) -> Column:
    """Units of the currency per dollar: ``1/rate`` for inverted quotes, else ``rate``.

    NULL where the rate is NULL, NaN or zero.
    """
    r = nan_to_null(rate)
    usable = r.isNotNull() & (r != 0)
    per_usd = F.when(_col(currency).isin(list(inverted)), F.try_divide(F.lit(1.0), r)).otherwise(r)
    return F.when(usable, per_usd)


def forward_rate(spot: Column | str, points: Column | str) -> Column:
    """Outright forward from spot and forward points in price units."""
    return nan_to_null(spot) + nan_to_null(points)


def annualized_carry(forward: Column | str, spot: Column | str, tenor_days: Column | str | int) -> Column:
    """``ln(forward / spot) * 360 / tenor_days`` on a 360-day year.

    NULL if either rate is NULL, the spot is zero or the ratio is not positive.
    """
    days = F.lit(tenor_days) if isinstance(tenor_days, int) else _col(tenor_days)
    ratio = nan_to_null(F.try_divide(nan_to_null(forward), nan_to_null(spot)))
    return F.when(ratio > 0, F.ln(ratio) * F.try_divide(F.lit(360.0), days.cast("double")))


def return_columns(
    spot_prev: Column | str,
    spot: Column | str,
    carry_prev: Column | str,
    carry: Column | str,
    n_days: int,
    trading_days: int | Column,
    year_fraction: float | Column,
) -> dict[str, Column]:
    """Spot, carry and total return of holding the currency for ``n_days``.

    Spot is in units per dollar, so a fall in the rate is a gain.  With
    ``x0, c0`` the prior and ``x1, c1`` the current values, ``T`` the tenor in
    trading days and ``f`` its year fraction::

        g            = exp(c1 * f * (T - n) / T - c0 * f)
        spot_return  = x0 / x1 - 1
        total_return = x0 / x1 - g
        carry_return = 1 - g

    ``trading_days`` and ``year_fraction`` may be columns, for rows of
    several tenors at once.
    """
    if n_days < 1:
        raise ValueError("n_days must be at least 1")
    x0, x1, c0, c1 = (nan_to_null(c) for c in (spot_prev, spot, carry_prev, carry))
    t = trading_days.cast("double") if isinstance(trading_days, Column) else F.lit(float(trading_days))
    f = year_fraction if isinstance(year_fraction, Column) else F.lit(year_fraction)
    growth = F.exp(c1 * f * (t - F.lit(float(n_days))) / t - c0 * f)
    ratio = F.try_divide(x0, x1)
    return {
        "spot_return": ratio - F.lit(1.0),
        "carry_return": F.lit(1.0) - growth,
        "total_return": ratio - growth,
    }
