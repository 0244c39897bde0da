"""The shared observation calendar and lookups of a prior observation.

"Previous" means ``n`` steps back on the calendar of distinct dates that
appear anywhere in a panel, not the previous row of each currency: a
currency with no row on exactly that date gets no prior value.

The calendar holds one row per distinct date, so its size is bounded by
the span of calendar days the data covers (about 260 business days a year,
under 40,000 rows for a century), however many currencies or rows the panel
has.  Numbering it with one ordered window is therefore cheap, and it is
broadcast to the panel instead of shuffling the panel by date.

Prior values are fetched with a window partitioned by series (currency)
over an exact step offset.  After key resolution a series has at most one
row per calendar date, so each window partition is bounded by the calendar
length too, and the lookup costs one shuffle of the panel rather than the
two a self-join needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def observation_calendar(panel: DataFrame, n_days: int = 1, date_col: str = "asof_dt") -> DataFrame:
    """Distinct non-null dates of ``panel`` with their 1-based ``step`` and
    the date ``n_days`` steps earlier (``prev_dt``, NULL for the first ``n_days``)."""
    if n_days < 1:
        raise ValueError("n_days must be at least 1")
    dates = panel.where(F.col(date_col).isNotNull()).select(F.col(date_col).alias("asof_dt")).distinct()
    w = Window.orderBy("asof_dt")
    return dates.select(
        "asof_dt",
        F.row_number().over(w).cast("long").alias("step"),
        F.lag("asof_dt", n_days).over(w).alias("prev_dt"),
    )


def with_step(panel: DataFrame, calendar: DataFrame) -> DataFrame:
    """Attach each row's calendar ``step`` (the calendar is broadcast; see the module notes)."""
    return panel.join(F.broadcast(calendar.select("asof_dt", "step")), "asof_dt", "inner")


def with_prior(panel: DataFrame, cols: Sequence[str], n_days: int, by: Sequence[str] = ("currency",)) -> DataFrame:
    """Add ``<col>_prev``: the same series' value exactly ``n_days`` calendar steps earlier.

    ``panel`` needs a ``step`` column and at most one row per ``(by..., step)``.
    The value is NULL when the series has no row on exactly that step; gaps
    are never bridged.
    """
    w = Window.partitionBy(*by).orderBy("step").rangeBetween(-n_days, -n_days)
    return panel.select("*", *[F.first(c).over(w).alias(f"{c}_prev") for c in cols])
