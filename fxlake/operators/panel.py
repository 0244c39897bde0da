"""Filters, projections and reshaping of long daily panels.

A panel is a long DataFrame with one row per date and currency (and tenor
for rates and carry).  Filters are plain column predicates, so Catalyst
pushes them into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.functions.measures import nan_to_null


def date_filter(start: date | str | None = None, end: date | str | None = None, col: str = "asof_dt") -> Column:
    """Inclusive date range; either bound may be omitted; NULL dates never pass."""
    cond = F.col(col).isNotNull()
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(end).cast("date"))
    return cond


def currency_filter(ccys: Sequence[str] | None, col: str = "currency") -> Column:
    """Case-sensitive membership; ``None`` keeps all, an empty list keeps none."""
    if ccys is None:
        return F.lit(True)
    if len(ccys) == 0:
        return F.lit(False)
    return F.col(col).isin(list(ccys))


def tenor_filter(tenor_days: int | Sequence[int] | None, col: str = "tenor_days") -> Column:
    """One tenor by equality, several by membership, ``None`` for every forward tenor."""
    if tenor_days is None:
        return F.col(col) > 0
    if isinstance(tenor_days, int):
        return F.col(col) == tenor_days
    return F.col(col).isin([int(t) for t in tenor_days])


def filter_panel(
    df: DataFrame,
    start: date | str | None = None,
    end: date | str | None = None,
    ccys: Sequence[str] | None = None,
) -> DataFrame:
    """Rows inside the date range and currency list."""
    return df.where(date_filter(start, end) & currency_filter(ccys))


def select_quote(df: DataFrame, per_usd: bool, name: str, extra: Sequence[str] = ()) -> DataFrame:
    """Project ``UnitPerUSD`` (or the market ``rate``) as ``name``, NaN as NULL."""
    src = "UnitPerUSD" if per_usd else "rate"
    return df.select("asof_dt", "currency", *extra, nan_to_null(src).alias(name))


def tag_tenor(df: DataFrame, days: int, label: str) -> DataFrame:
    """Add constant ``tenor_days`` and ``tenor`` columns."""
    return df.withColumns({"tenor_days": F.lit(days).cast("int"), "tenor": F.lit(label)})


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL or NaN in any (or any listed) column."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def unpivot_wide(df: DataFrame, id_col: str, value_cols: Sequence[str], value_name: str,
                 var_name: str = "currency") -> DataFrame:
    """Wide to long, keeping blank cells (as NULL) and reading NaN as NULL."""
    long = df.unpivot([id_col], list(value_cols), var_name, value_name)
    return long.withColumn(value_name, nan_to_null(value_name))


def _cells(df: DataFrame, value: str) -> DataFrame:
    """One row per date and currency: the value, and whether the stored ones differ (NULL counts as a value)."""
    v = nan_to_null(value)
    cells = df.groupBy("asof_dt", "currency").agg(
        F.min(v).alias(value), F.max(v).alias("_hi"), F.count(v).alias("_nv"), F.count(F.lit(1)).alias("_n"))
    differs = (F.col(value) != F.col("_hi")) | ((F.col("_nv") > 0) & (F.col("_nv") < F.col("_n")))
    return cells.select("asof_dt", "currency", value, F.coalesce(differs, F.lit(False)).alias("_differs"))


def agreed_dates(df: DataFrame, value: str) -> DataFrame:
    """The rows of dates on which every currency has one value."""
    disputed = _cells(df, value).where("_differs").select("asof_dt").distinct()
    return df.join(disputed, "asof_dt", "left_anti")


def pivot_by_currency(df: DataFrame, value: str, ccys: Sequence[str] | None = None) -> DataFrame:
    """Long ``(asof_dt, currency, value)`` to one row per date, one column per currency.

    Columns are sorted by currency code and rows by date.  Identical repeats
    of a cell are allowed.  A cell with more than one distinct value fails the
    job with an error naming the cell.
    """
    msg = F.concat(F.lit("conflicting values for cell asof_dt="), F.col("asof_dt").cast("string"),
                   F.lit(", currency="), F.col("currency"))
    cells = _cells(df, value).select("asof_dt", "currency", F.when(F.col("_differs"), F.raise_error(msg))
                                     .otherwise(F.col(value)).cast("double").alias(value))
    if ccys is None:
        # One value per currency: the column list, bounded by the currency universe.
        ccys = [r[0] for r in df.select("currency").distinct().collect()]
    ccys = sorted(set(ccys))
    return cells.groupBy("asof_dt").pivot("currency", ccys).agg(F.first(value)).orderBy("asof_dt")
