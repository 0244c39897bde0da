"""Wide vendor sheets: one text ``Date`` column and one numeric column per currency.

Sheets arrive as Parquet or headed CSV.  The currency columns are taken from
each file's own header, and every row keeps its position in the file so that
"the later row wins" for a repeated date is well defined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.functions.dates import parse_sheet_date
from fxlake.operators.keys import keep_last
from fxlake.operators.panel import unpivot_wide

DATE_COL = "Date"
POS_COL = "_pos"


@dataclass
class Sheet:
    """A wide sheet: the rows with their file position, and its currency headers."""

    rows: DataFrame
    currencies: list[str]


def read_sheet(spark: SparkSession, path: str, fmt: str = "parquet") -> Sheet:
    """Read a wide sheet, with a ``_pos`` column giving file order.

    Parquet rows are ordered by ``(file, row index)``.  CSV is read with its
    header and no inferred types; the currency columns are cast to DOUBLE, so
    an all-blank column is still numeric and a text cell such as ``#N/A``
    reads as blank.
    """
    if fmt == "parquet":
        df = spark.read.parquet(path)
        pos = F.struct(F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("i"))
    elif fmt == "csv":
        df = spark.read.option("header", True).option("inferSchema", False).csv(path)
        pos = F.struct(F.col("_metadata.file_path").alias("f"), F.monotonically_increasing_id().alias("i"))
    else:
        raise ValueError("fmt must be 'parquet' or 'csv'")
    if DATE_COL not in df.columns:
        raise KeyError(f"sheet {path} has no {DATE_COL} column")
    ccys = [c for c in df.columns if c != DATE_COL]
    rows = df.select(
        F.col(DATE_COL).cast("string").alias(DATE_COL),
        *[F.col(f"`{c}`").try_cast("double").alias(c) for c in ccys],
        pos.alias(POS_COL),
    )
    return Sheet(rows, ccys)


def date_status() -> F.Column:
    """'blank' for NULL or empty text, 'ok' when a format matches, else 'invalid'."""
    text = F.col(DATE_COL)
    blank = text.isNull() | (F.trim(text) == "")
    return (F.when(blank, F.lit("blank"))
            .when(parse_sheet_date(text).isNotNull(), F.lit("ok"))
            .otherwise(F.lit("invalid")))


def quarantined_rows(sheet: Sheet) -> DataFrame:
    """Rows whose Date text is present but parses in no accepted format.

    One row per sheet row: its file, row position, Date text and cells (as a
    map from currency header to value).
    """
    cells = F.map_from_arrays(F.array(*[F.lit(c) for c in sheet.currencies]),
                              F.array(*[F.col(f"`{c}`") for c in sheet.currencies]))
    return sheet.rows.where(date_status() == "invalid").select(
        F.col(f"{POS_COL}.f").alias("source"), F.col(f"{POS_COL}.i").alias("row_index"),
        F.col(DATE_COL).alias("date_text"), cells.alias("cells"))


def resolve_dates(sheet: Sheet) -> DataFrame:
    """One row per parsed date, the later row in file order winning; blank
    and unparseable dates are left out.  Columns: ``asof_dt`` then the currencies."""
    dated = (sheet.rows.where(date_status() == "ok")
             .select(parse_sheet_date(DATE_COL).alias("asof_dt"), *[F.col(f"`{c}`") for c in sheet.currencies],
                     POS_COL))
    return keep_last(dated, ["asof_dt"], [POS_COL]).drop(POS_COL)


def sheet_long(sheet: Sheet, value_name: str = "value") -> DataFrame:
    """``(asof_dt, currency, value)``: one row per surviving date and currency
    column, blank and NaN cells kept as NULL."""
    return unpivot_wide(resolve_dates(sheet), "asof_dt", sheet.currencies, value_name)
