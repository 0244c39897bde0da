"""Date expressions: sheet date parsing and the quarterly IMM calendar.

An IMM date is the third Wednesday of March, June, September or December.
Every function here returns a Column, so the calendar logic runs inside
whole-stage codegen on each row of a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fxlake.tables import SHEET_DATE_FORMATS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_sheet_date(text: Column | str, formats: Sequence[str] = SHEET_DATE_FORMATS) -> Column:
    """Parse sheet date text into a DATE, or NULL when no format matches.

    The text is trimmed and a trailing midnight time (``00:00:00``) is
    removed; the formats are then tried in order.  Blank text gives NULL.
    """
    cleaned = F.regexp_replace(F.trim(_col(text)), r"\s+00:00:00$", "")
    return F.coalesce(*[F.call_function("try_to_date", cleaned, F.lit(f)) for f in formats])


def _third_wed_of_month_start(month_start: Column) -> Column:
    # The third Wednesday falls on day 15 to 21: the first Wednesday after day 14.
    return F.next_day(F.date_add(month_start, 13), "WED")


def third_wednesday(year: Column | str, month: Column | str) -> Column:
    """Third Wednesday of the given year and month."""
    return _third_wed_of_month_start(F.make_date(_col(year), _col(month), F.lit(1)))


def imm_date(d: Column | str, offset: Column | int = 0) -> Column:
    """The IMM date ``offset`` quarters after the first IMM date strictly after ``d``.

    Offset 0 is the next IMM date, 1 the one after it and -1 the one before
    it, so on an IMM date itself offset -1 returns that date.  Works for any
    integer offset, across year ends.
    """
    d = _col(d)
    off = F.lit(offset) if isinstance(offset, int) else offset
    last_month = F.add_months(F.trunc(d, "quarter"), 2)
    passed = (d >= _third_wed_of_month_start(last_month)).cast("int")
    target = F.add_months(last_month, (off + passed) * 3)
    return _third_wed_of_month_start(target)


def next_imm_date(d: Column | str) -> Column:
    """First IMM date strictly after ``d``."""
    return imm_date(d, 0)


_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def utc_hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC hour, whatever the session time zone."""
    micros = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR)
    return F.timestamp_micros(micros.cast("long"))


def imm_code(imm: Column | str) -> Column:
    """IMM quarter label ``YYYY-MM`` of an IMM date."""
    return F.date_format(_col(imm), "yyyy-MM")
