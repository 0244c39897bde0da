"""Comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["spot_sheet", "points_sheet", "quote_feed", "rate_store", "carry_store", "rate_fixes", "lineitem"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b, rel=1e-9, abs_=1e-12) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    return a == b


def diff(spark_rows, duck_rows, columns, keeps_nan: bool = False) -> str | None:
    """None when the two row multisets agree up to float tolerance, else a description."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    # Unless a job returns rows as they are stored, its NaN must have become NULL.
    b = sorted((tuple(None if v != v and not keeps_nan else _norm(v) for v in r) for r in duck_rows), key=_sort_key)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for ra, rb in zip(a, b):
        if not all(_close(x, y) for x, y in zip(ra, rb)):
            return f"first differing row: spark {ra} vs duckdb {rb} ({columns})"
    return None
