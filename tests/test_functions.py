"""Column expressions: IMM dates, third Wednesdays, date parsing, quote conventions, return formula."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fxlake.functions import (
    annualized_carry,
    imm_code,
    imm_date,
    next_imm_date,
    parse_sheet_date,
    return_columns,
    third_wednesday,
    unit_per_usd,
)

D = dt.date

IMM_CASES = [
    (D(2024, 1, 10), 0, D(2024, 3, 20)),
    (D(2024, 3, 20), 0, D(2024, 6, 19)),
    (D(2024, 3, 20), -1, D(2024, 3, 20)),
    (D(2024, 12, 18), 0, D(2025, 3, 19)),
    (D(2024, 1, 10), 5, D(2025, 6, 18)),
    (D(2024, 1, 10), -1, D(2023, 12, 20)),
    (D(2024, 4, 10), -1, D(2024, 3, 20)),
    (D(2024, 4, 10), 6, D(2025, 12, 17)),
    (D(2024, 10, 1), 1, D(2025, 3, 19)),
    (D(2024, 10, 1), 4, D(2025, 12, 17)),
]


def test_imm_golden_cases(spark):
    df = spark.createDataFrame([(d, o) for d, o, _ in IMM_CASES], "d date, o int")
    got = [r[0] for r in df.select(imm_date("d", F.col("o"))).collect()]
    assert got == [e for _, _, e in IMM_CASES]


def _third_wed(y, m):
    d = D(y, m, 1)
    first_wed = d + dt.timedelta(days=(2 - d.weekday()) % 7)
    return first_wed + dt.timedelta(days=14)


def _imm_brute(d, offset):
    imms = [_third_wed(y, m) for y in range(d.year - 4, d.year + 5) for m in (3, 6, 9, 12)]
    after = [x for x in imms if x > d]
    base = imms.index(after[0])
    return imms[base + offset]


def test_imm_matches_enumerated_calendar(spark):
    days = [D(2023, 11, 1) + dt.timedelta(days=i) for i in range(0, 520, 3)]
    rows = [(d, o) for d in days for o in (-5, -1, 0, 1, 4, 7)]
    df = spark.createDataFrame(rows, "d date, o int")
    got = df.select("d", "o", imm_date("d", F.col("o")).alias("x"), next_imm_date("d").alias("n")).collect()
    for r in got:
        assert r.x == _imm_brute(r.d, r.o), (r.d, r.o)
        assert r.n == _imm_brute(r.d, 0)
        assert r.n > r.d


def test_third_wednesday_extremes(spark):
    df = spark.createDataFrame([(2024, 5), (2024, 2), (2025, 10)], "y int, m int")
    got = [r[0] for r in df.select(third_wednesday("y", "m")).collect()]
    assert got == [D(2024, 5, 15), D(2024, 2, 21), D(2025, 10, 15)]


def test_imm_code(spark):
    df = spark.createDataFrame([(D(2024, 3, 1),)], "d date")
    assert df.select(imm_code(next_imm_date("d"))).first()[0] == "2024-03"


def test_parse_sheet_date_formats(spark):
    texts = ["2024-05-16", "5/22/2024", "2024-05-22 00:00:00", " 2024-05-23 ", "12/31/2025", "#N/A", "n/a",
             "TOTAL", "", None, "2024-13-01"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_sheet_date("t")).collect()]
    assert got == [D(2024, 5, 16), D(2024, 5, 22), D(2024, 5, 22), D(2024, 5, 23), D(2025, 12, 31),
                   None, None, None, None, None, None]


def test_unit_per_usd_inverts_listed_currencies_and_nulls_zero(spark):
    rows = [("EUR", 1.25), ("GBP", 0.5), ("AUD", 0.0), ("JPY", 150.0), ("MXN", None), ("NZD", float("nan")),
            ("CAD", 0.0)]
    df = spark.createDataFrame(rows, "c string, r double")
    got = [r[0] for r in df.select(unit_per_usd("c", "r")).collect()]
    assert got == [0.8, 2.0, None, 150.0, None, None, None]


def test_carry_null_rules(spark):
    rows = [(17.2, 17.0, 90), (17.0, 17.0, 90), (None, 17.0, 90), (17.0, 0.0, 90), (-1.0, 17.0, 90),
            (17.2, 17.0, 30)]
    df = spark.createDataFrame(rows, "f double, s double, d int")
    got = [r[0] for r in df.select(annualized_carry("f", "s", "d")).collect()]
    assert got[0] == pytest.approx(math.log(17.2 / 17.0) * 4)
    assert got[1] == 0.0
    assert got[2:5] == [None, None, None]
    assert got[5] == pytest.approx(math.log(17.2 / 17.0) * 12)


@pytest.mark.parametrize("tenor,n,expected", [
    ("1M", 1, 0.000595061), ("3M", 1, 0.000192289), ("3M", 5, 0.000961076),
    ("6M", 1, 0.000096149), ("1Y", 1, 0.000048076),
])
def test_return_formula_golden(spark, tenor, n, expected):
    trading = {"1M": 21, "3M": 65, "6M": 130, "1Y": 260}[tenor]
    df = spark.createDataFrame([(17.0, 17.0, 0.05, 0.05)], "x0 double, x1 double, c0 double, c1 double")
    cols = return_columns("x0", "x1", "c0", "c1", n, trading, 0.25)
    r = df.select(*[c.alias(k) for k, c in cols.items()]).first()
    assert r.total_return == pytest.approx(expected, abs=1e-9)
    assert r.spot_return == 0.0
    assert r.total_return == pytest.approx(r.spot_return + r.carry_return, abs=1e-15)


def test_return_formula_rejects_zero_horizon():
    with pytest.raises(ValueError):
        return_columns("a", "b", "c", "d", 0, 65, 0.25)


def test_utc_day_and_hour_ignore_session_time_zone(spark):
    from fxlake.functions import utc_date, utc_hour_start
    prev = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.sql("SELECT TIMESTAMP '2024-05-16 23:40:00 UTC' AS ts")
        r = df.select(utc_date("ts").alias("d"), F.unix_micros(utc_hour_start("ts")).alias("h")).first()
        assert r.d == D(2024, 5, 16)
        assert r.h == int(dt.datetime(2024, 5, 16, 23, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)
