"""DuckDB text shared by the SQL statements of the jobs.

The statements restate each job's rules in plain SQL over the input tables
(registered as views under their table names) and serve as independent
checks of the DataFrame plans.
"""

# A value with NaN read as NULL.
def num(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


# One value per stored rate key, NULL where the key's rows disagree; NULL dates ignored.
def resolved(table: str, value: str, where: str = "TRUE") -> str:
    row = f"{{'v': {num(value)}}}" if table == "carry_store" else \
        f"{{'t': tenor, 'r': {num('rate')}, 'u': {num('UnitPerUSD')}}}"
    return (f"SELECT asof_dt, currency, tenor_days, CASE WHEN count(DISTINCT r) = 1 THEN min(v) END AS val "
            f"FROM (SELECT asof_dt, currency, tenor_days, {num(value)} AS v, {row} AS r FROM {table} "
            f"WHERE asof_dt IS NOT NULL AND ({where})) GROUP BY asof_dt, currency, tenor_days")


# Third Wednesday of the month starting on the DATE expression ``m``.
def third_wed(m: str) -> str:
    return f"CAST(({m}) + CAST(((3 - dayofweek({m}) + 7) % 7) + 14 AS INTEGER) AS DATE)"


# The IMM date ``off`` quarters after the first IMM date strictly after ``d``.
def imm(d: str, off: str = "0") -> str:
    m = f"CAST(date_trunc('quarter', {d}) + INTERVAL 2 MONTH AS DATE)"
    passed = f"CAST({d} >= {third_wed(m)} AS INTEGER)"
    target = f"CAST({m} + to_months(CAST(3 * (({off}) + {passed}) AS INTEGER)) AS DATE)"
    return third_wed(target)


# Daily returns at a tenor and horizon: a SELECT over CTEs ``spot`` and ``carry``
# (asof_dt, currency, val), keeping the inputs and the calendar step.
def returns_body(n_days: int, trading_days: int, frac: float) -> str:
    return f"""
panel AS (SELECT s.asof_dt, s.currency, s.val AS spot, c.val AS carry
          FROM spot s JOIN carry c USING (asof_dt, currency)),
cal AS (SELECT asof_dt, row_number() OVER (ORDER BY asof_dt) AS step FROM (SELECT DISTINCT asof_dt FROM panel)),
p AS (SELECT panel.*, cal.step FROM panel JOIN cal USING (asof_dt)),
j AS (SELECT cur.asof_dt, cur.currency, cur.step, prv.spot AS x0, cur.spot AS x1, prv.carry AS c0, cur.carry AS c1
      FROM p cur JOIN p prv ON prv.currency = cur.currency AND prv.step = cur.step - {n_days}
      WHERE prv.spot IS NOT NULL AND cur.spot IS NOT NULL AND cur.spot <> 0
        AND prv.carry IS NOT NULL AND cur.carry IS NOT NULL),
g AS (SELECT *, x0 / x1 AS ratio,
             exp(c1 * {frac!r} * CAST({trading_days - n_days} AS DOUBLE) / CAST({trading_days} AS DOUBLE)
                 - c0 * {frac!r}) AS growth FROM j),
ret AS (SELECT asof_dt, currency, step, x0, x1, c0, c1, ratio - 1 AS spot_return, 1 - growth AS carry_return,
               ratio - growth AS total_return, CAST(year(asof_dt) AS INTEGER) AS year
        FROM g WHERE NOT isnan(ratio) AND NOT isnan(growth) AND NOT isnan(ratio - growth))"""


def daily_returns_sql(n_days: int = 1, tenor_days: int = 90, trading_days: int = 65) -> str:
    return (f"WITH spot AS ({resolved('rate_store', 'UnitPerUSD', 'tenor_days = 0')}), "
            f"carry AS ({resolved('carry_store', 'carry', f'tenor_days = {tenor_days}')}), "
            + returns_body(n_days, trading_days, tenor_days / 360.0))


# The winning feed record per (asof_dt, currency, tenor) among records staging accepts.
FEED_WINNERS = """
dedup AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY quote_id) AS rn FROM quote_feed) WHERE rn = 1),
valid AS (SELECT * FROM dedup WHERE asof_dt IS NOT NULL AND regexp_full_match(currency, '[A-Z]{3}')
          AND tenor IN ('SPOT', '1M', '3M', '6M', '1Y')),
win AS (SELECT asof_dt, currency, tenor, CASE WHEN isnan(quote) THEN NULL ELSE quote END AS quote
        FROM (SELECT *, row_number() OVER (PARTITION BY asof_dt, currency, tenor
                                           ORDER BY received_at DESC, quote_id DESC) AS rk FROM valid)
        WHERE rk = 1)"""

PER_USD = ("CASE WHEN rate IS NULL OR rate = 0 THEN NULL "
           "WHEN currency IN ('EUR', 'GBP', 'AUD', 'NZD') THEN 1 / rate ELSE rate END")

STAGED_FEED = FEED_WINNERS + """,
sp AS (SELECT asof_dt, currency, quote AS spot FROM win WHERE tenor = 'SPOT'),
staged0 AS (
  SELECT asof_dt, currency, 0 AS tenor_days, 'spot' AS tenor, spot AS rate FROM sp
  UNION ALL
  SELECT w.asof_dt, w.currency,
         CASE w.tenor WHEN '1M' THEN 30 WHEN '3M' THEN 90 WHEN '6M' THEN 180 ELSE 360 END, w.tenor,
         sp.spot + w.quote
  FROM win w LEFT JOIN sp USING (asof_dt, currency) WHERE w.tenor <> 'SPOT'),
staged AS (SELECT asof_dt, currency, CAST(tenor_days AS INTEGER) AS tenor_days, tenor, rate, """ + PER_USD + """
           AS UnitPerUSD FROM staged0)"""

# Sheet rows with their position in the scan (file order) and parsed date.
def sheet_dates(sheet: str) -> str:
    txt = "regexp_replace(trim(\"Date\"), '\\s+00:00:00$', '')"
    parsed = (f"coalesce(CAST(try_strptime({txt}, '%Y-%m-%d') AS DATE), "
              f"CAST(try_strptime({txt}, '%m/%d/%Y') AS DATE))")
    return (f"SELECT *, row_number() OVER () AS file_row_number, "
            f"CASE WHEN \"Date\" IS NULL OR trim(\"Date\") = '' THEN NULL ELSE {parsed} END AS asof_dt "
            f"FROM {sheet}")
