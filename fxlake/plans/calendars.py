"""IMM settlement calendar jobs over the dates of the stored rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.functions.dates import imm_code, imm_date, next_imm_date, third_wednesday
from fxlake.plans import sql_parts as sql
from fxlake.plans.common import Inputs


def _dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return Inputs(spark, source_dir).rates().where(F.col("asof_dt").isNotNull()).select("asof_dt").distinct()


def third_wednesdays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Third Wednesday of every month from the first to the last month of the stored rates."""
    bounds = Inputs(spark, source_dir).rates().agg(
        F.trunc(F.min("asof_dt"), "month").alias("lo"), F.trunc(F.max("asof_dt"), "month").alias("hi"))
    months = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m"))
    return months.select(
        F.year("m").cast("int").alias("year"),
        F.month("m").cast("int").alias("month"),
        third_wednesday(F.year("m"), F.month("m")).alias("third_wed"),
        (F.month("m") % 3 == 0).alias("is_imm"),
    )


def next_imm_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every stored date, the first IMM date strictly after it and the days to it."""
    return _dates(spark, source_dir).select(
        "asof_dt", next_imm_date("asof_dt").alias("next_imm"),
        F.datediff(next_imm_date("asof_dt"), F.col("asof_dt")).cast("int").alias("days_to_imm"))


def imm_date_offsets(spark: SparkSession, source_dir: str, offsets: Sequence[int] = tuple(range(-4, 9))) -> DataFrame:
    """IMM dates ``offset`` quarters from each stored date's next IMM date."""
    offs = F.array(*[F.lit(int(o)) for o in offsets])
    return (_dates(spark, source_dir)
            .select("asof_dt", F.explode(offs).alias("offset"))
            .select("asof_dt", F.col("offset").cast("int").alias("offset"),
                    imm_date("asof_dt", F.col("offset")).alias("imm_date")))


def tag_imm_settlement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored rate row with its next IMM date and ``YYYY-MM`` IMM code."""
    rates = Inputs(spark, source_dir).rates()
    nxt = next_imm_date("asof_dt")
    return rates.select("*", nxt.alias("next_imm"), imm_code(nxt).alias("imm_code"))


# DuckDB statements of the IMM calendar jobs, used by the tests as independent checks.
NEXT_IMM_SQL = f"""
SELECT asof_dt, {sql.imm('asof_dt')} AS next_imm, CAST({sql.imm('asof_dt')} - asof_dt AS INTEGER) AS days_to_imm
FROM (SELECT DISTINCT asof_dt FROM rate_store WHERE asof_dt IS NOT NULL)
"""

IMM_OFFSETS_SQL = f"""
SELECT asof_dt, CAST(o AS INTEGER) AS "offset", {sql.imm('asof_dt', 'o')} AS imm_date
FROM (SELECT DISTINCT asof_dt FROM rate_store WHERE asof_dt IS NOT NULL), range(-4, 9) AS t(o)
"""

THIRD_WEDNESDAYS_SQL = f"""
SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, {sql.third_wed('m')} AS third_wed,
       month(m) % 3 = 0 AS is_imm
FROM (SELECT CAST(unnest(generate_series(CAST(date_trunc('month', min(asof_dt)) AS DATE),
                                        CAST(date_trunc('month', max(asof_dt)) AS DATE), INTERVAL 1 MONTH))
                  AS DATE) AS m
      FROM rate_store)
"""

TAG_IMM_SQL = f"""
SELECT *, {sql.imm('asof_dt')} AS next_imm, strftime({sql.imm('asof_dt')}, '%Y-%m') AS imm_code FROM rate_store
"""
