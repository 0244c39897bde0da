"""The long vendor quote feed: re-delivery removal, validation and latest-wins.

A record is identified by ``quote_id``; a re-delivered record repeats it with
identical content.  Staging accepts a record whose business date is present,
whose currency is exactly three upper-case letters and whose tenor is one of
the feed tenors; quarantine reports also records with no usable quote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.functions.measures import nan_to_null
from fxlake.operators.keys import keep_last
from fxlake.tables import FEED_TENORS, QUOTE_FEED_SCHEMA

FEED_KEY = ("asof_dt", "currency", "tenor")
FEED_ORDER = ("received_at", "quote_id")
CURRENCY_PATTERN = r"^[A-Z]{3}\z"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUOTE_FEED_SCHEMA).parquet(path)


def drop_redeliveries(feed: DataFrame) -> DataFrame:
    """One record per ``quote_id`` (copies are identical, so any copy will do)."""
    return feed.dropDuplicates(["quote_id"])


def rejection_reason(include_quote: bool = True) -> Column:
    """The first failed check, or NULL for a record that passes."""
    reason = (F.when(F.col("asof_dt").isNull(), F.lit("null_date"))
              .when(~F.coalesce(F.col("currency").rlike(CURRENCY_PATTERN), F.lit(False)), F.lit("bad_currency"))
              .when(~F.coalesce(F.col("tenor").isin(list(FEED_TENORS)), F.lit(False)), F.lit("bad_tenor")))
    if include_quote:
        reason = reason.when(nan_to_null("quote").isNull(), F.lit("no_quote"))
    return reason


def quarantine(feed: DataFrame) -> DataFrame:
    """Records that fail validation, once per ``quote_id``, with the first reason.

    Copies of a record are identical and get the same verdict, so records are
    filtered first and only the rejected ones are shuffled to remove copies.
    """
    rejected = (feed.withColumn("reason", rejection_reason(include_quote=True))
                .where(F.col("reason").isNotNull())
                .select("quote_id", "asof_dt", "currency", "tenor", "quote", "received_at", "reason"))
    return drop_redeliveries(rejected)


def stageable(feed: DataFrame) -> DataFrame:
    """Records staging accepts (date, currency and tenor valid).

    Re-delivered copies are not removed here: they are identical, so the
    latest-wins choice that follows is the same with or without them, and
    skipping the removal saves a shuffle of the whole feed.
    """
    return feed.where(rejection_reason(include_quote=False).isNull())


def clean_quotes(feed: DataFrame) -> DataFrame:
    """Records passing every quarantine check, including a usable quote, once per ``quote_id``."""
    return drop_redeliveries(feed).where(rejection_reason(include_quote=True).isNull())


def winning_quotes(records: DataFrame) -> DataFrame:
    """Per ``(asof_dt, currency, tenor)`` the latest record (``received_at``, then ``quote_id``)."""
    cols = ["quote_id", "asof_dt", "currency", "tenor", "quote", "received_at"]
    return keep_last(records.select(*cols), list(FEED_KEY), list(FEED_ORDER)).withColumn(
        "quote", nan_to_null("quote"))
