"""Schemas, keys and lookup constants of the lake tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Currencies quoted in market convention as dollars per unit; every other
# currency is quoted as units per dollar.
INVERTED_CURRENCIES = ("EUR", "GBP", "AUD", "NZD")

# Forward tenors: feed label, stored label, calendar days (for carry) and
# approximate trading days (for the return accrual).
TENOR_DAYS = {"1M": 30, "3M": 90, "6M": 180, "1Y": 360}
TRADING_DAYS = {"1M": 21, "3M": 65, "6M": 130, "1Y": 260}
SPOT_TENOR = "spot"
FEED_TENORS = ("SPOT", "1M", "3M", "6M", "1Y")

# Accepted sheet date formats, tried in order after trimming and removing a
# trailing midnight time.
SHEET_DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy")

RATE_KEYS = ("asof_dt", "currency", "tenor_days")
CARRY_KEYS = ("asof_dt", "currency", "tenor_days")
RETURN_KEYS = ("asof_dt", "currency", "year")

EXCHANGE_RATE_SCHEMA = T.StructType(
    [
        T.StructField("asof_dt", T.DateType()),
        T.StructField("currency", T.StringType()),
        T.StructField("tenor_days", T.IntegerType()),
        T.StructField("tenor", T.StringType()),
        T.StructField("rate", T.DoubleType()),
        T.StructField("UnitPerUSD", T.DoubleType()),
    ]
)

FX_CARRY_SCHEMA = T.StructType(
    [
        T.StructField("asof_dt", T.DateType()),
        T.StructField("currency", T.StringType()),
        T.StructField("tenor_days", T.IntegerType()),
        T.StructField("carry", T.DoubleType()),
    ]
)

FX_RETURN_SCHEMA = T.StructType(
    [
        T.StructField("asof_dt", T.DateType()),
        T.StructField("currency", T.StringType()),
        T.StructField("spot_return", T.DoubleType()),
        T.StructField("carry_return", T.DoubleType()),
        T.StructField("total_return", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
    ]
)

QUOTE_FEED_SCHEMA = T.StructType(
    [
        T.StructField("quote_id", T.LongType()),
        T.StructField("asof_dt", T.DateType()),
        T.StructField("currency", T.StringType()),
        T.StructField("tenor", T.StringType()),
        T.StructField("quote", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("remark", T.StringType()),
    ]
)

RATE_FIXES_SCHEMA = T.StructType(
    [
        T.StructField("fix_id", T.LongType()),
        *EXCHANGE_RATE_SCHEMA.fields,
        T.StructField("received_at", T.TimestampType()),
    ]
)


@dataclass(frozen=True)
class TableSpec:
    """A keyed lake table: its schema, key and storage partition columns.

    ``partition_cols`` are derived from ``partition_from`` (``asof_dt``
    unless stated): ``year`` and ``month`` of that date, so tables are laid
    out as ``year=YYYY/month=M`` and an upsert rewrites only the months its
    batch touches.  ``bucket`` is a hash of the key into
    ``partition_buckets`` groups, for tables whose rows carry no fixed date.
    Partition columns that are not in the schema are storage-only and hidden
    on read.
    """

    name: str
    schema: T.StructType
    keys: tuple[str, ...]
    partition_cols: tuple[str, ...] = ("year", "month")
    partition_from: str = "asof_dt"
    partition_buckets: int | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


EXCHANGE_RATE = TableSpec("exchange_rate", EXCHANGE_RATE_SCHEMA, RATE_KEYS)
FX_CARRY = TableSpec("fx_carry", FX_CARRY_SCHEMA, CARRY_KEYS)
FX_RETURN = TableSpec("fx_return", FX_RETURN_SCHEMA, RETURN_KEYS)

# One usable rate per key with its source date, short gaps bridged.
CLEAN_RATES = TableSpec("clean_rates", T.StructType([*EXCHANGE_RATE_SCHEMA.fields, T.StructField("source_dt", T.DateType())]),
                        RATE_KEYS)
SIGNALS_SCHEMA = T.StructType(
    [
        T.StructField("asof_dt", T.DateType()),
        T.StructField("currency", T.StringType()),
        T.StructField("signal", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("n_ccy", T.LongType()),
        T.StructField("zscore", T.DoubleType()),
    ]
)
# Research features per date, currency and signal.
SIGNALS = TableSpec("signals", SIGNALS_SCHEMA, ("asof_dt", "currency", "signal"))

IMM_FORWARDS_SCHEMA = T.StructType(
    [
        T.StructField("asof_dt", T.DateType()),
        T.StructField("currency", T.StringType()),
        T.StructField("imm_dt", T.DateType()),
        T.StructField("days", T.IntegerType()),
        T.StructField("rate", T.DoubleType()),
        T.StructField("UnitPerUSD", T.DoubleType()),
        T.StructField("carry", T.DoubleType()),
    ]
)
# Forward rates to the next IMM dates.
IMM_FORWARDS = TableSpec("imm_forwards", IMM_FORWARDS_SCHEMA, ("asof_dt", "currency", "imm_dt"))
# Every rate with the time in which it was the known one.
RATE_VERSIONS = TableSpec("rate_versions", T.StructType([*EXCHANGE_RATE_SCHEMA.fields, T.StructField("valid_from", T.TimestampType()),
                                                         T.StructField("valid_to", T.TimestampType())]),
                          (*RATE_KEYS, "valid_from"))

FEED_QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("quote_id", T.LongType()),
        T.StructField("asof_dt", T.DateType()),
        T.StructField("currency", T.StringType()),
        T.StructField("tenor", T.StringType()),
        T.StructField("quote", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)
# Rejected feed records, keyed by record id and stored by arrival year.
FEED_QUARANTINE = TableSpec("feed_quarantine", FEED_QUARANTINE_SCHEMA, ("quote_id",),
                            partition_from="received_at")

FEED_LATEST_SCHEMA = T.StructType(
    [
        T.StructField("quote_id", T.LongType()),
        T.StructField("asof_dt", T.DateType()),
        T.StructField("currency", T.StringType()),
        T.StructField("tenor", T.StringType()),
        T.StructField("quote", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
SHEET_QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("row_index", T.LongType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("cells", T.MapType(T.StringType(), T.DoubleType())),
    ]
)
# Sheet rows whose Date text parses in no accepted format, keyed by file and row.
SHEET_QUARANTINE = TableSpec("sheet_quarantine", SHEET_QUARANTINE_SCHEMA, ("source", "row_index"),
                             partition_cols=("bucket",), partition_buckets=4)

LATEST_SPOT_SCHEMA = T.StructType(
    [
        T.StructField("currency", T.StringType()),
        T.StructField("asof_dt", T.DateType()),
        T.StructField("quote", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
# Each currency's most recent spot quote.
LATEST_SPOT = TableSpec("latest_spot", LATEST_SPOT_SCHEMA, ("currency",), partition_cols=("bucket",),
                        partition_buckets=16)

QUOTE_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("currency", T.StringType()),
        T.StructField("n_records", T.LongType()),
        T.StructField("n_spot", T.LongType()),
    ]
)
# Arrivals per currency and hour of arrival.
QUOTE_COUNTS = TableSpec("quote_counts_by_hour", QUOTE_COUNTS_SCHEMA, ("window_start", "currency"),
                         partition_from="window_start")

FEED_ARRIVALS_SCHEMA = T.StructType(
    [
        T.StructField("quote_id", T.LongType()),
        T.StructField("currency", T.StringType()),
        T.StructField("tenor", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
# Every record that has arrived, once, so that re-deliveries are not counted again.
FEED_ARRIVALS = TableSpec("feed_arrivals", FEED_ARRIVALS_SCHEMA, ("quote_id",), partition_from="received_at")

SPOT_GUARD_SCHEMA = T.StructType(
    [
        T.StructField("quote_id", T.LongType()),
        T.StructField("asof_dt", T.DateType()),
        T.StructField("currency", T.StringType()),
        T.StructField("quote", T.DoubleType()),
        T.StructField("level", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("arrived_month", T.DateType()),
    ]
)
# Every usable spot quote with the level it met and its verdict.
SPOT_GUARD = TableSpec("spot_guard", SPOT_GUARD_SCHEMA, ("quote_id",), partition_from="arrived_month")
# Each currency's last quote of a month, from which later months go on.
SPOT_GUARD_ENDS = TableSpec("spot_guard_ends", SPOT_GUARD_SCHEMA, ("currency", "arrived_month"), partition_from="arrived_month")

# The winning feed record per (asof_dt, currency, tenor), kept so that later
# arrivals can be compared with the current winner.
FEED_LATEST = TableSpec("feed_latest", FEED_LATEST_SCHEMA, ("asof_dt", "currency", "tenor"))


def source_path(root: str, name: str) -> str:
    """Path of a stored input table ``name`` under a source folder."""
    return f"{root.rstrip('/')}/{name}.parquet"
