"""Lake layout and input access shared by the jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fxlake.sources.lake import adopt_table, new_scratch_path, read_table, table_exists
from fxlake.sources.store import read_carry_table, read_fixes, read_rates
from fxlake.sources.feed import read_feed
from fxlake.sources.sheets import Sheet, read_sheet
from fxlake.tables import EXCHANGE_RATE, FX_CARRY, FX_RETURN, TRADING_DAYS, TENOR_DAYS, source_path


def tenor_params(tenor: str) -> tuple[int, int]:
    """``(tenor_days, trading_days)`` of a forward tenor label."""
    if tenor not in TENOR_DAYS:
        raise ValueError(f"unknown tenor {tenor!r}; expected one of {sorted(TENOR_DAYS)}")
    return TENOR_DAYS[tenor], TRADING_DAYS[tenor]


@dataclass(frozen=True)
class Lake:
    """Folder layout of a lake root."""

    root: str

    @classmethod
    def open(cls, spark: SparkSession, lake_dir: str | None) -> "Lake":
        return cls(lake_dir.rstrip("/") if lake_dir else new_scratch_path(spark, "lake"))

    @property
    def exchange_rate(self) -> str:
        return f"{self.root}/exchange_rate"

    @property
    def fx_carry(self) -> str:
        return f"{self.root}/fx_carry"

    def fx_return(self, tenor: str = "3M", n_days: int = 1) -> str:
        """One return table per tenor and horizon, so horizons never overwrite each other."""
        return f"{self.root}/fx_return/{tenor}_{n_days}d"

    def processed(self, name: str) -> str:
        return f"{self.root}/processed/{name}"

    def features(self, name: str) -> str:
        return f"{self.root}/features/{name}"

    def quarantine(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    def progress(self, name: str) -> str:
        return f"{self.root}/_progress/{name}"

    def runs(self, name: str) -> str:
        """Folder of the batches a job has staged, one subfolder per run."""
        return f"{self.root}/_runs/{name}"

    def state(self, name: str) -> str:
        return f"{self.root}/_state/{name}"


class Inputs:
    """Typed access to the input tables of a source folder.

    Rates and carry come from the lake's own tables once jobs have written them there.
    """

    def __init__(self, spark: SparkSession, source_dir: str, lake: "Lake | str | None" = None,
                 sheet_format: str = "parquet"):
        self.spark = spark
        self.source_dir = source_dir
        self.sheet_format = sheet_format
        self.lake = Lake(lake.rstrip("/")) if isinstance(lake, str) else lake

    def path(self, name: str) -> str:
        return source_path(self.source_dir, name)

    def rates(self) -> DataFrame:
        if self.lake and table_exists(self.spark, self.lake.exchange_rate):
            return lake_rates(self.spark, self.lake)
        return read_rates(self.spark, self.path("rate_store"))

    def carry(self) -> DataFrame:
        if self.lake and table_exists(self.spark, self.lake.fx_carry):
            return lake_carry(self.spark, self.lake)
        return read_carry_table(self.spark, self.path("carry_store"))

    def fixes(self) -> DataFrame:
        return read_fixes(self.spark, self.path("rate_fixes"))

    def feed(self) -> DataFrame:
        return read_feed(self.spark, self.path("quote_feed"))

    def sheet(self, name: str) -> Sheet:
        path = self.path(name) if self.sheet_format == "parquet" else f"{self.source_dir}/{name}.{self.sheet_format}"
        return read_sheet(self.spark, path, self.sheet_format)


def ensure_store_tables(spark: SparkSession, inputs: Inputs, lake: Lake, carry: bool = False) -> None:
    """Bring the stored ``rate_store`` (and ``carry_store``) into the lake's
    year-partitioned layout, rows unchanged, unless the lake already holds them."""
    if not table_exists(spark, lake.exchange_rate):
        adopt_table(spark, inputs.rates(), EXCHANGE_RATE, lake.exchange_rate)
    if carry and not table_exists(spark, lake.fx_carry):
        adopt_table(spark, inputs.carry(), FX_CARRY, lake.fx_carry)


def lake_rates(spark: SparkSession, lake: Lake, start=None, end=None) -> DataFrame:
    """The lake's ``exchange_rate``; with bounds, only the partitions covering them are read."""
    return read_table(spark, EXCHANGE_RATE, lake.exchange_rate, start, end)


def lake_carry(spark: SparkSession, lake: Lake, start=None, end=None) -> DataFrame:
    """The lake's ``fx_carry``; with bounds, only the partitions covering them are read."""
    return read_table(spark, FX_CARRY, lake.fx_carry, start, end)


def lake_returns(spark: SparkSession, lake: Lake, tenor: str = "3M", n_days: int = 1) -> DataFrame:
    return read_table(spark, FX_RETURN, lake.fx_return(tenor, n_days))
