"""The keyed upsert: create, update, insert, duplicates, NULLs, NULL keys, empty batches, errors."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxlake.sources import lake
from fxlake.sources.lake import create_table, read_table, read_table_storage, upsert
from fxlake.sources.store import spot_panel
from fxlake.tables import EXCHANGE_RATE, TableSpec

KV = TableSpec("kv", T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.DoubleType()),
                                   T.StructField("seq", T.IntegerType())]),
               ("k",), partition_cols=("bucket",), partition_buckets=4)


def _df(spark, rows):
    return spark.createDataFrame(rows, "k string, v double, seq int")


def _kv(spark, path):
    return sorted(((r.k, r.v) for r in read_table(spark, KV, path).collect()), key=lambda x: (x[0] is None, x))


@pytest.mark.parametrize("stored,batch,expected", [
    (None, [("a", 1.0, 1), ("b", 2.0, 2)], [("a", 1.0), ("b", 2.0)]),
    ([("a", 1.0, 1), ("b", 2.0, 2)], [("b", 3.0, 3), ("c", 4.0, 4)], [("a", 1.0), ("b", 3.0), ("c", 4.0)]),
    ([("a", 1.0, 1)], [("a", 2.0, 2), ("a", 3.0, 3)], [("a", 3.0)]),
    ([("a", 1.0, 1)], [("a", None, 2)], [("a", None)]),
    ([(None, 1.0, 1)], [(None, 2.0, 2)], [(None, 2.0)]),
    ([("a", 1.0, 1)], [], [("a", 1.0)]),
])
def test_upsert_cases(spark, lake_dir, stored, batch, expected):
    path = f"{lake_dir}/kv"
    if stored is not None:
        create_table(spark, _df(spark, stored), KV, path, order_by=["seq"])
    upsert(spark, _df(spark, batch), KV, path, order_by=["seq"])
    if stored is None and not batch:
        return
    assert _kv(spark, path) == expected


def test_upsert_twice_changes_nothing(spark, lake_dir):
    path = f"{lake_dir}/kv"
    create_table(spark, _df(spark, [("a", 1.0, 1), ("b", 2.0, 2)]), KV, path, order_by=["seq"])
    batch = _df(spark, [("b", 3.0, 3), (None, 5.0, 4)])
    upsert(spark, batch, KV, path, order_by=["seq"])
    once = _kv(spark, path)
    upsert(spark, batch, KV, path, order_by=["seq"])
    assert _kv(spark, path) == once == [("a", 1.0), ("b", 3.0), (None, 5.0)]


def test_empty_key_list_is_rejected(spark, lake_dir):
    with pytest.raises(ValueError):
        upsert(spark, _df(spark, [("a", 1.0, 1)]), KV, f"{lake_dir}/kv", keys=[])


def test_missing_key_column_is_rejected(spark, lake_dir):
    with pytest.raises(KeyError):
        upsert(spark, _df(spark, [("a", 1.0, 1)]), KV, f"{lake_dir}/kv", keys=["nope"])


def test_conflicting_rows_without_order_are_rejected(spark, lake_dir):
    with pytest.raises(ValueError):
        upsert(spark, _df(spark, [("a", 1.0, 1), ("a", 2.0, 1)]).drop("seq").withColumn("seq", F.lit(1)),
               KV, f"{lake_dir}/kv")


def test_identical_repeats_collapse_without_order(spark, lake_dir):
    path = f"{lake_dir}/kv"
    upsert(spark, _df(spark, [("a", 1.0, 1), ("a", 1.0, 1)]), KV, path)
    assert _kv(spark, path) == [("a", 1.0)]


def _rate(d, ccy, days, rate):
    # Rate rows made up for the test.
    return (d, ccy, days, "spot" if days == 0 else "3M", rate, rate)


def test_rate_upsert_rewrites_only_touched_partitions(spark, lake_dir):
    path = f"{lake_dir}/exchange_rate"
    rows = [_rate(dt.date(2023, 12, 29), "JPY", 0, 140.0), _rate(dt.date(2024, 1, 2), "JPY", 0, 141.0),
            _rate(dt.date(2024, 1, 2), "JPY", 0, 141.5)]  # a stale duplicate key, as stored tables hold
    schema = EXCHANGE_RATE.schema
    from fxlake.sources.lake import adopt_table
    adopt_table(spark, spark.createDataFrame(rows, schema), EXCHANGE_RATE, path)
    before = sorted(glob.glob(f"{path}/year=2023/month=12/*.parquet"))
    upsert(spark, spark.createDataFrame([_rate(dt.date(2024, 1, 3), "JPY", 0, 142.0)], schema), EXCHANGE_RATE,
           path, unique=True)
    assert sorted(glob.glob(f"{path}/year=2023/month=12/*.parquet")) == before
    got = sorted((str(r.asof_dt), r.rate) for r in read_table(spark, EXCHANGE_RATE, path).collect())
    # The stored duplicate survives: the batch does not hold its key.
    assert got == [("2023-12-29", 140.0), ("2024-01-02", 141.0), ("2024-01-02", 141.5), ("2024-01-03", 142.0)]
    assert not {"year", "month"} & set(read_table(spark, EXCHANGE_RATE, path).columns)
    assert {"year", "month"} <= set(read_table_storage(spark, EXCHANGE_RATE, path).columns)
    only_jan = read_table(spark, EXCHANGE_RATE, path, start="2024-01-01", end="2024-01-31")
    assert sorted(str(r.asof_dt) for r in only_jan.collect()) == ["2024-01-02", "2024-01-02", "2024-01-03"]


def test_null_date_rows_are_kept_and_matched(spark, lake_dir):
    path = f"{lake_dir}/exchange_rate"
    schema = EXCHANGE_RATE.schema
    create_table(spark, spark.createDataFrame([_rate(None, "EUR", 0, 1.1), _rate(dt.date(2024, 1, 2), "EUR", 0, 1.2)],
                                              schema), EXCHANGE_RATE, path)
    upsert(spark, spark.createDataFrame([_rate(None, "EUR", 0, 1.3)], schema), EXCHANGE_RATE, path)
    got = sorted((str(r.asof_dt), r.rate) for r in read_table(spark, EXCHANGE_RATE, path).collect())
    assert got == [("2024-01-02", 1.2), ("None", 1.3)]


def test_create_refuses_an_existing_table(spark, lake_dir):
    path = f"{lake_dir}/kv"
    create_table(spark, _df(spark, [("a", 1.0, 1)]), KV, path)
    with pytest.raises(FileExistsError):
        create_table(spark, _df(spark, [("b", 1.0, 1)]), KV, path)


def test_reordered_batch_columns_are_matched_by_name(spark, lake_dir):
    path = f"{lake_dir}/kv"
    create_table(spark, _df(spark, [("a", 1.0, 1)]), KV, path)
    swapped = spark.createDataFrame([(2, 5.0, "a")], "seq int, v double, k string")
    upsert(spark, swapped, KV, path)
    assert _kv(spark, path) == [("a", 5.0)]


def test_a_stop_while_partitions_are_replaced_is_completed(spark, lake_dir, monkeypatch):
    path = f"{lake_dir}/exchange_rate"
    schema = EXCHANGE_RATE.schema
    create_table(spark, spark.createDataFrame([_rate(dt.date(2024, 1, 2), "EUR", 0, 1.1)], schema), EXCHANGE_RATE, path)

    def stopped(df, spec, target):
        for file in glob.glob(f"{target}/year=2024/month=1/*.parquet"):
            os.remove(file)
        raise OSError("stopped after the old partition was deleted")

    batch = spark.createDataFrame([_rate(dt.date(2024, 1, 3), "EUR", 0, 1.2)], schema)
    with monkeypatch.context() as patched:
        patched.setattr(lake, "_write_partitions", stopped)
        with pytest.raises(OSError):
            upsert(spark, batch, EXCHANGE_RATE, path)
    for _ in range(2):
        got = sorted((str(r.asof_dt), r.rate) for r in read_table(spark, EXCHANGE_RATE, path).collect())
        assert got == [("2024-01-02", 1.1), ("2024-01-03", 1.2)]
        upsert(spark, batch, EXCHANGE_RATE, path)


def test_an_interrupted_first_write_is_done_again(spark, lake_dir, monkeypatch):
    path = f"{lake_dir}/exchange_rate"
    rows = spark.createDataFrame([_rate(dt.date(2023, 12, 29), "EUR", 0, 1.1), _rate(dt.date(2024, 1, 2), "EUR", 0, 1.2)],
                                 EXCHANGE_RATE.schema)
    write = lake._write_partitions

    def halfway(df, spec, target):
        write(df.where("year = 2023"), spec, target)
        raise OSError("stopped after the first partition")

    with monkeypatch.context() as patched:
        patched.setattr(lake, "_write_partitions", halfway)
        with pytest.raises(OSError):
            lake.adopt_table(spark, rows, EXCHANGE_RATE, path)
    assert not lake.table_exists(spark, path)
    lake.adopt_table(spark, rows, EXCHANGE_RATE, path)
    assert read_table(spark, EXCHANGE_RATE, path).count() == 2


def test_a_key_whose_rows_differ_in_any_column_has_no_value(spark):
    day = dt.date(2025, 3, 12)
    rows = [(day, "CHF", 0, "spot", None, 0.9), (day, "CHF", 0, "spot", 0.9, 0.9),  # one rate is missing
            (day, "KRW", 0, "spot", 1300.0, 1300.0), (day, "KRW", 0, "spot", 1300.0, None),  # one converted rate is
            (day, "JPY", 0, "spot", 150.0, 150.0), (day, "JPY", 0, "spot", 150.0, 150.0)]
    got = {r.currency: r.spot for r in spot_panel(spark.createDataFrame(rows, EXCHANGE_RATE.schema)).collect()}
    assert got == {"CHF": None, "KRW": None, "JPY": 150.0}
