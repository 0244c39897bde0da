"""Keyed Parquet tables partitioned by date, and the upsert that maintains them.

A lake table is a Parquet directory partitioned as ``year=YYYY/month=M`` of
``asof_dt``.  An upsert reads only the partitions its batch touches, drops
stored rows whose key the batch holds (NULL key parts match NULL), appends
the batch, stages the merged partitions under the session's checkpoint
folder and then replaces exactly those partitions with dynamic partition
overwrite.  Other partitions are never rewritten.

The merged partitions are first written as a whole beside the table, in
``<table>.commits``, and then replace the old ones.  If a run stops in between,
that copy stays: readers take its partitions from there and write nothing, and
the next job that writes the table completes the replacement.  A batch that only
fills one partition without rows needs no copy: its folder appears as a whole or
not at all.  A table counts
as existing only after its first write finished, so an interrupted first write
is simply done again.  Run one writing job per table at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxlake.functions.dates import utc_date
from fxlake.operators.keys import collapse_identical, keep_last
from fxlake.operators.merge import merge_rows
from fxlake.tables import TableSpec

_MAX_RECORDS_PER_FILE = 5_000_000
_COMPLETE = "_COMPLETE"
_READY = "_READY"
_APPLIED = "_APPLIED"


def scratch_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or ``setCheckpointDir``)."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    ckpt = spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A fresh, unused folder under the shared scratch folder."""
    return f"{scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def _mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def table_exists(spark: SparkSession, path: str) -> bool:
    """True once the first write of a table has finished."""
    return path_exists(spark, f"{path}/{_COMPLETE}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def storage_schema(spec: TableSpec) -> T.StructType:
    extra = [T.StructField(c, T.IntegerType()) for c in spec.partition_cols if c not in spec.columns]
    return T.StructType([*spec.schema.fields, *extra])


def read_table(spark: SparkSession, spec: TableSpec, path: str, start=None, end=None) -> DataFrame:
    """Read a lake table with its declared schema (a storage-only partition column hidden).

    With ``start``/``end`` only the partitions covering those dates are read
    and rows outside them are filtered out.
    """
    df = read_table_storage(spark, spec, path)
    for copy in _unfinished(spark, path):
        new = spark.read.schema(storage_schema(spec)).parquet(f"{copy}/rows")
        replaced = _in_partitions(new.select(*spec.partition_cols).unionByName(_emptied(spark, spec, copy)), spec)
        df = df.where(~F.coalesce(replaced, F.lit(False))).unionByName(new)
    if start is not None or end is not None:
        df = df.where(partition_range(spec, start, end))
        if start is not None:
            df = df.where(F.col(spec.partition_from) >= F.lit(start).cast("date"))
        if end is not None:
            df = df.where(F.col(spec.partition_from) <= F.lit(end).cast("date"))
    return df.select(*spec.columns)


def write_run_log(spark: SparkSession, rows: DataFrame, folder: str, spec: TableSpec) -> DataFrame:
    """Write a job's output batch once under ``folder`` (a fresh run folder) and read it back.

    The log records what the run produced, and reading it back spares the
    caller a second evaluation of the plan that made it.
    """
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    rows.select(*spec.columns).write.parquet(path)
    return spark.read.schema(spec.schema).parquet(path)


def read_table_storage(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """Read a lake table including its storage partition column."""
    return spark.read.schema(storage_schema(spec)).parquet(path)


def _derived(spec: TableSpec, name: str) -> F.Column:
    if name == "bucket":
        return F.pmod(F.xxhash64(*spec.keys), F.lit(spec.partition_buckets or 1)).cast("int")
    day = F.col(spec.partition_from)
    if spec.schema[spec.partition_from].dataType.typeName() == "timestamp":
        day = utc_date(day)
    if name == "year":
        return F.year(day).cast("int")
    if name == "month":
        return F.month(day).cast("int")
    raise ValueError(f"unknown partition column {name!r}")


def _with_partition(df: DataFrame, spec: TableSpec) -> DataFrame:
    missing = {c: _derived(spec, c) for c in spec.partition_cols if c not in df.columns}
    return df.withColumns(missing) if missing else df


def partition_key(spec: TableSpec) -> F.Column:
    """One integer per storage partition, over the partition columns (``year*100+month``)."""
    cols = spec.partition_cols
    if cols == ("year", "month"):
        return F.col("year") * 100 + F.col("month")
    if len(cols) == 1:
        return F.col(cols[0])
    raise ValueError(f"no partition key for {cols}")


def partition_range(spec: TableSpec, start=None, end=None) -> F.Column:
    """Predicate on the partition columns covering dates ``start..end``, for pruning."""
    cond = F.lit(True)
    if spec.partition_cols not in (("year", "month"), ("year",)):
        return cond
    key = partition_key(spec)

    def of(d):
        d = F.lit(d).cast("date")
        return F.year(d) * 100 + F.month(d) if "month" in spec.partition_cols else F.year(d)

    if start is not None:
        cond = cond & (key >= of(start))
    if end is not None:
        cond = cond & (key <= of(end))
    return cond


def validate_keys(batch: DataFrame, keys: Sequence[str]) -> list[str]:
    """Reject an empty key list (``ValueError``) or a key the batch lacks (``KeyError``)."""
    keys = list(keys or [])
    if not keys:
        raise ValueError("key list must name at least one column")
    missing = [k for k in keys if k not in batch.columns]
    if missing:
        raise KeyError(f"key columns missing from the batch: {missing}")
    return keys


def prepare_batch(batch: DataFrame, spec: TableSpec, keys: Sequence[str] | None = None,
                  order_by: Sequence[str] | None = None, unique: bool = False) -> DataFrame:
    """Validate keys, reduce the batch to one row per key and conform it to the table schema.

    With ``order_by`` the greatest row per key wins.  Without it, exact
    repeats collapse and differing rows for one key raise ``ValueError``,
    unless the caller states the keys are ``unique`` already.
    """
    keys = validate_keys(batch, keys if keys is not None else spec.keys)
    if order_by:
        batch = keep_last(batch, keys, order_by)
    elif not unique:
        batch = collapse_identical(batch.select(*spec.columns), keys)
    missing = set(spec.columns) - set(batch.columns)
    if missing:
        raise ValueError(f"batch lacks columns {sorted(missing)} of {spec.name}")
    out = batch.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])
    return _with_partition(out, spec)


def _write_partitions(df: DataFrame, spec: TableSpec, path: str) -> None:
    # Rebalance on the partition columns: adaptive execution then gathers each
    # small partition into few files and splits a large one over many tasks.
    parts = list(spec.partition_cols)
    sort_cols = parts + [k for k in spec.keys if k in df.columns and k not in parts]
    (df.hint("rebalance", *parts)
       .sortWithinPartitions(*sort_cols)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .option("maxRecordsPerFile", _MAX_RECORDS_PER_FILE)
       .partitionBy(*parts)
       .parquet(path))


def _first_write(spark: SparkSession, df: DataFrame, spec: TableSpec, path: str) -> None:
    _write_partitions(df, spec, path)
    _mark(spark, f"{path}/{_COMPLETE}")


def _partition_schema(spec: TableSpec) -> T.StructType:
    return T.StructType([T.StructField(c, T.IntegerType()) for c in spec.partition_cols])


def _emptied(spark: SparkSession, spec: TableSpec, copy: str) -> DataFrame:
    """The partitions of which a replacement leaves nothing."""
    if path_exists(spark, f"{copy}/emptied"):
        return spark.read.schema(_partition_schema(spec)).parquet(f"{copy}/emptied")
    return spark.createDataFrame([], _partition_schema(spec))


def _unfinished(spark: SparkSession, path: str) -> list[str]:
    """Complete copies of partitions that a stopped run has not moved into the table."""
    fs, folder = _fs_path(spark, f"{path}.commits")
    copies = sorted(s.getPath().toString() for s in fs.listStatus(folder)) if fs.exists(folder) else []
    return [c for c in copies if path_exists(spark, f"{c}/{_READY}") and not path_exists(spark, f"{c}/{_APPLIED}")]


def _apply(spark: SparkSession, spec: TableSpec, path: str, copy: str) -> None:
    _write_partitions(spark.read.schema(storage_schema(spec)).parquet(f"{copy}/rows"), spec, path)
    held = T.StructType([f for f in spec.schema.fields if f.name not in spec.partition_cols])
    emptied = _emptied(spark, spec, copy).collect() if path_exists(spark, f"{copy}/emptied") else []
    for part in emptied:  # a few months
        names = [f"{c}={'__HIVE_DEFAULT_PARTITION__' if part[c] is None else part[c]}" for c in spec.partition_cols]
        spark.createDataFrame([], held).write.mode("overwrite").parquet("/".join([path, *names]))
    _mark(spark, f"{copy}/{_APPLIED}")


def complete_replacements(spark: SparkSession, spec: TableSpec, path: str) -> None:
    """Finish what a stopped run left.  For jobs that write the table."""
    for copy in _unfinished(spark, path):
        _apply(spark, spec, path, copy)


def _replace_partitions(spark: SparkSession, merged: DataFrame, spec: TableSpec, path: str,
                        touched: DataFrame | None = None) -> None:
    """Replace the partitions that ``merged`` holds with its rows, and empty those of ``touched`` that it lacks."""
    copy = f"{path}.commits/{uuid.uuid4().hex}"
    merged.write.parquet(f"{copy}/rows")
    if touched is not None:
        parts = list(spec.partition_cols)
        left = spark.read.schema(storage_schema(spec)).parquet(f"{copy}/rows").select(*parts)
        touched.select(*parts).distinct().exceptAll(left.distinct()).coalesce(1).write.parquet(f"{copy}/emptied")
    _mark(spark, f"{copy}/{_READY}")
    _apply(spark, spec, path, copy)
    remove_own_folder(spark, copy)


def _partitions_of(rows: DataFrame, spec: TableSpec) -> list[int | None]:
    """The storage partitions that ``rows`` touch."""
    # One value per partition (a month or year): a short list, whatever the number of rows.
    return [r[0] for r in rows.select(partition_key(spec).alias("k")).distinct().collect()]


def _in_partitions(rows: DataFrame, spec: TableSpec) -> F.Column:
    """Predicate on the storage partitions that ``rows`` touch, for pruning."""
    return _among(_partitions_of(rows, spec), spec)


def _among(parts: Sequence[int | None], spec: TableSpec) -> F.Column:
    key = partition_key(spec)
    known = key.isin([p for p in parts if p is not None]) if any(p is not None for p in parts) else F.lit(False)
    return known | key.isNull() if None in parts else known


def replace_dates(spark: SparkSession, rows: DataFrame, spec: TableSpec, path: str, dates: DataFrame,
                  ccys: Sequence[str] | None = None) -> None:
    """Make ``rows`` the only ones stored for ``dates`` (``asof_dt``) and the currencies given."""
    complete_replacements(spark, spec, path)
    new = _with_partition(rows.select(*spec.columns), spec).checkpoint()
    dated = _with_partition(dates.select("asof_dt").distinct(), spec)
    stored = spark.read.schema(storage_schema(spec)).parquet(path).where(_in_partitions(dated, spec))
    listed = F.broadcast(dated.select("asof_dt", F.lit(True).alias("_listed")))
    replaced = F.col("_listed").isNotNull() & (F.col("currency").isin(list(ccys)) if ccys else F.lit(True))
    kept = stored.join(listed, "asof_dt", "left").where(~replaced).select(*new.columns)
    _replace_partitions(spark, kept.unionByName(new), spec, path, stored)


def rebuild_table(spark: SparkSession, rows: DataFrame, spec: TableSpec, path: str) -> None:
    """Write a table with one row per key anew; rows of an earlier build go."""
    if table_exists(spark, path):
        replace_dates(spark, rows, spec, path, read_table(spark, spec, path))
    else:
        _first_write(spark, prepare_batch(rows, spec, unique=True), spec, path)


def create_table(spark: SparkSession, batch: DataFrame, spec: TableSpec, path: str,
                 keys: Sequence[str] | None = None, order_by: Sequence[str] | None = None,
                 unique: bool = False) -> None:
    """First write of a keyed table: validate keys, one row per key, partitioned by date."""
    prepared = prepare_batch(batch, spec, keys, order_by, unique)
    if table_exists(spark, path):
        raise FileExistsError(f"{spec.name} already exists at {path}")
    _first_write(spark, prepared, spec, path)


def adopt_table(spark: SparkSession, rows: DataFrame, spec: TableSpec, path: str) -> None:
    """Store an existing table's rows as they are (duplicates kept) in the lake layout."""
    out = rows.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])
    _first_write(spark, _with_partition(out, spec), spec, path)


def upsert(spark: SparkSession, batch: DataFrame, spec: TableSpec, path: str,
           keys: Sequence[str] | None = None, order_by: Sequence[str] | None = None,
           unique: bool = False, materialized: bool = False) -> None:
    """Replace stored rows whose key is in the batch, insert new keys, keep the rest.

    Whole rows are replaced, so a NULL in the batch overwrites a stored value;
    no key is ever deleted and stored duplicates of other keys survive.
    Creates the table when it does not exist.
    ``materialized`` states that the batch is already a plain read of
    written files (not derived from the target), so it is not staged again.
    """
    keys = validate_keys(batch, keys if keys is not None else spec.keys)
    prepared = prepare_batch(batch, spec, keys, order_by, unique)
    if not table_exists(spark, path):
        _first_write(spark, prepared, spec, path)
        return
    complete_replacements(spark, spec, path)
    staging = new_scratch_path(spark, f"staging-{spec.name}")
    try:
        if materialized:
            staged = prepared
        else:
            prepared.write.parquet(staging)
            staged = spark.read.schema(storage_schema(spec)).parquet(staging)
        parts = _partitions_of(staged, spec)
        if not parts:
            return
        stored = spark.read.schema(storage_schema(spec)).parquet(path).where(_among(parts, spec))
        if len(parts) == 1 and stored.isEmpty():
            _write_partitions(staged, spec, path)
            return
        _replace_partitions(spark, merge_rows(stored, staged, keys), spec, path)
    finally:
        remove_own_folder(spark, staging)
