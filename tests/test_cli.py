"""The command line runs any job and writes its result."""

from __future__ import annotations

import os

from fxlake.__main__ import main


def test_cli_writes_the_result(spark, data_dir, tmp_path):
    out = tmp_path / "spot"
    main(["read_spot", os.path.join(data_dir, "sf0.001"), "--out", str(out)])
    assert spark.read.parquet(str(out)).count() == spark.read.parquet(
        os.path.join(data_dir, "sf0.001", "rate_store.parquet")).where(
        "tenor_days = 0 AND asof_dt IS NOT NULL").count()
