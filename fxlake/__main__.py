"""Run one job from the command line, locally or under spark-submit.

    python -m fxlake build_return_table /data/fx --lake-dir /lake/fx
    spark-submit --py-files fxlake.zip fxlake/__main__.py stage_quote_feed /data/fx --lake-dir /lake/fx

The result is written as Parquet to ``--out`` when given, otherwise its row
count is printed.  Jobs that write take ``--lake-dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from fxlake.plans import (analytics, audits, calendars, carry, clean, feed, fixes, imm_curve, point_in_time, readers, refresh,
                          returns, risk, sheets, signals, strategy, versions)
from fxlake.session import configure
from fxlake.streaming import feed_streams

MODULES = (returns, carry, readers, calendars, fixes, sheets, feed, refresh, audits, analytics, clean, signals, strategy, risk,
           point_in_time, imm_curve, versions, feed_streams)


def jobs() -> dict:
    """Every public job: a function whose first two parameters are ``spark`` and ``source_dir``."""
    out = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    table = jobs()
    parser = argparse.ArgumentParser(prog="python -m fxlake", description="Run one fxlake job.")
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("source_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--lake-dir", help="root of the lake that writing jobs maintain")
    parser.add_argument("--start", help="first date, yyyy-mm-dd")
    parser.add_argument("--end", help="last date, yyyy-mm-dd")
    parser.add_argument("--ccys", nargs="+", help="currencies")
    parser.add_argument("--tenor", help="forward tenor of returns: 1M, 3M, 6M or 1Y")
    parser.add_argument("--tenor-days", type=int, help="forward tenor in days")
    parser.add_argument("--n-days", type=int, help="return horizon in observations")
    parser.add_argument("--sheet-format", choices=["parquet", "csv"], help="format of the wide sheets")
    parser.add_argument("--out", help="write the job's result here as Parquet")
    args = parser.parse_args(argv)
    fn = table[args.job]
    given = {k: v for k, v in vars(args).items() if k not in ("job", "source_dir", "out") and v is not None}
    if unknown := sorted(set(given) - set(inspect.signature(fn).parameters)):
        parser.error(f"{args.job} takes no {', '.join(unknown)}")
    spark = configure(SparkSession.builder.appName(f"fxlake-{args.job}").getOrCreate())
    df = fn(spark, args.source_dir, **given)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        print(f"{args.job}: {df.count()} rows")


if __name__ == "__main__":
    main()
