"""Run one named job from the command line.

    python -m salesmart <job> <source_dir> [--out PATH] [--rows N] [--root PATH]
    spark-submit --py-files salesmart.zip -m salesmart entry_monthly_trend s3a://extracts/

Without ``--out`` the first rows are shown; with it the whole result is
written as Parquet to PATH (which must not exist yet).  With ``--root`` the
job works on the warehouse stored there, and later runs continue it.  A job
whose data checks fail prints their report and exits with status 1.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from . import jobs
from .operators.quality import ChecksFailed
from .plans.workspace import STORED_CONF, WAREHOUSE_CONF


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesmart", description="Run a named salesmart job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir", help="folder holding one <table>.parquet per source table")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--root", help="folder of a lasting warehouse; without it, tables go to a folder of this run")
    parser.add_argument("--stored", action="store_true",
                        help="with --root: run only the job's own stage, on the tables stored there")
    parser.add_argument("--rows", type=int, default=20, help="rows to show (default 20)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"salesmart-{args.job}").getOrCreate()
    if args.root:
        spark.conf.set(WAREHOUSE_CONF, args.root)
        spark.conf.set(STORED_CONF, str(args.stored).lower())
    try:
        result = getattr(jobs, args.job)(spark, args.source_dir)
    except ChecksFailed as failed:
        failed.report.show(failed.report.count(), truncate=False)
        print(failed, file=sys.stderr)
        return 1
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
