"""Run one job over a tables folder and store its result.

    python -m aviolake JOB TABLES_FOLDER OUTPUT [--format parquet|json|csv] [--as-of TIME] [--load-time TIME] [--day DATE]
    spark-submit --py-files aviolake.zip aviolake/__main__.py JOB TABLES_FOLDER OUTPUT
    python -m aviolake --list

The session comes from ``spark-submit`` (or a local default); the result is
written by Spark's own writers, never collected to the driver.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from aviolake import jobs


def available_jobs() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "folder"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="aviolake", description="Run an aviolake job over a tables folder.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--as-of", type=dt.datetime.fromisoformat, help="clock of the reports and of retention (UTC)")
    parser.add_argument("--load-time", type=dt.datetime.fromisoformat, help="stamp of the rows a load writes (UTC)")
    parser.add_argument("--day", type=dt.date.fromisoformat, help="landing day to replay")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list:
        for name in sorted(known):
            print(name)
        return 0
    if not (args.job and args.tables and args.output):
        parser.error("job, tables and output are required")
    if args.job not in known:
        parser.error(f"unknown job {args.job!r}; see --list")
    if args.as_of:
        jobs.REPORT_AS_OF = jobs.RETENTION_NOW = args.as_of
    jobs.MONTH_END_LOAD = args.load_time or jobs.MONTH_END_LOAD
    jobs.REPLAY_DAY = args.day or jobs.REPLAY_DAY
    spark = SparkSession.builder.appName(f"aviolake-{args.job}").getOrCreate()
    result = known[args.job](spark, args.tables)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
