"""Run one folder job and write its result.

Usage (any Spark deployment)::

    spark-submit tillsight/cli.py JOB FOLDER OUTPUT [--format parquet|csv|json] [--mode overwrite|append]

JOB is a function of ``tillsight.plans.folder_jobs`` (``top_products``,
``sales_report``, ``monthly_revenue``, ...), FOLDER holds the sales tables as
``<name>.parquet``, and OUTPUT is where the result is written by the executors.
``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def job_names() -> list[str]:
    from tillsight.plans import folder_jobs

    return sorted(
        name
        for name, fn in inspect.getmembers(folder_jobs, inspect.isfunction)
        if fn.__module__ == folder_jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run a tillsight folder job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--mode", default="overwrite", choices=["overwrite", "append"])
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.folder and args.output):
        parser.error("JOB, FOLDER and OUTPUT are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; use --list")

    from pyspark.sql import SparkSession

    from tillsight.plans import folder_jobs

    spark = SparkSession.builder.appName(f"tillsight-{args.job}").getOrCreate()
    result = getattr(folder_jobs, args.job)(spark, args.folder)
    writer = result.write.mode(args.mode).format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
