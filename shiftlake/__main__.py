"""Run one job from the command line.

    python -m shiftlake list
    python -m shiftlake run JOB TABLES_DIR [--out PATH] [--format parquet|csv] [--show N]

``TABLES_DIR`` holds one ``<table>.parquet`` dataset per table. With ``--out`` the job's
result is written there (replacing earlier output); otherwise ``--show`` rows are printed.
The Spark session comes from the environment (``spark-submit`` settings, or local mode).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shiftlake.plans import jobs


def _jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run it; returns the process exit code."""
    parser = argparse.ArgumentParser(prog="python -m shiftlake", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    available = _jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:36s} {doc}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; try: python -m shiftlake list", file=sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"shiftlake {args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", "true").csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
