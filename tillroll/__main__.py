"""Run one job from the command line and write its result.

    python -m tillroll JOB TABLES_DIR OUT [--format parquet|csv] [--master local[*]]
    python -m tillroll --list

The job reads the tables in TABLES_DIR and its result is written to OUT by
the executors (CSV with a header row, or Parquet).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillroll import jobs
from tillroll.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_")
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--master", default=None,
                        help="Spark master, e.g. local[*] (default: as configured)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.tables_dir and args.out):
        parser.error("JOB, TABLES_DIR and OUT are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    # without --master the session takes its master from spark-submit or the defaults
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
