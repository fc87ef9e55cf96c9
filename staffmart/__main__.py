"""Command line: run one job over a folder of raw tables.

    python -m staffmart run_full_refresh /data/recruiting --store /warehouse/staffmart
    python -m staffmart open_reqs_month_end /data/recruiting --show 30
    python -m staffmart list

Reports are printed (``--show`` rows); build jobs write to the table store
and print what they wrote.  Any ``--conf key=value`` is passed to the session.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from staffmart.plans import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="staffmart", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("source", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--store", help="table store root (spark.staffmart.store)")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--conf", action="append", default=[], help="extra key=value settings")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.source:
        parser.error("give a job from 'list' and a source folder")
    builder = SparkSession.builder.appName(f"staffmart-{args.job}")
    for kv in args.conf:
        key, _, value = kv.partition("=")
        builder = builder.config(key, value)
    if args.store:
        builder = builder.config("spark.staffmart.store", args.store)
    spark = builder.getOrCreate()
    result = getattr(jobs, args.job)(spark, args.source)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
