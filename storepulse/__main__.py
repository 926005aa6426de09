"""Command line: run one job over a folder of tables.

    python -m storepulse list
    python -m storepulse run holiday_uplift_by_month --tables /data/tables --show 20
    python -m storepulse run prepare_sales_tables --tables /data/tables --out /data/out/features

``run`` prints the first rows (``--show``) or writes the whole result as
Parquet (``--out``); jobs that publish tables write them as part of running.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from storepulse.plans import analyses, dashboard, ingestion, models, patterns, preparation, profiles

MODULES = (analyses, profiles, preparation, ingestion, dashboard, models, patterns)


def jobs() -> dict:
    """Every job of the plans modules taking ``(spark, tables_dir)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="storepulse", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--out", help="write the whole result here as Parquet instead of printing")
    run.add_argument("--master", default=None, help="Spark master when no session is configured")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from pyspark.sql import SparkSession
    builder = SparkSession.builder.appName(f"storepulse-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = available[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
