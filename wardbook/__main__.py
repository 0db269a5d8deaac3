"""Run one report from the command line.

    python -m wardbook daily_census --data /data/extracts            # print it
    python -m wardbook visit_counts --data /data/extracts --out /reports/visit_counts --format csv
    python -m wardbook --list                                        # every report

The report runs with the standard parameters of :mod:`wardbook.jobs`; call
the functions in :mod:`wardbook.plans` for others.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from wardbook import jobs


def available() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "location"]
    }


def main(argv: list[str] | None = None) -> int:
    reports = available()
    parser = argparse.ArgumentParser(prog="python -m wardbook", description="Run one hospital report.")
    parser.add_argument("report", nargs="?", help="report name (see --list)")
    parser.add_argument("--data", help="folder holding one Parquet extract per table")
    parser.add_argument("--out", help="folder to write the report to (prints it when absent)")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--rows", type=int, default=50, help="rows to print when --out is absent")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    args = parser.parse_args(argv)
    if args.list or not args.report:
        for name in sorted(reports):
            print(name)
        return 0
    if args.report not in reports or not args.data:
        parser.error("give a report from --list and --data")
    from pyspark.sql import SparkSession

    from wardbook.plans.catalog import export_report
    from wardbook.session import local_session

    spark = SparkSession.getActiveSession() or local_session()
    df = reports[args.report](spark, args.data)
    if args.out:
        print(export_report(df, args.out, fmt=args.format))
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
