"""Run one report or job over a folder of desk tables from the command line.

    python -m clubops member_roster /data/desk                 # print the first rows
    python -m clubops sales_stats /data/desk --out /data/out    # write the result as Parquet
    python -m clubops --list                                    # names of the available reports
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from clubops import queries
from clubops.streaming import jobs


def available() -> dict:
    """Batch reports and jobs, plus the streams drained once (`stream_checkins`, ...)."""
    found = {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
    }
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.endswith("_query") and fn.__module__ == jobs.__name__:
            found[name.removesuffix("_query")] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m clubops", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?", help="report or job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the desk tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder instead of printing")
    parser.add_argument("--rows", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--list", action="store_true", help="list the available reports and jobs")
    args = parser.parse_args(argv)
    reports = available()
    if args.list:
        print("\n".join(sorted(reports)))
        return 0
    if args.report not in reports or not args.folder:
        parser.error(f"give one of {', '.join(sorted(reports))} and a folder")
    spark = SparkSession.builder.appName(f"clubops-{args.report}").getOrCreate()
    result = reports[args.report](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
