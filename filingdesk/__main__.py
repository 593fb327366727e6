"""Run one catalog job from the command line.

    python -m filingdesk top_form_types /data/filings            # show the result
    python -m filingdesk run_checks /data/filings --out /data/reports/checks
    python -m filingdesk --list

The folder holds the Parquet tables the job reads (see ``filingdesk.catalog``).  With ``--out``
the result is written as Parquet instead of shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from filingdesk import catalog


def jobs() -> dict:
    """Public catalog functions taking ``(spark, folder)``."""
    found = {}
    for name, fn in inspect.getmembers(catalog, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != catalog.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m filingdesk", description="Run a filing-index job on a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name, e.g. top_form_types")
    parser.add_argument("folder", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if not args.job or not args.folder:
        parser.error("a job and a folder are required (or --list)")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"filingdesk-{args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
