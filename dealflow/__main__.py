"""Run one job over a folder of landed tables and write its result as Parquet.

    spark-submit --py-files dealflow.zip -m dealflow <job> <landed-folder> <output-path>
    python -m dealflow list

The output path must not exist yet; each run writes a new result.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from dealflow.plans import jobs
from dealflow.streaming import jobs as streaming_jobs


def available_jobs() -> dict:
    """Job name to function of (spark, folder), batch and streaming."""
    found = {}
    for module in (jobs, streaming_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "root"]:
                found[name.removesuffix("_job")] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="dealflow", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list' to print the job names")
    parser.add_argument("landed", nargs="?", help="folder holding board_pages, deal_items, order_items and board_columns")
    parser.add_argument("output", nargs="?", help="Parquet path for the result")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.job == "list":
        print("\n".join(sorted(known)))
        return 0
    if args.job not in known or not args.landed or not args.output:
        parser.error(f"unknown job or missing paths; jobs: {', '.join(sorted(known))}")
    spark = SparkSession.builder.appName(f"dealflow-{args.job}").getOrCreate()
    known[args.job](spark, args.landed).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
