"""Run one standard job over a folder of extract tables and write its result.

    python -m dropledger <job> <tables folder> <output folder> [--master local[*]]

<job> is the name of a function in :mod:`dropledger.plans.standard`
(``order_rollup``, ``dashboard_overview``, ``tenant_rollup_build``, ...);
``python -m dropledger --list`` prints them.  The result is written as parquet
to the output folder (replacing what is there).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from dropledger.plans import standard


def available_jobs() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(standard, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == standard.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m dropledger", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master when no session is configured")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(available_jobs()))
        return 0
    if not (args.job and args.tables and args.output):
        parser.error("job, tables and output are required")
    if args.job not in available_jobs():
        parser.error(f"unknown job {args.job!r}; see --list")
    from pyspark import SparkConf

    from dropledger.session import build_session

    if args.master:
        spark = build_session(master=args.master)
    elif SparkConf().contains("spark.master"):
        # launched by spark-submit: keep the cluster's master and partition settings
        spark = build_session(master=None, shuffle_partitions=None)
    else:
        spark = build_session()
    result = getattr(standard, args.job)(spark, args.tables)
    result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
