"""Command line: run one job over a folder of raw tables and write its result.

    python -m shopwright list
    python -m shopwright run sales_report --raw s3a://shop/raw --out s3a://shop/reports/sales
    spark-submit --py-files shopwright.zip -m shopwright run build_warehouse --raw ... --out ...

The result is written as Parquet (replacing an earlier copy) unless ``--show`` is given.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shopwright.plans import (
    approximate,
    audits,
    curated,
    customers,
    engagement,
    graph,
    incremental,
    marketing,
    models,
    operations,
    reports,
    returns,
    sales,
    warehouse,
)
from shopwright.sources import staging

_MODULES = (
    curated,
    warehouse,
    reports,
    sales,
    customers,
    returns,
    operations,
    marketing,
    engagement,
    audits,
    approximate,
    graph,
    incremental,
    models,
    staging,
)


def available_jobs() -> dict:
    """Every ``run_<name>(spark, root)`` job of the library, by name."""
    jobs = {}
    for module in _MODULES:
        for attr, fn in vars(module).items():
            if attr.startswith("run_") and callable(fn):
                jobs[attr[len("run_"):]] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopwright", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--raw", required=True, help="folder holding <table>.parquet for the twelve raw tables")
    run.add_argument("--out", help="where to write the result as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    run.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            print(f"{name:32s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    if not args.out and not args.show:
        parser.error("give --out or --show")

    from shopwright.session import build_session

    spark = build_session(app_name=f"shopwright-{args.job}", shuffle_partitions=args.shuffle_partitions)
    result = jobs[args.job](spark, args.raw)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        result.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
