"""Command line: list the jobs, or run one over a folder of source tables.

    python -m strata list
    python -m strata run sales_refresh /data/shop --lake-root /lake --show 20
    spark-submit --py-files strata.zip strata/__main__.py run stock_refresh hdfs:///data/shop --jdbc-url jdbc:...

A session already created by spark-submit is reused; otherwise a local one is
started.  Jobs that publish write to ``--lake-root`` (by default a fresh lake
in the session's ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from strata.plans import landing, lifecycle, models, orders, reports, sales, stock, streams

MODULES = (sales, stock, landing, lifecycle, orders, reports, streams, models)


def jobs() -> dict:
    """Every runnable job: ``run_<name>`` functions of the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                found[name[len("run_"):]] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m strata")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("source_dir", help="folder holding <table>.parquet for each source table")
    run.add_argument("--lake-root", default=None)
    run.add_argument("--jdbc-url", default=None)
    run.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:36s} {doc}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    fn = registry[args.job]
    spark = SparkSession.getActiveSession()
    if spark is None:
        from strata.session import build_session
        spark = build_session(f"strata-{args.job}")
    kwargs = {}
    params = inspect.signature(fn).parameters
    if "lake_root" in params and args.lake_root:
        kwargs["lake_root"] = args.lake_root
    if "jdbc_url" in params and args.jdbc_url:
        kwargs["jdbc_url"] = args.jdbc_url
    result = fn(spark, args.source_dir, **kwargs)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
