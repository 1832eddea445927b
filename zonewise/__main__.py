"""Command line: run the whole monthly batch, or one job, over a data folder.

    python -m zonewise monthly-run DATA_DIR OUT_DIR
    python -m zonewise job route_graph_report DATA_DIR [--show 20]
"""

from __future__ import annotations

import argparse

from zonewise.plans import analytics, estimates, ingest, month_store, monthly_run, reports, segments
from zonewise.streaming import jobs as streams

JOB_MODULES = (reports, analytics, ingest, month_store, segments, estimates, streams)


def _job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="zonewise")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("monthly-run", help="write every monthly report")
    run.add_argument("data_dir")
    run.add_argument("out_dir")
    one = sub.add_parser("job", help="run one job and print its first rows")
    one.add_argument("name")
    one.add_argument("data_dir")
    one.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName("zonewise").config("spark.ui.enabled", "false").getOrCreate()
    if args.command == "monthly-run":
        monthly_run.monthly_reports_run(spark, args.data_dir, args.out_dir).show(truncate=False)
    else:
        _job(args.name)(spark, args.data_dir).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
