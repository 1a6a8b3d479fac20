"""Command line: run a job over a folder of raw tables.

    python -m clientele rebuild DATA_DIR          rebuild and publish every warehouse layer
    python -m clientele export DATA_DIR           rebuild, then export the marts as CSV folders
    python -m clientele run JOB DATA_DIR [--show N]   run one job and print its first rows
    python -m clientele list                      list the jobs
"""

from __future__ import annotations

import argparse
import sys

from clientele.plans import analytics, history, incremental, ingest, marts, quality, reports, warehouse
from clientele.session import build_session
from clientele.streaming import customers as stream_customers
from clientele.streaming import purchases as stream_purchases
from clientele.streaming import returning as stream_returning
from clientele.streaming import runlog as stream_runlog

MODULES = [marts, quality, reports, analytics, history, incremental, ingest, warehouse,
           stream_purchases, stream_customers, stream_returning, stream_runlog]
# Jobs that need more than a data folder, and helpers that are not jobs.
NOT_JOBS = {"ingest_customer_csv", "customer_dimension", "customer_rfm", "customer_health", "purchase_metrics",
            "cohort_grid", "marts", "monthly_snapshot_dates", "apply_purchase_batches", "refresh_dimension", "run_ingest"}


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and name not in NOT_JOBS and not isinstance(fn, type)
                    and fn.__code__.co_varnames[:2] == ("spark", "data_dir")):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clientele", description="Customer analytics jobs on Spark.")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from the environment")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("rebuild", "export"):
        sub.add_parser(name).add_argument("data_dir")
    run = sub.add_parser("run")
    run.add_argument("job", choices=sorted(jobs()))
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20)
    sub.add_parser("list")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(jobs()))
        return 0
    spark = build_session(args.master)
    if args.command == "rebuild":
        warehouse.rebuild_warehouse(spark, args.data_dir).show(truncate=False)
    elif args.command == "export":
        warehouse.export_marts_csv(spark, args.data_dir).show(truncate=False)
    else:
        jobs()[args.job](spark, args.data_dir).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
