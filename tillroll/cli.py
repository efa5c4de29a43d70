"""Run one report job from the command line and save its result as Parquet.

    spark-submit --py-files tillroll.zip tillroll/cli.py JOB DATA_DIR OUT_PATH
    python -m tillroll.cli --list

``JOB`` is any report job of :mod:`tillroll.plans` that needs only the data
folder (model-backed jobs take a client object and are run from Python).
The result is written to ``OUT_PATH``; an existing path is an error.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from tillroll.plans import (
    agent_logs,
    customer_reports,
    generation_jobs,
    loading,
    order_jobs,
    regional_reports,
    reporting_jobs,
    sales_reports,
    upkeep_jobs,
)
from tillroll.streaming import tool_audit, tool_usage

MODULES = [sales_reports, customer_reports, regional_reports, reporting_jobs, generation_jobs, loading,
           agent_logs, order_jobs, upkeep_jobs, tool_audit, tool_usage]


def jobs() -> dict[str, Callable]:
    """Report jobs callable as ``job(spark, data_dir)`` with every other argument defaulted."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith(("_", "load")):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] != ["spark", "data_dir"]:
                continue
            if all(p.default is not inspect.Parameter.empty for p in params[2:]):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run a tillroll report job and save its result.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_path", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(available))
        return 0
    if args.job not in available or not args.data_dir or not args.out_path:
        parser.error(f"need a known JOB, DATA_DIR and OUT_PATH (see --list); got {args.job!r}")
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"tillroll-{args.job}").getOrCreate()
    available[args.job](spark, args.data_dir).write.parquet(args.out_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
