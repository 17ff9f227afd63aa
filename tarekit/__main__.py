"""Command line: run one job or report over a landed data folder.

    python -m tarekit list
    python -m tarekit agg_site_daily /data/landing --show 20
    python -m tarekit rebuild_warehouse_from_landing /data/landing --warehouse s3://bucket/wh
    python -m tarekit fact_weighments /data/landing --output s3://bucket/exports/fact
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tarekit.plans import audits, dashboard, gold, history, incremental, jobs, layers, reports
from tarekit.streaming import runs

_MODULES = (layers, gold, dashboard, audits, reports, history, incremental, jobs, runs)


def available() -> dict:
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tarekit", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("source_dir", nargs="?", help="folder with the landed tables")
    parser.add_argument("--warehouse", help="warehouse root for jobs that write tables")
    parser.add_argument("--now", help="run clock, e.g. 2024-04-05 00:00:00")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    jobs_by_name = available()
    if args.job == "list":
        for name in sorted(jobs_by_name):
            print(name)
        return
    fn = jobs_by_name[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.warehouse and "warehouse_root" in params:
        kwargs["warehouse_root"] = args.warehouse
    if args.now and "now" in params:
        kwargs["now"] = args.now
    spark = SparkSession.builder.appName(f"tarekit-{args.job}").getOrCreate()
    result = fn(spark, args.source_dir, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
