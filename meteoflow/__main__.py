"""Run one job over a folder of tables.

    python -m meteoflow list
    python -m meteoflow run temperature_summary /data/weather --output /data/out/summary
    python -m meteoflow run poll_and_stage /data/weather --root /data/warehouse
    WEATHER_KEY=... python -m meteoflow feed /data/weather --root /data/warehouse --url https://weather.example/data --key-variable WEATHER_KEY

Without --output the first rows are printed. --root names the folder a
writing job (load, sync, staging, streams) writes its tables to. feed polls a
weather service; its key comes from an environment variable, so that it shows
neither in the list of processes nor in any output.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

from pyspark.sql import SparkSession

from meteoflow.plans.catalog import JOBS
from meteoflow.plans.feeder import run_live_feeder
from meteoflow.sources.weather_api import http_fetcher


def main(argv=None) -> int:
    """Parse the command line and run the chosen job."""
    parser = argparse.ArgumentParser(prog="meteoflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("folder")
    run.add_argument("--output")
    run.add_argument("--root")
    run.add_argument("--rows", type=int, default=20)
    feed = sub.add_parser("feed")
    feed.add_argument("folder")
    for name in ("--root", "--url", "--key-variable"):
        feed.add_argument(name, required=True)
    feed.add_argument("--parallel-requests", type=int, default=8)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (inspect.getdoc(JOBS[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    name = args.job if args.command == "run" else args.command
    spark = SparkSession.builder.appName(f"meteoflow-{name}").config("spark.ui.enabled", "false").getOrCreate()
    if args.command == "feed":
        fetch = http_fetcher(os.environ.get(args.key_variable), args.url)
        outcomes = run_live_feeder(spark, args.folder, args.root, fetch, args.parallel_requests)
        outcomes.groupBy("outcome", "stage", "status").count().orderBy("outcome", "stage", "status").show(100, truncate=False)
        return 0
    job = JOBS[args.job]
    kwargs = {"root": args.root} if args.root and "root" in inspect.signature(job).parameters else {}
    result = job(spark, args.folder, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
