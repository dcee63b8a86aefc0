"""Command line: run one job over a folder of raw replicas.

    python -m ledgerlake list
    python -m ledgerlake customer_360 /data/replicas --show 20
    python -m ledgerlake customer_360 /data/replicas --as-of 2024-07-01 --show 20
    python -m ledgerlake daily_bank_flows /data/replicas --output /data/reports/daily_bank_flows
    python -m ledgerlake bank_refresh /data/replicas --lake /data/lake --database bank

The Spark session comes from ``SparkSession.builder.getOrCreate()``, so
``spark-submit`` settings (master, memory, ``spark.checkpoint.dir``) apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerlake.plans import jobs
from ledgerlake.sources.lake import Lake


def job_names() -> list[str]:
    return sorted(n[len("run_"):] for n in dir(jobs) if n.startswith("run_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlake", description="Run a ledgerlake job.")
    parser.add_argument("job", help="job name, or 'list' to print the job names")
    parser.add_argument("raw_dir", nargs="?", help="folder holding the rep_<entity>.parquet replicas")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--as-of", help="report date, such as 2024-07-01; today by default")
    parser.add_argument("--now", help="audit time, such as 2024-07-01T00:00:00+00:00; the present by default")
    parser.add_argument("--lake", help="folder of the lake to load into, made if absent; a new lake for each run by default")
    parser.add_argument("--database", default="ledgerlake", help="catalog database of the lake's tables")
    args = parser.parse_args(argv)

    if args.job == "list":
        for name in job_names():
            doc = (getattr(jobs, f"run_{name}").__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in job_names() or not args.raw_dir:
        parser.error(f"unknown job {args.job!r} or missing raw_dir; try 'list'")

    job = getattr(jobs, f"run_{args.job}")
    accepted = inspect.signature(job).parameters
    if args.lake and "lake" not in accepted:
        parser.error(f"{args.job} does not load into a lake")
    if not args.lake and "lake" in accepted and accepted["lake"].default is inspect.Parameter.empty:
        parser.error(f"{args.job} needs an existing lake; name it with --lake")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"ledgerlake-{args.job}").getOrCreate()
    options = {k: v for k, v in (("as_of", args.as_of), ("now", args.now)) if k in accepted}
    if args.lake:
        options["lake"] = Lake(spark, args.lake, args.database)
    result = job(spark, args.raw_dir, **options)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
