"""Run one job from the command line.

    spark-submit --py-files odoflow.zip -m odoflow top_active_users s3://bucket/exports --out s3://bucket/metrics/top
    python -m odoflow trip_statistics /data/exports --as-of 2026-01-01T00:00:00Z --show

The job's result is written as Parquet to ``--out`` (replacing it), or shown.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

from pyspark.sql import SparkSession

import odoflow.jobs


def available_jobs() -> dict:
    jobs = {}
    for info in pkgutil.iter_modules(odoflow.jobs.__path__):
        module = importlib.import_module(f"odoflow.jobs.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == module.__name__ and \
                    list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]:
                jobs[name] = fn
    return jobs


def main(argv=None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="odoflow", description="Run one odoflow job over an export folder.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("source_dir", help="folder holding <table>.parquet for each table")
    parser.add_argument("--as-of", help="UTC clock for time-relative jobs (ISO text)")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", action="store_true", help="print the first rows")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"odoflow-{args.job}").getOrCreate()
    job = jobs[args.job]
    kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(job).parameters else {}
    result = job(spark, args.source_dir, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
