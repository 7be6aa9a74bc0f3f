"""Run one job over a dataset folder and write its result.

    python -m loam meters.daily_category_metrics /data/landing /data/out/daily --format parquet

Submitted with ``spark-submit`` the same way; the session comes from the
submitting environment (master, resources, ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from loam.session import apply_settings, folder_bytes, scale_settings

DOMAINS = ("meters", "transactions", "orders", "integrity", "changes", "privacy", "logs", "text", "events",
           "monitoring")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="loam", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="domain.function, e.g. meters.daily_category_metrics")
    parser.add_argument("folder", help="dataset folder holding <table>.parquet files")
    parser.add_argument("output", help="destination path (must not exist)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "orc"])
    parser.add_argument("--keep-settings", action="store_true",
                        help="do not size scan and shuffle partitions from the input folder")
    args = parser.parse_args(argv)
    domain, _, name = args.job.partition(".")
    if domain not in DOMAINS or not name:
        parser.error(f"unknown job {args.job}; domains: {', '.join(DOMAINS)}")
    job = getattr(importlib.import_module(f"loam.plans.{domain}"), name)
    spark = SparkSession.builder.appName(f"loam {args.job}").getOrCreate()
    if not args.keep_settings:
        apply_settings(spark, scale_settings(folder_bytes(spark, args.folder)))
    writer = job(spark, args.folder).write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.output)


if __name__ == "__main__":
    main()
