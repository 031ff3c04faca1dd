"""Run one job from the command line and store its result as parquet.

    spark-submit --py-files larder.zip larder/cli.py JOB DATA_DIR OUTPUT_DIR

``JOB`` is the name of a function in ``larder.plans.jobs`` (for example
``replenishment_run``), ``DATA_DIR`` the folder with the raw parquet tables and
``OUTPUT_DIR`` where the result table is written (overwritten). The session's
``spark.checkpoint.dir`` must name a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from larder.config import RunConfig
from larder.plans import jobs


def available_jobs() -> list[str]:
    """Names of the ready-to-run jobs: public functions of ``larder.plans.jobs`` taking (spark, data_dir)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> str:
    parser = argparse.ArgumentParser(description="Run one larder job and store its result as parquet.")
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--keep-dir", help="lasting folder for the reports, streams and loads of jobs that store them")
    parser.add_argument("--horizon", type=int, help="days to forecast")
    parser.add_argument("--safety-buffer", type=float, help="share added to each ingredient, such as 0.1")
    parser.add_argument("--min-history", type=int, help="days with a sale before a SKU gets the seasonal model")
    parser.add_argument("--date-formats", nargs="+", help="written forms of order dates, such as YYYY-MM-DD DD-MM-YYYY")
    args = parser.parse_args(argv)
    options = {"output_dir": args.keep_dir} if args.keep_dir else {}
    settings = {name: getattr(args, name) for name in ("horizon", "safety_buffer", "min_history")}
    settings = {name: value for name, value in settings.items() if value is not None}
    if args.date_formats:
        settings["date_formats"] = tuple(args.date_formats)
    if settings:
        options["config"] = RunConfig(**settings)
    unknown = set(options) - set(inspect.signature(getattr(jobs, args.job)).parameters)
    if unknown:
        parser.error(f"{args.job} takes no such option: {', '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"larder-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir, **options)
    result.write.mode("overwrite").parquet(args.output_dir)
    return args.output_dir


if __name__ == "__main__":
    main()
