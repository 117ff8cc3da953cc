"""Run one job from the command line.

    python -m tablekit tablekit.plans.hr:cohort_department_avg_salary_job /data/tables --show 20
    python -m tablekit tablekit.plans.movies:top_worldwide_gross_job /data/tables --param k=5
    spark-submit --py-files tablekit.zip -m tablekit ... --out /shared/out --format parquet

The job is named as ``module:function`` and called with the session and the
folder of Parquet tables. The result is shown, written, or both.
"""

from __future__ import annotations

import argparse
import importlib
import json

from pyspark.sql import SparkSession


def _resolve(target: str):
    module_name, _, attr = target.partition(":")
    if not attr:
        raise SystemExit("job must be given as module:function")
    return getattr(importlib.import_module(module_name), attr)


def _parse_param(text: str) -> tuple[str, object]:
    name, sep, value = text.partition("=")
    if not sep or not name:
        raise SystemExit(f"--param expects NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the named job, then show or write its result."""
    parser = argparse.ArgumentParser(prog="python -m tablekit", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module:function taking (spark, tables_dir)")
    parser.add_argument("tables_dir", help="folder holding one <table>.parquet per table")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--out", help="write the result to this folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "orc"])
    parser.add_argument("--mode", default="errorifexists", choices=["overwrite", "append", "ignore", "errorifexists"])
    parser.add_argument(
        "--param", action="append", default=[], metavar="NAME=VALUE",
        help="keyword parameter for the job; VALUE is read as JSON when it parses (k=5, inclusive=false)",
    )
    args = parser.parse_args(argv)
    params = dict(_parse_param(p) for p in args.param)

    spark = (
        SparkSession.builder.appName(f"tablekit {args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = _resolve(args.job)(spark, args.tables_dir, **params)
    if args.out:
        writer = result.write.mode(args.mode).format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.save(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
