"""Run one job from the command line and write its result as Parquet.

    python -m tradeflow <job> <tables_dir> <output_path> [--mode overwrite] [--set name=value ...]

``<job>`` is any function of ``tradeflow.jobs`` taking ``(spark,
tables_dir)``; ``python -m tradeflow --list`` prints them. The session comes
from ``spark-submit`` or the environment, so cluster settings such as
``spark.checkpoint.dir`` and the shuffle partition count are the caller's.
``--set`` passes a job's own parameters, such as ``run_ts=2024-05-01T10:00:05``
(UTC unless it has an offset), ``archive_path``, ``url`` and ``table``;
``properties.user=...`` and the like go to the database driver.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import datetime

from pyspark.sql import SparkSession

from tradeflow import jobs


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        rest_defaulted = all(p.default is not inspect.Parameter.empty for p in params[2:])
        if [p.name for p in params[:2]] in (["spark", "tables_dir"], ["spark", "landing_root"]) and rest_defaulted:
            names.append(name)
    return sorted(names)


def job_options(job: str, settings: list[str]) -> dict[str, object]:
    """``name=value`` texts as arguments of a job; unknown names raise."""
    known = inspect.signature(getattr(jobs, job)).parameters
    options: dict[str, object] = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        name, _, key = name.partition(".")
        if name not in list(known)[2:] or bool(key) != (name == "properties"):
            raise ValueError(f"{job} has no parameter {setting.partition('=')[0]}")
        if key:
            options.setdefault(name, {})[key] = value
        else:
            default = known[name].default
            options[name] = datetime.fromisoformat(value) if isinstance(default, datetime) else type(default)(value) if isinstance(default, (int, float)) else value
    return options


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tradeflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_path", nargs="?")
    parser.add_argument("--mode", default="errorifexists", help="Parquet save mode of the result")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.tables_dir and args.output_path) or args.job not in job_names():
        parser.print_usage(sys.stderr)
        return 2
    options = job_options(args.job, args.set)
    spark = SparkSession.builder.appName(f"tradeflow-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir, **options)
    result.write.mode(args.mode).parquet(args.output_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
