"""Run one job from the command line.

    python -m mobilytics JOB FOLDER [--show N] [--output PATH]
    python -m mobilytics --list

FOLDER holds the raw tables as ``<table>.parquet``.  The job performs its own writes (see
:mod:`mobilytics.jobs`); its result is shown, or written as Parquet to ``--output``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from mobilytics import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and not name.startswith("_")
        and name not in ("drops", "layout")
        and fn.__module__ == jobs.__name__
        and [n for n, p in inspect.signature(fn).parameters.items() if p.default is p.empty] == ["spark", "folder"]
    )


def main(argv: list[str] | None = None) -> None:
    if argv is None:
        import sys

        argv = sys.argv[1:]
    if argv[:1] == ["--list"]:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    parser = argparse.ArgumentParser(prog="mobilytics", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--output")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"mobilytics-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
