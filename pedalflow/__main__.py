"""Run one job from the command line.

    python -m pedalflow list
    python -m pedalflow <job> <data_dir> [--set NAME=VALUE ...] [--out PATH] [--show N]

``data_dir`` holds the raw inputs as ``<table>.parquet``.  With ``--out`` the
result is written there as Parquet (replacing it); otherwise ``--show`` rows
are printed.  ``--set`` gives a job one of its parameters: a number, a date such
as 2024-08-01, or ``none``.  Tables the job itself stores go under ``spark.pedalflow.warehouse``
or, when that is unset, under the folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from pedalflow.plans.catalog import JOBS


def parameter(text: str) -> tuple[str, object]:
    """``name=value`` as the name and the value with its type."""
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text} is not NAME=VALUE")
    if value == "none":
        return name, None
    try:
        return name, int(value)
    except ValueError:
        return name, dt.date.fromisoformat(value)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pedalflow")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--set", type=parameter, action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    if args.job == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error("give a known job and a data folder")
    unknown = {name for name, _ in args.set} - set(list(inspect.signature(JOBS[args.job]).parameters)[2:])
    if unknown:
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"pedalflow-{args.job}").getOrCreate()
    df = JOBS[args.job](spark, args.data_dir, **dict(args.set))
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
