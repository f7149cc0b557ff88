"""Run one memberlens job from the command line.

    python -m memberlens.plans.cli <job> --source DIR [--as-of YYYY-MM-DD] [--target DIR]
                                          [--profiles DIR] [--interval T] [--output DIR] [--show N]

``<job>`` is a function of :mod:`memberlens.plans.jobs` or :mod:`memberlens.streaming.jobs`.
``--output`` stores the returned rows as Parquet (replacing an earlier run); ``--show``
prints the first rows.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from memberlens.plans import jobs
from memberlens.streaming import jobs as streams


def _job(name: str):
    for module in (jobs, streams):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="memberlens")
    parser.add_argument("job")
    parser.add_argument("--source", required=True, help="folder holding <table>.parquet per table")
    parser.add_argument("--as-of", dest="as_of", help="the shop day, yyyy-MM-dd")
    parser.add_argument("--target", help="folder for stored results, checkpoints and exports")
    parser.add_argument("--profiles", help="stored profile table to read instead of rebuilding profiles")
    parser.add_argument("--interval", help="stream jobs: keep running with this trigger, e.g. '1 minute'")
    parser.add_argument("--output", help="store the returned rows here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"memberlens-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    fn = _job(args.job)
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.as_of and "as_of" in params:
        kwargs["as_of"] = args.as_of
    if args.target and "target" in params:
        kwargs["target"] = args.target
    if args.profiles and "profiles" in params:
        kwargs["profiles"] = args.profiles
    if args.interval and "interval" in params:
        kwargs["interval"] = args.interval
    result = fn(spark, args.source, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if args.interval:
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
