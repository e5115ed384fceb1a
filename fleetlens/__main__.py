"""Command-line runner: ``python -m fleetlens <job> <data_dir> [--out PATH]``.

Runs one job over a folder of landed tables and writes its rows (Parquet by
default) or prints the first rows. ``python -m fleetlens --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from fleetlens.plans import (
    account_jobs,
    activity_jobs,
    alert_jobs,
    asset_jobs,
    device_jobs,
    history_jobs,
    lifecycle_jobs,
    quality_jobs,
    stream_jobs,
)

MODULES = (
    account_jobs,
    activity_jobs,
    alert_jobs,
    asset_jobs,
    device_jobs,
    history_jobs,
    lifecycle_jobs,
    quality_jobs,
    stream_jobs,
)


def available_jobs() -> dict:
    """Job name -> function of (spark, folder); other functions of the modules are no jobs."""
    jobs = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (
                callable(fn)
                and not name.startswith("_")
                and getattr(fn, "__module__", "") == module.__name__
                and len(inspect.signature(fn).parameters) == 2
            ):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetlens", description=__doc__)
    parser.add_argument("job", nargs="?", help="job to run")
    parser.add_argument("data_dir", nargs="?", help="folder of landed tables")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--as-of", help="run instant, 'yyyy-MM-dd HH:mm:ss' UTC")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument(
        "--refresh",
        action="store_true",
        help="run every staging flow over DATA_DIR (given as the job argument), then the marts",
    )
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.refresh:
        from fleetlens.plans.flows import full_refresh
        from fleetlens.session import build_session

        spark = build_session(args.master)
        if args.as_of:
            spark.conf.set("spark.fleetlens.asOf", args.as_of)
        full_refresh(spark, args.job).show(truncate=False)
        return 0
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error("give a known job and a data folder (see --list)")

    from fleetlens.session import build_session

    spark = build_session(args.master)
    if args.as_of:
        spark.conf.set("spark.fleetlens.asOf", args.as_of)
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.save(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
