"""Run one job from the command line.

    python -m cinelake JOB RAW_FOLDER [--store ROOT] [--output PATH] [--show N]

JOB is the name of any job in ``cinelake.plans`` (for example ``medallion_refresh``,
``movie_analytics`` or ``stream_ingest``).  Jobs that keep tables write below
``--store``.  The job's result is saved as Parquet to ``--output`` when given;
otherwise its first rows are shown.  Use ``--list`` to see the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cinelake.plans import daily, erasure, estimates, extraction, gold, medallion, models, reports, silver, streams, upkeep

MODULES = (silver, gold, medallion, daily, erasure, reports, extraction, streams, estimates, models, upkeep)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cinelake", description="Run one cinelake job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder holding the raw feeds")
    parser.add_argument("--store", help="root folder of the job's tables")
    parser.add_argument("--output", help="save the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not saving")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing raw folder; use --list")
    from pyspark.sql import SparkSession

    from cinelake.session import ensure_checkpoint_dir

    spark = SparkSession.builder.appName(f"cinelake-{args.job}").getOrCreate()
    ensure_checkpoint_dir(spark)
    job = available[args.job]
    kwargs = {"store_root": args.store} if args.store and "store_root" in inspect.signature(job).parameters else {}
    result = job(spark, args.folder, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
