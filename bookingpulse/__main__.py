"""Run one job from the command line.

    python -m bookingpulse JOB DATA_DIR [--warehouse FOLDER] [--output FOLDER] [--show N] [--master URL]

The job's rows are written as Parquet to ``--output`` when given; otherwise
the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from bookingpulse import jobs
from bookingpulse.session import build_session


def available_jobs() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m bookingpulse", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("data_dir", help="folder holding booking_attempts.parquet and the other tables")
    parser.add_argument("--warehouse", help="folder of a loaded warehouse, whose bookings are read instead of raw attempts; jobs that load one fill it")
    parser.add_argument("--output", help="write the rows as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the environment's")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    options = {"warehouse_dir": args.warehouse} if args.warehouse else {}
    result = getattr(jobs, args.job)(spark, args.data_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
