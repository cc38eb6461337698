"""Run one job from the command line.

    python -m furrow JOB DATA_DIR [--out PATH] [--master URL]
    python -m furrow --list

Without ``--out`` the first rows are shown; with it the result is written
as Parquet to PATH (replacing it).  Jobs that publish tables publish them at
PATH themselves, and fail if the null gate keeps them from doing so.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import jobs
from .operators.quality import GateFailed
from .session import build_session


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_")
        and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark",
                                                           "data_dir"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m furrow",
                                     description=__doc__.splitlines()[1])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(args.master)
    job = getattr(jobs, args.job)
    options = inspect.signature(job).parameters
    if args.out and "place" in options:
        strict = {"strict": True} if "strict" in options else {}
        try:
            job(spark, args.data_dir, place=args.out, **strict)
        except GateFailed as failed:
            print(failed, file=sys.stderr)
            return 1
        return 0
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
