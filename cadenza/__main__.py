"""Run one job from the command line.

    python -m cadenza <job> <staging folder> [--show N] [--output PATH] [--master local[8]]

Without ``--output`` the first ``N`` rows are printed; with it the result is written as Parquet.
``python -m cadenza --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cadenza import jobs
from cadenza.session import build_session


def available_jobs() -> list[str]:
    out = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "folder"]:
            out.append(name)
    return sorted(out)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cadenza", description="Run a cadenza job over a staging folder.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--output")
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(available_jobs()))
        return 0
    if args.job not in available_jobs() or not args.folder:
        parser.error("give a job name from --list and the staging folder")
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
