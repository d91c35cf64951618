"""Run one job from the command line.

    python -m tillwise <job> <tables_dir> [--out PATH] [--show N] [--master URL]

Without ``--out`` the first rows are printed; with it the result is written as
Parquet (replacing PATH).  ``python -m tillwise --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillwise import jobs
from tillwise.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tillwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs.runnable()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            doc = inspect.getdoc(fn)
            print(f"{name:40s} {doc.splitlines()[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir (see --list)")
    spark = build_session(f"tillwise-{args.job}", master=args.master)
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
