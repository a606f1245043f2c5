"""Run one job over a folder of tables: ``python -m dossier JOB FOLDER [--out PATH] [--show N]``.

``--list`` prints the available jobs.  With ``--out`` the result is written
as Parquet; otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from dossier import jobs
from dossier.session import build_session


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "folder"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m dossier", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(found)))
        return 0
    if args.job not in found or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; use --list")
    spark = build_session(args.master)
    result = found[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
