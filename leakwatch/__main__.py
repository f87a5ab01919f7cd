"""Run one job over a folder of stored tables and write or show its result.

    python -m leakwatch list
    python -m leakwatch run commission_validation --root /data/ledger --out /data/out/cv
    python -m leakwatch run daily_report --root /data/ledger --show 20
    python -m leakwatch sql "SELECT count(*) FROM transactions WHERE seller_id = :seller" \\
        --root /data/ledger --value seller=seller_1042
"""

from __future__ import annotations

import argparse
import inspect
import sys

from leakwatch.plans import (access, changes, claims, cycle, ingest, insights, notify, reports,
                             scheduled, spelling, stored_days, streams, upkeep, validation)
from leakwatch.session import build_session

# Jobs that change tables come last: of two jobs with one name, that is the one to run.
MODULES = [validation, ingest, scheduled, cycle, streams, reports, upkeep, notify, insights, claims,
           spelling, access, stored_days, changes]


def jobs() -> dict:
    """Every public ``(spark, root)`` job of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn):
                continue
            if fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_defaulted = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "root"] and rest_defaulted:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="leakwatch")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="folder of the stored tables")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    sql = sub.add_parser("sql", help="run one SQL statement over the tables and views")
    sql.add_argument("statement")
    sql.add_argument("--value", action="append", default=[], metavar="NAME=TEXT", help="a value that the statement names as :NAME")
    for name, kind, text in (("--root", str, "folder of the stored tables"), ("--out", str, "write the result here as Parquet"),
                             ("--show", int, "print this many rows"), ("--master", str, "Spark master, e.g. local[8]")):
        sql.add_argument(name, type=kind, help=text, required=name == "--root")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.command == "run" and args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m leakwatch list'")
    spark = build_session(master=args.master)
    if args.command == "sql":
        result = access.sql_access(spark, args.root, args.statement, dict(value.split("=", 1) for value in args.value))
    else:
        result = registry[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
