"""Command line: run any plan over a folder of tables and write or show its result.

    python -m fleetpulse list
    python -m fleetpulse run gold_latest_position --tables /data/tables --out /data/gold --loaded-at 2026-03-09T06:00:00Z
    spark-submit -m fleetpulse run dashboard_view --tables hdfs:///transit/tables --show 20
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from fleetpulse.plans import decoding, ingest, monitoring, network, refresh, vehicles

PLAN_MODULES = (decoding, network, monitoring, ingest, refresh, vehicles)


def available_plans() -> dict:
    """Plan functions by name: every public ``(spark, tables, ...)`` function of the plan modules."""
    plans = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables"]:
                plans[name] = fn
    return plans


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetpulse", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the plans")
    run = sub.add_parser("run", help="run one plan")
    run.add_argument("plan")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet datasets")
    run.add_argument("--out", help="write the result here (Parquet, or CSV with --csv)")
    run.add_argument("--csv", action="store_true", help="write CSV with a header instead of Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--loaded-at", help="load time for plans that stamp rows (ISO text, UTC)")
    run.add_argument("--terminal", help="terminal name for lines_at_terminal")
    run.add_argument("--start-at", type=dt.datetime.fromisoformat,
                     help="when the rider of reachable_area sets out (ISO text with a time zone)")
    run.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    plans = available_plans()
    if args.command == "list":
        for name in sorted(plans):
            doc = (inspect.getdoc(plans[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0

    if args.plan not in plans:
        parser.error(f"unknown plan {args.plan!r}; see 'fleetpulse list'")
    from fleetpulse.session import build_session
    from fleetpulse.sinks.csv import CSV_OPTIONS

    spark = build_session(args.master)
    fn = plans[args.plan]
    params = inspect.signature(fn).parameters
    extra = {}
    if "loaded_at" in params and args.loaded_at:
        extra["loaded_at"] = args.loaded_at
    if "terminal" in params:
        if not args.terminal:
            parser.error("this plan needs --terminal")
        extra["terminal"] = args.terminal
    if "start_at" in params:
        if not args.start_at or not args.start_at.tzinfo:
            parser.error("this plan needs --start-at with a time zone")
        extra["start_at"] = args.start_at
    result = fn(spark, args.tables, **extra)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.csv:
            writer.options(**CSV_OPTIONS).csv(args.out)
        else:
            writer.parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
