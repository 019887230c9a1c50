"""Command line: run any job or report over a folder of raw tables.

    python -m shoplens list
    python -m shoplens run monthly_growth --tables s3a://shop-raw/2026-12-31 --show 20
    python -m shoplens run customer_360 --tables /data/raw --output /data/marts/customer_360

Each job is a function (spark, location) -> DataFrame from ``shoplens.plans``; the result
is shown, or written as Parquet when an output path is given.
"""

from __future__ import annotations

import argparse
import inspect

from shoplens.plans import analytics, ingest, marts, models, quality, refresh, streams
from shoplens.session import build_session

MODULES = (marts, quality, analytics, ingest, refresh, models, streams)


def jobs() -> dict[str, object]:
    """Runnable jobs by name: public functions of the plan modules taking (spark, location)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "location"]:
                # The ingestion module suffixes its runnable forms with "_report".
                found[name.removesuffix("_report") if module is ingest else name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoplens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding one Parquet table per name")
    run.add_argument("--output", help="write the result here as Parquet instead of showing it")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            print(f"{name:32s} {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m shoplens list'")
    spark = build_session(f"shoplens-{args.job}")
    result = registry[args.job](spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
