"""Run one named query from the command line.

    python -m tradelake list
    python -m tradelake product_ranking /data/tables --show 20
    python -m tradelake state_totals /data/tables --out /data/out/state_totals
    python -m tradelake product_series /data/tables --state RJ --code 27101921
    python -m tradelake refresh_years /data/tables --years 2024 2025 --lake /data/lake

``--out`` writes the result as Parquet (replacing that folder); otherwise the
first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from tradelake import jobs
from tradelake.session import build_session

# Command-line options that are passed on to the queries which take them.
OPTIONS = ("state", "code", "years", "lake")


def available() -> dict[str, str]:
    """Query name -> first docstring line, for every query function."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            out[name] = (fn.__doc__ or "").strip().splitlines()[0]
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tradelake")
    parser.add_argument("query", help="query name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder with <table>.parquet inputs")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--state", help="state to report on")
    parser.add_argument("--code", help="product code to report on")
    parser.add_argument("--years", type=int, nargs="+", help="years to load or refresh; others stay as they are")
    parser.add_argument("--lake", help="folder of the silver and gold tables to write")
    args = parser.parse_args(argv)

    queries = available()
    if args.query == "list":
        for name, doc in sorted(queries.items()):
            print(f"{name:30s} {doc}")
        return
    if args.query not in queries or not args.tables_dir:
        parser.error("give a query from 'list' and a tables folder")
    query = getattr(jobs, args.query)
    given = {name: getattr(args, name) for name in OPTIONS if getattr(args, name) is not None}
    unknown = sorted(given.keys() - inspect.signature(query).parameters.keys())
    if unknown:
        parser.error(f"{args.query} does not take --{', --'.join(unknown)}")
    spark = build_session(f"tradelake-{args.query}", master=args.master)
    result = query(spark, args.tables_dir, **given)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
