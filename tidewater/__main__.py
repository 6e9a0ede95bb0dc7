"""Run one job from the command line.

    python -m tidewater list
    python -m tidewater run notes_sync /data/tables --out /data/out/notes_sync [--master local[8]]

The result is written as Parquet to ``--out`` (or shown when no output is given).  Work folders
go under ``spark.checkpoint.dir``; set it with ``--conf spark.checkpoint.dir=...`` on a cluster.
"""

from __future__ import annotations

import argparse
import inspect

from tidewater.plans import listing_history, listing_reports, listings, logs, movie_history, movies
from tidewater.session import build_session


def jobs() -> dict:
    """Every public job of the plan modules: functions whose first two parameters are (spark, folder)."""
    found = {}
    for module in (listing_history, listing_reports, listings, logs, movie_history, movies):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidewater")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--out")
    run.add_argument("--master")
    run.add_argument("--conf", action="append", default=[], help="key=value session setting")
    args = parser.parse_args(argv)
    known = jobs()
    if args.command == "list":
        for name in sorted(known):
            print(name)
        return
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, conf=conf)
    result = known[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=80)


if __name__ == "__main__":
    main()
