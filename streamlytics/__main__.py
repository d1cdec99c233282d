"""Run one job over a folder of Parquet tables and write its result.

    python -m streamlytics JOB --tables DIR --out PATH [--master local[8]] [--format parquet]
    python -m streamlytics --list
"""

from __future__ import annotations

import argparse
import inspect

from streamlytics.plans import custom, feeds, keyed, sales, students, topics, traffic, words

MODULES = [words, traffic, feeds, sales, keyed, topics, students, custom]
# Functions of (spark, base_dir) that are building blocks rather than jobs.
HELPERS = {"parsed", "arrival_blocks"}


def jobs() -> dict:
    """Every job function of the plans: public functions taking (spark, base_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in HELPERS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"] and all(
                    p.default is not inspect.Parameter.empty
                    for p in list(inspect.signature(fn).parameters.values())[2:]):
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="streamlytics", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--tables", help="folder holding NAME.parquet tables")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            summary = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {summary[0] if summary else ''}")
        return
    if args.job not in registry or not args.tables or not args.out:
        parser.error("give a job from --list, --tables and --out")
    from streamlytics.session import build_session

    spark = build_session(args.master)
    registry[args.job](spark, args.tables).write.mode("overwrite").format(args.format).save(args.out)


if __name__ == "__main__":
    main()
