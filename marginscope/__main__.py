"""Run one analysis over a dataset folder from the command line.

    python -m marginscope --list
    python -m marginscope customer_profit_rank s3://bucket/sales --show 20
    python -m marginscope order_true_profit s3://bucket/sales --out s3://bucket/reports/otp

Analyses are looked up by name in ``plans.analyses``, ``plans.jobs`` and
``streaming.jobs``.  ``--out`` writes Parquet to a new folder (it refuses an
existing one); without it the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from marginscope.plans import analyses, jobs
from marginscope.session import build_session
from marginscope.streaming import jobs as streams

MODULES = (analyses, jobs, streams)


def runnable_names() -> dict[str, object]:
    """Every function of (spark, dataset folder) in the runnable modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "path"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m marginscope", description=__doc__.split("\n")[0])
    parser.add_argument("name", nargs="?", help="analysis to run")
    parser.add_argument("dataset", nargs="?", help="folder holding <table>.parquet per table")
    parser.add_argument("--list", action="store_true", help="list the analyses and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)

    names = runnable_names()
    if args.list:
        for name in sorted(names):
            print(name)
        return
    if not args.name or not args.dataset:
        parser.error("give an analysis name and a dataset folder (or --list)")
    if args.name not in names:
        parser.error(f"unknown analysis {args.name!r}; see --list")
    spark = build_session(args.master)
    result = names[args.name](spark, args.dataset)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
