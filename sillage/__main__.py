"""Run one job over a folder of shop tables and write its result as Parquet.

    python -m sillage list
    python -m sillage run rfm_segments /data/shop /out/rfm_segments [--param as_of=2026-01-01]

Jobs are the public functions of ``sillage.plans`` modules that take
``(spark, data_dir, ...)``; extra parameters are passed as ``name=value``
strings (integers and floats are converted).  The session is taken from
``SparkSession.builder.getOrCreate()``, so cluster settings come from
``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys
from collections.abc import Callable

MODULES = ["reports", "customers", "baskets", "pricing", "products", "geo", "documents", "views", "quality",
           "graph", "patterns", "links", "nightly", "repeat_buyers", "storage", "loading", "upkeep", "validation"]


def jobs() -> dict[str, Callable]:
    """Every job by name."""
    found: dict[str, Callable] = {}
    for name in MODULES:
        mod = importlib.import_module(f"sillage.plans.{name}")
        for attr, fn in vars(mod).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                found[attr] = fn
    return found


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sillage", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("out")
    run.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    run.add_argument("--mode", default="errorifexists", help="write mode of the result")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0

    from pyspark.sql import SparkSession

    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m sillage list'")
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"sillage-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    result.write.mode(args.mode).parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
