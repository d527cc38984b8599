"""Command-line runner for the jobs in ``bookpulse.plans``.

    spark-submit bookpulse/cli.py gold_refresh --tables s3a://lake/input
    python -m bookpulse top_rejected_products --tables /data/reviews --show 20
    python -m bookpulse product_metrics --tables /data/reviews --out /data/out/products
    python -m bookpulse gold_refresh --tables /data/reviews --set gold_base=/data/gold
    python -m bookpulse dashboard_for_choices --tables /data/gold --set asin=0439784549 --set n=10

Every job reads the tables under ``--tables``; those that answer from stored
marts take the marts' folder there.  ``--set`` gives a job's own parameters.  ``--out`` writes the
result as Parquet (replacing that folder); otherwise the first rows are
printed.  The session comes from ``spark-submit`` or, run directly, is a
local one.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bookpulse.plans import analytics, bronze, corrections, dashboard, feed, gold, mining, publish, quality

_MODULES = (bronze, gold, publish, corrections, dashboard, quality, analytics, feed, mining)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job taking (spark, tables_dir) and optional parameters, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            takes_tables = [p.name for p in params[:2]] in (["spark", "base"], ["spark", "gold_base"])
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if takes_tables and rest_optional and sig.return_annotation == "DataFrame":
                found[name] = fn
    return found


def parameters(job: Callable[..., DataFrame], given: list[str]) -> dict[str, int | str]:
    """The ``name=value`` texts as arguments of a job, whole numbers where it takes them."""
    known = dict(list(inspect.signature(job).parameters.items())[2:])
    values: dict[str, int | str] = {}
    for text in given:
        name, equals, value = text.partition("=")
        if not equals or name not in known:
            raise ValueError(f"{text!r}: expected name=value with a name from {sorted(known)}")
        values[name] = int(value) if known[name].annotation == "int" else value
    return values


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run one job and print or write its result."""
    available = jobs()
    parser = argparse.ArgumentParser(prog="bookpulse", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(available), metavar="JOB",
                        help="job to run; one of: " + ", ".join(sorted(available)))
    parser.add_argument("--tables", required=True, help="folder holding the input tables")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="a parameter of the job; can be repeated")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    try:
        chosen = parameters(available[args.job], args.set)
    except ValueError as err:
        parser.error(str(err))

    active = SparkSession.getActiveSession()
    if active is None:
        from bookpulse.session import local_session
        active = local_session()
    result = available[args.job](active, args.tables, **chosen)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
