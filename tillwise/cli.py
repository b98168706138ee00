"""Run one query over a folder of input tables and store its result as a new version of a table.

    spark-submit tillwise/cli.py customer_spend --input /data/shop --output /data/reports/customer_spend
    python -m tillwise.cli --list

Streaming queries process every file available in the input folder and stop. The output is written with
``tillwise.sources.publish``: a rerun adds a new version and readers of ``latest_version`` see the newest.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwise import streaming
from tillwise.plans import backups, checkout, contacts, customers, demand, loyalty, menu, orders, sales, visits
from tillwise.sources import publish


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every query by name: the ``run_<name>`` functions of the plan and streaming modules."""
    found = {}
    for module in (backups, checkout, contacts, customers, demand, loyalty, menu, orders, sales, visits, streaming):
        for attr in dir(module):
            if attr.startswith("run_"):
                found[attr.removeprefix("run_")] = getattr(module, attr)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run a tillwise query and store its result.")
    parser.add_argument("query", nargs="?", help="query name, see --list")
    parser.add_argument("--input", help="folder holding <table>.parquet for every input table")
    parser.add_argument("--output", help="table folder to add the result to as a new version")
    parser.add_argument("--list", action="store_true", help="list the query names and exit")
    args = parser.parse_args(argv)
    queries = available_queries()
    if args.list:
        print("\n".join(queries))
        return 0
    if args.query not in queries or not args.input or not args.output:
        parser.error(f"give a query name ({len(queries)} known, see --list), --input and --output")
    spark = SparkSession.builder.appName(f"tillwise-{args.query}").getOrCreate()
    version = publish(queries[args.query](spark, args.input), args.output)
    print(f"{args.query}: wrote version {version} to {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
