"""Command-line entry points for scheduled runs.

    python -m larder.cli ingest  --tables DIR --warehouse ROOT [--at "YYYY-MM-DD HH:MM:SS"]
    python -m larder.cli refresh --tables DIR --warehouse ROOT [--at ...]

``ingest`` runs the configured table list (``ingest_config``) and exits with
status 1 when an entry failed. ``refresh`` runs one daily refresh of the
warehouse at ROOT from the source extract in DIR. Both continue with the tables
that earlier runs left at ROOT.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from larder.session import prepare_session


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="larder")
    parser.add_argument("command", choices=["ingest", "refresh"])
    parser.add_argument("--tables", required=True, help="folder of <table>.parquet inputs")
    parser.add_argument("--warehouse", required=True, help="warehouse root folder")
    parser.add_argument("--prefix", default="", help="database name prefix")
    parser.add_argument("--at", default=None, help="run instant, UTC")
    args = parser.parse_args(argv)
    spark = prepare_session(SparkSession.builder.appName(f"larder-{args.command}").getOrCreate())
    from larder.plans.refresh import GroceryWarehouse
    from larder.plans.seeding import SOURCE, run_ingest_config
    from larder.sources.tables import GROCERY_TRANSACTIONS, read_table
    from larder.storage import Warehouse

    wh = Warehouse(spark, args.warehouse, prefix=args.prefix)
    wh.reopen()
    run_at = args.at or _now()
    if args.command == "ingest":
        report = run_ingest_config(spark, args.tables, wh, run_at)
        wh.save_catalog()
        for row in report:
            print("\t".join("" if v is None else str(v) for v in row))
        return 1 if any(r[3] == "failed" for r in report) else 0
    gw = GroceryWarehouse(wh)
    gw.run(run_at, extract=read_table(spark, args.tables, GROCERY_TRANSACTIONS), source_table=SOURCE,
           save_catalog=True)
    return 0


if __name__ == "__main__":
    sys.exit(main())
