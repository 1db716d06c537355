"""Command line: ``python -m orderflow <command> ...``.

* ``refresh TABLES STORE`` -- rebuild and store every derived order table
  from ``TABLES/order_events.parquet`` into the versioned store ``STORE``;
* ``ingest LANDING RAW CHECKPOINT`` -- append the rows of newly landed CSV
  files in ``LANDING`` to the raw table ``RAW`` (each file read once).

Run with ``python -m orderflow`` (add ``--master local[*]`` outside a
cluster) or ``spark-submit orderflow/__main__.py``.
"""

from __future__ import annotations

import argparse

from orderflow.plans.orders import refresh_all_tables
from orderflow.session import build_session, use_utc
from orderflow.sources.landing import ingest_landing, read_ingested
from orderflow.sources.store import TableStore


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="orderflow")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    commands = parser.add_subparsers(dest="command", required=True)
    refresh = commands.add_parser("refresh", help="rebuild and store every derived order table")
    refresh.add_argument("tables", help="folder holding order_events.parquet")
    refresh.add_argument("store", help="folder of the versioned table store")
    ingest = commands.add_parser("ingest", help="append newly landed CSV files to the raw table")
    ingest.add_argument("landing", help="landing folder of CSV files")
    ingest.add_argument("raw", help="raw table folder")
    ingest.add_argument("checkpoint", help="checkpoint folder recording the files read")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    use_utc(spark)
    if args.command == "refresh":
        sales = refresh_all_tables(spark, args.tables, TableStore(spark, args.store))
        print(f"daily_sales rows: {sales.count()}")
    else:
        ingest_landing(spark, args.landing, args.raw, args.checkpoint)
        print(f"raw table rows: {read_ingested(spark, args.raw).count()}")


if __name__ == "__main__":
    main()
