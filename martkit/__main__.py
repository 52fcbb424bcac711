"""Command line: run a mart query or job with spark-submit or ``python -m martkit``.

Examples::

    python -m martkit query top_ticker_by_age_sex --source /data/source --show 20
    python -m martkit query verify_trade --source /data/source --out /data/reports/trade --format parquet
    python -m martkit load --source /data/source --database ops --location /shared/ops
    python -m martkit refresh --database ops --mart mart --mart-location /shared/mart --profiles /shared/profiles
    python -m martkit refresh-database trade customer --url jdbc:postgresql://db/ops --option user=etl \\
        --range trade=order_id:32 --mart mart --mart-location /shared/mart
"""

from __future__ import annotations

import argparse
import sys

from martkit.plans import exports, jobs, mart, profiles, quality, stored_profiles, uploads
from martkit.session import build_session
from martkit.sources.catalog import CatalogStore
from martkit.sources.connector import ConnectorStore
from martkit.sources.jdbc import JdbcStore

QUERY_MODULES = (mart, quality, profiles, uploads, exports, jobs, stored_profiles)


def find_query(name: str):
    """The plan function called ``name``."""
    for module in QUERY_MODULES:
        func = getattr(module, name, None)
        if callable(func) and not name.startswith("_"):
            return func
    raise SystemExit(f"unknown query {name!r}")


def pair(text: str) -> tuple[str, str]:
    """``name=value`` as given on the command line."""
    name, equals, value = text.partition("=")
    if not name or not equals:
        raise argparse.ArgumentTypeError(f"expected name=value, not {text!r}")
    return name, value


def table_range(text: str) -> tuple[str, tuple[str, int]]:
    """``table=column:partitions`` as given on the command line."""
    table, spec = pair(text)
    column, colon, parts = spec.rpartition(":")
    if not colon or not column or not parts.isdigit():
        raise argparse.ArgumentTypeError(f"expected table=column:partitions, not {text!r}")
    return table, (column, int(parts))


def main(argv=None) -> int:
    """Parse ``argv`` and run the chosen command."""
    parser = argparse.ArgumentParser(prog="martkit")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)

    q = sub.add_parser("query", help="run one query over a source folder")
    q.add_argument("name")
    q.add_argument("--source", required=True)
    q.add_argument("--show", type=int, default=20)
    q.add_argument("--out", default=None, help="write the result here instead of showing it")
    q.add_argument("--format", default="parquet")

    load = sub.add_parser("load", help="load the source folder into an operational catalog database")
    load.add_argument("--source", required=True)
    load.add_argument("--database", required=True)
    load.add_argument("--location", default=None)

    merge = sub.add_parser("merge-orders", help="merge uploaded order files (CSV) into the trade table")
    merge.add_argument("files", nargs="+", help="files or folders")
    merge.add_argument("--database", required=True)

    prof = sub.add_parser("profile", help="profile a Parquet table, reading only files that are new since the last profile")
    prof.add_argument("table", help="folder or file")
    prof.add_argument("--states", required=True, help="folder that keeps the table's column states between runs")

    refresh = sub.add_parser("refresh", help="replicate, verify and profile an operational database")
    refresh.add_argument("--database", required=True)
    refresh.add_argument("--mart", required=True)
    refresh.add_argument("--mart-location", default=None)
    refresh.add_argument("--profiles", required=True)
    refresh.add_argument("tables", nargs="*", help="tables to refresh (none or 'all': every table)")

    db = sub.add_parser("refresh-database", help="copy and check the tables of a database reached over JDBC")
    db.add_argument("tables", nargs="*", help="tables to copy (none or 'all': every table)")
    db.add_argument("--url", required=True)
    db.add_argument("--option", type=pair, action="append", default=[], metavar="NAME=VALUE",
                    help="connection option, such as user, password or driver")
    db.add_argument("--range", type=table_range, action="append", default=[], metavar="TABLE=COLUMN:PARTITIONS",
                    help="read a large table in parallel ranges of a column")
    db.add_argument("--tables-query", default=None, help="query listing the tables, one column")
    db.add_argument("--quote-names", action="store_true", help="table names keep their case in the database")
    db.add_argument("--mart", required=True)
    db.add_argument("--mart-location", default=None)
    db.add_argument("--connector", default=None, help="data source that saves the mart's tables by name")
    db.add_argument("--connector-option", type=pair, action="append", default=[], metavar="NAME=VALUE")
    db.add_argument("--profiles", default=None, help="folder for profile snapshots")

    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.command == "query":
        df = find_query(args.name)(spark, args.source)
        if args.out:
            df.write.mode("overwrite").format(args.format).save(args.out)
        else:
            df.show(args.show, truncate=False)
    elif args.command == "load":
        store = CatalogStore(args.database, location=args.location).ensure(spark)
        jobs.initial_load_into(spark, args.source, store).show(truncate=False)
    elif args.command == "merge-orders":
        print(jobs.merge_order_files_into(spark, args.files, CatalogStore(args.database)).count(), "orders")
    elif args.command == "profile":
        stored_profiles.profile_files(spark, args.table, args.states).show(1000, truncate=False)
    elif args.command == "refresh":
        store = CatalogStore(args.database)
        target = CatalogStore(args.mart, location=args.mart_location).ensure(spark)
        jobs.refresh_mart(spark, store, target, args.profiles, tables=args.tables).show(truncate=False)
    elif args.command == "refresh-database":
        listing = {"tables_query": args.tables_query} if args.tables_query else {}
        store = JdbcStore(args.url, options=dict(args.option), ranges=dict(args.range),
                          quote_names=args.quote_names, **listing)
        if args.connector:
            target = ConnectorStore(args.connector, dict(args.connector_option), database=args.mart)
        else:
            target = CatalogStore(args.mart, location=args.mart_location).ensure(spark)
        jobs.refresh_from_database(spark, store, target, args.tables, args.profiles).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
