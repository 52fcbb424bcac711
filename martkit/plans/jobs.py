"""Batch jobs: initial load, guarded load, replication, report publishing,
profile snapshots, the scheduled refresh, and loading uploaded order files.

Stores are either a :class:`~martkit.sources.catalog.CatalogStore` (tables in
a catalog database) or a :class:`~martkit.sources.jdbc.JdbcStore` (an
operational database). Jobs return small DataFrames describing what they
wrote; row counts are taken while writing, through ``observe``.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.dates import run_stamp
from martkit.operators import prices
from martkit.operators.gate import with_broken_rules
from martkit.operators.merge import accepted, judged_uploads, merged_trades
from martkit.operators.profile import profile
from martkit.operators.uploads import drop_header_lines, parse_order_cells
from martkit.plans.quality import DQ_CHECK_STATUS_SQL
from martkit.plans.operational import (
    CHECKED_TABLES, bar_frame, csv_frames, new_catalog_store, operational_frames,
)
from martkit.quality import check_status_summary, verify
from martkit.quality import suites
from martkit.session import shared_folder
from martkit.sources.files import read_json_snapshots, write_json_snapshot, write_json_snapshots
from martkit.sources.order_lines import read_numbered_order_files
from martkit.tables import BAR_TABLE_PREFIX, ORDER_SCHEMA, UPLOAD_SCHEMA, bar_table_name, read_table

REPORT_PREFIX = "verification_"
PROFILE_SCHEMA = T.StructType([
    T.StructField("column", T.StringType()),
    T.StructField("dataType", T.StringType()),
    T.StructField("completeness", T.DoubleType()),
    T.StructField("approxDistinctCount", T.LongType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("stdDev", T.DoubleType()),
    T.StructField("min", T.DoubleType()),
    T.StructField("max", T.DoubleType()),
])
SUITES = {"budget": suites.budget_check, "customer": suites.customer_check, "trade": suites.trade_check}
# A database's stock list is checked as well.
DATABASE_SUITES = {**SUITES, "stocks": suites.stock_check}


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def write_counted(store, df: DataFrame, table: str, mode: str = "overwrite") -> int:
    """Write ``df`` to ``store.table`` and return the number of rows written."""
    obs = Observation(f"rows_{table}")
    store.write(df.observe(obs, F.count(F.lit(1)).alias("rows")), table, mode=mode)
    return int(obs.get["rows"])


def _tickers(bars: DataFrame) -> list[str]:
    """Distinct tickers of the bars, one table each (one row per ticker reaches the driver)."""
    tickers = [r[0] for r in bars.select("ticker").distinct().collect()]
    if None in tickers:
        raise ValueError("price bars without a ticker belong to no table")
    return sorted(tickers)


def load_frames(frames: dict[str, DataFrame], bars: DataFrame | None, store,
                tables=None) -> list[tuple[str, int, int]]:
    """Write operational frames (and one table per ticker of ``bars``), each replaced whole.

    ``tables`` limits the load to those names (bar tables included); every
    row lands unchanged. Returns (table, rows written, columns).
    """
    chosen = [(name, df) for name, df in frames.items() if tables is None or name in tables]
    # The tables are independent writes; several run at once.
    with ThreadPoolExecutor(max_workers=4) as pool:
        written = list(pool.map(lambda item: (item[0], write_counted(store, item[1], item[0]),
                                              len(item[1].columns)), chosen))
    if bars is None:
        return written
    tickers = _tickers(bars)
    wanted = {t: bar_table_name(t) for t in tickers if tables is None or bar_table_name(t) in tables}
    if wanted:
        counts = store.write_split(bars, "ticker", wanted, folder="_bar_tables")
        written += [(wanted[t], counts[t], len(bars.columns)) for t in sorted(wanted)]
    return written


def load_tables(spark: SparkSession, sf_dir: str, store, tables=None) -> list[tuple[str, int, int]]:
    """Write the operational tables of the source folder (see :func:`load_frames`)."""
    return load_frames(operational_frames(spark, sf_dir), bar_frame(spark, sf_dir), store, tables)


def initial_load_csv(spark: SparkSession, files: dict[str, str], store) -> DataFrame:
    """Load operational tables from CSV files (see :func:`~martkit.plans.operational.csv_frames`)."""
    frames, bars = csv_frames(spark, files)
    return spark.createDataFrame(load_frames(frames, bars, store), LOAD_SUMMARY)


LOAD_SUMMARY = "table_name string, rows bigint, columns int"


def initial_load_into(spark: SparkSession, sf_dir: str, store) -> DataFrame:
    """Load every operational table into ``store``; one summary row per table."""
    return spark.createDataFrame(load_tables(spark, sf_dir, store), LOAD_SUMMARY)


def initial_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the source folder into a new operational store in the shared folder."""
    return initial_load_into(spark, sf_dir, new_catalog_store(spark, "ops"))


def load_if_missing(spark: SparkSession, sf_dir: str, store) -> DataFrame:
    """Load only the operational tables ``store`` does not hold yet.

    Existing tables are left untouched. One row per operational table:
    whether it was loaded, and its row count after the run.
    """
    frames_names = list(operational_frames(spark, sf_dir))
    tickers = _tickers(bar_frame(spark, sf_dir))
    names = frames_names + [bar_table_name(t) for t in tickers]
    missing = [n for n in names if not store.exists(spark, n)]
    loaded = {name: rows for name, rows, _ in load_tables(spark, sf_dir, store, set(missing))} \
        if missing else {}

    def rows_of(name: str) -> int:
        return loaded[name] if name in loaded else store.read(spark, name).count()

    # Counts of existing tables are independent jobs.
    with ThreadPoolExecutor(max_workers=8) as pool:
        out = [(name, name in loaded, rows) for name, rows in zip(names, pool.map(rows_of, names))]
    return spark.createDataFrame(out, "table_name string, loaded boolean, rows bigint")


def chosen_tables(available: list[str], tables=None) -> list[str]:
    """The ``available`` tables that ``tables`` names (``None`` or ``"all"``: every one); others raise."""
    if tables is None or tables == "all" or list(tables) in ([], ["all"]):
        return sorted(available)
    by_name = {t.lower(): t for t in available}
    wanted = [tables] if isinstance(tables, str) else list(tables)
    unknown = [t for t in wanted if t.lower() not in by_name]
    if unknown:
        raise ValueError(f"unknown tables: {', '.join(unknown)}")
    return sorted({by_name[t.lower()] for t in wanted})


def bar_groups(spark: SparkSession, store, names: list[str]) -> tuple[list[list[str]], list[str]]:
    """The bar tables among ``names``, those with the same columns together, and the other tables.

    There may be thousands of bar tables; those of a group are read and written as one.
    """
    groups: dict[tuple, list[str]] = {}
    named = [n for n in names if n.lower().startswith(BAR_TABLE_PREFIX)]
    for name, columns in store.column_types(spark, named).items():
        if {"datetime", "close", "volume"} <= {c.lower() for c, _ in columns}:
            groups.setdefault(columns, []).append(name)
    grouped = {n for group in groups.values() for n in group}
    return list(groups.values()), [n for n in names if n not in grouped]


def copy_bar_tables(spark: SparkSession, source, mart, names: list[str]) -> dict[str, int]:
    """Copy bar tables with the same columns in one write; returns the rows of each."""
    rows = source.read_tagged(spark, names, "table_name")
    return mart.write_split(rows, "table_name", {n: n for n in names}, folder="_bar_tables", keep_column=False)


def replicate_tables(spark: SparkSession, source, mart, tables=None, parallel: int = 4) -> DataFrame:
    """Copy named tables (``None`` or ``"all"``: every table) from ``source`` to ``mart``.

    Each mart table is replaced whole, schema included; rows are counted
    during the copy. An unknown name raises before anything is copied. Bar
    tables with the same columns are copied in one write.
    """
    groups, plain = bar_groups(spark, source, chosen_tables(source.tables(spark), tables))

    def copy(names: list[str]) -> list[tuple[str, int]]:
        if names in groups:
            return list(copy_bar_tables(spark, source, mart, names).items())
        return [(name, write_counted(mart, source.read(spark, name), name)) for name in names]

    # Copies are independent jobs; several run at once so small tables do not wait in line.
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        out = sorted(row for rows in pool.map(copy, [*groups, *([n] for n in plain)]) for row in rows)
    return spark.createDataFrame(out, "table_name string, rows_copied bigint")


def _materialize(small: DataFrame) -> DataFrame:
    """Take a summary of a few rows before the cached frame it comes from is released."""
    return small.sparkSession.createDataFrame(small.collect(), small.schema)


REPORT_SUMMARY = ["report_table", "check_status", "constraints", "failed"]


def _publish(spark, frames: dict[str, DataFrame], bars: DataFrame | None, mart, prefix: str,
             by: str = "ticker", table_of=bar_table_name, checks=SUITES, expected: list[str] | None = None) -> DataFrame:
    """Verify, store each report in the mart, and summarise the reports.

    ``bars`` is checked per value of ``by`` in one grouped pass; ``table_of``
    names the table a value stands for (``stock_<ticker>`` by default). Values in ``expected`` are
    reported even without rows.
    """
    summaries = []
    for name, df in frames.items():
        report = verify(df, checks[name]()).persist()
        mart.write(report, f"{prefix}{name}")
        summaries.append(_materialize(check_status_summary(report).select(
            F.lit(f"{prefix}{name}").alias("report_table"), "check_status", "constraints", "failed")))
        report.unpersist()
    if bars is not None:
        listed = None if expected is None else spark.createDataFrame([(v,) for v in expected], f"`{by}` string")
        report = verify(bars, suites.bars_check(), by=[by], expected=listed).persist()
        values = [r[0] for r in report.select(by).distinct().collect()]
        names = {v: f"{prefix}{table_of(v)}" for v in values}
        mart.write_split(report, by, names, folder=f"_{prefix}bar_tables", keep_column=False)
        summary = check_status_summary(report, by=[by]).collect()
        summaries.append(spark.createDataFrame(
            [(names[r[by]], r["check_status"], r["constraints"], r["failed"]) for r in summary],
            "report_table string, check_status string, constraints bigint, failed bigint"))
        report.unpersist()
    return _union(summaries).select(*REPORT_SUMMARY)


def publish_reports_into(spark: SparkSession, sf_dir: str, mart, prefix: str = REPORT_PREFIX) -> DataFrame:
    """Verify every operational table of the source folder and publish the reports."""
    frames = operational_frames(spark, sf_dir)
    return _publish(spark, {n: frames[n] for n in CHECKED_TABLES}, bar_frame(spark, sf_dir), mart, prefix)


def publish_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the quality reports of the source folder to a new mart in the shared folder."""
    return publish_reports_into(spark, sf_dir, new_catalog_store(spark, "mart"))


def snapshot_path(out_dir: str, table: str, run_time: datetime) -> str:
    """``<out_dir>/<table>_<yyyy-MM-dd_HH:mm>_profile.json``."""
    return f"{out_dir.rstrip('/')}/{run_stamp(table, run_time)}_profile.json"


def _snapshots(spark, frames: dict[str, DataFrame], bars: DataFrame | None, out_dir: str,
               run_time: datetime, by: str = "ticker", table_of=bar_table_name) -> DataFrame:
    """Profile each table, write its snapshot, and read all snapshots back.

    ``bars`` is profiled per value of ``by`` in one grouped pass; ``table_of``
    names the table a value stands for.
    """
    written = []
    for name, df in frames.items():
        path = snapshot_path(out_dir, name, run_time)
        write_json_snapshot(profile(df), path)
        written.append(path)
    if bars is not None:
        columns = [c for c in bars.columns if c != by] if by == "table_name" else bars.columns
        grouped = profile(bars.withColumn("_table", F.col(by)), columns=columns, by=["_table"]).persist()
        try:
            values = [r[0] for r in grouped.select("_table").distinct().collect()]
            paths = {v: snapshot_path(out_dir, table_of(v), run_time) for v in values}

            write_json_snapshots(grouped, "_table", paths, f"{out_dir.rstrip('/')}/_snapshots-{uuid.uuid4().hex[:12]}")
            written += list(paths.values())
        finally:
            grouped.unpersist()
    # A snapshot's folder is named after its table and the run, whose part has a fixed length.
    ending = len(snapshot_path("", "", run_time).lstrip("/"))
    name = F.substring("snapshot", F.lit(1), F.length("snapshot") - ending)
    return (read_json_snapshots(spark, written, PROFILE_SCHEMA)
            .select(name.alias("table_name"), *PROFILE_SCHEMA.fieldNames()))


def profile_tables_into(spark: SparkSession, sf_dir: str, out_dir: str, run_time: datetime,
                        tables=None) -> DataFrame:
    """Profile the named operational tables (default: all) into JSON snapshots."""
    frames = operational_frames(spark, sf_dir)
    unknown = [t for t in tables or () if t not in frames and not t.startswith(BAR_TABLE_PREFIX)]
    if unknown:
        raise ValueError(f"unknown tables: {', '.join(unknown)}")
    chosen = {n: df for n, df in frames.items() if tables is None or n in tables}
    bars = bar_frame(spark, sf_dir)
    if tables is not None:
        wanted = [t[len(BAR_TABLE_PREFIX):] for t in tables if t.startswith(BAR_TABLE_PREFIX)]
        bars = bars.where(F.col("ticker").isin(wanted)) if wanted else None
    return _snapshots(spark, chosen, bars, out_dir, run_time)


def profile_tables(spark: SparkSession, sf_dir: str, run_time: datetime | None = None) -> DataFrame:
    """Profile every operational table into snapshots in the shared folder."""
    run_time = run_time or datetime.now(timezone.utc)
    return profile_tables_into(spark, sf_dir, shared_folder(spark, "profiles"), run_time)


def refresh_mart(spark: SparkSession, store, mart, out_dir: str | None, run_time: datetime | None = None,
                 prefix: str = REPORT_PREFIX, parallel: int = 4, tables=None, checks=SUITES) -> DataFrame:
    """The scheduled refresh: replicate, verify and profile the tables of ``store``.

    ``tables`` names those to refresh (``None`` or ``"all"``: every one; an unknown name raises),
    ``checks`` the suite of each checked table; without ``out_dir`` no profiles are written.

    Each source table is read once, by its copy to the mart; the checks and
    profiles then read that copy, so the rows checked are exactly the rows
    copied, and nothing large is cached. Failed checks are reported, never
    blocking. Bar tables with the same columns are copied in one partitioned write and checked and
    profiled in grouped passes over their copies, tagged with their table name. A table that lost
    all its rows is empty in the mart as well.
    """
    run_time = run_time or datetime.now(timezone.utc)
    groups, plain = bar_groups(spark, store, chosen_tables(store.tables(spark), tables))

    def refresh_plain(name: str) -> list[tuple[str, int, str | None]]:
        rows = write_counted(mart, store.read(spark, name), name)
        copy = mart.read(spark, name)
        status = None
        if name.lower() in checks:
            status = _publish(spark, {name.lower(): copy}, None, mart, prefix, checks=checks).first()["check_status"]
        if out_dir is not None:
            _snapshots(spark, {name: copy}, None, out_dir, run_time)
        return [(name, rows, status)]

    def refresh_bars(bar_names: list[str]) -> list[tuple[str, int, str | None]]:
        counts = copy_bar_tables(spark, store, mart, bar_names)
        copies = mart.read_tagged(spark, bar_names, "table_name")
        summary = _publish(spark, {}, copies, mart, prefix, by="table_name", table_of=str, expected=bar_names).collect()
        status = {r["report_table"][len(prefix):]: r["check_status"] for r in summary}
        if out_dir is not None:
            empty = {n: mart.read(spark, n) for n in bar_names if not counts[n]}
            _snapshots(spark, empty, copies if len(empty) < len(bar_names) else None, out_dir, run_time, by="table_name", table_of=str)
        return [(n, counts[n], status[n]) for n in bar_names]

    tasks = [lambda n=n: refresh_plain(n) for n in plain] + [lambda g=g: refresh_bars(g) for g in groups]
    # Tables are independent; their jobs run side by side.
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        result = [row for rows in pool.map(lambda task: task(), tasks) for row in rows]
    return spark.createDataFrame(result, "table_name string, row_count bigint, check_status string")


def refresh_from_database(spark: SparkSession, database, mart, tables=None, out_dir: str | None = None) -> DataFrame:
    """Copy the named tables of an operational database to the mart, and publish their checks.

    Large tables are read in the ranges the database store declares. One row per table, with the
    rows copied and the status of its check (NULL where it has none).
    """
    done = refresh_mart(spark, database, mart, out_dir, tables=tables, checks=DATABASE_SUITES)
    return done.withColumnRenamed("row_count", "rows_copied")


def stock_list_quality_into(stocks: DataFrame, mart, prefix: str = REPORT_PREFIX) -> DataFrame:
    """Check the stock list and publish the report, which is returned as published."""
    mart.write(verify(stocks, suites.stock_check()), f"{prefix}stocks")
    return read_report(stocks.sparkSession, mart, "stocks", prefix)


def stock_list_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stock list's report, published to a new mart in the shared folder."""
    return stock_list_quality_into(read_table(spark, sf_dir, "stock_list"), new_catalog_store(spark, "mart"))


def gate_trades_into(trades: DataFrame, mart, quarantine: str = "trade_quarantine") -> DataFrame:
    """Let orders that keep every rule into the mart's trade table, the others into ``quarantine``.

    Quarantined orders keep the list of rules they break. The rules are evaluated once, into a
    staging folder in the shared folder that both tables are written from; its rows are returned.
    """
    spark = trades.sparkSession
    staging = shared_folder(spark, "gate")
    with_broken_rules(trades).write.parquet(staging)
    judged = spark.read.parquet(staging)
    clean = F.size("broken_rules") == 0
    mart.write(judged.where(clean).drop("broken_rules"), "trade")
    mart.write(judged.where(~clean), quarantine)
    return judged


def trade_quality_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The source folder's orders split between a new mart and its quarantine table."""
    return gate_trades_into(read_table(spark, sf_dir, "trades"), new_catalog_store(spark, "mart"))


def load_trade_upload_into(spark: SparkSession, uploads: DataFrame, store, mart,
                           prefix: str = REPORT_PREFIX) -> DataFrame:
    """Parse an upload batch, append it to the trade table and publish its report.

    Repeated header lines are dropped; nothing else is. The parsed batch is
    first written to a staging folder in the shared folder; the append and
    the check both read that written copy, so the raw files are parsed once
    and a lost executor never forces a re-parse of the whole batch.
    """
    staging = shared_folder(spark, "upload-batch")
    parse_order_cells(drop_header_lines(uploads)).write.parquet(staging)
    batch = spark.read.parquet(staging)
    store.write(batch.select(*ORDER_SCHEMA.fieldNames()), "trade", mode="append")
    mart.write(verify(batch, suites.trade_check()), f"{prefix}trade_upload")
    return batch


def load_trade_upload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the upload rows of the source folder into a new store and mart."""
    return load_trade_upload_into(spark, read_table(spark, sf_dir, "trade_upload"),
                                  new_catalog_store(spark, "ops"), new_catalog_store(spark, "mart"))


def merge_upload_into(uploads: DataFrame, store, quarantine: str = "upload_quarantine") -> DataFrame:
    """Merge an upload batch into the store's trade table, which is returned as updated.

    Rows without an order id or with unreadable cells go to ``quarantine`` with their raw cells. The
    new trade table is written to the shared folder first, since the old one is read until then.
    """
    spark = uploads.sparkSession
    batch, merged = shared_folder(spark, "upload-batch"), shared_folder(spark, "merged-trades")
    judged_uploads(uploads).write.parquet(batch)
    judged = spark.read.parquet(batch)
    merged_trades(store.read(spark, "trade"), judged).write.parquet(merged)
    store.write(spark.read.parquet(merged), "trade")
    store.write(judged.where(~accepted()).select(*UPLOAD_SCHEMA.fieldNames(), "unreadable"), quarantine)
    return store.read(spark, "trade")


def merge_order_files_into(spark: SparkSession, paths: str | list[str], store) -> DataFrame:
    """Merge uploaded order files into the store's trade table; of an order's rows in one file the last line counts."""
    return merge_upload_into(read_numbered_order_files(spark, paths), store)


def merge_trade_upload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The source folder's orders in a new store, with its uploaded files merged in."""
    store = new_catalog_store(spark, "ops")
    store.write(read_table(spark, sf_dir, "trades"), "trade")
    return merge_upload_into(read_table(spark, sf_dir, "trade_upload"), store)


def publish_priced_trades(trades: DataFrame, stocks: DataFrame, bars: DataFrame, mart) -> DataFrame:
    """Price every order into the mart's ``trade_prices``, and sum the value per day into ``traded_value``."""
    mart.write(prices.trades_with_prices(trades, stocks, bars), "trade_prices")
    priced = mart.read(trades.sparkSession, "trade_prices")
    mart.write(prices.traded_value_by_day(priced), "traded_value")
    return priced


def trades_with_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The source folder's orders priced into a new mart."""
    return publish_priced_trades(*(read_table(spark, sf_dir, name) for name in ("trades", "stock_list", "price_history")),
                                 new_catalog_store(spark, "mart"))


def read_report(spark: SparkSession, mart, table: str = "trade", prefix: str = REPORT_PREFIX) -> DataFrame:
    """The stored report of ``table``; a table never published is an error."""
    return mart.read(spark, f"{prefix}{table}")


# Reference SQL (DuckDB dialect) for the job summaries over the source tables.

OPERATIONAL_COUNTS_SQL = """
SELECT 'budget' AS table_name, COUNT(*) AS rows, 2 AS columns FROM budgets
UNION ALL SELECT 'customer', COUNT(*), 5 FROM traders
UNION ALL SELECT 'trade', COUNT(*), 6 FROM trades
UNION ALL SELECT 'stocks', COUNT(*), 3 FROM stock_list
UNION ALL SELECT 'stock_' || ticker, COUNT(*), 8 FROM price_bars GROUP BY ticker"""

INITIAL_LOAD_SQL = f"""
SELECT table_name, rows, CAST(columns AS INTEGER) AS columns FROM ({OPERATIONAL_COUNTS_SQL})"""

LOAD_TRADE_UPLOAD_SQL = """
SELECT
  CASE WHEN regexp_full_match(jumun_id, '[+-]?[0-9]+') THEN TRY_CAST(jumun_id AS BIGINT) END AS order_id,
  CASE WHEN regexp_full_match(gogaek_id, '[+-]?[0-9]+') THEN TRY_CAST(gogaek_id AS BIGINT) END AS customer_id,
  CASE WHEN regexp_full_match(jusik, '[+-]?[0-9]+') THEN TRY_CAST(jusik AS INTEGER) END AS stock_id,
  NULLIF(georae_jongryu, '') AS trade_type,
  CASE WHEN regexp_full_match(jumunryang, '[+-]?[0-9]+') THEN TRY_CAST(jumunryang AS INTEGER) END AS quantity,
  CASE WHEN regexp_full_match(jumun_ilsi, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
       THEN TRY_STRPTIME(jumun_ilsi, '%Y-%m-%d %H:%M') END AS order_datetime,
  file_name, line_no
FROM trade_upload
WHERE NOT COALESCE(jumun_id = 'jumun_id' AND gogaek_id = 'gogaek_id' AND jusik = 'jusik'
                   AND georae_jongryu = 'georae_jongryu' AND jumunryang = 'jumunryang'
                   AND jumun_ilsi = 'jumun_ilsi', false)"""

# A batch row's place is its file's own name, its path and its line.
MERGE_TRADE_UPLOAD_SQL = f"""
WITH parsed AS ({LOAD_TRADE_UPLOAD_SQL}),
accepted AS (
  SELECT p.*, string_split(p.file_name, '/')[-1] AS own_name
  FROM parsed p JOIN trade_upload u ON p.file_name = u.file_name AND p.line_no = u.line_no
  WHERE p.order_id IS NOT NULL
    AND (p.customer_id IS NOT NULL OR COALESCE(u.gogaek_id, '') = '')
    AND (p.stock_id IS NOT NULL OR COALESCE(u.jusik, '') = '')
    AND (p.quantity IS NOT NULL OR COALESCE(u.jumunryang, '') = '')
    AND (p.order_datetime IS NOT NULL OR COALESCE(u.jumun_ilsi, '') = '')),
latest AS (
  SELECT * FROM accepted
  QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY own_name DESC, file_name DESC, line_no DESC) = 1)
SELECT order_id, customer_id, stock_id, trade_type, quantity, order_datetime FROM trades t
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.order_id = t.order_id)
UNION ALL
SELECT order_id, customer_id, stock_id, trade_type, quantity, order_datetime FROM latest"""

PUBLISH_REPORTS_SQL = f"""
SELECT 'verification_' || table_name AS report_table, check_status, constraints, failed
FROM ({DQ_CHECK_STATUS_SQL})"""
