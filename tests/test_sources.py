"""Round trips through CSV, JSON, the catalog and an embedded JDBC database."""

from __future__ import annotations

import datetime
import os

import pytest

from martkit.plans import jobs
from martkit.plans.operational import new_catalog_store
from martkit.session import local_path, shared_folder
from martkit.sources.connector import ConnectorStore
from tests.helpers import rows

ORDER_DDL = ("order_id bigint, customer_id bigint, stock_id int, trade_type string, quantity int, "
             "order_datetime timestamp_ntz")


def _orders(spark):
    # Made-up orders with NULLs, padding, a decomposed (NFD) Korean string and repeats.
    nfd = "매수"
    rows_ = [(1, 1, 1, "매수", 5, datetime.datetime(2024, 12, 26, 23, 59)),
             (1, 1, 1, "매수", 5, datetime.datetime(2024, 12, 26, 23, 59)),
             (2, None, None, " 매도", None, None), (3, 7, 2, nfd, -1, datetime.datetime(1970, 1, 1)),
             (4, 8, 3, "", 0, datetime.datetime(2099, 11, 5, 10, 0))]
    return spark.createDataFrame(rows_, ORDER_DDL)


def test_mart_overwrite_replaces_schema(spark):
    mart = new_catalog_store(spark, "mart")
    mart.write(spark.createDataFrame([(1, 2)], "budget_id bigint, budget bigint"), "trade")
    orders = _orders(spark)
    mart.write(orders, "trade")
    mart.write(orders, "trade")
    back = mart.read(spark, "TRADE")
    assert back.columns == orders.columns
    assert rows(back.collect()) == rows(orders.collect())


def test_load_if_missing_and_replicate(spark, sf_small):
    store = new_catalog_store(spark, "ops")
    traders = spark.read.parquet(f"{sf_small}/traders.parquet")
    store.write(traders.unionByName(traders), "customer")
    first = {r["table_name"]: (r["loaded"], r["rows"]) for r in jobs.load_if_missing(spark, sf_small, store).collect()}
    assert first["customer"] == (False, 2 * traders.count())
    assert first["trade"][0] is True
    second = {r["table_name"]: r["loaded"] for r in jobs.load_if_missing(spark, sf_small, store).collect()}
    assert not any(second.values())
    mart = new_catalog_store(spark, "mart")
    copied = {r["table_name"]: r["rows_copied"] for r in jobs.replicate_tables(spark, store, mart, "all").collect()}
    assert copied == {k: v[1] for k, v in first.items()}
    bars = spark.read.parquet(f"{sf_small}/price_bars.parquet")
    assert sum(v for k, v in copied.items() if k.startswith("stock_")) == bars.count()
    try:
        jobs.replicate_tables(spark, store, mart, ["no_such_table"])
        raise AssertionError("expected an error")
    except ValueError as exc:
        assert "no_such_table" in str(exc)


def test_refresh_copies_failing_tables(spark, sf_small):
    store = new_catalog_store(spark, "ops")
    jobs.initial_load_into(spark, sf_small, store)
    mart = new_catalog_store(spark, "mart")
    out = shared_folder(spark, "profiles")
    run = datetime.datetime(2024, 12, 26, 9, 30)
    first = {r["table_name"]: (r["row_count"], r["check_status"]) for r in
             jobs.refresh_mart(spark, store, mart, out, run).collect()}
    assert first["stocks"][1] is None
    assert first["trade"][1] == "Warning"
    assert mart.exists(spark, "trade") and mart.exists(spark, "verification_trade")
    tables = sorted(mart.tables(spark))
    before = {t: rows(mart.read(spark, t).collect()) for t in tables}
    second = {r["table_name"]: (r["row_count"], r["check_status"]) for r in
              jobs.refresh_mart(spark, store, mart, out, run).collect()}
    assert first == second
    assert sorted(mart.tables(spark)) == tables
    assert {t: rows(mart.read(spark, t).collect()) for t in tables} == before
    snapshots = os.listdir(local_path(out))
    assert "trade_2024-12-26_09:30_profile.json" in snapshots


def test_initial_load_rerun_leaves_the_same_tables(spark, sf_small):
    store = new_catalog_store(spark, "ops")
    first = rows(jobs.initial_load_into(spark, sf_small, store).collect())
    names = sorted(store.tables(spark))
    before = {t: rows(store.read(spark, t).collect()) for t in names}
    second = rows(jobs.initial_load_into(spark, sf_small, store).collect())
    assert first == second
    assert sorted(store.tables(spark)) == names
    assert {t: rows(store.read(spark, t).collect()) for t in names} == before
    bars = spark.read.parquet(f"{sf_small}/price_bars.parquet")
    assert sum(len(before[t]) for t in names if t.startswith("stock_")) == bars.count()


def test_upload_batch_is_appended_and_checked(spark, sf_small):
    store = new_catalog_store(spark, "ops")
    jobs.initial_load_into(spark, sf_small, store)
    before = store.read(spark, "trade").count()
    mart = new_catalog_store(spark, "mart")
    uploads = spark.read.parquet(f"{sf_small}/trade_upload.parquet")
    loaded = jobs.load_trade_upload_into(spark, uploads, store, mart)
    n = loaded.count()
    assert store.read(spark, "trade").count() == before + n
    report = mart.read(spark, "verification_trade_upload").collect()
    assert len(report) == 14
    assert loaded.select("file_name", "line_no").distinct().count() == n


def test_split_tables_for_awkward_tickers(spark):
    # Made-up tickers with characters that folder names must escape.
    tickers = ["BRK/B", "A:B", "C=D", "PLAIN"]
    df = spark.createDataFrame([(t, i) for i, t in enumerate(tickers) for _ in range(i + 1)],
                               "ticker string, n int")
    store = new_catalog_store(spark, "ops")
    counts = store.write_split(df, "ticker", {t: f"stock_{i}" for i, t in enumerate(tickers)},
                               folder="_awkward")
    assert counts == {t: i + 1 for i, t in enumerate(tickers)}
    for i, t in enumerate(tickers):
        back = store.read(spark, f"stock_{i}").collect()
        assert {r["ticker"] for r in back} == {t} and len(back) == i + 1


def test_profiling_an_unknown_table_is_an_error(spark, sf_small, tmp_path):
    with pytest.raises(ValueError, match="no_such"):
        jobs.profile_tables_into(spark, sf_small, str(tmp_path), datetime.datetime(2024, 1, 1), tables=["trade", "no_such"])


def _prices(spark, tickers):
    # Made-up bars: the n-th ticker has n + 1 of them.
    return spark.createDataFrame(
        [(datetime.datetime(2024, 1, 2, 15, k), 1.0 + k, 10, t) for n, t in enumerate(tickers) for k in range(n + 1)],
        "Datetime timestamp, Close double, Volume int, ticker string")


def _scans(df):
    return df._jdf.queryExecution().executedPlan().toString().count("FileScan")


def test_tickers_of_digits_and_one_scan_for_all_bar_tables(spark):
    tickers = ["005930", "035720", "ABC", "A_B"]
    store = new_catalog_store(spark, "ops")
    written = jobs.load_frames({}, _prices(spark, tickers), store)
    assert {t: n for t, n, _ in written} == {"stock_005930": 1, "stock_035720": 2, "stock_ABC": 3, "stock_A_B": 4}
    names = [t for t, _, _ in written]
    tagged = store.read_tagged(spark, names, "table_name")
    assert _scans(tagged) == 1
    assert {r[0]: r[1] for r in tagged.groupBy("table_name").count().collect()} == {t: n for t, n, _ in written}
    assert {r["ticker"] for r in tagged.collect()} == set(tickers)


def test_bars_without_a_ticker_are_an_error(spark):
    with pytest.raises(ValueError, match="ticker"):
        jobs.load_frames({}, _prices(spark, ["ABC", None]), new_catalog_store(spark, "ops"))


def test_snapshots_of_many_tables_are_read_in_one_scan(spark, tmp_path):
    bars = _prices(spark, ["005930", "A+B", "ABC"])
    back = jobs._snapshots(spark, {"stocks": bars}, bars, str(tmp_path), datetime.datetime(2024, 1, 2, 9, 30))
    assert _scans(back) + back._jdf.queryExecution().executedPlan().toString().count("Scan json") <= 2
    assert len(back.inputFiles()) == 4
    assert {r[0] for r in back.select("table_name").distinct().collect()} == {
        "stocks", "stock_005930", "stock_A+B", "stock_ABC"}


def test_mart_behind_a_connector(spark):
    url = f"jdbc:derby:{local_path(shared_folder(spark, 'derby'))}/mart;create=true"
    mart = ConnectorStore("jdbc", {"url": url, "driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})
    store = new_catalog_store(spark, "ops")
    store.write(_orders(spark), "trade")
    jobs.load_frames({}, _prices(spark, ["ABC", "XYZ"]), store)
    got = {r[0]: r[1] for r in jobs.replicate_tables(spark, store, mart).collect()}
    assert got == {"trade": 5, "stock_ABC": 1, "stock_XYZ": 2}
    assert mart.read(spark, "trade").count() == 5
    bars = store.read_tagged(spark, ["stock_ABC", "stock_XYZ"], "table_name")
    assert mart.write_split(bars, "table_name", {"stock_ABC": "one", "stock_XYZ": "two"}, keep_column=False) == {
        "stock_ABC": 1, "stock_XYZ": 2}
    assert mart.read(spark, "two").count() == 2
