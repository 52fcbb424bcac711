"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from martkit.operators import gate, prices
from martkit.plans import jobs, mart, profiles, quality, uploads
from tests.conftest import duck
from tests.helpers import ordered, rows

CASES = {
    "orders_by_day": (mart.orders_by_day, mart.ORDERS_BY_DAY_SQL, True),
    "orders_by_day_of_month": (mart.orders_by_day_of_month, mart.ORDERS_BY_DAY_OF_MONTH_SQL, True),
    "orders_by_day_and_side": (mart.orders_by_day_and_side, mart.ORDERS_BY_DAY_AND_SIDE_SQL, True),
    "buy_sell_by_ticker_day": (mart.buy_sell_by_ticker_day, mart.BUY_SELL_BY_TICKER_DAY_SQL, True),
    "customer_trade_summary": (mart.customer_trade_summary, mart.CUSTOMER_TRADE_SUMMARY_SQL, True),
    "top1_per_group": (mart.top1_per_group, mart.BUSIEST_STOCK_PER_DAY_SQL, True),
    "top_ticker_by_age_sex": (mart.top_ticker_by_age_sex, mart.TOP_TICKER_BY_AGE_SEX_SQL, True),
    "buyers_by_age_band": (mart.buyers_by_age_band, mart.BUYERS_BY_AGE_BAND_SQL, True),
    "count_by_ordinals": (mart.count_by_ordinals, mart.COUNT_BY_ORDINALS_SQL, False),
    "row_number_rank": (mart.row_number_rank, mart.RANKED_TICKERS_SQL, False),
    "ticker_buys_by_age": (mart.ticker_buys_by_age, mart.TICKER_BUYS_BY_AGE_SQL, True),
    "ticker_buys_by_age_all": (mart.ticker_buys_by_age_all, mart.TICKER_BUYS_BY_AGE_ALL_SQL, True),
    "join_trade_customer": (mart.join_trade_customer, mart.JOIN_TRADE_CUSTOMER_SQL, False),
    "join_trade_star": (mart.join_trade_star, mart.JOIN_TRADE_STAR_SQL, False),
    "timestamp_to_date": (mart.timestamp_to_date, mart.TIMESTAMP_TO_DATE_SQL, False),
    "date_parts": (mart.date_parts, mart.DATE_PARTS_SQL, False),
    "age_band": (mart.age_band_query, mart.AGE_BAND_SQL, False),
    "coalesce_cast_decimal": (mart.coalesce_cast_decimal, mart.COALESCE_CAST_DECIMAL_SQL, False),
    "null_or_in": (mart.null_or_in, mart.NULL_OR_IN_SQL, False),
    "range_predicates": (mart.range_predicates, mart.RANGE_PREDICATES_SQL, False),
    "bars_time_slice": (mart.bars_time_slice, mart.BARS_TIME_SLICE_SQL, False),
    "preview_rows": (mart.preview_rows, mart.PREVIEW_ROWS_SQL, False),
    "drop_index_column": (mart.drop_index_column, mart.DROP_INDEX_COLUMN_SQL, False),
    "bars_dedup": (mart.bars_dedup, mart.BARS_DEDUP_SQL, False),
    "ohlcv_bars": (mart.ohlcv_bars, mart.OHLCV_BARS_SQL, True),
    "tag_instrument": (mart.tag_instrument, mart.TAG_INSTRUMENT_SQL, False),
    "trade_dedup": (mart.trade_dedup, mart.TRADE_DEDUP_SQL, False),
    "orphan_trades": (mart.orphan_trades, mart.ORPHAN_TRADES_SQL, False),
    "customer_budget_integrity": (mart.customer_budget_integrity, mart.CUSTOMER_BUDGET_INTEGRITY_SQL, False),
    "rename_columns": (uploads.rename_columns, uploads.RENAME_COLUMNS_SQL, False),
    "csv_scan_typed": (uploads.csv_scan_typed, uploads.CSV_SCAN_TYPED_SQL, False),
    "csv_scan_inferred": (uploads.csv_scan_inferred, uploads.CSV_SCAN_INFERRED_SQL, False),
    "upload_file_quality": (uploads.upload_file_quality, uploads.UPLOAD_FILE_QUALITY_SQL, True),
    "upload_resend_summary": (uploads.upload_resend_summary, uploads.UPLOAD_RESEND_SUMMARY_SQL, True),
    "dq_type_integral": (quality.dq_type_integral, quality.DQ_TYPE_INTEGRAL_SQL, False),
    "dq_type_fractional": (quality.dq_type_fractional, quality.DQ_TYPE_FRACTIONAL_SQL, False),
    "dq_type_string": (quality.dq_type_string, quality.DQ_TYPE_STRING_SQL, False),
    "dq_non_negative": (quality.dq_non_negative, quality.DQ_NON_NEGATIVE_SQL, False),
    "dq_contained_in": (quality.dq_contained_in, quality.DQ_CONTAINED_IN_SQL, False),
    "dq_satisfies": (quality.dq_satisfies, quality.DQ_SATISFIES_SQL, False),
    "dq_is_complete": (quality.dq_is_complete, quality.DQ_IS_COMPLETE_SQL, False),
    "dq_is_unique": (quality.dq_is_unique, quality.DQ_IS_UNIQUE_SQL, False),
    "verify_budget": (quality.verify_budget, quality.VERIFY_BUDGET_SQL, False),
    "verify_customer": (quality.verify_customer, quality.VERIFY_CUSTOMER_SQL, False),
    "verify_trade": (quality.verify_trade, quality.VERIFY_TRADE_SQL, False),
    "verify_bars": (quality.verify_bars, quality.VERIFY_BARS_SQL, False),
    "verify_listed_bars": (quality.verify_listed_bars, quality.VERIFY_LISTED_BARS_SQL, False),
    "stock_list_quality": (jobs.stock_list_quality, quality.STOCK_LIST_QUALITY_SQL, False),
    "trade_quality_gate": (jobs.trade_quality_gate, gate.TRADE_QUALITY_GATE_SQL, False),
    "merge_trade_upload": (jobs.merge_trade_upload, jobs.MERGE_TRADE_UPLOAD_SQL, False),
    "trades_with_prices": (jobs.trades_with_prices, prices.TRADES_WITH_PRICES_SQL, False),
    "customer_holdings": (mart.customer_holdings, prices.CUSTOMER_HOLDINGS_SQL, False),
    "trade_quality_by_date": (quality.trade_quality_by_date, quality.TRADE_QUALITY_BY_DATE_SQL, False),
    "dq_report": (quality.dq_report, quality.DQ_REPORT_SQL, False),
    "dq_check_status": (quality.dq_check_status, quality.DQ_CHECK_STATUS_SQL, False),
    "dq_verify": (quality.dq_verify, quality.DQ_VERIFY_SQL, False),
    "profile_data_type": (profiles.profile_data_type, profiles.PROFILE_DATA_TYPE_SQL, False),
    "profile_completeness": (profiles.profile_completeness, profiles.PROFILE_COMPLETENESS_SQL, False),
    "profile_mean": (profiles.profile_mean, profiles.PROFILE_MEAN_SQL, False),
    "profile_stddev": (profiles.profile_stddev, profiles.PROFILE_STDDEV_SQL, False),
    "profile_min_max": (profiles.profile_min_max, profiles.PROFILE_MIN_MAX_SQL, False),
}


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    func, sql, check_order = CASES[name]
    df = func(spark, path)
    con = duck(path)
    ref = con.execute(sql)
    ref_cols = [d[0] for d in ref.description]
    expected = ref.fetchall()
    got = df.collect()
    assert df.columns == ref_cols
    assert rows(got) == rows(expected)
    if check_order:
        # These results are sorted on keys that leave no ties.
        assert ordered(got) == ordered(expected)


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_trade_profile_exact_fields(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duck(path)

    def by_column(sql):
        cur = con.execute(f"SELECT * FROM ({sql}) WHERE table_name = 'trades'")
        names = [d[0] for d in cur.description]
        return {r[1]: dict(zip(names, r)) for r in cur.fetchall()}

    kinds = by_column(profiles.PROFILE_DATA_TYPE_SQL)
    complete = by_column(profiles.PROFILE_COMPLETENESS_SQL)
    means = by_column(profiles.PROFILE_MEAN_SQL)
    spread = by_column(profiles.PROFILE_STDDEV_SQL)
    bounds = by_column(profiles.PROFILE_MIN_MAX_SQL)
    got = {r["column"]: r for r in profiles.profile_table(spark, path).collect()}
    assert set(got) == set(kinds)
    for column, r in got.items():
        assert r["dataType"] == kinds[column]["dataType"]
        assert rows([(r["completeness"],)]) == rows([(complete[column]["completeness"],)])
        if column in means:
            assert rows([(r["mean"], r["stdDev"], r["min"], r["max"])]) == rows(
                [(means[column]["mean"], spread[column]["stdDev"], bounds[column]["min"], bounds[column]["max"])])
        else:
            assert (r["mean"], r["stdDev"], r["min"], r["max"]) == (None, None, None, None)


def test_snapshot_labels(spark, sf_small):
    import datetime as dt

    got = {r["table_name"]: r["snapshot"] for r in
           mart.snapshot_labels(spark, sf_small, dt.datetime(2024, 12, 26, 9, 30)).collect()}
    assert got["trade"] == "trade_2024-12-26_09:30"
    tickers = {r[0] for r in spark.read.parquet(f"{sf_small}/price_bars.parquet").select("ticker").distinct().collect()}
    assert {f"stock_{t}" for t in tickers} <= set(got)
    assert len(got) == 4 + len(tickers)
