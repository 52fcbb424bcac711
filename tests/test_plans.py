"""Physical plans: no Python evaluation, filters and columns pushed to the scan, one pass per check."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from martkit.plans import mart, profiles, quality, uploads
from tests.helpers import rows


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def scans(text: str, table: str) -> int:
    return len(re.findall(rf"Scan parquet .*\n(?:.*\n){{0,3}}?Location: .*{table}\.parquet", text))


ALL = [
    mart.orders_by_day, mart.top_ticker_by_age_sex, mart.ticker_buys_by_age_all, mart.buy_sell_by_ticker_day,
    mart.customer_trade_summary, mart.top1_per_group, mart.join_trade_star, mart.trade_dedup,
    mart.ohlcv_bars, mart.tag_instrument, mart.orphan_trades, mart.customer_budget_integrity,
    uploads.csv_scan_typed, uploads.csv_scan_inferred, quality.verify_trade, quality.verify_bars,
    quality.dq_report, profiles.profile_table,
]


@pytest.mark.parametrize("query", ALL, ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, sf_medium, query):
    text = plan_text(query(spark, sf_medium))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_buy_filter_and_columns_reach_the_scan(spark, sf_medium):
    text = plan_text(mart.top_ticker_by_age_sex(spark, sf_medium))
    assert "EqualTo(trade_type,매수)" in text
    assert "ReadSchema: struct<order_id:bigint,customer_id:bigint,stock_id:int,trade_type:string>" in text
    assert "WindowGroupLimit" in text


def test_daily_count_reads_one_column(spark, sf_medium):
    text = plan_text(mart.orders_by_day(spark, sf_medium))
    assert "ReadSchema: struct<order_datetime:timestamp_ntz>" in text


def test_trade_suite_reads_the_table_twice(spark, sf_medium):
    # One pass for every ratio rule and one grouped count for the unique order_id.
    text = plan_text(quality.verify_trade(spark, sf_medium))
    assert scans(text, "trades") == 2


def test_bar_suite_is_one_grouped_pass(spark, sf_medium):
    text = plan_text(quality.verify_bars(spark, sf_medium))
    assert scans(text, "price_bars") == 1


def test_profile_is_one_pass(spark, sf_medium):
    text = plan_text(profiles.profile_table(spark, sf_medium))
    assert scans(text, "trades") == 1


def test_star_join_broadcasts_only_the_checked_stock_list(spark, sf_medium):
    from martkit.operators.buys import buy_counts
    from martkit.tables import read_table

    trades = read_table(spark, sf_medium, "trades")
    traders = read_table(spark, sf_medium, "traders")
    stocks = read_table(spark, sf_medium, "stock_list")
    small = plan_text(buy_counts(trades, traders, stocks))
    assert "BroadcastHashJoin" in small
    # Past the bound the stock list is not broadcast by hint; buys are reduced per stock first.
    big = buy_counts(trades, traders, stocks, max_broadcast_rows=0)
    assert rows(big.collect()) == rows(buy_counts(trades, traders, stocks).collect())


def test_hot_customer_is_split_by_the_skew_join(spark, sf_medium):
    from pyspark.sql import functions as F

    from martkit.operators.joins import join_trade_customer
    from martkit.tables import read_table

    trades = read_table(spark, sf_medium, "trades")
    # Made-up skew for the test: one customer gets a third of all orders on top of its own.
    hot = trades.limit(30000).withColumn("customer_id", F.lit(1).cast("bigint"))
    skewed = trades.unionByName(hot)
    traders = read_table(spark, sf_medium, "traders")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = join_trade_customer(skewed, traders)
        expected = skewed.where(F.col("customer_id").isNotNull()).join(
            traders.where(F.col("customer_id").isNotNull()).select("customer_id"), "customer_id").count()
        assert len(joined.collect()) == expected
        text = plan_text(joined)
        assert "isFinalPlan=true" in text
        assert "ShuffledHashJoin" in text and "skew=true" in text.replace(" ", "")
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_tables_bucketed_alike_join_without_a_shuffle(spark, sf_medium):
    from martkit.operators.joins import join_trade_customer
    from martkit.plans.operational import new_catalog_store
    from martkit.sources.catalog import CatalogStore
    from martkit.tables import read_table

    plain = new_catalog_store(spark, "mart")
    mart = CatalogStore(plain.database, location=plain.location,
                        buckets={"trade": (8, ("customer_id",)), "customer": (8, ("customer_id",))})
    trades = read_table(spark, sf_medium, "trades")
    traders = read_table(spark, sf_medium, "traders")
    mart.write(trades, "trade")
    mart.write(traders, "customer")
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = join_trade_customer(mart.read(spark, "trade"), mart.read(spark, "customer"))
        text = plan_text(joined)
        assert "ShuffledHashJoin" in text and "Exchange" not in text
        assert rows(joined.collect()) == rows(join_trade_customer(trades, traders).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)


def test_customer_suite_counts_both_unique_ids_in_one_pass(spark, sf_medium):
    # One pass for the ratio rules and one for both uniqueness rules (customer_id, budget_id).
    text = plan_text(quality.verify_customer(spark, sf_medium))
    assert scans(text, "traders") == 2


def test_dedup_shuffles_identified_orders_once(spark, sf_small):
    plan = mart.trade_dedup(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    known = plan[:plan.index("isnotnull(order_id")]
    assert known.count("Exchange") == 1
