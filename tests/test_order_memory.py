"""Memory of tasks that handle orders: hot customers and repeated orders must not fill it."""

from __future__ import annotations

import datetime
import re

from martkit.operators import dedup
from martkit.operators.dedup import dedup_trades
from martkit.operators.joins import join_trade_customer, join_trade_star
from martkit.operators.prices import customer_holdings
from martkit.tables import CUSTOMER_SCHEMA, ORDER_SCHEMA
from tests.helpers import rows

AT = datetime.datetime(2024, 1, 2, 9, 30)


def _plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_orders_of_a_hot_customer_are_streamed_not_sorted(spark):
    orders = spark.createDataFrame([(k, 1, 1, None, 1, AT) for k in range(5)], ORDER_SCHEMA)
    traders = spark.createDataFrame([(1, "n", None, 30, 1)], CUSTOMER_SCHEMA)
    stocks = spark.createDataFrame([(1, "c", "T")], "stock_id int, company string, ticker string")
    for joined in (join_trade_customer(orders, traders), join_trade_star(orders, traders, stocks)):
        assert "SortMergeJoin" not in _plan(joined) and "ShuffledHashJoin" in _plan(joined)
        assert joined.count() == 5


def test_repeated_orders_are_removed_without_a_table_of_all_orders(spark):
    made_up = [(1, 1, 1, "x", 1, AT)] * 3 + [(1, 1, 1, "x", None, AT), (2, None, None, None, None, None), (2, None, None, None, None, None)]
    found = dedup_trades(spark.createDataFrame(made_up, ORDER_SCHEMA))
    plan = _plan(found)
    assert "HashAggregate" not in plan[:plan.index("isnotnull(order_id")]
    assert rows(found.select("order_id", "quantity", "versions").collect()) == rows([(1, 1, 2), (1, None, 2), (2, None, 1)])


def test_holdings_keep_no_table_of_all_orders_either(spark):
    orders = spark.createDataFrame([(1, 1, 1, "매수", 3, AT)] * 2 + [(2, 1, 1, "매도", 1, AT)], ORDER_SCHEMA)
    stocks = spark.createDataFrame([(1, "c", "T")], "stock_id int, company string, ticker string")
    held = customer_holdings(orders, stocks, spark.createDataFrame([(AT, 0.0, "T")], "Datetime timestamp, Close double, ticker string"))
    by_order = re.findall(r"(\w+)\(keys=\[[^\]]*\border_id#", _plan(held))
    assert len(by_order) == 6  # the distinct orders without an id, read twice, and their count, in two steps each
    assert rows(held.collect()) == [(1, 1, "T", 2, 0.0, 0.0)]


def test_more_orders_are_shared_among_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(dedup, "TASK_ORDERS", 10)
    orders = spark.createDataFrame([(k, k % 30, 1, "매수", 1, AT) for k in range(95)], ORDER_SCHEMA)
    stocks = spark.createDataFrame([(1, "c", "T")], "stock_id int, company string, ticker string")
    held = customer_holdings(orders, stocks, spark.createDataFrame([(AT, 2.0, "T")], "Datetime timestamp, Close double, ticker string"))
    for df, keys in ((dedup_trades(orders), ["order_id"]), (held, ["order_id", "customer_id"])):
        shared = re.findall(r"hashpartitioning\((\w+)#[^)]*, 10\)", df._jdf.queryExecution().executedPlan().toString())
        assert set(shared) == set(keys)
    assert sorted(r.shares for r in held.collect()) == [3] * 25 + [4] * 5
