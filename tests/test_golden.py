"""Answers worked out by hand on eleven orders of five customers."""

from __future__ import annotations

import datetime

import pytest

from martkit.operators import buys, orders
from martkit.quality import suites, verify

# All rows here are made up for these tests. Buys: (order_id, day in November 2024, customer_id, stock_id).
BUYS = [(1, 3, 1, 1), (2, 3, 1, 2), (3, 4, 1, 2), (4, 4, 2, 3), (5, 4, 2, 1), (6, 4, 3, 1),
        (7, 5, 4, 2), (8, 5, 4, 2), (9, 5, 5, 3)]
SELLS = [(20, 4, 3, 2), (21, 5, 1, 1)]
STOCKS = [(1, "ferrous works", "FRW"), (2, "lantern foods", "LTF"), (3, "quarry air", "QRA")]
TRADERS = [(1, "가온", "여", 24, 71), (2, "나래", "남", 29, 72), (3, "다솜", "여", 67, 73),
           (4, "라온", "남", 71, 74), (5, "마루", "여", 9, 75)]


@pytest.fixture(scope="module")
def seed(spark):
    rows = [(order, customer, stock, side, 3 * order, datetime.datetime(2024, 11, day, 9, order))
            for side, group in (("매수", BUYS), ("매도", SELLS)) for order, day, customer, stock in group]
    trades = spark.createDataFrame(rows, "order_id bigint, customer_id bigint, stock_id int, trade_type string, "
                                         "quantity int, order_datetime timestamp_ntz")
    traders = spark.createDataFrame(TRADERS, "customer_id bigint, name string, sex string, age int, budget_id bigint")
    budgets = spark.createDataFrame([(71 + k, 1_500_000 * (k + 1)) for k in range(5)], "budget_id bigint, budget bigint")
    stocks = spark.createDataFrame(STOCKS, "stock_id int, company string, ticker string")
    return trades, traders, stocks, budgets


def test_orders_per_day(seed):
    got = [(r["trade_date"].day, r["total_orders"]) for r in orders.orders_by_day(seed[0]).collect()]
    assert got == [(4, 5), (5, 4), (3, 2)]


def test_most_bought_ticker_per_band_and_sex(seed):
    trades, traders, stocks, _ = seed
    got = [tuple(r) for r in buys.top_ticker_by_age_sex(trades, traders, stocks).collect()]
    # Customer 2 bought QRA and FRW once each: the tie goes to the earlier order, number 4.
    assert got == [("20대", "남", "QRA", 1), ("20대", "여", "LTF", 2), ("60대", "여", "FRW", 1),
                   ("70대 이상", "남", "LTF", 2), ("미확인", "여", "QRA", 1)]


@pytest.mark.parametrize("ticker, expected", [
    ("FRW", [("20대", 2), ("60대", 1)]),
    ("LTF", [("20대", 2), ("70대 이상", 2)]),
    ("QRA", [("20대", 1), ("미확인", 1)]),
])
def test_buys_of_one_ticker_per_band(seed, ticker, expected):
    trades, traders, stocks, _ = seed
    got = [tuple(r) for r in buys.ticker_buys_by_age(trades, traders, stocks, ticker).collect()]
    assert got == expected


def test_suite_outcomes(seed):
    trades, traders, _, budgets = seed
    budget = verify(budgets, suites.budget_check()).collect()
    assert len(budget) == 7 and {r["constraint_status"] for r in budget} == {"Success"}
    trade = verify(trades, suites.trade_check()).collect()
    assert len(trade) == 14 and {r["constraint_status"] for r in trade} == {"Success"}
    customer = verify(traders, suites.customer_check()).collect()
    failed = [r for r in customer if r["constraint_status"] == "Failure"]
    assert len(customer) == 10 and len(failed) == 2
    # Customer 5 is nine years old, one in five customers below the least age.
    assert sorted(r["constraint_message"][:10] for r in failed) == ["Value: 0.0", "Value: 0.8"]
    failed = [r for r in failed if "sex" in r["constraint"]]
    assert failed[0]["constraint"] == ("ComplianceConstraint(Compliance(sex contained in 남자,여자,`sex` IS NULL OR "
                                       "`sex` IN ('남자','여자'),None,List(sex),None))")
    assert failed[0]["constraint_message"] == "Value: 0.0 does not meet the constraint requirement!"
    assert {r["check_status"] for r in customer} == {"Warning"}
