"""Prices, holdings and merged uploads, worked out by hand on rows made up for these tests."""

from __future__ import annotations

from datetime import datetime, timezone

from martkit.operators import prices
from martkit.tables import ORDER_SCHEMA

STOCKS = [(1, "Alder", "ALD"), (2, "Birch", "BIR"), (2, "Birch B", "BIB"), (3, "Cedar", None)]


def utc(hour: int, minute: int) -> datetime:
    return datetime(2024, 12, 2, hour, minute, tzinfo=timezone.utc)


def seoul(hour: int, minute: int) -> datetime:
    return datetime(2024, 12, 2, hour, minute)


def tables(spark, orders, bars):
    return (spark.createDataFrame(orders, ORDER_SCHEMA),
            spark.createDataFrame(STOCKS, "stock_id int, company string, ticker string"),
            spark.createDataFrame(bars, "ticker string, Datetime timestamp, Close double, Volume int"))


def test_orders_take_the_latest_bar_at_or_before_them(spark):
    bars = [("ALD", utc(1, 0), 10.0, 1), ("ALD", utc(1, 5), 11.0, 1), ("ALD", utc(1, 5), 11.0, 1),
            ("ALD", utc(1, 7), None, 1), ("BIB", utc(0, 0), 3.0, 1)]
    orders = [(1, 1, 1, "매수", 2, seoul(9, 59)),  # before the first bar, which opens at 10:00 in Seoul
              (2, 1, 1, "매수", 2, seoul(10, 4)), (3, 1, 1, "매도", 2, seoul(10, 5)), (3, 1, 1, "매도", 2, seoul(10, 5)),
              (4, 1, 1, "매수", 2, seoul(10, 9)), (5, 1, 2, "매수", None, seoul(10, 0)), (6, 1, 3, "매수", 2, seoul(10, 0)),
              (7, 1, None, "매수", 2, None)]
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            priced = prices.trades_with_prices(*tables(spark, orders, bars))
            got = sorted(((r.order_id, r.ticker, r.price, r.traded_value) for r in priced.collect()), key=str)
            daily = {str(r.trade_date): r.traded_value for r in prices.traded_value_by_day(priced).collect()}
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == [(1, "ALD", None, None), (2, "ALD", 10.0, 20.0), (3, "ALD", 11.0, 22.0), (3, "ALD", 11.0, 22.0),
                       (4, "ALD", None, None), (5, "BIB", 3.0, None), (5, "BIR", None, None), (6, None, None, None),
                       (7, None, None, None)]
        assert daily == {"2024-12-02": 64.0, "None": None}


def test_holdings_net_buys_against_sells(spark):
    bars = [("ALD", utc(1, 0), 10.0, 1), ("ALD", utc(2, 0), 12.0, 1), ("ALD", utc(3, 0), None, 1)]
    orders = [(1, 7, 1, "매수", 5, seoul(9, 0)), (1, 7, 1, "매수", 5, seoul(9, 0)), (2, 7, 1, "매도", 2, seoul(9, 1)),
              (3, 8, 1, "매도", 4, seoul(9, 0)), (4, 8, 2, "매수", 1, seoul(9, 0)), (5, 9, 1, "매수", 3, seoul(9, 0)),
              (5, 9, 1, "매수", 4, seoul(9, 0)),  # two versions of one order: neither counts
              (6, 9, 3, "매수", 3, seoul(9, 0)), (7, 6, 1, "매수", 3, seoul(9, 0)), (8, 6, 1, "매도", 3, seoul(9, 0))]
    for most in (100, 0):
        held = prices.customer_holdings(*tables(spark, orders, bars), max_broadcast_rows=most)
        assert sorted((tuple(r) for r in held.collect()), key=str) == [
            (7, 1, "ALD", 3, 12.0, 36.0), (8, 1, "ALD", -4, 12.0, -48.0), (8, 2, "BIB", 1, None, None),
            (8, 2, "BIR", 1, None, None), (9, 3, None, 3, None, None)]
