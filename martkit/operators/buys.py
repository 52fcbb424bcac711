"""Buy orders by age band, sex and ticker: the mart's most-bought questions.

All of them share one plan shape. Buys are reduced to one row per
(customer_id, ticker) holding the order count and the smallest order id
before they meet the customers, so the hot customer is a handful of rows in
that shuffle join. When the stock list is small enough to broadcast (checked
by a bounded take) buys meet it first, on the map side, and the reduction is
keyed by ticker; otherwise buys are reduced per stock_id first and then
shuffle-joined to the stock list. Repeated customer or stock rows multiply the
counts exactly as a row-level join would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.bands import age_band
from martkit.operators.filters import buys
from martkit.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast


def _reduce(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("order_id").alias("first_order"))


def _sum_reduced(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("n").alias("n"), F.min("first_order").alias("first_order"))


def buys_per_customer_ticker(trades: DataFrame, stocks: DataFrame,
                             max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Joined buy rows per (customer_id, ticker): columns customer_id, ticker, n, first_order."""
    listed = stocks.where(F.col("stock_id").isNotNull()).select("stock_id", "ticker")
    orders = (buys(trades).where(F.col("customer_id").isNotNull() & F.col("stock_id").isNotNull())
              .select("order_id", "customer_id", "stock_id"))
    if fits_broadcast(listed, max_broadcast_rows):
        return _reduce(orders.join(F.broadcast(listed), "stock_id", "inner"), "customer_id", "ticker")
    per_stock = _reduce(orders, "customer_id", "stock_id")
    return _sum_reduced(per_stock.join(listed, "stock_id", "inner"), "customer_id", "ticker")


def buy_counts(trades: DataFrame, traders: DataFrame, stocks: DataFrame,
               max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Joined buy rows per (age_group, sex, ticker), with the smallest order id.

    Columns: age_group, sex, ticker, trade_count, first_order.
    """
    customers = (traders.where(F.col("customer_id").isNotNull())
                 .select("customer_id", age_band("age").alias("age_group"), "sex"))
    joined = buys_per_customer_ticker(trades, stocks, max_broadcast_rows).join(customers, "customer_id", "inner")
    return (joined.groupBy("age_group", "sex", "ticker")
            .agg(F.sum("n").cast("bigint").alias("trade_count"),
                 F.min("first_order").alias("first_order")))


def count_by_ordinals(trades: DataFrame, traders: DataFrame, stocks: DataFrame) -> DataFrame:
    """Buy orders per age band, sex and ticker."""
    return buy_counts(trades, traders, stocks).select("age_group", "sex", "ticker", "trade_count")


def _rank_window():
    return (Window.partitionBy("age_group", "sex")
            .orderBy(F.desc("trade_count"), F.asc_nulls_last("first_order"), F.asc_nulls_last("ticker")))


def rank_tickers(trades: DataFrame, traders: DataFrame, stocks: DataFrame) -> DataFrame:
    """Tickers numbered within each (age_group, sex) by buy count, most bought first.

    Ties break on the smallest order id, then on the ticker. The window sorts
    at most one row per ticker in each group.
    """
    counts = buy_counts(trades, traders, stocks)
    return counts.select("age_group", "sex", "ticker", "trade_count",
                         F.row_number().over(_rank_window()).alias("rn"))


def top_ticker_by_age_sex(trades: DataFrame, traders: DataFrame, stocks: DataFrame) -> DataFrame:
    """The most bought ticker of each age band and sex.

    ``rn = 1`` stays a literal comparison so Spark plans a per-group limit
    before the window.
    """
    ranked = rank_tickers(trades, traders, stocks)
    return (ranked.where(F.col("rn") == 1)
            .select("age_group", "sex", "ticker", "trade_count")
            .orderBy(F.asc_nulls_last("age_group"), F.asc_nulls_last("sex")))


def ticker_buys_by_age_all(trades: DataFrame, traders: DataFrame, stocks: DataFrame,
                           max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Buy orders per ticker and age band, for every ticker in one pass."""
    customers = (traders.where(F.col("customer_id").isNotNull())
                 .select("customer_id", age_band("age").alias("age_group")))
    joined = buys_per_customer_ticker(trades, stocks, max_broadcast_rows).join(customers, "customer_id", "inner")
    return (joined.groupBy("ticker", "age_group")
            .agg(F.sum("n").cast("bigint").alias("total_count"))
            .orderBy(F.asc_nulls_last("ticker"), F.asc_nulls_last("age_group")))


def ticker_buys_by_age(trades: DataFrame, traders: DataFrame, stocks: DataFrame,
                       ticker: str) -> DataFrame:
    """Buy orders of one ticker per age band; bands without buys are absent.

    The ticker filter is applied to the stock list first, so only that
    ticker's orders survive the (broadcast) join and reach the shuffle.
    """
    chosen = stocks.where(F.col("ticker") == ticker)
    customers = (traders.where(F.col("customer_id").isNotNull())
                 .select("customer_id", age_band("age").alias("age_group")))
    joined = buys_per_customer_ticker(trades, chosen).join(customers, "customer_id", "inner")
    return (joined.groupBy("age_group")
            .agg(F.sum("n").cast("bigint").alias("total_count"))
            .orderBy(F.asc_nulls_last("age_group")))
