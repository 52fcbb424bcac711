"""Order counts of the mart: per day, per side, per ticker, per customer.

Every count is a hash aggregate with a map-side partial step, so a hot key
(one customer places a tenth of the orders, five stocks take almost half)
collapses to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.dates import order_date
from martkit.operators.filters import BUY, SELL, TRADE_SIDES
from martkit.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast


def orders_by_day(trades: DataFrame) -> DataFrame:
    """Orders per calendar date, busiest first, then by date (NULL last)."""
    counts = (trades.groupBy(order_date("order_datetime").alias("trade_date"))
              .agg(F.count(F.lit(1)).alias("total_orders")))
    return counts.orderBy(F.desc("total_orders"), F.asc_nulls_last("trade_date"))


def orders_by_day_of_month(trades: DataFrame) -> DataFrame:
    """Orders per day of month, months and years merged, as the dashboard sheet sums them."""
    counts = (trades.groupBy(F.dayofmonth(order_date("order_datetime")).alias("day"))
              .agg(F.count(F.lit(1)).alias("total_orders")))
    return counts.orderBy(F.asc_nulls_last("day"))


def daily_counts_by_day_of_month(daily: DataFrame) -> DataFrame:
    """The same sum taken from an ``orders_by_day`` result."""
    return (daily.groupBy(F.dayofmonth("trade_date").alias("day"))
            .agg(F.sum("total_orders").cast("bigint").alias("total_orders"))
            .orderBy(F.asc_nulls_last("day")))


def orders_by_day_and_side(trades: DataFrame) -> DataFrame:
    """Orders and shares per date and verbatim trade type."""
    counts = (trades.groupBy(order_date("order_datetime").alias("trade_date"), "trade_type")
              .agg(F.count(F.lit(1)).alias("orders"),
                   F.sum(F.col("quantity").cast("bigint")).alias("shares")))
    return counts.orderBy(F.asc_nulls_last("trade_date"), F.asc_nulls_last("trade_type"))


def buy_sell_by_ticker_day(trades: DataFrame, stocks: DataFrame,
                           max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Buy and sell orders and shares per ticker and date.

    When the stock list passes the broadcast size check, orders meet it on
    the map side and are counted once per (ticker, date). Otherwise they are
    first reduced per (stock_id, date), so the shuffle join with the stock
    list never sees the raw fact table, and summed per (ticker, date) after.
    """
    side = F.col("trade_type")
    qty = F.col("quantity").cast("bigint")
    orders = (trades.where(side.isin(list(TRADE_SIDES)) & F.col("stock_id").isNotNull()
                           & F.col("order_datetime").isNotNull())
              .select("stock_id", side.alias("side"), qty.alias("qty"),
                      order_date("order_datetime").alias("trade_date")))
    listed = stocks.where(F.col("stock_id").isNotNull()).select("stock_id", "ticker")

    def counts(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.count_if(F.col("side") == BUY).alias("buy_orders"),
            F.count_if(F.col("side") == SELL).alias("sell_orders"),
            F.sum(F.when(F.col("side") == BUY, F.col("qty"))).alias("buy_shares"),
            F.sum(F.when(F.col("side") == SELL, F.col("qty"))).alias("sell_shares"))

    if fits_broadcast(listed, max_broadcast_rows):
        per_day = counts(orders.join(F.broadcast(listed), "stock_id", "inner"), "ticker", "trade_date")
    else:
        per_stock = counts(orders, "stock_id", "trade_date").join(listed, "stock_id", "inner")
        per_day = per_stock.groupBy("ticker", "trade_date").agg(
            *[F.sum(c).alias(c) for c in ("buy_orders", "sell_orders", "buy_shares", "sell_shares")])
    out = per_day.select(
        "ticker", "trade_date",
        F.col("buy_orders").cast("bigint").alias("buy_orders"),
        F.col("sell_orders").cast("bigint").alias("sell_orders"),
        F.coalesce(F.col("buy_shares"), F.lit(0)).cast("bigint").alias("buy_shares"),
        F.coalesce(F.col("sell_shares"), F.lit(0)).cast("bigint").alias("sell_shares"))
    return out.orderBy(F.asc_nulls_last("ticker"), F.asc_nulls_last("trade_date"))


def customer_trade_summary(trades: DataFrame) -> DataFrame:
    """Per customer: orders, buys, sells, shares, first and last order time."""
    side = F.col("trade_type")
    out = (trades.groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("orders"),
                F.count_if(side == BUY).alias("buys"),
                F.count_if(side == SELL).alias("sells"),
                F.sum(F.col("quantity").cast("bigint")).alias("shares"),
                F.min("order_datetime").alias("first_order"),
                F.max("order_datetime").alias("last_order")))
    return out.orderBy(F.desc("orders"), F.asc_nulls_last("customer_id"))


def busiest_stock_per_day(trades: DataFrame) -> DataFrame:
    """For each date, the stock_id with the most orders; ties go to the smaller id.

    A two-level aggregate instead of a window: counts per (date, stock), then
    the best (count, -stock_id) per date, so no group is ever sorted whole.
    """
    per_stock = (trades.where(F.col("order_datetime").isNotNull() & F.col("stock_id").isNotNull())
                 .groupBy(order_date("order_datetime").alias("trade_date"), "stock_id")
                 .agg(F.count(F.lit(1)).alias("orders")))
    best = (per_stock.groupBy("trade_date")
            .agg(F.max(F.struct(F.col("orders"), (-F.col("stock_id").cast("bigint")).alias("neg_id")))
                 .alias("best")))
    return (best.select("trade_date",
                        (-F.col("best.neg_id")).cast("int").alias("stock_id"),
                        F.col("best.orders").alias("orders"))
            .orderBy("trade_date"))
