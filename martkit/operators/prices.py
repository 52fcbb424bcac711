"""Orders and holdings valued at market prices.

Orders carry wall-clock times of the exchange desk; bars carry instants. Both are compared as
instants, whatever zone the session runs in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.dates import order_date
from martkit.operators.dedup import dedup_trades, order_tasks
from martkit.operators.filters import BUY, TRADE_SIDES
from martkit.operators.joins import DEFAULT_BROADCAST_ROWS, TRADE_COLUMNS, bounded_broadcast, fits_broadcast

DESK_ZONE = "Asia/Seoul"


def instant(wall_clock: str, zone: str) -> Column:
    """The moment at which clocks in ``zone`` show the wall-clock time in column ``wall_clock``."""
    c = F.col(wall_clock)
    second = F.expr(f"extract(SECOND FROM `{wall_clock}`)")
    return F.make_timestamp_ltz(F.year(c), F.month(c), F.day(c), F.hour(c), F.minute(c), second, F.lit(zone))


def latest_bars(moments: DataFrame, bars: DataFrame) -> DataFrame:
    """``(ticker, at, bar_time, price)``: the latest bar at or before each distinct ``(ticker, at)``.

    Bars and moments of a ticker are sorted together in one task. Both have minute precision, so
    their number is bounded by the minutes of the span, not by the orders placed in them.
    """
    bar = F.struct(F.col("Datetime").alias("bar_time"), F.col("Close").alias("price"))
    asked = moments.where(F.col("ticker").isNotNull() & F.col("at").isNotNull()).select("ticker", "at").distinct()
    known = bars.select("ticker", F.col("Datetime").alias("at"), bar.alias("bar"))
    # Rows at the same moment are peers in this window, so a bar at that very moment counts.
    so_far = Window.partitionBy("ticker").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = asked.withColumn("asked", F.lit(True)).unionByName(known, allowMissingColumns=True)
    return (both.withColumn("latest", F.max("bar").over(so_far)).where("asked AND latest IS NOT NULL")
            .select("ticker", "at", "latest.*"))


def trades_with_prices(trades: DataFrame, stocks: DataFrame, bars: DataFrame, zone: str = DESK_ZONE,
                       max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every order with the latest bar of its ticker at or before the order time, and its value.

    A stock listed under several tickers gives a row for each. Orders without a listed stock, a time
    or an earlier bar keep NULL prices. Only the distinct minutes of each ticker are matched with
    bars; the orders then join the result, and adaptive execution splits the hot stocks' share.
    """
    listed = bounded_broadcast(stocks.where("stock_id IS NOT NULL").select("stock_id", "ticker"), max_broadcast_rows)
    orders = (trades.select(*TRADE_COLUMNS).join(listed, "stock_id", "left")
              .withColumn("at", instant("order_datetime", zone)))
    priced = orders.join(latest_bars(orders, bars), ["ticker", "at"], "left")
    return priced.select(*TRADE_COLUMNS, "ticker", "bar_time", "price",
                         (F.col("quantity") * F.col("price")).alias("traded_value"),
                         order_date("order_datetime").alias("trade_date"))


def traded_value_by_day(priced: DataFrame) -> DataFrame:
    """Value of all priced orders per date, buys and sells alike; NULL on a date without any."""
    return priced.groupBy("trade_date").agg(F.sum("traded_value").alias("traded_value"))


def customer_holdings(trades: DataFrame, stocks: DataFrame, bars: DataFrame,
                      max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Shares each customer holds of each stock, valued at the last known closing price.

    Repeated orders count once, and orders whose id has conflicting versions are left out. Holdings
    may be negative; those of zero are dropped. Orders are summed per customer and stock before they
    meet the prices. Most pairs of customer and stock have few orders, so the orders are shared out by
    pair before they are summed, among enough tasks to keep the table of sums in each one small.
    """
    tasks = order_tasks(trades)
    signed = F.when(F.col("trade_type") == BUY, F.col("quantity")).otherwise(-F.col("quantity"))
    held = (dedup_trades(trades, tasks)
            .where((F.col("versions") == 1) & F.col("customer_id").isNotNull() & F.col("stock_id").isNotNull()
                   & F.col("trade_type").isin(*TRADE_SIDES))
            .select("customer_id", "stock_id", signed.cast("bigint").alias("signed"))
            .repartition(tasks, "customer_id", "stock_id")
            .groupBy("customer_id", "stock_id").agg(F.sum("signed").alias("shares"))
            .where("shares <> 0"))
    listed = stocks.where("stock_id IS NOT NULL AND ticker IS NOT NULL").select("stock_id", "ticker").distinct()
    last = bars.where("Close IS NOT NULL").groupBy("ticker").agg(F.max_by("Close", "Datetime").alias("price"))
    # One price per ticker: the priced list has as many rows as the list itself.
    quoted = listed.join(last, "ticker", "left")
    if fits_broadcast(listed, max_broadcast_rows):
        quoted = F.broadcast(quoted)
    return held.join(quoted, "stock_id", "left").select(
        "customer_id", "stock_id", "ticker", "shares", "price", (F.col("shares") * F.col("price")).alias("value"))


# Reference SQL (DuckDB dialect).
TRADES_WITH_PRICES_SQL = """
WITH bars AS (SELECT DISTINCT ticker, Datetime, Close FROM price_history),
orders AS (
  SELECT t.*, s.ticker, t.order_datetime AT TIME ZONE 'Asia/Seoul' AS moment
  FROM trades t LEFT JOIN stock_list s ON t.stock_id = s.stock_id)
SELECT o.order_id, o.customer_id, o.stock_id, o.trade_type, o.quantity, o.order_datetime, o.ticker,
       b.Datetime AS bar_time, b.Close AS price, o.quantity * b.Close AS traded_value,
       CAST(o.order_datetime AS DATE) AS trade_date
FROM orders o ASOF LEFT JOIN bars b ON o.ticker = b.ticker AND o.moment >= b.Datetime"""

CUSTOMER_HOLDINGS_SQL = """
WITH versions AS (
  SELECT *, COUNT(*) OVER (PARTITION BY order_id) AS n FROM (
    SELECT DISTINCT order_id, customer_id, stock_id, trade_type, quantity, order_datetime FROM trades)),
held AS (
  SELECT customer_id, stock_id,
         CAST(SUM(CASE trade_type WHEN '매수' THEN quantity ELSE -quantity END) AS BIGINT) AS shares
  FROM versions
  WHERE n = 1 AND customer_id IS NOT NULL AND stock_id IS NOT NULL AND trade_type IN ('매수', '매도')
  GROUP BY ALL),
last_price AS (SELECT ticker, arg_max(Close, Datetime) AS price FROM price_history WHERE Close IS NOT NULL GROUP BY ticker)
SELECT h.customer_id, h.stock_id, s.ticker, h.shares, p.price, h.shares * p.price AS value
FROM held h
LEFT JOIN (SELECT DISTINCT stock_id, ticker FROM stock_list WHERE ticker IS NOT NULL) s ON h.stock_id = s.stock_id
LEFT JOIN last_price p ON s.ticker = p.ticker
WHERE h.shares <> 0"""
