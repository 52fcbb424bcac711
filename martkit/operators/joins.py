"""Star joins between orders and their dimensions.

Orders are the fact table; customers grow with it, listed stocks stay small.
The stock list is broadcast only after a bounded take proves it small; past
the bound the join falls back to a shuffle join, which adaptive execution may
still turn into a broadcast at run time. Hot customer keys (one account holds
a tenth of all orders) are handled by aggregating orders before the join, or,
where the join must emit every order, by a hash join: each task holds its share
of the customers and streams the orders past them, so that a hot customer's
orders are never gathered in memory. The adaptive skew-join split still applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension at most this many rows is broadcast; a listed-stock row is
# well under 100 bytes, so the bound keeps a broadcast under about 20 MB.
DEFAULT_BROADCAST_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows.

    ``take`` scans partitions incrementally and stops once it has
    ``max_rows + 1`` rows, each a single constant, so the check stays cheap
    (a few partitions, about a megabyte at the driver) even when the table
    turns out to be large.
    """
    return len(df.select(F.lit(1)).take(max_rows + 1)) <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` if it holds at most ``max_rows`` rows, else ``df`` unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


TRADE_COLUMNS = ("order_id", "customer_id", "stock_id", "trade_type", "quantity", "order_datetime")


def join_trade_customer(trades: DataFrame, traders: DataFrame) -> DataFrame:
    """Each order with its customer's name, sex, age and account.

    Inner join on customer_id: NULL and unknown ids drop out, repeated
    customer rows multiply the order.
    """
    customers = traders.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "name", "sex", "age", "budget_id").hint("shuffle_hash")
    orders = trades.where(F.col("customer_id").isNotNull()).select(*TRADE_COLUMNS)
    joined = orders.join(customers, "customer_id", "inner")
    return joined.select(*TRADE_COLUMNS, "name", "sex", "age", "budget_id")


def join_trade_star(trades: DataFrame, traders: DataFrame, stocks: DataFrame,
                    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Orders joined to customers and to listed stocks (inner on both keys)."""
    customers = traders.where(F.col("customer_id").isNotNull()).select("customer_id", "sex", "age").hint("shuffle_hash")
    listed = bounded_broadcast(
        stocks.where(F.col("stock_id").isNotNull()).select("stock_id", "ticker", "company"),
        max_broadcast_rows)
    orders = trades.where(F.col("customer_id").isNotNull() & F.col("stock_id").isNotNull())
    joined = (orders.select(*TRADE_COLUMNS)
              .join(listed, "stock_id", "inner")
              .join(customers, "customer_id", "inner"))
    return joined.select(*TRADE_COLUMNS, "sex", "age", "ticker", "company")
