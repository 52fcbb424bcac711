"""Row filters: known trade sides, consistent bars, bar time slices."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Trade sides as the order files spell them: buy, then sell.
BUY = "매수"
SELL = "매도"
TRADE_SIDES = (BUY, SELL)


def buys(trades: DataFrame) -> DataFrame:
    """Orders whose trade_type is exactly the buy literal."""
    return trades.where(F.col("trade_type") == BUY)


def null_or_in(df: DataFrame, column: str, values) -> DataFrame:
    """Rows whose ``column`` is NULL or exactly one of ``values``."""
    c = F.col(column)
    return df.where(c.isNull() | c.isin(list(values)))


def known_side_orders(trades: DataFrame) -> DataFrame:
    """Orders whose trade type is NULL, buy or sell, compared exactly."""
    return null_or_in(trades, "trade_type", TRADE_SIDES)


def consistent_bars(bars: DataFrame) -> DataFrame:
    """Bars with Low <= Close <= High; a NULL in any of them fails."""
    close, high, low = F.col("Close"), F.col("High"), F.col("Low")
    cond = (close >= low) & (close <= high) & (high >= low)
    return bars.where(F.coalesce(cond, F.lit(False)))


def _instant(value: datetime | str):
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = (value - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def bars_time_slice(bars: DataFrame, tickers, start: datetime | str,
                    end: datetime | str) -> DataFrame:
    """Bars of ``tickers`` with ``start <= Datetime < end``; naive bounds are UTC."""
    t = F.col("Datetime")
    return bars.where(F.col("ticker").isin(list(tickers)) & (t >= _instant(start)) & (t < _instant(end)))
