"""Rules that every single order must keep before it enters the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.operators.filters import TRADE_SIDES
from martkit.operators.joins import TRADE_COLUMNS


def with_broken_rules(trades: DataFrame) -> DataFrame:
    """Every order, repeats included, with the names of the rules it breaks (an empty list if none).

    An order id is unique when no other row has it, an exact repeat included. Orders without an
    id break another rule, so they need no common count and are spread by their other columns.
    """
    others = [c for c in TRADE_COLUMNS if c != "order_id"]
    spread = F.when(F.col("order_id").isNull(), F.xxhash64(*others))
    same_id = F.count(F.lit(1)).over(Window.partitionBy("order_id", spread))
    rules = {
        "No nulls in order_id": F.col("order_id").isNull(),
        "Unique order_id": F.col("order_id").isNotNull() & (F.col("same_id") > 1),
        "No nulls in customer_id": F.col("customer_id").isNull(),
        "No nulls in stock_id": F.col("stock_id").isNull(),
        "No nulls in transaction_type": F.col("trade_type").isNull(),
        f"trade_type contained in {','.join(TRADE_SIDES)}": ~F.col("trade_type").isin(*TRADE_SIDES),
        "No nulls in quantity": F.col("quantity").isNull(),
        "quantity is non-negative": F.col("quantity") < 0,
        "quantity is greater than 0": F.col("quantity").isNull() | (F.col("quantity") <= 0),
    }
    broken = F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in rules.items()]))
    return (trades.select(*TRADE_COLUMNS).withColumn("same_id", same_id)
            .select(*TRADE_COLUMNS, broken.alias("broken_rules")))


# Reference SQL (DuckDB dialect).
TRADE_QUALITY_GATE_SQL = """
SELECT order_id, customer_id, stock_id, trade_type, quantity, order_datetime,
       [r FOR r IN [
         CASE WHEN order_id IS NULL THEN 'No nulls in order_id' END,
         CASE WHEN order_id IS NOT NULL AND n > 1 THEN 'Unique order_id' END,
         CASE WHEN customer_id IS NULL THEN 'No nulls in customer_id' END,
         CASE WHEN stock_id IS NULL THEN 'No nulls in stock_id' END,
         CASE WHEN trade_type IS NULL THEN 'No nulls in transaction_type' END,
         CASE WHEN trade_type NOT IN ('매수', '매도') THEN 'trade_type contained in 매수,매도' END,
         CASE WHEN quantity IS NULL THEN 'No nulls in quantity' END,
         CASE WHEN quantity < 0 THEN 'quantity is non-negative' END,
         CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity is greater than 0' END
       ] IF r IS NOT NULL] AS broken_rules
FROM (SELECT *, COUNT(*) OVER (PARTITION BY order_id) AS n FROM trades)"""
