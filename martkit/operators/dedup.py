"""Duplicate handling for orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.operators.joins import TRADE_COLUMNS

#: Orders that one task sorts or sums up, about 100 MB in memory.
TASK_ORDERS = 500_000


def order_tasks(trades: DataFrame) -> int:
    """Number of tasks to share ``trades``, so that the memory of each stays the same however many orders there are."""
    return max(trades.sparkSession.sparkContext.defaultParallelism, -(-trades.count() // TASK_ORDERS))


def dedup_trades(trades: DataFrame, tasks: int | None = None) -> DataFrame:
    """Distinct orders, each with the number of distinct versions of its order_id.

    Exact repeats collapse (NULLs equal). ``versions`` counts the distinct
    rows sharing the order_id, NULL being one id. Orders are shuffled once, by
    order_id, and sorted once for both steps; a sort spills what does not fit
    into memory. Those without an id may be many, so they are
    spread over all tasks and their one count is joined back. ``tasks`` share
    the orders, by default as many as ``order_tasks`` gives.
    """
    orders = trades.select(*TRADE_COLUMNS)
    same_id, same_row = Window.partitionBy("order_id"), Window.partitionBy(*TRADE_COLUMNS).orderBy("order_id")
    known = (orders.where(F.col("order_id").isNotNull()).repartition(tasks or order_tasks(trades), "order_id")
             .withColumn("_copy", F.row_number().over(same_row)).where("_copy = 1").drop("_copy")
             .withColumn("versions", F.count(F.lit(1)).over(same_id)))
    unknown = orders.where(F.col("order_id").isNull()).distinct()
    total = (unknown.groupBy(F.col("order_id").alias("no_id")).agg(F.count(F.lit(1)).alias("versions")))
    counted = unknown.join(F.broadcast(total), F.col("order_id").eqNullSafe(F.col("no_id")))  # a single row
    return known.unionByName(counted.select(*TRADE_COLUMNS, "versions"))
