"""Referential checks between orders, customers, stocks and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _reason_counts(counts: DataFrame, key: str, known: DataFrame, null_reason: str,
                   unknown_reason: str) -> DataFrame:
    keys = known.where(F.col(key).isNotNull()).select(F.col(key).alias("known_key")).distinct()
    tagged = counts.join(keys, counts[key] == keys["known_key"], "left")
    reason = (F.when(F.col(key).isNull(), null_reason)
              .when(F.col("known_key").isNull(), unknown_reason))
    return tagged.select(reason.alias("reason"), "n").where(F.col("reason").isNotNull())


def orphan_trades(trades: DataFrame, traders: DataFrame, stocks: DataFrame) -> DataFrame:
    """Orders the star joins drop: NULL or unknown customer, NULL or unknown stock.

    Orders are counted per key before meeting the dimension, so a hot
    customer is one row; every reason is reported, with 0 when it has none.
    """
    by_customer = trades.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    by_stock = trades.groupBy("stock_id").agg(F.count(F.lit(1)).alias("n"))
    found = _reason_counts(by_customer, "customer_id", traders, "customer_null", "customer_unknown") \
        .unionByName(_reason_counts(by_stock, "stock_id", stocks, "stock_null", "stock_unknown"))
    reasons = ("customer_null", "customer_unknown", "stock_null", "stock_unknown")
    totals = found.agg(*[F.coalesce(F.sum(F.when(F.col("reason") == r, F.col("n"))), F.lit(0))
                         .cast("bigint").alias(r) for r in reasons])
    return totals.select(F.inline(F.array(
        *[F.struct(F.lit(r).alias("reason"), F.col(r).alias("orders")) for r in reasons])))


def customer_budget_integrity(traders: DataFrame, budgets: DataFrame) -> DataFrame:
    """Customers breaking the one-account-per-customer rule, per problem.

    budget_null: a row with no account; budget_unknown: an account id not in
    budgets; budget_shared: an account held by two or more customers.
    """
    rows = traders.where(F.col("customer_id").isNotNull()).select("customer_id", "budget_id")
    accounts = (budgets.where(F.col("budget_id").isNotNull())
                .select(F.col("budget_id").alias("known_id")).distinct())
    holders = (rows.where(F.col("budget_id").isNotNull())
               .groupBy("budget_id").agg(F.count_distinct("customer_id").alias("holders"))
               .where(F.col("holders") >= 2)
               .select(F.col("budget_id").alias("shared_id")))
    # Rows without an account skip the joins, so a common NULL never lands in one join task.
    keyed = rows.where(F.col("budget_id").isNotNull())
    tagged = (keyed.join(accounts, keyed["budget_id"] == accounts["known_id"], "left")
              .join(holders, keyed["budget_id"] == holders["shared_id"], "left")
              .select("customer_id", F.lit(0).alias("no_account"),
                      F.col("known_id").isNull().cast("int").alias("unknown"),
                      F.col("shared_id").isNotNull().cast("int").alias("shared")))
    unkeyed = (rows.where(F.col("budget_id").isNull())
               .select("customer_id", F.lit(1).alias("no_account"), F.lit(0).alias("unknown"),
                       F.lit(0).alias("shared")))
    per_customer = (tagged.unionByName(unkeyed).groupBy("customer_id")
                    .agg(F.max("no_account").alias("budget_null"),
                         F.max("unknown").alias("budget_unknown"),
                         F.max("shared").alias("budget_shared")))
    totals = per_customer.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                                for c in ("budget_null", "budget_unknown", "budget_shared")])
    return totals.select(F.inline(F.array(
        *[F.struct(F.lit(c).alias("problem"), F.col(c).alias("customers"))
          for c in ("budget_null", "budget_unknown", "budget_shared")])))
