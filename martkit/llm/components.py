"""Connected components of a large, skewed graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.staging import staged


def _digest(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum of an edge table."""
    mixed = F.xxhash64("high", "low").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(mixed)).first())


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours to the smallest id around each node, larger ones or smaller ones only."""
    if large:
        both = edges.union(edges.select(F.col("low"), F.col("high"))).toDF("node", "other")
    else:
        both = edges.toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    joined = both.join(least, "node")
    if large:
        moved = joined.where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        moved = joined.select(F.col("other").alias("high"), F.col("least").alias("low")).union(
            least.select(F.col("node"), F.col("least")))
    return moved.where("high <> low").distinct()


def connected_components(edges: DataFrame, left: str, right: str, max_rounds: int = 60) -> DataFrame:
    """Return ``(id, component)`` for every node of the undirected edges; the component is its smallest id.

    Edges from a node to itself and edges with a NULL end are ignored. Each round moves every node
    next to the smallest id it can see, so a chain of n nodes needs about log(n) rounds, and a node
    with very many neighbours is reduced by a map-side minimum. Each round is written to the shared
    folder, so a lost executor only repeats the current round.
    """
    a, b = F.col(left).cast("long"), F.col(right).cast("long")
    current = staged(edges.where(a.isNotNull() & b.isNotNull() & (a != b))
                     .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "edges")
    before = _digest(current)
    for _ in range(max_rounds):
        if not before[0]:
            break
        current = staged(_star(_star(current, large=True), large=False), "edges")
        after = _digest(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    members = current.select(F.col("high").alias("id"), F.col("low").alias("component"))
    return members.union(current.select("low", "low").distinct())
