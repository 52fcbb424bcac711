"""Placement of documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime size. The shards take
turns, each claiming its best free slot, until the table is full. Shares then differ by one slot at
most, and adding or removing a shard moves few slots besides those it gains or loses.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65537
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % k for k in range(2, int(n**0.5) + 1))


def fill_table(shards: Sequence[str], slots: int = SLOTS) -> np.ndarray:
    """Index into ``shards`` for each slot.

    Shard order does not matter to the placement: shards claim slots in order of name. The number of
    slots must be prime, so that every stride visits every slot, and at least the number of shards.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be a non-empty list of distinct names")
    if not _is_prime(slots) or slots < len(shards):
        raise ValueError("slots must be a prime number not below the number of shards")
    order = sorted(range(len(shards)), key=lambda i: shards[i])
    position = {i: xxhash.xxh64_intdigest(shards[i], seed=1) % slots for i in order}
    stride = {i: xxhash.xxh64_intdigest(shards[i], seed=2) % (slots - 1) + 1 if slots > 2 else 1 for i in order}
    owner = [-1] * slots
    free = slots
    while free:
        for i in order:
            at = position[i]
            while owner[at] >= 0:
                at = (at + stride[i]) % slots
            owner[at] = i
            position[i] = (at + stride[i]) % slots
            free -= 1
            if not free:
                break
    return np.array(owner, dtype=np.int32)


def with_shard(docs: DataFrame, shards: Sequence[str] = SHARDS, slots: int = SLOTS,
               id_col: str = "doc_id", text_col: str = "text", shard_col: str = "shard") -> DataFrame:
    """All rows and columns of ``docs`` plus the shard of each row.

    The slot is a hash of the id; rows without an id are spread by a hash of their text, so a common
    missing id does not fill one shard. Rows with the same id share a shard. A column already named
    ``shard_col`` is replaced. The broadcast table has ``slots`` rows, whatever the corpus size.
    """
    owner = fill_table(shards, slots)
    names = np.array(list(shards), dtype=object)
    slot, shard = "__slot", "__shard"
    table = docs.sparkSession.createDataFrame(
        pd.DataFrame({slot: np.arange(slots, dtype=np.int64), shard: names[owner]}), f"{slot} long, {shard} string")
    key = F.coalesce(F.xxhash64(F.col(id_col)), F.lit(0)) if text_col not in docs.columns else F.when(
        F.col(id_col).isNull(), F.xxhash64(F.col(text_col))).otherwise(F.xxhash64(F.col(id_col)))
    placed = docs.withColumn(slot, F.pmod(key, F.lit(slots))).join(F.broadcast(table), slot, "left")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != shard_col.lower()]
    return placed.select(*kept, F.col(shard).alias(shard_col))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document: ``(doc_id, shard)``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return with_shard(docs, text_col="text").select("doc_id", "shard")
