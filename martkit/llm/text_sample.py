"""A bounded sample of distinct texts, for models that are fitted in memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_texts(texts: DataFrame, most: int) -> DataFrame:
    """``(text)``: at most ``most`` distinct non-empty texts of the column ``text``, chosen by their hash.

    A text is as likely to be in the sample as any other and is in it once, however often it is repeated.
    """
    keyed = texts.where(F.length("text") > 0).select("text", F.xxhash64("text").alias("key"))
    distinct = keyed.agg(F.approx_count_distinct("key")).first()[0]
    # Twice as many as needed pass the first filter, since the number of distinct texts is an estimate.
    likely = F.pmod("key", F.lit(1 << 30)) < min(1.0, 2 * most / max(distinct, 1)) * (1 << 30)
    chosen = keyed.where(likely).select("key").distinct().orderBy(F.pmod("key", F.lit(1 << 30)), "key").limit(most)

    def first_seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in batches:
            keys, first = np.unique(batch.column("key").to_numpy(), return_index=True)
            first = np.sort(first[~np.isin(keys, seen)])
            seen = np.union1d(seen, keys)
            yield from pa.Table.from_batches([batch]).take(pa.array(first)).to_batches()

    once = keyed.join(F.broadcast(chosen), "key").select("text", "key").mapInArrow(first_seen, "text string, key long")
    return once.dropDuplicates(["key"]).select("text")
