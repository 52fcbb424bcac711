"""Bucket counts of many texts, packed as bytes for Spark tables, and sums of matrices over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def packed(rows: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    """The whole ``values`` of each of ``n`` rows as bytes; these pass between Spark and Python faster than arrays."""
    ends = np.searchsorted(rows, np.arange(n + 1)) * 4
    return pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values.astype(np.int32))])


def unpacked(batches: Iterator[pa.RecordBatch], size: int = 500) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Keys of a few texts at a time; row, bucket and value of their words."""
    for part in (batch.slice(at, size) for batch in batches for at in range(0, len(batch), size)):
        values = []
        for column in (part.column("buckets"), part.column("parts")):
            _, ends, data = column.buffers()
            ends = np.frombuffer(ends, np.int32)[column.offset:column.offset + len(column) + 1] // 4
            values.append(np.frombuffer(data, np.int32, ends[-1])[ends[0]:] if ends[-1] else np.zeros(0, np.int32))
        yield part.column("key"), np.repeat(np.arange(len(part)), np.diff(ends)), *values


def dense(keys: pa.Array, row: np.ndarray, bucket: np.ndarray, weight: np.ndarray, buckets: int) -> np.ndarray:
    """One line of ``buckets`` weights per text."""
    vectors = np.zeros((len(keys), buckets))
    vectors[row, bucket] = weight
    return vectors


def summed(table: DataFrame, shape: tuple[int, int], part_sum: Callable[..., np.ndarray]) -> np.ndarray:
    """Sum of the matrices that ``part_sum`` gives for the texts of ``table``, a few at a time; exact for whole numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for part in unpacked(batches):
            sums += part_sum(*part)
        row, bucket = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(row.astype(np.int32)), pa.array(bucket.astype(np.int32)),
                                          pa.array(sums[row, bucket])], names=["row", "bucket", "part"])

    found = table.mapInArrow(run, "row int, bucket int, part double").groupBy("row", "bucket").agg(F.sum("part").alias("sum")).toPandas()
    sums = np.zeros(shape)
    sums[found["row"], found["bucket"]] = found["sum"]
    return sums
