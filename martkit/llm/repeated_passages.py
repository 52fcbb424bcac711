"""Byte passages that repeat across documents, found by prefix-free parsing.

A rolling hash picks triggers: in every window of ``width`` bytes the smallest hash of ``TRIGGER`` bytes.
Consecutive windows with the same trigger form a phrase, so each text is parsed into overlapping phrases
that depend on its bytes alone, and copied text gives equal phrases wherever it lies. The
dictionary of distinct phrases is far smaller than the text where it repeats. A window can only equal
windows under the same trigger, which combines dictionary and parse into corpus order:

1. Phrases are sorted by trigger. A phrase that an earlier document holds is a copy as a whole.
2. Only where a trigger stands in several different phrases, at the edges of copies, are single
   windows sorted.

Texts are split into groups of consecutive ids that exchange packed, sorted hashes; each group learns
which of its own an earlier group holds. The texts are shuffled once, and nothing but hashes moves after.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import textbytes

TRIGGER = 16
#: Bytes of text a group holds on average; a task works on one group.
GROUP_BYTES = 4 << 20

COPY, EDGE = 1, 2  # what is known of a phrase: held by an earlier group; its trigger has other phrases
PHRASES, WINDOWS = 0, 1  # what a message is about

_MESSAGE = "part int, about int, bucket int, sender int, payload binary"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:]) if done < width else values


@dataclass
class Phrases:
    """Phrases of a slice: window starts ``first`` to ``last``, row, trigger hash and hash of all bytes."""

    first: np.ndarray
    last: np.ndarray
    rows: np.ndarray
    triggers: np.ndarray
    hashes: np.ndarray


def parse(texts: textbytes.Texts, sums: np.ndarray, width: int) -> Phrases:
    """Cut every text of at least ``width`` bytes into phrases that cover all its windows."""
    n = len(texts.data) - width + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return Phrases(none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    trigger = _sliding_minimum(texts.window_hashes(sums, TRIGGER), width - TRIGGER + 1)
    sizes = np.maximum(texts.ends - texts.starts - width + 1, 0)
    opens = np.zeros(n + 1, dtype=bool)
    opens[1:n] = trigger[1:] != trigger[:-1]
    some = sizes > 0
    opens[texts.starts[some]] = True
    opens[texts.starts[some] + sizes[some]] = True  # windows from here on would cross into the next text
    cuts = np.flatnonzero(opens)
    first, last = cuts, np.concatenate((cuts[1:], [n])) - 1
    rows = np.searchsorted(texts.ends, first, side="right")
    inside = (first < n) & (rows < len(texts))
    inside[inside] = first[inside] < (texts.starts + sizes)[rows[inside]]
    first, last, rows = first[inside], last[inside], rows[inside]
    return Phrases(first, last, rows, textbytes.mix(trigger[first]), texts.range_hashes(sums, first, last + width))


class Group:
    """The texts of one group in id order, parsed, with its distinct phrases numbered in sorted order."""

    def __init__(self, table: pa.Table, width: int):
        self.width = width
        self.table = table = table.take(pa.array(np.argsort(table.column("doc").to_numpy(), kind="stable")))
        _, self.age = np.unique(table.column("doc").to_numpy(), return_inverse=True)  # equal ids are equally old
        self.slices = list(textbytes.slices(table.column("text")))
        self.parsed = [parse(texts, texts.prefix_hashes(), width) for texts in self.slices]
        triggers = np.concatenate([p.triggers for p in self.parsed])
        hashes = np.concatenate([p.hashes for p in self.parsed])
        ages = np.concatenate([self.age[p.rows + t.first_row] for t, p in zip(self.slices, self.parsed, strict=True)])
        order = np.lexsort((ages, hashes, triggers))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (triggers[order][1:] != triggers[order][:-1]) | (hashes[order][1:] != hashes[order][:-1])
        self.triggers, self.hashes = triggers[order][new], hashes[order][new]
        self.number = np.empty(len(order), dtype=np.int64)
        self.number[order] = np.cumsum(new) - 1
        # A phrase that an older text of the group holds is a copy already.
        self.copied_here = ages > ages[order][new][self.number]
        self.cuts = np.cumsum([0, *(len(p.first) for p in self.parsed)])

    def edge_windows(self, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Slice, start, age and hash of all windows in phrases marked ``EDGE`` that are no copies."""
        parts = [[np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)]]
        for k, (texts, phrases) in enumerate(zip(self.slices, self.parsed, strict=True)):
            own = slice(self.cuts[k], self.cuts[k + 1])
            chosen = np.flatnonzero((known[self.number[own]] == EDGE) & ~self.copied_here[own])
            if len(chosen):
                counts = phrases.last[chosen] - phrases.first[chosen] + 1
                start = np.arange(counts.sum()) + np.repeat(phrases.first[chosen] - (np.cumsum(counts) - counts), counts)
                hashes = texts.range_hashes(texts.prefix_hashes(), start, start + self.width)
                ages = self.age[np.repeat(phrases.rows[chosen], counts) + texts.first_row]
                parts.append([np.full(len(start), k), start, ages, hashes])
        return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def _buckets(sorted_hashes: np.ndarray, n: int) -> np.ndarray:
    """Cut points of sorted hashes into ``n`` equal ranges of hash values."""
    bucket = ((sorted_hashes >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)
    return np.searchsorted(bucket, np.arange(n + 1, dtype=np.uint64))


def _messages(part: list[int], about: int, bucket: list[int], sender: list[int], payload: list[bytes]) -> pa.Table:
    n = len(payload)
    return pa.table({"part": pa.array(part, pa.int32()), "about": pa.array([about] * n, pa.int32()),
                     "bucket": pa.array(bucket, pa.int32()), "sender": pa.array(sender, pa.int32()),
                     "payload": pa.array(payload, pa.binary())})


def _send(part: int, about: int, columns: list[np.ndarray], cuts: np.ndarray) -> pa.Table:
    """One message per non-empty bucket, with the bytes of every column's range one after the other."""
    filled = np.flatnonzero(np.diff(cuts)).tolist()
    return _messages(filled, about, filled, [part] * len(filled),
                     [b"".join(c[cuts[b]:cuts[b + 1]].tobytes() for c in columns) for b in filled])


def _known(replies: pa.Table, about: int, n: int) -> np.ndarray:
    """The replies to a group's hashes, back in the order in which it sent them."""
    chosen = [(b, p) for a, b, p in zip(*(replies.column(c).to_pylist() for c in ("about", "bucket", "payload")),
                                        strict=True) if a == about]
    known = np.frombuffer(b"".join(p for _, p in sorted(chosen)), np.uint8)
    if len(known) != n:
        raise RuntimeError(f"{len(known)} replies to {n} hashes")
    return known


def _ask_phrases(width: int, buckets: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        group = Group(table, width)
        # A trigger needs 32 bits within its bucket: a rare clash only has windows compared in vain.
        return _send(table.column("part")[0].as_py(), PHRASES, [group.triggers.astype(np.uint32), group.hashes],
                     _buckets(group.triggers, buckets))
    return run


def _ask_windows(width: int, buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _messages([], WINDOWS, [], [], [])
        group = Group(table, width)
        hashes = np.unique(group.edge_windows(_known(replies, PHRASES, len(group.hashes)))[3])
        return _send(table.column("part")[0].as_py(), WINDOWS, [hashes], _buckets(hashes, buckets))
    return run


def _answer(table: pa.Table) -> pa.Table:
    """Tell every sender which of its hashes an earlier group sent too."""
    about, bucket = table.column("about")[0].as_py(), table.column("bucket")[0].as_py()
    senders, payloads = table.column("sender").to_numpy(), table.column("payload").to_pylist()
    size = 12 if about == PHRASES else 8
    counts = np.array([len(p) // size for p in payloads])
    hashes = np.concatenate([np.frombuffer(p, np.uint64, offset=(size - 8) * n) if (size - 8) * n % 8 == 0 else
                             np.frombuffer(p[(size - 8) * n:], np.uint64) for p, n in zip(payloads, counts, strict=True)])
    groups = np.repeat(senders, counts)
    _, at = np.unique(hashes, return_inverse=True)
    earliest = np.full(at.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(earliest, at, groups)
    known = np.where(groups > earliest[at], COPY, 0).astype(np.uint8)
    if about == PHRASES:
        triggers = np.concatenate([np.frombuffer(p, np.uint32, n) for p, n in zip(payloads, counts, strict=True)])
        pairs = np.unique((triggers.astype(np.uint64) << np.uint64(32)) | at.astype(np.uint64)) >> np.uint64(32)
        several = np.unique(pairs[1:][pairs[1:] == pairs[:-1]])
        known[(known == 0) & np.isin(triggers, several)] = EDGE
    cuts = np.concatenate(([0], np.cumsum(counts)))
    return _messages(senders.tolist(), about, [bucket] * len(payloads), senders.tolist(),
                     [known[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)])


def _cut(width: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Remove every byte under a copied phrase or window."""
    def run(table: pa.Table, replies: pa.Table) -> pa.Table:
        ids, sizes, spans, kept = [], [], [], []
        if table.num_rows:
            group = Group(table, width)
            known = _known(replies, PHRASES, len(group.hashes))
            at, start, ages, hashes = group.edge_windows(known)
            distinct, number = np.unique(hashes, return_inverse=True)
            oldest = np.full(len(distinct), np.iinfo(np.int64).max)
            np.minimum.at(oldest, number, ages)
            copied = (_known(replies, WINDOWS, len(distinct))[number] == COPY) | (ages > oldest[number])
            ids = group.table.column("doc_id").to_pylist()
            for k, (texts, phrases) in enumerate(zip(group.slices, group.parsed, strict=True)):
                own = slice(group.cuts[k], group.cuts[k + 1])
                whole = (known[group.number[own]] == COPY) | group.copied_here[own]
                single = start[(at == k) & copied]
                edges = np.zeros(len(texts.data) + 1, dtype=np.int64)
                np.add.at(edges, np.concatenate((phrases.first[whole], single)), 1)
                np.add.at(edges, np.concatenate((phrases.last[whole], single + width - 1)) + np.concatenate(
                    (np.full(whole.sum(), width), np.ones(len(single), np.int64))), -1)
                gone = np.cumsum(edges)[:-1] > 0
                for a, b in zip(texts.starts, texts.ends, strict=True):
                    mask = np.concatenate(([False], gone[a:b], [False]))
                    turns = np.flatnonzero(mask[1:] != mask[:-1]).tolist()
                    sizes.append(int(b - a))
                    spans.append([{"start": x, "stop": y} for x, y in zip(turns[::2], turns[1::2], strict=True)])
                    kept.append(texts.data[a:b][~gone[a:b]].tobytes())
        span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_bytes": pa.array(sizes, pa.int64()),
                         "removed": pa.array(spans, span), "kept": pa.array(kept, pa.binary())})
    return run


def drop_repeated_passages(docs: DataFrame, width: int = 50, group_bytes: int = GROUP_BYTES, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, removed, kept)`` per row: each text's UTF-8 bytes without copied passages.

    A byte is removed if any ``width`` bytes around it also occur in a document with a smaller id.
    ``removed`` lists the removed runs as offsets, and ``kept`` holds the other bytes; it may cut
    characters that a copy shares in part. Repeats within one document stay. NULL reads as empty.
    Rows with equal ids do not remove each other's passages, and rows without an id count as the
    smallest id. Other columns are ignored.
    """
    if width < TRIGGER:
        raise ValueError(f"width must be at least {TRIGGER}")
    doc = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), doc.alias("doc"), F.col(text_col).cast("string").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, -(-total // group_bytes))
    # Groups hold consecutive ids, so an earlier group is one with smaller ids.
    cuts = np.array(texts.select(F.percentile_approx("doc", [k / groups for k in range(1, groups)] or [0.5], 20 * groups)
                                 ).first()[0] or [], dtype=np.int64)

    @F.pandas_udf("int")
    def part(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(np.unique(cuts), ids.to_numpy(), side="left").astype(np.int32))

    placed = texts.withColumn("part", part("doc"))
    n = len(np.unique(cuts)) + 1
    phrases = (placed.groupBy("part").applyInArrow(_ask_phrases(width, n), _MESSAGE)
               .groupBy("part").applyInArrow(_answer, _MESSAGE))
    windows = (placed.groupBy("part").cogroup(phrases.groupBy("part")).applyInArrow(_ask_windows(width, n), _MESSAGE)
               .groupBy("part").applyInArrow(_answer, _MESSAGE))
    return placed.groupBy("part").cogroup(phrases.union(windows).groupBy("part")).applyInArrow(
        _cut(width), "doc_id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and digest of what is left of every document without its repeated passages."""
    cut = drop_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
