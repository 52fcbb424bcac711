"""Counts that describe how a whole text is written: words, symbols, repeated lines and passages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm import textbytes

#: Words in a window that counts as repeated when a text holds it twice.
REPEAT_WINDOW = 8

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_LETTER = _UPPER.copy()
_LETTER[97:123] = True

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
          "n_letters", "n_capitals", "n_exclaims", "n_echoes")


def _per_text(texts: textbytes.Texts, marks: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))
    return total[texts.ends] - total[texts.starts]


def _repeated(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: does its row hold an equal one, and does its row hold an equal one before it."""
    rest = np.uint64(64 - textbytes.ROW_BITS)
    keys = (rows.astype(np.uint64) << rest) | (hashes >> np.uint64(textbytes.ROW_BITS))
    order = np.argsort(keys, kind="stable")
    same = np.concatenate(([False], keys[order][1:] == keys[order][:-1]))
    later = np.zeros(len(keys), dtype=bool)
    later[order] = same
    some = np.zeros(len(keys), dtype=bool)
    some[order] = same | np.concatenate((same[1:], [False]))
    return some, later


def _duplicate_lines(texts: textbytes.Texts, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word per text, and those of them equal to an earlier line of the same text."""
    data, n = texts.data, len(texts)
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate((texts.starts, breaks + 1)))
    ends = np.sort(np.concatenate((breaks, texts.ends)))
    inside = np.concatenate(([0], np.cumsum(~textbytes.SEPARATOR[data], dtype=np.int64)))
    worded = inside[ends] > inside[starts]
    starts, ends = starts[worded], ends[worded]
    rows = np.searchsorted(texts.ends, starts, side="right")
    _, later = _repeated(rows, texts.range_hashes(sums, starts, ends))
    return np.bincount(rows, minlength=n), np.bincount(rows[later], minlength=n)


def _repeated_words(found: textbytes.Words, n_texts: int) -> np.ndarray:
    """Words per text that lie in a window of ``REPEAT_WINDOW`` words found twice or more in it."""
    hashes, rows, at = textbytes.full_windows(found, REPEAT_WINDOW)
    if not len(hashes):
        return np.zeros(n_texts, dtype=np.int64)
    some, _ = _repeated(rows, hashes)
    edges = np.zeros(len(found.hashes) + 1, dtype=np.int64)
    np.add.at(edges, at[some], 1)
    np.add.at(edges, at[some] + REPEAT_WINDOW, -1)
    return np.bincount(found.rows[np.cumsum(edges)[:-1] > 0], minlength=n_texts)


def count(texts: textbytes.Texts) -> dict[str, np.ndarray]:
    """``COUNTS`` of every text of a slice."""
    n, data = len(texts), texts.data
    if not len(data):
        return {name: np.zeros(n, dtype=np.int64) for name in COUNTS}
    found = textbytes.words(texts, fold_case=False)
    characters = ((data & 0xC0) != 0x80) & ~textbytes.SEPARATOR[data]
    lines, repeated_lines = _duplicate_lines(texts, texts.prefix_hashes())
    echo = np.concatenate(([False], (found.hashes[1:] == found.hashes[:-1]) & (found.rows[1:] == found.rows[:-1])))
    return {
        "n_words": found.counts,
        "word_chars": _per_text(texts, characters),
        "n_symbols": _per_text(texts, _SYMBOL[data]),
        "n_lines": lines,
        "n_dup_lines": repeated_lines,
        "n_repeat_words": _repeated_words(found, n),
        "n_letters": _per_text(texts, _LETTER[data]),
        "n_capitals": _per_text(texts, _UPPER[data]),
        "n_exclaims": _per_text(texts, data == 33),
        "n_echoes": np.bincount(found.rows[echo[:len(found.rows)]], minlength=n),
    }


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in textbytes.slices(batch.column(0)):
            own = batch.slice(texts.first_row, len(texts))
            counts = count(texts)
            yield pa.RecordBatch.from_arrays(
                [*own.columns[1:], *(pa.array(counts[c].astype(np.int64)) for c in COUNTS)],
                names=[*own.schema.names[1:], *COUNTS])


def text_stats(docs: DataFrame, columns: tuple[str, ...] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """``columns`` of every row of ``docs`` with the counts of its whole text; NULL reads as no text.

    Words are runs of characters other than space and the controls from tab to carriage return.
    """
    rows = docs.select(F.col(text_col).cast("string").alias("__text"), *columns)
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:]]
    return rows.mapInArrow(_count_batches, ", ".join([*kinds, *(f"{c} long" for c in COUNTS)]))
