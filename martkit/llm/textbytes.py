"""Whole texts as byte arrays: words, word hashes and rolling hashes for Arrow-batched tasks.

A text column of an Arrow batch is one UTF-8 buffer with offsets. The helpers here work on
slices of whole texts of about ``SLICE_BYTES`` at a time, so the memory of a task follows the slice
(or its longest single text) and not the batch.

Hashes are 64-bit polynomial sums over a fixed random table, so equal bytes give equal hashes in
every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
#: A slice has at most 2**ROW_BITS texts, so a row number fits beside a hash of 64 - ROW_BITS bits.
ROW_BITS = 14

_U = np.uint64
_rng = np.random.default_rng(20240229)
_TABLE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * _U(2) + _U(1)
_FOLDED = _TABLE.copy()
_FOLDED[65:91] = _TABLE[97:123]  # A-Z hash like a-z
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

#: Word separators: space and the control characters from tab to carriage return.
SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True

#: Everything in ASCII that is no letter, for terms without punctuation.
NON_LETTER = np.ones(256, dtype=bool)
NON_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + 1)
            for name, factor in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(size, factor, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up[:n], cls.down[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> _U(32))
    x = x * _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(32)
    x = x * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


@dataclass
class Texts:
    """Consecutive whole texts: ``data[starts[i]:ends[i]]`` is the text of row ``first_row + i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_row: int

    def __len__(self) -> int:
        return len(self.starts)

    def prefix_hashes(self, fold_case: bool = False) -> np.ndarray:
        """Running polynomial sums; see ``window_hashes`` and ``Words``."""
        up, _ = _Powers.to(len(self.data))
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum((_FOLDED if fold_case else _TABLE)[self.data] * up, out=sums[1:])
        return sums

    def range_hashes(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each byte range ``data[starts[k]:ends[k]]``."""
        _, down = _Powers.to(len(self.data) + 1)
        return mix((sums[ends] - sums[starts]) * down[starts])

    def window_hashes(self, sums: np.ndarray, width: int) -> np.ndarray:
        """Hash of ``data[i:i + width]`` for each i (windows may cross texts; callers mask those)."""
        n = len(self.data) - width + 1
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        _, down = _Powers.to(n)
        return mix((sums[width:width + n] - sums[:n]) * down)


@dataclass
class Words:
    """Words of ``Texts`` in order: byte range, row within the slice, and hash of each word."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray  # words per text

    @property
    def offsets(self) -> np.ndarray:
        """First word of each text, plus the total."""
        return np.concatenate(([0], np.cumsum(self.counts)))


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about ``most`` bytes; NULL reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, side="right")) - 1)
        to = min(to, at + (1 << ROW_BITS))
        low, high = bounds[at], bounds[to]
        yield Texts(raw[low:high], bounds[at:to] - low, bounds[at + 1:to + 1] - low, at)
        at = to


def words(texts: Texts, fold_case: bool = True, separator: np.ndarray = SEPARATOR) -> Words:
    """Split on ``separator`` bytes; a word never spans two texts."""
    data = texts.data
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64), np.zeros(len(texts), np.int64))
    inside = ~separator[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = texts.starts[texts.starts < len(data)]
    opens[edges] = inside[edges]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    last = texts.ends[texts.ends > 0] - 1
    closes[last] = inside[last]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    rows = np.searchsorted(texts.ends, starts, side="right")
    hashes = texts.range_hashes(texts.prefix_hashes(fold_case), starts, ends)
    return Words(starts, ends, rows, hashes, np.bincount(rows, minlength=len(texts)))


def _window_sums(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Unmixed hash of the ``width`` words from each word on, and whether they lie in one text."""
    n = len(found.hashes)
    up, _ = _Powers.to(width + 1)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(min(width, n)):
        total[:n - k] += found.hashes[k:] * up[k + 1]
    return total, np.arange(n) + width <= found.offsets[found.rows + 1]


def full_windows(found: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and first word of every run of exactly ``width`` words."""
    total, fits = _window_sums(found, width)
    return mix(total[fits]), found.rows[fits], np.flatnonzero(fits)


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width``-word shingles and their rows; a shorter text is one shingle of all its words."""
    if not len(found.hashes):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total, fits = _window_sums(found, width)
    up, _ = _Powers.to(width + 1)
    offsets = found.offsets
    for row in np.flatnonzero((found.counts > 0) & (found.counts < width)):  # fewer than `width` words each
        own = found.hashes[offsets[row]:offsets[row + 1]]
        total[offsets[row]] = (own * up[1:len(own) + 1]).sum() + _U(len(own))
        fits[offsets[row]] = True
    return mix(total[fits]), found.rows[fits]


def distinct_per_row(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each row, on the high ``64 - ROW_BITS`` bits of every hash."""
    bits, rest = _U(ROW_BITS), _U(64 - ROW_BITS)
    keys = np.unique((rows.astype(np.uint64) << rest) | (hashes >> bits))
    return keys << bits, (keys >> rest).astype(np.int64)


def first_of_runs(rows: np.ndarray) -> np.ndarray:
    """Index where each run of equal row numbers starts (for ``reduceat``)."""
    return np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1]))) if len(rows) else rows
