"""Fill-in-the-middle examples: a text is cut into prefix, middle and suffix, and the middle goes last.

Cuts fall between units, a word with the white space before it. To find the byte and the character at
which a given unit ends, unit ends and characters are counted per block of ``BLOCK`` bytes in a Fenwick
tree. A descent through the tree finds the block of a cut; only that block is then searched.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import textbytes

BLOCK = 128


@dataclass(frozen=True)
class FillSettings:
    """``percent`` of the texts are rearranged, and ``suffix_first_percent`` of those start with the suffix."""

    seed: int = 42
    percent: int = 50
    suffix_first_percent: int = 80
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark


class BlockCounts:
    """Fenwick tree over the blocks of a byte array, one column per kind of mark.

    ``marks`` holds 0 or 1 per byte and kind. ``tree[i]`` sums the blocks that end with block ``i`` and
    number as many as the lowest set bit of ``i``.
    """

    def __init__(self, marks: np.ndarray):
        blocks = -(-marks.shape[1] // BLOCK)
        self.marks = np.zeros((len(marks), blocks, BLOCK), dtype=np.uint8)
        self.marks.reshape(len(marks), -1)[:, :marks.shape[1]] = marks
        self.blocks = blocks
        self.tree = np.concatenate((np.zeros((1, len(marks)), np.int64), self.marks.sum(2, dtype=np.int64).T))
        step = 1
        while step <= blocks:
            low = np.arange(step, blocks + 1 - step, 2 * step)  # all nodes whose lowest set bit is `step`
            self.tree[low + step] += self.tree[low]
            step *= 2

    def before(self, at: np.ndarray) -> np.ndarray:
        """Marks of each kind before byte ``at``: one row per position."""
        block = at // BLOCK
        inside = np.arange(BLOCK) < (at % BLOCK)[:, None]
        own = np.minimum(block, max(self.blocks - 1, 0))
        total = np.stack([(kind[own] * inside).sum(1, dtype=np.int64) for kind in self.marks], 1)
        node = block.copy()
        while node.any():
            total += self.tree[node]
            node &= node - 1
        return total

    def position(self, kind: int, nth: np.ndarray) -> np.ndarray:
        """Byte after the ``nth`` mark (from 1) of ``kind``."""
        block, rest = np.zeros_like(nth), nth.copy()
        step = 1 << max(self.blocks.bit_length() - 1, 0)
        while step:
            ahead = np.minimum(block + step, self.blocks)
            passes = (block + step <= self.blocks) & (self.tree[ahead, kind] < rest)
            rest -= np.where(passes, self.tree[ahead, kind], 0)
            block = np.where(passes, ahead, block)
            step //= 2
        reached = np.cumsum(self.marks[kind][block], axis=1, dtype=np.int32) >= rest[:, None]
        return block * BLOCK + reached.argmax(1) + 1


def unit_ends(texts: textbytes.Texts) -> np.ndarray:
    """Marks the last byte of every unit: of each word, and of white space that ends a text."""
    blank = textbytes.SEPARATOR[texts.data]
    ends = ~blank
    ends[:-1] &= blank[1:]
    last = texts.ends[texts.ends > texts.starts] - 1
    ends[last] = True
    return ends


def cut(texts: textbytes.Texts, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text, and the characters before its first and its second cut.

    ``first`` and ``second`` are random numbers, reduced to a number of units here.
    """
    n = len(texts)
    if not len(texts.data):
        return (np.zeros(n, np.int64),) * 3
    counts = BlockCounts(np.stack((unit_ends(texts), (texts.data & 0xC0) != 0x80)))
    start = counts.before(texts.starts)
    units = counts.before(texts.ends)[:, 0] - start[:, 0]
    draws = np.sort(np.stack((first % (units + 1), second % (units + 1))), axis=0)
    chars = []
    for units_before in draws:
        some = units_before > 0
        at = texts.starts.copy()
        at[some] = counts.position(0, (start[:, 0] + units_before)[some])
        chars.append(counts.before(at)[:, 1] - start[:, 1])
    return units, *chars


def _cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    found = [[np.zeros(0, np.int64)] * 3]
    for texts in textbytes.slices(text):
        own = slice(texts.first_row, texts.first_row + len(texts))
        found.append(cut(texts, first.to_numpy()[own], second.to_numpy()[own]))
    return pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)],
                                      names=["units", "first", "second"])


def fill_in_middle(docs: DataFrame, settings: FillSettings = FillSettings(), id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, its units ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``formatted``.

    All choices follow from a hash of the seed and the id, so a repeated row gives the same example. ``form`` is
    ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``: not chosen, empty or NULL, or holding one of
    the marks already, which could not be told from real ones. Plain texts stay as they are and have no lengths. Rows
    without an id share one set of choices. Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{settings.seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    text = F.col("text")
    stays = (text == "") | (draw[2] % 100 >= settings.percent)
    for mark in settings.marks:
        stays |= F.contains(text, F.lit(mark))
    form = F.when(stays, "plain").when(draw[3] % 100 < settings.suffix_first_percent, "spm").otherwise("psm")
    cuts = F.arrow_udf(_cuts, "units long, first long, second long")(text, draw[0], draw[1])
    rows = rows.select("doc_id", "text", form.alias("form"), cuts.alias("cut"))
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix, middle = F.substring(text, F.lit(1), first), F.substring(text, first + 1, second - first)
    suffix = F.substring(text, second + 1, F.length(text))
    p, s, m = map(F.lit, settings.marks)
    changed = F.col("form") != "plain"
    return rows.select(
        "doc_id", F.col("cut.units").alias("n"), "form",
        F.when(changed, F.col("cut.first")).alias("prefix_chars"),
        F.when(changed, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(p, prefix, s, suffix, m, middle))
        .when(F.col("form") == "spm", F.concat(s, suffix, p, prefix, m, middle)).otherwise(text).alias("formatted"))


def restored(formatted: Column, form: Column, settings: FillSettings = FillSettings()) -> Column:
    """The text that ``fill_in_middle`` rearranged into ``formatted``."""
    parts = F.split(formatted, "|".join(map(re.escape, settings.marks)), -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(formatted))


def document_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's example and of the text rebuilt from it."""
    examples = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    back = restored(F.col("formatted"), F.col("form"))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                           F.sha2("formatted", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"))
