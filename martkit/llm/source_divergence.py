"""How the words of a source differ from those of the other sources in its language.

The terms that enough documents of a language hold become its vocabulary: sorted, cut into blocks, and each
block built into a minimal acyclic transducer. All texts then run through the transducers, which turn terms
into ordinals, and everything after that works on numbers. Shares and divergences are whole
numbers, so results do not depend on the order of any sum.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from martkit.llm import textbytes
from martkit.llm.staging import staged
from martkit.llm.transducer import Transducer

#: Everything in ASCII that is no letter.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Terms are dealt to blocks by their first bytes.
KEY_BYTES = 7
#: Text looked through at once.
PIECE_BYTES = 8 << 20
#: Counts that a task gathers before it hands them on.
TALLY_ROWS = 2_000_000

SCALE = 1_000_000_000


@dataclass(frozen=True)
class DivergenceSettings:
    """``min_documents`` a term needs in its language, and the ranks reported per source.

    ``block_bytes`` of terms make one transducer. Transducers are sent to the executors in parts of about
    ``part_bytes``; a larger vocabulary takes one pass over the texts for each part. Sources are
    compared ``sources`` by ``sources``, over ``terms`` terms at a time.
    """

    min_documents: int = 3
    top_terms: int = 200
    block_bytes: int = 1 << 20
    part_bytes: int = 64 << 20
    sources: int = 128
    terms: int = 4096


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, pa.Array]]:
    """Runs of whole rows, with row and number of every term in them, and the distinct terms."""
    for batch in batches:
        for texts in textbytes.slices(batch.column("text"), PIECE_BYTES):
            piece = batch.slice(texts.first_row, len(texts))
            found = pc.split_pattern_regex(pc.ascii_lower(piece.column("text")), BETWEEN_TERMS)
            terms = pc.list_flatten(found)
            real = pc.not_equal(terms, "")
            rows = pc.list_parent_indices(found).filter(real).to_numpy()
            coded = terms.filter(real).dictionary_encode()
            if len(rows):
                yield piece, rows, coded.indices.to_numpy().astype(np.int64), coded.dictionary


def _documents_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each language with each term."""
    for piece, rows, codes, terms in _pieces(batches):
        langs = piece.column("lang").dictionary_encode()
        once = np.unique(rows * len(terms) + codes)
        lang = langs.indices.to_numpy()[once // len(terms)].astype(np.int64)
        cells, documents = np.unique(lang * len(terms) + once % len(terms), return_counts=True)
        yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(cells // len(terms))),
                                          terms.take(pa.array(cells % len(terms))), pa.array(documents)],
                                         names=["lang", "term", "documents"])


def _key(term: bytes) -> int:
    return int.from_bytes(term[:KEY_BYTES].ljust(KEY_BYTES, b"\0"))


def _blocks(block_bytes: int):
    """Builds a transducer for each run of sorted terms of one language; its last term carries it."""
    def block(lang: str, terms: list[bytes]) -> pa.RecordBatch:
        automaton = Transducer.build(terms).to_bytes()
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(terms)), pa.array(terms, pa.binary()).cast(pa.string()), pa.array([_key(terms[0])] * len(terms)),
             pa.array(np.arange(len(terms))), pa.array([None] * (len(terms) - 1) + [automaton], pa.binary())],
            names=["lang", "term", "key", "at", "automaton"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, terms, size = None, [], 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("term").to_pylist(), strict=True):
                term = text.encode()
                if terms and (lang != current or size >= block_bytes and _key(term) != _key(terms[-1])):
                    yield block(current, terms)
                    terms, size = [], 0
                current = lang
                terms.append(term)
                size += len(term)
        if terms:
            yield block(current, terms)
    return run


def vocabulary(docs: DataFrame, settings: DivergenceSettings) -> DataFrame:
    """``(lang, term, key, at, automaton)``: kept terms with their place ``at`` in the block that starts at ``key``."""
    counted = (docs.select("lang", "text").mapInArrow(_documents_with, "lang string, term string, documents long")
               .groupBy("lang", "term").agg(F.sum("documents").alias("documents")))
    kept = staged(counted.where(F.col("documents") >= settings.min_documents).select("lang", "term"), "kept-terms")
    head = F.substring(F.col("term").cast("binary"), 1, KEY_BYTES)  # terms that start alike share a block
    return staged(kept.repartitionByRange("lang", head).sortWithinPartitions("lang", "term")
                  .mapInArrow(_blocks(settings.block_bytes), "lang string, term string, key long, at long, automaton binary"), "vocabulary")


@dataclass
class Part:
    """Transducers of consecutive blocks by language, with the first key and the first ordinal of each block."""

    keys: dict[str, list[int]] = field(default_factory=dict)
    bases: dict[str, list[int]] = field(default_factory=dict)
    automata: dict[str, list[bytes]] = field(default_factory=dict)
    size: int = 0

    def add(self, block: Row, base: int) -> None:
        for values, value in ((self.keys, block.key), (self.bases, base), (self.automata, bytes(block.automaton))):
            values.setdefault(block.lang, []).append(value)
        self.size += len(block.automaton)

    def ordinals(self, lang: str, terms: pa.Array, ready: dict) -> np.ndarray:
        """Ordinal of each term in its language, -1 for terms that are not kept or in another part."""
        terms = terms.cast(pa.large_binary())
        offsets = np.frombuffer(terms.buffers()[1], np.int64)[terms.offset:terms.offset + len(terms) + 1]
        data = np.frombuffer(terms.buffers()[2], np.uint8)
        starts, lengths = offsets[:-1], np.diff(offsets)
        head = np.zeros(len(terms), np.int64)
        for k in range(KEY_BYTES):
            head = head * 256 + np.where(lengths > k, data[np.minimum(starts + k, len(data) - 1)], 0)
        block = np.searchsorted(self.keys[lang], head, side="right") - 1
        out = np.full(len(terms), -1)
        for b in np.unique(block[block >= 0]):
            if (lang, b) not in ready:
                ready[lang, b] = Transducer.from_bytes(self.automata[lang][b])
            own = np.flatnonzero(block == b)
            place = ready[lang, b].ordinals(data, starts[own], lengths[own])
            out[own] = np.where(place >= 0, place + self.bases[lang][b], -1)
        return out


def _parts(blocks: Iterable[Row], part_bytes: int, bases: dict[tuple[str, int], int]) -> Iterator[Part]:
    """Cut sorted blocks into parts of about ``part_bytes``; notes the first ordinal of each block in ``bases``."""
    part, lang, base = Part(), None, 0
    for block in blocks:
        if part.size and part.size + len(block.automaton) > part_bytes:
            yield part
            part = Part()
        base = base if block.lang == lang else 0
        lang = block.lang
        bases[lang, block.key] = base
        part.add(block, base)
        base += block.at + 1
    if part.size:
        yield part


class _Tally:
    """Occurrences by group and ordinal, merged whenever many have come together."""

    def __init__(self) -> None:
        self.groups: dict[tuple[str, str], int] = {}
        self.keys, self.counts, self.rows = [], [], 0

    def add(self, group: tuple[str, str], ordinals: np.ndarray, counts: np.ndarray) -> None:
        number = self.groups.setdefault(group, len(self.groups))
        self.keys.append(ordinals + (number << 40))
        self.counts.append(counts)
        self.rows += len(ordinals)

    def merge(self) -> None:
        keys, at = np.unique(np.concatenate(self.keys), return_inverse=True)
        self.keys, self.counts, self.rows = [keys], [np.bincount(at, np.concatenate(self.counts)).astype(np.int64)], len(keys)

    def take(self) -> Iterator[pa.RecordBatch]:
        if self.rows:
            self.merge()
            names = list(self.groups)
            group, ordinals = self.keys[0] >> 40, self.keys[0] & ((1 << 40) - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([n[0] for n in names]).take(pa.array(group)), pa.array([n[1] for n in names]).take(pa.array(group)),
                 pa.array(ordinals), pa.array(self.counts[0])], names=["lang", "source", "ordinal", "n"])
        self.__init__()


def _counted(docs: DataFrame, part: Part) -> DataFrame:
    """Occurrences of the terms of ``part`` in every language and source."""
    shared = docs.sparkSession.sparkContext.broadcast(part)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally, ready = _Tally(), {}
        for piece, rows, codes, terms in _pieces(batches):
            groups = list(zip(piece.column("lang").to_pylist(), piece.column("source").to_pylist(), strict=True))
            names = list(dict.fromkeys(groups))
            number = {name: k for k, name in enumerate(names)}
            of_row = np.array([number[g] for g in groups])
            cells, times = np.unique(of_row[rows] * len(terms) + codes, return_counts=True)
            group, code = cells // len(terms), cells % len(terms)
            for lang in {name[0] for name in names} & shared.value.keys.keys():
                own = np.flatnonzero(np.array([name[0] == lang for name in names])[group])
                used, at = np.unique(code[own], return_inverse=True)
                if not len(used):
                    continue
                ordinal = shared.value.ordinals(lang, terms.take(pa.array(used)), ready)[at]
                kept = ordinal >= 0
                cuts = np.searchsorted(group[own], np.arange(len(names) + 1))  # cells are sorted by group
                for k, name in enumerate(names):
                    some = slice(cuts[k], cuts[k + 1])
                    if kept[some].any():
                        tally.add(name, ordinal[some][kept[some]], times[own][some][kept[some]])
            if tally.rows > TALLY_ROWS:
                tally.merge()
                if tally.rows > TALLY_ROWS // 2:
                    yield from tally.take()
        yield from tally.take()

    return (docs.mapInArrow(run, "lang string, source string, ordinal long, n long")
            .groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n")))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, plus one, rounded down; exact for any count."""
    return 1 + F.call_function("div", (n + 1).cast("decimal(28,0)") * F.lit(SCALE).cast("decimal(10,0)"),
                               F.greatest(total + terms, F.lit(1)).cast("decimal(20,0)"))


def _pair_sums(terms: int, sources: int):
    """Divergence of each source from each other one, summed over one block of terms."""
    def run(table: pa.Table) -> pa.Table:
        idle = table.filter(pc.is_null(table["at"]))
        index, p0 = idle["source_no"].to_numpy(), idle["p"].to_numpy()
        order = np.argsort(index)
        index = index[order]
        shares = np.repeat(p0[order][:, None], table["width"][0].as_py(), axis=1)
        seen = table.filter(pc.is_valid(table["at"]))
        shares[np.searchsorted(index, seen["source_no"].to_numpy()), seen["at"].to_numpy()] = seen["p"].to_numpy()
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        out = []
        for a, own in zip(index, shares, strict=True):
            others = (index // sources == (low + high - a // sources)) & (index != a)
            value = ((own - shares[others]) ** 2 // shares[others]).sum(1)
            out.append((np.full(len(value), a), index[others], value))
        a, b, value = (np.concatenate(c) for c in zip(*out, strict=True))
        return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(a), pa.string()), "source_no": a, "other_no": b, "value": value})
    return run


def _pairs(groups: DataFrame, counts: DataFrame, settings: DivergenceSettings) -> DataFrame:
    """``(lang, source, item, value)`` for every source and every other source of its language."""
    nothing = _share(F.lit(0), F.col("total"), F.col("terms"))
    last = F.greatest(F.ceil(F.col("terms") / settings.terms) - 1, F.lit(0))
    width = F.least(F.lit(settings.terms), F.col("terms") - F.col("block") * settings.terms)
    idle = (groups.withColumn("p", nothing).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), last)))
            .select("lang", "source_no", "sources", "block", F.lit(None).cast("long").alias("at"), width.alias("width"), "p"))
    seen = (counts.withColumn("block", F.floor(F.col("ordinal") / settings.terms))
            .select("lang", "source_no", "sources", "block", (F.col("ordinal") % settings.terms).alias("at"), width.alias("width"), "p"))
    own, blocks = F.floor(F.col("source_no") / settings.sources), F.ceil(F.col("sources") / settings.sources)
    dealt = (idle.union(seen).withColumn("partner", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .withColumn("low", F.least(own, "partner")).withColumn("high", F.greatest(own, "partner"))
             .select("lang", "block", "low", "high", "source_no", "at", "width", "p"))
    sums = (dealt.groupBy("lang", "block", "low", "high")
            .applyInArrow(_pair_sums(settings.terms, settings.sources), "lang string, source_no long, other_no long, value long")
            .groupBy("lang", "source_no", "other_no").agg(F.sum("value").alias("value")))
    names = groups.select("lang", "source_no", "source")
    others = groups.select("lang", F.col("source_no").alias("other_no"), F.col("source").alias("item"))
    return sums.join(names, ["lang", "source_no"]).join(others, ["lang", "other_no"]).select("lang", "source", "item", "value")


def source_divergence(docs: DataFrame, settings: DivergenceSettings = DivergenceSettings(), text_col: str = "text",
                      lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Two rankings per language and source: ``(lang, source, part, item, value, rank)``.

    Part ``pair`` compares the source with every other source of the language, part ``term`` names the terms that it
    uses more than the language does. A term is a run of letters, A-Z lower-cased; p and q are its smoothed shares in
    billionths, and ``value`` is (p - q)**2 / q rounded down, for pairs summed over the vocabulary. Equal values rank by
    item. NULL texts, languages and sources read as empty; a group without terms still has its pairs. Repeated
    rows count again, other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                         for c, name in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))))
    words = vocabulary(rows, settings)
    bases: dict[tuple[str, int], int] = {}
    blocks = words.where("automaton IS NOT NULL").select("lang", "key", "at", "automaton").orderBy("lang", "key")
    counts = spark.createDataFrame([], "lang string, source string, ordinal long, n long")
    for part in _parts(blocks.toLocalIterator(), settings.part_bytes, bases):
        counts = counts.union(staged(_counted(rows, part), "term-counts"))

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    by_lang = Window.partitionBy("lang")
    groups = staged(
        rows.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("documents")).join(totals, ["lang", "source"], "left")
        .join(words.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left").fillna(0, ["total", "terms"])
        .select("lang", "source", "total", "terms", F.sum("total").over(by_lang).alias("lang_total"), F.count(F.lit(1)).over(by_lang).alias("sources"),
                (F.row_number().over(by_lang.orderBy("source")).cast("long") - 1).alias("source_no")), "source-groups")
    known = counts.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms")))
    pairs = _pairs(groups, known, settings)
    ranking = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(ranking))

    everywhere = F.sum("n").over(Window.partitionBy("lang", "ordinal"))
    p, q = F.col("p"), F.col("q")
    leading = (known.withColumn("q", _share(everywhere, F.col("lang_total"), F.col("terms"))).where(p > q)
               .withColumn("value", F.call_function("div", (p - q) * (p - q), q))
               .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal")))
               .where(F.col("rank") <= settings.top_terms))
    first = spark.createDataFrame([(*block, base) for block, base in bases.items()], "lang string, key long, base long")
    names = words.join(F.broadcast(first), ["lang", "key"]).select("lang", (F.col("base") + F.col("at")).alias("ordinal"), F.col("term").alias("item"))
    terms = leading.join(names, ["lang", "ordinal"])
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).union(terms.withColumn("part", F.lit("term")).select(columns))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the sources of all documents."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
