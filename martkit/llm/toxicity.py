"""Toxicity scores from the nearest labelled documents by cosine of weighted words.

A bounded, balanced sample of labelled documents is indexed with all its words. A word counts by how rare
it is in the whole corpus and how far it leans to one label, so the subject of a text does not drown a
few insults. The nearest documents of a text are found exactly: posting lists cover rare words, and the largest
weights per block of documents tell which blocks need no comparison over common ones. Neighbours vote with their
similarity; votes are calibrated on the indexed documents themselves, each with its own entry left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import textbytes


@dataclass(frozen=True)
class NeighbourSettings:
    """``per_class`` bounds the indexed documents of each label, ``common`` the terms
    whose largest weights are kept per block of documents.

    ``neutral`` is the weight of a term that is as frequent under either label; one that is e times as
    frequent under one of them has 1 more.
    """

    per_class: int = 3000
    common: int = 2048
    neutral: float = 0.05
    stem_bytes: int = 5
    neighbours: int = 16
    threshold: float = 0.7


def text_terms(texts: textbytes.Texts, stem_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Term hashes and rows: every word of letters, and the stem of each longer one."""
    found = textbytes.words(texts, separator=textbytes.NON_LETTER)
    if not len(found.hashes):
        return found.hashes, found.rows
    long = found.ends - found.starts > stem_bytes
    starts = found.starts[long]
    stems = textbytes.mix(texts.range_hashes(texts.prefix_hashes(fold_case=True), starts, starts + stem_bytes) + np.uint64(1))
    return np.concatenate((found.hashes, stems)), np.concatenate((found.rows, found.rows[long]))


def _expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenated ranges ``starts[i] .. starts[i] + lengths[i]``."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


class CosineIndex:
    """Exact cosine search over sparse vectors of at most a few thousand documents, by a block-max inverted index.

    Documents with the same heaviest term stand side by side, in blocks. Each common term knows its largest weight in
    every block, so a text's similarity to any document of a block is bounded without looking at them. Blocks are
    compared in the order of these bounds, until none left can hold one of the nearest documents.
    """

    #: Texts bounded at once.
    BATCH = 256
    #: Documents of a block.
    BLOCK = 8
    #: Blocks compared before the first look at the bounds of the others.
    FIRST = 16

    def __init__(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_rows: int, n_terms: int, common: int):
        self.n_rows, self.n_blocks = n_rows, -(-n_rows // self.BLOCK)
        by_weight = np.lexsort((terms, -weights, rows))
        own, first = np.unique(rows[by_weight], return_index=True)
        heaviest = np.full(n_rows, -1)
        heaviest[own] = terms[by_weight][first]
        self.documents = np.argsort(heaviest, kind="stable")
        place = np.empty(n_rows, np.int64)
        place[self.documents] = np.arange(n_rows)
        order = np.lexsort((rows, terms))
        self.places, self.weights = place[rows[order]], weights[order]
        self.bounds = np.searchsorted(terms[order], np.arange(n_terms + 1))
        often = np.argsort(-np.diff(self.bounds), kind="stable")[:common]
        self.column = np.full(n_terms, -1)
        self.column[often] = np.arange(len(often))
        blocks = np.zeros((self.n_blocks, len(often), self.BLOCK), np.float32)
        dense = self.column[terms] >= 0
        at = place[rows[dense]]
        blocks[at // self.BLOCK, self.column[terms[dense]], at % self.BLOCK] = weights[dense]
        self.largest = np.ascontiguousarray(blocks.max(2).T)
        # One row per block and common term.
        self.common = blocks.reshape(-1, self.BLOCK)

    def _rare(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
        """Similarity of ``n`` texts to every document by their rare terms, from the posting lists."""
        lengths = self.bounds[terms + 1] - self.bounds[terms]
        posting = _expand(self.bounds[terms], lengths)
        width = self.n_blocks * self.BLOCK
        return np.bincount(np.repeat(rows * width, lengths) + self.places[posting],
                           np.repeat(weights, lengths) * self.weights[posting], n * width).reshape(n, self.n_blocks, self.BLOCK)

    def _search(self, columns: np.ndarray, weights: np.ndarray, rare: np.ndarray, bounds: np.ndarray, k: int,
                leave_out: int) -> tuple[np.ndarray, np.ndarray]:
        """Similarity and number of the ``k`` documents nearest to one text; ties go to the smaller number."""
        turn = np.argsort(-bounds, kind="stable")
        near, found, start, size = np.zeros(0), np.zeros(0, np.int64), 0, self.FIRST
        while start < len(turn) and (len(near) < k or bounds[turn[start]] >= near[-1]):
            blocks = turn[start:start + size]
            if len(near) == k:
                blocks = blocks[bounds[blocks] >= near[-1]]
            # One product a block, so equal texts get equal sums whatever is compared beside them.
            scores = weights @ self.common.take(blocks[:, None] * len(self.largest) + columns, 0) + rare[blocks]
            places = (blocks[:, None] * self.BLOCK + np.arange(self.BLOCK)).ravel()
            real = places < self.n_rows
            near = np.concatenate((near, scores.ravel()[real]))
            found = np.concatenate((found, self.documents[places[real]]))
            near[found == leave_out] = 0
            best = np.lexsort((found, -near))[:k]
            near, found = near[best], found[best]
            start, size = start + size, size * 2
        return near, np.where(near > 0, found, -1)

    def nearest(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n: int, k: int,
                leave_out: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Similarity and index of the ``k`` nearest documents of ``n`` sparse rows (sorted by row).

        Missing neighbours have similarity 0. ``leave_out`` names one document per row to ignore.
        """
        similar, found = np.zeros((n, k)), np.full((n, k), -1)
        if not len(rows) or not self.n_rows:
            return similar, found
        top = min(k, self.n_rows)
        for start in range(0, n, self.BATCH):
            stop = min(n, start + self.BATCH)
            own = slice(*np.searchsorted(rows, (start, stop)))
            row, term, weight = rows[own] - start, terms[own], weights[own]
            dense = self.column[term] >= 0
            rare = self._rare(row[~dense], term[~dense], weight[~dense], stop - start)
            row, column, weight = row[dense], self.column[term[dense]], weight[dense].astype(np.float32)
            texts = np.zeros((stop - start, len(self.largest)), np.float32)
            texts[row, column] = weight
            # The margin covers the rounding of either sum.
            bounds = texts @ self.largest + rare.max(2) + 1e-5
            cuts = np.searchsorted(row, np.arange(stop - start + 1))
            for i in range(stop - start):
                text = slice(cuts[i], cuts[i + 1])
                similar[start + i, :top], found[start + i, :top] = self._search(
                    column[text], weight[text], rare[i], bounds[i], top, -1 if leave_out is None else leave_out[start + i])
        return similar, found


def isotonic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing fit of ``y`` on ``x`` by pooling neighbours; returns knots for ``np.interp``."""
    values, at = np.unique(x, return_inverse=True)
    mass = np.bincount(at, weight)
    mean = np.bincount(at, weight * y) / mass
    pools: list[list[float]] = []
    for v, m, w in zip(values, mean, mass, strict=True):
        pools.append([m, w, v, v])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            m2, w2, _, high = pools.pop()
            m1, w1, low, _ = pools.pop()
            pools.append([(m1 * w1 + m2 * w2) / (w1 + w2), w1 + w2, low, high])
    return np.array([b for p in pools for b in (p[2], p[3])]), np.array([p[0] for p in pools for _ in (0, 1)])


class NeighbourModel:
    """The index, its labels and the calibration; small enough to send to every task."""

    def __init__(self, sample: Sample, documents: np.ndarray, n_documents: int, share: float, settings: NeighbourSettings):
        """``documents`` counts the corpus documents with each term of the sample, ``n_documents`` all of them."""
        self.settings, self.terms, self.ids, self.toxic = settings, sample.vocabulary, sample.ids, sample.toxic
        kinds = self.toxic[sample.rows]
        # Documents of each label with the term, as if half the sample had that label; one more of each tames rare terms.
        bad, good = (1 + np.bincount(sample.terms, kind, len(self.terms)) / max(n.sum(), 1) * len(self.ids) / 2
                     for kind, n in ((kinds, self.toxic), (1 - kinds, 1 - self.toxic)))
        self.value = (np.log((1 + n_documents) / (1 + documents)) + 1) * (settings.neutral + np.abs(np.log(bad / good)))
        vectors = self._weighted(sample.rows, sample.terms, sample.times)
        self.index = CosineIndex(*vectors, len(self.ids), len(self.terms), settings.common)
        # The sample is balanced; a neighbour stands for as many labelled documents as its class has each.
        bad = max(self.toxic.mean(), 1e-9) if len(self.ids) else 0.5
        self.stands_for = np.where(self.toxic == 1, share / bad, (1 - share) / max(1 - bad, 1e-9))
        self.share = share
        votes, _ = self._votes(*vectors, len(self.ids), np.arange(len(self.ids)))
        self.knots = isotonic(votes, self.toxic, self.stands_for + 1e-9) if len(self.ids) else (np.zeros(1), np.full(1, share))

    def _weighted(self, rows: np.ndarray, terms: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unit vectors of TF-IDF times lean, as sorted rows, term numbers and weights."""
        weight = (1 + np.log(times)) * self.value[terms]
        norm = np.sqrt(np.bincount(rows, weight**2, minlength=1))
        return rows, terms, weight / norm[rows]

    def _votes(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n: int,
               leave_out: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        similar, found = self.index.nearest(rows, terms, weights, n, self.settings.neighbours, leave_out)
        if not len(self.ids):
            return np.full(n, self.share), found
        say = similar * self.stands_for[found] * (found >= 0)
        # A text without words has no neighbours and falls to the lowest vote.
        return (say * self.toxic[found]).sum(1) / np.maximum(say.sum(1), 1e-9), found

    def score(self, texts: textbytes.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Calibrated score of each text, and the indexed documents that voted (-1 for none)."""
        # Words outside the index would shorten all similarities of a text alike, which no vote depends on.
        vectors = self._weighted(*known_terms(texts, self.terms, self.settings.stem_bytes))
        votes, found = self._votes(*vectors, len(texts))
        return np.clip(np.interp(votes, *self.knots), 0, 1), found


def known_terms(texts: textbytes.Texts, vocabulary: np.ndarray, stem_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, number in the sorted ``vocabulary`` and count of each distinct term of each text."""
    hashes, rows = text_terms(texts, stem_bytes)
    if not len(vocabulary):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[at] == hashes
    cells, times = np.unique(rows[known] * len(vocabulary) + at[known], return_counts=True)
    return cells // len(vocabulary), cells % len(vocabulary), times


class Sample:
    """The indexed documents with the counts of all their terms."""

    def __init__(self, table: pa.Table):
        """``table`` has doc_id, toxic, and the distinct ``terms`` of each document with their ``times``."""
        table = table.sort_by("doc_id").combine_chunks()
        self.ids, self.toxic = table["doc_id"].to_numpy(), table["toxic"].to_numpy().astype(float)
        lengths = pc.list_value_length(table["terms"]).to_numpy()
        self.rows = np.repeat(np.arange(len(self.ids)), lengths)
        hashes = pc.list_flatten(table["terms"]).to_numpy().view(np.uint64)
        self.times = pc.list_flatten(table["times"]).to_numpy()
        self.vocabulary, self.terms = np.unique(hashes, return_inverse=True)


def _sample_terms(stem_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in textbytes.slices(batch.column(2)):
                vocabulary = np.unique(text_terms(texts, stem_bytes)[0])
                rows, at, times = known_terms(texts, vocabulary, stem_bytes)
                cuts = pa.array(np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32))
                own = batch.slice(texts.first_row, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), own.column(1), pa.ListArray.from_arrays(cuts, pa.array(vocabulary[at].view(np.int64))),
                     pa.ListArray.from_arrays(cuts, pa.array(times.astype(np.int64)))],
                    names=["doc_id", "toxic", "terms", "times"])
    return run


def _document_counts(docs: DataFrame, vocabulary: np.ndarray, stem_bytes: int) -> tuple[np.ndarray, int]:
    """Number of ``docs`` with each term of ``vocabulary``, and of all."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last count is that of all documents.
        counts = np.zeros(len(shared.value) + 1, np.int64)
        for batch in batches:
            counts[-1] += batch.num_rows
            for texts in textbytes.slices(batch.column(0)):
                _, terms, _ = known_terms(texts, shared.value, stem_bytes)
                counts += np.bincount(terms, minlength=len(counts))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], names=["term", "documents"])

    found = (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "term long, documents long")
             .groupBy("term").agg(F.sum("documents").alias("documents")).toArrow())
    counts = np.zeros(len(vocabulary) + 1)
    counts[found["term"].to_numpy()] = found["documents"].to_numpy()
    return counts[:-1], int(counts[-1])


def train(docs: DataFrame, labels: DataFrame, settings: NeighbourSettings = NeighbourSettings()) -> NeighbourModel:
    """Index a balanced sample of the labelled documents: at most ``per_class`` of each label, by a hash of the id.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; other rows are ignored). A
    document labelled twice counts as toxic if one label says so.
    """
    known = (labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id")
             .agg(F.max("toxic").cast("int").alias("toxic")))
    share = known.agg(F.avg("toxic")).first()[0]
    picked = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.per_class)
              for kind in (0, 1)]
    chosen = F.broadcast(picked[0].union(picked[1]))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id")
    sample = Sample(texts.select("doc_id", "toxic", "text").mapInArrow(
        _sample_terms(settings.stem_bytes), "doc_id long, toxic int, terms array<long>, times array<long>").toArrow())
    counts = _document_counts(docs, sample.vocabulary, settings.stem_bytes)
    return NeighbourModel(sample, *counts, float(share or 0.0), settings)


def score_texts(docs: DataFrame, model: NeighbourModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score, predicted, evidence)`` per row; ``evidence`` lists the labelled documents that voted.

    Only the text enters the score. NULL and empty texts get the score of the least toxic texts. Repeated rows score alike; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in textbytes.slices(batch.column(1)):
                scores, found = shared.value.score(texts)
                voted = found >= 0
                cuts = np.concatenate(([0], np.cumsum(voted.sum(1)))).astype(np.int32)
                voters = shared.value.ids[found[voted]] if voted.any() else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first_row, len(texts)), pa.array(scores),
                     pa.ListArray.from_arrays(pa.array(cuts), pa.array(voters.astype(np.int64)))],
                    names=["doc_id", "score", "evidence"])
    scored = rows.mapInArrow(run, "doc_id long, score double, evidence array<long>")
    return scored.select("doc_id", "score", (F.col("score") >= model.settings.threshold).cast("int").alias("predicted"), "evidence")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by a checksum of its id: about a third."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = score_texts(docs, model)
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                         "score", "predicted", "evidence")
