"""Near-duplicate documents: banded MinHash, sequential Bayesian pruning, exact verification.

1. Every text becomes the set of its distinct word shingles and a MinHash signature. Documents with
   equal sets are represented by the one with the smallest id, so thousands of copies cost one row.
2. Signatures are cut into bands. The documents sharing a band are tied to one of them, never to
   each other, so a bucket gives as many candidate pairs as it has members.
3. A candidate pair is compared a batch of hashes at a time. It is dropped as soon as the posterior
   probability of reaching the similarity bound falls below the chosen miss probability.
4. What stays connected is a neighbourhood: all links at the threshold lie inside one. Within it the
   same sequential test runs at the real threshold, and survivors are confirmed on the full sets.
   Neighbourhoods of more than ``block`` documents are compared block by block in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import textbytes
from martkit.llm.components import connected_components
from martkit.llm.staging import staged


@dataclass(frozen=True)
class NearDuplicateSettings:
    """``similarity`` is the Jaccard threshold in percent.

    With 32 bands of 5 hashes, a pair at similarity 0.8 shares no band with probability 3e-6.
    ``neighbour`` is the lower similarity that ties a document to the anchor of its band.
    """

    shingle_words: int = 5
    similarity: int = 80
    bands: int = 32
    band_hashes: int = 5
    miss_probability: float = 1e-6
    neighbour: float = 0.3
    batch: int = 32
    block: int = 2000

    @property
    def hashes(self) -> int:
        return self.bands * self.band_hashes


@cache
def least_matches(compared: int, similarity: float, miss: float) -> int:
    """Fewest equal hashes out of ``compared`` that leave P(similarity reached) at ``miss`` or more.

    With a uniform prior the posterior is Beta(m + 1, n - m + 1), whose upper tail is the binomial
    sum P(Bin(n + 1, similarity) <= m).
    """
    tail, n = 0.0, compared + 1
    for m in range(compared + 1):
        tail += comb(n, m) * similarity**m * (1 - similarity)**(n - m)
        if tail >= miss:
            return m
    return compared


def plausible(left: np.ndarray, right: np.ndarray, similarity: float, batch: int, miss: float) -> np.ndarray:
    """Rows of two signature matrices that survive the sequential test."""
    alive = np.arange(len(left))
    equal = np.zeros(len(left), dtype=np.int32)
    for at in range(0, left.shape[1], batch):
        stop = min(at + batch, left.shape[1])
        equal[alive] += (left[alive, at:stop] == right[alive, at:stop]).sum(axis=1, dtype=np.int32)
        alive = alive[equal[alive] >= least_matches(stop, similarity, miss)]
        if not len(alive):
            break
    return alive


def _multipliers(n: int) -> np.ndarray:
    return np.random.default_rng(7).integers(1, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(hashes: np.ndarray, firsts: np.ndarray, n: int) -> np.ndarray:
    """MinHash values (32 bits each) of the runs of ``hashes`` that start at ``firsts``."""
    out = np.empty((len(firsts), n), dtype=np.uint32)
    for k, factor in enumerate(_multipliers(n)):
        out[:, k] = np.minimum.reduceat((hashes * factor) >> np.uint64(32), firsts)
    return out


def _sets(texts: textbytes.Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    return textbytes.distinct_per_row(*textbytes.shingles(textbytes.words(texts), width))


SHAPE_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, signature binary, band_keys array<long>"


def _shapes(settings: NearDuplicateSettings):
    """Set size, set digest, signature and band keys of every text."""
    names = [part.split(" ")[0] for part in SHAPE_SCHEMA.split(", ")]
    steps = np.arange(settings.bands, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in textbytes.slices(batch.column(1)):
                n = len(texts)
                values, rows = _sets(texts, settings.shingle_words)
                counts = np.bincount(rows, minlength=n)
                some, firsts = np.flatnonzero(counts), textbytes.first_of_runs(rows)
                digests = np.zeros((2, n), dtype=np.uint64)
                sketch = np.zeros((0, settings.hashes), dtype=np.uint32)
                if len(some):
                    digests[0, some] = np.add.reduceat(textbytes.mix(values), firsts)
                    digests[1, some] = np.add.reduceat(textbytes.mix(values + np.uint64(1)), firsts)
                    sketch = signatures(values, firsts, settings.hashes)
                bands = np.zeros((len(some), settings.bands), dtype=np.uint64) + steps
                for k in range(settings.band_hashes):
                    bands = textbytes.mix(bands ^ sketch[:, k::settings.band_hashes])
                short = sketch.astype(np.uint8)
                at = np.full(n, -1)
                at[some] = np.arange(len(some))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(texts.first_row, n), pa.array(counts.astype(np.int64)),
                    pa.array(digests[0].view(np.int64)), pa.array(digests[1].view(np.int64)),
                    pa.array([short[i].tobytes() if i >= 0 else None for i in at], pa.binary()),
                    pa.array([bands[i].view(np.int64) if i >= 0 else None for i in at], pa.list_(pa.int64())),
                ], names=names)
    return run


def _near_anchor(settings: NearDuplicateSettings):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                           for c in (2, 3))
            # One byte of each hash is compared, and unequal hashes agree on it once in 256.
            alive = plausible(left, right, settings.neighbour, settings.batch, settings.miss_probability)
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).take(pa.array(alive))
    return run


def _joined_sets(left: np.ndarray, right: np.ndarray) -> int:
    return len(np.intersect1d(left, right, assume_unique=True))


def spanning_links(ids: np.ndarray, sets: list[np.ndarray], sketch: np.ndarray, side: np.ndarray,
                   settings: NearDuplicateSettings) -> list[tuple[int, int]]:
    """Verified links that connect all documents linked at the threshold; pairs already connected are skipped.

    ``side`` is 0 and 1 for the documents of two blocks, whose inner pairs another task compares, or
    0 throughout for one block.
    """
    n, links = len(ids), []
    group = np.arange(n)
    sizes = np.array([len(s) for s in sets])
    two = bool(side.any())
    bound = settings.similarity / 100
    for i in np.argsort(-sizes, kind="stable"):
        others = np.flatnonzero((group != group[i]) & (100 * np.minimum(sizes, sizes[i])
                                                        >= settings.similarity * np.maximum(sizes, sizes[i])))
        if two:
            others = others[side[others] != side[i]]
        if not len(others):
            continue
        alive = others[plausible(np.broadcast_to(sketch[i], (len(others), sketch.shape[1])), sketch[others],
                                 bound, settings.batch, settings.miss_probability)]
        # Likeliest first: one confirmed link settles the whole group on the other side.
        alive = alive[np.argsort(-(sketch[alive] == sketch[i]).sum(axis=1), kind="stable")]
        for j in alive:
            if group[j] == group[i]:
                continue
            common = _joined_sets(sets[i], sets[j])
            if 100 * common >= settings.similarity * (sizes[i] + sizes[j] - common):
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def _verify_block(settings: NearDuplicateSettings):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        sets: list[np.ndarray] = []
        sketch = np.zeros((len(pdf), settings.hashes), dtype=np.uint32)
        for texts in textbytes.slices(pa.array(pdf["text"], pa.large_string())):
            values, rows = _sets(texts, settings.shingle_words)
            bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
            sets += [values[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            if len(values):
                sketch[texts.first_row + np.unique(rows)] = signatures(
                    values, textbytes.first_of_runs(rows), settings.hashes)
        links = spanning_links(pdf["doc_id"].to_numpy(), sets, sketch, pdf["side"].to_numpy(), settings)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    return run


def near_duplicates(docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings(),
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Two documents are linked when the Jaccard similarity of their distinct word shingles reaches
    the threshold; a component is everything reachable over links and is named by its smallest id.
    A text with fewer words than a shingle is one shingle; a NULL, empty or blank text has none and
    is linked with nothing. Rows sharing an id count as one document. A row without an id cannot be
    linked: its ``component_id`` is NULL and it is kept. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    shapes = staged(texts.mapInArrow(_shapes(settings), SHAPE_SCHEMA), "shapes")
    same_set = ["n_shingles", "set_a", "set_b"]
    filled = shapes.where("doc_id IS NOT NULL AND n_shingles > 0")
    # Equal sets: one representative, the smallest id.
    equal = filled.groupBy(*same_set).agg(F.min("doc_id").alias("rep"))
    reps = filled.join(equal.select(F.col("rep").alias("doc_id"), *same_set), ["doc_id", *same_set], "left_semi")
    banded = reps.select("doc_id", F.explode("band_keys").alias("band"))
    anchors = banded.groupBy("band").agg(F.min("doc_id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = (banded.join(anchors.select("band", "a"), "band").where("a <> doc_id")
             .select("a", F.col("doc_id").alias("b")).distinct())
    sketches = reps.select("doc_id", "signature").dropDuplicates(["doc_id"])
    near = (pairs.join(sketches.toDF("a", "signature_a"), "a").join(sketches.toDF("b", "signature_b"), "b")
            .select("a", "b", "signature_a", "signature_b").mapInArrow(_near_anchor(settings), "a long, b long"))
    hoods = connected_components(near, "a", "b").toDF("doc_id", "hood")
    links = _verified_links(texts, hoods, settings)
    # Copies join their representative's component, and an id on several rows ties their sets together.
    copies = filled.join(equal, same_set).where("doc_id <> rep").select(F.col("doc_id").alias("a"), F.col("rep").alias("b"))
    parts = connected_components(links.union(copies), "a", "b").toDF("doc_id", "component")
    return (shapes.select("doc_id", "n_shingles").join(parts, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _verified_links(texts: DataFrame, hoods: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Confirmed links inside every neighbourhood, each compared in blocks of bounded size."""
    sized = hoods.groupBy("hood").agg(F.ceil(F.count(F.lit(1)) / F.lit(settings.block)).cast("int").alias("blocks"))
    placed = (hoods.join(sized, "hood")
              .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
              # Block i meets every block j >= i (and itself) in a task of its own.
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("doc_id", "hood", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                      F.when(F.col("own") > F.col("other"), 1).otherwise(0).alias("side")))
    # The same shuffle join at every corpus size: the members are a share of the corpus, too many to broadcast.
    members = placed.join(texts.hint("merge"), "doc_id")
    return members.groupBy("hood", "low", "high").applyInPandas(_verify_block(settings), "a long, b long")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates of the whole ``documents`` table on four-word shingles at similarity 0.8."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(docs, NearDuplicateSettings(shingle_words=4))
