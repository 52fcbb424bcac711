"""A quality classifier trained without labels.

Several rough heuristics vote good, bad or nothing on every document. Expectation-maximisation over
the vote patterns estimates how accurate each heuristic is, and gives every pattern a posterior
probability of good text. Those posteriors label all distinct texts, on which a linear scorer over hashed
word shapes is fitted; the scorer then judges every document on its own text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import textbytes
from martkit.llm.packed_counts import dense, packed, summed
from martkit.llm.staging import staged
from martkit.llm.text_stats import COUNTS, count

#: Overlapping heuristics over the counts of ``text_stats``: a ratio in SQL, the value up to which it
#: votes good, and the value from which it votes bad. Between the two it does not vote.
LABELLERS: dict[str, tuple[str, float, float]] = {
    "symbols": ("n_symbols / greatest(n_words, 1)", 0.02, 0.2),
    "marks": ("(n_symbols + n_exclaims) / greatest(word_chars, 1)", 0.005, 0.05),
    "shouting": ("n_capitals / greatest(n_letters, 1)", 0.15, 0.6),
    "exclaims": ("n_exclaims / greatest(n_words, 1)", 0.05, 0.5),
    "echoes": ("n_echoes / greatest(n_words, 1)", 0.05, 0.3),
    "repeats": ("n_repeat_words / greatest(n_words, 1)", 0.1, 0.6),
}


def _vote(rule: tuple[str, float, float]) -> Column:
    """0 for good, 1 for bad, -1 for no vote."""
    ratio = F.expr(rule[0])
    return F.when(ratio <= rule[1], 0).when(ratio >= rule[2], 1).otherwise(-1)


@dataclass(frozen=True)
class ClassifierSettings:
    """Fitting ends when a step would lower the loss by less than about ``tolerance``, or after ``steps`` passes over the texts."""

    buckets: int = 512
    steps: int = 50
    tolerance: float = 1e-6
    penalty: float = 1e-4
    threshold: float = 0.2
    labellers: dict[str, tuple[str, float, float]] = field(default_factory=lambda: dict(LABELLERS))


def posteriors(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """P(bad) of each vote pattern, and each labeller's P(vote = class) for good and bad text.

    ``votes`` is patterns x labellers in {-1, 0, 1}. The start is a smoothed majority vote, which also
    fixes which of the two classes is called bad.
    """
    said = votes >= 0
    bad = ((votes == 1).sum(1) + 0.3) / (said.sum(1) + 1.0)
    right = np.full((2, votes.shape[1]), 0.8)
    for _ in range(rounds):
        share = (counts * bad).sum() / max(counts.sum(), 1)
        share = min(max(share, 1e-6), 1 - 1e-6)
        for kind, weight in ((0, counts * (1 - bad)), (1, counts * bad)):
            hits = (weight[:, None] * (votes == kind)).sum(0)
            right[kind] = (hits + 8) / ((weight[:, None] * said).sum(0) + 10)  # prior: right four times in five
        logs = np.log(share) - np.log1p(-share) + np.where(votes == 1, np.log(right[1]) - np.log1p(-right[0]), 0).sum(1) \
            + np.where(votes == 0, np.log1p(-right[1]) - np.log(right[0]), 0).sum(1)
        after = 1 / (1 + np.exp(-np.clip(logs, -50, 50)))
        if np.abs(after - bad).max(initial=0) < 1e-9:
            break
        bad = after
    return bad, right


_CLASS = np.full(256, 4, dtype=np.uint8)  # other symbols
_CLASS[97:123] = 0
_CLASS[65:91] = 1
_CLASS[48:58] = 2
_CLASS[list(b".,;:'\"()-?")] = 3
_CLASS[33] = 5
_CLASS[128:] = 0  # letters beyond ASCII, for the most part


def shape_counts(texts: textbytes.Texts, buckets: int) -> np.ndarray:
    """How often each hashed word shape and pair of neighbouring shapes occurs in every text.

    A word's shape is the set of character classes in it, its length up to 8 bytes in steps of 4, and
    whether it repeats the word before it.
    """
    out = np.zeros((len(texts), buckets), dtype=np.float32)
    found = textbytes.words(texts)
    if not len(found.hashes):
        return out
    classes = np.zeros(len(found.hashes), dtype=np.uint64)
    for bit in range(6):
        seen = np.concatenate(([0], np.cumsum(_CLASS[texts.data] == bit, dtype=np.int64)))
        classes |= (seen[found.ends] > seen[found.starts]).astype(np.uint64) << np.uint64(bit)
    echo = np.concatenate(([False], (found.hashes[1:] == found.hashes[:-1]) & (found.rows[1:] == found.rows[:-1])))
    length = np.minimum((found.ends - found.starts) // 4, 2).astype(np.uint64)
    shape = classes | (length << np.uint64(6)) | (echo.astype(np.uint64) << np.uint64(8))
    pair = np.concatenate(([np.uint64(0)], shape[:-1])) * np.uint64(1024) + shape + np.uint64(1 << 20)
    for code in (shape, pair):
        at = found.rows * buckets + (textbytes.mix(code + np.uint64(1)) % np.uint64(buckets)).astype(np.int64)
        out += np.bincount(at, minlength=len(texts) * buckets).reshape(out.shape)
    return out


def shape_features(texts: textbytes.Texts, buckets: int) -> np.ndarray:
    """Share of each bucket of ``shape_counts`` in every text."""
    counts = shape_counts(texts, buckets)
    return counts / np.maximum(counts.sum(1, keepdims=True), 1)


def _examples(docs: DataFrame, settings: ClassifierSettings, text_col: str) -> DataFrame:
    """``(text_hash, key, buckets, parts, copies)`` of every distinct text: its votes as key, and its shape counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in textbytes.slices(batch.column(0)):
                counts, shapes = count(texts), shape_counts(texts, settings.buckets)
                rows, buckets = np.nonzero(shapes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(texts.first_row, len(texts)), packed(rows, buckets, len(texts)),
                     packed(rows, shapes[rows, buckets], len(texts)), *(pa.array(counts[c].astype(np.int64)) for c in COUNTS)],
                    names=["text_hash", "buckets", "parts", *COUNTS])

    text = F.col(text_col).cast("string")
    counted = docs.where(F.length(text) > 0).select(text.alias("text"), F.xxhash64(text).alias("text_hash")).mapInArrow(
        run, ", ".join(["text_hash long, buckets binary, parts binary", *(f"{c} long" for c in COUNTS)]))
    votes = F.concat_ws(",", *map(_vote, settings.labellers.values()))
    return staged(counted.groupBy("text_hash", votes.alias("key"), "buckets", "parts").agg(F.count("*").alias("copies")), "quality-examples")


def fit(examples: DataFrame, bad: dict[str, float], totals: tuple[float, float], settings: ClassifierSettings) -> tuple[np.ndarray, float]:
    """Logistic regression on all examples by Newton's method; returns weights and bias.

    ``bad`` is P(bad) by the votes of an example, and ``totals`` its sums over good and bad examples, which
    weigh both classes alike. Every pass over the examples sums the loss and its first and second derivatives.
    """
    size = settings.buckets + 1  # the last one is the bias

    def derivatives(at: np.ndarray):
        def run(votes: pa.Array, row: np.ndarray, bucket: np.ndarray, parts: np.ndarray) -> np.ndarray:
            x = dense(votes, row, bucket, parts / np.bincount(row, parts, len(votes))[row], size)
            x[:, -1] = 1
            label, odds = np.array([bad[v] for v in votes.to_pylist()]), x @ at
            importance = (label / max(totals[1], 1e-9) + (1 - label) / max(totals[0], 1e-9)) / 2
            found = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
            loss = np.zeros(size)
            loss[0] = importance @ (np.logaddexp(0, odds) - label * odds)
            curvature = np.triu((x * (importance * found * (1 - found))[:, None]).T @ x)
            return np.vstack((curvature, (importance * (found - label)) @ x, loss))
        return run

    weights = before = step = np.zeros(size)
    penalty, least = None, np.inf
    for _ in range(settings.steps):
        sums = summed(examples, (size + 2, size), derivatives(weights))
        curvature = sums[:size] + np.triu(sums[:size], 1).T
        if penalty is None:  # with all weights 0, the curvature is a quarter of the features' second moments
            spread = np.sqrt(np.maximum(4 * curvature.diagonal() - (4 * curvature[-1]) ** 2, 0)) + 1e-3
            penalty = settings.penalty * spread ** 2
            penalty[-1] = 1e-12
        loss = sums[-1, 0] + penalty @ weights ** 2 / 2
        if loss > least:  # too far
            step = step / 2
            weights = before - step
            continue
        slope = sums[-2] + penalty * weights
        step = np.linalg.solve(curvature + np.diag(penalty), slope)
        least, before, weights = loss, weights, weights - step
        if slope @ step / 2 < settings.tolerance:
            break
    return weights[:-1], float(weights[-1])


def _scores(weights: np.ndarray, bias: float):
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [np.zeros(0)]
            for cut in textbytes.slices(column):
                odds = shape_features(cut, len(weights)) @ weights + bias
                odds[cut.ends == cut.starts] = 0.0  # nothing to judge
                parts.append(1 / (1 + np.exp(np.clip(odds, -50, 50))))
            yield pa.array(np.concatenate(parts))
    return run


@dataclass(frozen=True)
class QualityModel:
    """A fitted scorer, with what each labeller was found to be worth."""

    weights: np.ndarray
    bias: float
    accuracies: dict[str, tuple[float, float]]

    def score(self, text: Column) -> Column:
        """P(good) of a text column; 0.5 for NULL and empty texts."""
        return F.arrow_udf(_scores(self.weights, self.bias), "double")(text)


def train(docs: DataFrame, settings: ClassifierSettings = ClassifierSettings(), text_col: str = "text") -> QualityModel:
    """Fit a model on the votes of all documents and on all distinct texts.

    The votes are reduced to counts per pattern, at most 3 to the number of labellers. The scorer is fitted on
    each text once, so one that is repeated very often weighs no more than any other. An empty table gives a
    model that scores everything 0.5.
    """
    examples = _examples(docs, settings, text_col)
    patterns = examples.groupBy("key").agg(F.sum("copies").alias("copies"), F.count("*").alias("texts")).orderBy("key").toPandas()
    if patterns.empty:
        return QualityModel(np.zeros(settings.buckets), 0.0, {})
    cast = np.array([[int(v) for v in p.split(",")] for p in patterns["key"]])
    bad, right = posteriors(cast, patterns["copies"].to_numpy(dtype=float))
    texts = patterns["texts"].to_numpy(dtype=float)
    weights, bias = fit(examples, dict(zip(patterns["key"], bad.tolist(), strict=True)), (texts @ (1 - bad), texts @ bad), settings)
    return QualityModel(weights, bias, dict(zip(settings.labellers, map(tuple, right.T), strict=True)))


def classify(docs: DataFrame, settings: ClassifierSettings = ClassifierSettings(), id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """``(doc_id, score, kept)`` per row: the probability of good text, and whether it reaches the threshold.

    NULL and empty texts score 0.5 and are kept: this model has nothing against them, nor against texts of
    white space only, which score by the bias alone. Repeated rows get equal scores. Other columns are ignored.
    """
    model = train(docs, settings, text_col)
    scored = docs.select(F.col(id_col).alias("doc_id"), model.score(F.col(text_col).cast("string")).alias("score"))
    return scored.withColumn("kept", F.col("score") >= settings.threshold)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return classify(spark.read.parquet(f"{folder}/documents.parquet"))
