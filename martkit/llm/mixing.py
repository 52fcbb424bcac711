"""Sampling a corpus to target shares of tokens by source, language and topic.

Tokens are summed per (source, language, topic) cell. Iterative proportional fitting rakes the cells'
weights to the targets of each of the three marginals in turn until all hold. Divided by a common
scale, weights become probabilities; rare cells that would need more than 1 are kept whole. A document
stays when a hash of its id falls below the probability of its cell.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import textbytes
from martkit.llm.packed_counts import dense, packed, summed, unpacked
from martkit.llm.staging import staged

MARGINALS = ("source", "lang", "topic")
#: Factors of contradictory targets drift apart without end; the product of three stays a number.
FACTORS = (1e-100, 1e100)


@dataclass(frozen=True)
class MixtureSettings:
    """Targets are shares of tokens by value, for any of the three marginals.

    A marginal without stated targets is evened out: the target of a value is its own share to the
    power ``evenness`` (1 leaves the marginal as it is, 0 makes all values equal).

    Each target raises or lowers the tokens of its value by some ratio. The weight of a cell stays
    between the product of its lowering ratios and that of its raising ones, give or take a factor of
    ``leeway``, so targets that contradict each other cannot wipe out a cell.

    Cells too rare for their weight are kept whole. ``shortfall`` is the share of the sampled tokens
    that they may lack in all; a smaller one samples fewer documents. Up to ``max_cells`` cells are
    fitted in memory and broadcast; more are fitted and joined as distributed tables.

    ``topics`` are learned from all texts; words are told apart by one of ``topic_buckets`` hashes. Learning ends
    when no topic moves any more, or after ``topic_rounds`` passes.
    """

    targets: Mapping[str, Mapping[str | int | None, float]] = field(default_factory=dict)
    evenness: float = 0.85
    topics: int = 8
    topic_buckets: int = 512
    topic_rounds: int = 30
    rounds: int = 200
    tolerance: float = 1e-6
    leeway: float = 4.0
    shortfall: float = 0.01
    max_cells: int = 200_000
    seed: int = 17


@dataclass(frozen=True)
class TopicModel:
    """Topics as centres among weighted word counts, found in the corpus itself."""

    rarity: np.ndarray
    centres: np.ndarray

    def measure(self, texts: textbytes.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Words and nearest topic of each text; a text without longer words has topic 0."""
        tokens, counts = word_counts(texts, len(self.rarity))
        return tokens, (weighted(counts, self.rarity) @ self.centres.T).argmax(1)


def word_counts(texts: textbytes.Texts, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and how often its longer ones fall into each hash bucket."""
    found = textbytes.words(texts, separator=textbytes.NON_LETTER)
    long = found.ends - found.starts >= 5
    at = found.rows[long] * buckets + (found.hashes[long] % np.uint64(buckets)).astype(np.int64)
    return textbytes.words(texts).counts, np.bincount(at, minlength=len(texts) * buckets).reshape(len(texts), buckets)


def weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Unit vectors of damped counts times rarity."""
    vectors = np.sqrt(counts) * rarity
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def word_table(docs: DataFrame, settings: MixtureSettings, text_col: str = "text") -> DataFrame:
    """``(key, buckets, parts)``: buckets and counts of the longer words of every text that has some, each text once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in textbytes.slices(batch.column(0)):
                _, counts = word_counts(texts, settings.topic_buckets)
                rows, buckets = np.nonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(texts.first_row, len(texts)), packed(rows, buckets, len(texts)),
                     packed(rows, counts[rows, buckets], len(texts))], names=["key", "buckets", "parts"])

    text = F.col(text_col).cast("string")
    words = docs.select(text.alias("text"), F.xxhash64(text).alias("key")).mapInArrow(run, "key long, buckets binary, parts binary")
    return staged(words.where(F.length("buckets") > 0).distinct(), "mixture-words")


def unit_vectors(words: DataFrame, rarity: np.ndarray) -> DataFrame:
    """A word table with weights for counts, so that each text is a vector of the same length.

    Weights are whole numbers; their sums do not depend on how tasks share the texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, row, bucket, count in unpacked(batches):
            weight = np.sqrt(count) * rarity[bucket]
            length = np.maximum(np.sqrt(np.bincount(row, weight * weight, len(keys))), 1e-12)
            yield pa.RecordBatch.from_arrays([keys, packed(row, bucket, len(keys)),
                                              packed(row, np.rint(weight / length[row] * (1 << 20)), len(keys))], names=["key", "buckets", "parts"])
    return staged(words.mapInArrow(run, words.schema), "mixture-vectors")


def _directions(sums: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(sums, axis=1, keepdims=True)
    return np.where(lengths > 0, sums / np.maximum(lengths, 1), otherwise)


def _moved(vectors: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Mean directions of the texts nearest to each centre; a centre without any stays."""
    def by_centre(*part: np.ndarray) -> np.ndarray:
        own = dense(*part, centres.shape[1])
        return np.eye(len(centres))[(own @ centres.T).argmax(1)].T @ own
    return _directions(summed(vectors, centres.shape, by_centre), centres)


def _least_like(vectors: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Direction of the text that is least like any of ``centres``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, *words in unpacked(batches):
            own = dense(keys, *words, centres.shape[1])
            likeness = (own @ centres.T).max(1)
            least = np.lexsort((keys, likeness))[0]
            yield pa.RecordBatch.from_arrays([pa.array(likeness[[least]]), keys.slice(least, 1), pa.array([own[least].tobytes()])],
                                             names=["likeness", "key", "vector"])

    found = vectors.mapInArrow(run, "likeness double, key long, vector binary").orderBy("likeness", "key").first()
    return _directions(np.frombuffer(found["vector"])[None], centres[:1])


def learn_topics(docs: DataFrame, settings: MixtureSettings, text_col: str = "text") -> TopicModel:
    """Cluster all texts by direction, however many there are.

    The first centre is the first text by hash, each further one the text least like those before.
    """
    words, one = word_table(docs, settings, text_col), (1, settings.topic_buckets)
    texts_with = summed(words, one, lambda keys, row, bucket, count: np.bincount(bucket, minlength=one[1])[None])[0]
    rarity = np.log((1 + words.count()) / (1 + texts_with))
    if not texts_with.any():
        return TopicModel(rarity, np.zeros(one))
    vectors = unit_vectors(words, rarity)
    _, _, buckets, weights = next(unpacked(iter(vectors.orderBy("key").limit(1).toArrow().to_batches())))
    centres = np.zeros(one)
    centres[0, buckets] = weights
    centres = _directions(centres, centres)
    for _ in range(settings.topics - 1):
        centres = np.concatenate((centres, _least_like(vectors, centres)))
    for _ in range(settings.topic_rounds):
        before, centres = centres, _moved(vectors, centres)
        if np.allclose(centres, before):
            break
    return TopicModel(rarity, centres)


def _measure(model: TopicModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in textbytes.slices(batch.column(0)):
                own = batch.slice(texts.first_row, len(texts))
                tokens, topic = model.measure(texts)
                yield pa.RecordBatch.from_arrays(
                    [*own.columns[1:], pa.array(tokens.astype(np.int64)), pa.array(topic.astype(np.int32))],
                    names=[*own.schema.names[1:], "__tokens", "__topic"])
    return run


def rake(cells: pd.DataFrame, settings: MixtureSettings) -> np.ndarray:
    """Weight of each cell so that weighted ``tokens`` meet the targets of every marginal.

    Values without a stated target share what the stated ones leave over, in proportion to their
    tokens. A cell has weight 0 only without tokens or with a target of 0. If targets contradict each
    other, the evened-out marginals give way to the stated ones, and cells stay within their range of weights.
    """
    tokens = cells["tokens"].to_numpy(dtype=float)
    total = tokens.sum()
    low, high = (tokens > 0) / settings.leeway, (tokens > 0) * settings.leeway
    if not total:
        return low
    plans, stated_plans = [], []
    for name in MARGINALS:
        codes, values = pd.factorize(cells[name], use_na_sentinel=False)
        have = np.bincount(codes, tokens) / total
        stated = settings.targets.get(name)
        if stated is None:
            want = np.where(have > 0, have, 1) ** settings.evenness * (have > 0)
        else:
            known = np.array([stated.get(None if pd.isna(v) else v, np.nan) for v in values], dtype=float)
            rest = have * np.isnan(known)
            left = max(0.0, 1 - np.nansum(known))
            want = np.where(np.isnan(known), rest * left / max(rest.sum(), 1e-300), known) * (have > 0)
            stated_plans.append(len(plans))
        if not want.sum():
            raise ValueError(f"no tokens match the targets for {name}")
        want = want / want.sum()
        ratio = np.divide(want, have, out=np.zeros_like(want), where=have > 0)[codes]
        low, high = low * np.minimum(ratio, 1), high * np.maximum(ratio, 1) * (ratio > 0)
        plans.append((codes, want * total))
    factors = [np.ones(len(want)) for _, want in plans]

    def weights() -> np.ndarray:
        return np.clip(np.prod([f[codes] for f, (codes, _) in zip(factors, plans, strict=True)], axis=0), low, high)

    for turn in (range(len(plans)), stated_plans):
        seen = [np.ones(len(want)) for _, want in plans]
        for _ in range(settings.rounds):
            moved = 0.0
            for i in turn:
                codes, want = plans[i]
                have = np.bincount(codes, weights() * tokens)
                some = have > 0
                factors[i][some] = np.clip(factors[i][some] * want[some] / have[some], *FACTORS)
                moved = max(moved, np.abs(have[some] / seen[i][some] - 1).max(initial=0))
                seen[i] = np.where(some, have, 1)
            if moved < settings.tolerance:
                break
    return weights()


def scale(weights: np.ndarray, tokens: np.ndarray, shortfall: float) -> float:
    """Smallest weight to keep whole, so that cells above it lack at most ``shortfall`` of all weighted tokens."""
    order = np.argsort(-weights)
    tokens, weighted = tokens[order], (weights * tokens)[order]
    some = tokens > 0
    if not weighted.any():
        return 1.0
    return float(((np.cumsum(weighted[some]) - shortfall * weighted.sum()) / np.cumsum(tokens[some])).max())


def _measured(docs: DataFrame, model: TopicModel, settings: MixtureSettings, id_col: str, text_col: str, source_col: str,
              lang_col: str, carried: list[str]) -> DataFrame:
    """Source, language, topic, tokens and sampling chance of every row.

    Its ``carried`` columns are numbered ``__carried0`` and so on, as their own names may be any.
    """
    chance = F.pmod(F.xxhash64(F.coalesce(F.col(id_col).cast("string"), F.col(text_col).cast("string")),
                               F.lit(settings.seed)), F.lit(1 << 40)) / float(1 << 40)
    rows = docs.select(F.col(text_col).cast("string").alias("__text"), *(F.col(f"`{c}`").alias(f"__carried{k}") for k, c in enumerate(carried)),
                       F.col(source_col).cast("string").alias("__source"), F.col(lang_col).cast("string").alias("__lang"),
                       chance.alias("__chance"))
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:]]
    return rows.mapInArrow(_measure(model), ", ".join([*kinds, "__tokens long", "__topic int"]))


def _marginal(cells: DataFrame, name: str, total: float, settings: MixtureSettings) -> DataFrame:
    """Target, ratio to the target and starting factor of each value of a marginal."""
    shares = cells.groupBy(name).agg((F.sum("tokens") / total).alias("have"))
    stated = settings.targets.get(name)
    if stated is None:
        wanted = shares.withColumn("want", F.when(F.col("have") > 0, F.pow("have", F.lit(settings.evenness))).otherwise(0.0))
    else:
        kind = cells.schema[name].dataType.simpleString()
        known = cells.sparkSession.createDataFrame([(v, float(t)) for v, t in stated.items()], f"value {kind}, known double")
        shares = staged(shares.join(F.broadcast(known), F.col(name).eqNullSafe(F.col("value")), "left"), "mixture-shares")
        told, rest = shares.agg(F.sum("known"), F.sum(F.when(F.col("known").isNull(), F.col("have")))).first()
        left = max(0.0, 1 - (told or 0.0)) / max(rest or 0.0, 1e-300)
        wanted = shares.withColumn("want", F.when(F.col("have") > 0, F.coalesce("known", F.col("have") * left)).otherwise(0.0))
    wanted = staged(wanted.select(name, "have", "want"), "mixture-targets")
    whole = wanted.agg(F.sum("want")).first()[0]
    if not whole:
        raise ValueError(f"no tokens match the targets for {name}")
    want = F.col("want") / whole
    return wanted.select(F.col(name).alias(f"{name}_value"), (want * total).alias(f"{name}_want"),
                         F.when(F.col("have") > 0, want / F.col("have")).otherwise(0.0).alias(f"{name}_ratio"),
                         F.lit(1.0).alias(f"{name}_factor"), F.lit(1.0).alias(f"{name}_seen"), F.lit(0.0).alias(f"{name}_moved"))


def _raked(cells: DataFrame, settings: MixtureSettings) -> DataFrame:
    """``cells`` with the ``weight`` that ``rake`` gives them, fitted by grouped sums and joins.

    Only the factors of the marginals' values change from step to step, and only they are written.
    """
    total = float(cells.agg(F.sum("tokens")).first()[0] or 0)
    if not total:
        return cells.withColumn("weight", F.lit(0.0))
    marginals = {name: staged(_marginal(cells, name, total, settings), "mixture-factors") for name in MARGINALS}

    def weighted() -> DataFrame:
        rows = cells
        for name, values in marginals.items():
            rows = rows.join(values, F.col(name).eqNullSafe(F.col(f"{name}_value")))
        some, low, high, factor = F.col("tokens") > 0, F.lit(1 / settings.leeway), F.lit(settings.leeway), F.lit(1.0)
        for name in MARGINALS:
            ratio = F.col(f"{name}_ratio")
            some, factor = some & (ratio > 0), factor * F.col(f"{name}_factor")
            low, high = low * F.least(ratio, F.lit(1.0)), high * F.greatest(ratio, F.lit(1.0))
        weight = F.when(some, F.least(F.greatest(factor, low), high)).otherwise(0.0)
        return rows.select(*cells.columns, weight.alias("weight"))

    for turn in (MARGINALS, [name for name in MARGINALS if settings.targets.get(name) is not None]):
        for _ in range(settings.rounds if turn else 0):
            moved = 0.0
            for name in turn:
                value, want, ratio, factor, seen = (F.col(f"{name}_{c}") for c in ("value", "want", "ratio", "factor", "seen"))
                sums = weighted().groupBy(F.col(name).alias("__value")).agg(F.sum(F.col("weight") * F.col("tokens")).alias("__have"))
                have, some = F.col("__have"), F.col("__have") > 0
                scaled = F.least(F.greatest(factor * want / have, F.lit(FACTORS[0])), F.lit(FACTORS[1]))
                marginals[name] = staged(marginals[name].join(sums, value.eqNullSafe(F.col("__value"))).select(
                    value, want, ratio, F.when(some, scaled).otherwise(factor).alias(f"{name}_factor"),
                    F.when(some, have).otherwise(1.0).alias(f"{name}_seen"),
                    F.when(some, F.abs(have / seen - 1)).otherwise(0.0).alias(f"{name}_moved")), "mixture-factors")
                moved = max(moved, marginals[name].agg(F.max(f"{name}_moved")).first()[0])
            if moved < settings.tolerance:
                break
    return weighted()


def _cells(measured: DataFrame, settings: MixtureSettings) -> tuple[DataFrame, bool]:
    """``(source, lang, topic, tokens, probability, shortfall)`` per cell, and whether that is a small table."""
    table = staged(measured.groupBy(*(F.col(f"__{c}").alias(c) for c in MARGINALS))
                   .agg(F.sum("__tokens").alias("tokens")), "mixture-cells")
    cells = table.limit(settings.max_cells + 1).toPandas()
    if len(cells) > settings.max_cells:
        raked = staged(_raked(table, settings), "mixture-weights")
        # Weights that agree to a thousandth count as one for the scale.
        alike = (raked.where("weight > 0").groupBy(F.round(F.log("weight"), 3).alias("log"))
                 .agg(F.sum("tokens").alias("tokens"), F.sum(F.col("weight") * F.col("tokens")).alias("weighted")).toPandas())
        tokens = alike["tokens"].to_numpy(dtype=float)
        wanted = F.col("weight") / scale(alike["weighted"].to_numpy(dtype=float) / tokens, tokens, settings.shortfall)
        return raked.select(*MARGINALS, "tokens", F.least(wanted, F.lit(1.0)).alias("probability"),
                            (1 - 1 / F.greatest(wanted, F.lit(1.0))).alias("shortfall")), False
    weights = rake(cells, settings)
    wanted = weights / scale(weights, cells["tokens"].to_numpy(dtype=float), settings.shortfall)
    keys = cells[[*MARGINALS, "tokens"]].astype(object).itertuples(index=False)
    return measured.sparkSession.createDataFrame(
        [(*(None if pd.isna(v) else v for v in key), float(min(w, 1)), float(1 - 1 / max(w, 1)))
         for key, w in zip(keys, wanted, strict=True)],
        "source string, lang string, topic int, tokens long, probability double, shortfall double"), True


def cell_plan(docs: DataFrame, settings: MixtureSettings = MixtureSettings(), id_col: str = "doc_id",
              text_col: str = "text", source_col: str = "source", lang_col: str = "lang") -> DataFrame:
    """``(source, lang, topic, tokens, probability, shortfall)`` per cell of ``docs``.

    ``shortfall`` is the share of its target that a cell lacks although all its documents are kept.
    """
    model = learn_topics(docs, settings, text_col)
    return _cells(_measured(docs, model, settings, id_col, text_col, source_col, lang_col, []), settings)[0]


def _with_probability(docs: DataFrame, settings: MixtureSettings, carried: list[str],
                      columns: tuple[str, str, str, str]) -> DataFrame:
    model = learn_topics(docs, settings, columns[1])
    cells, small = _cells(_measured(docs, model, settings, *columns, []), settings)
    plan = cells.select(*(F.col(c).alias(f"__{c}_key") for c in MARGINALS), F.col("probability").alias("__probability"))
    measured = _measured(docs, model, settings, *columns, carried)
    same = [F.col(f"__{c}").eqNullSafe(F.col(f"__{c}_key")) for c in MARGINALS]
    kept = (F.col("__tokens") > 0) & (F.col("__chance") < F.col("__probability"))
    return measured.join(F.broadcast(plan) if small else plan, same[0] & same[1] & same[2], "left").withColumn("__kept", kept)


def sampling_plan(docs: DataFrame, settings: MixtureSettings = MixtureSettings(), id_col: str = "doc_id",
                  text_col: str = "text", source_col: str = "source", lang_col: str = "lang") -> DataFrame:
    """``(doc_id, source, lang, topic, tokens, probability, kept)`` for every row of ``docs``.

    A NULL source or language is a value of its own. A document without words costs no tokens and is
    never sampled. Rows with equal ids meet the same chance; rows without an id are decided by
    their text. Other columns are ignored.
    """
    rows = _with_probability(docs, settings, [id_col], (id_col, text_col, source_col, lang_col))
    return rows.select(F.col("__carried0").alias("doc_id"),
                       *(F.col(f"__{c}").alias(c) for c in (*MARGINALS, "tokens", "probability", "kept")))


def sampled(docs: DataFrame, settings: MixtureSettings = MixtureSettings(), id_col: str = "doc_id",
            text_col: str = "text", source_col: str = "source", lang_col: str = "lang") -> DataFrame:
    """The sampled rows of ``docs`` with all their columns."""
    rows = _with_probability(docs, settings, docs.columns, (id_col, text_col, source_col, lang_col))
    return rows.where("__kept").select(*(F.col(f"__carried{k}").alias(c) for k, c in enumerate(docs.columns)))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling decision of every document."""
    return sampling_plan(spark.read.parquet(f"{folder}/documents.parquet"))
