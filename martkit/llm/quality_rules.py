"""Quality rules whose thresholds follow each language and source.

Fixed cutoffs suit one kind of text and fail another. Here every ratio is summarised by a mergeable quantile
sketch per (language, source), and the threshold of a group lies where its own values break apart: in the widest
gap between neighbouring quantiles above the median. A group whose values run on without such a gap
has no threshold. The smaller a group, the more its quantiles lean on those of its language.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.staging import staged
from martkit.llm.text_stats import text_stats


#: What is counted in a text, and out of how many.
RATIOS: dict[str, tuple[str, str]] = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclaims_per_word": ("n_exclaims", "n_words"),
    "capital_share": ("n_capitals", "n_letters"),
    "echo_share": ("n_echoes", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "chars_per_word": ("word_chars", "n_words"),
}


@dataclass(frozen=True)
class RuleSettings:
    """A gap separates when the values above it are at least ``apart`` times those below it.

    ``steps`` quantiles are compared. In a group of ``lean`` documents, its own quantiles and those of its language
    weigh the same.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    apart: float = 2.5
    steps: int = 200
    lean: int = 200


def _level(name: str) -> Column:
    """Logarithm of a ratio. One is added to both counts, so a single mark in a short text does not stand out."""
    count, total = RATIOS[name]
    return F.log((F.col(count) + 1) / (F.col(total) + 1))


def _break(levels: Column, apart: float) -> Column:
    """Middle of the widest gap between neighbouring ``levels``; NULL if it is too narrow to separate anything."""
    gaps = F.transform(F.sequence(F.lit(1), F.size(levels) - 1), lambda k: F.struct(
        (F.get(levels, k) - F.get(levels, k - 1)).alias("width"), ((F.get(levels, k) + F.get(levels, k - 1)) / 2).alias("middle")))
    widest = F.array_max(gaps)
    return F.when(widest["width"] >= math.log(apart), widest["middle"])


def thresholds(stats: DataFrame, settings: RuleSettings = RuleSettings()) -> DataFrame:
    """``(lang, source, max_<ratio>...)`` for every group of ``stats``, as levels; NULL where nothing stands apart."""
    groups = staged(stats.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(_level(name)).alias(name) for name in RATIOS)), "quality-sketches")
    ranks = F.array(*(F.lit(0.5 + k / settings.steps / 2) for k in range(settings.steps + 1)))

    def quantiles(name: str) -> Column:
        return F.kll_sketch_get_quantile_double(name, ranks)

    langs = groups.groupBy(F.col("lang").alias("lang_key")).agg(*(F.kll_merge_agg_double(c).alias(c) for c in RATIOS))
    langs = langs.select("lang_key", *(quantiles(c).alias(f"{c}_lang") for c in RATIOS))
    own = groups.select("lang", "source", (F.col("n") / (F.col("n") + settings.lean)).alias("weight"), *(quantiles(c).alias(c) for c in RATIOS))
    joined = own.join(langs, F.col("lang").eqNullSafe(F.col("lang_key")))
    weight = F.col("weight")
    for name in RATIOS:
        joined = joined.withColumn(name, F.zip_with(name, f"{name}_lang", lambda a, b: weight * a + (1 - weight) * b))
    return joined.select("lang", "source", *(_break(F.col(c), settings.apart).alias(f"max_{c}") for c in RATIOS))


def apply_rules(docs: DataFrame, settings: RuleSettings = RuleSettings(), id_col: str = "doc_id",
                text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``failed_rules`` and ``kept``.

    ``base_failed`` marks fewer than ``min_words`` words, or more than ``max_repeat_percent`` percent
    of words in repeated eight-word windows. ``failed_rules`` names the ratios beyond the group's
    threshold. A NULL or blank text has no words and fails the base rule. NULL languages and sources
    are groups of their own. Repeated rows each get a row; other columns are ignored.
    """
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                        F.col(lang_col).cast("string").alias("lang"), F.col(source_col).cast("string").alias("source"))
    stats = staged(text_stats(named, ("doc_id", "lang", "source")), "quality-stats")
    words = F.col("n_words")
    failed = (words < settings.min_words) | (100 * F.col("n_repeat_words") > settings.max_repeat_percent * words)
    # Only texts that pass the base rule say what is normal for their group.
    limits = thresholds(stats.where(~failed), settings).withColumnsRenamed({"lang": "lang_key", "source": "source_key"})
    rules = F.filter(F.array(*(F.when(_level(name) > F.col(f"max_{name}"), F.lit(name)) for name in RATIOS)),
                     lambda name: name.isNotNull())
    same = F.col("lang").eqNullSafe(F.col("lang_key")) & F.col("source").eqNullSafe(F.col("source_key"))
    judged = stats.join(limits, same, "left").withColumn("base_failed", failed).withColumn("failed_rules", rules)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    return apply_rules(spark.read.parquet(f"{folder}/documents.parquet"))
