"""From raw documents to sharded training data, stage by stage.

Every stage takes the documents the stage before it kept, and its own decisions take effect: low
quality goes, one document of each near-duplicate group stays, documents holding benchmark passages
go, sources are sampled to their target shares, and what is left is placed on shards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import decontamination, mixing, near_duplicates, quality_classifier, sharding
from martkit.llm.staging import staged

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id is not in ``dropped``; rows without an id stay."""
    gone = dropped.select(F.col("doc_id").alias("__gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["__gone"], "left_anti")


def _one_row_per_id(docs: DataFrame) -> DataFrame:
    """One row of each id, the one with the smallest text, and one of each text among rows without an id.

    Only rows whose key occurs again are shuffled, and each task first reduces its own to one per key.
    """
    text = F.col("text").cast("string")
    key = F.struct("doc_id", F.when(F.col("doc_id").isNull(), F.coalesce(F.sha2(text, 256), F.lit(""))).alias("copy"))
    again = staged(docs.groupBy(key.alias("__again")).count().where("count > 1").select("__again"), "repeated-ids")
    keyed = docs.withColumn("__key", key)
    same = F.col("__key") == F.col("__again")
    first = (keyed.join(again, same, "left_semi").groupBy("__key")
             .agg(F.min_by(F.struct(*(F.col(f"`{c}`") for c in docs.columns)), F.struct(text)).alias("__row")))
    return keyed.join(again, same, "left_anti").drop("__key").union(first.select("__row.*"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep what the classifier, trained on these same documents, does not reject."""
    model = quality_classifier.train(docs)
    threshold = quality_classifier.ClassifierSettings().threshold
    return docs.where(model.score(F.col("text").cast("string")) >= threshold)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and one row per id."""
    groups = near_duplicates.near_duplicates(docs)
    return _without(_one_row_per_id(docs), groups.where("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that contains a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, decontamination.contained_items(docs, items))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to evened-out shares of source, language and topic."""
    return mixing.sampled(docs)


def place_on_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of each document."""
    return sharding.with_shard(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
