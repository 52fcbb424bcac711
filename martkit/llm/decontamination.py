"""Benchmark items hidden in documents, by size-partitioned MinHash containment search.

An item is a few dozen words and a document may have twenty thousand, so their Jaccard similarity says
nothing. What counts is containment: the share of the item's shingles that the document has. Each item
is sketched by its smallest shingle hashes, a uniform sample of its shingles, and the share of that
sample found in a document estimates containment. Items are partitioned by size: small ones are
sketched whole and larger ones by a fixed number of hashes, each partition with the fewest hits that
keep the chance of missing a contained item small. Candidates are then confirmed on all shingles.

Everything runs in DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import comb

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.joins import fits_broadcast


@dataclass(frozen=True)
class ContainmentSettings:
    """``containment`` is the least share, in percent, of an item's shingles that a match has.

    ``sketch_sizes`` are the sketch sizes of the size partitions: an item belongs to the first one
    that holds all its shingles, or else to the last.
    """

    shingle_words: int = 5
    containment: int = 80
    sketch_sizes: tuple[int, ...] = (8, 16, 24)
    miss_probability: float = 1e-6
    max_broadcast_rows: int = 200_000


def least_hits(sketch: int, shingles: int, containment: int, miss: float) -> int:
    """Fewest sketch hashes that a contained item shows with probability ``1 - miss`` or more.

    The sketch is a random sample without replacement of the item's shingles, so the hits follow a
    hypergeometric distribution.
    """
    present = -(-containment * shingles // 100)
    tail = 0.0
    for hits in range(sketch + 1):
        tail += comb(present, hits) * comb(shingles - present, sketch - hits) / comb(shingles, sketch)
        if tail > miss:
            return max(hits, 1)
    return sketch


def shingle_hashes(text: Column, width: int) -> Column:
    """Hashes of all runs of ``width`` words; none for shorter texts.

    Words are runs of letters and digits in lower case, so punctuation and line breaks do not hide a copy.
    """
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    # Each word is hashed once; a shingle combines the hashes of its words.
    hashed = F.transform(words, lambda w: F.xxhash64(w))

    def runs(own: Column) -> Column:
        starts = F.slice(own, F.lit(1), F.greatest(F.size(own) - (width - 1), F.lit(0)))
        return F.transform(starts, lambda w, i: F.xxhash64(w, *(F.get(own, i + k) for k in range(1, width))))
    # As a lambda's argument the word hashes are computed once per text, not once per shingle.
    return F.get(F.transform(F.array(hashed), runs), F.lit(0))


def item_sketches(items: DataFrame, settings: ContainmentSettings) -> DataFrame:
    """``(item_id, shingles, hashes, sketch, least_hits)`` of every item long enough to have a shingle."""
    sets = (items.withColumn("hashes", F.array_distinct(shingle_hashes(F.col("text"), settings.shingle_words)))
            .withColumn("shingles", F.size("hashes")).where("shingles > 0"))
    largest = settings.sketch_sizes[-1]
    size = F.lit(largest)
    for bound in reversed(settings.sketch_sizes[:-1]):
        size = F.when(F.col("shingles") <= bound, bound).otherwise(size)
    size = F.least(size, F.col("shingles"))
    # Beyond the largest sketch the number of hits needed settles, so one value serves all longer items.
    known = [least_hits(min(n, largest), n, settings.containment, settings.miss_probability) for n in range(1, 20 * largest)]
    needed = F.element_at(F.lit(known), F.least(F.col("shingles"), F.lit(len(known))))
    return sets.select("item_id", "shingles", "hashes", F.slice(F.array_sort("hashes"), F.lit(1), size).alias("sketch"),
                       needed.alias("least_hits"))


def contained_items(docs: DataFrame, items: DataFrame, settings: ContainmentSettings = ContainmentSettings(),
                    id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                    item_text_col: str = "text") -> DataFrame:
    """``(doc_id, item_id, containment)`` for every item that a document contains.

    ``containment`` is the share of the item's distinct shingles found anywhere in the document.
    Items with fewer words than a shingle are too short to identify a passage and match nothing, and
    neither do NULL or empty texts. Rows without an id are not reported. Repeated documents and
    repeated items give one row per pair of ids. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).where("doc_id IS NOT NULL")
    sketches = item_sketches(items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text"))
                             .where("item_id IS NOT NULL"), settings)
    probes = sketches.select("item_id", "least_hits", F.explode("sketch").alias("hash"))
    small = fits_broadcast(probes, settings.max_broadcast_rows)
    hits = (texts.select("doc_id", F.explode(shingle_hashes(F.col("text"), settings.shingle_words)).alias("hash"))
            .join(F.broadcast(probes) if small else probes, "hash"))
    candidates = (hits.groupBy("doc_id", "item_id", "least_hits").agg(F.count_distinct("hash").alias("found"))
                  .where("found >= least_hits").select("doc_id", "item_id").distinct())
    # One row per document again, so that its shingles are made once for all its candidate items.
    listed = candidates.join(F.broadcast(sketches) if small else sketches, "item_id").groupBy("doc_id").agg(
        F.collect_list(F.struct("item_id", "shingles", "hashes")).alias("items"))
    full = (listed.join(texts.hint("merge"), "doc_id")
            .withColumn("own", F.array_distinct(shingle_hashes(F.col("text"), settings.shingle_words)))
            .select("doc_id", "own", F.explode("items").alias("item")))
    share = F.size(F.array_intersect("own", "item.hashes")) / F.col("item.shingles")
    return (full.select("doc_id", "item.item_id", share.alias("containment"))
            .where(F.col("containment") * 100 >= settings.containment)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return contained_items(spark.read.parquet(f"{folder}/documents.parquet"),
                           spark.read.parquet(f"{folder}/benchmark.parquet"))
