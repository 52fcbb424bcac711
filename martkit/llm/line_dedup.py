"""Repeated runs of lines across a corpus, found in a suffix array and deleted after their first copy.

The corpus is a sequence of line ids. Prefix doubling sorts its suffixes: after round k every suffix has a
rank by its first 2**k lines, and ranks of the next round come from sorting pairs of ranks. Suffixes of
equal rank form an interval whose longest common prefix is 2**k lines or more; all but the first of them
in corpus order are later copies. Suffixes whose start is unique drop out, so rounds shrink fast.

Everything runs in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.llm.staging import staged

#: A stretch of repeated lines stays if it has fewer characters than this.
MIN_CHARS = 40

_NO_ID = -(2**63)


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with a key per distinct document: its id (NULL sorts first) and a hash of its text."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("doc"),
                       F.xxhash64(text).alias("version"), text.alias("text"))


def _ranked(starts: DataFrame, by: list[str]) -> DataFrame:
    """Rank suffixes by the columns ``by``, keep those that share theirs, and mark the first of each rank.

    The ranks number the sorted distinct values, so they keep their order. A value shared by very many
    suffixes is one row here: it is counted on the map side before anything is sorted.
    """
    shared = (starts.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "version", "pos")).alias("first"))
              .where("n > 1").orderBy(*by).select(*by, F.monotonically_increasing_id().alias("rank"), "first"))
    first = F.struct("doc", "version", "pos") == F.col("first")
    return staged(starts.join(shared, by).select("doc", "version", "pos", "rank", (~first).alias("later")), "suffixes")


def repeated_runs(lines: DataFrame) -> DataFrame:
    """``(doc, version, start, stop)``: stretches of lines that are copies of earlier ones.

    ``lines`` has doc, version, pos and line (any id). A suffix that shares its first 2**k lines with
    an earlier one covers these lines. The covers of all starts add up to exactly the maximal repeated
    runs, and runs that share a line are one stretch.
    """
    suffixes = _ranked(lines, ["line"])
    covers, length = [], 1
    while True:
        later = suffixes.where("later").select("doc", "version", F.col("pos").alias("start"),
                                               (F.col("pos") + length).alias("stop"))
        covers.append(later)
        if suffixes.isEmpty():
            break
        second = suffixes.select("doc", "version", (F.col("pos") - length).alias("pos"), F.col("rank").alias("next_rank"))
        pairs = suffixes.select("doc", "version", "pos", "rank").join(second, ["doc", "version", "pos"])
        suffixes = _ranked(pairs.withColumnRenamed("rank", "own_rank"), ["own_rank", "next_rank"])
        length *= 2
    found = covers[0]
    for more in covers[1:]:
        found = found.union(more)
    longest = found.groupBy("doc", "version", "start").agg(F.max("stop").alias("stop"))
    # One document's lines at a time: a new stretch begins where no earlier cover reaches.
    order = Window.partitionBy("doc", "version").orderBy("start")
    reach = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.coalesce(reach, F.lit(-1)) > F.col("start"), 0).otherwise(1)
    return (longest.withColumn("opens", opens).withColumn("stretch", F.sum("opens").over(order))
            .groupBy("doc", "version", "stretch").agg(F.min("start").alias("start"), F.max("stop").alias("stop")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``(doc_id, n_lines, n_removed, text)`` per row: the text without later copies of repeated line runs.

    Lines are split at newlines and compared whole. Corpus order is by id, then text, then line, so the copy in
    the smallest id stays; repeats inside one text count too. A stretch shorter than ``min_chars``
    characters stays, since short lines recur by chance. NULL reads as an empty text, which is one
    empty line. Rows that repeat both id and text are treated as one document and come out alike.
    Other columns are ignored.
    """
    keyed = _keyed(docs, id_col, text_col)
    lines = (keyed.select("doc", "version", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
             .select("doc", "version", "pos", F.xxhash64("line").alias("line")).distinct())
    runs = (repeated_runs(lines).groupBy("doc", "version")
            .agg(F.collect_list(F.struct("start", "stop")).alias("runs")))
    joined = keyed.hint("merge").join(runs, ["doc", "version"], "left").select(
        "doc_id", F.split("text", "\n").alias("lines"), F.coalesce("runs", F.array()).alias("runs"))

    def removed(own, runs):
        def chars(run):
            return F.length(F.array_join(F.slice(own, run["start"] + 1, run["stop"] - run["start"]), ""))
        return F.filter(runs, lambda run: chars(run) >= min_chars)
    # As lambda arguments, the lines and the chosen runs are computed once per text.
    chosen = joined.select("doc_id", "lines", removed(F.col("lines"), F.col("runs")).alias("runs"))
    kept = F.get(F.transform(F.array(F.struct("lines", "runs")), lambda x: F.filter(
        x["lines"], lambda line, i: ~F.exists(x["runs"], lambda run: (run["start"] <= i) & (i < run["stop"])))), F.lit(0))
    return (chosen.select("doc_id", F.size("lines").alias("n_lines"), kept.alias("kept"))
            .select("doc_id", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_removed"),
                    F.array_join("kept", "\n").alias("text")))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its later copies of repeated line runs."""
    return drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
