"""Exact top-k search by inner product for a large set of queries.

Vectors are dealt to cells around pivots, and every cell is cut into blocks of bounded size. Each block becomes a
cover tree, for candidates and for queries apart. A first round searches each query block in the
blocks of its own cell. That gives every cell of queries a score which all its queries reach with ``k``
candidates; the second round only visits cells that can still beat it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.llm.cover_tree import CoverTree, highest, search
from martkit.llm.staging import staged


@dataclass(frozen=True)
class SearchSettings:
    """``block`` is the usual number of vectors in a tree; ``cells`` bounds the pivots that the driver holds."""

    k: int = 10
    block: int = 4096
    cells: int = 256


def quantised(vector: Column, scale: int) -> Column:
    """Each component as floor(``scale`` * component); NULL for vectors that are NULL or hold NULL, NaN or infinity."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists as rows of a matrix; shorter ones end in zeros."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return out


def _placed(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Adds the nearest pivot as ``cell`` and the distance to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column(1), pivots.shape[1]).astype(float)
            square = (points**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * points @ pivots.T
            cell = square.argmin(1)
            away = np.linalg.norm(points - pivots[cell], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(away)],
                                             names=[*batch.schema.names, "cell", "away"])
    return vectors.mapInArrow(run, "id long, vector array<long>, asks boolean, draw double, cell long, away double")


def _trees(placed: DataFrame, width: int, settings: SearchSettings) -> DataFrame:
    """A cover tree for each block, as ``cell``, ``block``, ``n`` and ``tree``. Cells are cut at random."""
    def build(table: pa.Table) -> pa.Table:
        tree = CoverTree.build(table["id"].to_numpy(), _matrix(table["vector"].combine_chunks(), width))
        return pa.table({"cell": table["cell"][:1], "block": table["block"][:1], "n": [len(tree.ids)],
                         "tree": pa.array([tree.to_bytes()], pa.binary())})

    blocks = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / settings.block).alias("blocks"))
    cut = placed.join(F.broadcast(blocks), "cell").withColumn("block", F.floor(F.col("draw") * F.col("blocks")))
    return cut.select("cell", "block", "id", "vector").groupBy("cell", "block").applyInArrow(
        build, "cell long, block long, n long, tree binary")


def _searched(queries: DataFrame, candidates: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """``(cell, query_id, id, score)`` of the best candidates, for the trees of the cells in ``pairs``.

    ``pairs`` has a row for each cell of queries and cell of candidates to visit, at most the square of the number of cells,
    with the number of ``blocks`` of the latter and the ``least`` score that can still matter.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell, least, asking, asked in zip(*batch.columns, strict=True):
                tree = CoverTree.from_bytes(asking.as_py())
                row, found, scores = search(tree, CoverTree.from_bytes(asked.as_py()), k, least.as_py())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(row), cell.as_py())), pa.array(tree.ids[row]), pa.array(found), pa.array(scores)],
                    names=["cell", "query_id", "id", "score"])

    # Trees meet by block, not by cell, so a cell with many rows is searched by many tasks.
    visits = (queries.select(F.col("cell").alias("from_cell"), F.col("tree").alias("asking"))
              .join(F.broadcast(pairs), "from_cell").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    trees = candidates.select(F.col("cell").alias("to_cell"), "block", F.col("tree").alias("asked"))
    return (visits.join(trees, ["to_cell", "block"]).select("from_cell", "least", "asking", "asked")
            .mapInArrow(run, "cell long, query_id long, id long, score long"))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _extent(placed: DataFrame, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and covering radius of each cell."""
    rows, radius = np.zeros(cells, np.int64), np.zeros(cells)
    for r in placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("away").alias("radius")).collect():
        rows[r.cell], radius[r.cell] = r.n, r.radius
    return rows, radius


def top_k(vectors: DataFrame, settings: SearchSettings = SearchSettings()) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` rows with the highest inner product for each query.

    ``vectors`` has ``id`` (long), ``vector`` (array of long) and ``asks`` (whether the row is a query). Every row
    with another id than the query's is a candidate; equal scores go to the smaller id. Rows without id or
    vector take no part. A shorter vector counts as zero in what it lacks. Components must be small enough
    for products to fit in 64 bits. A repeated candidate can take several ranks; of a repeated query id
    the smallest vector asks. Without other rows a query has no result.
    """
    spark, k = vectors.sparkSession, settings.k
    rows = staged(vectors.where("id IS NOT NULL AND vector IS NOT NULL")
                  .select("id", "vector", "asks", F.rand(7).alias("draw")), "vectors")
    count, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    cells = min(settings.cells, max(1, -(-count // settings.block)))
    picked = rows.orderBy(F.xxhash64("id"), "id").limit(cells).select("vector").toArrow()["vector"].combine_chunks()
    pivots = np.unique(_matrix(picked, width), axis=0).astype(float) if count else np.zeros((1, width))
    placed = staged(_placed(rows, pivots), "vector-cells")
    asking = staged(placed.where("asks").groupBy("id").agg(F.min(F.struct("vector", "draw", "cell", "away")).alias("row"))
                    .select("id", "row.*"), "queries")
    candidates = staged(_trees(placed, width, settings), "candidate-trees")
    queries = staged(_trees(asking, width, settings), "query-trees")

    asked, query_radius = _extent(asking, len(pivots))
    held, radius = _extent(placed, len(pivots))
    least = np.full(len(pivots), -np.inf)

    def pairs(visit: np.ndarray) -> DataFrame:
        visit &= (asked > 0)[:, None] & (held > 0)
        return spark.createDataFrame([(int(a), int(b), -(-int(held[b]) // settings.block), float(least[a])) for a, b in np.argwhere(visit)],
                                     "from_cell long, to_cell long, blocks long, least double")

    own = pairs(np.eye(len(pivots), dtype=bool))
    near = staged(_ranked(_searched(queries, candidates, own, k), k), "own-cell-matches")
    # The worst k-th score of each cell's queries; none while one of them lacks k candidates.
    full = near.where(F.col("rank") == k).groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("kth")).collect()
    for r in full:
        if r.n == asked[r.cell]:
            least[r.cell] = r.kth
    far = pairs((highest(pivots, query_radius, pivots, radius) >= least[:, None]) & ~np.eye(len(pivots), dtype=bool))
    found = near.drop("rank").union(_searched(queries, candidates, far, k))
    return _ranked(found, k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most similar vectors for one in a hundred embeddings, by the inner product of 1024ths."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors = table.select(F.col("vec_id").cast("long").alias("id"), quantised(F.col("embedding"), 1024).alias("vector"),
                           (F.col("vec_id") % 100 == 0).alias("asks"))
    return top_k(vectors).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
