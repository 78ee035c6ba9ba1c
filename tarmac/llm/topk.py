"""Exact top-k search by inner product with ball trees.

The vectors lie in shards, and each shard's vectors are kept in a ball tree: a
node knows the centre and radius of its vectors, which bound the inner product
of a query with any of them. A query visits the nodes in falling order of that
bound and stops at the first bound below its kth best score. The kth score
found in one shard is shared with all others, so they start with a bound and
skip most of their nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.session import fresh_dir
from tarmac.sources.tables import read_table

LEAF_ROWS = 256
SHARD_ROWS = 16_384
QUERY_BLOCK = 8_192


def _split(points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Leaves of the tree: halve at the median along the axis between two
    far-apart points until a leaf is small. Equal points are halved as well."""
    stack = [rows]
    while stack:
        rows = stack.pop()
        if len(rows) <= LEAF_ROWS:
            yield rows
            continue
        own = points[rows]
        far = own[((own - own[0]) ** 2).sum(axis=1).argmax()]
        farther = own[((own - far) ** 2).sum(axis=1).argmax()]
        order = np.argpartition(own @ (farther - far), len(rows) // 2)
        stack += [rows[order[len(rows) // 2:]], rows[order[:len(rows) // 2]]]


class BallTree:
    """Leaves with their balls. Coordinates are whole numbers held as doubles,
    so inner products below 2**53 are exact."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.leaves = [(ids[r], points[r]) for r in _split(points, np.arange(len(ids)))]
        self.centres = np.array([p.mean(axis=0) for _, p in self.leaves])
        self.radii = np.array([np.sqrt(((p - c) ** 2).sum(axis=1).max())
                               for (_, p), c in zip(self.leaves, self.centres)])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int):
        """The k best rows for each query that score at least its ``floor``."""
        bounds = queries @ self.centres.T + np.sqrt((queries ** 2).sum(axis=1))[:, None] * self.radii
        # Rounding may not hide a row: a bound is taken a little higher.
        bounds += 1e-6 * np.abs(bounds) + 1e-6
        order = np.argsort(-bounds.max(axis=0), kind="stable")
        best = np.full((len(queries), k), -np.inf)
        best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        for leaf in order:
            ids, points = self.leaves[leaf]
            now = np.flatnonzero(bounds[:, leaf] >= np.maximum(floor, best[:, -1]))
            if not len(now):
                continue
            scores = queries[now] @ points.T
            scores[ids[None, :] == query_ids[now, None]] = -np.inf
            scores = np.concatenate((best[now], scores), axis=1)
            names = np.concatenate((best_ids[now], np.broadcast_to(ids, (len(now), len(ids)))), axis=1)
            top = np.lexsort((names, -scores), axis=1)[:, :k]
            best[now] = np.take_along_axis(scores, top, axis=1)
            best_ids[now] = np.take_along_axis(names, top, axis=1)
        return best, best_ids


def whole_vector(vector: Column, scale: int) -> Column:
    """Every component as floor(scale * x); null when the vector or a component
    is null or not finite."""
    x = F.transform(vector, lambda v: v.cast("double"))
    usable = F.forall(x, lambda v: F.coalesce((F.abs(v) < float("inf")) & ~F.isnan(v), F.lit(False)))
    return F.when(usable, F.transform(x, lambda v: F.floor(v * scale).cast("double")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lengths = np.diff(np.asarray(column.offsets))
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = np.asarray(column.flatten())
    return out


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Each query's k best rows of ``vectors`` by inner product, never itself.

    Both have ``id`` and ``vector`` (array of whole numbers as doubles); rows
    with a null in either take no part, and a shorter vector counts as zero
    where it ends. Ties go to the smaller id. Returns query_id, rank from 1,
    id and score; a query with fewer than k candidates gets them all. Queries
    are searched in blocks of fixed size, and each block passes over all shards.
    """
    spark = vectors.sparkSession
    folder = fresh_dir(spark, "top-k")
    rows = vectors.select("id", "vector").dropna()
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    asked = queries.select("id", "vector").dropna()
    most = asked.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    shards, width = max(1, -(-size["n"] // SHARD_ROWS)), max(size["width"] or 0, most["width"] or 0)
    schema = "query_id bigint, id bigint, score double"
    rows.repartition(max(shards, spark.sparkContext.defaultParallelism), F.xxhash64("id")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    blocks = max(1, -(-most["n"] // QUERY_BLOCK))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id", F.lit(7)), F.lit(blocks)))
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        # One block of queries has a fixed size, whatever the table holds.
        part = asked.where(F.col("block") == block).select("id", "vector").toArrow()
        names = np.asarray(part["id"]).astype(np.int64)
        points = _matrix(part["vector"].combine_chunks(), width) if len(names) else np.zeros((0, width))
        first = _first_scores(rows, names, points, k)
        found = found.union(rows.mapInArrow(_searcher(names, points, first, k, width), schema))
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _first_scores(rows: DataFrame, names: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    """A score that each query's kth best surely reaches, from one shard."""
    sample = rows.limit(LEAF_ROWS * 8).toArrow()
    if not len(names) or sample.num_rows <= k:
        return np.full(len(names), -np.inf)
    scores = points @ _matrix(sample["vector"].combine_chunks(), points.shape[1]).T
    scores[names[:, None] == np.asarray(sample["id"])[None, :]] = -np.inf
    return -np.partition(-scores, k - 1, axis=1)[:, k - 1]


def _searcher(names: np.ndarray, points: np.ndarray, floor: np.ndarray, k: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = floor.copy()
        for batch in batches:
            if not batch.num_rows or not len(names):
                continue
            tree = BallTree(np.asarray(batch.column(0)).astype(np.int64), _matrix(batch.column(1), width))
            for a in range(0, len(names), 1024):
                part = slice(a, a + 1024)
                best, ids = tree.search(names[part], points[part], known[part], k)
                known[part] = np.maximum(known[part], best[:, -1])
                keep = (best >= known[part, None]) & np.isfinite(best)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(names[part], keep.sum(axis=1))), pa.array(ids[keep]), pa.array(best[keep])],
                    names=["query_id", "id", "score"])
    return run


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best partners of every twentieth embedding among all others."""
    rows = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), whole_vector(F.col("embedding"), 64).alias("vector"))
    return top_k(rows, rows.where(F.col("id") % 20 == 0), 20).select(
        "query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("bigint").alias("score"))
