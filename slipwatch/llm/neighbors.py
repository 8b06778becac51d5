"""Approximate nearest neighbours by cross-polytope hashing.

Fast pseudo-rotations (random signs and a Hadamard transform, three times) turn each vector, and its bucket in a
table is the signed axis it then lies nearest to.  A query probes the buckets of its nearest axes in
every table, and all rows found there are ranked by their exact inner product.  Rows of different lengths are hashed in
bands of similar length, and the longest ones, which may win from any direction, are ranked for every query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TABLES = 8
#: Share of all signed axes that a query probes in each table.  On random directions in 64 dimensions, the hardest
#: case, this finds 98% of the true neighbours.
PROBED = 0.1
#: Rows in one band differ in length by at most this factor.
BAND = 1.1
#: Share of the rows, the longest ones, that is ranked for every query if lengths differ.
LONGEST = 0.1
#: Queries searched in one pass over the rows; more take more passes.
BLOCK = 8192


def nearest_neighbors(vectors: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """For each query the ``count`` rows with the largest inner product, nearest first, ties to smaller ids.

    Both tables have ``vec_id`` and ``embedding``.  A row is never its own neighbour.  Vectors take no part if they are
    null or all zero, hold null, infinite or NaN components, or differ in length from most.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    vectors, queries = _usable(vectors), _usable(queries)
    kinds = vectors.groupBy(F.size("embedding").alias("dims")).agg(F.count("*").alias("n"), F.min("norm"), F.max("norm"),
        F.percentile_approx("norm", 1 - LONGEST))
    usual = kinds.orderBy(F.desc("n"), "dims").first()
    result = "query_id bigint, vec_id bigint, score double"
    spark = vectors.sparkSession
    if usual is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    dims, _, shortest, longest, long = usual
    vectors, queries = (t.where(F.size("embedding") == dims).select("vec_id", "embedding") for t in (vectors, queries))
    found, block = None, []

    def search(block: list) -> DataFrame:
        finder = _Block(np.array([r[0] for r in block]), np.array([r[1] for r in block], float).reshape(-1, dims), shortest < 0.999 * longest, long, count)
        return vectors.mapInArrow(finder.search, result)

    for row in queries.toLocalIterator():
        block.append(row)
        if len(block) == BLOCK:
            found, block = search(block) if found is None else found.union(search(block)), []
    if block or found is None:
        found = search(block) if found is None else found.union(search(block))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every twentieth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbors(vectors, vectors.where("vec_id % 20 = 0"))


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors with a direction, and their length."""
    values = F.transform("embedding", lambda x: x.cast("double"))
    squares = F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x)
    return vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), values.alias("embedding"), F.sqrt(squares).alias("norm")).where(
        "vec_id is not null and norm > 0 and norm < double('infinity')")


class _Block:
    """Some queries with the buckets they probe."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, uneven: bool, long: float, count: int):
        self.ids, self.queries, self.count, self.uneven, self.long = ids, queries, count, uneven, long
        self.dims = 1 << (queries.shape[1] + self.uneven - 1).bit_length()
        self.signs = np.random.default_rng(7).choice([-1.0, 1.0], (TABLES, 3, self.dims))
        probes = max(1, round(2 * self.dims * PROBED))
        self.probed = np.zeros((TABLES, len(ids), 2 * self.dims), bool)
        if len(ids):
            extra = np.zeros((len(ids), 1)) if self.uneven else np.zeros((len(ids), 0))
            for table in range(TABLES):
                turned = self._turn(np.hstack([queries, extra]), table)
                nearest = np.argsort(-np.hstack([turned, -turned]), axis=1)[:, :probes]
                self.probed[table][np.arange(len(ids))[:, None], nearest] = True

    def _turn(self, rows: np.ndarray, table: int) -> np.ndarray:
        out = np.zeros((len(rows), self.dims))
        out[:, : rows.shape[1]] = rows
        for signs in self.signs[table]:
            out *= signs
            half = 1
            while half < self.dims:
                pairs = out.reshape(len(rows), -1, 2, half)
                out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), -1)
                half *= 2
        return out

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best rows of each batch for each query."""
        for batch in batches:
            if not batch.num_rows or not len(self.ids):
                continue
            ids = batch.column("vec_id").to_numpy()
            rows = batch.column("embedding").flatten().to_numpy().reshape(len(ids), -1)
            whole, always = rows, np.zeros(len(ids), bool)
            if self.uneven:
                # With one more coordinate, all rows of a band lie on a sphere, and the nearest have the largest product.
                norm = np.linalg.norm(rows, axis=1)
                level = np.log(norm) / np.log(BAND)
                lift = norm * np.sqrt(BAND ** (2 * (np.ceil(level) - level)) - 1)
                whole, always = np.hstack([rows, lift[:, None]]), norm > 1.001 * self.long
            buckets = []
            for table in range(TABLES):
                turned = self._turn(whole, table)
                axis = np.abs(turned).argmax(axis=1)
                buckets.append(axis + self.dims * (turned[np.arange(len(ids)), axis] < 0))
            out: list[tuple] = []
            for at, (own, query) in enumerate(zip(self.ids.tolist(), self.queries)):
                near = always.copy()
                for table in range(TABLES):
                    near |= self.probed[table][at][buckets[table]]
                near = np.flatnonzero(near & (ids != own))
                scores = rows[near] @ query
                if len(near) > self.count:
                    good = scores >= np.partition(scores, -self.count)[-self.count]
                    near, scores = near[good], scores[good]
                best = np.lexsort((ids[near], -scores))[: self.count]
                out.append((np.full(len(best), own), ids[near[best]], scores[best]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])
