"""Exact search for the vectors with the highest inner products.

Vectors are dealt to shards of a fixed size, and queries meet them in blocks.
Each task builds a ball tree over its shard. No inner product in a ball exceeds
the query's product with its centre plus the query's length times its radius,
so a query visits the nearer ball first and skips all balls that can't reach
its k-th best score so far. Every query first searches one shard, and takes the
score that it reached there along to all others.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.tables import stored

SHARD_VECTORS, BLOCK_QUERIES, LEAF_VECTORS = 8192, 8192, 256
EXACT = 1 << 53       # whole numbers up to here are exact as doubles
HITS = "query_id bigint, vec_id bigint, score bigint"


def scaled(vector: Column, factor: int = 256) -> Column:
    """floor(factor * x) of every component; null for vectors that are null or hold a null, infinite or undefined one."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(factor * x.cast("double"))))


@dataclass
class Ball:
    """Vectors `at` some places of the shard, in a leaf, or two smaller balls."""

    centre: np.ndarray
    radius: float
    at: np.ndarray | None
    parts: tuple[Ball, ...] = ()


def ball_tree(vectors: np.ndarray, at: np.ndarray) -> Ball:
    """Halve the vectors along the line between two far ones, until LEAF_VECTORS or fewer are left."""
    points = vectors[at].astype(np.float64)
    centre = points.mean(axis=0)
    away = ((points - centre) ** 2).sum(axis=1)
    radius = math.sqrt(away.max())
    if len(at) <= LEAF_VECTORS:
        return Ball(centre, radius, np.sort(at))
    one = points[away.argmax()]
    other = points[((points - one) ** 2).sum(axis=1).argmax()]
    half = len(at) // 2
    order = np.argpartition(points @ (other - one), half)
    return Ball(centre, radius, None, (ball_tree(vectors, at[order[:half]]), ball_tree(vectors, at[order[half:]])))


class ShardSearch:
    """The k best vectors of a shard for each query of a block; ids ascend with their places in the shard."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int):
        most = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(1, vectors.shape[1])
        kind = np.float64 if most < EXACT else np.int64
        self.ids, self.vectors, self.query_ids, self.queries = ids, vectors.astype(kind), query_ids, queries.astype(kind)
        self.lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        self.slack = 0.5 + most * 1e-12   # rounding of bounds; scores are whole numbers
        self.least = floor.astype(np.float64)
        self.scores = np.full((len(query_ids), k), -np.inf)
        self.found = np.full((len(query_ids), k), -1)
        self.whole = np.zeros((len(query_ids), k), np.int64)

    def visit(self, ball: Ball, rows: np.ndarray) -> None:
        """Search a ball for the queries at `rows`, but for those that it can't improve."""
        queries = self.queries[rows]
        rows = rows[queries @ ball.centre + self.lengths[rows] * ball.radius + self.slack >= self.least[rows]]
        if not len(rows):
            return
        if ball.at is not None:
            self._score(ball.at, rows)
            return
        one, other = ball.parts
        nearer = self.queries[rows] @ (one.centre - other.centre) + self.lengths[rows] * (one.radius - other.radius) >= 0
        for first, second, part in ((one, other, rows[nearer]), (other, one, rows[~nearer])):
            if len(part):
                self.visit(first, part)
                self.visit(second, part)

    def _score(self, at: np.ndarray, rows: np.ndarray) -> None:
        products = self.queries[rows] @ self.vectors[at].T
        scores = np.where(self.ids[at] == self.query_ids[rows, None], -np.inf, products)
        better = scores.max(axis=1) >= self.least[rows]
        rows, scores, products = rows[better], scores[better], products[better]
        k = self.scores.shape[1]
        top = np.argsort(-scores, axis=1, kind="stable")[:, :k]   # places ascend with ids, so ties go to the smaller id
        pick = lambda table: np.take_along_axis(table, top, axis=1)
        scores = np.concatenate([self.scores[rows], pick(scores)], axis=1)
        whole = np.concatenate([self.whole[rows], pick(products).astype(np.int64)], axis=1)
        found = np.concatenate([self.found[rows], at[top]], axis=1)
        order = np.lexsort((found, -whole, -scores), axis=-1)[:, :k]
        for table, values in ((self.scores, scores), (self.whole, whole), (self.found, found)):
            table[rows] = np.take_along_axis(values, order, axis=1)
        self.least[rows] = np.maximum(self.least[rows], self.scores[rows, -1])

    def hits(self) -> pa.Table:
        query, place = np.nonzero(np.isfinite(self.scores))
        return pa.table({"query_id": self.query_ids[query], "vec_id": self.ids[self.found[query, place]], "score": self.whole[query, place]})


def _matrix(table: pa.Table, column: str, width: int) -> np.ndarray:
    values = table.column(column).combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(table), width)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the highest inner products for every query: query_id, rank (from 1), vec_id and score.

    vectors and queries: vec_id and vector, an array of whole numbers, whose
    inner products fit into 63 bits. Ties go to the smaller vec_id. A query
    never finds rows with its own vec_id, and gets all others if there are
    fewer than k. Rows without a vec_id or vector take no part, rows that share
    a vec_id count as the one with the least vector, and a shorter vector counts
    as if zeros followed.
    """
    def rows(df: DataFrame, name: str) -> DataFrame:
        return stored(df.where("vec_id is not null and vector is not null").groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
            F.min("vector").alias("vector")), name)

    base, asked = rows(vectors, "vectors"), rows(queries, "queries")
    count, width = base.agg(F.count("*"), F.max(F.size("vector"))).first()
    questions, longest = asked.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 0, longest or 0, 1)
    shards, blocks = max(1, -(-count // SHARD_VECTORS)), max(1, -(-questions // BLOCK_QUERIES))
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("vector"))).alias("vector")
    place = lambda salt, n: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n))
    upto = lambda n: F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint"))
    shelves = base.select("vec_id", filled, place(1, shards).alias("shard"), F.explode(upto(blocks)).alias("block"))

    def search(key: tuple, shelf: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shelf) or not len(block):
            return pa.table({x: pa.array([], pa.int64()) for x in ("query_id", "vec_id", "score")})
        shelf = shelf.sort_by("vec_id")
        stored_vectors = _matrix(shelf, "vector", width)
        task = ShardSearch(shelf.column("vec_id").to_numpy(), stored_vectors, block.column("vec_id").to_numpy(),
                           _matrix(block, "vector", width), block.column("least").to_numpy(), k)
        task.visit(ball_tree(stored_vectors, np.arange(len(shelf))), np.arange(len(block)))
        return task.hits()

    def found(block: DataFrame) -> DataFrame:
        return block.groupBy("shard", "block").cogroup(shelves.groupBy("shard", "block")).applyInArrow(
            lambda key, left, right: search(key, right, left), HITS)

    own = asked.select("vec_id", filled, place(2, shards).alias("own"), place(3, blocks).alias("block"))
    first = stored(found(own.select("vec_id", "vector", F.col("own").alias("shard"), "block", F.lit(float("-inf")).alias("least"))), "first-hits")
    reached = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("least"))
    others = own.join(reached, F.col("vec_id") == F.col("query_id"), "left").select(
        "vec_id", "vector", "block", F.coalesce("least", F.lit(float("-inf"))).alias("least"),
        F.explode(F.filter(upto(shards), lambda s: s != F.col("own"))).alias("shard"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return first.unionByName(found(others)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, data_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The k best matches of every embedding whose vec_id is divisible by `every`, among all embeddings."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", scaled(F.col("embedding")).alias("vector"))
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % every == 0), k)
