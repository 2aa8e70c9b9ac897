"""Nearest vectors by cosine with a vantage-point tree for each shard.

Chords between unit vectors are a metric and fall as the cosine rises, so a
branch whose triangle inequality excludes anything nearer than the neighbours
found so far is skipped.  The slack asked for is scaled by a factor: 1 gives exact
results, less skips more.  Copies of a vector are one point of a tree.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paygl.llm.vectors import directed, matrix, unit

#: Vectors in a tree, queries that search it together, and vectors in a leaf.
SHARD_ROWS = 16384
QUERY_ROWS = 8192
LEAF_ROWS = 512
#: How far rounding can shift a chord: squares are off by about 1e-15, so chords near 0 by its root.
ROUNDING = 1e-6


class VantageTree:
    """Nested balls around vantage points; leaves hold rows of the unit vectors."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.root = self._node(np.arange(len(points)))

    def _node(self, rows: np.ndarray):
        if len(rows) <= LEAF_ROWS:
            return rows
        vantage = self.points[rows[len(rows) // 2]]
        distance = chords(self.points[rows], vantage[None])[:, 0]
        radius = np.median(distance)
        inside = distance <= radius
        if inside.all():  # many equal distances, as among copies: halves of one ball
            return radius, vantage, self._node(rows[::2]), self._node(rows[1::2]), float(distance.max())
        return radius, vantage, self._node(rows[inside]), self._node(rows[~inside]), None

    def nearest(self, queries: np.ndarray, k: int, factor: float) -> np.ndarray:
        """Rows of the k nearest points to each query, nearest first and ties by row; -1 where there are fewer."""
        best, found = np.full((len(queries), k), np.inf), np.full((len(queries), k), -1)

        def visit(node, active: np.ndarray) -> None:
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                every = np.concatenate([best[active], chords(queries[active], self.points[node])], axis=1)
                rows = np.concatenate([found[active], np.broadcast_to(node, (len(active), len(node)))], axis=1)
                # Squares that differ by rounding only count as equal.
                order = np.lexsort((rows, np.round(every ** 2, 12)), axis=1)[:, :k]
                best[active], found[active] = (np.take_along_axis(x, order, 1) for x in (every, rows))
                return
            radius, vantage, inner, outer, whole = node
            distance = chords(queries[active], vantage[None])[:, 0]
            if whole is not None:
                near = distance - whole <= factor * best[active, -1] + ROUNDING
                visit(inner, active[near])
                near = distance - whole <= factor * best[active, -1] + ROUNDING
                visit(outer, active[near])
                return
            within = distance <= radius
            visit(inner, active[within])
            visit(outer, active[~within])
            reach = np.abs(distance - radius) <= factor * best[active, -1] + ROUNDING
            visit(outer, active[within & reach])
            visit(inner, active[~within & reach])

        visit(self.root, np.arange(len(queries)))
        return found


def chords(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between unit vectors."""
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


def distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows by their first places, and the places of all copies: those of the i-th are copies[begins[i]:begins[i + 1]]."""
    whole = np.ascontiguousarray(rows + 0.0).view(f"V{rows.shape[1] * rows.itemsize}").ravel()  # -0.0 becomes 0.0
    _, first, number = np.unique(whole, return_index=True, return_inverse=True)
    order = np.argsort(first)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    copies = np.argsort(rank[number], kind="stable")
    return first[order], copies, np.append(0, np.cumsum(np.bincount(rank[number], minlength=len(first))))


def _search(k: int, factor: float):
    def search(points: pa.Table, queries: pa.Table) -> pa.Table:
        columns = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        if not points.num_rows or not queries.num_rows:
            return pa.table({n: pa.array([], t) for n, t in columns.items()})
        points = points.sort_by("vec_id")
        ids, own = points["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        rows, asked = unit(matrix(points["embedding"])), unit(matrix(queries["embedding"]))
        first, copies, begins = distinct_rows(rows)
        # One more than k, as a query may find itself; each point then stands for its copies with the smallest ids.
        found = VantageTree(rows[first]).nearest(asked, k + 1, factor)
        query, place = np.nonzero(found >= 0)
        point = found[query, place]
        score = (asked[query] * rows[first[point]]).sum(axis=1)
        size = np.minimum(begins[point + 1] - begins[point], k + 1)
        rank = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        query, score, row = np.repeat(query, size), np.repeat(score, size), copies[np.repeat(begins[point], size) + rank]
        other = own[query] != ids[row]
        query, score, row = query[other], score[other], row[other]
        order = np.lexsort((row, -score, query))
        query, score, row = query[order], score[order], row[order]
        near = np.arange(len(query)) - np.searchsorted(query, query) < k
        return pa.table({"query_id": own[query[near]], "vec_id": ids[row[near]], "score": score[near]})

    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, factor: float = 1.0) -> DataFrame:
    """The k nearest of all vectors to each of those that is_query marks: query_id, rank, vec_id and score (cosine).

    Ties go to the smaller vec_id.  A query's own id is no candidate.  Vectors that are
    NULL, empty, zero or not finite take no part, and vectors of different lengths
    never meet.  Of rows that repeat a vec_id, that with the smallest vector counts;
    rows without one don't.  An empty table gives an empty one.
    """
    valid = (directed(vectors).where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
             .withColumn("length", F.size("embedding")))
    sizes = valid.agg(F.count("*").alias("all"), F.count(F.when(is_query, 1)).alias("queries")).first()
    shards, blocks = math.ceil(sizes.all / SHARD_ROWS) or 1, math.ceil(sizes.queries / QUERY_ROWS) or 1
    points = (valid.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    queries = (valid.where(is_query).withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int"))
               .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))))
    key = ["length", "shard", "block"]
    found = points.groupBy(*key).cogroup(queries.groupBy(*key)).applyInArrow(
        _search(k, factor), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings to every fiftieth one."""
    return nearest_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
