"""Nearest neighbours by cosine with vantage-point trees.

Vectors are scaled to length one, where the largest cosine is the smallest
Euclidean distance, and distances obey the triangle inequality.  Each shard of
the vectors gets a tree: a node picks a vantage point and splits the rest at
the median distance from it.  A search skips the half that the triangle
inequality rules out.  A *relaxation* above one skips more: the search then is
faster and may miss neighbours; at one it is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careerlake.llm.tables import materialise
from careerlake.session import load

#: Vectors in a shard, queries that search a shard together, and vectors below which a tree isn't split.
SHARD, QUERIES, LEAF = 20_000, 20_000, 256
#: Distances this close count as equal until cosines are compared.
TIE = 1e-6


class VantageTree:
    """A tree over unit vectors that answers many queries at once."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF):
        self.points, self.leaf = points, leaf
        self.root = self._build(np.arange(len(points)))

    def _build(self, members: np.ndarray):
        if len(members) <= self.leaf:
            return members
        centre = self.points[members].mean(0)
        away = np.linalg.norm(self.points[members] - centre, axis=1)
        vantage = members[away.argmax()]  # a point at the edge tells the others apart best
        distance = np.linalg.norm(self.points[members] - self.points[vantage], axis=1)
        radius = float(np.median(distance))
        near = distance <= radius
        if near.all():  # more than half are equally far
            return members
        return vantage, radius, self._build(members[near]), self._build(members[~near])

    def search(self, queries: np.ndarray, k: int, relaxation: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, point) among which are each query's ``k`` nearest points, ties included."""
        best = np.full((len(queries), k), np.inf)
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self._visit(self.root, np.arange(len(queries)), queries, best, found, relaxation)
        if not found:
            return np.empty(0, int), np.empty(0, int)
        who, what, distance = (np.concatenate(x) for x in zip(*found))
        keep = distance <= best[who, -1] + TIE
        return who[keep], what[keep]

    def _visit(self, node, active, queries, best, found, relaxation) -> None:
        if not len(active):
            return
        if isinstance(node, np.ndarray):
            distance = np.sqrt(np.maximum(2 - 2 * queries[active] @ self.points[node].T, 0))
            merged = np.concatenate((best[active], distance), 1)
            best[active] = np.sort(np.partition(merged, best.shape[1] - 1, 1)[:, :best.shape[1]], 1)
            row, col = np.nonzero(distance <= best[active, -1:] + TIE)
            found.append((active[row], node[col], distance[row, col]))
            return
        vantage, radius, near, far = node
        gap = np.linalg.norm(queries[active] - self.points[vantage], axis=1) - radius
        inside = gap <= 0
        self._visit(near, active[inside], queries, best, found, relaxation)
        self._visit(far, active[~inside], queries, best, found, relaxation)
        # The other half is at least |gap| away: look there only while a neighbour can be that far.
        open_ = np.abs(gap) * relaxation <= best[active, -1] + TIE
        self._visit(far, active[inside & open_], queries, best, found, relaxation)
        self._visit(near, active[~inside & open_], queries, best, found, relaxation)


def _unit(vectors: pd.Series) -> np.ndarray:
    out = np.stack(vectors.to_numpy()).astype(np.float64)
    out /= np.abs(out).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two arrays of doubles, summed in order."""
    def dot(x, y):
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)

    return dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, relaxation: float = 1.0,
                       shard: int = SHARD, block: int = QUERIES) -> DataFrame:
    """For each row of ``queries`` its ``k`` nearest rows of ``vectors``, itself left out.

    Both have ``vec_id, embedding`` (numbers, equally many in each row).  Returns
    ``query_id, rank`` (from 1), ``vec_id, score``, where score is the cosine in
    double precision; ties go to the smaller ``vec_id``.  Rows whose embedding is
    null, zero, or holds a null or non-finite component take no part, nor do rows
    without an id; rows with the same id are one vector (the smallest).  Queries
    with fewer candidates get all of them; further columns are ignored.

    Equal vectors are searched once: of each, only the first ``k`` + 1 ids can
    be among the results.  Every shard meets the queries in blocks.
    """
    def usable(df: DataFrame) -> DataFrame:
        values = F.col("embedding").cast("array<double>")
        sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))) & F.exists("v", lambda x: x != 0)
        return df.select(F.col("vec_id").cast("long"), values.alias("v")).filter(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & sound) \
            .groupBy("vec_id").agg(F.min("v").alias("v"))

    first = Window.partitionBy("v").orderBy("vec_id")
    points = materialise(usable(vectors).withColumn("place", F.row_number().over(first)).filter(F.col("place") <= k + 1), "points")
    asked = materialise(usable(queries), "queries")
    distinct = points.filter("place = 1").select("vec_id", "v")
    shards = max(1, math.ceil(distinct.count() / shard))
    blocks = max(1, math.ceil(asked.count() / block))

    def search(key: tuple, members: pd.DataFrame, seekers: pd.DataFrame) -> pd.DataFrame:
        if not len(members) or not len(seekers):
            return pd.DataFrame({"query_id": [], "found": []}).astype("int64")
        # One more than asked for, as a query may find itself.
        who, what = VantageTree(_unit(members["v"])).search(_unit(seekers["v"]), k + 1, relaxation)
        return pd.DataFrame({"query_id": seekers["vec_id"].to_numpy()[who], "found": members["vec_id"].to_numpy()[what]})

    def spread(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return df.select("vec_id", "v", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    candidates = spread(distinct, "shard", shards, "block", blocks).groupBy("shard", "block").cogroup(
        spread(asked, "block", blocks, "shard", shards).groupBy("shard", "block")).applyInPandas(search, "query_id long, found long")

    scored = candidates.join(asked.select(F.col("vec_id").alias("query_id"), F.col("v").alias("q")), "query_id") \
        .join(distinct.select(F.col("vec_id").alias("found"), "v"), "found") \
        .select("query_id", "v", cosine(F.col("q"), F.col("v")).alias("score"))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.join(points.select("v", "vec_id"), "v").filter("vec_id != query_id") \
        .withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def run_nearest_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = load(spark, base_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"))
