"""Approximate nearest neighbours by collision counting.

An index of a block of vectors is a set of random projections, each a sorted
array. A query opens a window around its own projection in every array and counts
in how many windows each vector lies. Vectors in at least ``COLLISIONS`` of them
are candidates, and their exact cosine is computed. If too few near ones turn up,
all windows grow by ``GROWTH`` (virtual rehashing), until the answer lies within
the radius that the windows stand for. No window is ever cut short.

Vectors are dealt over blocks; queries, in blocks of their own, visit every one,
and the best of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.sources.parquet import read_table

PROJECTIONS = 40
COLLISIONS = 22     # windows that a candidate must lie in
RADIUS = 0.1        # distance between unit vectors that the first windows stand for
GROWTH = 1.4
BLOCK = 16384       # vectors, or queries, of a block, about
SEED = 5
CELL = ["size", "vectors", "queries"]


class CollisionIndex:
    """Sorted projections of a block of vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.units = vectors / self.norms[:, None]
        self.directions = np.random.default_rng(SEED).standard_normal((vectors.shape[1], PROJECTIONS))
        placed = self.units @ self.directions
        self.order = np.argsort(placed, axis=0, kind="stable").T.copy()
        self.sorted = np.sort(placed, axis=0).T.copy()

    def cosines(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return (self.vectors[rows] * query).sum(axis=1) / (self.norms[rows] * np.sqrt((query * query).sum()))

    def nearest(self, query: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of at least the ``k`` nearest found, in no order.

        A growing window counts only what it did not hold before, and a candidate is
        compared once.
        """
        unit = query / np.sqrt((query * query).sum())
        centre = unit @ self.directions
        starts = [np.searchsorted(a, c) for a, c in zip(self.sorted, centre)]
        ends, hits = list(starts), np.zeros(len(self.norms), int)
        scores, unseen = np.full(len(self.norms), -np.inf), allowed.copy()
        radius = RADIUS
        while True:
            entered = []
            for j, (a, c) in enumerate(zip(self.sorted, centre)):
                start, end = np.searchsorted(a, c - radius), np.searchsorted(a, c + radius, "right")
                entered += [self.order[j, start:starts[j]], self.order[j, ends[j]:end]]
                starts[j], ends[j] = start, end
            hits += np.bincount(np.concatenate(entered), minlength=len(hits))
            fresh = np.flatnonzero(unseen & (hits >= COLLISIONS)) if radius < 2 else np.flatnonzero(unseen)
            scores[fresh], unseen[fresh] = self.units[fresh] @ unit, False
            if radius >= 2 or np.count_nonzero(2 - 2 * scores <= radius * radius) >= k:
                break
            radius *= GROWTH
        # Products of matrices round differently by place, so the best are compared again one by one.
        least = np.partition(scores, -k)[-k] if k < len(scores) else -np.inf
        found = np.flatnonzero((scores >= least - 1e-9) & (scores > -np.inf))
        return found, self.cosines(query, found)


def _one_per_id(rows: pd.DataFrame) -> pd.DataFrame:
    """Of rows with one id, the one with the least vector."""
    if rows["vec_id"].is_unique:
        return rows
    order = sorted(range(len(rows)), key=lambda i: tuple(rows["vector"].iloc[i]))
    return rows.iloc[order].drop_duplicates("vec_id")


def _search(k: int):
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        stored_rows, asked = _one_per_id(rows[~rows["asks"]]), _one_per_id(rows[rows["asks"]])
        if len(stored_rows) and len(asked):
            index, ids = CollisionIndex(np.stack(stored_rows["vector"]).astype(float)), stored_rows["vec_id"].to_numpy()
            for query_id, query in zip(asked["vec_id"], asked["vector"]):
                found, scores = index.nearest(np.asarray(query, float), ids != query_id, k)
                best = np.lexsort((ids[found], -scores))[:k]
                out += zip([query_id] * len(best), ids[found][best].tolist(), scores[best].tolist())
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])
    return search


def usable(vector: str = "embedding") -> Column:
    """Whether a vector has a direction: not null, all components finite, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest found of every row of ``vectors`` that ``queries`` selects.

    ``vectors`` has ``vec_id`` and ``embedding``. Gives ``query_id``, ``rank``,
    ``vec_id`` and ``score``, the cosine in double precision; ties go to the
    smaller id. A vector is never its own neighbour, vectors of other lengths
    are not compared, and vectors without a direction take no part. An id should name
    one vector: of several rows with it, the one with the least vector counts.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & usable()).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector"), F.size("embedding").alias("size"),
        F.coalesce(queries, F.lit(False)).alias("asks"))
    count, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    vector_blocks, query_blocks = (max(1, -(-n // BLOCK)) for n in (count, asking))

    def cells(df: DataFrame, own: str, blocks: int, other: str, others: int, asks: bool) -> DataFrame:
        return df.select("size", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(own), "vec_id", "vector", F.lit(asks).alias("asks"),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    members = cells(rows, "vectors", vector_blocks, "queries", query_blocks, False)
    asked = cells(rows.where("asks"), "queries", query_blocks, "vectors", vector_blocks, True)
    found = members.unionByName(asked).groupBy(*CELL).applyInPandas(_search(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
