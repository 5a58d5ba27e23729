"""Exact top-k search by inner product, with a ball tree per shard.

Vectors are grouped into shards, and each shard is cut into a tree of balls: a
centre and a radius. No vector of a ball can score above
``query . centre + |query| * radius``. Balls are visited in the order of this
bound, and a ball whose bound is below the query's k-th score so far is
skipped with all it holds.

The k-th score is shared between shards: every shard first searches only its
most promising leaf for each query, the best of these k-th scores is the floor
from which all shards then start. Queries and shards meet in blocks, so no
task holds all of either. Scores are exact integers; ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulsegrid.llm.tables import written

SHARD_VECTORS = 8192
QUERY_BLOCK = 4096
LEAF_VECTORS = 128


class BallTree:
    """Balls over the rows of ``vectors``; ``order`` sorts the rows so that each ball is a slice."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.arange(len(vectors))
        self.balls: list[tuple[int, int, int, int]] = []  # first row, end, left child, right child
        centres, radii = [], []

        def grow(a: int, b: int) -> int:
            own = vectors[self.order[a:b]]
            centre = own.mean(axis=0)
            me = len(self.balls)
            self.balls.append((a, b, -1, -1))
            centres.append(centre)
            radii.append(np.sqrt(((own - centre) ** 2).sum(axis=1).max()))
            if b - a > LEAF_VECTORS:
                far = own[np.argmax(((own - centre) ** 2).sum(axis=1))]
                other = own[np.argmax(((own - far) ** 2).sum(axis=1))]
                middle = (b - a) // 2
                self.order[a:b] = self.order[a:b][np.argpartition(own @ (other - far), middle)]
                self.balls[me] = (a, b, grow(a, a + middle), grow(a + middle, b))
            return me

        grow(0, len(vectors))
        self.centres, self.radii = np.array(centres), np.array(radii)
        self.vectors = vectors[self.order]

    def search(self, queries: np.ndarray, floor: np.ndarray, k: int, ids: np.ndarray, own: np.ndarray,
               leaves: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Best k (scores, ids) per query; entries below ``floor`` may be missing. ``leaves``: how many to visit at most."""
        ids = ids[self.order]
        bounds = queries @ self.centres.T + np.linalg.norm(queries, axis=1)[:, None] * self.radii * (1 + 1e-9) + 1e-6
        top = np.full((len(queries), k), -np.inf)
        top_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        floor = floor.copy()
        # Inner balls are weighed before their leaves: a leaf counts only while no ball around it is ruled out.
        for ball, (_, _, left, right) in enumerate(self.balls):
            for child in (left, right):
                if child >= 0:
                    bounds[:, child] = np.minimum(bounds[:, child], bounds[:, ball])
        leaf = np.array([i for i, x in enumerate(self.balls) if x[2] < 0])
        visits = np.argsort(-bounds[:, leaf], axis=1)
        for turn in range(min(len(leaf), leaves or len(leaf))):
            at = leaf[visits[:, turn]]
            live = np.flatnonzero(bounds[np.arange(len(queries)), at] >= floor)
            if not len(live):
                break
            for ball in np.unique(at[live]):
                q = live[at[live] == ball]
                a, b = self.balls[ball][:2]
                scores = queries[q] @ self.vectors[a:b].T
                scores[own[q][:, None] == ids[a:b]] = -np.inf
                scores = np.concatenate([top[q], scores], axis=1)
                names = np.concatenate([top_ids[q], np.broadcast_to(ids[a:b], (len(q), b - a))], axis=1)
                best = np.lexsort((names, -scores), axis=1)[:, :k]
                top[q], top_ids[q] = np.take_along_axis(scores, best, 1), np.take_along_axis(names, best, 1)
                floor[q] = np.maximum(floor[q], top[q, -1])
        return top, top_ids


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's k best vectors other than rows of its own id.

    Both tables have ``vec_id`` and ``vector``, a list of integers as doubles
    whose products stay below 2**53. All vectors have one length.
    """
    n = vectors.count()
    shards, blocks = max(1, -(-n // SHARD_VECTORS)), max(1, -(-queries.count() // QUERY_BLOCK))
    place = F.xxhash64("vec_id", "vector")
    rows = vectors.select(F.pmod(place, F.lit(shards)).alias("shard"), F.lit(False).alias("asks"), "vec_id", "vector")
    asked = queries.select(F.pmod(place, F.lit(blocks)).alias("block"), F.lit(True).alias("asks"), "vec_id", "vector")
    left = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def searching(leaves: int | None):
        def run(pdf: pd.DataFrame) -> pd.DataFrame:
            ask, own = pdf[pdf["asks"]], pdf[~pdf["asks"]]
            if ask.empty or own.empty:
                return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
            asked_ids = ask["vec_id"].to_numpy()
            scores, ids = BallTree(_matrix(own["vector"])).search(
                _matrix(ask["vector"]), ask["floor"].to_numpy(float), k, own["vec_id"].to_numpy(), asked_ids, leaves)
            if leaves:
                return pd.DataFrame({"query_id": asked_ids, "vec_id": 0, "score": scores[:, -1]})
            hit = np.isfinite(scores)
            return pd.DataFrame({"query_id": np.repeat(asked_ids, hit.sum(axis=1)), "vec_id": ids[hit], "score": scores[hit]})
        return run

    def search(floors: DataFrame | None) -> DataFrame:
        ask = right.withColumn("floor", F.lit(float("-inf")))
        if floors is not None:
            ask = right.join(floors, right["vec_id"] == floors["query_id"]).drop("query_id")
        both = left.withColumn("floor", F.lit(0.0)).unionByName(ask)
        return both.groupBy("shard", "block").applyInPandas(searching(1 if floors is None else None), "query_id long, vec_id long, score double")

    floors = written(search(None).groupBy("query_id").agg(F.max("score").alias("floor")), "floors")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = search(floors).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))
