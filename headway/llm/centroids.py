"""Groups vectors around centroids; Orchard's search finds each vector's nearest one.

For every centroid the others are listed by their distance from it. A search starts
at some centroid and walks its list. Whenever it meets a closer centroid it goes on
with that one's list. It stops where the listed centroids lie more than twice as far
from the current one as the vector does: by the triangle inequality none of them can
be nearer. A centroid that was met before is not measured again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.vectors import matrix, whole_vector
from headway.session import materialize

DIMENSIONS, SCALE = 64, 1024


class NeighbourLists:
    """Centroids with a list of all centroids by distance for each of them."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.apart = np.array([((centroids - c) ** 2).sum(axis=1) for c in centroids])
        self.order = np.argsort(self.apart, axis=1, kind="stable")

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each point's nearest centroid; of equally near ones the smaller number.

        All points walk side by side, one step of their lists at a time.
        """
        count = len(self.centroids)
        at = np.zeros(len(points), dtype=np.int64)
        best = ((points - self.centroids[0]) ** 2).sum(axis=1)
        met = np.zeros((len(points), count), dtype=bool)
        met[:, 0] = True
        step = np.zeros(len(points), dtype=np.int64)
        walking = np.arange(len(points))
        while len(walking):
            other = self.order[at[walking], step[walking]]
            near = self.apart[at[walking], other] <= 4 * best[walking]
            walking, other = walking[near], other[near]
            step[walking] += 1
            fresh = ~met[walking, other]
            rows, found = walking[fresh], other[fresh]
            met[rows, found] = True
            distance = ((points[rows] - self.centroids[found]) ** 2).sum(axis=1)
            closer = (distance < best[rows]) | ((distance == best[rows]) & (found < at[rows]))
            rows = rows[closer]
            at[rows], best[rows], step[rows] = found[closer], distance[closer], 0
            walking = walking[step[walking] < count]
        return at, best


def whole_vectors(vectors: DataFrame, column: str = "embedding", carried: list[Column] | None = None,
                  scale: int = SCALE, dimensions: int = DIMENSIONS) -> DataFrame:
    """The rows whose vector can take part, as ``row`` and ``vector``, written once for all rounds.

    ``row`` holds all columns or only those ``carried``. See ``whole_vector`` for those left out.
    """
    rows = vectors.select(F.struct(*(carried or vectors.columns)).alias("row"),
                          whole_vector(F.col(column), scale, dimensions).alias("vector"))
    return materialize(rows.where(F.col("vector").isNotNull()), "whole-vectors")


def first_centroids(whole: DataFrame, count: int, order: Column) -> np.ndarray:
    """The vectors of the ``count`` rows that come first by ``order``; fewer if the table has fewer."""
    rows = whole.select(order.alias("order"), "vector").orderBy(F.col("order").asc_nulls_last(), "vector").limit(count)
    return np.array([row.vector for row in rows.collect()], dtype=np.int64)


def fit_centroids(whole: DataFrame, centroids: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Moves each centroid ``rounds`` times to the mean of the vectors nearest to it, rounded down.

    A centroid without vectors stays. Every task adds up its own vectors, so a
    round moves a few numbers for each task and centroid.
    """
    dimensions = centroids.shape[1] if len(centroids) else 0
    for _ in range(rounds if dimensions else 0):
        lists = NeighbourLists(centroids)

        def add_up(batches: Iterator[pa.RecordBatch], lists=lists) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(lists.centroids), dimensions + 1), dtype=np.int64)
            for batch in batches:
                points = matrix(batch.column(0), dimensions)
                nearest, _ = lists.nearest(points)
                np.add.at(sums, nearest, np.pad(points, ((0, 0), (0, 1)), constant_values=1))
            used = np.flatnonzero(sums[:, -1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(used, pa.int32()), pa.array(sums[used].tolist(), pa.list_(pa.int64()))], ["cluster", "sums"])

        parts = whole.select("vector").mapInArrow(add_up, "cluster int, sums array<long>")
        totals = (parts.select("cluster", F.posexplode("sums").alias("place", "part"))
                  .groupBy("cluster", "place").agg(F.sum("part").alias("total")).collect())
        sums = np.zeros((len(centroids), dimensions + 1), dtype=np.int64)
        for row in totals:
            sums[row.cluster, row.place] = row.total
        filled = sums[:, -1] > 0
        centroids = centroids.copy()
        centroids[filled] = sums[filled, :-1] // sums[filled, -1:]
    return centroids


def assign_clusters(whole: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``row``, the number of the nearest centroid as ``cluster``, and the squared ``distance`` from it."""
    spark = whole.sparkSession
    schema = whole.select("row").schema.add("cluster", "integer").add("distance", "long")
    if not len(centroids):
        return spark.createDataFrame([], schema)
    lists = NeighbourLists(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest, distance = lists.nearest(matrix(batch.column(1), centroids.shape[1]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nearest, pa.int32()), pa.array(distance)],
                                             ["row", "cluster", "distance"])

    return whole.select("row", "vector").mapInArrow(assign, schema)
