"""Clustering vectors around centroids, the nearest found by the threshold algorithm.

For each dimension the centroids lie in a list sorted by their value there.
From a vector's own value a search walks outward in all lists at once and
measures each centroid that it meets. A centroid not met yet is in every
dimension at least as far as the next one of that list; once these distances
alone add up to more than the best found, the search ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolake.llm.batches import with_columns

# Vectors searched for at once in a task.
BLOCK_ROWS = 1024
# Components stay below this, so that squared distances are exact in 64 bits.
LARGEST = 1 << 26


def grid_points(embeddings: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """Vectors as whole numbers: each component times ``scale``, rounded down.

    Returns ``vec_id`` and ``point``. Vectors that are null, have another
    number of components, or hold a null, NaN or infinite one are left out.
    """
    finite = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    usable = (F.size("embedding") == dimensions) & F.forall("embedding", finite)
    return embeddings.where(usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("point"))


def starting_centroids(points: DataFrame, count: int, seed: int) -> np.ndarray:
    """The points whose id, hashed with ``seed``, comes first; fewer where there are not so many."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = points.orderBy(order.asc_nulls_last(), "point").limit(count).select("point").collect()
    return np.array([row["point"] for row in rows], np.int64)


class CentroidLists:
    """Centroids in one sorted list for each dimension."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        self._numbers = np.argsort(centroids, axis=0, kind="stable")
        self._values = np.take_along_axis(centroids, self._numbers, 0)

    def _gaps(self, points: np.ndarray, below: np.ndarray, above: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distance to the next centroid on either side in each dimension; out of reach where a list has ended."""
        count, dims = self.centroids.shape
        columns = np.arange(dims)
        left = points - self._values[np.maximum(below, 0), columns]
        right = self._values[np.minimum(above, count - 1), columns] - points
        return np.where(below >= 0, left, 2 * LARGEST), np.where(above < count, right, 2 * LARGEST)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest centroid of each point; of equals the smaller number."""
        count, dims = self.centroids.shape
        above = np.stack([np.searchsorted(self._values[:, d], points[:, d]) for d in range(dims)], 1)
        below = above - 1
        unknown = np.iinfo(np.int64).max
        distances = np.full((len(points), count), unknown)
        open_rows, columns = np.arange(len(points)), np.arange(dims)
        while len(open_rows):
            here, low, high = points[open_rows], below[open_rows], above[open_rows]
            left, right = self._gaps(here, low, high)
            down = left <= right
            met = self._numbers[np.where(down, low, high), columns]
            new = np.zeros((len(open_rows), count), bool)
            new[np.arange(len(open_rows))[:, None], met] = True
            row, number = np.nonzero(new & (distances[open_rows] == unknown))
            distances[open_rows[row], number] = ((here[row] - self.centroids[number]) ** 2).sum(1)
            low, high = low - down, high + ~down
            below[open_rows], above[open_rows] = low, high
            frontier = np.minimum(*self._gaps(here, low, high))
            found = distances[open_rows]
            going = ((frontier ** 2).sum(1) <= found.min(1)) & (found == unknown).any(1)
            open_rows = open_rows[going]
        best = distances.argmin(1)
        return best, distances[np.arange(len(points)), best]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            rows = batch.slice(start, BLOCK_ROWS)
            points = rows.column("point").flatten().to_numpy().reshape(rows.num_rows, -1)
            if np.abs(points).max() >= LARGEST:
                raise ValueError(f"components must lie between -{LARGEST} and {LARGEST}")
            yield rows, points


def moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of the points nearest to it, rounded down; one without points stays.

    Tasks add up their own points first, so only sums are shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = CentroidLists(centroids)
        sizes, totals = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for _, block in _blocks(batches):
            nearest, _ = lists.nearest(block)
            sizes += np.bincount(nearest, minlength=len(centroids))
            np.add.at(totals, nearest, block)
        cluster, dimension = np.indices(totals.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(a.ravel()) for a in (cluster, dimension, totals, np.broadcast_to(sizes[:, None], totals.shape))],
            ["cluster", "dimension", "total", "size"])

    sums = (points.select("point").mapInArrow(run, "cluster long, dimension long, total long, size long")
            .groupBy("cluster", "dimension").agg(F.sum("total"), F.sum("size")).collect())
    result = centroids.copy()
    for cluster, dimension, total, size in sums:
        if size:
            result[cluster, dimension] = total // size
    return result


def cluster(points: DataFrame, centroids: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Move ``centroids`` for some rounds, then assign every point to the nearest one.

    ``points`` has ``vec_id`` and ``point``, all of equal length; other columns
    are ignored and repeated rows count each. Returns ``vec_id``, ``cluster``
    and ``distance`` (squared) for each row, and the centroids reached. Without
    any centroids, as for an empty table, there are no rows.
    """
    kind = points.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, cluster int, distance long"
    if not len(centroids):
        return points.sparkSession.createDataFrame([], schema), centroids
    for _ in range(rounds):
        centroids = moved(points, centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = CentroidLists(centroids)
        for rows, block in _blocks(batches):
            nearest, distance = lists.nearest(block)
            yield with_columns(rows, ["vec_id"], cluster=pa.array(nearest, pa.int32()), distance=pa.array(distance))

    return points.select("vec_id", "point").mapInArrow(run, schema), centroids
