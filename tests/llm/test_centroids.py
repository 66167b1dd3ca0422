"""Clusters equal those of measuring every centroid for every vector."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from macrolake.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, distance string, point string"


def plain_nearest(points: np.ndarray, middles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distances = ((points[:, None] - middles[None]) ** 2).sum(2)
    return distances.argmin(1), distances.min(1)


@pytest.mark.parametrize(("rows", "count", "dims", "spread"), [(500, 40, 8, 3), (300, 7, 1, 2), (200, 1, 5, 9), (400, 30, 64, 200)])
def test_search_finds_the_nearest_and_smallest_number(rows, count, dims, spread):
    # A small spread makes equal values and equal distances common.
    rng = np.random.default_rng(rows)
    points, middles = (rng.integers(-spread, spread, (n, dims)) for n in (rows, count))
    found = centroids.CentroidLists(middles).nearest(points)
    expected = plain_nearest(points, middles)
    assert (found[0] == expected[0]).all() and (found[1] == expected[1]).all()


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(5)
    vectors = [row.tolist() for row in rng.normal(size=(300, 6)).astype(np.float32)]
    # Odd vectors: null, empty, too short, with a null, NaN or infinite component; and one given twice.
    odd = [None, [], [1.0], [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5, vectors[0]]
    rows = [(i, vector, None, "c", "d", "p") for i, vector in enumerate(vectors + odd)]
    points = centroids.grid_points(spark.createDataFrame(rows, SCHEMA).repartition(4), 6, 256)
    assigned, found = centroids.cluster(points, centroids.starting_centroids(points, 9, seed=3), rounds=4)

    kept = {i: np.floor(np.array(v, np.float64) * 256).astype(np.int64)
            for i, v in enumerate(vectors)} | {len(rows) - 1: np.floor(np.array(vectors[0]) * 256).astype(np.int64)}
    matrix = np.stack(list(kept.values()))
    order = sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    middles = np.stack([kept[i] for i in order[:9]])
    for _ in range(4):
        nearest, _ = plain_nearest(matrix, middles)
        middles = np.stack([matrix[nearest == c].sum(0) // (nearest == c).sum() if (nearest == c).any() else middles[c]
                            for c in range(9)])
    nearest, distance = plain_nearest(matrix, middles)
    assert (found == middles).all()
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in assigned.collect()} == dict(
        zip(kept, zip(nearest.tolist(), distance.tolist())))


def test_no_vectors(spark):
    points = centroids.grid_points(spark.createDataFrame([], SCHEMA), 6, 256)
    assigned, found = centroids.cluster(points, centroids.starting_centroids(points, 9, seed=3), rounds=2)
    assert assigned.count() == 0 and not len(found)


def test_huge_components_are_refused(spark):
    points = centroids.grid_points(spark.createDataFrame([(1, [1e30], 0, "", "", "")], SCHEMA), 1, 256)
    with pytest.raises(Exception, match="components must lie"):
        centroids.cluster(points, np.zeros((1, 1), np.int64), rounds=0)[0].collect()
