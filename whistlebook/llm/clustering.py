"""K-means clustering of integer vectors using equal-average equal-variance search (Lee and Chen, 1994).

A d-dimensional vector decomposes into its mean m along the diagonal and an orthogonal residual of norm s. The squared
distance between two vectors is therefore at least d(m - m')^2 + (s - s')^2. Centroids are sorted by mean and visited
outward from the query vector's mean: the first term stops the search, and the full bound prunes individual centroids.
Distances and sums are computed exactly, so results do not depend on partitioning or row order.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whistlebook.functions.nested import pushdown_barrier
from whistlebook.llm.frames import nested_literal
from whistlebook.llm.vectors import RowBlocks, VectorSpace
from whistlebook.sources.scratch import materialize

_INT64_MAX = np.iinfo(np.int64).max

# The lower bounds have rounding error. This factor, plus an absolute tolerance of 1, keeps ties from being pruned.
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-9

# Upper bound on the rounding error of a sum or centered norm, per entry and relative to the largest entry.
_ROUNDING_ERROR_PER_ENTRY = 1e-13

# Exclusive bound on entry magnitude. A double represents every integer up to this value exactly.
_ENTRY_BOUND = 1 << 53

# Entries are summed as two digits in this base, so that per-task sums cannot overflow a long.
_SUM_BASE = 1 << 27


class NearestCentroidResult(NamedTuple):
    """Each vector's nearest centroid and squared distance to it, plus the total number of distance computations."""

    clusters: np.ndarray
    distances: np.ndarray
    n_measured: int


@dataclass(frozen=True)
class Centroids:
    """Cluster centroids, stored as the rows of `points` and indexed from 0."""

    points: np.ndarray

    @property
    def space(self) -> VectorSpace:
        """The space of vectors that can be assigned to these centroids."""
        return VectorSpace(self.points.shape[1], "int64", _ENTRY_BOUND)

    def search(self, rows: np.ndarray) -> NearestCentroidResult:
        """Find each row's nearest centroid, breaking ties by lowest index. The search is vectorized across rows."""
        order = np.argsort(self.points.sum(axis=1, dtype=float), kind="stable")
        points = self.points[order]
        # Sums are a proxy for means. Sentinels at len(points) and -1 redirect a search that reaches either end.
        sums = np.append(points.sum(axis=1, dtype=float), [np.inf, -np.inf])
        norms = _centered_norms(points)
        row_sums = rows.sum(axis=1, dtype=float)
        row_norms = _centered_norms(rows)

        max_abs = max(np.abs(rows).max(initial=0), np.abs(points).max(initial=0))
        tolerance = _ROUNDING_ERROR_PER_ENTRY * rows.shape[1] * max_abs
        if 2 * max_abs < _max_safe_difference(rows.shape[1]):
            squared_norm_fn = _squared_norms
            distances = np.full(len(rows), _INT64_MAX)
        else:
            squared_norm_fn = _overflow_safe_squared_norms
            distances = np.full(len(rows), np.inf, object)

        clusters = np.zeros(len(rows), np.int64)
        n_measured = 0
        active = np.arange(len(rows))
        above = np.searchsorted(sums[:-2], row_sums)
        for n_visited in range(len(points)):
            below = above - n_visited - 1
            step_up = sums[above] - row_sums[active] < row_sums[active] - sums[below]
            candidates = np.where(step_up, above, below)
            mean_bound = (
                _squared_lower_bound(sums[candidates] - row_sums[active], tolerance)
                / rows.shape[1]
            )
            threshold = distances[active].astype(float) * _ROUNDING_TOLERANCE_FACTOR + 1

            unpruned = (
                mean_bound
                + _squared_lower_bound(norms[candidates] - row_norms[active], tolerance)
                <= threshold
            )
            row_idx = active[unpruned]
            point_idx = candidates[unpruned]
            dist = squared_norm_fn(rows[row_idx] - points[point_idx])
            better = (dist < distances[row_idx]) | (dist == distances[row_idx]) & (
                order[point_idx] < clusters[row_idx]
            )
            clusters[row_idx[better]], distances[row_idx[better]] = (
                order[point_idx[better]],
                dist[better],
            )
            n_measured += len(row_idx)

            still_active = mean_bound <= threshold
            active = active[still_active]
            above = (above + step_up)[still_active]
            if not len(active):
                break
        return NearestCentroidResult(clusters, distances, n_measured)

    def nearest(self, vector: Column | str) -> Column:
        """Return a struct of the vector's nearest `cluster` and squared `distance`.

        The struct is null if the vector is outside `space` or there are no centroids. A distance that overflows a long
        is null, but the cluster assignment is still exact.
        """

        @F.arrow_udf("struct<cluster: int, distance: bigint>")
        def nearest_centroids(vectors: pa.Array) -> pa.Array:
            is_valid, rows = self.space.members(vectors)
            clusters = np.zeros(len(is_valid), np.int32)
            distances = np.zeros(len(is_valid), np.int64)
            clusters[is_valid], exact_distances, _ = self.search(rows)
            distances[is_valid] = np.where(
                exact_distances <= _INT64_MAX, exact_distances, -1
            )
            fields = [clusters, pa.array(distances, mask=distances < 0)]
            unassigned = pa.array(~is_valid | (len(self.points) == 0))
            return pa.StructArray.from_arrays(
                fields, ["cluster", "distance"], mask=unassigned
            )

        return nearest_centroids(vector)

    def moved(self, matrix: RowBlocks) -> Centroids:
        """Return the centroids after one iteration: each cluster's floored mean. Empty clusters are unchanged."""

        def compute_partial_sums(rows: np.ndarray) -> np.ndarray:
            digits = np.zeros((2, len(self.points), rows.shape[1] + 1), np.int64)
            clusters = self.search(rows).clusters
            terms = np.column_stack([rows, np.ones(len(rows), np.int64)])
            is_large = np.abs(terms).max(axis=1) >= _SUM_BASE
            carries, terms[is_large] = np.divmod(terms[is_large], _SUM_BASE)
            np.add.at(digits[0], clusters[is_large], carries)
            np.add.at(digits[1], clusters, terms)
            return digits

        high, low = matrix.total(compute_partial_sums)
        totals = high * _SUM_BASE + low
        sums, counts = totals[:, :-1], totals[:, -1:]
        return Centroids(
            np.where(counts > 0, sums // np.maximum(counts, 1), self.points).astype(
                np.int64
            )
        )


def fit_centroids(
    df: DataFrame,
    key: str,
    vector: Column,
    dimension: int,
    n_clusters: int,
    rounds: int,
    seed: int = 0,
) -> Centroids:
    """Fit centroids to all integer vectors of `df` in at most `rounds` scans, each of which shuffles only sums.

    Centroids are initialized to the vectors with the smallest SHA-256 of `<seed>:<key>`, in that order. With fewer than
    `n_clusters` vectors there is one centroid per vector, and none for empty input. Null keys sort last, and ties are
    broken by vector. Duplicate rows each count. Vectors are skipped if they are null, contain a null, do not have
    `dimension` entries or have an entry of magnitude 2^53 or more. No other column is read.
    """
    space = Centroids(np.empty((0, dimension), np.int64)).space
    sample_hash = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256
    ).alias("lot")
    candidates = df.select(
        sample_hash, pushdown_barrier(vector).alias("vector")
    ).filter(space.holds("vector"))
    initial_rows = candidates.orderBy(F.asc_nulls_last("lot"), "vector").take(
        n_clusters
    )
    centroids = Centroids(
        np.array([row.vector for row in initial_rows], np.int64).reshape(-1, dimension)
    )

    matrix = RowBlocks.write(df, vector, space)
    for _ in range(rounds if initial_rows else 0):
        centroids, previous = centroids.moved(matrix), centroids
        if np.array_equal(centroids.points, previous.points):
            break
    return centroids


def assign_clusters(
    df: DataFrame, key: str, vector: Column, centroids: Centroids
) -> DataFrame:
    """Assign each vector in the centroids' space to its nearest cluster.

    Returns one row per vector with `key`, `cluster`, squared `distance`, `cluster_inertia` and `inertia`. The inertias
    sum the distances over the cluster and over all vectors. A distance or inertia that overflows a long is null.
    """
    nearest = df.select(
        F.col(key).alias("key"), F.inline(F.array(centroids.nearest(vector)))
    )
    assigned = materialize(nearest.dropna(subset="cluster"), "assigned")
    distance = F.coalesce(
        F.col("distance").cast("decimal(38, 0)"), F.expr(f"{_INT64_MAX + 1}BD")
    )
    # Collects at most one row per centroid to the driver.
    sums = dict(assigned.groupBy("cluster").agg(F.sum(distance)).collect())
    inertias = [int(sums.get(cluster, 0)) for cluster in range(len(centroids.points))]
    *by_cluster, overall = (
        inertia if inertia <= _INT64_MAX else None
        for inertia in [*inertias, sum(inertias)]
    )
    return assigned.select(
        F.col("key").alias(key),
        "cluster",
        "distance",
        F.get(nested_literal(by_cluster, "array<bigint>"), "cluster").alias(
            "cluster_inertia"
        ),
        F.lit(overall).cast("bigint").alias("inertia"),
    )


def _centered_norms(rows: np.ndarray) -> np.ndarray:
    return np.linalg.norm(rows - rows.mean(axis=1, keepdims=True), axis=1)


def _squared_lower_bound(differences: np.ndarray, tolerance: float) -> np.ndarray:
    return np.square(np.maximum(np.abs(differences) - tolerance, 0))


def _max_safe_difference(dimension: int) -> int:
    """Return the entry magnitude below which a vector's squared norm fits in a long."""
    return isqrt(_INT64_MAX // dimension)


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def _overflow_safe_squared_norms(rows: np.ndarray) -> np.ndarray:
    """Return squared norms as Python ints. Only rows that might overflow are recomputed, so outliers are cheap."""
    squared_norms = _squared_norms(rows).astype(object)
    is_large = np.abs(rows).max(axis=1) >= _max_safe_difference(rows.shape[1])
    squared_norms[is_large] = np.square(rows[is_large].astype(object)).sum(axis=1)
    return squared_norms
