"""Tests for k-means clustering, checked against a brute-force implementation."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_rows, collect_sorted_rows
from tests.llm.embeddings import make_embeddings_df, make_invalid_vector_rows
from tests.llm.texts import write_tables
from whistlebook.llm.clustering import Centroids, assign_clusters, fit_centroids
from whistlebook.llm.corpus import read_table
from whistlebook.llm.queries import embedding_clusters


def nearest(vectors, centroids):
    distances = np.square(vectors[:, None] - centroids).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def brute_force_clusters(rows, dtype=np.int64):
    keys, x = [key for key, _ in rows], np.floor(
        256 * np.array([vector for _, vector in rows])
    ).astype(np.int64)
    x = x.astype(dtype)
    candidates = [
        (key is None, sha256(f"2:{key}".encode()).hexdigest(), vector)
        for key, vector in zip(keys, x.tolist())
    ]
    centroids = np.array([vector for *_, vector in sorted(candidates)[:40]], dtype)
    for _ in range(5):
        clusters, _ = nearest(x, centroids)
        for cluster in set(clusters):
            centroids[cluster] = (
                x[clusters == cluster].sum(axis=0) // (clusters == cluster).sum()
            )
    clusters, distances = nearest(x, centroids)
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids.tolist()
    ]
    assignments = [
        (
            key,
            cluster,
            distance,
            distances[clusters == cluster].sum(),
            distances.sum(),
            digests[cluster],
        )
        for key, cluster, distance in zip(keys, clusters, distances)
    ]
    return sorted(
        assignments, key=lambda row: (row[0] is not None, row[0] or 0, row[1:])
    )


@pytest.mark.parametrize(
    ("dimension", "low", "high"), [(1, -3, 3), (2, -2, 3), (3, 0, 2), (64, -40, 40)]
)
@pytest.mark.parametrize("far", [0, 10**8])
def test_search_is_exact_and_breaks_ties_by_centroid_index(dimension, low, high, far):
    rng = np.random.default_rng(dimension)
    offset = far * rng.choice([-1, 1], dimension)
    vectors, centroids = (
        rng.integers(low, high, (size, dimension)) + offset for size in (3000, 40)
    )
    assert np.array_equal(
        Centroids(centroids).search(vectors)[:2], nearest(vectors, centroids)
    )


@pytest.mark.parametrize("dimension", [1, 3, 64])
@pytest.mark.parametrize("far", [10**9, 10**12, 2**52])
def test_search_is_exact_when_distances_overflow_int64(dimension, far):
    rng = np.random.default_rng(dimension)
    centers = far * rng.integers(-1, 2, (8, dimension))
    vectors = centers[rng.integers(8, size=300)] + rng.integers(-2, 3, (300, dimension))
    centroids = centers[rng.integers(4, size=40)] + rng.integers(-2, 3, (40, dimension))
    assert np.array_equal(
        Centroids(centroids).search(vectors)[:2],
        nearest(vectors.astype(object), centroids.astype(object)),
    )


def test_keeps_outliers_and_returns_null_only_on_int64_overflow(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(300, 64))
    for i, outlier in enumerate([1e6, -3e6, 1e7, -1e10, 1e13] * 45):
        vectors[i, i % 64] = outlier
    rows = list(enumerate(vectors.tolist()))
    exact = brute_force_clusters(rows, object)
    expected = [
        (key, cluster, *(n if n < 2**63 else None for n in sums), digest)
        for key, cluster, *sums, digest in exact
    ]
    assert {row[2] is None for row in expected} == {True, False}
    assert (
        collect_sorted_rows(
            embedding_clusters(
                spark,
                write_tables(tmp_path, embeddings=make_embeddings_df(spark, rows)),
            )
        )
        == expected
    )


def test_mean_is_exact_when_sum_overflows_int64(spark):
    df = spark.range(0, 5000, 1, 1)
    vector = F.array(2**52 - F.col("id"), F.col("id") - 2**52)
    centroids = fit_centroids(df, "id", vector, dimension=2, n_clusters=1, rounds=1)
    assert centroids.points.tolist() == [[2**52 - 2500, 2499 - 2**52]]


def test_each_bound_prunes_most_distance_computations():
    rng = np.random.default_rng(0)
    for direction in (np.ones(16, np.int64), np.tile([1, -1], 8)):
        centroids = 100 * np.arange(40)[:, None] * direction
        vectors = centroids[
            rng.integers(40 if direction.sum() else 3, size=1000)
        ] + rng.integers(-5, 6, (1000, 16))
        # When the centroids have equal means, shift the vectors so that the search visits the first centroid first.
        vectors[:, 0] -= np.maximum(vectors.sum(axis=1) + 1, 0) * (direction.sum() == 0)
        result = Centroids(centroids).search(vectors)
        assert np.array_equal(result[:2], nearest(vectors, centroids))
        assert result.n_measured <= 3 * len(vectors)


def test_corpus_clusters_match_brute_force(spark, corpus_dir):
    rows = collect_rows(
        read_table(spark, corpus_dir, "embeddings"), "vec_id", "embedding"
    )
    assert collect_sorted_rows(
        embedding_clusters(spark, corpus_dir)
    ) == brute_force_clusters(rows)


@pytest.mark.parametrize("size", [5, 120])
def test_handles_invalid_rows_duplicates_and_empty_clusters(spark, tmp_path, size):
    vectors = np.random.default_rng(0).normal(size=(size, 64)).tolist()
    rows = [
        *enumerate(vectors + vectors[:1] * size),
        (1, vectors[1]),
        (2, vectors[3]),
        (None, vectors[4]),
    ]
    data_dir = write_tables(
        tmp_path,
        embeddings=make_embeddings_df(spark, rows + make_invalid_vector_rows(64)),
    )
    assert collect_sorted_rows(
        embedding_clusters(spark, data_dir)
    ) == brute_force_clusters(rows)


def test_inertia_is_null_on_int64_overflow(spark):
    df = make_embeddings_df(spark, enumerate([[-(10**9)], [10**9]] * 5), "bigint")
    vector = F.col("embedding")
    centroids = fit_centroids(df, "vec_id", vector, dimension=1, n_clusters=1, rounds=3)
    assignments = assign_clusters(df, "vec_id", vector, centroids).drop("vec_id")
    assert collect_rows(assignments) == [(0, 10**18, None, None)] * 10


@pytest.mark.parametrize("rows", [[], make_invalid_vector_rows(64)])
def test_returns_empty_result_without_valid_vectors(spark, tmp_path, rows):
    assert (
        collect_rows(
            embedding_clusters(
                spark,
                write_tables(tmp_path, embeddings=make_embeddings_df(spark, rows)),
            )
        )
        == []
    )
