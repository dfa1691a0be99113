"""Cluster referee seasons by officiating style for exploratory analysis."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whistlebook.operators.warehouse.marts import RANKING_KEY
from whistlebook.sources.scratch import materialize_with_metrics

_RATE_COLUMNS = {
    "rate_amarillas": "total_amarillas",
    "rate_faltas": "total_faltas",
    "rate_penaltis": "total_penaltis",
}

# k-means can reach a poor local optimum. Retry with a new seed if within-cluster variance exceeds this fraction of
# the total variance. Runs that do not converge or that produce an empty cluster are always discarded.
_POOR_CLUSTERING_THRESHOLD = 0.6
_MAX_STARTS = 8

# A k-means run has converged once no centroid moves more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 1e-3
_MAX_ITERATIONS = 100


class _KMeansResult(NamedTuple):
    """The result of one k-means run. Results sort by within-cluster variance ratio; lower is better."""

    spread_within: float
    centres: list[list[float]]


def referee_style_clusters(
    totals: DataFrame, n_clusters: int = 4, min_matches: int = 3
) -> DataFrame:
    """Run k-means on the standardised card, foul and penalty rates of referee seasons with at least `min_matches`.

    Clusters are numbered by ascending yellow card rate, so cluster 0 is the most lenient.

    Raises:
        ArithmeticError: If no run converges to `n_clusters` non-empty clusters.
    """
    n_matches = F.col("partidos_dirigidos")
    rates, metrics = materialize_with_metrics(
        totals.filter(n_matches >= min_matches).select(
            *RANKING_KEY,
            *(
                (F.col(total) / n_matches).alias(rate)
                for rate, total in _RATE_COLUMNS.items()
            ),
        ),
        "rates",
        **{f"mean_{rate}": F.avg(rate) for rate in _RATE_COLUMNS},
        **{
            f"scale_{rate}": F.when(
                F.min(rate) < F.max(rate), 1 / F.stddev_pop(rate)
            ).otherwise(0)
            for rate in _RATE_COLUMNS
        },
    )
    point = F.array(
        *(
            (F.col(rate) - metrics[f"mean_{rate}"]) * metrics[f"scale_{rate}"]
            for rate in _RATE_COLUMNS
        )
    )
    scaled_rates = rates.withColumn("point", point)
    centres = _fit_centroids(scaled_rates.groupBy("point").count(), n_clusters)
    distances = F.array(*map(_squared_distance, centres)).cast("array<double>")
    nearest_cluster = (
        F.array_position(distances, F.array_min(distances)).cast("int") - 1
    )
    return scaled_rates.select(*rates.columns, nearest_cluster.alias("cluster_id"))


def _fit_centroids(points: DataFrame, n_clusters: int) -> list[list[float]]:
    """Fit k-means on the distinct `points`, weighted by `count`, and return the sorted centroids of the best run."""
    total_sum_of_squares = F.sum(
        F.col("count") * _squared_distance([0.0] * len(_RATE_COLUMNS))
    )
    points, metrics = materialize_with_metrics(
        points, "points", n=F.count("*"), spread=total_sum_of_squares
    )
    if (metrics["n"] or 0) <= n_clusters:
        return sorted(row.point for row in points.take(n_clusters))
    vectors = points.select(array_to_vector("point").alias("features"), "count")
    results = []
    for seed in range(_MAX_STARTS):
        model = KMeans(
            k=n_clusters,
            weightCol="count",
            seed=seed,
            maxIter=_MAX_ITERATIONS,
            tol=_CONVERGENCE_TOLERANCE,
        ).fit(vectors)
        summary = model.summary
        if (
            summary.numIter < _MAX_ITERATIONS
            and sum(size > 0 for size in summary.clusterSizes) == n_clusters
        ):
            centres = sorted(centre.tolist() for centre in model.clusterCenters())
            results.append(
                _KMeansResult(summary.trainingCost / metrics["spread"], centres)
            )
            if results[-1].spread_within <= _POOR_CLUSTERING_THRESHOLD:
                break
    if not results:
        raise ArithmeticError(
            f"None of {_MAX_STARTS} starts settled on {n_clusters} styles within {_MAX_ITERATIONS} steps"
        )
    return min(results).centres


def _squared_distance(centre: list[float]) -> Column:
    return sum((F.get("point", axis) - value) ** 2 for axis, value in enumerate(centre))
