"""Deterministic k-means: the result depends only on the data, not on a seed or on partitioning."""

import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, array_min, count, expr, struct, transform

Centroids = list[list[float]]


def fit_centroids(
    points: DataFrame, vector_col: str, n_dims: int, initial_cluster: Column, tol: float
) -> tuple[Centroids, Centroids]:
    """Run Lloyd's algorithm from `initial_cluster` until at most a fraction `tol` of points would be reassigned.

    Each iteration is one aggregation that returns a count and coordinate sums per (current cluster,
    nearest cluster) pair. The sums are decimal, so summation order does not affect the result.
    `points` is read once per iteration and should be checkpointed.

    Returns:
        The centroids used to assign the points, and the mean of the points assigned to each.
    """
    sums = array(
        *(
            expr(f"sum(CAST({vector_col}[{dim}] AS decimal(28,15)))")
            for dim in range(n_dims)
        )
    )

    def collect_transitions(
        current_cluster: Column, nearest_cluster: Column
    ) -> list[Row]:
        grouped = points.groupBy(
            current_cluster.alias("present"), nearest_cluster.alias("preferred")
        )
        return grouped.agg(count("*").alias("points"), sums.alias("sums")).collect()

    means = list(
        _cluster_means(collect_transitions(initial_cluster, initial_cluster)).values()
    )
    transitions = collect_transitions(
        initial_cluster, nearest_centroid(vector_col, means)
    )
    while True:
        updated_means = _cluster_means(transitions)
        centroids, means = [means[cluster] for cluster in updated_means], list(
            updated_means.values()
        )
        transitions = collect_transitions(
            nearest_centroid(vector_col, centroids), nearest_centroid(vector_col, means)
        )
        n_reassigned = sum(
            row.points for row in transitions if row.present != row.preferred
        )
        if n_reassigned <= tol * sum(row.points for row in transitions):
            return centroids, means


def centroid_distances(vector_col: str, centroids: Centroids) -> Column:
    """Return the Euclidean distance from a vector to each centroid."""
    return expr(
        f"transform(from_json('{json.dumps(centroids)}', 'array<array<double>>'), centre -> "
        f"sqrt(aggregate(zip_with({vector_col}, centre, (x, c) -> (x - c) * (x - c)), 0D, (sum, term) -> sum + term)))"
    )


def nearest_centroid(vector_col: str, centroids: Centroids) -> Column:
    """Return the index of the nearest centroid, breaking ties by lowest index."""
    indexed = transform(
        centroid_distances(vector_col, centroids),
        lambda dist, i: struct(dist.alias("far"), i.alias("index")),
    )
    return array_min(indexed)["index"]


def _cluster_means(transitions: list[Row]) -> dict[int, list[float]]:
    """Return the mean of the points nearest to each centroid. Empty clusters are dropped."""
    rows_by_cluster = defaultdict(list)
    for row in transitions:
        rows_by_cluster[row.preferred].append(row)
    return {
        cluster: [
            float(sum(dim_sums) / sum(row.points for row in rows))
            for dim_sums in zip(*(row.sums for row in rows))
        ]
        for cluster, rows in sorted(rows_by_cluster.items())
    }
