"""Deterministic k-means clustering.

MLlib initialises its centroids from a sample, which depends on the partitioning even with a fixed
seed. Cluster assignments stored in a dimension must be stable across rebuilds of the same data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroid = tuple[float, ...]

# Decimal sums are exact, so they do not depend on summation order.
_EXACT_DECIMAL_TYPE = "decimal(24,9)"


def nearest_centroid(features: Sequence[str], centroids: dict[int, Centroid]) -> Column:
    """Return a struct of the ``squared_distance`` to the nearest centroid and its ``cluster_no``."""
    candidates = [
        f"named_struct('squared_distance', {_squared_distance_sql(features, centroid)}, 'cluster_no', {cluster_no}L)"
        for cluster_no, centroid in centroids.items()
    ]
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def fit_centroids(
    points: DataFrame,
    features: Sequence[str],
    initial_assignment: Column,
    num_clusters: int,
    tolerance: float = 0.005,
) -> dict[int, Centroid]:
    """Run k-means from ``initial_assignment`` until the fraction of reassigned points is at most ``tolerance``.

    Each iteration is one aggregation that returns a row per cluster. An empty cluster is reseeded
    with the point farthest from its nearest centroid. ``points`` should be cached.
    """
    previous_assignment = F.lit(None)
    assignment = initial_assignment
    while True:
        cluster_stats = (
            points.groupBy(assignment.alias("cluster_no"))
            .agg(
                F.count("*").alias("members"),
                F.count_if(~assignment.eqNullSafe(previous_assignment)).alias(
                    "newcomers"
                ),
                F.array(
                    *[
                        F.avg(F.col(name).cast(_EXACT_DECIMAL_TYPE)).cast("double")
                        for name in features
                    ]
                ).alias("centre"),
            )
            .collect()
        )
        centroids = {row.cluster_no: tuple(row.centre) for row in cluster_stats}
        empty_clusters = sorted(set(range(num_clusters)) - set(centroids))
        farthest_point = (
            _find_farthest_point(points, features, centroids)
            if centroids and empty_clusters
            else None
        )
        if farthest_point:
            centroids[empty_clusters[0]] = farthest_point
        elif sum(row.newcomers for row in cluster_stats) <= tolerance * sum(
            row.members for row in cluster_stats
        ):
            return centroids
        previous_assignment = assignment
        assignment = nearest_centroid(features, centroids)["cluster_no"]


def _find_farthest_point(
    points: DataFrame, features: Sequence[str], centroids: dict[int, Centroid]
) -> Centroid | None:
    squared_distance = nearest_centroid(features, centroids)["squared_distance"]
    # Centroids are accurate to nine decimal places, so treat points within this threshold as equal to one.
    candidates = points.filter(squared_distance > 1e-16)
    farthest = candidates.agg(F.max(F.array(squared_distance, *features))).first()[0]
    return tuple(farthest[1:]) if farthest else None


def _squared_distance_sql(features: Sequence[str], centroid: Centroid) -> str:
    return " + ".join(
        f"pow(`{name}` - ({coordinate!r}D), 2)"
        for name, coordinate in zip(features, centroid)
    )
