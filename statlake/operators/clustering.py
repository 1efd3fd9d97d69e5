"""Deterministic k-means. Spark ML's version uses random initial centroids that depend on input partitioning."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Point = tuple[float, ...]


@dataclass(frozen=True)
class Cluster:
    """Summary statistics for the points that share a ``label``: count, mean and range of each feature."""

    label: int
    size: int
    mean: Point
    extent: Point


def nearest_centroid(feature_cols: Sequence[str], centroids: Sequence[Point]) -> Column:
    """Return the 1-based index of each point's nearest centroid. Ties resolve to the lowest index."""

    def build_squared_distance_sql(centroid: Point) -> str:
        return " + ".join(
            f"pow(`{feature}` - ({value!r}D), 2)"
            for feature, value in zip(feature_cols, centroid)
        )

    distances = F.expr(
        f"array({', '.join(map(build_squared_distance_sql, centroids))})"
    )
    return F.array_position(distances, F.array_min(distances)).cast("int")


def k_means(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    initial_label: Column,
    k: int,
    tolerance: float = 0.01,
    max_passes: int = 200,
) -> tuple[Column, list[Cluster]]:
    """Run Lloyd's algorithm starting from ``initial_label`` and return the label expression and the clusters.

    Each iteration is one scan that produces k rows and never increases the sum of squared distances. The algorithm
    converges when the fraction of points closer to another cluster's mean than to their own is at most ``tolerance``.
    Fewer than k clusters are returned only if there are fewer than k distinct points. ``points_df`` must not be empty.
    Raises ``RuntimeError`` if the clusters have not converged after ``max_passes`` iterations.
    """
    clusters, _ = _compute_cluster_stats(
        points_df, feature_cols, initial_label, initial_label
    )
    label = None
    for _ in range(max_passes):
        centroids = _compute_centroids(clusters, k)
        # A point is not reassigned if its nearest centroid belongs to its current cluster.
        current_index = (
            F.lit(0)
            if label is None
            else F.array_position(F.lit([cluster.label for cluster in clusters]), label)
        )
        new_label = nearest_centroid(feature_cols, centroids)
        new_clusters, num_reassigned = _compute_cluster_stats(
            points_df, feature_cols, new_label, current_index
        )
        if len(centroids) == len(clusters) and num_reassigned <= tolerance * sum(
            cluster.size for cluster in clusters
        ):
            return label, clusters
        label, clusters = new_label, new_clusters
    raise RuntimeError(f"the clusters were still moving after {max_passes} passes")


def _compute_cluster_stats(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    label: Column,
    previous_label: Column,
) -> tuple[list[Cluster], int]:
    """Return the cluster statistics per ``label`` and the number of points reassigned from ``previous_label``."""
    rows = (
        points_df.select(
            *feature_cols, label.alias("_label"), previous_label.alias("_before")
        )
        .groupBy("_label")
        .agg(
            F.count("*").alias("size"),
            F.array(*map(F.avg, feature_cols)).alias("mean"),
            F.array(
                *(F.max(feature) - F.min(feature) for feature in feature_cols)
            ).alias("extent"),
            F.count_if(F.col("_label") != F.col("_before")).alias("moved"),
        )
        .collect()
    )
    clusters = [
        Cluster(row["_label"], row.size, tuple(row.mean), tuple(row.extent))
        for row in sorted(rows)
    ]
    return clusters, sum(row.moved for row in rows)


def _compute_centroids(clusters: Sequence[Cluster], k: int) -> list[Point]:
    """Return the cluster means. If there are fewer than k, bisect the widest cluster on its longest axis."""
    widest = max(clusters, key=lambda cluster: max(cluster.extent))
    max_extent = max(widest.extent)
    if len(clusters) >= k or max_extent == 0:
        return [cluster.mean for cluster in clusters]
    split_axis = widest.extent.index(max_extent)
    split_centroids = [
        tuple(
            value + sign * max_extent * 1e-6 * (index == split_axis)
            for index, value in enumerate(widest.mean)
        )
        for sign in (-1, 1)
    ]
    return [
        cluster.mean for cluster in clusters if cluster is not widest
    ] + split_centroids
