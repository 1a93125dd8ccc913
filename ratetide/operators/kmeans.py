"""k-means initialized from a given cluster assignment.

Spark ML picks its own initial centers. Initializing from rule-based clusters instead makes the
result reproducible and keeps the cluster labels interpretable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count_if, expr, lit

Centers = dict[int, tuple[float, ...]]


def nearest_center(feature_cols: Sequence[str], centers: Centers) -> Column:
    """Return the ID of the nearest center by Euclidean distance, breaking ties by lowest ID."""
    if len(centers) < 2:
        return lit(next(iter(centers), None)).cast("int")

    def build_distance_struct(cluster_id: int) -> str:
        deltas = [
            f"({name} - ({coord!r}D))"
            for name, coord in zip(feature_cols, centers[cluster_id])
        ]
        squared_distance = " + ".join(f"{delta} * {delta}" for delta in deltas)
        return f"struct({squared_distance} AS distance, {cluster_id} AS number)"

    return expr(f"least({', '.join(map(build_distance_struct, centers))}).number")


def fit_centers(
    points: DataFrame, feature_cols: Sequence[str], init_cluster_col: str, max_iter: int
) -> Centers:
    """Fit and return the centers for the final cluster assignment. Empty clusters stay empty.

    Each iteration is one aggregation over ``points``, so materialize it first. Stops after
    ``max_iter`` iterations, or earlier once no assignment changes.
    """
    means = [avg(name) for name in feature_cols]
    cluster = col(init_cluster_col)
    prev_cluster = lit(None)
    centers = {}
    for _ in range(max_iter):
        reassigned_count = count_if(~cluster.eqNullSafe(prev_cluster))
        cluster_stats = (
            points.groupBy(cluster.alias("cluster"))
            .agg(reassigned_count, *means)
            .collect()
        )
        centers = {
            cluster_id: tuple(center) for cluster_id, _, *center in cluster_stats
        }
        if not any(n_reassigned for _, n_reassigned, *_ in cluster_stats):
            break
        cluster, prev_cluster = nearest_center(feature_cols, centers), cluster
    return centers
