"""K-means with a warm start from given cluster assignments, which Spark ML does not support.

The result is deterministic, and its error never exceeds that of the initial assignments.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroids = dict[int, list[float]]


def refine_clusters(
    points_df: DataFrame,
    dimensions: int,
    k: int,
    tolerance: float = 0.005,
    max_steps: int = 1000,
) -> DataFrame:
    """Iteratively reassign each ``vector`` from its initial ``cluster`` to the nearest centroid.

    Converges when the fraction of points that would still be reassigned is at most ``tolerance``,
    and adds ``sq_distance``, the squared distance from each point to its centroid. Clusters are
    numbered from 0, and all ``k`` are used if there are at least ``k`` distinct vectors. Each
    iteration is one scan with a partial aggregation, so ``points_df`` should be checkpointed.
    Raises ``RuntimeError`` if it does not converge within ``max_steps``.
    """
    cluster = F.col("cluster")
    means, _ = _compute_cluster_stats(points_df, cluster, cluster, dimensions)
    if not means:
        return points_df.withColumn("sq_distance", F.lit(0.0))
    for step in range(max_steps):
        centroids = _reseed_empty_clusters(points_df, means, k)
        nearest_cluster = _nearest_centroid(centroids)["cluster"]
        new_means, reassigned_fraction = _compute_cluster_stats(
            points_df, nearest_cluster, cluster, dimensions
        )
        if (
            step > 0
            and reassigned_fraction <= tolerance
            and len(centroids) == len(means)
        ):
            break
        cluster, means = nearest_cluster, new_means
    else:
        raise RuntimeError(f"The clusters have not settled after {max_steps} steps.")
    centroid_sql = f"map({', '.join(f'{cluster_id}, {_array_literal_sql(mean)}' for cluster_id, mean in means.items())})[cluster]"
    assigned_df = points_df.withColumn("cluster", cluster.cast("long"))
    return assigned_df.withColumn(
        "sq_distance", F.expr(_squared_distance_sql(centroid_sql, dimensions))
    )


def _compute_cluster_stats(
    points_df: DataFrame, cluster: Column, previous_cluster: Column, dimensions: int
) -> tuple[Centroids, float]:
    """Return each cluster's mean and the fraction of points that changed cluster."""
    stats = (
        points_df.select(
            "vector", cluster.alias("now"), previous_cluster.alias("before")
        )
        .groupBy("now")
        .agg(
            F.expr(
                f"array({', '.join(f'avg(vector[{i}])' for i in range(dimensions))}) AS mean"
            ),
            F.expr("count(*) AS n"),
            F.expr("count_if(now != before) AS n_moved"),
        )
        .collect()
    )
    n_points = sum(row.n for row in stats) or 1
    return {row.now: row.mean for row in stats}, sum(
        row.n_moved for row in stats
    ) / n_points


def _reseed_empty_clusters(
    points_df: DataFrame, centroids: Centroids, k: int
) -> Centroids:
    """Reseed each empty cluster with the point that is farthest from its nearest centroid."""
    centroids = dict(centroids)
    for cluster_id in sorted(set(range(k)) - set(centroids)):
        farthest_point = F.max(
            F.struct(_nearest_centroid(centroids)["sq_distance"], "vector")
        )
        sq_distance, vector = points_df.agg(farthest_point).first()[0]
        if sq_distance < 1e-20:
            break
        centroids[cluster_id] = vector
    return centroids


def _nearest_centroid(centroids: Centroids) -> Column:
    candidates = (
        f"struct({_squared_distance_sql(_array_literal_sql(centroid), len(centroid))} AS sq_distance, {cluster_id} AS cluster)"
        for cluster_id, centroid in sorted(centroids.items())
    )
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _squared_distance_sql(centroid_sql: str, dimensions: int) -> str:
    diffs = (f"(vector[{i}] - {centroid_sql}[{i}])" for i in range(dimensions))
    return " + ".join(f"{diff} * {diff}" for diff in diffs)


def _array_literal_sql(values: list[float]) -> str:
    return f"array({', '.join(f'{value!r}D' for value in values)})"
