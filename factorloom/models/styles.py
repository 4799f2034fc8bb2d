"""K-means clustering of stocks into styles by their mean factor scores.

Initialization is deterministic: it uses the best split of the stocks into equal-sized buckets along one
factor. The result is therefore reproducible under any partitioning, and its within-cluster sum of squares is
no greater than that split's. Each iteration is one aggregation that returns a row per style.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import avg, expr

from factorloom.defaults import FACTORS, SCORE_LIMIT
from factorloom.functions.numbers import clip, double
from factorloom.operators.ordering import with_positions
from factorloom.sources.scratch import materialize

Centroids = Sequence[Sequence[float]]

_FEATURE_COLUMNS = [f"mean_{name}" for name in FACTORS]
_CENTROID_EXPR = (
    f"array({', '.join(f'avg({feature})' for feature in _FEATURE_COLUMNS)}) AS centre"
)
# Points whose squared distance is below this differ only by floating-point noise.
_SQUARED_DISTANCE_EPSILON = 1e-24


def cluster_by_style(
    scored_df: DataFrame, num_styles: int = 5, tolerance: float = 0.01
) -> DataFrame:
    """Return each stock's mean z-scores, its ``style`` and its ``distance`` from that style's centroid.

    Iterates until the fraction of stocks closer to another centroid is at most ``tolerance``. Styles are numbered
    by their lowest stock code. There are fewer than ``num_styles`` only if there are fewer distinct points.
    """
    limit = double(SCORE_LIMIT)
    means = (
        avg(clip(f"coalesce(standardized_{n}, 0)", f"-{limit}", limit)).alias(
            f"mean_{n}"
        )
        for n in FACTORS
    )
    points_df = materialize(scored_df.groupBy("ts_code").agg(*means))
    centroids = _init_centroids(points_df, num_styles)
    if not centroids:
        return points_df.selectExpr(
            "*", "int(NULL) AS style", "double(NULL) AS distance"
        )

    clusters = _update_clusters(points_df, centroids, centroids)
    while True:
        new_centroids = [cluster.centre for cluster in clusters]
        outlier = max(cluster.farthest for cluster in clusters)
        needs_cluster = (
            len(clusters) < num_styles and outlier.gap > _SQUARED_DISTANCE_EPSILON
        )
        if needs_cluster:
            new_centroids.append(outlier.point)
        new_clusters = _update_clusters(
            points_df,
            new_centroids,
            [centroids[cluster.nearest] for cluster in clusters],
        )
        if not needs_cluster and sum(c.moved for c in new_clusters) <= tolerance * sum(
            c.stocks for c in clusters
        ):
            return _assign_labels(points_df, centroids, clusters)
        centroids, clusters = new_centroids, new_clusters


def _init_centroids(points_df: DataFrame, num_styles: int) -> Centroids:
    """Return the centroids of equal-sized buckets along the axis with the lowest within-cluster sum of squares."""
    exploded_df = points_df.selectExpr(
        "*", f"posexplode(array({', '.join(_FEATURE_COLUMNS)})) AS (axis, x)"
    )
    base_size = f"group_rows DIV {num_styles}"
    remainder = f"group_rows % {num_styles}"
    bucket_expr = f"greatest((position - 1) DIV ({base_size} + 1), (position - 1 - {remainder}) DIV greatest({base_size}, 1)) AS part"
    scatter_expr = f"count(*) * ({' + '.join(f'var_pop({feature})' for feature in _FEATURE_COLUMNS)}) AS scatter"
    ranked_df = with_positions(exploded_df, ["axis"], ["x", "ts_code"], sliced=True)
    buckets = sorted(
        ranked_df.groupBy("axis", expr(bucket_expr))
        .agg(expr(_CENTROID_EXPR), expr(scatter_expr))
        .collect()
    )
    best_axis = min(
        range(len(_FEATURE_COLUMNS)),
        key=lambda axis: round(sum(b.scatter for b in buckets if b.axis == axis), 9),
    )
    return [b.centre for b in buckets if b.axis == best_axis]


def _update_clusters(
    points_df: DataFrame, centroids: Centroids, previous_centroids: Centroids
) -> list[Row]:
    """Assign every point to its nearest centroid and return summary statistics for each non-empty cluster."""
    assigned_df = points_df.withColumns(
        {
            "now": _nearest_centroid(centroids),
            "before": _nearest_centroid(previous_centroids),
        }
    )
    # Ignore reassignments within floating-point noise, or points could oscillate between two centroids forever.
    previous_cluster_distance = (
        f"array({', '.join(map(_squared_distance_sql, centroids))})[before.centre]"
    )
    clusters_df = assigned_df.groupBy(expr("now.centre AS nearest")).agg(
        expr(_CENTROID_EXPR),
        expr("count(*) AS stocks"),
        expr(
            f"count_if({previous_cluster_distance} - now.gap > {double(_SQUARED_DISTANCE_EPSILON)}) AS moved"
        ),
        expr("min(ts_code) AS first_code"),
        expr(
            f"max(struct(now.gap AS gap, array({', '.join(_FEATURE_COLUMNS)}) AS point)) AS farthest"
        ),
    )
    return sorted(clusters_df.collect())


def _assign_labels(
    points_df: DataFrame, centroids: Centroids, clusters: Sequence[Row]
) -> DataFrame:
    cases = (
        f"WHEN {cluster.nearest} THEN struct({style} AS style, sqrt({_squared_distance_sql(cluster.centre)}) AS distance)"
        for style, cluster in enumerate(
            sorted(clusters, key=lambda cluster: cluster.first_code), start=1
        )
    )
    label = expr(f"CASE now.centre {' '.join(cases)} END")
    return (
        points_df.withColumn("now", _nearest_centroid(centroids))
        .withColumn("label", label)
        .select(*points_df.columns, "label.*")
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    candidates = ", ".join(
        f"struct({_squared_distance_sql(centroid)} AS gap, {i} AS centre)"
        for i, centroid in enumerate(centroids)
    )
    return expr(f"array_min(array({candidates}))")


def _squared_distance_sql(centre: Sequence[float]) -> str:
    return " + ".join(
        f"pow({feature} - {double(value)}, 2)"
        for feature, value in zip(_FEATURE_COLUMNS, centre)
    )
