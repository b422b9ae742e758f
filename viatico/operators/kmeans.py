"""Deterministic k-means: the result depends only on the points, not on a seed or on partitioning.

MLlib samples its initial centroids per partition, so its result changes with the file layout. Here
Lloyd's algorithm is initialized with equal-sized clusters ordered by coordinate sum. Each iteration is one
scan that aggregates to ``k`` rows.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    struct,
)

from viatico.operators.ordered import with_cumulative_weight, with_range_bucket
from viatico.storage.scratch import materialize

Centroid = tuple[float, ...]

# Centroids are rounded so that floating-point summation order across tasks does not affect them.
_CENTROID_DECIMALS = 10
# Squared distances up to this value are treated as centroid rounding error.
_SQUARED_DISTANCE_TOLERANCE = 1e-18
# Resolution at which coordinate sums are binned during initialization.
_SUM_BIN_WIDTH = 1e-4


def fit_centroids(
    points: DataFrame, feature_cols: Sequence[str], k: int, tolerance: float = 0.01
) -> tuple[list[Centroid], list[Centroid]]:
    """Return centroids that split the points into ``k`` non-empty clusters, and the means of those clusters.

    There are fewer clusters only if there are fewer than ``k`` distinct points. ``tolerance`` is the maximum
    fraction of points that may be closer to another cluster's mean than to their own.
    """
    previous = None
    centroids = _init_centroids(points, feature_cols, k)
    while centroids:
        means, reassigned_fraction = _run_lloyd_iteration(
            points, feature_cols, centroids, previous
        )
        if len(means) < k and (
            farthest_point := _find_farthest_point(points, feature_cols, means)
        ):
            previous = None
            centroids = [*means, farthest_point]
        elif len(means) < len(centroids):
            previous, centroids = None, means
        elif reassigned_fraction <= tolerance:
            return previous, centroids
        else:
            previous, centroids = centroids, means
    return [], []


def squared_distance(
    feature_cols: Sequence[str], centroid: Sequence[float | Column]
) -> Column:
    differences = [col(name) - value for name, value in zip(feature_cols, centroid)]
    return reduce(add, (difference * difference for difference in differences))


def nearest_centroid(
    feature_cols: Sequence[str], centroids: Sequence[Centroid]
) -> Column:
    """Return the index of the nearest centroid, breaking ties by lowest index."""
    distances = _squared_distances(feature_cols, centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _squared_distances(
    feature_cols: Sequence[str], centroids: Sequence[Centroid]
) -> Column:
    return array(*(squared_distance(feature_cols, centroid) for centroid in centroids))


def _round_centroid(values: Sequence[float]) -> Centroid:
    return tuple(round(value, _CENTROID_DECIMALS) for value in values)


def _init_centroids(
    points: DataFrame, feature_cols: Sequence[str], k: int
) -> list[Centroid]:
    """Return the means of ``k`` equal-sized clusters by coordinate sum, splitting boundary points by weight."""
    sum_bin = floor(reduce(add, map(col, feature_cols)) / _SUM_BIN_WIDTH)
    agg_exprs = [
        count("*").alias("n"),
        *(avg(name).alias(name) for name in feature_cols),
    ]
    bins = with_range_bucket(
        materialize(points.groupBy(sum_bin.alias("level")).agg(*agg_exprs)),
        col("level"),
    )
    exploded = with_cumulative_weight(bins, [], ["level"], col("n")).withColumn(
        "group", explode(lit(list(range(k))))
    )
    size = col("total") / k
    cluster = col("group")
    start = col("preceding")
    overlap = least(start + col("n"), (cluster + 1) * size) - greatest(
        start, cluster * size
    )
    weighted = exploded.withColumn("weight", overlap).filter(col("weight") > 0)
    means = [
        F.sum(col(name) * col("weight")) / F.sum("weight") for name in feature_cols
    ]
    return [
        _round_centroid(mean)
        for _, *mean in sorted(weighted.groupBy("group").agg(*means).collect())
    ]


def _run_lloyd_iteration(
    points: DataFrame,
    feature_cols: Sequence[str],
    centroids: list[Centroid],
    previous: list[Centroid] | None,
) -> tuple[list[Centroid], float]:
    """Return the means of the non-empty clusters and the fraction of points that changed cluster."""
    is_reassigned = (
        nearest_centroid(feature_cols, previous) != col("group")
        if previous
        else lit(True)
    )
    clusters = sorted(
        points.withColumn("group", nearest_centroid(feature_cols, centroids))
        .groupBy("group")
        .agg(
            count("*").alias("n"),
            count_if(is_reassigned).alias("moved"),
            array(*map(avg, feature_cols)).alias("mean"),
        )
        .collect()
    )
    reassigned_fraction = sum(cluster.moved for cluster in clusters) / sum(
        cluster.n for cluster in clusters
    )
    return [_round_centroid(cluster.mean) for cluster in clusters], reassigned_fraction


def _find_farthest_point(
    points: DataFrame, feature_cols: Sequence[str], centroids: list[Centroid]
) -> Centroid | None:
    """Return the point farthest from its nearest centroid, to seed an empty cluster, or None if all are centroids."""
    sq_distance = array_min(_squared_distances(feature_cols, centroids))
    max_sq_distance, *point = points.agg(
        F.max(struct(sq_distance, *feature_cols))
    ).first()[0]
    return (
        _round_centroid(point)
        if max_sq_distance > _SQUARED_DISTANCE_TOLERANCE
        else None
    )
