"""Segmentation of destinations by spending level, for designing travel packages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, log, sqrt, when

from viatico.functions.costs import tier_columns
from viatico.operators.columns import filter_not_null
from viatico.operators.kmeans import fit_centroids, nearest_centroid, squared_distance
from viatico.schemas import PRICE_COLUMN, REAL, struct_of
from viatico.session import create_local_df

_AMOUNT_COLUMNS = [*tier_columns("promedio"), PRICE_COLUMN]
_FEATURE_COLUMNS = [f"log_{name}" for name in _AMOUNT_COLUMNS]


@dataclass(frozen=True)
class Segmentation:
    """Clustering result. ``members`` holds each country's segment and distance to the segment mean in ``means``."""

    members: DataFrame
    means: DataFrame


def spend_segments(warehouse: DataFrame, n_segments: int = 4) -> Segmentation:
    """Cluster countries with k-means on their log-transformed average costs and burger price.

    Only countries whose amounts are all positive and finite are included. Segments are numbered from 1, cheapest first.
    """
    log_cols = [when(col(name) < float("inf"), log(name)) for name in _AMOUNT_COLUMNS]
    features_df = filter_not_null(
        warehouse.select("pais", *log_cols).toDF("pais", *_FEATURE_COLUMNS),
        _FEATURE_COLUMNS,
    )
    centroids, means = fit_centroids(features_df, _FEATURE_COLUMNS, n_segments)

    sorted_means = sorted(means, key=lambda mean: (sum(mean), mean))
    schema = struct_of(**dict.fromkeys(_FEATURE_COLUMNS, REAL)).add(
        "segment", "integer"
    )
    means_df = create_local_df(
        warehouse.sparkSession,
        [(*mean, n) for n, mean in enumerate(sorted_means, 1)],
        schema,
    )
    if not means:
        return Segmentation(
            features_df.select(
                "pais", lit(1).alias("segment"), lit(0.0).alias("distance")
            ),
            means_df,
        )

    cluster_id = col("group")
    cluster_mean = [lit(list(values))[cluster_id] for values in zip(*means)]
    members_df = features_df.withColumn(
        "group", nearest_centroid(_FEATURE_COLUMNS, centroids)
    ).select(
        "pais",
        lit([sorted_means.index(mean) + 1 for mean in means])[cluster_id].alias(
            "segment"
        ),
        sqrt(squared_distance(_FEATURE_COLUMNS, cluster_mean)).alias("distance"),
    )
    return Segmentation(members_df, means_df)
