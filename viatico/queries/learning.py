"""Machine learning models fitted to the existing warehouse."""

import logging

from pyspark.sql import DataFrame, SparkSession

from viatico.models import continents, lodging, prices, segments
from viatico.sources.datasets import DataFolder
from viatico.storage.store import Store

log = logging.getLogger(__name__)


def lodging_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress lodging cost on Big Mac price and ageing rate for each continent."""
    return lodging.lodging_regression(DataFolder(spark, data_dir).warehouse)


def spend_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster the countries into four spending segments and write the segments' means."""
    segmentation = segments.spend_segments(DataFolder(spark, data_dir).warehouse)
    Store(spark, out_dir).table("segment_means").replace(segmentation.means)
    return segmentation.members


def impute_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict Big Mac prices from costs and ageing rate, impute the missing ones, and log the held-out error."""
    table = Store(spark, out_dir).table("imputed_prices")
    imputed = table.replace(
        prices.impute_prices(DataFolder(spark, data_dir).warehouse),
        prices.held_out_error,
    )
    log.info("burger prices of held-out countries: %s", table.version().notes)
    return imputed


def classify_continent(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each country's continent from its costs, price and ageing rate, and log the held-out accuracy."""
    table = Store(spark, out_dir).table("predicted_continents")
    predictions = continents.classify_continent(DataFolder(spark, data_dir).warehouse)
    classified = table.replace(predictions, continents.held_out_accuracy)
    log.info("continents of held-out countries: %s", table.version().notes)
    return classified
