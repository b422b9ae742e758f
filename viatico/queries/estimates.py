"""Approximate aggregates and samples for quickly exploring large sources."""

from pyspark.sql import DataFrame, SparkSession

from viatico.plans import estimates, rankings
from viatico.plans.extracts import select_valid, extract, flatten_costs
from viatico.sources.datasets import DataFolder


def approx_distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct countries in each source's change events, per day and overall."""
    return estimates.estimate_distinct_countries(
        DataFolder(spark, data_dir).read("source_changes")
    )


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many countries the sources have in common, and so how many a refresh will keep."""
    return estimates.estimate_source_overlap(extract(DataFolder(spark, data_dir)))


def approx_frequent_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: countries with at least 1% of a source's rows, which would cause join skew or fan-out."""
    data = DataFolder(spark, data_dir)
    tables = {name: data.read(name) for name in ("poblacion_costos", "source_changes")}
    return estimates.estimate_frequent_countries(
        {"cost_docs": select_valid(flatten_costs(data.cost_docs)), **tables}
    )


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily cost, Big Mac price and ageing rate per continent."""
    return estimates.estimate_cost_quantiles(DataFolder(spark, data_dir).warehouse)


def warehouse_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a reproducible random sample of five countries per continent."""
    return rankings.warehouse_sample(DataFolder(spark, data_dir).warehouse, seed=seed)
