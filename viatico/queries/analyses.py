"""Analyses of the existing warehouse."""

from pyspark.sql import DataFrame, SparkSession

from viatico.jobs.exports import publish_report
from viatico.plans import correlations, insights, rankings, summaries
from viatico.sources.datasets import DataFolder
from viatico.storage.store import Store


def price_vs_lodging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries by Big Mac price, with their lodging, food and daily costs."""
    return insights.price_vs_lodging(DataFolder(spark, data_dir).warehouse)


def price_vs_lodging_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's top 12 countries by unrounded Big Mac price."""
    return insights.price_vs_lodging_report(DataFolder(spark, data_dir).warehouse)


def ageing_vs_entertainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries by ageing rate, with entertainment costs and population."""
    return insights.ageing_vs_entertainment(DataFolder(spark, data_dir).warehouse)


def ageing_vs_entertainment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's top 12 countries by ageing rate, with all three entertainment tiers."""
    return insights.ageing_vs_entertainment_report(
        DataFolder(spark, data_dir).warehouse
    )


def cheapest_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 cheapest countries by low-tier daily cost."""
    return insights.cheapest_destinations(DataFolder(spark, data_dir).warehouse)


def cheapest_destinations_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's 12 cheapest countries with an ageing rate; incomplete totals sort first."""
    return insights.cheapest_destinations_report(DataFolder(spark, data_dir).warehouse)


def continent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country count and mean ageing rate, Big Mac price and costs per continent, most expensive first."""
    return insights.continent_summary(DataFolder(spark, data_dir).warehouse)


def continent_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continent summary with the report's column names."""
    return insights.continent_summary_report(DataFolder(spark, data_dir).warehouse)


def insight_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the four-part report and return its numeric values in long format."""
    return insights.unpivot_report(
        publish_report(
            DataFolder(spark, data_dir).warehouse_path, Store(spark, out_dir)
        )
    )


def sql_report(
    spark: SparkSession, data_dir: str, query: str = summaries.REGION_SUMMARY_QUERY
) -> DataFrame:
    """Run a SQL query on the warehouse and round its result; defaults to a summary per region."""
    return insights.sql_report(DataFolder(spark, data_dir).warehouse, query)


def insight_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate price with lodging, ageing with entertainment, and ageing with cost, per continent."""
    return correlations.insight_correlations(DataFolder(spark, data_dir).warehouse)


def insight_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute worldwide rank correlations between price, ageing rate and cost."""
    return correlations.insight_rank_correlations(DataFolder(spark, data_dir).warehouse)


def daily_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's daily cost in the low, average and high tiers."""
    return summaries.daily_budgets(DataFolder(spark, data_dir).warehouse)


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the warehouse to the region, continent and world levels."""
    return summaries.geography_rollup(DataFolder(spark, data_dir).warehouse)


def population_weighted_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population-weighted mean ageing rate, Big Mac price and daily cost per continent."""
    return summaries.population_weighted_summary(DataFolder(spark, data_dir).warehouse)


def ageing_band_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate costs by continent and five-point ageing rate band."""
    return summaries.ageing_band_costs(DataFolder(spark, data_dir).warehouse)


def price_quartile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily costs by Big Mac price quartile."""
    return summaries.price_quartile_segments(DataFolder(spark, data_dir).warehouse)


def cost_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the daily budget by category for each continent and tier."""
    return summaries.cost_structure(DataFolder(spark, data_dir).warehouse)


def cheapest_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three cheapest countries per region and tier."""
    return rankings.cheapest_per_region(DataFolder(spark, data_dir).warehouse)


def purchasing_power_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by their average daily cost measured in local Big Macs."""
    return rankings.purchasing_power_ranking(DataFolder(spark, data_dir).warehouse)


def similar_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's three nearest neighbours by average-tier costs."""
    return rankings.similar_destinations(DataFolder(spark, data_dir).warehouse)
