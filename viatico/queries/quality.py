"""Data quality checks and profiling for the sources and the warehouse, plus country name cleanup."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from viatico.jobs.extraction import MALFORMED_REPORT, write_quarantine
from viatico.jobs.refresh import PREVIEW_COLUMNS, PREVIEW_ROWS
from viatico.operators import profiling
from viatico.operators.columns import union_by_name
from viatico.plans import country_names, document_profiles, plausibility
from viatico.plans.extracts import (
    select_valid,
    extract,
    flatten_costs,
    flatten_prices,
    select_rejected,
)
from viatico.plans.integration import union_sources
from viatico.schemas import COST_COLLECTIONS, PRICE_COLLECTION
from viatico.sources.datasets import DataFolder
from viatico.storage.scratch import materialize
from viatico.storage.store import Store

log = logging.getLogger(__name__)

_TABLES = ("envejecimiento", "poblacion_costos", "datos_integrados")


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in every table and collection."""
    data = DataFolder(spark, data_dir)
    datasets = {name: data.scan(name) for name in _TABLES} | {
        PRICE_COLLECTION: data.scan("price_docs")
    }
    collection_counts_df = document_profiles.collection_sizes(
        data.scan("cost_docs"), COST_COLLECTIONS
    )
    return profiling.row_counts(datasets).unionByName(collection_counts_df)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values in every column of the relational tables and the warehouse."""
    data = DataFolder(spark, data_dir)
    return union_by_name(
        profiling.null_profile(data.read(name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in _TABLES
    )


def warehouse_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five warehouse countries by name, with one column from each source."""
    return profiling.preview(
        DataFolder(spark, data_dir).warehouse,
        PREVIEW_ROWS,
        PREVIEW_COLUMNS,
        order_by=["pais"],
    )


def field_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each collection's top-level fields and whether they appear in its first document."""
    return document_profiles.field_listing(DataFolder(spark, data_dir).documents)


def document_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every nested path in the collections with its observed JSON types."""
    return document_profiles.document_schema_profile(
        DataFolder(spark, data_dir).documents
    )


def malformed_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents rejected during extraction to a quarantine table, with the rejection reason."""
    data = DataFolder(spark, data_dir)
    malformed_df = select_rejected(flatten_costs(data.cost_docs)).unionByName(
        select_rejected(flatten_prices(data.price_docs))
    )
    return write_quarantine(malformed_df, Store(spark, out_dir).table(MALFORMED_REPORT))


def unusable_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the costs, prices and populations that become null during extraction, with their raw text."""
    return document_profiles.unusable_numbers(DataFolder(spark, data_dir))


def misfiled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cost documents stored in the wrong continent's collection, whose next delivery will delete them."""
    return document_profiles.misfiled_documents(
        select_valid(flatten_costs(DataFolder(spark, data_dir).cost_docs))
    )


def repeated_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate country names within each source and flag those that would fail a load."""
    return country_names.repeated_countries(extract(DataFolder(spark, data_dir)))


def unmatched_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the countries dropped by the joins and the sources they are missing from."""
    return country_names.unmatched_countries(extract(DataFolder(spark, data_dir)))


def integrate_folded_names(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the sources on country name, ignoring case and accents, and report ambiguous names."""
    aligned_df = materialize(
        country_names.align_by_normalized_name(extract(DataFolder(spark, data_dir)))
    )
    report_table = Store(spark, out_dir).table("ambiguous_names")
    if n_ambiguous := report_table.replace(
        country_names.find_ambiguous_names(aligned_df)
    ).count():
        log.warning(
            "left out %d ambiguous names; they are listed in %s",
            n_ambiguous,
            report_table.path,
        )
    return country_names.integrate_normalized_matches(aligned_df)


def name_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fuzzy name matches for countries that have costs but no price or ageing rate."""
    return country_names.name_match_suggestions(extract(DataFolder(spark, data_dir)))


def name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the spelling variants of each country name across all sources."""
    data = DataFolder(spark, data_dir)
    return country_names.name_clusters(
        [union_sources(extract(data)), data.read("poblacion_costos")]
    )


def integrate_repaired_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the sources, recovering unmatched names that differ by typos, case or accents."""
    return country_names.integrate_repaired_names(extract(DataFolder(spark, data_dir)))


def attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ageing rows whose geography or population conflicts with the warehouse."""
    data = DataFolder(spark, data_dir)
    return plausibility.attribute_conflicts(data.ageing, data.warehouse)


def reconcile_population_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the warehouse costs with the median of each country's relational cost records."""
    data = DataFolder(spark, data_dir)
    return plausibility.reconcile_population_costs(
        data.read("poblacion_costos"), data.warehouse
    )


def tier_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find costs that are negative or whose tiers are out of order."""
    return plausibility.tier_order_violations(DataFolder(spark, data_dir).warehouse)


def cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find costs that are outliers for their region, such as amounts in the wrong currency."""
    return plausibility.cost_outliers(DataFolder(spark, data_dir).warehouse)
