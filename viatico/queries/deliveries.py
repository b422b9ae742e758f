"""Queries that inspect and load the delivered CSV and JSON files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from viatico.jobs import document_load, end_to_end, relational_load
from viatico.operators.columns import union_by_name
from viatico.plans import delivery_checks
from viatico.plans.table_rules import AGEING_RULES, POPULATION_RULES, TableRules
from viatico.sources import csv_files, json_files
from viatico.sources.datasets import DataFolder
from viatico.storage.scratch import materialize
from viatico.storage.store import Store

log = logging.getLogger(__name__)


def csv_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every cell of the readable CSV files with its normalised header, and report unreadable files."""
    parsed_files = materialize(
        csv_files.split_files(DataFolder(spark, data_dir).read("csv_files"))
    )
    report_table = Store(spark, out_dir).table("unreadable_files")
    if n_unreadable := report_table.replace(
        csv_files.get_unreadable_files(parsed_files)
    ).count():
        log.warning(
            "%d files are unreadable; they are listed in %s",
            n_unreadable,
            report_table.path,
        )
    return csv_files.explode_cells(parsed_files)


def csv_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each target column for CSV values that are absent, missing or invalid for its type."""
    return delivery_checks.csv_value_profile(
        DataFolder(spark, data_dir).read("csv_files")
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count CSV files and records by their missing and unexpected columns."""
    return delivery_checks.csv_header_drift(
        DataFolder(spark, data_dir).read("csv_files")
    )


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the duplicate primary keys that would cause a load to reject CSV files."""
    return delivery_checks.find_duplicate_csv_keys(
        DataFolder(spark, data_dir).read("csv_files")
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact copies of earlier CSV and JSON files, whose rows without a key would be loaded twice."""
    data = DataFolder(spark, data_dir)
    return union_by_name(
        delivery_checks.find_duplicate_files(data.scan(dataset), target_col).select(
            lit(dataset).alias("delivery"), "*"
        )
        for dataset, target_col in {
            "csv_files": "tabla",
            "json_files": "coleccion",
        }.items()
    )


def load_relational_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite both relational tables from the CSV files and return each file's load status."""
    files = DataFolder(spark, data_dir).read("csv_files")
    return relational_load.load_relational_sources(files, Store(spark, out_dir))


def load_ageing_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the ageing table from its CSV files, generating missing keys, and read it back."""
    return _load_one_table(
        DataFolder(spark, data_dir), AGEING_RULES, Store(spark, out_dir)
    )


def load_population_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the population and cost table from its CSV files, and read it back."""
    return _load_one_table(
        DataFolder(spark, data_dir), POPULATION_RULES, Store(spark, out_dir)
    )


def json_document_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document in the JSON files, regardless of each file's top-level structure."""
    documents = json_files.filter_documents(
        json_files.explode_documents(DataFolder(spark, data_dir).read("json_files"))
    )
    n_fields = json_files.count_fields(col("doc")).alias("n_fields")
    return documents.select(
        "file_id", "coleccion", "doc_no", "given_id", n_fields, "doc"
    )


def json_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each JSON file would load, and how many of its documents would be stored or rejected."""
    exploded = json_files.explode_documents(
        DataFolder(spark, data_dir).read("json_files")
    )
    return json_files.get_load_outcomes(materialize(exploded.drop("doc")))


def load_document_collections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the JSON files into a copy of the existing collections and return the stored documents."""
    data = DataFolder(spark, data_dir)
    store = _init_store_with_existing_collections(data, out_dir)
    document_load.load_document_collections(data.read("json_files"), store)
    return document_load.list_documents(store.documents.read())


def manifest_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the JSON files into a copy of the existing collections and return each collection's load outcome."""
    data = DataFolder(spark, data_dir)
    store = _init_store_with_existing_collections(data, out_dir)
    return document_load.load_document_collections(data.read("json_files"), store)


def files_to_insights(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raise_if_refused: bool = False,
) -> DataFrame:
    """Run the full pipeline, from the raw files through both stores and the warehouse to the continent summary."""
    data = DataFolder(spark, data_dir)
    store = _init_store_with_existing_collections(data, out_dir)
    return end_to_end.files_to_insights(
        data.read("csv_files"), data.read("json_files"), store, None, raise_if_refused
    )


def _load_one_table(data: DataFolder, rules: TableRules, store: Store) -> DataFrame:
    relational_load.load_table(data.read("csv_files"), rules, store)
    return store.table(rules.name).read()


def _init_store_with_existing_collections(
    data: DataFolder, out_dir: str | None
) -> Store:
    store = Store(data.spark, out_dir)
    if not store.documents.exists():
        document_load.import_collections(data.documents, store)
    return store
