"""End-to-end pipeline: load source files into both stores, refresh the warehouse and build the summary."""

from datetime import datetime

from pyspark.sql import DataFrame

from viatico.jobs.document_load import load_document_collections
from viatico.jobs.refresh import refresh_warehouse
from viatico.jobs.relational_load import load_relational_sources
from viatico.plans.insights import continent_summary
from viatico.session import run_concurrently
from viatico.storage.store import Store


def files_to_insights(
    csv_files: DataFrame,
    json_files: DataFrame,
    store: Store,
    run_time: datetime | None = None,
    raise_if_refused: bool = False,
) -> DataFrame:
    """Load the CSV and JSON files, refresh the warehouse from them, and summarise it by continent.

    A rejected refresh leaves no new data to summarise, so the result is empty unless ``raise_if_refused`` is set,
    in which case an error is raised.
    """
    run_concurrently(
        store.spark,
        lambda: load_relational_sources(csv_files, store),
        lambda: load_document_collections(json_files, store),
    )
    report = refresh_warehouse(store, store.warehouse, run_time)
    if raise_if_refused:
        report.raise_if_refused()
    warehouse_df = store.warehouse.read()
    return continent_summary(warehouse_df.limit(0) if report.refusal else warehouse_df)
