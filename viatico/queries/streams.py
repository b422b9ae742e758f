"""Streaming jobs. Each runs once over the available data, or on a ``schedule``, and then reads its output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from viatico.operators.columns import union_by_name
from viatico.sources.datasets import DataFolder
from viatico.storage.store import Store
from viatico.streaming import activity, arrivals, documents, edits
from viatico.streaming.inbox import Schedule


def refresh_on_arrival(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Keep the warehouse equivalent to a full refresh from the latest valid snapshot announced."""
    data = DataFolder(spark, data_dir)
    target = Store(spark, out_dir).warehouse
    read_records = partial(data.read, "snapshot_records")
    arrivals.refresh_on_arrival(
        data.stream("snapshot_notices"), read_records, target, schedule
    )
    return target.read()


def stream_json_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Ingest JSON files into their collections as they arrive, and return the stored and rejected counts."""
    target = Store(spark, out_dir).documents
    documents.ingest_json_files(
        DataFolder(spark, data_dir).stream("json_files"), target, schedule
    )
    return documents.get_ingest_totals(target)


def stream_flatten_costs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Flatten cost documents as they arrive and quarantine the malformed ones."""
    docs_stream = DataFolder(spark, data_dir).stream("cost_docs")
    tables = documents.flatten_cost_stream(
        docs_stream, f"{Store(spark, out_dir).path}/flat_costs", schedule
    )
    return union_by_name([tables.quarantine.drop("doc"), tables.costs])


def stream_price_upserts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Apply Big Mac price upserts and deletes to a copy of the existing warehouse."""
    data = DataFolder(spark, data_dir)
    target = Store(spark, out_dir).warehouse_starting_from(data.warehouse_path)
    edits.apply_price_edits(data.stream("source_changes"), target, schedule)
    return target.read()


def stream_incremental_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Incrementally apply source changes to the integrated table so that it matches a full recompute."""
    data = DataFolder(spark, data_dir)
    target = Store(spark, out_dir).table("integrated")
    edits.maintain_warehouse(data.stream("source_changes"), data, target, schedule)
    return target.read()


def stream_continent_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Maintain the continent summary as countries are updated, moved between continents or deleted."""
    target = Store(spark, out_dir).table("continent_summary")
    edits.maintain_continent_summary(
        DataFolder(spark, data_dir).stream("source_changes"), target, schedule
    )
    return target.read()


def stream_cheapest_destinations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Maintain the 15 cheapest destinations as costs are updated or deleted."""
    target = Store(spark, out_dir).table("cheapest_destinations")
    edits.maintain_cheapest_destinations(
        DataFolder(spark, data_dir).stream("source_changes"), target, schedule
    )
    return target.read()


def stream_half_hour_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Count the changes in each 30-minute window, and how many arrived too late for that window's refresh."""
    target = Store(spark, out_dir).table("half_hour_activity")
    activity.maintain_activity(
        DataFolder(spark, data_dir).stream("source_changes"), target, schedule
    )
    return target.read()
