"""Warehouse and price history, built from snapshots and the change feed."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from viatico.jobs import refresh
from viatico.plans import changes, snapshots
from viatico.plans.extracts import extract
from viatico.sources.datasets import DataFolder
from viatico.storage.scratch import ScratchFolder
from viatico.storage.store import Store

DEFAULT_MOMENT = datetime(2026, 3, 8, tzinfo=timezone.utc)


def snapshot_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each announced snapshot's row counts and whether it passes load validation."""
    data = DataFolder(spark, data_dir)
    notices = data.read("snapshot_notices")
    return snapshots.build_run_log(
        notices, snapshots.align_snapshots(notices, data.read("snapshot_records"))
    )


def warehouse_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD type 2 history of each country across the loadable snapshots."""
    data = DataFolder(spark, data_dir)
    with ScratchFolder(spark) as scratch:
        versions = snapshots.warehouse_history(
            data.read("snapshot_notices"), data.read("snapshot_records"), scratch
        )
        return Store(spark, out_dir).table("warehouse_history").replace(versions)


def snapshot_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the added, changed, unchanged and removed countries in each loadable snapshot."""
    data = DataFolder(spark, data_dir)
    return snapshots.snapshot_churn(
        data.read("snapshot_notices"),
        data.read("snapshot_records"),
        ScratchFolder(spark),
    )


def refresh_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    raise_if_refused: bool = False,
) -> DataFrame:
    """Load the latest announced snapshot, quarantining duplicate countries instead of rejecting the snapshot."""
    data = DataFolder(spark, data_dir)
    target = Store(spark, out_dir).warehouse
    if latest := next(
        snapshots.iter_snapshots_newest_first(data.read("snapshot_notices")), None
    ):
        sources = snapshots.snapshot_sources(
            data.read("snapshot_records"), latest.snapshot_id
        )
        report = refresh.refresh_with_quarantine(sources, target, latest.taken_at)
        if raise_if_refused:
            report.raise_if_refused()
    return target.read()


def warehouse_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = DEFAULT_MOMENT
) -> DataFrame:
    """Reconstruct the warehouse as a refresh would have built it from the changes received up to ``moment``."""
    data = DataFolder(spark, data_dir)
    return changes.warehouse_as_of(extract(data), data.read("source_changes"), moment)


def edit_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of change event arrival latency per source."""
    return changes.edit_delays(DataFolder(spark, data_dir).read("source_changes"))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's Big Mac prices with their validity intervals."""
    return changes.price_history(DataFolder(spark, data_dir).read("source_changes"))


def daily_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean Big Mac price per continent and day."""
    data = DataFolder(spark, data_dir)
    return changes.daily_price_index(data.read("source_changes"), data.warehouse)
