"""Refresh the warehouse when a notification for a newer source snapshot arrives."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from viatico.jobs.refresh import refresh_warehouse
from viatico.plans.snapshots import (
    Snapshot,
    iter_snapshots_newest_first,
    snapshot_sources,
)
from viatico.schemas import INSTANT, INTEGER, TEXT, struct_of
from viatico.session import create_local_df
from viatico.storage.tables import Table
from viatico.streaming.inbox import Schedule, apply_batches

_REJECTIONS_SCHEMA = struct_of(snapshot_id=INTEGER, taken_at=INSTANT, refusal=TEXT)


def refresh_on_arrival(
    notifications_df: DataFrame,
    read_records: Callable[[], DataFrame],
    target: Table,
    schedule: Schedule | None = None,
) -> None:
    """Fully refresh the target from the latest announced snapshot that passes validation.

    The current snapshot is stored in the target's commit metadata, so a late or duplicate notification never
    rolls it back. Rejected snapshots are recorded in the ``refused_snapshots`` report. ``read_records`` is
    called on each attempt to pick up snapshots written after the stream started.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        current_snapshot = target.version().notes.get("snapshot")
        for snapshot in iter_snapshots_newest_first(batch_df):
            if current_snapshot and snapshot <= Snapshot(*current_snapshot):
                return
            sources = snapshot_sources(read_records(), snapshot.snapshot_id)
            rejection_reason = refresh_warehouse(
                sources, target, snapshot.taken_at, {"snapshot": snapshot}
            ).refusal
            if not rejection_reason:
                return
            rejection_df = create_local_df(
                target.spark,
                [(snapshot.snapshot_id, snapshot.taken_at, rejection_reason)],
                _REJECTIONS_SCHEMA,
            )
            target.report("refused_snapshots").upsert(rejection_df, ["snapshot_id"])

    apply_batches(notifications_df, target, process_batch, schedule)
