"""Count the changes in each refresh window, including those that arrived too late for that window's refresh."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
)

from viatico.functions.text import strip_key
from viatico.operators.columns import filter_nonempty_key, union_by_name
from viatico.storage.scratch import ScratchFolder
from viatico.storage.tables import Table
from viatico.streaming.inbox import (
    REFRESH_INTERVAL,
    Schedule,
    apply_batches,
    build_batch_metadata,
    is_batch_pending,
    get_state_table,
)

_WINDOW_KEY = ["window_start", "fuente"]
_COUNT_COLUMNS = ["n_changes", "n_deletes", "n_countries", "n_missed"]


def maintain_activity(
    changes_df: DataFrame, target: Table, schedule: Schedule | None = None
) -> None:
    """Maintain counts of changes, deletes, distinct countries and late changes per 30-minute window and source.

    Each change is counted once, in its event-time window, however late it arrives. No watermark could expire
    this deduplication state, so it is stored in a table instead of on the executors. That table is partitioned
    by day, and each batch reads only the affected days and upserts only the affected windows.
    """
    dedup_table = Table(
        target.spark, get_state_table(target, "counted").path, group_by="day"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(dedup_table, batch_id):
            return
        history_df = (
            _read_batch_partitions(batch_df, dedup_table)
            if dedup_table.exists()
            else None
        )
        with ScratchFolder(target.spark) as scratch:
            new_changes_df = scratch.save(
                _filter_new_rows(batch_df, history_df, ["change_id"], scratch)
            )
            if is_batch_pending(target, batch_id):
                countries_df = filter_nonempty_key(new_changes_df, "pais").select(
                    *_WINDOW_KEY, "pais"
                )
                new_countries_df = _filter_new_rows(
                    countries_df, history_df, countries_df.columns, scratch
                ).withColumn("n_countries", lit(1))
                affected_windows_df = new_changes_df.select(_WINDOW_KEY).distinct()
                previous_totals = (
                    [target.read().join(affected_windows_df, _WINDOW_KEY, "left_semi")]
                    if target.exists()
                    else []
                )
                sum_exprs = [
                    coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS
                ]
                totals_df = (
                    union_by_name([new_changes_df, new_countries_df, *previous_totals])
                    .groupBy(*_WINDOW_KEY)
                    .agg(*sum_exprs)
                )
                target.upsert(totals_df, _WINDOW_KEY, build_batch_metadata(batch_id))
            # Commit the deduplication state last, so that a replayed batch identifies the same changes as new.
            dedup_table.append(new_changes_df, build_batch_metadata(batch_id))

    apply_batches(_assign_windows(changes_df), target, process_batch, schedule)


def _assign_windows(changes_df: DataFrame) -> DataFrame:
    """Assign each change to a tumbling window and compute its contribution to that window's counts."""
    window_seconds = int(REFRESH_INTERVAL.total_seconds())
    window_start = unix_seconds("changed_at") - pmod(
        unix_seconds("changed_at"), lit(window_seconds)
    )
    return changes_df.select(
        "change_id",
        timestamp_seconds(window_start).alias("window_start"),
        floor(window_start / timedelta(days=1).total_seconds()).alias("day"),
        "fuente",
        strip_key("pais").alias("pais"),
        lit(1).alias("n_changes"),
        col("is_delete").cast("int").alias("n_deletes"),
        (unix_seconds("received_at") >= window_start + window_seconds)
        .cast("int")
        .alias("n_missed"),
    )


def _read_batch_partitions(batch_df: DataFrame, dedup_table: Table) -> DataFrame:
    return dedup_table.read_groups(
        [day for (day,) in batch_df.select("day").distinct().collect()]
    )


def _filter_new_rows(
    df: DataFrame,
    history_df: DataFrame | None,
    key_cols: list[str],
    scratch: ScratchFolder,
) -> DataFrame:
    """Return distinct rows with an unseen key. The history is semi-joined first so that a small batch does not shuffle it."""
    if history_df is None:
        return df.distinct()
    df = scratch.save(df.distinct())
    seen_keys_df = (
        history_df.select(key_cols)
        .join(df.select(key_cols), key_cols, "left_semi")
        .distinct()
    )
    return df.join(seen_keys_df, key_cols, "left_anti")
