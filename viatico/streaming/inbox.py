"""Micro-batch runner for the streaming jobs: stage each batch in Parquet, then apply it to the tables.

Spark's file sink writes each input row exactly once and records batch IDs in its metadata log. The calling
thread passes each staged batch to a ``(batch_df, batch_id)`` callback and then advances a high-water mark. A
run interrupted between these steps replays the batch, so the callback must be idempotent. Unlike
``foreachBatch``, this needs no callback connection from the JVM to Python. Processed files are never reread.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from threading import Event
from urllib.parse import unquote

from pyspark.sql import DataFrame

from viatico.session import create_local_df
from viatico.storage.filesystem import HadoopPath
from viatico.storage.tables import Table

REFRESH_INTERVAL = timedelta(minutes=30)

_BATCH_ID_KEY = "batch_id"
_POLL_SECONDS = 1

# A compacted entry in the sink's metadata log lists the files of all earlier batches, followed by its own.
_COMPACT_SUFFIX = ".compact"


@dataclass(frozen=True)
class Schedule:
    """Trigger settings: process available input once or, if ``every`` is given, at that interval until ``stop`` is set.

    Input that arrives between runs is processed by the next run; missed runs are not backfilled.
    """

    every: timedelta | None = None
    stop: Event = field(default_factory=Event)

    @property
    def trigger(self) -> dict:
        if self.every is None:
            return {"availableNow": True}
        return {
            "processingTime": f"{self.every // timedelta(milliseconds=1)} milliseconds"
        }


def write_stream(
    stream_df: DataFrame,
    output_dir: str,
    partition_by: Sequence[str],
    schedule: Schedule | None = None,
    after_batch: Callable[[], None] = lambda: None,
) -> None:
    """Append a stream to Parquet with exactly-once semantics, storing the data and checkpoint under ``output_dir``."""
    schedule = schedule or Schedule()
    writer = stream_df.writeStream.partitionBy(*partition_by).trigger(
        **schedule.trigger
    )
    query = writer.start(
        f"{output_dir}/rows", "parquet", checkpointLocation=f"{output_dir}/checkpoint"
    )
    try:
        last_timestamp = None
        while not query.awaitTermination(_POLL_SECONDS) and not schedule.stop.is_set():
            progress = query.lastProgress
            if progress and progress.timestamp != last_timestamp:
                last_timestamp = progress.timestamp
                after_batch()
    finally:
        query.stop()
    after_batch()


def read_committed_rows(stream_df: DataFrame, output_dir: str) -> DataFrame:
    """Read the rows that ``write_stream`` has committed so far."""
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(
        f"{output_dir}/rows"
    )


def apply_batches(
    stream_df: DataFrame,
    target: Table,
    process_batch: Callable[[DataFrame, int], None],
    schedule: Schedule | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch, resuming from the target's high-water mark.

    If no input has ever arrived, one empty batch is processed to create the target.
    """
    staging_dir = f"{target.path}/inbox"
    log_dir = HadoopPath(target.spark, f"{staging_dir}/rows/_spark_metadata")
    progress_table = Table(target.spark, f"{staging_dir}/applied")

    def process_pending_batches() -> None:
        progress = progress_table.version().notes
        processed_file_count = progress.get("n_files", 0)
        for batch_id, entry_name in _list_log_entries(
            log_dir, progress.get("next_batch", 0)
        ):
            file_paths = _parse_file_paths(log_dir / entry_name)[
                processed_file_count if entry_name.endswith(_COMPACT_SUFFIX) else 0 :
            ]
            if file_paths:
                process_batch(
                    target.spark.read.schema(stream_df.schema).parquet(*file_paths),
                    batch_id,
                )
            processed_file_count += len(file_paths)
            progress_table.note(
                {"next_batch": batch_id + 1, "n_files": processed_file_count}
            )

    write_stream(stream_df, staging_dir, [], schedule, process_pending_batches)
    if not target.exists():
        process_batch(create_local_df(target.spark, [], stream_df.schema), -1)


def _list_log_entries(
    log_dir: HadoopPath, start_batch_id: int
) -> list[tuple[int, str]]:
    """Return the batch ID and log entry name of each staged batch from ``start_batch_id`` onward.

    Spark retains only about the last 100 entries. Files from older batches are listed in the oldest remaining entry.
    """
    entries = (
        (name.removesuffix(_COMPACT_SUFFIX), name) for name in log_dir.children()
    )
    return sorted(
        (int(batch_id), name)
        for batch_id, name in entries
        if batch_id.isdigit() and int(batch_id) >= start_batch_id
    )


def _parse_file_paths(log_entry: HadoopPath) -> list[str]:
    _version, *lines = log_entry.read_text().split("\n")
    return [unquote(json.loads(line)["path"]) for line in lines]


def get_state_table(target: Table, name: str) -> Table:
    """Return a table, stored under the target's path, that persists job state between batches."""
    return Table(target.spark, f"{target.path}/state/{name}")


def is_batch_pending(table: Table, batch_id: int) -> bool:
    """Return whether a batch's non-idempotent write is still pending. That write must commit ``build_batch_metadata``."""
    return table.version().notes.get(_BATCH_ID_KEY) != batch_id


def build_batch_metadata(batch_id: int) -> dict[str, int]:
    return {_BATCH_ID_KEY: batch_id}


def append_idempotent(table: Table, df: DataFrame, batch_id: int) -> None:
    """Append a batch's rows unless an interrupted run already committed them."""
    if is_batch_pending(table, batch_id):
        table.append(df, build_batch_metadata(batch_id))
