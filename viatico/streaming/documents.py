"""Streaming document ingestion: load JSON files into their collections and flatten cost documents."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from viatico.jobs.document_load import (
    DOCUMENT_KEY,
    ORIGIN_COLUMNS,
    to_storage_schema,
    collection_totals,
    split_by_origin,
)
from viatico.jobs.extraction import text_only_if_malformed
from viatico.operators.columns import filter_not_null
from viatico.operators.keys import find_duplicate_positions
from viatico.plans.extracts import select_valid, flatten_costs, select_rejected
from viatico.session import run_concurrently
from viatico.sources.json_files import (
    get_file_statuses,
    filter_documents,
    explode_documents,
)
from viatico.storage.scratch import ScratchFolder
from viatico.storage.tables import Table
from viatico.streaming.inbox import (
    Schedule,
    append_idempotent,
    apply_batches,
    is_batch_pending,
    read_committed_rows,
    write_stream,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FlatCostTables:
    """The output committed so far by ``flatten_cost_stream``."""

    costs: DataFrame
    quarantine: DataFrame


def flatten_cost_stream(
    docs_df: DataFrame, output_dir: str, schedule: Schedule | None = None
) -> FlatCostTables:
    """Append valid cost documents to the flattened cost table and quarantine malformed ones with their raw text.

    Both tables are partitions of a single sink, so each document is parsed once and both are committed atomically.
    """
    table_col = col("table")
    routed_df = text_only_if_malformed(flatten_costs(docs_df)).withColumn(
        "table", when(col("reason").isNull(), "costs").otherwise("quarantine")
    )
    write_stream(routed_df, output_dir, ["table"], schedule)
    committed_df = read_committed_rows(routed_df, output_dir)
    return FlatCostTables(
        select_valid(committed_df.filter(table_col == "costs")).drop("table"),
        select_rejected(committed_df.filter(table_col == "quarantine")),
    )


def ingest_json_files(
    files_df: DataFrame, target: Table, schedule: Schedule | None = None
) -> None:
    """Append documents from incoming files to their collections, rejecting duplicate ``_id`` values.

    Rejected documents are written to the target's ``repeated_ids`` report, and the status of each file to
    its ``files`` report.
    """
    spark = target.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(target, batch_id):
            return
        incoming_df = filter_documents(batch_df)
        with ScratchFolder(spark) as scratch:
            accepted_df, rejected_df = split_by_origin(
                incoming_df, _find_duplicate_origins(incoming_df, target, scratch)
            )
            *_, skipped_count = run_concurrently(
                spark,
                lambda: append_idempotent(
                    target.report("repeated_ids"), rejected_df, batch_id
                ),
                lambda: append_idempotent(
                    target.report("files"), get_file_statuses(batch_df), batch_id
                ),
                batch_df.filter(col("doc_no").isNull()).count,
            )
            # Commit the documents last, so that a replayed batch detects the same duplicates.
            append_idempotent(target, to_storage_schema(accepted_df), batch_id)
        if skipped_count:
            log.warning(
                "skipped %d files without documents; see %s",
                skipped_count,
                target.report("files").path,
            )

    apply_batches(explode_documents(files_df), target, process_batch, schedule)


def get_ingest_totals(documents_table: Table) -> DataFrame:
    """Return ``collection_totals`` for all input processed by ``ingest_json_files``."""
    statuses_df = documents_table.report("files").read()
    rejected_df = documents_table.report("repeated_ids").read()
    return collection_totals(documents_table.read(), statuses_df, rejected_df)


def _find_duplicate_origins(
    incoming_df: DataFrame, target: Table, scratch: ScratchFolder
) -> DataFrame:
    """Return the origin columns of documents whose ID appears earlier in the batch or already exists in the target."""
    batch_duplicates_df = scratch.save(
        find_duplicate_positions(incoming_df, DOCUMENT_KEY, ORIGIN_COLUMNS)
    )
    if not target.exists():
        return batch_duplicates_df
    # Deduplicate the batch first so that the join with the stored documents has no hot key.
    keys_df = filter_not_null(incoming_df, ["given_id"]).select(
        *ORIGIN_COLUMNS, *DOCUMENT_KEY
    )
    unique_keys_df = scratch.save(
        keys_df.join(batch_duplicates_df, ORIGIN_COLUMNS, "left_anti")
    )
    existing_keys_df = unique_keys_df.join(
        target.read().select("coleccion", col("_id").alias("given_id")), DOCUMENT_KEY
    )
    return batch_duplicates_df.unionByName(
        scratch.save(existing_keys_df.select(*ORIGIN_COLUMNS))
    )
