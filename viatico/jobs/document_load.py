"""Load source JSON files into the document collections."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    lit,
    md5,
    min_by,
    struct,
    when,
)

from viatico.functions.json_tokens import (
    JsonNode,
    build_json_object,
    read_json_in_python,
)
from viatico.functions.json_values import ordered_field_names, with_parsed_json
from viatico.operators.columns import union_by_name
from viatico.operators.keys import find_duplicate_positions
from viatico.schemas import TEXT
from viatico.session import run_concurrently
from viatico.sources.json_files import (
    get_file_statuses,
    filter_documents,
    explode_documents,
    remove_id,
)
from viatico.storage.scratch import ScratchFolder
from viatico.storage.store import Store

log = logging.getLogger(__name__)

DOCUMENT_KEY = ["coleccion", "given_id"]
ORIGIN_COLUMNS = ["file_id", "doc_no"]

# Matches JSON that may contain an `_id` key, written literally or with Unicode escapes.
_ID_FIELD_PREFILTER = r"\"_id\"|\\u00(?:5[fF]|6[49])"


def load_document_collections(files_df: DataFrame, store: Store) -> DataFrame:
    """Overwrite each collection that has at least one incoming document, leaving the others unchanged.

    Documents are deduplicated by ``_id`` within each collection, keeping the first. Writes the ``files``,
    ``repeated_ids`` and ``collections`` reports for the documents table and returns the ``collections`` report.
    """
    table = store.documents
    with ScratchFolder(store.spark) as scratch:
        exploded_df = scratch.save(explode_documents(files_df))
        documents_df = filter_documents(exploded_df)
        deduped_df, duplicates_df = split_by_origin(
            documents_df,
            scratch.save(
                find_duplicate_positions(documents_df, DOCUMENT_KEY, ORIGIN_COLUMNS)
            ),
        )
        _, rejected_df, file_statuses_df = run_concurrently(
            store.spark,
            lambda: table.replace_groups(to_storage_schema(deduped_df)),
            lambda: table.report("repeated_ids").replace(duplicates_df),
            lambda: table.report("files").replace(get_file_statuses(exploded_df)),
        )
    metrics = Observation()
    observed_df = collection_outcomes(
        table.read(), file_statuses_df, rejected_df
    ).observe(
        metrics,
        F.sum("n_skipped_files").alias("skipped"),
        F.sum("n_rejected").alias("rejected"),
    )
    outcomes_df = table.report("collections").replace(observed_df)
    n_skipped = metrics.get["skipped"]
    n_rejected = metrics.get["rejected"]
    if n_skipped or n_rejected:
        log.warning(
            "skipped %d files and rejected %d repeated ids; see %s/reports",
            n_skipped,
            n_rejected,
            table.path,
        )
    return outcomes_df


def import_collections(documents_df: DataFrame, store: Store) -> None:
    """Import collections from another document store. Expects columns ``coleccion``, ``_id``, ``pos`` and ``doc``."""

    def drop_id_field(root: JsonNode) -> str | None:
        fields = root.members()
        return (
            build_json_object({name: value.compact for name, value in fields.items()})
            if fields.pop("_id", 0)
            else None
        )

    doc = col("doc")
    doc_without_id = coalesce(
        read_json_in_python(
            when(doc.rlike(_ID_FIELD_PREFILTER), doc), drop_id_field, TEXT
        ),
        doc,
    )
    output_df = documents_df.select(
        "coleccion",
        "_id",
        lit(False).alias("id_generated"),
        "pos",
        doc_without_id.alias("doc"),
    )
    store.documents.replace_groups(output_df)


def split_by_origin(documents_df: DataFrame, origins_df: DataFrame) -> list[DataFrame]:
    """Split documents into [unmatched, matched] on ``ORIGIN_COLUMNS``. No shuffle is needed if ``origins_df`` is small."""
    return [
        documents_df.join(origins_df, ORIGIN_COLUMNS, how).select(documents_df.columns)
        for how in ("left_anti", "left_semi")
    ]


def to_storage_schema(documents_df: DataFrame) -> DataFrame:
    """Convert source documents to the storage schema. Generated ids are deterministic across reruns."""
    generated_id = md5(concat_ws("/", *ORIGIN_COLUMNS, "doc"))
    return documents_df.select(
        "coleccion",
        coalesce("given_id", generated_id).alias("_id"),
        col("given_id").isNull().alias("id_generated"),
        "file_id",
        col("doc_no").alias("pos"),
        remove_id(col("doc"), col("given_id")).alias("doc"),
    )


def collection_totals(
    stored_df: DataFrame, file_statuses_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Return ``n_files``, ``n_skipped_files``, ``n_stored`` and ``n_rejected`` for each collection."""
    one = lit(1)
    is_skipped = (col("n_documents") == 0).cast("int")
    counts_df = union_by_name(
        [
            file_statuses_df.select(
                "coleccion", one.alias("n_files"), is_skipped.alias("n_skipped_files")
            ),
            stored_df.select("coleccion", one.alias("n_stored")),
            rejected_df.select("coleccion", one.alias("n_rejected")),
        ]
    )
    return (
        counts_df.fillna(0)
        .groupBy("coleccion")
        .agg(*(F.sum(name).alias(name) for name in counts_df.columns[1:]))
    )


def collection_outcomes(
    stored_df: DataFrame, file_statuses_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Return ``collection_totals`` plus ``status`` ('replaced' or 'kept') and ``first_fields`` (first document's keys)."""
    # Find each collection's first position up front so that only those document bodies are read.
    position = struct("file_id", "pos", "_id")
    first_positions = [
        first
        for _, first in stored_df.groupBy("coleccion").agg(F.min(position)).collect()
    ]
    is_candidate = col("pos").isin([first.pos for first in first_positions]) & col(
        "_id"
    ).isin([first._id for first in first_positions])
    first_docs_df = (
        stored_df.filter(is_candidate)
        .groupBy("coleccion")
        .agg(min_by("doc", position).alias("doc"))
    )
    first_docs_df = first_docs_df.select(
        "coleccion",
        array_join(ordered_field_names(col("doc")), ",").alias("first_fields"),
    )
    status = when(col("n_skipped_files") < col("n_files"), "replaced").otherwise("kept")
    return (
        collection_totals(stored_df, file_statuses_df, rejected_df)
        .withColumn("status", status)
        .join(first_docs_df, "coleccion", "left")
    )


def list_documents(stored_df: DataFrame) -> DataFrame:
    """Return each stored document with its source file, position and field count (null for non-objects)."""
    parsed_df, doc = with_parsed_json(stored_df, "doc")
    return parsed_df.select(
        "coleccion",
        col("_id").alias("doc_id"),
        when(~col("id_generated"), col("_id")).alias("given_id"),
        "file_id",
        when(col("file_id").isNotNull(), col("pos")).alias("doc_no"),
        "doc",
        array_size(doc.member_names()).alias("n_fields"),
    )
