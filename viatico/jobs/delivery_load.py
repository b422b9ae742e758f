"""Load source files into an existing store without losing data to bad input.

A CSV path that matches no files fails the run before anything is written. Non-UTF-8 files are rejected in
full, missing JSON files are skipped, and a table or collection is left unchanged if none of its files load.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from viatico.jobs.document_load import load_document_collections
from viatico.jobs.relational_load import load_relational_sources
from viatico.operators.columns import union_by_name
from viatico.plans.table_rules import ALL_RULES
from viatico.schemas import COST_COLLECTIONS, PRICE_COLLECTION, TEXT, struct_of
from viatico.session import create_local_df, run_concurrently
from viatico.sources.deliveries import Manifest, read_csv_delivery, read_json_delivery
from viatico.storage.store import Store

_DATASETS = [*(rules.name for rules in ALL_RULES), *COST_COLLECTIONS, PRICE_COLLECTION]


def load_from_paths(
    store: Store, csv_files: Manifest = (), json_files: Manifest = ()
) -> DataFrame:
    """Run ``load_source_files`` on (table or collection, path) pairs. A path may be a file, directory or glob."""
    return load_source_files(
        read_csv_delivery(store.spark, csv_files),
        read_json_delivery(store.spark, json_files),
        store,
    )


def load_source_files(
    csv_files: DataFrame, json_files: DataFrame, store: Store
) -> DataFrame:
    """Load the files and return each ``dataset`` with its ``outcome`` ('replaced' or 'kept') and final ``n_rows``.

    The result also has the file counts ``n_files``, ``n_refused`` and ``n_not_utf8`` (a subset of ``n_refused``).
    Rejection reasons are in the ``files`` report of the target table or of the store's documents table.
    """
    if (
        missing_file := csv_files.filter(col("file_text").isNull())
        .select("file_name")
        .first()
    ):
        raise FileNotFoundError(
            f"no CSV file matches {missing_file.file_name}; nothing was loaded"
        )

    def load_tables() -> DataFrame:
        file_statuses_df = load_relational_sources(
            csv_files, store, keep_if_none_loads=True
        )
        return file_statuses_df.select(col("tabla").alias("dataset"), "status")

    def load_collections() -> DataFrame:
        load_document_collections(json_files, store)
        return (
            store.documents.report("files")
            .read()
            .select(col("coleccion").alias("dataset"), "status")
        )

    loaders = [
        loader
        for loader, files_df in [
            (load_tables, csv_files),
            (load_collections, json_files),
        ]
        if not files_df.isEmpty()
    ]
    status = col("status")
    return (
        union_by_name(
            [
                *run_concurrently(store.spark, *loaders),
                count_dataset_rows(store).withColumn("status", lit(None)),
            ]
        )
        .groupBy("dataset")
        .agg(
            when(count_if(status == "loaded") > 0, "replaced")
            .otherwise("kept")
            .alias("outcome"),
            coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
            count(status).alias("n_files"),
            count_if(status != "loaded").alias("n_refused"),
            count_if(status == "not_utf8").alias("n_not_utf8"),
        )
    )


def count_dataset_rows(store: Store) -> DataFrame:
    """Return ``n_rows`` for the current snapshot of each table and collection. Later writes do not affect it."""
    datasets_df = create_local_df(
        store.spark, [(name,) for name in _DATASETS], struct_of(dataset=TEXT)
    )
    row_dfs = [
        store.table(rules.name, rules.schema).read().select(lit(rules.name))
        for rules in ALL_RULES
    ]
    row_dfs.append(store.documents.read().select("coleccion"))
    combined_df = union_by_name(
        [datasets_df, *(df.toDF("dataset").withColumn("row", lit(1)) for df in row_dfs)]
    )
    return combined_df.groupBy("dataset").agg(count("row").alias("n_rows"))
