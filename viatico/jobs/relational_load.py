"""Load delivered CSV files into the two typed relational tables. Each file is loaded in full or rejected."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, lit, size

from viatico.errors import LoadRejectedError, SchemaMismatchError
from viatico.operators.columns import filter_not_null, union_by_name
from viatico.operators.keys import fill_missing_keys, require_unique
from viatico.operators.profiling import preview
from viatico.plans.table_rules import ALL_RULES, TableRules, validate_files
from viatico.session import run_concurrently
from viatico.sources.csv_files import cast_records, unfit_values, profile_values
from viatico.storage.scratch import ScratchFolder
from viatico.storage.store import Store
from viatico.storage.tables import WriteValidator, Table

log = logging.getLogger(__name__)

PREVIEW_ROWS = 3


def load_relational_sources(
    files: DataFrame, store: Store, keep_if_none_loads: bool = False
) -> DataFrame:
    """Overwrite both tables from a delivery and return each file's ``status``, ``n_records`` and ``n_loaded``."""
    load_tasks = [
        partial(load_table, files, rules, store, keep_if_none_loads)
        for rules in ALL_RULES
    ]
    status_dfs = run_concurrently(store.spark, *load_tasks)
    unknown_table_df = files.filter(
        ~col("tabla").isin(*(rules.name for rules in ALL_RULES))
    ).select(
        "file_id",
        "tabla",
        lit("unknown_table").alias("status"),
        lit(0).alias("n_loaded"),
    )
    return union_by_name([*status_dfs, unknown_table_df]).select(
        "file_id", "tabla", "status", "n_records", "n_loaded"
    )


def load_table(
    files: DataFrame, rules: TableRules, store: Store, keep_if_none_loads: bool = False
) -> DataFrame:
    """Overwrite one table with the records from its files that pass validation, and return each file's status.

    Writes three reports: ``files`` (status per file), ``columns`` (absent, missing and invalid values per
    column) and ``unfit_values`` (each cell that was cast to null). With ``keep_if_none_loads``, the table is left
    unchanged when no file is valid, and its reports are also left unchanged when it has no input files at all.
    """
    table = store.table(rules.name, rules.schema)
    if keep_if_none_loads and files.filter(col("tabla") == rules.name).isEmpty():
        return validate_files(rules.records_in(files.limit(0)), rules)

    def load_valid_files() -> DataFrame:
        observation = Observation()
        is_loaded = col("status") == "loaded"
        metrics = [
            count_if(is_loaded).alias("loaded"),
            count_if(~is_loaded).alias("refused"),
        ]
        status_df = table.report("files").replace(
            validate_files(records, rules).observe(observation, *metrics)
        )
        if n_rejected := observation.get["refused"]:
            log.warning(
                "%s: refused %d files, listed in %s",
                rules.name,
                n_rejected,
                table.report("files").path,
            )
        if observation.get["loaded"] or not keep_if_none_loads:
            _replace_rows(
                records.join(status_df.filter(~is_loaded), "file_id", "left_anti"),
                rules,
                table,
            )
        return status_df

    with ScratchFolder(store.spark) as scratch:
        records = scratch.save(rules.records_in(files))
        return run_concurrently(
            store.spark, load_valid_files, *_value_report_writers(records, rules, table)
        )[0]


def bulk_load_table(raw_df: DataFrame, rules: TableRules, store: Store) -> Table:
    """Overwrite one table and its value reports with the records from ``bulk_csv.read_csv``.

    The load is all-or-nothing: any error that would reject a single file in ``load_table`` rejects the whole load.
    """
    table = store.table(rules.name, rules.schema)
    with ScratchFolder(store.spark) as scratch:
        records = scratch.save(cast_records(raw_df, rules.schema))
        if not filter_not_null(records, ["problem"]).isEmpty():
            bad_row = (
                filter_not_null(raw_df, ["problem"])
                .orderBy("file_id", "record_no")
                .first()
            )
            raise LoadRejectedError(
                f"{bad_row.file_name} is unreadable at record {bad_row.record_no or 0}: {bad_row.problem}"
            )
        if rules.requires_all_columns and (
            incomplete_row := records.filter(size("absent") > 0).first()
        ):
            raise SchemaMismatchError(
                f"required columns are absent: {incomplete_row.absent}"
            )
        _replace_rows(
            records, rules, table, check=partial(require_unique, keys=[rules.key])
        )
        write_files_report = partial(
            table.report("files").replace, validate_files(records, rules)
        )
        run_concurrently(
            store.spark,
            write_files_report,
            *_value_report_writers(records, rules, table),
        )
    return table


def _value_report_writers(
    records: DataFrame, rules: TableRules, table: Table
) -> list[Callable[[], DataFrame]]:
    return [
        lambda: table.report("columns").replace(profile_values(records, rules.schema)),
        lambda: table.report("unfit_values").replace(unfit_values(records)),
    ]


def _replace_rows(
    records: DataFrame,
    rules: TableRules,
    table: Table,
    check: WriteValidator | None = None,
) -> None:
    df = filter_not_null(records, ["record_no"])
    if rules.generates_keys:
        df = fill_missing_keys(df, rules.key, "file_id", "record_no")
    loaded_df = table.replace(df.select(rules.schema.names), check)
    log.info(
        "%s holds %d rows, such as %s",
        rules.name,
        loaded_df.count(),
        preview(loaded_df, PREVIEW_ROWS).collect(),
    )
