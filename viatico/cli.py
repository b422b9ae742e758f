"""Load delivered files into a store, refresh its warehouse, and analyse it."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from viatico.errors import DatabaseError, LoadRejectedError, SchemaMismatchError
from viatico.jobs import refresh
from viatico.jobs.delivery_load import load_from_paths
from viatico.jobs.document_load import load_document_collections
from viatico.jobs.exports import publish_report
from viatico.jobs.live_refresh import refresh_from_live_databases
from viatico.jobs.relational_load import bulk_load_table
from viatico.jobs.staged_refresh import TASKS, StagedRefresh
from viatico.plans.insights import sql_report
from viatico.plans.table_rules import ALL_RULES
from viatico.queries.catalog import all_queries
from viatico.session import build_session
from viatico.sources.bulk_csv import read_csv
from viatico.sources.databases import JdbcDatabase, MongoDatabase
from viatico.sources.deliveries import (
    read_json_delivery,
    read_json_lines_delivery,
    stream_json_delivery,
)
from viatico.storage.store import Store
from viatico.storage.tables import Table
from viatico.streaming.documents import ingest_json_files, get_ingest_totals
from viatico.streaming.inbox import REFRESH_INTERVAL, Schedule

log = logging.getLogger(__name__)

_RULES_BY_TABLE = {rules.name: rules for rules in ALL_RULES}

_REFRESH_MODES = {
    "replace": refresh.refresh_warehouse,
    "merge": refresh.merge_warehouse,
    "quarantine": refresh.refresh_with_quarantine,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code: 1 if a load was rejected or an input is unusable."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, query in all_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("viatico").setLevel(logging.INFO)
    try:
        options.command(SparkSession.getActiveSession() or build_session(), options)
    except (
        LoadRejectedError,
        SchemaMismatchError,
        DatabaseError,
        FileNotFoundError,
        AnalysisException,
    ) as exc:
        log.error("%s", exc)
        return 1
    return 0


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace the tables and collections for which a CSV or JSON file loads."""
    csv_files = [entry for entry in options.files if entry[0] in _RULES_BY_TABLE]
    json_files = [entry for entry in options.files if entry[0] not in _RULES_BY_TABLE]
    _show_outcomes(
        load_from_paths(Store(spark, options.store), csv_files, json_files), options
    )


def _load_csv(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace the relational tables for which a CSV file loads."""
    _show_outcomes(
        load_from_paths(Store(spark, options.store), csv_files=options.files), options
    )


def _show_outcomes(outcomes_df: DataFrame, options: argparse.Namespace) -> None:
    _show(outcomes_df.orderBy("dataset"), options)
    if failed_datasets := [
        row.dataset
        for row in outcomes_df.filter("n_files > 0 AND outcome = 'kept'").collect()
    ]:
        raise LoadRejectedError(
            f"no file could be loaded into {', '.join(sorted(failed_datasets))}"
        )


def _load_bulk_csv(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace one relational table from CSV files of any size."""
    records_df = read_csv(spark, options.paths, quoted_line_breaks=not options.split)
    _show(
        bulk_load_table(
            records_df, _RULES_BY_TABLE[options.table], Store(spark, options.store)
        ).read(),
        options,
    )


def _load_json(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace the collections for which the JSON files hold documents."""
    reader = read_json_lines_delivery if options.lines else read_json_delivery
    _show(
        load_document_collections(
            reader(spark, options.files), Store(spark, options.store)
        ),
        options,
    )


def _ingest_json(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add the JSON files that have newly landed in some folders to their collections."""
    documents_table = Store(spark, options.store).documents
    ingest_json_files(
        stream_json_delivery(spark, sorted(options.folders)),
        documents_table,
        Schedule(options.every),
    )
    _show(get_ingest_totals(documents_table), options)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring the store's warehouse up to date with its tables and collections."""
    store = Store(spark, options.store)
    _REFRESH_MODES[options.mode](
        store, store.warehouse, options.time
    ).raise_if_refused()


def _run_task(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one task of the staged refresh; tasks with the same --time belong to one run."""
    store = Store(spark, options.store)
    staged_refresh = StagedRefresh(
        store, store.warehouse, store.run_dir(options.time), options.time
    )
    staged_refresh.run_task(options.name)
    if options.name == "load":
        staged_refresh.raise_if_refused()


def _refresh_live(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh a database table from running databases."""
    config = tomllib.loads(options.connections.read_text("utf-8"))

    def connect(settings: dict[str, str]) -> JdbcDatabase | MongoDatabase:
        if "uri" in settings:
            return MongoDatabase(spark, settings["uri"], settings["database"])
        return JdbcDatabase(spark, settings.pop("url"), settings)

    databases = [
        connect(config[role]) for role in ("relational", "documents", "warehouse")
    ]
    refresh_from_live_databases(
        *databases, Store(spark, options.store), options.time
    ).raise_if_refused()


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write and print the four-part insight report."""
    store = Store(spark, options.store)
    for name, section_df in publish_report(store.warehouse.path, store).items():
        print(name)
        _show(section_df.orderBy("row_no"), options)


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query over the view datos_integrados and round its result."""
    _show(
        sql_report(Store(spark, options.store).warehouse.read(), options.query), options
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the listed queries on a data folder or a store."""
    query = all_queries()[options.name]
    candidate_kwargs = {
        "out_dir": options.out,
        "run_time": options.time,
        "moment": options.time,
        "schedule": Schedule(options.every),
        "raise_if_refused": True,
    }
    query_params = inspect.signature(query).parameters
    result_df = query(
        spark,
        options.data,
        **{
            name: value
            for name, value in candidate_kwargs.items()
            if name in query_params
        },
    )
    _show(
        Table(spark, options.save).replace(result_df) if options.save else result_df,
        options,
    )


def _show(df: DataFrame, options: argparse.Namespace) -> None:
    df.show(options.rows, truncate=False)


def _parse_manifest_entry(text: str) -> tuple[str, str]:
    target, separator, path = text.partition("=")
    if not (separator and path):
        raise argparse.ArgumentTypeError(f"expected TARGET=PATH, not {text!r}")
    return target, path


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="viatico", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser(
        "list", help="List the queries that `run` knows."
    ).set_defaults(command=None)
    time_kwargs = {
        "type": datetime.fromisoformat,
        "help": "ISO time, in UTC unless it has a zone",
    }
    interval_kwargs = {
        "type": _parse_minutes,
        "nargs": "?",
        "const": REFRESH_INTERVAL,
        "metavar": "MINUTES",
        "help": "keep running",
    }
    now = datetime.now(timezone.utc)

    def add_command(
        name: str, handler: Callable, has_store: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument("--rows", type=int, default=20, help="rows to print")
        if has_store:
            subparser.add_argument(
                "--store", required=True, help="the folder that holds the tables"
            )
        return subparser

    add_command("load", _load).add_argument(
        "files", nargs="+", type=_parse_manifest_entry, metavar="DATASET=PATH"
    )
    add_command("load-csv", _load_csv).add_argument(
        "files", nargs="+", type=_parse_manifest_entry, metavar="TABLE=PATH"
    )

    subparser = add_command("load-bulk-csv", _load_bulk_csv)
    subparser.add_argument("table", choices=_RULES_BY_TABLE)
    subparser.add_argument("paths", nargs="+", metavar="PATH")
    subparser.add_argument(
        "--split",
        action="store_true",
        help="no value spans lines, so tasks may share a file",
    )

    subparser = add_command("load-json", _load_json)
    subparser.add_argument(
        "files", nargs="+", type=_parse_manifest_entry, metavar="COLLECTION=PATH"
    )
    subparser.add_argument(
        "--lines", action="store_true", help="the files hold one document per line"
    )

    subparser = add_command("ingest-json", _ingest_json)
    subparser.add_argument(
        "folders", nargs="+", type=_parse_manifest_entry, metavar="COLLECTION=FOLDER"
    )
    subparser.add_argument("--every", **interval_kwargs)

    subparser = add_command("refresh", _refresh)
    subparser.add_argument("--mode", choices=_REFRESH_MODES, default="replace")
    subparser.add_argument("--time", default=now, **time_kwargs)

    subparser = add_command("task", _run_task)
    subparser.add_argument("name", choices=TASKS)
    subparser.add_argument("--time", required=True, **time_kwargs)

    subparser = add_command("refresh-live", _refresh_live)
    subparser.add_argument(
        "--connections",
        type=Path,
        required=True,
        help="a TOML file with the three databases",
    )
    subparser.add_argument("--time", default=now, **time_kwargs)

    add_command("report", _report)
    add_command("sql", _run_sql).add_argument("query")

    subparser = add_command("run", _run_query, has_store=False)
    subparser.add_argument("name", choices=all_queries(), metavar="NAME")
    subparser.add_argument(
        "--data", required=True, help="a data folder or a store; it is only read"
    )
    subparser.add_argument(
        "--out",
        help="the store for the tables that the query writes; by default a scratch folder",
    )
    subparser.add_argument(
        "--save", metavar="PATH", help="also keep the result as a table at this path"
    )
    subparser.add_argument("--time", default=now, **time_kwargs)
    subparser.add_argument("--every", **interval_kwargs)
    return parser
