"""Publish warehouse data as the insight report and as JSON exports."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, isnull, map_values, size

from viatico.operators.ranking import with_rank
from viatico.plans.insights import build_report_sections
from viatico.session import run_concurrently
from viatico.storage.store import Store
from viatico.storage.tables import Table, read_table


def publish_report(warehouse_path: str, store: Store) -> dict[str, DataFrame]:
    """Write the four report sections as tables and return the written data, keyed by section name.

    All sections read the same warehouse snapshot, even during a concurrent refresh. ``row_no`` records the
    row order within each section.
    """
    sections = build_report_sections(read_table(store.spark, warehouse_path))

    def write_section(name: str) -> DataFrame:
        return store.table(f"insight_report/{name}").replace(
            with_rank(sections[name], "row_no")
        )

    return dict(
        zip(
            sections,
            run_concurrently(
                store.spark, *(partial(write_section, name) for name in sections)
            ),
        )
    )


def export_json_records(df: DataFrame, path: str) -> Table:
    """Overwrite the export at ``path`` with one JSON record per row, including null fields."""
    export_table = Table(df.sparkSession, path, file_format="json")
    export_table.replace(df)
    return export_table


def audit_json_records(export_table: Table) -> DataFrame:
    """Read an export back with its schema and add ``n_null_members``, the count of explicit nulls in the raw JSON."""
    lines_df = export_table.spark.read.text(export_table.folders())
    record = from_json("value", export_table.read().schema, {"mode": "FAILFAST"})
    field_values = map_values(from_json("value", "map<string,string>"))
    audited_df = lines_df.select(
        record.alias("record"),
        size(F.filter(field_values, isnull)).alias("n_null_members"),
    )
    return audited_df.select("record.*", "n_null_members")
