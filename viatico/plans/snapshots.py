"""Snapshots: full copies of the three sources as JSON records, usable once a notice announces them."""

from collections.abc import Iterator
from datetime import datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    unix_micros,
    when,
)

from viatico.functions.json_values import with_parsed_json
from viatico.functions.text import strip_key
from viatico.operators.columns import conform_to_schema, filter_not_null
from viatico.plans.extracts import (
    Extracts,
    SourceFrames,
    select_valid,
    flatten_costs,
    flatten_prices,
)
from viatico.plans.integration import (
    is_unique_match,
    align_sources,
    union_sources,
    stage_totals,
)
from viatico.schemas import (
    AGING_SCHEMA,
    AGEING_SOURCE,
    COST_COLLECTIONS,
    INTEGRATED_SCHEMA,
    PRICE_COLLECTION,
    AGEING_RATE_COLUMN,
    VALUE_COLUMNS,
)
from viatico.storage.scratch import ScratchFolder


class Snapshot(NamedTuple):
    """An announced snapshot. Instances sort by timestamp, then by ID."""

    taken_at_micros: int
    snapshot_id: int

    @property
    def taken_at(self) -> datetime:
        return datetime.fromtimestamp(0, timezone.utc) + timedelta(
            microseconds=self.taken_at_micros
        )


def iter_snapshots_newest_first(notices: DataFrame) -> Iterator[Snapshot]:
    """Lazily yield the announced snapshots, newest first, running one query per snapshot."""
    sort_key = struct(unix_micros("taken_at"), "snapshot_id")
    while latest := notices.agg(F.max(sort_key)).first()[0]:
        yield Snapshot(*latest)
        notices = notices.filter(col("snapshot_id") != latest.snapshot_id)


def get_announced_snapshots(notices: DataFrame) -> DataFrame:
    """Return the distinct ``snapshot_id`` and ``taken_at`` pairs of the announced snapshots."""
    return notices.select("snapshot_id", "taken_at").distinct()


def snapshot_sources(records: DataFrame, snapshot_id: int) -> SourceFrames:
    """Return one snapshot in the schemas of the live sources, so that the regular refresh can run on it."""
    records = records.filter(col("snapshot_id") == snapshot_id).drop("snapshot_id")
    ageing, cost_docs, price_docs = _split_by_source(records)
    return SourceFrames(conform_to_schema(ageing, AGING_SCHEMA), cost_docs, price_docs)


def align_snapshots(notices: DataFrame, records: DataFrame) -> DataFrame:
    """Align the sources of all announced snapshots by ``snapshot_id`` and country, with one filtered scan each."""
    ageing, cost_docs, price_docs = _split_by_source(
        records.join(notices, "snapshot_id", "left_semi")
    )
    extracts = Extracts(
        ageing,
        select_valid(flatten_costs(cost_docs)),
        select_valid(flatten_prices(price_docs)),
    )
    return align_sources(
        union_sources(extracts, keep=["snapshot_id"]), ["snapshot_id", "pais"]
    )


def build_run_log(notices: DataFrame, aligned: DataFrame) -> DataFrame:
    """Return each announced snapshot's row counts and validation status: 'ok', 'empty' or 'repeated_key'."""
    totals = aligned.groupBy("snapshot_id").agg(*stage_totals())
    counts = [
        coalesce(stage, lit(0)).try_cast("bigint").alias(f"n_{stage}")
        for stage in ("costs", "prices", "ageing", "integrated", "repeated")
    ]
    status = (
        when(col("repeated") > 0, "repeated_key")
        .when(col("integrated") > 0, "ok")
        .otherwise("empty")
    )
    snapshot_totals = get_announced_snapshots(notices).join(
        totals, "snapshot_id", "left"
    )
    return snapshot_totals.select(
        "snapshot_id", "taken_at", *counts, status.alias("status")
    )


def warehouse_history(
    notices: DataFrame, records: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Build an SCD type 2 history with one version per country and run of unchanged values.

    Only loadable snapshots are considered. A version also ends when the country is missing from one
    of them. The result is backed by files in ``scratch``.
    """
    snapshot_rows = _integrated_snapshot_rows(notices, records, scratch)
    return (
        snapshot_rows.withColumn(
            "version",
            count_if(col("change_type") != "unchanged").over(_country_history_window()),
        )
        .groupBy(*INTEGRATED_SCHEMA.names, "version")
        .agg(
            min_by("snapshot_id", "step").alias("first_snapshot_id"),
            F.min("taken_at").alias("valid_from"),
            max_by("superseded_at", "step").alias("valid_to"),
        )
        .drop("version")
    )


def snapshot_churn(
    notices: DataFrame, records: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Count the added, changed, unchanged and removed countries between consecutive loadable snapshots.

    This exposes truncated snapshots, which pass load validation. The result is backed by files in ``scratch``.
    """
    snapshot_rows = _integrated_snapshot_rows(notices, records, scratch)
    count_exprs = [
        count_if(col("change_type") == kind).alias(f"n_{kind}")
        for kind in ("added", "changed", "unchanged")
    ]
    counts = snapshot_rows.groupBy("snapshot_id", "taken_at", "n_before").agg(
        *count_exprs
    )
    n_removed = col("n_before") - col("n_changed") - col("n_unchanged")
    return counts.withColumn("n_removed", n_removed).drop("n_before")


def _integrated_snapshot_rows(
    notices: DataFrame, records: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Return the integrated rows of the loadable snapshots, with their sequence number and ``change_type``."""
    aligned = scratch.save(align_snapshots(notices, records))
    # The single window partition stays small: it holds one row per snapshot.
    snapshot_window = Window.partitionBy("status").orderBy("taken_at", "snapshot_id")
    loadable_snapshots = scratch.save(
        build_run_log(notices, aligned)
        .filter(col("status") == "ok")
        .select(
            "snapshot_id",
            "taken_at",
            row_number().over(snapshot_window).alias("step"),
            lead("taken_at").over(snapshot_window).alias("superseded_at"),
            lag("n_integrated", default=0).over(snapshot_window).alias("n_before"),
        )
    )
    values = struct(*VALUE_COLUMNS)
    change_type = (
        when(
            ~lag("step").over(_country_history_window()).eqNullSafe(col("step") - 1),
            "added",
        )
        .when(
            lag(values).over(_country_history_window()).eqNullSafe(values), "unchanged"
        )
        .otherwise("changed")
    )
    return (
        aligned.filter(is_unique_match())
        .join(loadable_snapshots, "snapshot_id")
        .withColumn("change_type", change_type)
    )


def _country_history_window() -> WindowSpec:
    """Return a per-country window in snapshot order. Each partition has at most one row per snapshot."""
    return Window.partitionBy("pais").orderBy("step")


def _split_by_source(records: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split the records into ageing rows, cost documents and price documents, preserving any extra columns."""
    source = col("fuente")
    extra_cols = [name for name in records.columns if name not in ("fuente", "doc")]
    docs = records.select(
        *extra_cols,
        source.alias("coleccion"),
        lit(None).cast("string").alias("_id"),
        "doc",
    )
    parsed, doc = with_parsed_json(
        records.filter(source == AGEING_SOURCE),
        "doc",
        (("nombre_pais",), (AGEING_RATE_COLUMN,)),
    )
    ageing = parsed.select(
        *extra_cols,
        strip_key(doc["nombre_pais"].string()).alias("nombre_pais"),
        doc[AGEING_RATE_COLUMN].number().alias(AGEING_RATE_COLUMN),
    )
    return (
        filter_not_null(ageing, ["nombre_pais"]),
        docs.filter(col("coleccion").isin(*COST_COLLECTIONS)),
        docs.filter(col("coleccion") == PRICE_COLLECTION),
    )
