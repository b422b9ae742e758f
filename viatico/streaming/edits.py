"""Incrementally maintain tables from the change data capture (CDC) feed of the sources.

Each job stores the latest record per source and country, including tombstones, and rewrites only the
countries affected by a batch. Selecting the latest record is order-independent and idempotent, so late changes,
redeliveries and replayed batches need no special handling.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from viatico.functions.costs import daily_total, flat_costs
from viatico.functions.numbers import round_measure
from viatico.functions.times import utc_stamp
from viatico.jobs.extraction import MALFORMED_REPORT, run_extracts
from viatico.operators import running_means
from viatico.operators.columns import filter_not_null, union_by_name
from viatico.operators.ranking import bottom_k, with_rank
from viatico.plans.changes import (
    EDIT_ORDER,
    to_aligned_sources,
    changes_to_records,
    initial_records,
    filter_changes_with_country,
    filter_price_changes,
    get_latest_records,
)
from viatico.plans.extracts import Sources
from viatico.plans.insights import ANALYST_ROW_LIMIT, country_measures
from viatico.plans.integration import COUNT_COLUMNS, joins, is_unique_match, repeats
from viatico.schemas import (
    COST_SOURCE,
    INTEGRATED_SCHEMA,
    PRICE_COLUMN,
    UPDATED_AT_COLUMN,
)
from viatico.session import run_concurrently
from viatico.storage.scratch import ScratchFolder
from viatico.storage.tables import DELETED_COLUMN, Table
from viatico.streaming.inbox import (
    Schedule,
    apply_batches,
    build_batch_metadata,
    is_batch_pending,
    get_state_table,
)

log = logging.getLogger(__name__)


def maintain_warehouse(
    changes_df: DataFrame,
    sources: Sources,
    target: Table,
    schedule: Schedule | None = None,
) -> None:
    """Incrementally update the target to match a full integration of the sources with all changes applied.

    The first run bootstraps the target from the sources. Countries with duplicate rows in a source are
    quarantined in the target's ``held_back`` report until a change resolves the duplicates.
    """
    state_table = get_state_table(target, "winners")
    quarantine_table = target.report("held_back")

    def publish_records(records_df: DataFrame) -> None:
        aligned_df = to_aligned_sources(records_df)
        quarantine_updates_df = aligned_df.select(
            "pais",
            *COUNT_COLUMNS.values(),
            (~(joins() & repeats())).alias(DELETED_COLUMN),
        )
        _, quarantined_count = run_concurrently(
            target.spark,
            lambda: _upsert_countries(aligned_df, target),
            lambda: quarantine_table.upsert(quarantine_updates_df, ["pais"]).count(),
        )
        if quarantined_count:
            log.warning(
                "held back %d countries with repeated rows, listed in %s",
                quarantined_count,
                quarantine_table.path,
            )

    if not state_table.exists():
        with run_extracts(sources, target.report(MALFORMED_REPORT)) as extracts:
            state_table.replace(initial_records(extracts))
    if not (target.exists() and quarantine_table.exists()):
        publish_records(state_table.read())
    apply_batches(
        changes_to_records(changes_df),
        target,
        lambda batch_df, _: publish_records(
            _merge_latest_changes(state_table, batch_df)
        ),
        schedule,
    )


def maintain_continent_summary(
    changes_df: DataFrame, target: Table, schedule: Schedule | None = None
) -> None:
    """Maintain the unrounded continent summary for countries that the change feed has added to all three sources.

    Each batch retracts the affected countries' old values from exact running sums and adds their new values.
    """
    state_table, countries_table, sums_table = (
        get_state_table(target, name) for name in ("winners", "countries", "sums")
    )
    measures = {"num_paises": lit(1), **country_measures()}

    def build_sum_terms(df: DataFrame, sign: int) -> DataFrame:
        return running_means.to_sum_terms(
            filter_not_null(df, ["continente"]), "continente", measures, sign
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_df = to_aligned_sources(_merge_latest_changes(state_table, batch_df))
        # Commit the sums first, so that a replayed batch can still read the old country values it needs to retract.
        if is_batch_pending(sums_table, batch_id):
            term_dfs = [build_sum_terms(affected_df.filter(is_unique_match()), 1)]
            if countries_table.exists():
                term_dfs += [
                    sums_table.read(),
                    build_sum_terms(
                        countries_table.read().join(affected_df, "pais", "left_semi"),
                        -1,
                    ),
                ]
            sums_table.replace(
                running_means.merge_sum_terms(union_by_name(term_dfs), "continente"),
                notes=build_batch_metadata(batch_id),
            )
        _upsert_countries(affected_df, countries_table)
        target.replace(
            running_means.counts_and_means(
                sums_table.read(), "continente", "num_paises", country_measures()
            )
        )

    apply_batches(changes_to_records(changes_df), target, process_batch, schedule)


def maintain_cheapest_destinations(
    changes_df: DataFrame,
    target: Table,
    schedule: Schedule | None = None,
    k: int = ANALYST_ROW_LIMIT,
) -> None:
    """Maintain a ranking of the ``k`` cheapest destinations.

    Each batch's countries are ranked against the current top ``k``. All countries are re-ranked only when a ranked
    country becomes more expensive or is removed, since any other country could then replace it.
    """
    state_table = get_state_table(target, "winners")
    cost_col = "costo_diario_minimo_usd"
    min_daily_cost = when(~col("is_delete"), daily_total("bajo")).alias(cost_col)
    cost_changes_df = filter_changes_with_country(
        changes_df.filter(col("fuente") == COST_SOURCE)
    ).withColumns(flat_costs(col("costos")))
    records_df = cost_changes_df.select(
        "pais",
        struct(*EDIT_ORDER, "continente", "region", min_daily_cost).alias("edit"),
    )

    def select_non_null_costs(df: DataFrame) -> DataFrame:
        flattened_df = df.select(
            "pais",
            "edit.continente",
            "edit.region",
            round_measure(col("edit")[cost_col]).alias(cost_col),
        )
        return filter_not_null(flattened_df, [cost_col])

    def get_candidates(affected_df: DataFrame) -> DataFrame:
        if target.exists():
            top_k_df = target.read().drop("place")
            new_costs_df = affected_df.select(
                "pais", round_measure(col("edit")[cost_col]).alias("now")
            )
            if (
                top_k_df.join(new_costs_df, "pais")
                .filter(f"now IS NULL OR now > {cost_col}")
                .isEmpty()
            ):
                updated_top_k_df = affected_df.join(top_k_df, "pais", "left_semi")
                return select_non_null_costs(affected_df).unionByName(
                    top_k_df.join(updated_top_k_df, "pais", "left_anti")
                )
        return select_non_null_costs(state_table.read())

    def process_batch(batch_df: DataFrame, _: int) -> None:
        target.replace(
            with_rank(
                bottom_k(
                    get_candidates(_merge_latest_changes(state_table, batch_df)),
                    col(cost_col),
                    k,
                    "pais",
                )
            )
        )

    apply_batches(records_df, target, process_batch, schedule)


def apply_price_edits(
    changes_df: DataFrame, target: Table, schedule: Schedule | None = None
) -> None:
    """Apply burger price updates and deletes to the countries in an existing warehouse.

    Updated rows are stamped with the event time of the change. If a deleted country is reinserted, its other
    columns are restored to their values from before the first run.
    """
    state_table = get_state_table(target, "winners")
    baseline_table = get_state_table(target, "original")
    if not baseline_table.exists():
        baseline_table.start_from(target.path)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        latest_df = _merge_latest_changes(state_table, batch_df).select(
            "pais", "edit.*"
        )
        updates_df = latest_df.select(
            "pais",
            PRICE_COLUMN,
            utc_stamp("changed_at").alias(UPDATED_AT_COLUMN),
            col("is_delete").alias(DELETED_COLUMN),
        )
        target.upsert(
            baseline_table.read()
            .drop(PRICE_COLUMN, UPDATED_AT_COLUMN)
            .join(updates_df, "pais"),
            ["pais"],
        )

    records_df = filter_price_changes(changes_df).select(
        "pais", struct(*EDIT_ORDER, "is_delete", PRICE_COLUMN).alias("edit")
    )
    apply_batches(records_df, target, process_batch, schedule)


def _merge_latest_changes(state_table: Table, batch_df: DataFrame) -> DataFrame:
    """Merge a batch into the state table and return the latest records for the affected countries."""
    if not state_table.exists():
        return state_table.replace(get_latest_records(batch_df))
    with ScratchFolder(state_table.spark) as scratch:
        # Materialize the batch so that Spark knows its size and can broadcast a small one instead of shuffling the state.
        incoming_df = scratch.save(get_latest_records(batch_df))
        existing_df = state_table.read().join(
            incoming_df.select("pais"), "pais", "left_semi"
        )
        return state_table.upsert(
            get_latest_records(incoming_df.unionByName(existing_df)), ["pais"]
        )


def _upsert_countries(aligned_df: DataFrame, table: Table) -> None:
    table.upsert(
        aligned_df.select(
            *INTEGRATED_SCHEMA.names, (~is_unique_match()).alias(DELETED_COLUMN)
        ),
        ["pais"],
    )
