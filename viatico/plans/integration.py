"""Join the three sources on country name.

``integrate`` is a plain inner join, so duplicate names fan out. Most jobs only need each name's row count
per source, and its values where it is unique. ``align_sources`` computes these in a single aggregation,
which pre-aggregates hot keys before the shuffle and never builds the Cartesian product.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    concat_ws,
    greatest,
    least,
    lit,
    struct,
    when,
)

from viatico.functions.costs import daily_total
from viatico.operators.columns import (
    filter_nonempty_key,
    rename_columns,
    stack,
    union_by_name,
    with_stripped_key,
)
from viatico.operators.joins import (
    drop_collision_columns,
    join_mapped_key,
    join_many_to_many,
)
from viatico.plans.extracts import Extracts
from viatico.schemas import (
    AGEING_SOURCE,
    COST_SOURCE,
    INTEGRATED_SCHEMA,
    PRICE_COLUMN,
    PRICE_SOURCE,
    AGEING_RATE_COLUMN,
    SOURCE_COLUMNS,
    UPDATED_AT_COLUMN,
    VALUE_COLUMNS,
)
from viatico.session import built_once

# The row count column for each source in the output of ``align_sources``.
COUNT_COLUMNS = {
    COST_SOURCE: "n_costs",
    PRICE_SOURCE: "n_prices",
    AGEING_SOURCE: "n_ageing",
}

# The three extracts and the two joins.
STAGES = ("ageing", "costs", "prices", "costs_prices", "integrated")


def integrate(extracts: Extracts) -> DataFrame:
    """Inner join the cost, price and ageing rows on country name, returning the 19 warehouse columns."""
    rates = extracts.ageing.select(col("nombre_pais").alias("pais"), AGEING_RATE_COLUMN)
    costs = extracts.costs.select("pais", *SOURCE_COLUMNS[COST_SOURCE])
    return join_many_to_many(
        costs, [extracts.prices.select("pais", PRICE_COLUMN), rates], "pais"
    ).select(INTEGRATED_SCHEMA.names)


def join_costs_with_prices(costs: DataFrame, prices: DataFrame) -> DataFrame:
    """Join each cost document to every Big Mac price for its country."""
    costs = rename_columns(costs, {"_id": "cost_id"})
    prices = prices.select(col("_id").alias("price_id"), "pais", PRICE_COLUMN)
    return join_many_to_many(costs, [prices], "pais").select(
        "coleccion",
        "cost_id",
        "price_id",
        "pais",
        "continente",
        "costo_promedio_hospedaje",
        daily_total("promedio").alias("costo_diario_promedio"),
        PRICE_COLUMN,
    )


def join_relational_tables(population_costs: DataFrame, ageing: DataFrame) -> DataFrame:
    """Join the two relational tables on stripped country name, dropping the columns present in both."""
    joined = join_mapped_key(
        filter_nonempty_key(with_stripped_key(population_costs, "pais"), "pais"),
        filter_nonempty_key(with_stripped_key(ageing, "nombre_pais"), "nombre_pais"),
        left_on="pais",
        right_on="nombre_pais",
    )
    return drop_collision_columns(joined.drop("nombre_pais"))


def union_sources(extracts: Extracts, keep: Sequence[str] = ()) -> DataFrame:
    """Union the extracts into one DataFrame with ``fuente``, ``pais``, ``n_rows`` (1) and each source's values."""
    by_source = {
        COST_SOURCE: extracts.costs,
        PRICE_SOURCE: extracts.prices,
        AGEING_SOURCE: rename_columns(extracts.ageing, {"nombre_pais": "pais"}),
    }
    row_count = lit(1).cast("bigint").alias("n_rows")
    return union_by_name(
        df.select(
            *keep,
            lit(source).alias("fuente"),
            "pais",
            row_count,
            *SOURCE_COLUMNS[source]
        )
        for source, df in by_source.items()
    )


def align_sources(
    df: DataFrame, keys: Sequence[str] = ("pais",), extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate ``union_sources`` rows to one per name, with ``n_costs``, ``n_prices``, ``n_ageing`` and its values.

    The values equal the name's integrated row where ``is_unique_match`` is true, and are meaningless otherwise.
    """
    return (
        df.groupBy(*keys)
        .agg(*_alignment_aggregates(), *extra_aggs)
        .select("*", "_costs.*")
        .drop("_costs")
    )


@built_once
def _alignment_aggregates() -> list[Column]:
    counts = [
        F.sum(when(col("fuente") == source, col("n_rows")).otherwise(0)).alias(name)
        for source, name in COUNT_COLUMNS.items()
    ]
    cost_values = when(
        col("fuente") == COST_SOURCE, struct(*SOURCE_COLUMNS[COST_SOURCE])
    )
    return [
        *counts,
        any_value(cost_values, True).alias("_costs"),
        F.max(PRICE_COLUMN).alias(PRICE_COLUMN),
        F.max(AGEING_RATE_COLUMN).alias(AGEING_RATE_COLUMN),
    ]


@built_once
def joins() -> Column:
    """Check whether an aligned name is present in all three sources."""
    return least(*COUNT_COLUMNS.values()) > 0


@built_once
def repeats() -> Column:
    """Check whether an aligned name is duplicated in any source."""
    return greatest(*COUNT_COLUMNS.values()) > 1


def is_unique_match() -> Column:
    """Check whether an aligned name has exactly one row in each source."""
    return joins() & ~repeats()


def cost_price_pair_count() -> Column:
    """Count the cost-price row pairs for an aligned name, as a decimal because hot keys can overflow 64 bits."""
    return col("n_costs").cast("decimal(38,0)") * col("n_prices")


def joined_row_count() -> Column:
    """Count the rows that ``integrate`` produces for an aligned name."""
    return cost_price_pair_count() * col("n_ageing")


def select_unique_matches(aligned: DataFrame) -> DataFrame:
    """Return the integrated rows for names that have exactly one row in each source."""
    return aligned.filter(is_unique_match()).select(INTEGRATED_SCHEMA.names)


@built_once
def stage_totals() -> list[Column]:
    """Build aggregates over aligned rows that count the rows after each stage and the names that fan out."""
    per_name = {
        "ageing": col("n_ageing"),
        "costs": col("n_costs"),
        "prices": col("n_prices"),
        "costs_prices": cost_price_pair_count(),
        "integrated": joined_row_count(),
        "repeated": (joins() & repeats()).cast("int"),
    }
    return [
        coalesce(F.sum(count), lit(0)).alias(name) for name, count in per_name.items()
    ]


def stage_counts(aligned: DataFrame) -> DataFrame:
    """Return ``n_rows`` after each ``stage`` to show what the inner joins drop; null on bigint overflow."""
    counts = {stage: {"n_rows": col(stage).try_cast("bigint")} for stage in STAGES}
    return aligned.agg(*stage_totals()).select(stack("stage", counts))


def compare_with_warehouse(aligned: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Full outer join the aligned rows with the current warehouse, returning one row per name.

    Adds ``old_stamp``, ``changed_columns`` and ``change_type``: 'repeated', 'added', 'removed',
    'changed', 'unchanged', or null for an unmatched name that is not in the warehouse.
    """
    existing = warehouse.select(
        "pais", struct(*VALUE_COLUMNS, UPDATED_AT_COLUMN).alias("old")
    )
    column_diffs = [
        when(~col(name).eqNullSafe(col("old")[name]), name) for name in VALUE_COLUMNS
    ]
    is_matched = coalesce(joins(), lit(False))
    in_warehouse = col("old").isNotNull()
    change_type = (
        when(is_matched & repeats(), "repeated")
        .when(is_matched & ~in_warehouse, "added")
        .when(is_matched & (col("changed_columns") != ""), "changed")
        .when(is_matched, "unchanged")
        .when(in_warehouse, "removed")
    )
    return (
        aligned.join(existing, "pais", "full")
        .withColumn("changed_columns", concat_ws(",", *column_diffs))
        .withColumns(
            {"change_type": change_type, "old_stamp": col("old")[UPDATED_AT_COLUMN]}
        )
        .drop("old")
    )


def pending_changes(aligned: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return the countries that a refresh would insert, delete or update, or whose duplicates would block it."""
    change_type = col("change_type")
    changed_columns = when(change_type == "changed", col("changed_columns")).alias(
        "changed_columns"
    )
    changes = compare_with_warehouse(aligned, warehouse).filter(
        change_type != "unchanged"
    )
    return changes.select("pais", change_type, changed_columns)
