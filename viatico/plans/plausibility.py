"""Checks for warehouse values that are invalid, outliers or inconsistent with another source."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    nullif,
    struct,
    when,
)

from viatico.functions.numbers import round_float_noise
from viatico.functions.text import strip_key
from viatico.operators.columns import (
    filter_nonempty_key,
    filter_not_null,
    stack,
    with_stripped_key,
)
from viatico.operators.joins import join_same_key
from viatico.operators.ordered import exact_quantiles, medians_per_key
from viatico.schemas import (
    CATEGORIES,
    COST_COLUMNS,
    POPULATION_COSTS_SCHEMA,
    TIERS,
    cost_column,
)
from viatico.storage.scratch import materialize

# Attributes present in both the ageing table and the warehouse.
_SHARED_ATTRIBUTES = ("continente", "region", "capital", "poblacion")


def tier_order_violations(warehouse: DataFrame) -> DataFrame:
    """Return each country's categories whose costs are negative or decrease from a lower to a higher tier."""
    by_category = {
        name: {tier: col(cost_column(tier, name)) for tier in TIERS}
        for name in CATEGORIES
    }
    low, average, high = map(col, TIERS)
    violation = when(least(low, average, high) < 0, "negative").when(
        (low > average) | (average > high) | (low > high), "out_of_order"
    )
    flagged = warehouse.select("pais", stack("category", by_category)).withColumn(
        "problem", violation
    )
    return filter_not_null(flagged, ["problem"])


def cost_outliers(
    warehouse: DataFrame, iqr_multiplier: float = 3.0, min_values: int = 8
) -> DataFrame:
    """Return costs more than ``iqr_multiplier`` interquartile ranges outside their region's quartiles.

    This catches amounts entered in the wrong currency. A region's measure is skipped if it has fewer
    than ``min_values`` values.
    """
    with_region = filter_nonempty_key(warehouse, "region")
    amounts = with_region.unpivot(
        ["pais", "region"], list(COST_COLUMNS), "measure", "amount"
    )
    probabilities = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    quartiles = exact_quantiles(
        amounts.drop("pais"), ["region", "measure"], "amount", probabilities
    )
    margin = iqr_multiplier * (col("q3") - col("q1"))
    bounds = quartiles.filter(col("n_values") >= min_values).withColumns(
        {
            "lowest": round_float_noise(col("q1") - margin),
            "highest": round_float_noise(col("q3") + margin),
        }
    )

    def is_out_of_bounds(value: Column) -> Column:
        return ~value.between(col("lowest"), col("highest"))

    # Check the raw amount first: rounding is slow and cannot turn an in-bounds amount into an outlier.
    return (
        amounts.join(materialize(bounds), ["region", "measure"])
        .filter(
            is_out_of_bounds(col("amount"))
            & is_out_of_bounds(round_float_noise("amount"))
        )
        .select("pais", "region", "measure", "amount", "q1", "q3")
    )


def attribute_conflicts(ageing: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return ageing rows whose geography or population differs from the warehouse, ignoring null and empty values."""

    def empty_to_null(name: str) -> Column:
        return col(name) if name == "poblacion" else nullif(name, lit("")).alias(name)

    attributes = struct(*map(empty_to_null, _SHARED_ATTRIBUTES))
    ageing_attributes = ageing.dropna("all", subset=_SHARED_ATTRIBUTES).select(
        "id_pais", strip_key("nombre_pais").alias("pais"), attributes.alias("claimed")
    )
    flags = {
        f"{name}_differs": col("claimed")[name] != col("trusted")[name]
        for name in _SHARED_ATTRIBUTES
    }
    return (
        join_same_key(
            ageing_attributes,
            warehouse.select("pais", attributes.alias("trusted")),
            "pais",
        )
        .withColumns(flags)
        .filter(greatest(*flags))
        .select("id_pais", "pais", *flags)
    )


def reconcile_population_costs(
    population_costs: DataFrame, warehouse: DataFrame
) -> DataFrame:
    """Compare each country's warehouse costs with the median of its relational cost records."""
    measures = [name for name in POPULATION_COSTS_SCHEMA.names if name in COST_COLUMNS]
    medians = medians_per_key(
        with_stripped_key(population_costs, "pais"), "pais", measures
    )
    warehouse_value = coalesce(
        *(when(col("measure") == name, col(name)) for name in measures)
    )
    return medians.join(warehouse, "pais").select(
        "pais",
        "measure",
        "n_values",
        col("median").alias("median_usd"),
        warehouse_value.alias("warehouse_usd"),
        (warehouse_value - col("median")).alias("gap_usd"),
    )
