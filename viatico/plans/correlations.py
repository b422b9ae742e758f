"""Correlations that answer the report's three questions over all countries instead of a top-k ranking."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit, when

from viatico.functions.costs import daily_total
from viatico.functions.numbers import round_float_noise
from viatico.functions.statistics import correlation
from viatico.operators.columns import filter_not_null, stack
from viatico.operators.ordered import cumulative_value_counts
from viatico.schemas import PRICE_COLUMN, AGEING_RATE_COLUMN
from viatico.storage.scratch import materialize

MEASURE_PAIRS = ("price_lodging", "ageing_entertainment", "ageing_minimum_cost")


def _paired_values(warehouse: DataFrame) -> DataFrame:
    """Return one row per country and ``pair``, with ``x`` and ``y`` both null if either is null."""
    values = [
        (col(PRICE_COLUMN), col("costo_promedio_hospedaje")),
        (col(AGEING_RATE_COLUMN), col("costo_promedio_entretenimiento")),
        (col(AGEING_RATE_COLUMN), col("minimum_cost")),
    ]
    pairs = {
        pair: {"x": when(y.isNotNull(), x), "y": when(x.isNotNull(), y)}
        for pair, (x, y) in zip(MEASURE_PAIRS, values)
    }
    return warehouse.withColumn(
        "minimum_cost", round_float_noise(daily_total("bajo"))
    ).select("continente", stack("pair", pairs))


def insight_correlations(warehouse: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pair of measures per continent."""
    return (
        _paired_values(filter_not_null(warehouse, ["continente"]))
        .groupBy("continente", "pair")
        .agg(
            count("x").alias("n_countries"), correlation("x", "y").alias("correlation")
        )
    )


def insight_rank_correlations(warehouse: DataFrame) -> DataFrame:
    """Compute the Spearman correlation of each pair of measures across all countries.

    Rank correlation is robust to outliers. Tied values get their average rank.
    """
    ranked = filter_not_null(_paired_values(warehouse), ["x"]).drop("continente")
    value_counts = cumulative_value_counts(
        ranked.unpivot("pair", ["x", "y"], "axis", "value"), ["pair", "axis"], "value"
    )
    average_rank = col("preceding") + (col("n") + 1) / 2
    ranks = materialize(
        value_counts.select("axis", "pair", "value", average_rank.alias("rank"))
    )
    for axis in ("x", "y"):
        lookup = (
            ranks.filter(col("axis") == axis)
            .drop("axis")
            .toDF("pair", axis, f"rank_{axis}")
        )
        ranked = ranked.join(lookup, ["pair", axis])
    all_pairs = warehouse.sparkSession.range(1).select(
        explode(lit(list(MEASURE_PAIRS))).alias("pair")
    )
    return (
        ranked.unionByName(all_pairs, allowMissingColumns=True)
        .groupBy("pair")
        .agg(
            count("rank_x").alias("n_countries"),
            correlation("rank_x", "rank_y").alias("rank_correlation"),
        )
    )
