"""Rankings, samples and nearest neighbours of the countries in the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, try_divide, when, xxhash64

from viatico.functions.costs import daily_total, tier_columns
from viatico.functions.numbers import round_measure
from viatico.operators.columns import filter_not_null, stack
from viatico.operators.neighbours import nearest_neighbours
from viatico.operators.ordered import (
    value_counts,
    with_cumulative_weight,
    with_range_bucket,
)
from viatico.operators.ranking import top_per_group
from viatico.schemas import PRICE_COLUMN, AGEING_RATE_COLUMN, TIERS
from viatico.storage.scratch import materialize


def cheapest_per_region(warehouse: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` cheapest countries per region and tier, excluding incomplete budgets."""
    totals = {
        tier: {"costo_diario_usd": round_measure(daily_total(tier))} for tier in TIERS
    }
    budgets = filter_not_null(warehouse, ["region"]).select(
        "region", "pais", stack("tier", totals)
    )
    complete_budgets = filter_not_null(budgets, ["costo_diario_usd"])
    cheapest = top_per_group(
        complete_budgets, ["region", "tier"], ["costo_diario_usd", "pais"], k
    )
    return cheapest.select("region", "tier", "place", "pais", "costo_diario_usd")


def purchasing_power_ranking(warehouse: DataFrame) -> DataFrame:
    """Rank countries, worldwide and per continent, by their average daily cost measured in Big Macs.

    Ties share a rank. Ranks are computed on the distinct values and joined back, which avoids sorting
    the country rows.
    """
    big_macs = round_measure(try_divide(daily_total("promedio"), PRICE_COLUMN)).alias(
        "big_macs_per_day"
    )
    priced = filter_not_null(warehouse, tier_columns("promedio")).filter(
        col(PRICE_COLUMN) > 0
    )
    # Wrap the continent in a struct to get a null-safe grouping and join key.
    countries = priced.select(
        "pais", "continente", struct("continente").alias("group"), big_macs
    )
    counts = with_range_bucket(
        value_counts(countries, ["group"], "big_macs_per_day"), col("big_macs_per_day")
    )

    def with_rank(df: DataFrame, group_cols: list[str], rank_col: str) -> DataFrame:
        cumulative = with_cumulative_weight(
            df, group_cols, ["big_macs_per_day"], col("n")
        )
        return cumulative.select(*df.columns, (col("preceding") + 1).alias(rank_col))

    rank_lookup = materialize(
        with_rank(with_rank(counts, [], "world_rank"), ["group"], "group_rank")
    )
    continent_rank = when(col("continente").isNotNull(), col("group_rank")).alias(
        "continent_rank"
    )
    ranked = countries.join(rank_lookup, ["group", "big_macs_per_day"], "left")
    return ranked.select(
        "pais", "continente", "big_macs_per_day", "world_rank", continent_rank
    )


def warehouse_sample(
    warehouse: DataFrame, per_continent: int = 5, seed: int = 0
) -> DataFrame:
    """Return a random sample stratified by continent, determined only by the seed and the country names."""
    countries = warehouse.select("pais", "continente", AGEING_RATE_COLUMN, PRICE_COLUMN)
    hashed = countries.withColumn("ticket", xxhash64(lit(seed), "pais"))
    return top_per_group(
        hashed, ["continente"], ["ticket", "pais"], per_continent
    ).select(countries.columns)


def similar_destinations(warehouse: DataFrame, k: int = 3) -> DataFrame:
    """Return each country's ``k`` nearest neighbours by the four average-tier costs, excluding incomplete budgets."""
    complete_budgets = warehouse.filter(F.abs(daily_total("promedio")) < float("inf"))
    neighbours = nearest_neighbours(
        complete_budgets, "pais", tier_columns("promedio"), k
    )
    return neighbours.toDF("pais", "place", "alternative", "distance_usd")
