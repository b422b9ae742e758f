"""Summaries of the warehouse by geography, population, ageing band, price level and spending category."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    grouping,
    lit,
    try_divide,
    when,
)

from viatico.functions.costs import daily_total, tier_columns
from viatico.functions.numbers import round_measure, scale_units
from viatico.functions.statistics import weighted_mean
from viatico.operators.columns import all_not_null, filter_not_null, stack
from viatico.operators.ordered import exact_median, exact_quantiles
from viatico.plans.insights import country_means
from viatico.schemas import CATEGORIES, PRICE_COLUMN, AGEING_RATE_COLUMN, TIERS

REGION_SUMMARY_QUERY = """
    SELECT region,
           count(*) AS num_paises,
           avg(precio_big_mac_usd) AS big_mac_promedio_usd,
           max(costo_alto_hospedaje) AS hospedaje_max_usd,
           sum(poblacion) / 1e6 AS poblacion_millones
    FROM datos_integrados
    WHERE region IS NOT NULL
    GROUP BY region
"""


def daily_budgets(warehouse: DataFrame) -> DataFrame:
    """Return each country's rounded daily total per tier and its population in millions."""
    totals = [
        round_measure(daily_total(tier)).alias(f"costo_diario_{tier}_usd")
        for tier in TIERS
    ]
    population_millions = round_measure(scale_units(col("poblacion"))).alias(
        "poblacion_millones"
    )
    return warehouse.select(
        "pais", "continente", "region", population_millions, *totals
    )


def geography_rollup(warehouse: DataFrame) -> DataFrame:
    """Roll up country counts, population and means to the region, continent and world levels.

    ``grain`` distinguishes a subtotal from a group whose continent or region is null.
    """
    grain = when(grouping("continente") == 1, "world").when(
        grouping("region") == 1, "continent"
    )
    # The placeholder row affects no aggregate but ensures a world total even when the warehouse is empty.
    placeholder = warehouse.sparkSession.range(1).select(lit(False).alias("is_country"))
    padded = warehouse.withColumn("is_country", lit(True)).unionByName(
        placeholder, allowMissingColumns=True
    )
    measures = {
        "num_paises": count_if("is_country"),
        "poblacion_total": F.sum("poblacion"),
        **country_means(),
    }
    return (
        padded.rollup("continente", "region")
        .agg(
            grain.otherwise("region").alias("grain"),
            *(value.alias(name) for name, value in measures.items()),
        )
        .filter((col("num_paises") > 0) | (col("grain") == "world"))
        .select("grain", "continente", "region", *measures)
    )


def population_weighted_summary(warehouse: DataFrame) -> DataFrame:
    """Compute the population-weighted mean ageing rate, Big Mac price and daily cost per continent."""
    population = col("poblacion")
    return (
        warehouse.filter(col("continente").isNotNull() & (population > 0))
        .groupBy("continente")
        .agg(
            count("*").alias("num_paises"),
            scale_units(F.sum(population)).alias("poblacion_millones"),
            weighted_mean(col(AGEING_RATE_COLUMN), population).alias(
                "tasa_envej_ponderada"
            ),
            weighted_mean(col(PRICE_COLUMN), population).alias("big_mac_ponderado_usd"),
            weighted_mean(daily_total("promedio"), population).alias(
                "costo_diario_ponderado_usd"
            ),
        )
    )


def ageing_band_costs(warehouse: DataFrame, band_width: float = 5.0) -> DataFrame:
    """Aggregate costs by continent and ageing rate band, with each band's share of the continent's countries."""
    rate = col(AGEING_RATE_COLUMN)
    # The remainder of two doubles is exact, whereas their quotient may round up into the next band.
    truncated_rate = rate - rate % band_width
    band_start = when(truncated_rate > rate, truncated_rate - band_width).otherwise(
        truncated_rate
    )
    bands = (
        filter_not_null(warehouse, ["continente", AGEING_RATE_COLUMN])
        .groupBy("continente", band_start.alias("band_from"))
        .agg(
            count("*").alias("num_paises"),
            avg(daily_total("bajo")).alias("costo_diario_min_prom_usd"),
            avg("costo_promedio_entretenimiento").alias("entret_prom_usd"),
        )
    )
    share = col("num_paises") / F.sum("num_paises").over(
        Window.partitionBy("continente")
    )
    return bands.select(
        *bands.columns[:3], share.alias("continent_share"), *bands.columns[3:]
    )


def price_quartile_segments(warehouse: DataFrame) -> DataFrame:
    """Aggregate daily costs by Big Mac price quartile. Equal prices fall in the same segment."""
    priced = filter_not_null(warehouse, [PRICE_COLUMN])
    probabilities = {f"q{quartile}": Fraction(quartile, 4) for quartile in (1, 2, 3)}
    cutoffs = (
        exact_quantiles(priced.select(PRICE_COLUMN), [], PRICE_COLUMN, probabilities)
        .select(*probabilities)
        .first()
    )
    segment = sum(
        ((col(PRICE_COLUMN) > cutoff).cast("int") for cutoff in cutoffs), lit(1)
    )
    return priced.groupBy(segment.alias("segment")).agg(
        count("*").alias("num_paises"),
        F.min(PRICE_COLUMN).alias("precio_min_usd"),
        F.max(PRICE_COLUMN).alias("precio_max_usd"),
        avg(daily_total("bajo")).alias("costo_diario_min_prom_usd"),
        avg(daily_total("promedio")).alias("costo_diario_prom_usd"),
    )


def cost_structure(warehouse: DataFrame) -> DataFrame:
    """Compute each category's mean, median and share of the daily budget, by continent and tier.

    Each tier includes only the countries that have all four of its costs, so that the shares sum to 1.
    """
    by_tier = {
        tier: dict(zip(CATEGORIES, map(col, tier_columns(tier)))) for tier in TIERS
    }
    budgets = filter_not_null(warehouse, ["continente"]).select(
        "continente", stack("tier", by_tier)
    )
    amounts = budgets.filter(all_not_null(CATEGORIES)).unpivot(
        ["continente", "tier"], list(CATEGORIES), "category", "amount"
    )
    total_budget = F.sum("mean").over(Window.partitionBy("continente", "tier"))
    return exact_median(amounts, ["continente", "tier", "category"], "amount").select(
        "continente",
        "tier",
        "category",
        col("n_values").alias("num_paises"),
        col("mean").alias("mean_usd"),
        col("median").alias("median_usd"),
        try_divide("mean", total_budget).alias("budget_share"),
    )
