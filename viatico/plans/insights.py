"""The four standard analytical queries on the warehouse.

Each has two variants: one for analysts, with 15 rows, and one for the printed report, with 12 rows,
shorter column names and in some cases a different filter or sort order.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, lit
from pyspark.sql.types import NumericType

from viatico.functions.costs import daily_total, tier_columns
from viatico.functions.numbers import round_half_even, round_measure, scale_units
from viatico.operators.columns import filter_not_null, is_floating, stack, union_by_name
from viatico.operators.ranking import bottom_k, sort_by, top_k
from viatico.schemas import PRICE_COLUMN, AGEING_RATE_COLUMN
from viatico.session import temporary_view

ANALYST_ROW_LIMIT = 15
REPORT_ROW_LIMIT = 12

WAREHOUSE_VIEW = "datos_integrados"


def _round_measures(**measures: Column | str) -> list[Column]:
    return [round_measure(value).alias(name) for name, value in measures.items()]


def price_vs_lodging(warehouse: DataFrame, k: int = ANALYST_ROW_LIMIT) -> DataFrame:
    """Return the top ``k`` countries by Big Mac price, rounded to cents, with their lodging, food and daily costs."""
    priced = filter_not_null(warehouse, [PRICE_COLUMN, "costo_promedio_hospedaje"])
    return top_k(priced, round_measure(PRICE_COLUMN), k, "pais").select(
        "pais",
        "continente",
        *_round_measures(
            precio_big_mac_usd=PRICE_COLUMN,
            costo_promedio_hospedaje_usd="costo_promedio_hospedaje",
            costo_promedio_comida_usd="costo_promedio_comida",
            costo_diario_promedio_usd=daily_total("promedio"),
        ),
    )


def price_vs_lodging_report(
    warehouse: DataFrame, k: int = REPORT_ROW_LIMIT
) -> DataFrame:
    """Return the report variant of ``price_vs_lodging``, ranked by the unrounded price."""
    priced = filter_not_null(warehouse, [PRICE_COLUMN, "costo_promedio_hospedaje"])
    return top_k(priced, col(PRICE_COLUMN), k, "pais").select(
        "pais",
        "continente",
        *_round_measures(
            big_mac_usd=PRICE_COLUMN,
            hospedaje_prom_usd="costo_promedio_hospedaje",
            comida_prom_usd="costo_promedio_comida",
            costo_diario_total_usd=daily_total("promedio"),
        ),
    )


def ageing_vs_entertainment(
    warehouse: DataFrame, k: int = ANALYST_ROW_LIMIT
) -> DataFrame:
    """Return the top ``k`` countries by ageing rate, with their entertainment costs and population in millions."""
    return top_k(
        filter_not_null(warehouse, [AGEING_RATE_COLUMN]),
        col(AGEING_RATE_COLUMN),
        k,
        "pais",
    ).select(
        "pais",
        "continente",
        *_round_measures(
            tasa_envejecimiento_pct=AGEING_RATE_COLUMN,
            costo_prom_entretenimiento_usd="costo_promedio_entretenimiento",
            costo_bajo_entretenimiento_usd="costo_bajo_entretenimiento",
            poblacion_millones=scale_units(col("poblacion")),
        ),
    )


def ageing_vs_entertainment_report(
    warehouse: DataFrame, k: int = REPORT_ROW_LIMIT
) -> DataFrame:
    """Return the report variant of ``ageing_vs_entertainment``, with the region and all three cost tiers."""
    return top_k(
        filter_not_null(warehouse, [AGEING_RATE_COLUMN]),
        col(AGEING_RATE_COLUMN),
        k,
        "pais",
    ).select(
        "pais",
        "continente",
        "region",
        *_round_measures(
            tasa_envej_pct=AGEING_RATE_COLUMN,
            entret_bajo_usd="costo_bajo_entretenimiento",
            entret_prom_usd="costo_promedio_entretenimiento",
            entret_alto_usd="costo_alto_entretenimiento",
        ),
    )


def cheapest_destinations(
    warehouse: DataFrame, k: int = ANALYST_ROW_LIMIT
) -> DataFrame:
    """Return the ``k`` cheapest countries by low-tier daily total, excluding those with a null low-tier cost."""
    complete = filter_not_null(warehouse, tier_columns("bajo"))
    return _select_cheapest(
        complete,
        k,
        tasa_envejecimiento_pct=AGEING_RATE_COLUMN,
        precio_big_mac_usd=PRICE_COLUMN,
    )


def cheapest_destinations_report(
    warehouse: DataFrame, k: int = REPORT_ROW_LIMIT
) -> DataFrame:
    """Return the report variant of ``cheapest_destinations``, limited to countries with an ageing rate.

    Lodging is the only required low-tier cost, so a country with a null total ranks first.
    """
    eligible = filter_not_null(warehouse, ["costo_bajo_hospedaje", AGEING_RATE_COLUMN])
    return _select_cheapest(
        eligible, k, tasa_envej_pct=AGEING_RATE_COLUMN, big_mac_usd=PRICE_COLUMN
    )


def _select_cheapest(countries: DataFrame, k: int, **measures: str) -> DataFrame:
    low_total = daily_total("bajo")
    mid_total = daily_total("promedio")
    columns = _round_measures(
        costo_diario_minimo_usd=low_total,
        costo_diario_promedio_usd=mid_total,
        **measures,
    )
    return bottom_k(countries, round_measure(low_total), k, "pais").select(
        "pais", "continente", "region", *columns
    )


def country_measures() -> dict[str, Column]:
    """Return the four measures used to summarize a group of countries, keyed by the column name of their mean."""
    return {
        "tasa_envej_promedio": col(AGEING_RATE_COLUMN),
        "big_mac_promedio_usd": col(PRICE_COLUMN),
        "costo_diario_prom_usd": daily_total("promedio"),
        "costo_diario_min_prom_usd": daily_total("bajo"),
    }


def country_means() -> dict[str, Column]:
    """Return the mean of each of the ``country_measures``. Incomplete totals are null and so are excluded."""
    return {name: avg(value) for name, value in country_measures().items()}


def continent_means(countries: DataFrame) -> DataFrame:
    """Compute the country count and the unrounded ``country_means`` for each non-null continent."""
    means = [mean.alias(name) for name, mean in country_means().items()]
    with_continent = filter_not_null(countries, ["continente"])
    return with_continent.groupBy("continente").agg(
        count("*").alias("num_paises"), *means
    )


def continent_summary(warehouse: DataFrame) -> DataFrame:
    """Return the rounded ``continent_means``, sorted by average daily cost in descending order."""
    rounded = continent_means(warehouse).withColumns(
        {name: round_measure(name) for name in country_means()}
    )
    return sort_by(rounded, "costo_diario_prom_usd", "continente")


def continent_summary_report(warehouse: DataFrame) -> DataFrame:
    """Return ``continent_summary`` with the report's column names."""
    return continent_summary(warehouse).toDF(
        "continente",
        "paises",
        "envej_prom_pct",
        "big_mac_prom_usd",
        "costo_diario_prom_usd",
        "costo_diario_min_usd",
    )


def build_report_sections(warehouse: DataFrame) -> dict[str, DataFrame]:
    """Build the four report sections, keyed by name, each with its own columns and sort order."""
    return {
        "price_vs_lodging_report": price_vs_lodging_report(warehouse),
        "ageing_vs_entertainment_report": ageing_vs_entertainment_report(warehouse),
        "cheapest_destinations_report": cheapest_destinations_report(warehouse),
        "continent_summary_report": continent_summary_report(warehouse),
    }


def unpivot_report(numbered_sections: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot report sections that have a ``row_no`` into one row per section, row and numeric column."""

    def unpivot_section(analysis: str, section: DataFrame) -> DataFrame:
        amounts = {
            field.name: {"amount": col(field.name).cast("double")}
            for field in section.drop("row_no").schema
            if isinstance(field.dataType, NumericType)
        }
        subject = col("pais" if "pais" in section.columns else "continente")
        return section.select(
            lit(analysis).alias("analysis"),
            "row_no",
            subject.alias("subject"),
            stack("measure", amounts),
        )

    return union_by_name(
        unpivot_section(analysis, section)
        for analysis, section in numbered_sections.items()
    )


def sql_report(warehouse: DataFrame, query: str, scale: int = 2) -> DataFrame:
    """Run a query against the ``datos_integrados`` view and round its floating-point columns half to even."""
    with temporary_view(warehouse, WAREHOUSE_VIEW):
        result = warehouse.sparkSession.sql(query)
    # A query may return duplicate column names, so reference columns by position.
    positional_names = [f"_{index}" for index in range(len(result.columns))]
    columns = [
        (round_half_even(name, scale) if is_floating(field) else col(name)).alias(
            field.name
        )
        for name, field in zip(positional_names, result.schema)
    ]
    return result.toDF(*positional_names).select(columns)
