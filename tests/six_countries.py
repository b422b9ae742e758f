"""Test data for six fictional countries, small enough to compute expected results by hand."""

import json

from pyspark.sql import SparkSession

from tests.helpers import create_df
from viatico.plans.extracts import COSTS_FIELD, SourceFrames
from viatico.schemas import (
    AGING_SCHEMA,
    CATEGORIES,
    PRICE_COLUMN,
    AGEING_RATE_COLUMN,
    TIERS,
    tier_member,
)

DOCUMENTS_SCHEMA = "coleccion string, _id string, pos long, doc string"


def cost_document(
    name: str,
    continent: str,
    population: int,
    *category_costs: tuple | None,
    under: str = "país",
) -> dict:
    costs = {
        category: dict(zip(map(tier_member, TIERS), amounts))
        for category, amounts in zip(CATEGORIES, category_costs)
        if amounts
    }
    return {
        under: name,
        "continente": continent,
        "población": population,
        COSTS_FIELD: costs,
    }


COST_DOCUMENTS = [
    cost_document(
        "Alfa",
        "Europa",
        5_500_000,
        (40, 80, 160),
        (20, 35, 70),
        (5, 15, 40),
        (10, 25, 60),
    ),
    cost_document(
        " Beta ",
        "Europa",
        10_250_000,
        (30, 60, 120),
        (15, 30, 55),
        (4, 10, 30),
        (6, 20, 45),
        under="pais",
    ),
    cost_document(
        "Gama", "Asia", 98_000_000, (10, 25, 70), None, (2, 5, 15), (3, 10, 30)
    ),
    cost_document(
        "Delta",
        "África",
        33_000_000,
        (12, 30, 90),
        (6, 14, 30),
        (2, 6, 18),
        (4, 10, 25),
    ),
    cost_document("Épsilon", "América", 1_000_000, *[(1, 2, 3)] * 4),
    cost_document("Zeta", "América", 2_000_000, *[(1, 2, 3)] * 4),
]
PRICES = {"Alfa": 6.5, "Beta": 4.5, "Gama": 3.0, "Delta": None, "Épsilon": 5.0}
RATES = {
    "Alfa": 22.5,
    "Beta": 20.5,
    "Gama": 8.0,
    "Delta": None,
    "Epsilon": 9.0,
    "Zeta": 7.0,
}

# The join drops two countries: Zeta has no price row, and the ageing table spells Épsilon without its accent.
JOINED_COUNTRIES = ["Alfa", "Beta", "Delta", "Gama"]


def documents(spark: SparkSession, collection: str, values: list):
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (collection, str(pos), pos, json.dumps(value))
            for pos, value in enumerate(values)
        ],
    )


def create_source_frames(
    spark: SparkSession,
    costs: list = COST_DOCUMENTS,
    prices: dict = PRICES,
    rates: dict = RATES,
) -> SourceFrames:
    ageing_rows = [
        {
            "id_pais": country_id,
            "nombre_pais": name,
            "capital": "Otra",
            AGEING_RATE_COLUMN: rate,
        }
        for country_id, (name, rate) in enumerate(rates.items())
    ]
    return SourceFrames(
        create_df(spark, AGING_SCHEMA, ageing_rows),
        documents(spark, "europa", costs),
        documents(
            spark,
            "big_mac",
            [{"país": name, PRICE_COLUMN: price} for name, price in prices.items()],
        ),
    )
