import pytest
from tests.helpers import create_df, collect_tuples
from viatico.plans import insights
from viatico.schemas import PRICE_COLUMN, WAREHOUSE_SCHEMA


def test_only_report_ranks_by_unrounded_price(spark):
    prices = {"A": 1.001, "B": 1.004}
    countries = [
        {"pais": name, PRICE_COLUMN: price, "costo_promedio_hospedaje": 1.0}
        for name, price in prices.items()
    ]
    warehouse_df = create_df(spark, WAREHOUSE_SCHEMA, countries)
    assert collect_tuples(insights.price_vs_lodging(warehouse_df).select("pais")) == [
        ("A",),
        ("B",),
    ]
    assert collect_tuples(
        insights.price_vs_lodging_report(warehouse_df).select("pais")
    ) == [("B",), ("A",)]
