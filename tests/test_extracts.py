import json
import re

import pytest

from tests import six_countries
from tests.helpers import assert_rows_equal, create_df, collect_tuples
from viatico.plans.extracts import (
    COSTS_FIELD,
    select_valid,
    flatten_costs,
    flatten_prices,
    flatten_costs_slow_path,
)
from viatico.schemas import PRICE_COLUMN
from viatico.storage.store import Store
from viatico.storage.tables import read_table


def test_malformed_cost_documents_get_first_matching_reject_reason(spark):
    cases = [
        (["no object"], "not_object"),
        ({"país": None, "pais": "A", COSTS_FIELD: 1}, "bad_country"),
        ({"pais": 5}, "bad_country"),
        ({COSTS_FIELD: None}, "bad_costs"),
        ({COSTS_FIELD: '{"comida": {}}'}, "bad_costs"),
        ({COSTS_FIELD: {"comida": None}}, "bad_category"),
        ({COSTS_FIELD: {"comida": {"precio_bajo_usd": [1]}, "compras": 3}}, None),
        ({"país": "A", "pais": 5, COSTS_FIELD.replace("ó", "o"): 1}, None),
    ]
    flattened_df = flatten_costs(
        six_countries.documents(spark, "asia", [document for document, _ in cases])
    )
    assert collect_tuples(flattened_df.orderBy("pos").select("reason")) == [
        (reason,) for _, reason in cases
    ]


def test_missing_text_fields_default_to_empty_and_nulls_are_preserved(spark):
    documents = [
        {},
        {
            "continente": None,
            "región": None,
            "region": "b",
            "capital": " c ",
            "poblacion": "12",
        },
    ]
    flattened_df = flatten_costs(six_countries.documents(spark, "asia", documents))
    assert_rows_equal(
        select_valid(flattened_df).select(
            "pais", "continente", "region", "capital", "poblacion"
        ),
        [("", "", "", "", None), ("", None, None, " c ", 12.0)],
    )


def test_fast_path_matches_slow_path(spark):
    # Mutate a valid document: substitute each edge-case value for each field value, and corrupt the text at each position.
    valid_json = json.dumps(
        {
            **six_countries.COST_DOCUMENTS[0],
            "pais": "B",
            "región": "r",
            "capital": "c",
            "nota": ["n"],
        }
    )
    edge_case_values = [
        "5",
        "-0.5",
        "1E2",
        '""',
        '"7"',
        '"NaN"',
        "NaN",
        "true",
        "null",
        "[]",
        "[{}]",
        "{}",
        '{"b":1,"a":2}',
    ]
    value_patterns = [r'(?<=: )(?:\d+|"[^"]*")', r"\{[^{}]*\}", r"(?<=: )\{.*\}\}"]
    spans = [
        match.span()
        for pattern in value_patterns
        for match in re.finditer(pattern, valid_json)
    ]
    texts = [
        valid_json[:start] + value + valid_json[end:]
        for start, end in spans
        for value in edge_case_values
    ]
    texts += [
        valid_json[:pos] + replacement + valid_json[pos + 1 :]
        for pos in range(len(valid_json) + 1)
        for replacement in ["", *"\t,'\"]}0"]
    ]
    texts += [valid_json[:pos] for pos in range(len(valid_json))]
    texts += [
        f"[{valid_json}]",
        f"{valid_json},{valid_json}",
        f'{valid_json}],"x":[1',
        valid_json.replace("nota", "error"),
        "{}",
        "",
    ]
    docs_df = create_df(spark, "doc string", [(text,) for text in texts])
    assert_rows_equal(
        flatten_costs(docs_df),
        collect_tuples(flatten_costs_slow_path(docs_df)),
        ordered=True,
    )


def test_prices_with_empty_country_name_are_dropped_unless_keep_empty(spark):
    documents = [
        {"país": "A", PRICE_COLUMN: "4,5"},
        {"pais": "\xa0", PRICE_COLUMN: "2.5"},
        {PRICE_COLUMN: 3},
        {"país": 5, PRICE_COLUMN: 4},
    ]
    docs_df = six_countries.documents(spark, "big_mac", documents)
    assert_rows_equal(
        select_valid(flatten_prices(docs_df)).select("pais", PRICE_COLUMN),
        [("A", None)],
    )
    valid_df = select_valid(flatten_prices(docs_df, keep_empty=True))
    assert_rows_equal(
        valid_df.select("pais", PRICE_COLUMN), [("A", None), ("", 2.5), ("", 3.0)]
    )


def test_missing_collection_is_read_as_empty(spark, tmp_path):
    assert flatten_costs(Store(spark, tmp_path).cost_docs).collect() == []
