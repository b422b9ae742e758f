"""Tests for documents that exceed the size, depth or precision limits of Spark's JSON parsers. All are synthetic."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal, create_df, collect_tuples
from tests.six_countries import DOCUMENTS_SCHEMA
from viatico.functions.json_tokens import parse_json
from viatico.functions.json_values import with_parsed_json
from viatico.jobs.document_load import (
    import_collections,
    list_documents,
    load_document_collections,
)
from viatico.plans.document_profiles import document_schema_profile, field_listing
from viatico.plans.extracts import COSTS_FIELD, flatten_costs, flatten_prices
from viatico.schemas import DATASET_SCHEMAS, PRICE_COLUMN
from viatico.sources.datasets import DataFolder
from viatico.storage.store import Store

LONG_TEXT = "x" * 21_000_000
EDGE_CASE_FIELDS = {
    "long string": f'"nota":"{LONG_TEXT}"',
    "deep": '"nota":' + '{"d":' * 1100 + "1" + "}" * 1100,
    "very deep": '"nota":' + "[" * 50_000 + "]" * 50_000,
    "long name": f'"{"n" * 60_000}":1',
    "long number": f'"nota":{"7" * 5000}',
}


def make_document_json(extra_field: str, capital: str = '"C"') -> str:
    costs = '{"comida":{"precio_bajo_usd":"2.5"}}'
    return f'{{{extra_field},"país":"A","capital":{capital},"{PRICE_COLUMN}":3,"{COSTS_FIELD}":{costs}}}'


def create_documents_df(spark, texts):
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [("asia", str(pos), pos, text) for pos, text in enumerate(texts)],
    )


def create_json_files_df(spark, texts):
    return create_df(
        spark,
        DATASET_SCHEMAS["json_files"],
        [
            (file_id, "asia", f"{file_id}.json", text)
            for file_id, text in enumerate(texts)
        ],
    )


@given(
    st.lists(
        st.sampled_from(
            [*'{}[]:,"\\ -.0e', '"a"', '"\\u00e9"', "12", "null", "true", '{"a":1}']
        ),
        max_size=9,
    )
)
def test_fallback_parser_matches_json_loads(fragments):
    text = "".join(fragments)
    try:
        expected = json.loads(text)
    except ValueError:
        assert parse_json(text) is None
    else:
        assert json.loads(parse_json(text).compact) == expected


@pytest.mark.parametrize("kind", EDGE_CASE_FIELDS)
def test_unknown_fields_are_ignored_regardless_of_size(spark, kind):
    docs_df = create_documents_df(
        spark,
        [
            make_document_json(EDGE_CASE_FIELDS[kind], capital)
            for capital in ('"C"', "null", '{"z":[1]}')
        ],
    )
    assert_rows_equal(
        flatten_costs(docs_df).select("reason", "pais", "capital", "costo_bajo_comida"),
        [(None, "A", capital, 2.5) for capital in ("C", None, '{"z":[1]}')],
    )
    assert_rows_equal(
        flatten_prices(docs_df).select("reason", "pais", PRICE_COLUMN),
        [(None, "A", 3.0)] * 3,
    )
    assert_rows_equal(field_listing(docs_df).select("n_documents"), [(3,)] * 5)
    assert document_schema_profile(docs_df).count() == 10 + 1100 * (kind == "deep")


@pytest.mark.parametrize("kind", EDGE_CASE_FIELDS)
def test_files_with_oversized_documents_load_completely(spark, tmp_path, kind):
    edge_case_doc = make_document_json(EDGE_CASE_FIELDS[kind], "null")
    store = Store(spark, tmp_path)
    doc_with_id = edge_case_doc[:-1] + ', "_id": {"$oid": "a"}}'
    summary_df = load_document_collections(
        create_json_files_df(
            spark, [f'[{doc_with_id}, {{"b": 1}}]', f'{{"all": [{edge_case_doc}]}}']
        ),
        store,
    )
    assert_rows_equal(
        summary_df.selectExpr("status", "n_stored", "size(split(first_fields, ','))"),
        [("replaced", 3, 5)],
    )
    stored_df = list_documents(store.documents.read()).select(
        "given_id", "n_fields", "doc"
    )
    assert set(collect_tuples(stored_df)) == {
        ('{"$oid":"a"}', 5, edge_case_doc),
        (None, 5, edge_case_doc),
        (None, 1, '{"b":1}'),
    }


def test_long_values_of_known_fields_are_not_truncated(spark):
    docs_df = create_documents_df(
        spark, [f'{{"país":"{LONG_TEXT}","{PRICE_COLUMN}":1.5{"0" * 2000}}}']
    )
    assert collect_tuples(
        flatten_prices(docs_df).selectExpr("reason", "length(pais)", PRICE_COLUMN)
    ) == [(None, len(LONG_TEXT), 1.5)]


def test_duplicate_keys_resolve_to_last_value_on_fast_and_slow_paths(spark):
    texts = [
        f'{{"país":"E","país":"F","x":1,"x":2,"capital":"{capital}"}}'
        for capital in ("Roma", "Annullo")
    ]
    assert_rows_equal(
        flatten_costs(create_documents_df(spark, texts)).select("reason", "pais"),
        [(None, "F")] * 2,
    )


def test_decimal_precision_is_preserved(spark, tmp_path):
    high_precision_doc = '{"a":0.12345678901234567890123,"b":1e400}'
    store = Store(spark, tmp_path)
    import_collections(
        create_documents_df(spark, [high_precision_doc[:-1] + ', "_id": 1}']), store
    )
    assert collect_tuples(store.documents.read().select("doc")) == [
        (high_precision_doc,)
    ]
    file_texts = [
        f"[{high_precision_doc}]",
        '[{"_id": 9007199254740993.0}, {"_id": 9007199254740992.0}]',
    ]
    load_document_collections(create_json_files_df(spark, file_texts), store)
    assert_rows_equal(
        list_documents(store.documents.read()).select("given_id", "doc"),
        [
            (None, high_precision_doc),
            ("9007199254740993.0", "{}"),
            ("9007199254740992.0", "{}"),
        ],
    )


def test_typical_documents_do_not_use_fallback_parser(spark, sample_dir):
    df, doc = with_parsed_json(DataFolder(spark, sample_dir).documents, "doc")
    assert df.filter(doc.second_reading.isNotNull()).isEmpty()
