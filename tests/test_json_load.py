"""Test JSON parsing and loading against a plain Python reference implementation."""

import json

import pytest

from tests.helpers import (
    assert_rows_equal,
    collect_dicts,
    create_df,
    read_records,
    collect_tuples,
)
from viatico.jobs.document_load import import_collections, load_document_collections
from viatico.queries import deliveries
from viatico.schemas import DATASET_SCHEMAS
from viatico.sources.deliveries import read_json_lines_delivery
from viatico.sources.json_files import get_file_statuses, explode_documents
from viatico.storage.store import Store


def parsed(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return ("unparsed", text)


def parse_documents(text) -> list[dict]:
    root = parsed(text)
    if isinstance(root, dict):
        root = next(
            (value for value in root.values() if isinstance(value, list)), [root]
        )
    return (
        root
        if isinstance(root, list) and all(isinstance(element, dict) for element in root)
        else []
    )


def read_input_documents(folder):
    """Yield each input document as (file_id, coleccion, doc_no, given_id, value), in delivery order."""
    for file in sorted(
        read_records(folder, "json_files"), key=lambda file: file["file_id"]
    ):
        for doc_no, document in enumerate(parse_documents(file["file_text"]), 1):
            given_id = document.get("_id")
            given_id = (
                given_id
                if given_id is None or isinstance(given_id, str)
                else json.dumps(given_id, separators=(",", ":"))
            )
            yield file["file_id"], file["coleccion"], doc_no, given_id, document


def without_id(document):
    return {name: value for name, value in document.items() if name != "_id"}


def create_json_files_df(spark, files):
    return create_df(
        spark,
        DATASET_SCHEMAS["json_files"],
        [(n, name, f"{n}.json", text) for n, (name, text) in enumerate(files)],
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_scan_finds_every_document(spark, request, data):
    folder = request.getfixturevalue(data)
    actual = [
        (*row[:-1], json.loads(row[-1]))
        for row in sorted(collect_tuples(deliveries.json_document_scan(spark, folder)))
    ]
    assert actual == [
        (*metadata, len(without_id(document)), document)
        for *metadata, document in read_input_documents(folder)
    ]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_load_replaces_collections_that_receive_documents(
    spark, request, tmp_path, data
):
    folder = request.getfixturevalue(data)
    expected, seen_keys = {}, set()
    for file_id, collection, doc_no, given_id, document in read_input_documents(folder):
        if given_id is None or (collection, given_id) not in seen_keys:
            expected[collection, given_id, file_id, doc_no] = without_id(document)
        seen_keys.add((collection, given_id))
    replaced_collections = {collection for collection, _ in seen_keys}
    for existing in read_records(folder, "cost_docs") + read_records(
        folder, "price_docs"
    ):
        if (
            collection := existing.get("coleccion", "big_mac")
        ) not in replaced_collections:
            expected[collection, existing["_id"], None, None] = parsed(existing["doc"])

    stored = collect_dicts(
        deliveries.load_document_collections(spark, folder, tmp_path)
    )

    key_columns = ("coleccion", "given_id", "file_id", "doc_no")
    assert {
        tuple(map(row.get, key_columns)): parsed(row["doc"]) for row in stored
    } == expected
    assert (
        len({(row["coleccion"], row["doc_id"]) for row in stored})
        == len(stored)
        == len(expected)
    )
    assert all(row["given_id"] in (None, row["doc_id"]) for row in stored)
    for row in stored:
        value = parsed(row["doc"])
        assert row["n_fields"] == (len(value) if isinstance(value, dict) else None)
    assert_rows_equal(
        deliveries.load_document_collections(spark, folder, tmp_path),
        [tuple(row.values()) for row in stored],
    )


def test_file_status_for_each_root_structure(spark):
    # Synthetic files, some intentionally malformed.
    expected_by_text = {
        '[{"a": 1}, {"a": 2}]': ("loaded", 2),
        '{"m": "[no]", "z": [{"a": 1}], "b": [{}, {}]}': ("loaded", 1),
        '{"a": {"b": [1]}}': ("loaded", 1),
        '{"e": [], "z": [{"a": 1}]}': ("empty", 0),
        "42": ("empty", 0),
        '{"país": "A", "tags": ["x"]}': ("not_documents", 0),
        '[{}, "{}"]': ("not_documents", 0),
        '[{"a": 1}': ("invalid", 0),
        '{"a": 1}\n{"a": 2}': ("invalid", 0),
        None: ("missing", 0),
    }
    statuses_df = get_file_statuses(
        explode_documents(
            create_json_files_df(spark, [("asia", text) for text in expected_by_text])
        )
    )
    assert collect_tuples(
        statuses_df.orderBy("file_id").select("status", "n_documents")
    ) == list(expected_by_text.values())


def test_corrupt_file_handling_matches_python_json_parser(spark):
    # Corrupt valid files by truncating either end, or by replacing or deleting one character.
    valid_texts = [
        '[{"a": [1, "x"]}, {}] ',
        '{"n": "\\u005b{}]", "[k": "[{}]", "m": {"l": []}, "l": [{"b": null}], "z": []}',
    ]
    replacements = ["", *"\t,:'\"[]{}0\\"]
    texts = [
        text[:pos] + char + text[pos + 1 :]
        for text in valid_texts
        for pos in range(len(text))
        for char in replacements
    ]
    texts += [
        fragment
        for text in valid_texts
        for pos in range(len(text))
        for fragment in (text[:pos], text[pos:])
    ]
    exploded_df = explode_documents(
        create_json_files_df(spark, [("asia", text) for text in texts])
    )
    invalid_ids = {
        file_id
        for (file_id,) in collect_tuples(
            exploded_df.filter("status = 'invalid'").select("file_id")
        )
    }
    assert invalid_ids == {
        file_id for file_id, text in enumerate(texts) if isinstance(parsed(text), tuple)
    }
    documents = collect_tuples(
        exploded_df.filter("status = 'loaded'")
        .orderBy("file_id", "doc_no")
        .select("file_id", "doc")
    )
    expected = [
        (file_id, document)
        for file_id, text in enumerate(texts)
        for document in parse_documents(text)
    ]
    assert [(file_id, json.loads(doc)) for file_id, doc in documents] == expected


def test_load_reports_rejects_and_preserves_collections_without_new_documents(
    spark, tmp_path
):
    store = Store(spark, tmp_path)
    existing_docs = [
        ("1", "asia", 1, "cut {"),
        ("2", "asia", 0, '{"b": 1, "_id" : 9}'),
        ("3", "europa", 0, "{}"),
    ]
    import_collections(
        create_df(spark, DATASET_SCHEMAS["cost_docs"], existing_docs), store
    )
    files = [
        ("europa", '[{"_id": 1, "z": null, "a": 1.0}, {"_id": "1"}, {}, {}]'),
        ("asia", "[]"),
        ("africa", None),
    ]

    summary_df = load_document_collections(create_json_files_df(spark, files), store)

    assert_rows_equal(
        summary_df.select(
            "coleccion",
            "status",
            "n_skipped_files",
            "n_stored",
            "n_rejected",
            "first_fields",
        ),
        [
            ("africa", "kept", 1, 0, 0, None),
            ("asia", "kept", 1, 2, 0, "b"),
            ("europa", "replaced", 0, 3, 1, "z,a"),
        ],
    )
    assert_rows_equal(
        store.collections("asia", "africa").select("doc"), [("cut {",), ('{"b":1}',)]
    )
    assert_rows_equal(
        store.collections("europa").select("doc"),
        [('{"z":null,"a":1.0}',), ("{}",), ("{}",)],
    )
    assert_rows_equal(
        store.documents.report("repeated_ids").read(),
        [(0, "europa", 2, "1", '{"_id":"1"}')],
    )
    assert_rows_equal(
        store.documents.report("files").read().select("status"),
        [("loaded",), ("empty",), ("missing",)],
    )


def test_each_json_line_is_one_document_even_with_array_field(spark, tmp_path):
    # The last line is intentionally truncated.
    (tmp_path / "asia.jsonl").write_text(
        '{"_id": 1, "tags": ["x"]}\n\n{"_id": 1}\r\n{"a": 2}\n{"cut'
    )
    store = Store(spark, tmp_path / "store")
    summary_df = load_document_collections(
        read_json_lines_delivery(spark, [("asia", tmp_path / "*.jsonl")]), store
    )
    assert_rows_equal(
        store.collections("asia").select("doc"), [('{"tags":["x"]}',), ('{"a":2}',)]
    )
    assert_rows_equal(summary_df.select("n_skipped_files", "n_rejected"), [(1, 1)])
