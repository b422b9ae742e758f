"""Test queries on small synthetic datasets against hand-computed results."""

import json
from datetime import date, datetime, timedelta, timezone

import pytest

from tests.helpers import assert_rows_equal, write_data_folder
from viatico.plans.extracts import COSTS_FIELD
from viatico.queries import analyses, deliveries, history, quality
from viatico.schemas import AGING_SCHEMA, PRICE_COLUMN, AGEING_RATE_COLUMN


def at(day: int, hour: int = 0) -> datetime:
    return datetime(2026, 3, day, hour, tzinfo=timezone.utc)


def documents(values: list, collection: str = "europa") -> list[dict]:
    return [
        {"_id": f"d{n}", "coleccion": collection, "pos": n, "doc": json.dumps(v)}
        for n, v in enumerate(values)
    ]


def ageing(names: list) -> list[dict]:
    return [
        {"id_pais": country_id, "nombre_pais": name}
        for country_id, name in enumerate(names)
    ]


def make_price_change(
    change_id: int,
    country: str,
    price: float | None,
    changed_at: datetime,
    delay_days: int = 0,
) -> dict:
    """Build a price change record. A price of None marks a delete."""
    timestamps = {
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(days=delay_days),
    }
    return {
        "change_id": change_id,
        "pais": country,
        "fuente": "big_mac",
        "is_delete": price is None,
        PRICE_COLUMN: price,
        **timestamps,
    }


@pytest.fixture(scope="module")
def snapshots(tmp_path_factory) -> str:
    # Day -> (snapshot ID, prices). Day 3 has duplicate key A, day 5 has no prices and day 7 has no snapshot notice.
    snapshots_by_day = {
        1: (30, [("A", 1), ("B", 1)]),
        2: (10, [("A", 1), ("C", 1)]),
        3: (20, [("A", 5), ("A", 6), ("B", 1)]),
        4: (40, [("A", 2), ("B", 1), ("C", 1)]),
        5: (50, []),
        7: (70, [("A", 9)]),
    }
    records = []
    for snapshot_id, prices in snapshots_by_day.values():
        rows = [
            ("big_mac", {"país": name, PRICE_COLUMN: price}) for name, price in prices
        ]
        rows += [
            row
            for name in "ABC"
            for row in [
                ("asia", {"país": name}),
                ("envejecimiento", {"nombre_pais": name}),
            ]
        ]
        records += [
            {"snapshot_id": snapshot_id, "fuente": source, "doc": json.dumps(doc)}
            for source, doc in rows
        ]
    notices = [
        {"snapshot_id": snapshots_by_day[day][0], "taken_at": at(day)}
        for day in (5, 1, 2, 2, 3, 4)
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("snapshots"),
        snapshot_notices=notices,
        snapshot_records=records,
    )


def test_snapshot_run_log(spark, snapshots):
    assert_rows_equal(
        history.snapshot_run_log(spark, snapshots),
        [
            (30, at(1), 3, 2, 3, 2, 0, "ok"),
            (10, at(2), 3, 2, 3, 2, 0, "ok"),
            (20, at(3), 3, 3, 3, 3, 1, "repeated_key"),
            (40, at(4), 3, 3, 3, 3, 0, "ok"),
            (50, at(5), 3, 0, 3, 0, 0, "empty"),
        ],
    )


def test_warehouse_history_skips_rejected_snapshots(spark, snapshots):
    versions_df = history.warehouse_history(spark, snapshots)
    assert_rows_equal(
        versions_df.select(
            "pais", PRICE_COLUMN, "first_snapshot_id", "valid_from", "valid_to"
        ),
        [
            ("A", 1.0, 30, at(1), at(4)),
            ("A", 2.0, 40, at(4), None),
            ("B", 1.0, 30, at(1), at(2)),
            ("B", 1.0, 40, at(4), None),
            ("C", 1.0, 10, at(2), None),
        ],
    )


def test_snapshot_churn(spark, snapshots):
    churn_df = history.snapshot_churn(spark, snapshots)
    assert_rows_equal(
        churn_df.select(
            "snapshot_id", "n_added", "n_changed", "n_unchanged", "n_removed"
        ),
        [(30, 2, 0, 0, 0), (10, 1, 0, 1, 1), (40, 1, 1, 1, 0)],
    )


def test_warehouse_as_of_applies_only_changes_received_by_cutoff(spark, tmp_path):
    changes = [
        *[
            make_price_change(1, "A ", 2.0, at(7), delay_days=1),
            make_price_change(2, "A", 3.0, at(7, 1), delay_days=1),
        ],
        *[
            make_price_change(4, "B", 5.0, at(2)),
            make_price_change(3, "B", 4.0, at(2), 1),
            make_price_change(5, "B", 6.0, at(1), 5),
        ],
        *[
            make_price_change(6, "C", None, at(1)),
            make_price_change(7, "D", 7.0, at(1)),
        ],
    ]
    folder = write_data_folder(
        tmp_path,
        cost_docs=documents([{"país": name} for name in "ABCDEF"]),
        price_docs=documents([{"país": name, PRICE_COLUMN: 1} for name in "ABCDDEEF"]),
        envejecimiento=ageing(list("ABCDEF")),
        source_changes=changes * 2,
    )
    result_df = history.warehouse_as_of(spark, folder, at(8))
    assert_rows_equal(
        result_df.select("pais", PRICE_COLUMN),
        [("A", 2.0), ("B", 5.0), ("D", 7.0), ("F", 1.0)],
    )


def test_daily_price_index_forward_fills_prices(spark, tmp_path):
    countries = [
        ("A", "Asia", 2.0),
        ("B", "Asia", 4.0),
        ("C", "", None),
        ("D", None, 9.0),
    ]
    changes = [
        make_price_change(1, "Nadie", 1.0, at(1)),
        make_price_change(2, "A", 9.0, at(2, 1)),
        make_price_change(3, "A", 6.0, at(2, 23)),
    ]
    changes += [
        make_price_change(4, "B", None, at(5)),
        make_price_change(5, " C", 3.0, at(5)),
    ]
    warehouse = [
        dict(zip(("pais", "continente", PRICE_COLUMN), country))
        for country in countries
    ]
    result_df = history.daily_price_index(
        spark,
        write_data_folder(tmp_path, datos_integrados=warehouse, source_changes=changes),
    )
    expected = [(1, "Asia", 2, 3.0), (2, "Asia", 2, 5.0), (5, "Asia", 1, 6.0)]
    expected += [(1, "", 0, None), (2, "", 0, None), (5, "", 1, 3.0)]
    assert_rows_equal(
        result_df, [(date(2026, 3, day), *rest) for day, *rest in expected]
    )


def test_geography_rollup_distinguishes_null_groups_from_subtotals(spark, tmp_path):
    countries = [
        ("A", "Asia", "Sur", 1.0, 10.0),
        ("B", "Asia", "Sur", 2.0, None),
        ("C", "Asia", None, None, 40.0),
    ]
    column_names = "pais", "continente", "region", "poblacion", AGEING_RATE_COLUMN
    warehouse = [
        dict(zip(column_names, country))
        for country in [*countries, ("D", None, "Sur", 4.0, 70.0)]
    ]
    result_df = analyses.geography_rollup(
        spark, write_data_folder(tmp_path, datos_integrados=warehouse)
    )
    assert_rows_equal(
        result_df.select(result_df.columns[:6]),
        [
            ("region", "Asia", "Sur", 2, 3.0, 10.0),
            ("region", "Asia", None, 1, None, 40.0),
            ("region", None, "Sur", 1, 4.0, 70.0),
            ("continent", "Asia", None, 3, 3.0, 25.0),
            ("continent", None, None, 1, 4.0, 70.0),
            ("world", None, None, 4, 7.0, 40.0),
        ],
    )


def test_attribute_conflicts_require_values_on_both_sides(spark, tmp_path):
    warehouse = [
        {
            "pais": "A",
            "continente": "Asia",
            "region": "",
            "capital": "Alta",
            "poblacion": 5.0,
        }
    ]
    ageing_records = [
        (1, " A", "alta", "Asia", "Sur", None),
        (2, "A", "Alta", "", "Sur", 5.0),
        (3, "A", None, None, None, 5.5),
        (4, "a", "Baja", "Europa", "Sur", 1.0),
    ]
    rows = [dict(zip(AGING_SCHEMA.names, record)) for record in ageing_records]
    result_df = quality.attribute_conflicts(
        spark,
        write_data_folder(tmp_path, datos_integrados=warehouse, envejecimiento=rows),
    )
    assert_rows_equal(
        result_df, [(1, "A", False, None, True, None), (3, "A", None, None, None, True)]
    )


def test_detects_duplicate_files_and_header_drift(spark, tmp_path):
    valid_header = ",".join(AGING_SCHEMA.names)
    drifted_csv = valid_header.replace("region", "Región") + ",Notas\n1\n2"
    texts = [
        f"{valid_header}\n1",
        drifted_csv,
        drifted_csv,
        drifted_csv + "\n",
        "",
        "",
        'a\n"',
    ]
    csv_files = [
        {"file_id": file_id, "tabla": "envejecimiento", "file_text": text}
        for file_id, text in enumerate(texts)
    ]
    csv_files.append({"file_id": 9, "tabla": "otra", "file_text": drifted_csv})
    json_files = [
        {"file_id": n, "coleccion": "asia", "file_text": text}
        for n, text in enumerate([None, "{}"] * 2)
    ]
    folder = write_data_folder(tmp_path, csv_files=csv_files, json_files=json_files)
    expected_duplicates = [
        ("csv_files", "envejecimiento", 2, 1),
        ("json_files", "asia", 3, 1),
    ]
    assert_rows_equal(deliveries.resent_files(spark, folder), expected_duplicates)
    expected_drift = [
        ("envejecimiento", "", "", 1, 1, 0),
        ("envejecimiento", "region", "notas,región", 3, 6, 1),
    ]
    assert_rows_equal(deliveries.csv_header_drift(spark, folder), expected_drift)


def test_unusable_numbers_reports_non_null_values_that_parse_to_null(spark, tmp_path):
    food_prices = {
        "precio_bajo_usd": "4,5",
        "precio_promedio_usd": "4.5",
        "precio_alto_usd": None,
    }
    costs = [
        {"país": "A", "población": True, COSTS_FIELD: {"comida": food_prices}},
        {"país": 5, "población": "mucha"},
    ]
    prices = [
        {"país": "A", PRICE_COLUMN: "NaN"},
        {"país": "B", PRICE_COLUMN: 2},
        {"país": "C"},
    ]
    folder = write_data_folder(
        tmp_path, cost_docs=documents(costs), price_docs=documents(prices)
    )
    assert_rows_equal(
        quality.unusable_numbers(spark, folder).select("pais", "column_name", "found"),
        [
            ("A", "poblacion", "true"),
            ("A", "costo_bajo_comida", "4,5"),
            ("A", PRICE_COLUMN, "NaN"),
        ],
    )


def test_document_is_misfiled_only_if_continent_matches_another_collection(
    spark, tmp_path
):
    continents = [
        "Europa",
        " EUROPA",
        "Europe",
        " ",
        "",
        5,
        None,
        "Oceanía",
        "Asia",
        " áfrica ",
        "America",
    ]
    folder = write_data_folder(
        tmp_path, cost_docs=documents([{"continente": name} for name in continents])
    )
    assert_rows_equal(
        quality.misfiled_documents(spark, folder).select("continente"),
        [(name,) for name in continents[-3:]],
    )
