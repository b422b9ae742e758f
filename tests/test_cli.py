import json

import pytest

from tests.helpers import assert_rows_equal
from tests.six_countries import COST_DOCUMENTS, PRICES, RATES
from viatico.cli import main
from viatico.jobs.staged_refresh import TASKS
from viatico.queries.catalog import all_queries
from viatico.schemas import AGING_SCHEMA, PRICE_COLUMN, UPDATED_AT_COLUMN
from viatico.storage.store import Store
from viatico.storage.tables import read_table


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys()


def test_end_to_end_from_source_files_to_report(spark, tmp_path, capsys):
    csv_lines = [f",{name},,,,,{rate}" for name, rate in RATES.items()]
    prices = [{"país": name, PRICE_COLUMN: price} for name, price in PRICES.items()]
    (tmp_path / "ageing.csv").write_text(
        "\n".join([",".join(AGING_SCHEMA.names), *csv_lines])
    )
    (tmp_path / "costs.json").write_text(json.dumps({"paises": COST_DOCUMENTS}))
    (tmp_path / "prices.json").write_text(json.dumps(prices))
    store_dir = str(tmp_path / "store")

    def run_cli(*args: str) -> int:
        return main([*args, "--store", store_dir])

    assert run_cli("refresh") == 1
    assert run_cli("load-csv", f"envejecimiento={tmp_path}/*.csv") == 0
    assert (
        run_cli(
            "load-json", f"europa={tmp_path}/costs.json", f"asia={tmp_path}/absent.json"
        )
        == 0
    )
    assert run_cli("refresh") == 1
    assert run_cli("load-json", f"big_mac={tmp_path}/prices.json") == 0
    assert [
        run_cli("task", task, "--time", "2026-03-01T01:30+01:00") for task in TASKS
    ] == [0] * 5
    assert run_cli("refresh", "--mode", "merge") == 0
    assert_rows_equal(
        read_table(spark, f"{store_dir}/datos_integrados").select(UPDATED_AT_COLUMN),
        [("2026-03-01 00:30:00",)] * 4,
    )

    capsys.readouterr()
    assert run_cli("report") == 0
    assert "137.5" in capsys.readouterr().out
    assert run_cli("sql", "SELECT avg(precio_big_mac_usd) FROM datos_integrados") == 0
    assert "4.67" in capsys.readouterr().out
    assert run_cli("sql", "SELECT unknown FROM datos_integrados") == 1
    assert (
        main(
            [
                "run",
                "unmatched_countries",
                "--data",
                store_dir,
                "--save",
                str(tmp_path / "lost"),
            ]
        )
        == 0
    )
    assert_rows_equal(
        read_table(spark, tmp_path / "lost").select("pais"),
        [("Zeta",), ("Épsilon",), ("Epsilon",)],
    )


def test_ingest_json_adds_new_documents_to_existing_collection(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    store_args = ["--store", str(tmp_path / "store")]
    landing_dir.mkdir()
    (tmp_path / "first.json").write_text('{"_id": "a"}')
    assert main(["load-json", f"asia={tmp_path}/first.json", *store_args]) == 0
    for filename, ids in {"second.json": "ab", "third.json": "bc"}.items():
        (landing_dir / filename).write_text(
            json.dumps([{"_id": doc_id} for doc_id in ids], indent=1)
        )
        assert main(["ingest-json", f"asia={landing_dir}", *store_args]) == 0
    assert_rows_equal(
        read_table(spark, tmp_path / "store/documents").select("_id"),
        [("a",), ("b",), ("c",)],
    )


@pytest.mark.parametrize("name", ["files_to_insights"])
def test_rejected_run_exits_with_error(spark, empty_dir, name):
    assert main(["run", name, "--data", empty_dir]) == 1


def test_rejected_run_does_not_summarise_stale_warehouse(
    spark, empty_dir, sample_dir, tmp_path
):
    Store(spark, tmp_path).warehouse_starting_from(
        f"{sample_dir}/datos_integrados.parquet"
    )
    assert (
        all_queries()["files_to_insights"](spark, empty_dir, tmp_path).collect() == []
    )
