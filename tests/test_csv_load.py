"""Tests for reading and loading CSV files. All inputs are synthetic, including the malformed ones."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import (
    collect_list,
    count,
    sort_array,
    struct,
    transform,
    when,
)

from tests.helpers import assert_rows_equal, create_df, settings, collect_tuples
from viatico.cli import main
from viatico.errors import SchemaMismatchError
from viatico.jobs.delivery_load import load_from_paths
from viatico.jobs.relational_load import bulk_load_table, load_relational_sources
from viatico.plans.table_rules import AGEING_RULES, POPULATION_RULES
from viatico.schemas import (
    AGING_SCHEMA,
    COST_COLLECTIONS,
    DATASET_SCHEMAS,
    POPULATION_COSTS_SCHEMA,
)
from viatico.sources.bulk_csv import read_csv
from viatico.sources.csv_files import split_files, split_record, unquote
from viatico.sources.deliveries import read_csv_delivery
from viatico.storage.store import Store

AGEING_HEADER = ",".join(AGING_SCHEMA.names)


def create_csv_files_df(spark, files):
    return create_df(
        spark,
        DATASET_SCHEMAS["csv_files"],
        [
            (file_id, table, f"{file_id}.csv", text)
            for file_id, (table, text) in enumerate(files)
        ],
    )


def split(spark, texts):
    files_df = split_files(create_csv_files_df(spark, [("t", text) for text in texts]))
    records = transform(
        "records", lambda record: transform(split_record(record), unquote)
    )
    return collect_tuples(
        files_df.orderBy("file_id").select("problem", "header", records)
    )


def test_csv_writer_output_round_trips(spark):
    rng = random.Random(3)
    cells = [
        "".join(rng.choices('ab ,"\n\r\\ñ', k=rng.randrange(5))) for _ in range(300)
    ]
    tables = [[rng.choices(cells, k=3) for _ in range(5)] for _ in range(80)]
    texts = []
    for index, records in enumerate(tables):
        buffer = io.StringIO()
        writer_options = (
            {"lineterminator": "\n", "quoting": csv.QUOTE_ALL} if index % 2 else {}
        )
        csv.writer(buffer, **writer_options).writerows([list("xyz"), *records])
        texts.append(buffer.getvalue())
    assert split(spark, texts) == [(None, list("xyz"), records) for records in tables]


def test_both_readers_treat_stray_quotes_as_literals(spark, tmp_path):
    rng = random.Random(4)
    header = ",".join("abcdefghijklmnopqrstuvwxyz")
    bodies = [
        "".join(rng.choices(['"', '"', ",", "a", "\n", "\r\n"], k=20))
        for _ in range(150)
    ]
    # Append a sentinel line: if csv.reader parses it as a separate record, no quote was left unclosed.
    texts = [f"{header}\n{body}\nend" for body in bodies]
    tables = [
        list(filter(None, csv.reader(io.StringIO(text, newline=""))))[1:]
        for text in texts
    ]
    expected = [records if records[-1] == ["end"] else None for records in tables]
    assert [records for *_, records in split(spark, texts)] == expected

    for index, text in enumerate(texts):
        (tmp_path / f"{index:03}.csv").write_bytes(text.encode())
    parsed_df = (
        read_csv(spark, [str(tmp_path)])
        .filter("record_no > 0")
        .withColumn("fields", transform("fields", unquote))
    )
    records = sort_array(collect_list(struct("record_no", "fields")))["fields"]
    files_df = parsed_df.groupBy("file_id").agg(when(count("problem") == 0, records))
    assert sorted(collect_tuples(files_df)) == list(enumerate(expected, 1))


def test_handles_bom_blank_lines_and_short_records(spark):
    text = '\ufeff\r\n" A b ",C\n\n1\r\n"x\n\ny",\n \n""'
    assert split(spark, [text]) == [
        (None, ["a_b", "c"], [["1"], ["x\n\ny", ""], [" "], [""]])
    ]


def test_unreadable_files_report_error_code(spark):
    expected_errors = {
        None: "not_found",
        "": "no_header",
        "\ufeff\n\r\n": "no_header",
        "a b,A_B\n1,2": "repeated_column",
        "a,b\n1,2,": "overlong_record",
        'a\n"cut off': "unclosed_quote",
        'a\n"x""y\nz': "unclosed_quote",
    }
    assert [
        (error, records) for error, _, records in split(spark, expected_errors)
    ] == [(error, None) for error in expected_errors.values()]


def test_large_files_and_long_fields_are_not_truncated(spark):
    cell = 'línea "una", \n' * 40_000
    many_rows_csv = "a,b\n" + '"1",2\n' * 100_000
    long_field_csv = 'a\n"' + cell.replace('"', '""') + '"'
    (_, _, many_records), (_, _, long_records), (error, _, _) = split(
        spark, [many_rows_csv, long_field_csv, long_field_csv[:-1]]
    )
    assert (
        many_records == [["1", "2"]] * 100_000
        and long_records == [[cell]]
        and error == "unclosed_quote"
    )


def test_load_validates_files_and_writes_reports(spark, tmp_path):
    files_df = create_csv_files_df(
        spark,
        [
            ("envejecimiento", f"{AGEING_HEADER}\n4.0, Alfa ,,,,s/d,9.5\n,Beta,NA"),
            ("envejecimiento", "id_pais,nombre_pais\n90,Incompleta"),
            ("envejecimiento", f"{AGEING_HEADER}\n9e1,Tomada\n91,Arrastrada"),
            ("envejecimiento", f"{AGEING_HEADER}\n1.5,Gama"),
            ("envejecimiento", AGEING_HEADER),
            (
                "poblacion_costos",
                "Pais,Población,Costo Bajo Hospedaje\nAlfa,5,12.0\nAlfa,5,12.5",
            ),
            ("poblacion_costos", '_id\n"x'),
            ("otra", "a\n1"),
        ],
    )
    store = Store(spark, tmp_path)
    load_relational_sources(files_df, store)
    status_df = load_relational_sources(files_df, store)

    assert collect_tuples(status_df.orderBy("file_id").drop("file_id", "tabla")) == [
        ("loaded", 2, 2),
        ("missing_column", 1, 0),
        ("repeated_key", 2, 0),
        ("loaded", 1, 1),
        ("loaded", 0, 0),
        ("loaded", 2, 2),
        ("unreadable", None, 0),
        ("unknown_table", None, 0),
    ]
    ageing = store.table("envejecimiento")
    population = store.table("poblacion_costos")
    assert_rows_equal(
        ageing.read().select("id_pais", "nombre_pais"),
        [(4, " Alfa "), (5, "Beta"), (6, "Gama")],
    )
    assert_rows_equal(
        population.read().select("poblacion", "costo_bajo_hospedaje"),
        [(None, 12), (None, None)],
    )
    assert_rows_equal(
        ageing.report("unfit_values").read(),
        [(0, 1, "poblacion", "s/d"), (3, 1, "id_pais", "1.5")],
    )
    assert ("poblacion", 2, 2, 0, 0) in collect_tuples(
        population.report("columns").read()
    )


def test_read_csv_delivery_resolves_files_directories_and_globs(spark, tmp_path):
    folder = tmp_path / "en trega"
    folder.mkdir()
    for name, text in {
        "b [1].csv": "\ufeffñ\r\n",
        "a%20.csv": "x",
        "c.csv": "",
    }.items():
        (folder / name).write_bytes(text.encode())
    manifest = [
        ("uno", tmp_path / "absent.csv"),
        ("dos", folder),
        ("tres", folder / "a*"),
    ]
    assert_rows_equal(
        read_csv_delivery(spark, manifest).drop("file_name"),
        [
            (1, "uno", None),
            (2, "dos", "x"),
            (3, "dos", "\ufeffñ\r\n"),
            (4, "dos", ""),
            (5, "tres", "x"),
        ],
    )
    assert_rows_equal(
        read_csv_delivery(spark, manifest[:1]).drop("file_name"), [(1, "uno", None)]
    )
    assert read_csv_delivery(spark, []).isEmpty()


def test_file_ids_are_consecutive_across_partitions(spark, tmp_path):
    texts = [str(index) * (index % 7) for index in range(60)]
    for index, text in enumerate(texts):
        (tmp_path / f"{index:02d} 100%.csv").write_text(text)
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        delivery_df = read_csv_delivery(
            spark, [("uno", tmp_path), ("dos", tmp_path / "5*")]
        )
        assert_rows_equal(
            delivery_df.select("file_id", "file_text"), enumerate(texts + texts[50:], 1)
        )


@pytest.mark.parametrize("quoted_line_breaks", [True, False])
def test_bulk_load_parses_records_and_enforces_schema(
    spark, tmp_path, quoted_line_breaks
):
    name = 'Isla "Sur",\nla' if quoted_line_breaks else 'Isla "Sur", la'
    with open(tmp_path / "big.csv", "w", newline="", encoding="utf-8-sig") as file:
        header = [" Pais ", "Costo Bajo Hospedaje", "Notas"]
        csv.writer(file).writerows([header, [name, "12.0", "x"], ["NA", "1.5", ""]])
    raw_df = read_csv(spark, [str(tmp_path / "big.csv")], quoted_line_breaks)
    assert raw_df.first().header == ["pais", "costo_bajo_hospedaje", "notas"]
    loaded_df = bulk_load_table(
        raw_df, POPULATION_RULES, Store(spark, tmp_path / "store")
    ).read()
    assert loaded_df.schema == POPULATION_COSTS_SCHEMA
    assert_rows_equal(
        loaded_df.select("pais", "costo_bajo_hospedaje", "_id"),
        [(name, 12, None), (None, None, None)],
    )
    with pytest.raises(SchemaMismatchError):
        bulk_load_table(raw_df, AGEING_RULES, Store(spark, tmp_path / "store"))


def test_bulk_load_generates_keys_and_fails_atomically_on_duplicate_key(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(f"{AGEING_HEADER}\n,Alfa\n7,Beta\n,Gama")
    (tmp_path / "b.csv").write_text(f"{AGEING_HEADER}\n7.0,Delta")
    command = [
        "load-bulk-csv",
        "--store",
        str(tmp_path / "store"),
        "--split",
        "envejecimiento",
    ]
    assert [
        main([*command, str(tmp_path / pattern)]) for pattern in ("a.csv", "*.csv")
    ] == [0, 1]
    loaded_df = Store(spark, tmp_path / "store").ageing
    assert_rows_equal(
        loaded_df.select("id_pais", "nombre_pais"),
        [(8, "Alfa"), (7, "Beta"), (9, "Gama")],
    )


def test_record_numbers_are_preserved_across_file_splits(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\n\nn\n" + "".join(f"{n}\r\n" + "\n" * (n % 3) for n in range(1, 3000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        records_df = read_csv(spark, [str(tmp_path)], quoted_line_breaks=False)
    assert_rows_equal(
        records_df.select("record_no", "fields"),
        [(None, None), *((n, [str(n)]) for n in range(1, 3000))],
    )


@pytest.mark.parametrize(
    "command",
    [
        "load-csv envejecimiento={}",
        "load-bulk-csv envejecimiento {}",
        "load-bulk-csv envejecimiento {} --split",
    ],
)
def test_load_commands_report_invalid_values_and_leave_store_unchanged_on_bad_file(
    spark, tmp_path, command
):
    store = Store(spark, tmp_path / "store")
    ageing = store.table("envejecimiento")
    population = store.table("poblacion_costos", POPULATION_COSTS_SCHEMA)
    population.replace(create_df(spark, "pais string", [("Alfa",)]))

    def run_load(file_name: str, record: str | None, encoding: str = "utf-8") -> int:
        if record:
            (tmp_path / file_name).write_text(f"{AGEING_HEADER}\n{record}\n", encoding)
        return main(
            [*command.format(tmp_path / file_name).split(), "--store", store.path]
        )

    assert run_load("sound.csv", "1,Perú,,,,s/d,9") == 0
    assert_rows_equal(
        ageing.report("unfit_values").read(), [(1, 1, "poblacion", "s/d")]
    )
    assert ("poblacion", 1, 0, 0, 1) in collect_tuples(ageing.report("columns").read())

    assert run_load("overlong.csv", "2,Corea, Sur,Seúl,Asia,Este,51,17") == 1
    assert run_load("unclosed.csv", '2,"Corea') == 1
    assert run_load("mistyped.csv", None) == 1
    assert run_load("latin.csv", "2,Japón", "latin-1") == 1
    assert_rows_equal(ageing.read().select("id_pais", "nombre_pais"), [(1, "Perú")])
    assert ageing.version().number == population.version().number == 1


def test_delivery_load_fails_on_missing_csv_but_skips_other_bad_files(spark, tmp_path):
    texts = {
        "a.csv": "_id,pais\n1,Perú",
        "b.csv": "_id,pais\n1,Chile",
        "c.json": '{"país": "Perú"}',
        "d.json": "{}",
    }
    for name, text in texts.items():
        (tmp_path / name).write_text(text, "latin-1")
    store = Store(spark, tmp_path / "store")
    csv_files = [("poblacion_costos", tmp_path / "*.csv")]
    json_files = [
        (collection, tmp_path / f"{name}.json")
        for collection, name in zip(COST_COLLECTIONS, "cde")
    ]

    with pytest.raises(FileNotFoundError, match="typo.csv"):
        load_from_paths(
            store, [*csv_files, ("envejecimiento", tmp_path / "typo.csv")], json_files
        )
    assert not (tmp_path / "store").exists()

    assert_rows_equal(
        load_from_paths(store, csv_files, json_files),
        [
            ("poblacion_costos", "replaced", 1, 2, 1, 1),
            ("europa", "kept", 0, 1, 1, 1),
            ("africa", "replaced", 1, 1, 0, 0),
            ("america", "kept", 0, 1, 1, 0),
            *(
                (name, "kept", 0, 0, 0, 0)
                for name in ("envejecimiento", "asia", "big_mac")
            ),
        ],
    )
    assert_rows_equal(
        store.documents.report("files").read().select("status"),
        [("not_utf8",), ("loaded",), ("missing",)],
    )
