from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, md5, raise_error, when

from tests.helpers import assert_rows_equal, create_df
from viatico.errors import LoadRejectedError, SchemaMismatchError
from viatico.operators.keys import require_nonempty
from viatico.schemas import INTEGER, TEXT, struct_of
from viatico.storage.filesystem import HadoopPath
from viatico.storage.scratch import ScratchFolder, get_checkpoint_dir
from viatico.storage.tables import (
    DELETED_COLUMN,
    COMPACTION_THRESHOLD,
    Table,
    read_table,
)

SCHEMA = struct_of(name=TEXT, n=INTEGER)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "a table", SCHEMA)


def rows(spark, *records):
    return create_df(spark, SCHEMA, records)


def test_missing_table_reads_as_empty_only_if_schema_is_known(spark, table):
    assert not table.exists() and table.read().collect() == []
    with pytest.raises(FileNotFoundError):
        Table(spark, table.path).read()


def test_reads_have_snapshot_isolation(spark, table):
    table.replace(rows(spark, ("a", 1)))
    snapshot_df = table.read()
    table.replace(rows(spark, ("b", 2)), notes={"by": "test"})
    assert_rows_equal(snapshot_df, [("a", 1)])
    assert_rows_equal(table.read(1), [("a", 1)])
    assert_rows_equal(read_table(spark, table.path), [("b", 2)])
    assert table.version().notes == {"by": "test"}
    assert (
        len(table.unused_folders()) == 1 and table.unused_folders() != table.folders()
    )


def test_rejected_or_failed_write_is_rolled_back(spark, table):
    table.replace(rows(spark, ("a", 1)))
    with pytest.raises(LoadRejectedError):
        table.replace(rows(spark), check=require_nonempty)
    failing_df = spark.range(8).select(
        when(col("id") == 5, raise_error("stopped")).otherwise(1).alias("n")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert_rows_equal(table.read(), [("a", 1)])
    assert table.unused_folders() == []


def test_append_matches_columns_by_name(spark, table):
    table.replace(rows(spark, ("a", 1)))
    reopened = Table(spark, table.path)
    reopened.append(create_df(spark, "n int, name string", [(2, "b")]))
    reopened.append(create_df(spark, "n int", [(3,)]))
    with pytest.raises(SchemaMismatchError):
        reopened.append(create_df(spark, "n int, unknown int", [(4, 4)]))
    assert_rows_equal(table.read(), [("a", 1), ("b", 2), (None, 3)])


def test_replace_groups_preserves_other_groups(spark, tmp_path):
    table = Table(spark, tmp_path, SCHEMA, group_by="name")
    special_names = ["", "a/b=c", "*[x]{y}", "con espacio%20", "_hidden"]
    table.replace(rows(spark, ("a", 1), *((name, 3) for name in special_names)))
    table.append(rows(spark, ("a", 2), ("b", 2)))
    table.replace_groups(rows(spark, ("a", 4), ("*[x]{y}", 3), ("new", 5)))
    table.replace_groups(rows(spark))
    assert_rows_equal(
        table.read(),
        [("a", 4), ("b", 2), ("new", 5), *((name, 3) for name in special_names)],
    )


def test_upserts_write_only_changes_and_are_compacted_periodically(spark, table):
    expected = {}
    for step in range(COMPACTION_THRESHOLD + 3):
        upsert_key = f"k{step % 4}"
        delete_key = f"k{(step + 2) % 5}x"[: 2 + step % 2]
        changes = {
            upsert_key: (upsert_key, step, False),
            delete_key: (delete_key, None, True),
        }
        table.upsert(
            create_df(
                spark,
                f"name string, n long, {DELETED_COLUMN} boolean",
                changes.values(),
            ),
            ["name"],
        )
        expected[upsert_key] = step
        expected.pop(delete_key, None)
        assert_rows_equal(table.read(), expected.items())
    assert len(table.version().patches) == 2


@pytest.mark.parametrize(
    "write",
    [Table.append, lambda table, changes_df: table.upsert(changes_df, ["name"])],
)
def test_small_writes_are_compacted_without_rewriting_large_base(spark, table, write):
    table.replace(
        spark.range(20_000).select(
            md5(col("id").cast("string")).alias("name"), lit(0).alias("n")
        )
    )
    (base_folder,) = table.folders()
    for step in range(1, 2 * COMPACTION_THRESHOLD + 2):
        write(table, rows(spark, (f"k{step}", step)))
        assert (
            table.folders()[0] == base_folder
            and len(table.folders()) <= COMPACTION_THRESHOLD
        )
    assert_rows_equal(
        table.read().filter("n > 0"),
        [(f"k{step}", step) for step in range(1, 2 * COMPACTION_THRESHOLD + 2)],
    )
    assert Table(spark, table.path).version().number == 2 * COMPACTION_THRESHOLD + 2


@pytest.mark.parametrize("is_versioned", [True, False])
def test_writes_to_shallow_clone_do_not_affect_source(
    spark, tmp_path, table, is_versioned
):
    source_path = str(tmp_path / "origin")
    source_df = rows(spark, ("a", 1), ("b", 2))
    (
        Table(spark, source_path).replace(source_df)
        if is_versioned
        else source_df.write.parquet(source_path)
    )
    table.start_from(source_path)
    table.upsert(rows(spark, ("a", 3)), ["name"])
    assert_rows_equal(table.read(), [("a", 3), ("b", 2)])
    assert_rows_equal(read_table(spark, source_path), [("a", 1), ("b", 2)])


def test_second_concurrent_commit_fails(spark, table):
    def commit_concurrent_write(_):
        Table(spark, table.path).replace(rows(spark, ("fast", 1)))

    with pytest.raises(FileExistsError):
        table.replace(rows(spark, ("slow", 2)), check=commit_concurrent_write)
    assert_rows_equal(table.read(), [("fast", 1)])


def test_json_tables_preserve_nulls_types_and_text(spark, tmp_path):
    records = [('a"b\\c\n 😀', 0.1 + 0.2, None), ("", 1e-300, None), (None, None, None)]
    table = Table(spark, tmp_path, file_format="json")
    table.replace(create_df(spark, "text string, x double, never double", records))
    assert set(map(tuple, read_table(spark, table.path).collect())) == set(records)
    assert table.read().dtypes[-1] == ("never", "double")
    assert '{"text":null,"x":null,"never":null}' in {
        line for (line,) in spark.read.text(table.folders()).collect()
    }


def test_scratch_folder_is_under_checkpoint_dir_and_deletes_only_itself(spark):
    other_scratch = ScratchFolder(spark)
    with ScratchFolder(spark) as scratch:
        assert scratch.save(spark.range(3)).count() == 3
        assert scratch.path.startswith(
            str(HadoopPath(spark, get_checkpoint_dir(spark)))
        )
    assert not Path(urlparse(scratch.path).path).exists()
    assert Path(urlparse(other_scratch.path).path).exists()
