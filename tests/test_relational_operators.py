import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import assert_rows_equal, create_df, collect_tuples
from viatico.errors import LoadRejectedError, SchemaMismatchError
from viatico.operators import columns, joins, keys, ranking
from viatico.schemas import INTEGER, REAL, TEXT, struct_of


def test_normalizes_headers_and_rejects_collisions(spark):
    df = spark.range(1).select(lit(1).alias(" Nombre  País "), lit(2).alias("a.B"))
    assert columns.normalize_headers(df).columns == ["nombre__país", "a.b"]
    assert columns.normalize_headers(df, strip_only=True).columns == [
        "Nombre  País",
        "a.B",
    ]
    with pytest.raises(SchemaMismatchError):
        columns.normalize_headers(df.toDF("a b", "A_B"))


def test_null_tokens_and_nan_become_null(spark):
    df = create_df(
        spark,
        "`a.b` string, x double, n int",
        [("n/a", float("nan"), 1), ("N/a", 0.0, None)],
    )
    assert collect_tuples(columns.normalize_nulls(df)) == [
        (None, None, 1),
        ("N/a", 0.0, None),
    ]


def test_select_and_rename_columns(spark):
    df = create_df(spark, "a int, b int", [(1, 2)])
    assert columns.rename_columns(df, {"a": "b", "b": "a", "absent": "c"}).columns == [
        "b",
        "a",
    ]
    assert columns.select_available(df, ["b", "absent", "a"]).columns == ["b", "a"]
    assert collect_tuples(columns.select_required(df, ["b", "a"])) == [(2, 1)]
    with pytest.raises(SchemaMismatchError, match="absent"):
        columns.select_required(df, ["a", "c"])


def test_conform_to_schema_matches_columns_by_name(spark):
    schema = struct_of(name=TEXT, amount=REAL, n=INTEGER)
    assert collect_tuples(
        columns.conform_to_schema(
            create_df(spark, "n int, name string", [(1, "a")]), schema
        )
    ) == [("a", None, 1)]
    with pytest.raises(SchemaMismatchError, match="extra"):
        columns.conform_to_schema(
            create_df(spark, "name string, extra int", []), schema
        )


def test_join_fans_out_duplicate_keys_and_suffixes_colliding_columns(spark, caplog):
    left_df = create_df(
        spark, "name string, shared int", [("a", 1), ("a", 2), ("A", 3), (None, 4)]
    )
    right_df = create_df(
        spark,
        "label string, shared int, own int",
        [("a", 5, 6), ("a", 7, 8), (None, 9, 10)],
    )
    joined_df = joins.join_mapped_key(left_df, right_df, "name", "label")
    assert joined_df.columns == ["name", "shared_x", "label", "shared_y", "own"]
    assert_rows_equal(
        joins.drop_collision_columns(joined_df), [("a", "a", 6), ("a", "a", 8)] * 2
    )
    assert "shared_x, shared_y" in caplog.text


def test_null_keys_are_not_counted_as_duplicates(spark):
    df = create_df(
        spark,
        "key string, file int, at int",
        [("a", 2, 1), (None, 1, 1), (None, 1, 2), ("b", 2, 2)],
    )
    keys.require_unique(df, ["key"])
    df = df.union(create_df(spark, df.schema, [("a", 1, 3), ("a", 1, 4), ("b", 3, 1)]))
    assert_rows_equal(keys.primary_key_violations(df, ["key"]), [("a", 3), ("b", 2)])
    assert_rows_equal(
        keys.count_duplicates_per_file(df, ["key"], "file"), [(1, 1), (2, 1), (3, 1)]
    )
    assert_rows_equal(
        keys.find_duplicate_positions(df, ["key"], ["file", "at"]),
        [(1, 4), (2, 1), (3, 1)],
    )
    with pytest.raises(LoadRejectedError):
        keys.require_unique(df, ["key"])
    with pytest.raises(LoadRejectedError):
        keys.require_nonempty(df.filter("file > 3"))


@pytest.mark.parametrize("given, first_generated", [([7, 3], 8), ([-5], -4), ([], 1)])
def test_generated_keys_start_after_max_existing_key(spark, given, first_generated):
    positions = [
        (file_id, row_no) for file_id in (-1, 2**60, 2**60 + 1) for row_no in range(20)
    ]
    records = [(None, *position) for position in reversed(positions)] + [
        (key, 0, key) for key in given
    ]
    filled_df = keys.fill_missing_keys(
        create_df(spark, "id long, file long, at int", records), "id", "file", "at"
    )
    generated = [
        (key, *position) for key, position in enumerate(positions, first_generated)
    ]
    assert_rows_equal(filled_df, generated + [(key, 0, key) for key in given])


def test_ranking_null_ordering_and_tie_breaking(spark):
    df = create_df(
        spark, "name string, x int", [("d", 1), ("c", 2), ("b", 2), ("a", None)]
    ).repartition(3)
    assert collect_tuples(ranking.top_k(df, col("x"), 3, "name")) == [
        ("b", 2),
        ("c", 2),
        ("d", 1),
    ]
    assert collect_tuples(ranking.bottom_k(df, col("x"), 3, "name")) == [
        ("a", None),
        ("d", 1),
        ("b", 2),
    ]
    ranked_df = ranking.with_rank(ranking.top_k(df, col("x"), 9, "name")).drop("x")
    assert_rows_equal(ranked_df, [(1, "b"), (2, "c"), (3, "d"), (4, "a")])
