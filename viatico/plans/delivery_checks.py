"""Data quality checks to run on a delivery before loading it, or after some of its files were rejected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    array_sort,
    col,
    concat,
    count,
    lit,
    sha2,
)

from viatico.operators.columns import filter_nonempty_key, union_by_name
from viatico.operators.joins import join_same_key
from viatico.operators.keys import primary_key_violations
from viatico.plans.table_rules import ALL_RULES, TableRules
from viatico.sources.csv_files import profile_values
from viatico.storage.scratch import materialize


def csv_value_profile(files: DataFrame) -> DataFrame:
    """Run ``profile_values`` on both tables' readable files, including those that a load would reject."""
    return union_by_name(
        profile_values(rules.records_in(files), rules.schema).select(
            lit(rules.name).alias("tabla"), "*"
        )
        for rules in ALL_RULES
    )


def find_duplicate_csv_keys(files: DataFrame) -> DataFrame:
    """Return each table's duplicate primary keys in the delivery, cast to string, with their record counts."""
    return union_by_name(
        primary_key_violations(rules.records_in(files), [rules.key]).select(
            lit(rules.name).alias("tabla"),
            col(rules.key).cast("string").alias("repeated_key"),
            "n_rows",
        )
        for rules in ALL_RULES
    )


def csv_header_drift(files: DataFrame) -> DataFrame:
    """Group the readable files by their missing and unknown columns relative to the table schema.

    A misspelt header appears as one of each. The load would drop its values without rejecting the file.
    """

    def compare_headers(rules: TableRules) -> DataFrame:
        expected_columns = lit(rules.schema.names)
        return rules.files_in(files).select(
            "tabla",
            "file_id",
            array_size("records").alias("n_records"),
            array_join(array_except(expected_columns, "header"), ",").alias(
                "absent_columns"
            ),
            array_join(array_sort(array_except("header", expected_columns)), ",").alias(
                "unknown_columns"
            ),
        )

    return (
        union_by_name(map(compare_headers, ALL_RULES))
        .filter(col("n_records").isNotNull())
        .groupBy("tabla", "absent_columns", "unknown_columns")
        .agg(
            count("*").alias("n_files"),
            F.sum("n_records").alias("n_records"),
            F.min("file_id").alias("first_file_id"),
        )
    )


def find_duplicate_files(files: DataFrame, target_column: str) -> DataFrame:
    """Return the non-empty files that exactly duplicate an earlier file for the same target, with the original's id."""
    digest = sha2(concat(sha2(target_column, 256), "file_text"), 256).alias("digest")
    nonempty_files = filter_nonempty_key(files, "file_text")
    fingerprints = materialize(
        nonempty_files.select(col(target_column).alias("target"), "file_id", digest)
    )
    originals = fingerprints.groupBy("digest").agg(
        F.min("file_id").alias("first_file_id"), count("*").alias("n_copies")
    )
    copies = join_same_key(
        fingerprints, originals.filter(col("n_copies") > 1), "digest"
    )
    return copies.filter(col("file_id") > col("first_file_id")).select(
        "target", "file_id", "first_file_id"
    )
