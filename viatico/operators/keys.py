"""Primary key validation, duplicate detection and generation of missing keys.

Keys are only aggregated, never used in joins or windows, so even a key in a third of the rows causes no skew.
As in SQL databases, null keys never count as duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    row_number,
    struct,
)

from viatico.errors import LoadRejectedError
from viatico.operators.columns import filter_not_null

# Missing keys are generated in buckets of this many records, so even a single large file is spread across tasks.
_RECORDS_PER_BUCKET = 1 << 20


def primary_key_violations(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their row count, ``n_rows``."""
    counts = filter_not_null(rows, keys).groupBy(*keys).agg(count("*").alias("n_rows"))
    return counts.filter(col("n_rows") > 1)


def require_unique(rows: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``LoadRejectedError`` if any key is duplicated."""
    if violation := primary_key_violations(rows, keys).first():
        raise LoadRejectedError(f"a key is repeated, for example {violation.asDict()}")


def require_nonempty(rows: DataFrame) -> None:
    """Raise ``LoadRejectedError`` on empty input, which would wipe the table it overwrites."""
    if rows.isEmpty():
        raise LoadRejectedError("there are no rows to load")


def count_duplicates_per_file(
    rows: DataFrame, keys: Sequence[str], file_col: str
) -> DataFrame:
    """For each file with non-null keys, count the rows (``n_repeats``) duplicating a key of it or an earlier file."""
    keyed = filter_not_null(rows, keys)
    first_seen = keyed.groupBy(*keys).agg(F.min(file_col).alias(file_col))
    deltas = keyed.select(file_col, lit(1).alias("n")).unionByName(
        first_seen.select(file_col, lit(-1).alias("n"))
    )
    return deltas.groupBy(file_col).agg(F.sum("n").alias("n_repeats"))


def find_duplicate_positions(
    rows: DataFrame, keys: Sequence[str], position_cols: Sequence[str]
) -> DataFrame:
    """Return the position of every row whose key occurs in an earlier row. Positions must be unique."""
    keyed = filter_not_null(rows, keys)
    first_seen = (
        keyed.groupBy(*keys)
        .agg(F.min(struct(*position_cols)).alias("first"))
        .select("first.*")
    )
    return keyed.select(*position_cols).join(
        first_seen, list(position_cols), "left_anti"
    )


def fill_missing_keys(
    rows: DataFrame, key: str, file_col: str, record_col: str
) -> DataFrame:
    """Fill null integer keys with consecutive values after the maximum key, ordered by file and record number."""
    bucket_cols = [file_col, "_stretch"]
    is_missing = col(key).isNull()
    bucketed = rows.withColumn("_stretch", floor(col(record_col) / _RECORDS_PER_BUCKET))
    bucket_stats = bucketed.groupBy(*bucket_cols).agg(
        count_if(is_missing).alias("n"), F.max(key).alias("largest")
    )
    # This unpartitioned window runs in a single task, but only sees one row per bucket.
    window = Window.orderBy(*bucket_cols)
    max_key = F.max("largest").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    offset = coalesce(max_key, lit(0)) + F.sum("n").over(window) - col("n")
    numbered = bucketed.filter(is_missing).withColumn(
        key, row_number().over(Window.partitionBy(bucket_cols).orderBy(record_col))
    )
    generated = numbered.join(
        bucket_stats.select(*bucket_cols, offset.alias("_taken")), bucket_cols
    )
    return rows.filter(~is_missing).union(
        generated.withColumn(key, col(key) + col("_taken")).select(rows.columns)
    )
