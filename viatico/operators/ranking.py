"""Top-k selection. Each task applies the limit locally before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_last,
    monotonically_increasing_id,
    row_number,
)


def top_k(df: DataFrame, by: Column, k: int, tie_breaker: str) -> DataFrame:
    """Return the ``k`` rows with the highest value, in descending order with nulls last."""
    # As a column the value is computed once per row; as a sort key, once per comparison.
    return sort_by(df.withColumn("_by", by), "_by", tie_breaker).limit(k).drop("_by")


def bottom_k(df: DataFrame, by: Column, k: int, tie_breaker: str) -> DataFrame:
    """Return the ``k`` rows with the lowest value, in ascending order with nulls first."""
    return (
        df.withColumn("_by", by)
        .orderBy(asc_nulls_first("_by"), tie_breaker)
        .limit(k)
        .drop("_by")
    )


def with_rank(df: DataFrame, output_col: str = "place") -> DataFrame:
    """Add a 1-based rank to a small sorted DataFrame, in one task. Use ``ordered.with_row_number`` for large ones."""
    rank = row_number().over(Window.orderBy("_order"))
    return df.withColumn("_order", monotonically_increasing_id()).select(
        rank.alias(output_col), *df.columns
    )


def sort_by(df: DataFrame, by: Column | str, tie_breaker: str) -> DataFrame:
    """Sort rows in descending order with nulls last."""
    return df.orderBy(desc_nulls_last(by), tie_breaker)


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark plans a filter on ``row_number`` as a window group limit on both sides of the shuffle, so a skewed
    group shuffles only ``k`` rows from each task.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to the ``order_by`` columns, treating nulls as oldest."""
    return top_per_group(
        df, keys, [desc_nulls_last(name) for name in order_by], 1
    ).drop("place")
