"""Exact row numbers, ranks and quantiles without sorting a whole group in one task.

A window partitioned by group sorts each group in a single task. Here the ordering column is first split into
range buckets of roughly equal size, and windows are partitioned by group and bucket. Only the bucket totals,
one row each, are brought together to compute each bucket's offset. Bucket boundaries come from approximate
quantiles; they affect load balancing, never the result.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    floor,
    get,
    lit,
    size,
    sort_array,
    when,
)

from viatico.session import get_shuffle_partitions
from viatico.storage.scratch import materialize

RANGE_BUCKET = "_slice"

# Buckets are hash-partitioned across tasks, so several per task even out the load.
_BUCKETS_PER_TASK = 4

# The values of this many rows take under 1 MB per measure.
MAX_SMALL_GROUP_ROWS = 10_000


def with_range_bucket(df: DataFrame, sort_key: Column) -> DataFrame:
    """Add the ``RANGE_BUCKET`` column, which is non-decreasing in the non-null numeric ``sort_key``."""
    n_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    # Adding zero turns -0.0 into 0.0, which SQL treats as equal but a binary search does not.
    df = df.withColumn("_position", sort_key.cast("double") + 0.0)
    quantiles = df.approxQuantile(
        "_position",
        [index / n_buckets for index in range(1, n_buckets)],
        0.25 / n_buckets,
    )
    splits = [
        -math.inf,
        *(sorted(set(filter(math.isfinite, quantiles))) or [0.0]),
        math.inf,
    ]
    bucketizer = Bucketizer(
        splits=splits,
        inputCol="_position",
        outputCol=RANGE_BUCKET,
        handleInvalid="keep",
    )
    return bucketizer.transform(df).drop("_position")


def with_cumulative_weight(
    bucketed: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    """Add ``preceding``, the weight of the group's strictly earlier rows, and ``total``, the group's total weight.

    The input must have a ``RANGE_BUCKET`` column consistent with ``order_by``, and non-null group columns.
    """
    keys = [*group_cols, RANGE_BUCKET]
    bucket_sizes = bucketed.groupBy(*keys).agg(F.sum(weight).alias("size"))
    group_window = Window.partitionBy(*group_cols)
    offsets = bucket_sizes.select(
        *keys,
        (F.sum("size").over(group_window.orderBy(RANGE_BUCKET)) - col("size")).alias(
            "_offset"
        ),
        F.sum("size").over(group_window).alias("total"),
    )
    bucket_window = Window.partitionBy(*keys).orderBy(*order_by)
    running, ties = (
        F.sum(weight).over(bucket_window.rangeBetween(start, 0))
        for start in (Window.unboundedPreceding, 0)
    )
    return (
        bucketed.join(offsets, keys)
        .withColumn("preceding", col("_offset") + running - ties)
        .drop("_offset")
    )


def with_row_number(
    df: DataFrame, sort_key: Column, tie_breakers: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number, ordered by the non-null numeric ``sort_key`` and then ``tie_breakers``."""
    cumulative = with_cumulative_weight(
        with_range_bucket(df, sort_key), [], [sort_key, *tie_breakers], lit(1)
    )
    return cumulative.select(*df.columns, (col("preceding") + 1).alias(output_col))


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return the row count ``n`` per group and non-null value, materialized so the input is scanned only once."""
    return materialize(
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("n"))
    )


def cumulative_value_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return ``value_counts`` with ``preceding``, the group's count of lower values, and ``total``, its full count."""
    bucketed = with_range_bucket(
        value_counts(df, group_cols, value_col), col(value_col)
    )
    return with_cumulative_weight(bucketed, group_cols, [value_col], col("n"))


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Return ``n_values`` per group and, for each named probability ``p``, the value at rank ``ceil(p * n_values)``."""
    agg_exprs = [
        _value_at(
            value_col,
            ceil(col("total") * probability.numerator / probability.denominator),
        ).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        cumulative_value_counts(df, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(F.max("total").alias("n_values"), *agg_exprs)
    )


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return ``n_values``, ``mean`` and ``median`` per group, averaging the two middle values for even counts."""
    lower = _value_at(value_col, ceil(col("total") / 2)).cast("double")
    upper = _value_at(value_col, floor(col("total") / 2) + 1).cast("double")
    return (
        cumulative_value_counts(df, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(
            F.max("total").alias("n_values"),
            (F.sum(col(value_col).cast("double") * col("n")) / F.max("total")).alias(
                "mean"
            ),
            ((lower + upper) / 2).alias("median"),
        )
    )


def medians_per_key(
    df: DataFrame,
    key: str,
    measures: Sequence[str],
    skew_threshold: int = MAX_SMALL_GROUP_ROWS,
) -> DataFrame:
    """Return ``n_values`` and ``median`` for each key and ``measure`` that has non-null values.

    Suited to many keys, most with few rows. Rows are first counted per key. Keys with at most ``skew_threshold``
    rows are sorted in memory, which takes a single shuffle; only the remaining hot keys are range-bucketed.
    """
    hot_keys = materialize(
        df.groupBy(key).count().filter(col("count") > skew_threshold).select(key)
    )
    hot_values = df.join(hot_keys, key, "left_semi").unpivot(
        key, list(measures), "measure", "value"
    )
    sorted_values = (
        df.join(hot_keys, key, "left_anti")
        .repartition(key)
        .groupBy(key)
        .agg(
            *(
                sort_array(collect_list(col(name).cast("double"))).alias(name)
                for name in measures
            )
        )
        .unpivot(key, list(measures), "measure", "values")
    )
    n = size("values")
    median = (
        get("values", ((n - 1) / 2).cast("int")) + get("values", (n / 2).cast("int"))
    ) / 2
    small_group_medians = sorted_values.filter(n > 0).select(
        key, "measure", n.cast("bigint").alias("n_values"), median.alias("median")
    )
    if hot_keys.isEmpty():
        return small_group_medians
    return small_group_medians.unionByName(
        exact_median(hot_values, [key, "measure"], "value").drop("mean")
    )


def _value_at(value_col: str, rank: Column) -> Column:
    contains_rank = (col("preceding") < rank) & (rank <= col("preceding") + col("n"))
    return F.max(when(contains_rank, col(value_col)))
