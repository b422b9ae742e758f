"""Skew-tolerant equi-joins that spread hot keys across multiple tasks."""

import logging
from collections.abc import Sequence
from functools import partial, reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from viatico.operators.columns import rename_columns, union_by_name
from viatico.session import run_concurrently, get_shuffle_partitions
from viatico.storage.scratch import ScratchFolder

log = logging.getLogger(__name__)

# Suffixes for the left and right columns when a name exists on both sides of a join.
COLLISION_SUFFIXES = ("_x", "_y")

# Up to this many matches per row, join cost tracks input size, which is what Spark uses to split the work.
_MAX_UNSALTED_FANOUT = 16

# Keys with a higher fan-out are salted into buckets of roughly this many output rows.
_ROWS_PER_SALT_BUCKET = 50_000


def prepare_for_skew_join(df: DataFrame, key: str) -> DataFrame:
    """Make a join on ``key`` eligible for skew-join optimization, without changing the data.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle, not from an
    earlier join or aggregation on the same key. Recomputing the key forces Spark to plan that shuffle.
    """
    return df.withColumn(key, greatest(key, key))


def join_same_key(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Inner join on a shared key column, which appears once in the output. For one-to-one and one-to-many joins."""
    left, right = _suffix_collisions(left, right, keep=[on])
    return prepare_for_skew_join(left, on).join(prepare_for_skew_join(right, on), on)


def join_many_to_many(
    wide_df: DataFrame, narrow_dfs: Sequence[DataFrame], on: str
) -> DataFrame:
    """Inner join DataFrames that share only the column ``on`` and may all have duplicate keys.

    The narrow sides are materialized, counted and joined first, so the wide side is shuffled only once. A key with
    high fan-out may have a small input but a huge output, which AQE cannot detect. Such keys are joined separately,
    salted in proportion to their output size, and skipped if they are missing from any side.
    """
    spark = wide_df.sparkSession
    scratch = ScratchFolder(wide_df.sparkSession)
    narrow_dfs = run_concurrently(
        spark, *(partial(scratch.save, side) for side in narrow_dfs)
    )
    hot_keys = (
        _count_keys_per_side(narrow_dfs, on)
        .filter(_join_cardinality(len(narrow_dfs)) > _MAX_UNSALTED_FANOUT)
        .select(on)
    )
    if hot_keys.isEmpty():
        return _join_narrow_first(wide_df, narrow_dfs, on)

    sides, hot_keys = [scratch.save(wide_df), *narrow_dfs], scratch.save(hot_keys)
    key_counts = _count_keys_per_side(
        [side.join(hot_keys, on, "left_semi") for side in sides], on
    )
    max_count = array_max("n")
    n_buckets = ceil(
        least(
            _join_cardinality(len(sides)) / _ROWS_PER_SALT_BUCKET,
            max_count,
            lit(get_shuffle_partitions(spark)),
        )
    )
    largest_side = array_position("n", max_count) - 1
    salt_plan = scratch.save(
        key_counts.select(
            on, n_buckets.alias("_shares"), largest_side.alias("_longest")
        ).filter("_shares > 0")
    )
    salted_sides = [
        _salt_join_side(side, side_idx, salt_plan, on)
        for side_idx, side in enumerate(sides)
    ]
    salted_join = reduce(
        lambda left, right: left.join(right.hint("merge"), [on, "_share"]), salted_sides
    ).drop("_share")
    wide_df, *narrow_dfs = (side.join(hot_keys, on, "left_anti") for side in sides)
    return _join_narrow_first(wide_df, narrow_dfs, on).unionByName(salted_join)


def _join_narrow_first(
    wide_df: DataFrame, narrow_dfs: Sequence[DataFrame], on: str
) -> DataFrame:
    return join_same_key(
        wide_df, reduce(lambda left, right: left.join(right, on), narrow_dfs), on
    )


def _count_keys_per_side(sides: Sequence[DataFrame], on: str) -> DataFrame:
    """Return each key with an array ``n`` of its row count on each side."""
    keys = union_by_name(
        side.select(on, lit(side_idx).alias("_side"))
        for side_idx, side in enumerate(sides)
    )
    return keys.groupBy(on).agg(
        array(*(count_if(col("_side") == i) for i in range(len(sides)))).alias("n")
    )


def _join_cardinality(n_sides: int) -> Column:
    return reduce(
        mul, (col("n")[side_idx].cast("double") for side_idx in range(n_sides))
    )


def _salt_join_side(
    saved_df: DataFrame, side_idx: int, salt_plan: DataFrame, on: str
) -> DataFrame:
    """Spread a key's rows across its salt buckets if this is its largest side; otherwise replicate them to each.

    The salt is derived from the row's position in its saved file, which is stable across task retries and
    differs even between duplicate rows.
    """
    hashed_df = saved_df.withColumn(
        "_lot", xxhash64("_metadata.file_name", "_metadata.row_index")
    ).join(salt_plan, on)
    single_bucket = array(pmod("_lot", "_shares"))
    all_buckets = sequence(lit(0), col("_shares") - 1)
    salt = explode(
        when(col("_longest") == side_idx, single_bucket).otherwise(all_buckets)
    ).alias("_share")
    return hashed_df.select(*saved_df.columns, salt).repartition(
        get_shuffle_partitions(saved_df.sparkSession), on, "_share"
    )


def join_mapped_key(
    left: DataFrame, right: DataFrame, left_on: str, right_on: str
) -> DataFrame:
    """Inner join on differently named key columns, keeping both. Duplicate keys produce a row per matching pair."""
    left = left.withColumn("_key", col(left_on))
    right = right.withColumn("_key", col(right_on))
    left, right = _suffix_collisions(left, right, keep=["_key"])
    return join_many_to_many(left, [right], "_key").drop("_key")


def semi_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Return the rows of ``left`` whose key also occurs in ``right``."""
    return prepare_for_skew_join(left, on).join(
        prepare_for_skew_join(right.select(on).distinct(), on), on, "left_semi"
    )


def drop_collision_columns(
    joined: DataFrame, suffixes: Sequence[str] = COLLISION_SUFFIXES
) -> DataFrame:
    """Drop both copies of every column whose name collided in a join, and log their names."""
    dropped = [name for name in joined.columns if name.endswith(tuple(suffixes))]
    if dropped:
        log.warning(
            "dropped columns that occur on both sides of a join: %s", ", ".join(dropped)
        )
    return joined.drop(*dropped)


def _suffix_collisions(
    left: DataFrame, right: DataFrame, keep: Sequence[str]
) -> list[DataFrame]:
    collisions = (set(left.columns) & set(right.columns)) - set(keep)
    return [
        (
            rename_columns(side, {name: name + suffix for name in collisions})
            if collisions
            else side
        )
        for side, suffix in zip((left, right), COLLISION_SUFFIXES)
    ]
