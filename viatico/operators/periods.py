"""Conversion of state change events into validity periods (SCD Type 2)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    max_by,
    row_number,
    unix_micros,
    when,
)

from viatico.operators.ordered import RANGE_BUCKET, with_range_bucket


def build_validity_periods(
    events: DataFrame, key: str, time: str, state: str, precedence: str
) -> DataFrame:
    """Collapse each key's consecutive equal states into one row, valid from ``valid_from`` until ``valid_to``.

    Among events with the same key and time, the highest ``precedence`` wins. A key's last period has a null end.
    Runs are first detected within time buckets, which spreads a hot key across tasks. Only the first and last
    run of a bucket can cross its boundary, so only those are then merged per key.
    """
    bucketed = with_range_bucket(
        events.select(key, time, state, precedence), unix_micros(time)
    )
    deduplicated = bucketed.groupBy(key, RANGE_BUCKET, time).agg(
        max_by(state, precedence).alias(state)
    )

    bucket_window = Window.partitionBy(key, RANGE_BUCKET).orderBy(time)
    is_first = row_number().over(bucket_window) == 1
    state_changed = ~col(state).eqNullSafe(lag(state).over(bucket_window))
    runs = (
        deduplicated.withColumns(
            {"_is_first": is_first, "_starts_run": is_first | state_changed}
        )
        .filter("_starts_run")
        .withColumn("_end", lead(time).over(bucket_window))
    )

    # Interior runs are already complete. Each gets its own window partition, so the merge leaves it unchanged.
    runs = runs.withColumn("_inner", when(~col("_is_first"), col("_end")))
    merge_window = Window.partitionBy(key, "_inner").orderBy(time)
    same_state = lag(time).over(merge_window).isNotNull() & col(state).eqNullSafe(
        lag(state).over(merge_window)
    )
    return (
        runs.withColumn("_continues", col("_is_first") & same_state)
        .filter(~(col("_continues") & col("_end").isNull()))
        .withColumn(
            "_next_change", when(col("_continues"), col("_end")).otherwise(col(time))
        )
        .withColumn(
            "valid_to", coalesce("_end", lead("_next_change").over(merge_window))
        )
        .filter(~col("_continues"))
        .select(key, state, col(time).alias("valid_from"), "valid_to")
    )
