"""Transformations of the change data capture (CDC) feed. Each change upserts or deletes a country in one source.

Upserts carry the full new record. Changes can arrive late, duplicated and out of order, so conflicts are resolved
by event time: the latest ``changed_at`` wins, with ties broken by the highest ``change_id``.
"""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    lead,
    lit,
    max_by,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from viatico.functions.costs import flat_costs
from viatico.functions.times import as_utc, utc_date
from viatico.operators.columns import (
    filter_nonempty_key,
    filter_not_null,
    with_stripped_key,
)
from viatico.operators.ordered import exact_quantiles
from viatico.operators.periods import build_validity_periods
from viatico.plans.extracts import Extracts
from viatico.plans.integration import (
    COUNT_COLUMNS,
    align_sources,
    union_sources,
    select_unique_matches,
)
from viatico.schemas import (
    PRICE_COLUMN,
    PRICE_SOURCE,
    SOURCE_CHANGES_SCHEMA,
    SOURCE_COLUMNS,
)

EDIT_ORDER = ["changed_at", "change_id"]


def filter_changes_with_country(changes: DataFrame) -> DataFrame:
    """Strip country names and keep the changes that have a non-empty one."""
    return filter_nonempty_key(with_stripped_key(changes, "pais"), "pais")


def filter_price_changes(changes: DataFrame) -> DataFrame:
    """Return the burger price changes, with country names stripped."""
    price_changes = with_stripped_key(
        changes.filter(col("fuente") == PRICE_SOURCE), "pais"
    )
    return price_changes.select("pais", *EDIT_ORDER, "is_delete", PRICE_COLUMN)


def changes_to_records(changes: DataFrame) -> DataFrame:
    """Convert each change to ``pais`` plus one struct column per source, null except for the change's own source.

    The struct holds the ``EDIT_ORDER`` fields, ``n_rows`` (0 for a delete) and the source's values. The ordering
    fields come first, so the greater of two structs is the later record.
    """
    flattened = filter_changes_with_country(changes).withColumns(
        flat_costs(col("costos"))
    )
    n_rows = (~col("is_delete")).cast("bigint").alias("n_rows")
    record_cols = [
        when(col("fuente") == source, struct(*EDIT_ORDER, n_rows, *value_cols)).alias(
            source
        )
        for source, value_cols in SOURCE_COLUMNS.items()
    ]
    return flattened.select("pais", *record_cols)


def initial_records(extracts: Extracts) -> DataFrame:
    """Return the initial source snapshot, one row per country, as records that any change supersedes."""
    null_order_cols = [
        lit(None).cast(SOURCE_CHANGES_SCHEMA[name].dataType).alias(name)
        for name in EDIT_ORDER
    ]
    record_cols = [
        struct(
            *null_order_cols, col(COUNT_COLUMNS[source]).alias("n_rows"), *value_cols
        ).alias(source)
        for source, value_cols in SOURCE_COLUMNS.items()
    ]
    return align_sources(union_sources(extracts)).select("pais", *record_cols)


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return one row per country, with the latest record in each source column."""
    return records.groupBy("pais").agg(
        *(F.max(name).alias(name) for name in records.columns if name != "pais")
    )


def to_aligned_sources(latest_records: DataFrame) -> DataFrame:
    """Flatten the latest records of all three sources into the output schema of ``align_sources``."""
    count_cols = [
        coalesce(col(source)["n_rows"], lit(0)).alias(name)
        for source, name in COUNT_COLUMNS.items()
    ]
    value_cols = [
        col(source)[name].alias(name)
        for source, names in SOURCE_COLUMNS.items()
        for name in names
    ]
    return latest_records.select("pais", *count_cols, *value_cols)


def warehouse_as_of(
    extracts: Extracts, changes: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the integrated rows that a refresh would have built from the changes received up to ``as_of``."""
    received = changes.filter(col("received_at") <= lit(as_utc(as_of)))
    updates = get_latest_records(changes_to_records(received))
    initial = initial_records(extracts)
    latest_cols = [
        coalesce(updates[source], initial[source]).alias(source)
        for source in SOURCE_COLUMNS
    ]
    return select_unique_matches(
        to_aligned_sources(
            updates.join(initial, "pais", "full").select("pais", *latest_cols)
        )
    )


def edit_delays(changes: DataFrame) -> DataFrame:
    """Return the p50, p90, p99 and maximum arrival delay per source, in whole seconds.

    These show how long to wait before a refresh reliably reflects a point in time. Redelivered changes count once.
    """
    delay = (unix_seconds("received_at") - unix_seconds("changed_at")).alias("delay")
    delays = changes.select("change_id", "fuente", delay)
    probabilities = {
        f"p{percent}_seconds": Fraction(percent, 100) for percent in (50, 90, 99, 100)
    }
    quantiles = exact_quantiles(delays.distinct(), ["fuente"], "delay", probabilities)
    return quantiles.withColumnRenamed("n_values", "n_changes")


def price_history(changes: DataFrame) -> DataFrame:
    """Return the validity periods of each country's listed burger price, which may be null."""
    # Wrap the price in a struct to distinguish a delete (null struct) from a listing with a null price.
    listing = when(~col("is_delete"), struct(PRICE_COLUMN))
    events = (
        filter_price_changes(changes)
        .filter(col("pais") != "")
        .withColumn("listing", listing)
    )
    periods = build_validity_periods(
        events, key="pais", time="changed_at", state="listing", precedence="change_id"
    )
    return filter_not_null(periods, ["listing"]).select(
        "pais", f"listing.{PRICE_COLUMN}", "valid_from", "valid_to"
    )


def daily_price_index(changes: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return each continent's mean burger price on every day with price changes, forward-filling prices.

    Prices are pre-aggregated by the date range in which they were valid, and only those aggregates are exploded
    into days, which avoids a row per country and day.
    """
    day = utc_date("changed_at").alias("day")
    # The set holds one entry per calendar day, regardless of the number of changes.
    change_dates = (
        changes.filter(col("fuente") == PRICE_SOURCE).agg(collect_set(day)).scalar()
    )
    last_price = max_by(
        when(~col("is_delete"), col(PRICE_COLUMN)), struct(*EDIT_ORDER)
    ).alias(PRICE_COLUMN)
    daily_prices = filter_price_changes(changes).groupBy("pais", day).agg(last_price)

    # Each country has at most one row per day. Its warehouse row has a null day and sorts first.
    baseline = filter_not_null(warehouse, ["continente"]).select(
        "pais", "continente", PRICE_COLUMN
    )
    window = Window.partitionBy("pais").orderBy(asc_nulls_first("day"))
    intervals = (
        baseline.unionByName(daily_prices, allowMissingColumns=True)
        .withColumns(
            {
                "continente": first("continente").over(window),
                "until": lead("day").over(window),
            }
        )
        .filter(col("continente").isNotNull())
        .groupBy("continente", "day", "until")
        .agg(count(PRICE_COLUMN).alias("n"), F.sum(PRICE_COLUMN).alias("total"))
    )

    def is_in_interval(date: Column) -> Column:
        return coalesce((date >= col("day")) & (date < col("until")), lit(True))

    return (
        intervals.withColumn("days", change_dates)
        .withColumn("price_date", explode(F.filter("days", is_in_interval)))
        .groupBy("price_date", "continente")
        .agg(
            F.sum("n").alias("n_priced"),
            try_divide(F.sum("total"), F.sum("n")).alias("mean_price_usd"),
        )
    )
