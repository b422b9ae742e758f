"""Approximate statistics from mergeable sketches, which need one scan and shuffle only the sketches."""

from collections.abc import Mapping
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from viatico.functions.costs import daily_total
from viatico.functions.times import utc_date
from viatico.operators.columns import (
    filter_nonempty_key,
    filter_not_null,
    stack,
    union_by_name,
    with_stripped_key,
)
from viatico.plans.changes import filter_changes_with_country
from viatico.plans.extracts import Extracts
from viatico.plans.integration import union_sources
from viatico.schemas import (
    AGEING_SOURCE,
    COST_SOURCE,
    PRICE_COLUMN,
    PRICE_SOURCE,
    AGEING_RATE_COLUMN,
)

# Sketches with 2**15 entries have a standard error of about 0.6%.
_LOG_SKETCH_SIZE = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

PERCENTILES = (10, 25, 50, 75, 90)


def estimate_distinct_countries(changes: DataFrame) -> DataFrame:
    """Estimate the distinct countries changed in each source, per UTC day and overall (null ``change_date``)."""
    daily_sketches = (
        filter_changes_with_country(changes)
        .groupBy("fuente", utc_date("changed_at").alias("change_date"))
        .agg(hll_sketch_agg("pais", _LOG_SKETCH_SIZE).alias("names"))
    )
    return daily_sketches.groupingSets(
        [["fuente", "change_date"], ["fuente"]], "fuente", "change_date"
    ).agg(hll_sketch_estimate(hll_union_agg("names")).alias("n_countries"))


def estimate_source_overlap(extracts: Extracts) -> DataFrame:
    """Estimate the number of distinct names in each source and in each intersection of sources."""
    labels = {"costs": COST_SOURCE, "prices": PRICE_SOURCE, "ageing": AGEING_SOURCE}
    sketches = filter_nonempty_key(union_sources(extracts), "pais").agg(
        *(
            theta_sketch_agg(
                when(col("fuente") == source, col("pais")), _LOG_SKETCH_SIZE
            ).alias(label)
            for label, source in labels.items()
        )
    )
    overlaps = {
        "+".join(subset): {
            "n_countries": theta_sketch_estimate(reduce(theta_intersection, subset))
        }
        for size in range(1, len(labels) + 1)
        for subset in combinations(labels, size)
    }
    return sketches.select(stack("sources", overlaps))


def estimate_frequent_countries(
    datasets: Mapping[str, DataFrame], share: float = 0.01
) -> DataFrame:
    """Return each dataset's most frequent names (heavy hitters) with their estimated row counts.

    Every name with at least ``share`` of the rows is included, and none with less than half of that.
    """
    # At most ``k`` names can qualify. Tracking ``max_items_tracked`` keeps the count error below share / 10.
    k = round(2 / share)
    max_items_tracked = round(40 / share)
    top_items = call_function(
        "approx_top_k", col("pais"), lit(k), lit(max_items_tracked)
    )
    summaries = union_by_name(
        filter_nonempty_key(with_stripped_key(df, "pais"), "pais").agg(
            lit(name).alias("dataset"), count("pais").alias("n"), top_items.alias("top")
        )
        for name, df in datasets.items()
    )
    name_counts = summaries.select(
        "dataset", "n", inline("top").alias("pais", "n_rows")
    )
    return name_counts.filter(col("n_rows") >= 0.75 * share * col("n")).drop("n")


def estimate_cost_quantiles(
    warehouse: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the daily budgets, the Big Mac price and the ageing rate per continent."""
    measures = {
        "low": daily_total("bajo"),
        "mid": daily_total("promedio"),
        "price": PRICE_COLUMN,
        "ageing": AGEING_RATE_COLUMN,
    }
    probabilities = [pct / 100 for pct in percentiles]
    quantiles = (
        filter_not_null(warehouse, ["continente"])
        .groupBy("continente")
        .agg(
            *(
                percentile_approx(value, probabilities, _QUANTILE_ACCURACY).alias(name)
                for name, value in measures.items()
            )
        )
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), "amounts")
    return quantiles.unpivot("continente", list(measures), "measure", "amounts").select(
        "continente", "measure", explode(by_percentile).alias("pct", "amount")
    )
