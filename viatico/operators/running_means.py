"""Incrementally maintained means that support inserts and retractions without floating-point drift.

A double is an integer mantissa times a power of two. Summing the mantissas per exponent as decimals is exact
at any magnitude, so retracting a value leaves no rounding error.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, log2, signum, when

# Base-2 exponents of the smallest positive double and of the first power that overflows to infinity.
_SMALLEST_POWER, _INFINITE_POWER = -1074, 1024


def to_sum_terms(
    df: DataFrame, group_col: str, measures: Mapping[str, Column], sign: int = 1
) -> DataFrame:
    """Convert non-null values into terms to add to their group's sums, or to retract when ``sign`` is -1."""
    values = df.select(
        group_col,
        *(value.cast("double").alias(name) for name, value in measures.items())
    )
    value, exponent = col("value"), col("power")
    is_finite = F.abs(value) < float("inf")
    # Two bits beyond double precision allow for rounding error in the logarithm.
    lsb_exponent = greatest(floor(log2(F.abs(value))) - 54, lit(_SMALLEST_POWER))
    mantissa = (
        when(is_finite, value / F.pow(2.0, exponent))
        .otherwise(signum(value))
        .cast("bigint")
    )
    return (
        values.unpivot(group_col, list(measures), "measure", "value")
        .filter(value.isNotNull())
        .withColumn("power", when(is_finite, lsb_exponent).otherwise(_INFINITE_POWER))
        .select(
            group_col,
            "measure",
            exponent,
            (sign * mantissa).cast("decimal(38,0)").alias("total"),
            lit(sign).alias("n"),
        )
    )


def merge_sum_terms(terms: DataFrame, group_col: str) -> DataFrame:
    """Aggregate sum terms into at most one row per group, measure and exponent."""
    sums = terms.groupBy(group_col, "measure", "power").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n")
    )
    return sums.filter(col("n") != 0)


def counts_and_means(
    sums: DataFrame, group_col: str, count_measure: str, mean_measures: Sequence[str]
) -> DataFrame:
    """Return each group's count of ``count_measure`` and means of ``mean_measures``, null if they have no values."""

    def sum_measure(measure: str, value: Column) -> Column:
        return F.sum(when(col("measure") == measure, value))

    partial_sum = col("total").cast("double") * F.pow(2.0, "power")
    n = col("n")
    means = [
        (sum_measure(name, partial_sum) / sum_measure(name, n)).alias(name)
        for name in mean_measures
    ]
    return sums.groupBy(group_col).agg(
        sum_measure(count_measure, n).alias(count_measure), *means
    )
