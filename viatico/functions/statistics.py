"""Aggregates that return null instead of an error or NaN when the result is undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, stddev_pop, try_divide, when


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group has at least two distinct values. A variance check would not be exact."""
    return F.min(value) < F.max(value)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Compute the Pearson correlation over rows without nulls; return null if either column is constant."""
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_multiple_values(x) & has_multiple_values(y), coefficient)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Compute the weighted mean, excluding rows with a null value from the total weight."""
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))
