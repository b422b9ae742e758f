"""Strict parsing and reproducible rounding of numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    btrim,
    lit,
    regexp_replace,
    substring_index,
    when,
)

# A plain cast would also accept 'NaN', 'Infinity', '1d' and hexadecimal floats.
DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_DECIMAL_LITERAL = rf"\A{DECIMAL_PATTERN}\z"
_INTEGER_LITERAL = r"\A[+-]?+\d++(?:\.0*+)?+\z"

# Digits beyond this many decimal places are treated as floating-point error.
SIGNIFICANT_PLACES = 8


def parse_double(text: Column) -> Column:
    """Parse a decimal literal with optional sign and exponent as a double; return null for anything else."""
    return when(text.rlike(_DECIMAL_LITERAL), text.try_cast("double"))


def parse_long(text: Column) -> Column:
    """Parse a decimal literal as a 64-bit integer, or null: '12.0' and '1.2e1' are valid, '12.5' is not."""
    # Check the range first, because casting to decimal would try to expand an extreme exponent in full.
    is_in_range = F.abs(text.try_cast("double")).between(1, 1e19)
    rounded = when(is_in_range, text.try_cast("decimal(38,0)").try_cast("bigint"))
    digits = _significant_digits(text)
    return (
        when(
            text.rlike(_INTEGER_LITERAL),
            substring_index(text, ".", 1).try_cast("bigint"),
        )
        .when(~text.rlike(_DECIMAL_LITERAL), None)
        .when(digits == "", 0)
        .when(digits == _significant_digits(rounded.cast("string")), rounded)
    )


def _significant_digits(literal: Column) -> Column:
    """Return the mantissa digits without leading or trailing zeros. Only lossless rounding preserves them."""
    return btrim(regexp_replace(literal, r"[eE].*|\D", ""), lit("0"))


def round_float_noise(value: Column | str) -> Column:
    """Round off floating-point error so that sums that are equal in decimal compare equal."""
    return F.round(value, SIGNIFICANT_PLACES)


def round_measure(value: Column | str, scale: int = 2) -> Column:
    """Round half away from zero, even when floating-point error puts a sum just below the midpoint."""
    return F.round(round_float_noise(value), scale)


def round_half_even(value: Column | str, scale: int = 2) -> Column:
    """Round half to even (banker's rounding), ignoring floating-point error."""
    return bround(bround(value, SIGNIFICANT_PLACES), scale)


def scale_units(value: Column, divisor: float = 1e6) -> Column:
    """Convert a quantity to larger units (millions by default)."""
    return value / lit(divisor)
