"""Projections, renames and row filters for conforming a DataFrame to a table's schema."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, isnan, lit, struct, when
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from viatico.errors import SchemaMismatchError
from viatico.functions.text import (
    MISSING_TOKENS,
    WHITE_SPACE,
    null_if_missing,
    strip_key,
)
from viatico.session import built_once


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, (FloatType, DoubleType))


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that it is evaluated once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would repeat
    a parse for every reference. Filters on a generator's output are not pushed below the generator.
    """
    return df.withColumn(name, explode(array(value)))


def with_stripped_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null key and strip Unicode whitespace from the remaining keys."""
    stripped = with_column_no_pushdown(
        filter_not_null(df, [key]), "_stripped", strip_key(key)
    )
    return stripped.select(
        [col("_stripped").alias(key) if name == key else name for name in df.columns]
    )


def stack(label_col: str, variants: Mapping[str, Mapping[str, Column]]) -> Column:
    """Build a generator that unpivots to one row per variant, with its name in ``label_col`` plus its columns."""
    structs = [
        struct(
            lit(variant).alias(label_col),
            *(value.alias(name) for name, value in columns.items()),
        )
        for variant, columns in variants.items()
    ]
    return inline(array(*structs))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def normalize_headers(df: DataFrame, strip_only: bool = False) -> DataFrame:
    """Strip the column names and, unless ``strip_only``, lower-case them and replace spaces with ``_``."""
    names = [name.strip(WHITE_SPACE) for name in df.columns]
    if not strip_only:
        names = [name.lower().replace(" ", "_") for name in names]
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise SchemaMismatchError(f"several columns are named {duplicates}")
    return df.toDF(*names)


def normalize_nulls(
    df: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS
) -> DataFrame:
    """Replace missing-value tokens in string columns, and NaN in floating-point columns, with null."""
    return df.select([_nullify_missing_values(field, tokens) for field in df.schema])


@built_once
def _nullify_missing_values(field: StructField, tokens: tuple[str, ...]) -> Column:
    column = named(field.name)
    if isinstance(field.dataType, StringType):
        return null_if_missing(column, tokens).alias(field.name)
    return (
        when(~isnan(column), column).alias(field.name) if is_floating(field) else column
    )


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so that two can swap names. Missing columns are ignored."""
    return df.toDF(*(new_names.get(name, name) for name in df.columns))


def select_required(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the columns in the given order, raising ``SchemaMismatchError`` if any are missing."""
    if missing := [name for name in columns if name not in df.columns]:
        raise SchemaMismatchError(f"required columns are absent: {missing}")
    return df if df.columns == list(columns) else df.select(*map(named, columns))


def select_available(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the columns in the given order, skipping any that are missing."""
    return df.select([named(name) for name in columns if name in df.columns])


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align and cast columns to a schema by name. Missing columns become null and unknown ones raise an error."""
    source_types = {field.name: field.dataType for field in df.schema}
    if unknown := [name for name in source_types if name not in schema.names]:
        raise SchemaMismatchError(f"the table has no columns named {unknown}")
    if list(source_types.items()) == [(field.name, field.dataType) for field in schema]:
        return df
    values = {
        name: named(name) if name in source_types else lit(None)
        for name in schema.names
    }
    return df.select(
        [values[field.name].cast(field.dataType).alias(field.name) for field in schema]
    )


def all_not_null(columns: Iterable[str]) -> Column:
    return reduce(and_, (col(name).isNotNull() for name in columns))


def filter_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any listed column. Unlike ``dropna``, this filter is pushed down to the scan."""
    return df.filter(all_not_null(columns))


def filter_nonempty_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is null or empty."""
    return df.filter(col(key) != "")
