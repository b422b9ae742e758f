"""Parser for CSV deliveries. Each file has its own header and is accepted or rejected as a whole.

Spark's CSV reader assumes one header for all files, cannot number the records within a file, and silently drops
extra fields and repairs unclosed quotes. Delivered files are therefore parsed with Spark's string functions, in
parallel across files. ``bulk_csv`` applies the same rules to files too large to fit in a single column value.

A field is quoted only if its first character is a quote. Any other quote is literal text, as is anything after
the closing quote. Lines end in LF or CRLF.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    col,
    concat,
    count,
    count_if,
    element_at,
    exists,
    get,
    is_valid_utf8,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    transform,
    trim,
    when,
)
from pyspark.sql.types import DataType, StructType

from viatico.functions.numbers import parse_double, parse_long
from viatico.functions.text import header_name, null_if_missing
from viatico.operators.columns import normalize_nulls, stack, with_column_no_pushdown
from viatico.schemas import INTEGER, REAL, TEXT
from viatico.session import built_once

# Possessive quantifiers keep matching linear and avoid stack overflows.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_FIELD_PATTERN = f'"{_QUOTED_CONTENT_PATTERN}"'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|(?!"))[^,]*+'
_COMPLETE_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# An unclosed quote extends its record to the end of the file.
_RECORD_PATTERN = (
    rf'(?:[^"\r\n]++|(?<![^,\n])"{_QUOTED_CONTENT_PATTERN}"?+|"|\r(?!\n))++'
)
_BYTE_ORDER_MARK = "\ufeff"


def split_files(files_df: DataFrame) -> DataFrame:
    """Replace ``file_text`` with the normalized ``header``, the raw data ``records`` and any ``problem``.

    A file with a problem is unreadable and has null ``records``.
    """
    df, lines = files_df, col("_lines")
    for name, expression in _build_split_columns().items():
        df = with_column_no_pushdown(df, name, expression)
    return df.select(
        *(name for name in files_df.columns if name != "file_text"),
        "problem",
        "header",
        when(col("problem").isNull(), F.slice(lines, 2, size(lines))).alias("records"),
    )


@built_once
def _build_split_columns() -> dict[str, Column]:
    raw_text = col("file_text")
    lines = col("_lines")
    header = col("header")
    text = when(
        raw_text.startswith(_BYTE_ORDER_MARK), substr(raw_text, lit(2))
    ).otherwise(raw_text)
    problem = (
        when(raw_text.isNull(), "not_found")
        .when(lines.isNull(), "not_utf8")
        .when(header.isNull(), "no_header")
        .when(~is_complete_record(element_at(lines, -1)), "unclosed_quote")
        .when(
            exists(lines, lambda line: _has_more_fields(line, size(header))),
            "overlong_record",
        )
        .otherwise(validate_header(header))
    )
    return {
        "_lines": when(
            is_valid_utf8(raw_text), regexp_extract_all(text, lit(_RECORD_PATTERN), 0)
        ),
        "header": parse_header(get(lines, 0)),
        "problem": problem,
    }


def _has_more_fields(record: Column, n_fields: Column) -> Column:
    n_commas = octet_length(record) - octet_length(replace(record, lit(",")))
    return (n_commas >= n_fields) & (size(split_record(record)) > n_fields)


def is_complete_record(record: Column) -> Column:
    """Check that a record has no unclosed quoted field, assuming it starts outside quotes."""
    return ~record.contains('"') | record.rlike(_COMPLETE_RECORD_PATTERN)


def split_record(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes."""
    fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return when(record.contains('"'), fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes. Inside them, a doubled quote is an escape and a lone quote closes them."""
    value = regexp_replace(substr(field, lit(2)), r'(?s)"(?:(")|(.*))', "$1$2")
    return when(field.startswith('"'), value).otherwise(field)


def parse_header(record: Column) -> Column:
    return transform(split_record(record), lambda field: header_name(unquote(field)))


def validate_header(header: Column) -> Column:
    return when(size(array_distinct(header)) < size(header), "repeated_column")


def get_unreadable_files(split_df: DataFrame) -> DataFrame:
    """Return the unreadable files, each with its ``problem``."""
    return split_df.filter(col("problem").isNotNull()).drop("records")


def explode_records(split_df: DataFrame) -> DataFrame:
    """Return one row per record with ``file_id``, ``problem``, ``header``, ``record_no`` and the raw ``fields``.

    A file without records yields one row with a null ``record_no``.
    """
    file_columns = ["file_id", "problem", "header"]
    records_df = split_df.select(
        *file_columns, posexplode_outer("records").alias("index", "record")
    )
    record_no = (col("index") + 1).cast("bigint")
    return records_df.select(
        *file_columns,
        record_no.alias("record_no"),
        split_record(col("record")).alias("fields"),
    )


def explode_cells(split_df: DataFrame) -> DataFrame:
    """Return one row per record and header column of the readable files. Missing values are null."""
    records_df = explode_records(split_df).filter(col("record_no").isNotNull())
    exploded_df = records_df.select(
        "file_id",
        "record_no",
        "fields",
        posexplode("header").alias("at", "column_name"),
    )
    cells_df = exploded_df.select(
        "file_id",
        "record_no",
        "column_name",
        unquote(get("fields", "at")).alias("cell"),
    )
    return cells_df.withColumn("cell", null_if_missing(col("cell")))


def cast_records(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the output of ``explode_records`` to ``schema``, matching columns by name and recording errors.

    Besides the schema's columns, the result has ``file_id``, ``record_no``, the file's ``problem``, ``absent``
    (columns missing from the header) and ``unfit`` (per numeric column, the original value if its cast failed).
    """
    positions, raw_cells, unquoted_cells, cast_columns, invalid_values = (
        _build_cast_columns(schema)
    )
    strings_df = (
        records_df.withColumn("_places", positions)
        .withColumns(raw_cells)
        .withColumns(unquoted_cells)
        .drop("header", "fields")
    )
    return (
        normalize_nulls(strings_df)
        .withColumns(cast_columns)
        .withColumn("unfit", invalid_values)
        .drop("_places")
    )


@built_once
def _build_cast_columns(schema: StructType) -> tuple:
    """Build expressions for the header positions, the raw, unquoted and cast cells, and the invalid values."""
    cells = {name: col(name) for name in schema.names}
    parsed_cells = {
        field.name: parse_cell(cells[field.name], field.dataType)
        for field in schema
        if field.dataType != TEXT
    }
    # A lambda in the same projection makes Spark generate a small method per parse expression. Fused into a
    # single method by whole-stage codegen, they are too large to compile.
    absent_columns = F.filter(
        lit(schema.names), lambda _, index: col("_places")[index] < 0
    )
    return (
        array(
            *(array_position("header", name).cast("int") - 1 for name in schema.names)
        ),
        {
            name: get("fields", col("_places")[index])
            for index, name in enumerate(schema.names)
        },
        {name: unquote(cell) for name, cell in cells.items()},
        {"absent": absent_columns, "unfit": struct(*parsed_cells), **parsed_cells},
        struct(
            *(
                when(cells[name].isNull(), col("unfit")[name]).alias(name)
                for name in parsed_cells
            )
        ),
    )


def unfit_values(records_df: DataFrame) -> DataFrame:
    """Return ``file_id``, ``record_no``, ``column_name`` and ``cell`` for each failed cast in ``cast_records``."""
    id_columns = ["file_id", "record_no"]
    return (
        records_df.select(*id_columns, "unfit.*")
        .unpivot(id_columns, None, "column_name", "cell")
        .filter("cell IS NOT NULL")
    )


def parse_cell(text: Column, data_type: DataType) -> Column:
    """Cast a cell to ``data_type``, returning null if it is invalid. Numbers may be padded with spaces."""
    if data_type == REAL:
        return parse_double(trim(text))
    if data_type == INTEGER:
        return parse_long(trim(text))
    return text.try_cast(data_type)


def profile_values(records_df: DataFrame, schema: StructType) -> DataFrame:
    """For each column from ``cast_records``, count the records where it is absent, empty or invalid."""
    aggregations, stacked_metrics = _build_profile_columns(schema)
    return (
        records_df.filter(col("record_no").isNotNull())
        .agg(*aggregations)
        .select(stacked_metrics)
    )


@built_once
def _build_profile_columns(schema: StructType) -> tuple[list[Column], Column]:
    counts = [
        struct(
            count_if(array_contains("absent", name)).alias("absent"),
            count(
                lit(None) if schema[name].dataType == TEXT else col("unfit")[name]
            ).alias("unfit"),
            count_if(col(name).isNull()).alias("nulls"),
        ).alias(name)
        for name in schema.names
    ]
    metrics_by_column = {
        name: {
            "n_records": col("n_records"),
            "n_absent": col(name)["absent"],
            "n_missing": col(name)["nulls"] - col(name)["absent"] - col(name)["unfit"],
            "n_unfit": col(name)["unfit"],
        }
        for name in schema.names
    }
    return [count("*").alias("n_records"), *counts], stack(
        "column_name", metrics_by_column
    )
