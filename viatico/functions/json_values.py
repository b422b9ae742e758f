"""Typed access to schemaless JSON that distinguishes missing fields from explicit nulls.

``from_json`` loses that distinction and coerces 5 to '5'. Variants preserve both but are slower, so
``with_plain_json`` provides a fast path for rows where ``from_json`` is sufficient. JSON that Spark cannot parse
as a variant (too large, too deeply nested or with duplicate keys) falls back to the parser in ``json_tokens``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    get_json_object,
    json_array_length,
    json_object_keys,
    lit,
    map_keys,
    parse_json,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from viatico.functions.json_tokens import (
    JsonNode,
    build_json_object,
    read_json_in_python,
)
from viatico.functions.numbers import DECIMAL_PATTERN, parse_double
from viatico.functions.text import wrap_text
from viatico.operators.columns import with_column_no_pushdown
from viatico.schemas import FLAG, TEXT, struct_of
from viatico.session import built_once

# Spark's parsers stop after the first value and ignore trailing content. To detect it, the input is wrapped in
# an envelope and followed by this sentinel: it is a single complete value only if the sentinel is parsed next.
_END_MARKER = "end of the enclosed text"
_END_MARKER_FIELD = f'"{_END_MARKER}":true'

# Any scalar up to this length fits in a variant.
_MAX_SHORT_SCALAR_LENGTH = 500

_FALLBACK_SCHEMA = struct_of(
    outline=TEXT, texts=MapType(TEXT, TEXT), names=ArrayType(TEXT)
)

JsonPaths = tuple[tuple[str, ...], ...]


@dataclass(frozen=True)
class JsonValue:
    """A reference to a path in a parsed JSON column; ``value["name"]`` selects a nested field."""

    text: Column
    parsed: Column
    second_reading: Column
    path: str = ""

    def __getitem__(self, name: str) -> JsonValue:
        return replace(self, path=f"{self.path}['{name}']")

    def cast(self, data_type: str) -> Column:
        """Cast the value to a Spark type, returning null if it is missing or the cast fails."""
        return try_variant_get(self.parsed, f"$[0]{self.path}", data_type)

    def is_present(self) -> Column:
        """Check whether the path exists, even if its value is an explicit null."""
        return self.cast("variant").isNotNull()

    def is_object(self) -> Column:
        return self.cast("struct<>").isNotNull()

    def member_names(self) -> Column:
        """Return the sorted field names of an object, or null for any other type."""
        field_names = map_keys(self.cast("map<string,struct<>>"))
        return (
            field_names
            if self.path
            else coalesce(self.second_reading["names"], field_names)
        )

    def string(self) -> Column:
        """Return the value if it is a JSON string, otherwise null. Only strings can be cast to binary."""
        return when(self.cast("binary").isNotNull(), self.literal())

    def literal(self) -> Column:
        """Return a string's value, or an unspecified string representation of any other non-null value."""
        return coalesce(self.second_reading["texts"][self.path], self.cast("string"))

    def any_text(self) -> Column:
        """Return a string's value, or compact JSON for any other non-null value."""
        string_value = self.cast("binary").cast("string")
        compact_json = get_json_object(self.text, f"${self.path}")
        return coalesce(
            self.second_reading["texts"][self.path], string_value, compact_json
        )

    def number(self) -> Column:
        """Return the value as a double if it is a JSON number, otherwise null."""
        return when(self.cast("binary").isNull(), parse_double(self.literal()))


def with_parsed_json(
    df: DataFrame, column: str, paths: JsonPaths = ()
) -> tuple[DataFrame, JsonValue]:
    """Parse a JSON string column once per row. The root is missing unless the string is exactly one JSON value.

    ``paths`` must list the fields that will be read, because the fallback parser prunes all others.
    """
    envelope, native, fallback, parsed = _build_parse_steps(column, paths)
    df = with_column_no_pushdown(
        df.withColumn("_enclosed", envelope), "_first", native
    ).withColumn("_second", fallback)
    return with_column_no_pushdown(df, "_parsed", parsed).drop(
        "_enclosed", "_first"
    ), parsed_root(column)


@built_once
def parsed_root(column: str) -> JsonValue:
    """Return the root ``JsonValue`` for a DataFrame produced by ``with_parsed_json``."""
    return JsonValue(col(column), col("_parsed"), col("_second"))


@built_once
def _build_parse_steps(column: str, paths: JsonPaths) -> tuple[Column, ...]:
    is_single_value = try_variant_get("_enclosed", "$[1]", "string") == _END_MARKER
    return (
        try_parse_json(wrap_text("[", column, f',"{_END_MARKER}"]')),
        when(is_single_value, col("_enclosed")),
        _parse_fallback(when(col("_first").isNull(), col(column)), paths),
        coalesce("_first", parse_json("_second.outline")),
    )


def _parse_fallback(text: Column, paths: JsonPaths) -> Column:
    """Parse JSON in Python into ``outline`` (pruned to fit a variant), ``texts`` (full values by path) and root ``names``."""
    path_tree = {}
    for path in paths:
        subtree = path_tree
        for name in path:
            subtree = subtree.setdefault(name, {})

    def prune(node: JsonNode, tree: dict, path: str, values_by_path: dict) -> str:
        if path and not tree:
            values_by_path[path] = node.as_text()
        if node.opener == "{":
            selected = [
                (name, child) for name, child in node.members().items() if name in tree
            ]
            return build_json_object(
                {
                    name: prune(child, tree[name], f"{path}['{name}']", values_by_path)
                    for name, child in selected
                }
            )
        if node.opener == "[":
            return "[]"
        if len(node.compact) <= _MAX_SHORT_SCALAR_LENGTH:
            return node.compact
        # For long scalars, keep only the type and the numeric value, if there is one.
        number = (
            repr(float(node.as_text()))
            if re.fullmatch(DECIMAL_PATTERN, node.as_text(), re.ASCII)
            else ""
        )
        number = number.replace("inf", "1e999")
        return f'"{number}"' if node.opener == '"' else number

    def build_record(root: JsonNode) -> dict:
        values_by_path = {}
        field_names = sorted(root.members()) if root.opener == "{" else None
        return {
            "outline": f"[{prune(root, path_tree, '', values_by_path)}]",
            "texts": list(values_by_path.items()),
            "names": field_names,
        }

    return read_json_in_python(text, build_record, _FALLBACK_SCHEMA)


def ordered_field_names(text: Column) -> Column:
    """Return an object's field names in source order, or null for any other type."""
    field_names = json_object_keys(text)
    unparsed = when(field_names.isNull(), text)
    return coalesce(
        field_names,
        read_json_in_python(
            unparsed,
            lambda root: list(root.members()) if root.opener == "{" else None,
            ArrayType(TEXT),
        ),
    )


def strict_from_json(text: Column, schema: StructType) -> Column:
    """Parse an object into a struct whose ``error`` field is null only for standard JSON that matches the schema."""
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "error",
    }
    return from_json(
        text, StructType([*schema.fields, StructField("error", TEXT)]), options
    )


def is_single_json_value(text: Column) -> Column:
    """Check that a string of any size is exactly one JSON value: valid as both a field value and a single array element."""
    envelope = wrap_text('{"skipped":', text, f",{_END_MARKER_FIELD}}}")
    # Null fields are omitted on serialisation, so only the sentinel remains when there is no parse error.
    round_tripped = to_json(
        strict_from_json(envelope, struct_of(**{_END_MARKER: FLAG})),
        {"ignoreNullFields": "true"},
    )
    return (round_tripped == f"{{{_END_MARKER_FIELD}}}") & (
        json_array_length(wrap_text("[", text, "]")) == 1
    )


def with_plain_json(
    df: DataFrame, column: str, schema: StructType, name: str
) -> DataFrame:
    """Add struct column ``name`` by parsing ``column`` where it holds plain JSON; other rows get null.

    Plain JSON is a single complete object that contains no nulls and matches the schema's types. A null struct
    field then means a missing JSON field, so the typed parse is lossless and about twice as fast as a variant.
    """
    envelope, parsed = _build_plain_json_steps(column, schema)
    return with_column_no_pushdown(
        df.withColumn("_enclosed", envelope), name, parsed
    ).drop("_enclosed")


@built_once
def _build_plain_json_steps(column: str, schema: StructType) -> tuple[Column, Column]:
    element_schema = StructType([*schema.fields, StructField(_END_MARKER, FLAG)])
    text = wrap_text('{"values":[', column, ",{" + _END_MARKER_FIELD + "}]}")
    envelope = when(
        ~col(column).contains("null"),
        strict_from_json(text, struct_of(values=ArrayType(element_schema))),
    )
    values = col("_enclosed.values")
    return envelope, when(
        col("_enclosed.error").isNull() & get(values, 1)[_END_MARKER], values[0]
    )


def resolve_field(
    document: JsonValue,
    aliases: Sequence[str],
    extract: Callable[[JsonValue], Column],
    default: object = None,
) -> Column:
    """Extract a field using the first alias present in the document, even if its value is null."""
    resolved = lit(default)
    for name in reversed(aliases):
        resolved = when(document[name].is_present(), extract(document[name])).otherwise(
            resolved
        )
    return resolved
