"""Extract ageing rows, cost documents and price documents as flat rows keyed by country."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from operator import or_
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, when

from viatico.functions.costs import flat_costs
from viatico.functions.json_values import (
    JsonValue,
    JsonPaths,
    parsed_root,
    resolve_field,
    with_parsed_json,
    with_plain_json,
)
from viatico.functions.numbers import parse_double
from viatico.functions.text import strip_key
from viatico.operators.columns import (
    filter_not_null,
    normalize_headers,
    select_required,
    with_column_no_pushdown,
)
from viatico.schemas import (
    CATEGORIES,
    PRICE_COLUMN,
    AGEING_RATE_COLUMN,
    REAL,
    TEXT,
    TIERS,
    nested_costs_schema,
    struct_of,
    tier_member,
)
from viatico.session import built_once

# Document field names. When a field has several aliases, the first one present takes precedence.
COUNTRY_FIELD_ALIASES = ("país", "pais")
TEXT_FIELD_ALIASES = {
    "continente": ("continente",),
    "region": ("región", "region"),
    "capital": ("capital",),
}
POPULATION_FIELD_ALIASES = ("población", "poblacion")
COSTS_FIELD = "costos_diarios_estimados_en_dólares"

AGEING_COLUMNS = (
    "nombre_pais",
    "continente",
    "region",
    "capital",
    "poblacion",
    AGEING_RATE_COLUMN,
)

_FAST_PATH_COST_SCHEMA = struct_of(
    **dict.fromkeys(chain(COUNTRY_FIELD_ALIASES, *TEXT_FIELD_ALIASES.values()), TEXT),
    **dict.fromkeys(POPULATION_FIELD_ALIASES, REAL),
    **{COSTS_FIELD: nested_costs_schema(REAL)},
)

_COST_PATHS = (
    *((name,) for name in _FAST_PATH_COST_SCHEMA.names),
    *(
        (COSTS_FIELD, category, tier_member(tier))
        for category in CATEGORIES
        for tier in TIERS
    ),
)
_PRICE_PATHS = tuple((name,) for name in (*COUNTRY_FIELD_ALIASES, PRICE_COLUMN))

# A non-string value read as a string is returned as JSON text, which starts with one of these prefixes.
_MAYBE_NON_STRING_PATTERN = r'\A(?:[-\d"\[{]|true|false)'

# Converts the raw text of a numeric field to its output column.
NumberParser = Callable[[Column], Column]


class Sources(Protocol):
    """The raw inputs of a refresh. Documents have the columns ``coleccion``, ``_id`` and ``doc``."""

    ageing: DataFrame
    cost_docs: DataFrame
    price_docs: DataFrame


@dataclass(frozen=True)
class SourceFrames:
    """A ``Sources`` implementation backed by three DataFrames."""

    ageing: DataFrame
    cost_docs: DataFrame
    price_docs: DataFrame


@dataclass(frozen=True)
class Extracts:
    """The valid rows of the three sources."""

    ageing: DataFrame
    costs: DataFrame
    prices: DataFrame


def extract(sources: Sources) -> Extracts:
    """Extract all three sources, skipping malformed documents."""
    return Extracts(
        extract_ageing(sources.ageing),
        select_valid(flatten_costs(sources.cost_docs)),
        select_valid(flatten_prices(sources.price_docs)),
    )


def extract_ageing(table: DataFrame) -> DataFrame:
    """Return the ageing rows with a non-null country name, stripping that name. Fails if a column is missing."""
    df = select_required(normalize_headers(table, strip_only=True), AGEING_COLUMNS)
    return filter_not_null(df, ["nombre_pais"]).withColumn(
        "nombre_pais", strip_key("nombre_pais")
    )


def flatten_costs(docs: DataFrame) -> DataFrame:
    """Add 17 flattened columns to each cost document, plus a rejection ``reason`` if it is malformed.

    A missing text field becomes '' and an unparseable number becomes null; neither causes a rejection. Most
    documents take the fast path and are parsed with a fixed schema. The rest use ``flatten_costs_slow_path``.
    """
    slow_path_text, slow_path_result, flat_columns = _cost_parsing_columns()
    df = with_plain_json(docs, "doc", _FAST_PATH_COST_SCHEMA, "_plain").withColumn(
        "_odd_text", slow_path_text
    )
    df = flatten_costs_slow_path(df, "_odd_text").withColumn(
        "_findings", slow_path_result
    )
    # Keep the fast and slow paths in separate codegen methods; combined, they are too large for the JIT compiler.
    return with_column_no_pushdown(df, "_inspected", col("_findings")).select(
        *docs.columns, *flat_columns
    )


@built_once
def _cost_parsing_columns() -> tuple[Column, Column, list[Column]]:
    """Build the slow path's input text, its result struct, and the flattened columns taken from either path."""
    fast_result = col("_plain")
    slow_result = col("_inspected")
    fast_columns = _fast_path_columns(fast_result)
    needs_slow_path = fast_result.isNull() | _coalesce_aliases(
        fast_result, COUNTRY_FIELD_ALIASES
    ).rlike(_MAYBE_NON_STRING_PATTERN)
    return (
        when(needs_slow_path, coalesce("doc", lit(""))),
        when(col("_odd_text").isNotNull(), struct(*fast_columns)),
        [
            when(slow_result.isNull(), value).otherwise(slow_result[name]).alias(name)
            for name, value in fast_columns.items()
        ],
    )


def flatten_costs_slow_path(
    docs: DataFrame, column: str = "doc", read_number: NumberParser = parse_double
) -> DataFrame:
    """Like ``flatten_costs``, but parse field by field, which handles arbitrary text in ``column``."""
    amounts, numbers, flat_columns = _slow_path_columns(column, read_number)
    df = (
        _parse_with_country(docs, column, _COST_PATHS)
        .withColumn("_amounts", amounts)
        .withColumn("_numbers", numbers)
    )
    return df.select(*docs.columns, *flat_columns)


@built_once
def _slow_path_columns(
    column: str, read_number: NumberParser
) -> tuple[Column, Column, list[Column]]:
    """Build the costs as a nested struct of strings, an array of all parsed numbers, and the flattened columns."""
    doc = parsed_root(column)
    costs = doc[COSTS_FIELD]
    reason = (
        _rejection_reason(doc)
        .when(_is_non_object(costs), "bad_costs")
        .when(
            reduce(or_, (_is_non_object(costs[name]) for name in CATEGORIES)),
            "bad_category",
        )
    )
    raw_numbers = {
        "poblacion": resolve_field(doc, POPULATION_FIELD_ALIASES, JsonValue.literal),
        **flat_costs(col("_amounts")),
    }
    flat_columns = [
        reason.alias("reason"),
        col("pais"),
        *(
            resolve_field(doc, aliases, JsonValue.any_text, "").alias(name)
            for name, aliases in TEXT_FIELD_ALIASES.items()
        ),
        *(col("_numbers")[index].alias(name) for index, name in enumerate(raw_numbers)),
    ]
    numbers = when(
        doc.is_object(), transform(array(*raw_numbers.values()), read_number)
    )
    return costs.cast(nested_costs_schema(TEXT).simpleString()), numbers, flat_columns


def flatten_prices(
    docs: DataFrame, keep_empty: bool = False, read_number: NumberParser = parse_double
) -> DataFrame:
    """Add country and price columns to each price document, plus a rejection ``reason`` if it is malformed.

    A document without a country name is rejected unless ``keep_empty`` is set. A missing or unparseable price
    does not cause a rejection.
    """
    return _parse_with_country(docs, "doc", _PRICE_PATHS).select(
        *docs.columns, *_price_columns(keep_empty, read_number)
    )


@built_once
def _price_columns(keep_empty: bool, read_number: NumberParser) -> list[Column]:
    doc = parsed_root("doc")
    reason = (
        _rejection_reason(doc)
        if keep_empty
        else _rejection_reason(doc).when(col("pais") == "", "blank_country")
    )
    return [
        reason.alias("reason"),
        col("pais"),
        read_number(doc[PRICE_COLUMN].literal()).alias(PRICE_COLUMN),
    ]


def select_valid(flattened: DataFrame) -> DataFrame:
    """Return the flattened rows of the valid documents."""
    return flattened.filter(col("reason").isNull()).drop("reason", "doc", "pos")


def select_rejected(flattened: DataFrame) -> DataFrame:
    """Return the malformed documents with their rejection reason and original text."""
    return flattened.filter(col("reason").isNotNull()).select(
        "coleccion", "_id", "reason", "doc"
    )


def _fast_path_columns(parsed: Column) -> dict[str, Column]:
    return {
        "reason": lit(None),
        "pais": strip_key(_coalesce_aliases(parsed, COUNTRY_FIELD_ALIASES, default="")),
        **{
            name: _coalesce_aliases(parsed, aliases, default="")
            for name, aliases in TEXT_FIELD_ALIASES.items()
        },
        "poblacion": _coalesce_aliases(parsed, POPULATION_FIELD_ALIASES),
        **flat_costs(parsed[COSTS_FIELD]),
    }


def _coalesce_aliases(
    parsed: Column, aliases: tuple[str, ...], default: str | None = None
) -> Column:
    return coalesce(*(parsed[name] for name in aliases), lit(default))


def _parse_with_country(docs: DataFrame, column: str, paths: JsonPaths) -> DataFrame:
    """Parse the documents and add ``pais``: '' if the country is missing, null if it is not a string."""
    return with_column_no_pushdown(
        with_parsed_json(docs, column, paths)[0], "pais", _extract_country(column)
    )


@built_once
def _extract_country(column: str) -> Column:
    return strip_key(
        resolve_field(
            parsed_root(column), COUNTRY_FIELD_ALIASES, JsonValue.string, default=""
        )
    )


def _rejection_reason(doc: JsonValue) -> Column:
    return when(~doc.is_object(), "not_object").when(
        col("pais").isNull(), "bad_country"
    )


def _is_non_object(value: JsonValue) -> Column:
    return ~value.is_object() & value.is_present()
