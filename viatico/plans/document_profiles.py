"""Profile the schemaless collections to detect schema drift before it breaks an extract."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_remove,
    col,
    collate,
    count,
    count_if,
    explode,
    inline,
    lit,
    regexp_count,
    schema_of_variant,
    sha2,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from viatico.functions.json_tokens import JsonNode, read_json_in_python
from viatico.functions.json_values import with_parsed_json
from viatico.functions.numbers import parse_double
from viatico.functions.text import strip_key
from viatico.operators.columns import filter_not_null, union_by_name
from viatico.operators.joins import join_same_key
from viatico.plans.extracts import (
    Sources,
    select_valid,
    flatten_prices,
    flatten_costs_slow_path,
)
from viatico.schemas import (
    COST_COLLECTIONS,
    COST_COLUMNS,
    PRICE_COLUMN,
    TEXT,
    struct_of,
)

# Spark's schema inference is recursive, which is safe for documents with at most this many objects and arrays.
_CONTAINER_COUNT_THRESHOLD = 100


def collection_sizes(docs: DataFrame, collections: tuple[str, ...]) -> DataFrame:
    """Count the documents (``n_rows``) in each given collection (``dataset``) in one scan; 0 if it is empty."""
    counts = docs.agg(
        *(count_if(col("coleccion") == name).alias(name) for name in collections)
    )
    return counts.unpivot([], list(collections), "dataset", "n_rows")


def field_listing(docs: DataFrame) -> DataFrame:
    """List each collection's top-level fields with their document counts, flagging those in its first document."""
    parsed, doc = with_parsed_json(docs, "doc")
    position = struct("pos", "_id")
    # There are few distinct field sets, so aggregate by set before exploding.
    field_sets = parsed.groupBy("coleccion", doc.member_names().alias("names")).agg(
        count("*").alias("n"), F.min(position).alias("earliest")
    )
    fields = (
        field_sets.withColumn("field_name", explode(array_remove("names", "_id")))
        .groupBy("coleccion", "field_name")
        .agg(F.sum("n").alias("n_documents"), F.min("earliest").alias("earliest"))
    )
    first_positions = docs.groupBy("coleccion").agg(F.min(position).alias("first"))
    return join_same_key(fields, first_positions, "coleccion").select(
        "coleccion",
        "field_name",
        "n_documents",
        (col("earliest") == col("first")).alias("in_first"),
    )


def document_schema_profile(docs: DataFrame) -> DataFrame:
    """Count each collection's documents by nested field path and JSON type.

    Documents are first grouped by inferred schema, so only one per schema is traversed. Unusually large or deeply
    nested documents are grouped by content hash instead.
    """
    parsed, doc = with_parsed_json(docs, "doc")
    can_infer_schema = doc.second_reading.isNull() & (
        regexp_count("doc", lit(r"[{\[]")) <= _CONTAINER_COUNT_THRESHOLD
    )
    schema_groups = (
        parsed.filter(doc.is_object())
        .groupBy(
            "coleccion",
            when(can_infer_schema, schema_of_variant(doc.cast("variant"))).otherwise(
                sha2("doc", 256)
            ),
        )
        .agg(count("*").alias("n"), any_value("doc").alias("example"))
    )
    return (
        schema_groups.select("coleccion", "n", inline(_extract_typed_paths("example")))
        .groupBy("coleccion", "field_path", "json_type")
        .agg(F.sum("n").alias("n_documents"))
    )


def unusable_numbers(sources: Sources) -> DataFrame:
    """Return the values in valid documents that the extracts convert to null because they are not numeric."""

    def keep_if_unparseable(text: Column) -> Column:
        return when(parse_double(text).isNull(), text)

    costs = select_valid(
        flatten_costs_slow_path(sources.cost_docs, read_number=keep_if_unparseable)
    )
    prices = select_valid(
        flatten_prices(sources.price_docs, read_number=keep_if_unparseable)
    )
    values = union_by_name(
        df.unpivot(
            ["coleccion", "_id", "pais"], numeric_columns, "column_name", "found"
        )
        for df, numeric_columns in [
            (costs, ["poblacion", *COST_COLUMNS]),
            (prices, [PRICE_COLUMN]),
        ]
    )
    return filter_not_null(values, ["found"])


def misfiled_documents(costs: DataFrame) -> DataFrame:
    """Return the cost rows whose continent matches a different collection, ignoring padding, case and accents."""
    continent = collate(strip_key("continente"), "UNICODE_CI_AI")
    is_misfiled = continent.isin(*COST_COLLECTIONS) & (continent != col("coleccion"))
    return costs.filter(is_misfiled).select("coleccion", "_id", "pais", "continente")


def _extract_typed_paths(column: str) -> Column:
    """Extract a JSON object's distinct paths and types in Python, as no built-in function handles arbitrary depth."""
    json_types = {
        "{": "object",
        "[": "array",
        '"': "string",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
    }

    def collect_paths(root: JsonNode) -> list[tuple[str, str]]:
        typed_paths = set()
        pending = list(root.members().items())
        while pending:
            path, value = pending.pop()
            typed_paths.add((path, json_types.get(value.opener, "number")))
            pending.extend(
                (f"{path}.{name}", member) for name, member in value.members().items()
            )
        return list(typed_paths)

    return read_json_in_python(
        col(column),
        collect_paths,
        ArrayType(struct_of(field_path=TEXT, json_type=TEXT)),
    )
