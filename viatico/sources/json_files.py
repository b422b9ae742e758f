"""Parser for JSON deliveries. Each file is one JSON value whose root type determines where its documents are.

For a root array, the documents are its elements. For a root object, they are the elements of its first array-valued
field in source order; if there is none, the object is the only document. A file is accepted or rejected as a whole.

Spark's native parser is used when it can read a file losslessly. Any file from which it gets no documents, for
whatever reason, falls back to the Python parser in ``json_tokens``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    arrays_zip,
    btrim,
    coalesce,
    col,
    concat,
    count,
    exists,
    from_json,
    get,
    get_json_object,
    is_valid_utf8,
    isnull,
    length,
    lit,
    ltrim,
    map_values,
    map_zip_with,
    posexplode_outer,
    regexp_replace,
    size,
    substr,
    to_json,
    transform,
    try_parse_json,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType

from viatico.functions.json_tokens import (
    JsonNode,
    build_json_object,
    read_json_in_python,
)
from viatico.functions.json_values import (
    is_single_json_value,
    ordered_field_names,
    strict_from_json,
)
from viatico.functions.text import wrap_text
from viatico.operators.columns import with_column_no_pushdown
from viatico.operators.keys import count_duplicates_per_file
from viatico.schemas import TEXT, struct_of
from viatico.session import built_once

# Matches the opening quote of a string that starts with a literal or escaped bracket.
_ARRAY_LIKE_STRING_PATTERN = r'"(?=\[|\\u005[bB])'

# Matches decimals that may lose precision. A double is safe up to 15 digits with a two-digit exponent.
_HIGH_PRECISION_DECIMAL_PATTERN = (
    r"[:,\[]\s*+-?+(?=\d++[.eE])(?:[\d.]{17}|\d{16}|[\d.]++[eE][+-]?+\d{3})"
)

# Matches a scalar `_id` that is the first field of a compact JSON document.
_LEADING_ID_PATTERN = r'\A\{"_id":(?:"(?:[^"\\]++|\\.)*+"|[\w.+-]++),?'

_PARSE_RESULT_SCHEMA = struct_of(
    status=TEXT, documents=ArrayType(struct_of(doc=TEXT, given_id=TEXT))
)


def explode_documents(files_df: DataFrame) -> DataFrame:
    """Return one row per document: ``file_id``, ``coleccion``, ``status``, ``doc_no``, ``given_id`` and ``doc``.

    A file without documents yields one row with a null ``doc_no`` and the reason as its status:
    'missing', 'not_utf8', 'invalid', 'empty' or 'not_documents'. All other rows have the status 'loaded'.
    """
    read_error, document_array, native_docs, fallback_result, status, documents = (
        _build_parse_columns()
    )
    df = with_column_no_pushdown(
        files_df.withColumn("status", read_error), "_listed", document_array
    )
    df = with_column_no_pushdown(df, "_quick", native_docs)
    file_columns = ["file_id", "coleccion", "status"]
    parsed_df = df.select(
        *file_columns, "_quick", fallback_result.alias("_careful")
    ).withColumn("status", status)
    return parsed_df.select(*file_columns, posexplode_outer(documents)).select(
        *file_columns,
        (col("pos") + 1).cast("bigint").alias("doc_no"),
        coalesce("col.given_id", get_json_object("col.doc", "$._id")).alias("given_id"),
        "col.doc",
    )


@built_once
def _build_parse_columns() -> tuple[Column, ...]:
    """Build expressions for the read error, document array, native parse, fallback parse, status and documents."""
    text = col("file_text")
    document_array = col("_listed")
    native_docs = col("_quick")
    is_readable = col("status").isNull()
    empty_ids = array().cast("array<string>").alias("given_id")
    return (
        when(text.isNull(), "missing").when(~is_valid_utf8(text), "not_utf8"),
        when(
            is_readable
            & ~text.rlike(_HIGH_PRECISION_DECIMAL_PATTERN)
            & is_single_json_value(text),
            _extract_document_array(text),
        ),
        when(
            _contains_only_objects(document_array),
            from_json(document_array, "array<string>"),
        ),
        _parse_with_fallback(when(is_readable & native_docs.isNull(), text)),
        coalesce(
            "status",
            when(native_docs.isNotNull(), "loaded"),
            "_careful.status",
            lit("invalid"),
        ),
        coalesce(arrays_zip(native_docs.alias("doc"), empty_ids), "_careful.documents"),
    )


def _contains_only_objects(json_array: Column) -> Column:
    """Check that a JSON array is non-empty and holds only objects, parsing them as empty structs for speed."""
    parsed = strict_from_json(
        wrap_text('{"all":', json_array, "}"), struct_of(all=ArrayType(struct_of()))
    )
    return exists(
        array(parsed),
        lambda result: result["error"].isNull()
        & (size(result["all"]) > 0)
        & ~exists(result["all"], isnull),
    )


def _parse_with_fallback(text: Column) -> Column:
    """Parse a valid file in Python into a status and documents. Each ``_id`` is placed first for easy removal."""

    def serialize_document(node: JsonNode) -> dict:
        fields = node.members()
        serialized_fields = {
            name: fields[name].compact
            for name in sorted(fields, key=lambda name: name != "_id")
        }
        return {
            "doc": build_json_object(serialized_fields),
            "given_id": fields["_id"].as_text() if "_id" in fields else None,
        }

    def extract_documents(root: JsonNode) -> dict:
        array_node = next(
            (node for node in [root, *root.members().values()] if node.opener == "["),
            None,
        )
        elements = (
            list(array_node.children()) if array_node else [root] * (root.opener == "{")
        )
        if any(element.opener != "{" for element in elements):
            return {"status": "not_documents"}
        return (
            {"status": "loaded", "documents": list(map(serialize_document, elements))}
            if elements
            else {"status": "empty"}
        )

    return read_json_in_python(text, extract_documents, _PARSE_RESULT_SCHEMA)


def _extract_document_array(text: Column) -> Column:
    """Extract the JSON array of documents from a valid file."""

    def get_field_values(json_object: Column) -> Column:
        return map_values(from_json(json_object, "map<string,string>"))

    def find_first_array(values: Column) -> Column:
        # Once unquoted, a string that starts with a bracket looks like an array, so mask it with a prefix.
        masked_values = get_field_values(
            regexp_replace(text, _ARRAY_LIKE_STRING_PATTERN, '"_')
        )
        probe_values = when(
            text.rlike(_ARRAY_LIKE_STRING_PATTERN), masked_values
        ).otherwise(values)
        arrays = zip_with(
            values,
            probe_values,
            lambda value, probe: when(probe.startswith("["), value),
        )
        return coalesce(get(array_compact(arrays), 0), wrap_text("[", text, "]"))

    return (
        when(text.rlike(r"\A\s*+\["), text)
        .when(
            text.rlike(r"\A\s*+\{"),
            transform(array(get_field_values(text)), find_first_array)[0],
        )
        .otherwise("[]")
    )


def filter_documents(exploded_df: DataFrame) -> DataFrame:
    """Keep only the rows from ``explode_documents`` that contain a document."""
    return exploded_df.filter(col("doc_no").isNotNull()).drop("status")


def get_file_statuses(exploded_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``explode_documents`` to one row per file, with its status and ``n_documents``."""
    return exploded_df.groupBy("file_id", "coleccion", "status").agg(
        count("doc_no").alias("n_documents")
    )


def get_load_outcomes(exploded_df: DataFrame) -> DataFrame:
    """Extend ``get_file_statuses`` with the number of documents a load inserts and rejects as duplicate ids."""
    duplicate_counts_df = count_duplicates_per_file(
        exploded_df, ["coleccion", "given_id"], "file_id"
    )
    n_rejected = coalesce("n_repeats", lit(0))
    outcomes_df = get_file_statuses(exploded_df).join(
        duplicate_counts_df, "file_id", "left"
    )
    counts = {"n_inserted": col("n_documents") - n_rejected, "n_rejected": n_rejected}
    return outcomes_df.withColumns(counts).drop("n_repeats")


def count_fields(doc: Column) -> Column:
    """Count the distinct top-level fields, excluding ``_id``, in a document from ``explode_documents``."""
    return array_size(array_except(ordered_field_names(doc), lit(["_id"])))


def remove_id(doc: Column, given_id: Column) -> Column:
    """Remove the top-level ``_id`` from a document produced by ``explode_documents``.

    The id is almost always the first field and is stripped directly from the text. Otherwise the document is rebuilt
    from its remaining fields in their original order, or left unchanged if it has duplicate field names.
    """

    def serialize_field(name: Column, text: Column, string_value: Column) -> Column:
        value = when(string_value.isNotNull(), _to_json_string(text)).otherwise(
            coalesce(text, lit("null"))
        )
        return when(name != "_id", concat(_to_json_string(name), lit(":"), value))

    string_values = try_parse_json(doc).try_cast("map<string,binary>")
    serialized_fields = map_values(
        map_zip_with(
            from_json(doc, "map<string,string>"), string_values, serialize_field
        )
    )
    rebuilt_doc = wrap_text("{", array_join(serialized_fields, ","), "}")
    id_prefix = wrap_text('{"_id":', given_id, "")
    return (
        when(~doc.contains('"_id":'), doc)
        .when(
            doc.rlike(_LEADING_ID_PATTERN),
            regexp_replace(doc, _LEADING_ID_PATTERN, "{"),
        )
        .when(
            doc.startswith(id_prefix),
            wrap_text("{", ltrim(substr(doc, length(id_prefix) + 1), lit(",")), ""),
        )
        .otherwise(coalesce(rebuilt_doc, doc))
    )


def _to_json_string(text: Column) -> Column:
    return btrim(to_json(array(text)), lit("[]"))
