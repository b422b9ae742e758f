"""Exact matching of strings within edit distance 1, using deletion signatures instead of pairwise comparison.

The signatures of 'peru' are the string itself and its single-character deletions: 'eru', 'pru', 'peu' and
'per'. Two strings differ by a substitution if they share a signature with the same deletion position, and by an
insertion if one is a signature of the other. Distinct strings are grouped by signature, and each group is only
counted or linked to its minimum member. Groups cannot be skewed: their strings differ from the signature by one
character, so group size is bounded by the number of positions times the alphabet size.

Runtime and shuffle size are linear in string length: a signature is a pair of running hashes, and it is shuffled
with numeric IDs rather than the strings themselves.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    bit_xor,
    coalesce,
    col,
    count,
    lag,
    least,
    length,
    lit,
    monotonically_increasing_id,
    nvl2,
    posexplode,
    split,
    when,
    xxhash64,
)

from viatico.storage.scratch import materialize

_SIGNATURE_COLUMNS = ["_hash_1", "_hash_2"]
_NO_DELETION = 0


def one_edit_edges(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return edges ``a``, ``b`` between distinct strings, with the same connected components as the one-edit graph."""
    signatures = _deletion_signatures(df, id_col, text_col)
    full_text_id = F.min(when(col("_at") == _NO_DELETION, col(id_col))).over(
        _signature_window()
    )
    substitution_id = F.min(id_col).over(_deletion_position_window())
    edges = signatures.select(
        col(id_col).alias("a"), coalesce(full_text_id, substitution_id).alias("b")
    )
    return edges.filter(col("a") != col("b"))


def nearest_within_one_edit(
    queries: DataFrame,
    candidates: DataFrame,
    group_cols: Sequence[str],
    name_col: str,
    text_col: str,
) -> DataFrame:
    """Match each query name to the candidates in its group whose ``text_col`` is within edit distance 1.

    Names must be unique within a group on each side. Returns the ``suggestion`` (the nearest candidate, with ties
    broken by lowest name), its ``distance`` and ``n_candidates``. Queries without a match are omitted.
    """
    keys = [*group_cols, text_col]
    candidate_texts = candidates.groupBy(*keys).agg(
        count("*").alias("n"), F.min(name_col).alias("lowest")
    )
    query_texts = queries.select(*keys).distinct()
    # IDs increase with each candidate text's lowest name, so the minimum ID identifies the minimum name.
    combined = candidate_texts.unionByName(
        query_texts, allowMissingColumns=True
    ).orderBy("lowest", *keys)
    indexed = materialize(combined.withColumn("id", monotonically_increasing_id()))
    candidate_id = when(col("n").isNotNull(), col("id"))
    matches = _aggregate_candidate_matches(
        _deletion_signatures(
            indexed.withColumn("lowest", candidate_id), "id", text_col, group_cols
        )
    )

    is_full_text = col("_at") == _NO_DELETION
    exact_match_id = F.min(when(is_full_text, col("lowest_same_length")))
    fuzzy_match_id = F.min(least("lowest_same_length", "lowest_other_length"))
    # An exact match also matches once per deletion position; weighting the full-text row cancels the overcount.
    n_same_length = col("n_same_length") * when(
        is_full_text, 1 - col("_length")
    ).otherwise(1)
    nearest = matches.groupBy("id").agg(
        coalesce(exact_match_id, fuzzy_match_id).alias("offer"),
        exact_match_id.isNull().cast("int").alias("distance"),
        F.sum(n_same_length + col("n_other_length")).alias("n_candidates"),
    )
    suggestions = indexed.filter("n IS NOT NULL").select(
        col("id").alias("offer"), col("lowest").alias("suggestion")
    )
    resolved = nearest.join(indexed.filter("n IS NULL").select("id", *keys), "id").join(
        suggestions, "offer"
    )
    matched_queries = queries.select(*keys, name_col).join(resolved, keys)
    return matched_queries.select(
        *group_cols, name_col, "suggestion", "distance", "n_candidates"
    )


def _aggregate_candidate_matches(signatures: DataFrame) -> DataFrame:
    """For each matched query signature, return the count and minimum ID of same- and different-length candidates.

    Same-length candidates share the deletion position. For different lengths, a full string matches deletions
    from longer strings, and a deletion matches the full shorter string.
    """
    # Deleting either of two identical adjacent characters gives the same string, which must count only once.
    is_full_text = col("_at") == _NO_DELETION
    is_deletion = ~is_full_text & ~col("_repeats")
    match_cols = {}
    for column, agg_func in {"n": F.sum, "lowest": F.min}.items():
        longer = agg_func(when(is_deletion, col(column))).over(_signature_window())
        shorter = agg_func(when(is_full_text, col(column))).over(_signature_window())
        match_cols[f"{column}_same_length"] = agg_func(column).over(
            _deletion_position_window()
        )
        match_cols[f"{column}_other_length"] = when(is_full_text, longer).when(
            is_deletion, shorter
        )
    is_matched_query = (
        col("n").isNull() & coalesce("n_same_length", "n_other_length").isNotNull()
    )
    matches = (
        signatures.withColumns(match_cols)
        .filter(is_matched_query)
        .select("id", "_at", "_length", *match_cols)
    )
    return matches.fillna(0, ["n_same_length", "n_other_length"])


def _signature_window() -> WindowSpec:
    window = Window.partitionBy(*_SIGNATURE_COLUMNS).orderBy("_at")
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _deletion_position_window() -> WindowSpec:
    return _signature_window().rangeBetween(Window.currentRow, Window.currentRow)


def _deletion_signatures(
    df: DataFrame, id_col: str, text_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Replace the text and group columns with one signature row per deletion position ``_at`` (0 for no deletion).

    A string's hash is the XOR of the hashes of its (position, character) pairs. Characters before the deletion
    keep their positions and those after it shift down by one, so two running XORs yield every signature.
    """
    other_cols = [name for name in df.columns if name not in (text_col, *group_cols)]
    # Append a null sentinel; deleting it yields the signature of the full string.
    char_array = array_append(
        array_remove(split(text_col, ""), ""), lit(None).cast("string")
    )
    characters = df.repartition(id_col).select(
        *other_cols,
        xxhash64(lit(0), *group_cols).alias("_group"),
        length(text_col).alias("_length"),
        char_array.alias("_letters"),
    )
    characters = characters.select(
        *other_cols,
        "_group",
        "_length",
        posexplode("_letters").alias("_place", "_letter"),
    )
    pos = col("_place")
    char = col("_letter")
    window = Window.partitionBy(id_col).orderBy("_place")

    def hash_signature(seed: int) -> Column:
        char_hash, shifted_hash = (
            nvl2(char, xxhash64(lit(seed), i, char), lit(0)) for i in (pos, pos - 1)
        )
        prefix_xor = bit_xor(char_hash.bitwiseXOR(shifted_hash)).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        shifted_xor = bit_xor(shifted_hash).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        return (
            shifted_xor.bitwiseXOR(prefix_xor)
            .bitwiseXOR(char_hash)
            .bitwiseXOR(col("_group"))
        )

    return characters.select(
        *other_cols,
        "_length",
        when(char.isNull(), _NO_DELETION).otherwise(pos + 1).alias("_at"),
        lag(char).over(window).eqNullSafe(char).alias("_repeats"),
        *(
            hash_signature(seed).alias(name)
            for seed, name in enumerate(_SIGNATURE_COLUMNS)
        ),
    )
