"""Detect duplicate, unmatched and misspelt country names, and recover matches by normalization and fuzzy matching."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    when,
)

from viatico.functions.text import fold_name, strip_key
from viatico.operators.columns import filter_nonempty_key, stack, union_by_name
from viatico.operators.components import connected_components
from viatico.operators.joins import join_same_key
from viatico.operators.spelling import nearest_within_one_edit, one_edit_edges
from viatico.plans.extracts import Extracts
from viatico.plans.integration import (
    COUNT_COLUMNS,
    joins,
    is_unique_match,
    align_sources,
    joined_row_count,
    repeats,
    union_sources,
    select_unique_matches,
)
from viatico.schemas import INTEGRATED_SCHEMA, VALUE_COLUMNS
from viatico.storage.scratch import ScratchFolder, materialize


def repeated_countries(extracts: Extracts) -> DataFrame:
    """Return the names duplicated within a source, flagging those that would violate the warehouse's primary key."""
    duplicates = align_sources(union_sources(extracts)).filter(repeats())
    return duplicates.select(
        "pais",
        *COUNT_COLUMNS.values(),
        joined_row_count().try_cast("bigint").alias("n_joined"),
        joins().alias("blocks_load"),
    )


def unmatched_countries(extracts: Extracts) -> DataFrame:
    """Return the names dropped by the inner joins, with a presence flag for each source."""
    unmatched = filter_nonempty_key(
        align_sources(union_sources(extracts)), "pais"
    ).filter(~joins())
    flags = [
        (col(f"n_{source}") > 0).alias(f"in_{source}")
        for source in ("costs", "prices", "ageing")
    ]
    return unmatched.select("pais", *flags)


def align_by_normalized_name(extracts: Extracts) -> DataFrame:
    """Align the sources by normalized name (``folded``), keeping the cost document's spelling.

    ``recovered`` flags the names that have more than one spelling.
    """
    aligned = align_sources(union_sources(extracts)).withColumn(
        "folded", fold_name("pais")
    )
    return _realign_by(aligned, "folded").withColumn(
        "recovered", col("n_spellings") > 1
    )


def _realign_by(aligned: DataFrame, key: str) -> DataFrame:
    """Merge the aligned rows that share a ``key`` value, keeping the cost document's spelling."""
    return aligned.groupBy(key).agg(
        F.max(when(col("n_costs") > 0, col("pais"))).alias("pais"),
        count("*").alias("n_spellings"),
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS.values()),
        *(F.max(name).alias(name) for name in VALUE_COLUMNS),
    )


def integrate_normalized_matches(aligned: DataFrame) -> DataFrame:
    """Return the integrated rows from ``align_by_normalized_name``; ``recovered`` flags those an exact join drops."""
    return (
        filter_nonempty_key(aligned, "folded")
        .filter(is_unique_match())
        .select(*INTEGRATED_SCHEMA.names, "recovered")
    )


def find_ambiguous_names(aligned: DataFrame) -> DataFrame:
    """Return the normalized names from ``align_by_normalized_name`` that have multiple rows in any source."""
    return (
        filter_nonempty_key(aligned, "folded")
        .filter(repeats())
        .select("folded", *COUNT_COLUMNS.values())
    )


def name_match_suggestions(extracts: Extracts) -> DataFrame:
    """For each cost country missing a price or a rate, suggest an unmatched name in that source within one edit."""
    other_sources = {
        source: {"in_other": col(f"in_{source}")} for source in ("prices", "ageing")
    }
    unmatched = materialize(
        unmatched_countries(extracts).withColumn("folded", fold_name("pais"))
    )
    one_sided = unmatched.select(
        "pais", "folded", "in_costs", stack("other_source", other_sources)
    ).filter(col("in_costs") != col("in_other"))
    cost_names = one_sided.filter("in_costs")
    candidates = one_sided.filter("in_other")
    suggestions = nearest_within_one_edit(
        cost_names, candidates, ["other_source"], "pais", "folded"
    )
    return suggestions.select(
        "pais", "other_source", "suggestion", "distance", "n_candidates"
    )


def name_clusters(sources: Iterable[DataFrame]) -> DataFrame:
    """Build a crosswalk from each spelling in the sources' ``pais`` columns to its cluster.

    Spellings belong to the same cluster if a chain of single edits connects them, ignoring case and accents. A
    cluster is named after the spelling that sorts first.
    """
    names = union_by_name(
        df.select(strip_key("pais").alias("spelling")) for df in sources
    )
    scratch = ScratchFolder(names.sparkSession)
    # The ids are non-deterministic, so materialize them before anything depends on them.
    spellings = scratch.save(
        filter_nonempty_key(names, "spelling")
        .distinct()
        .withColumns(
            {"folded": fold_name("spelling"), "id": monotonically_increasing_id()}
        )
    )
    nodes = spellings.groupBy("folded").agg(F.min("id").alias("node"))
    components = connected_components(one_edit_edges(nodes, "node", "folded"), scratch)
    labelled = nodes.join(components, "node", "left").select(
        "folded", coalesce("component", "node").alias("cluster")
    )
    members = scratch.save(
        join_same_key(spellings, labelled, "folded").select("spelling", "cluster")
    )
    clusters = members.groupBy("cluster").agg(
        F.min("spelling").alias("cluster_name"), count("*").alias("cluster_size")
    )
    return join_same_key(members, clusters, "cluster").drop("cluster")


def integrate_repaired_names(extracts: Extracts) -> DataFrame:
    """Return the countries with exactly one row in each source, after fuzzy matching the unmatched names.

    Only unmatched names are clustered, so an exact match is never merged with a similar name. A cluster is
    ``recovered``, under its cost document's spelling, if it has exactly one row in each source.
    """
    aligned = materialize(
        filter_nonempty_key(align_sources(union_sources(extracts)), "pais")
    )
    unmatched = aligned.filter(~joins())
    clustered = unmatched.join(
        name_clusters([unmatched]).withColumnRenamed("spelling", "pais"), "pais"
    )
    clusters = _realign_by(clustered, "cluster_name")
    exact_matches = select_unique_matches(aligned).withColumn("recovered", lit(False))
    return exact_matches.unionByName(
        select_unique_matches(clusters).withColumn("recovered", lit(True))
    )
