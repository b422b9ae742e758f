"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into the node with the lowest hash among itself and its neighbours.
This removes a constant fraction of the nodes regardless of graph topology, so even a long chain converges
in a logarithmic number of iterations, each over fewer edges than the last.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from viatico.operators.joins import prepare_for_skew_join
from viatico.storage.scratch import ScratchFolder


def connected_components(edges: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return each connected ``node`` and its ``component``, given undirected edges between 64-bit ids ``a`` and ``b``.

    A component is labelled with the id of one of its nodes. The result is backed by files in ``scratch``.
    """
    edges = scratch.save(_normalize_edges(edges))
    mappings = []
    while not edges.isEmpty():
        mappings.append(scratch.save(_choose_merge_targets(edges, seed=len(mappings))))
        edges = scratch.save(
            _normalize_edges(
                _relabel(_relabel(edges, "a", mappings[-1]), "b", mappings[-1])
            )
        )
    if not mappings:
        return edges.toDF("node", "component")
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "component", labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str):
        return xxhash64(node_col, lit(seed))

    min_hash_node = when(hash_node("a") <= hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_node.alias("component")
    )
    return candidates.groupBy("node").agg(
        min_by("component", hash_node("component")).alias("component")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the ids in ``column`` with their labels, leaving unmatched ids unchanged."""
    labels = prepare_for_skew_join(labels.toDF(column, "_label"), column)
    joined = prepare_for_skew_join(df, column).join(labels, column, "left")
    return joined.withColumn(column, coalesce("_label", column)).select(df.columns)
