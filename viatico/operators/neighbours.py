"""Exact k-nearest-neighbour search for low-dimensional points.

Space is partitioned into cells with roughly equal point counts. A search within each point's own cell gives
an upper bound on the distance to its true neighbours, and the point is then replicated only to the cells
within that radius. Spark shuffles by cell; within a cell, NumPy runs the same search over k-d tree leaves.
"""

from __future__ import annotations

import sys
from collections import deque
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
)

from viatico.operators.joins import join_same_key
from viatico.operators.ranking import top_per_group
from viatico.session import get_shuffle_partitions
from viatico.storage.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POINTS_PER_CELL = 200_000
_POINTS_PER_LEAF = 64
_SAMPLES_PER_CELL = 32
# Caps the size of the sample and of the k-d tree built from it. Beyond this limit, cells hold more points.
_MAX_CELLS = 50_000


def nearest_neighbours(
    points: DataFrame, key: str, coordinate_cols: Sequence[str], k: int
) -> DataFrame:
    """Return the ``k`` nearest other points per string ``key``: 1-based rank ``place``, ``neighbour``, ``distance``.

    Keys must be unique and coordinates finite. The distance is Euclidean.
    """
    vectors = points.select(
        col(key).alias("key"), array(*coordinate_cols).cast("array<double>").alias("at")
    )
    # Among points with identical coordinates, k + 1 are enough to supply the neighbours of any point.
    representatives = materialize(top_per_group(vectors, ["at"], ["key"], k + 1))
    nearest = top_per_group(
        _find_candidates(representatives.drop("place"), k),
        ["key"],
        ["distance", "neighbour"],
        k,
    )
    neighbours = nearest.unionByName(
        _duplicate_point_neighbours(vectors, representatives, k)
    )
    return neighbours.select(col("key").alias(key), "place", "neighbour", "distance")


def _duplicate_point_neighbours(
    vectors: DataFrame, representatives: DataFrame, k: int
) -> DataFrame:
    """Pair each point beyond the first k + 1 at the same coordinates with the first k, at distance zero."""
    duplicates = representatives.join(
        representatives.filter(col("place") > k).select("at"), "at", "left_semi"
    )
    keys_by_location = materialize(
        duplicates.groupBy("at").agg(sort_array(collect_list("key")).alias("keys"))
    )
    remaining = join_same_key(vectors, keys_by_location, "at").filter(
        col("key") > col("keys")[k]
    )
    pairs = remaining.select(
        "key", posexplode(F.slice("keys", 1, k)).alias("index", "neighbour")
    )
    return pairs.select(
        "key",
        "neighbour",
        lit(0.0).alias("distance"),
        (col("index") + 1).alias("place"),
    )


def _find_candidates(points: DataFrame, k: int) -> DataFrame:
    """Return a superset of each point's ``k`` nearest neighbours, with at most ``k`` from each cell searched."""
    tree = _partition_into_cells(points)

    @arrow_udf("bigint")
    def assign_cell(coords: pa.Array) -> pa.Array:
        return pa.array(tree.locate(_coordinate_matrix(pa.table({"at": coords}))))

    def route_queries(cell: pa.Table) -> pa.Table:
        coords = _coordinate_matrix(cell)
        radii = _knn_distance_bound(coords, k)
        query_idx, target_cells = tree.within(coords, radii)
        is_local = target_cells == cell["cell"][0].as_py()
        query_cols = {name: cell[name].take(query_idx) for name in ("key", "at")}
        return pa.table(
            {
                **query_cols,
                "reach": radii[query_idx],
                "cell": target_cells,
                "is_home": is_local,
            }
        )

    def search_cell(queries: pa.Table) -> pa.Table:
        queries = queries.sort_by([("is_home", "descending"), ("key", "ascending")])
        n_local = int(queries["is_home"].to_numpy().sum())
        query_idx, match_idx, distances = _local_knn(
            _coordinate_matrix(queries), queries["reach"].to_numpy(), n_local, k
        )
        keys = queries["key"]
        return pa.table(
            {
                "key": keys.take(query_idx),
                "neighbour": keys.take(match_idx),
                "distance": distances,
            }
        )

    query_schema = (
        "key string, at array<double>, reach double, cell bigint, is_home boolean"
    )
    queries = (
        points.withColumn("cell", assign_cell("at"))
        .groupBy("cell")
        .applyInArrow(route_queries, query_schema)
    )
    return queries.groupBy("cell").applyInArrow(
        search_cell, "key string, neighbour string, distance double"
    )


def _partition_into_cells(points: DataFrame) -> _KDTree:
    """Build the k-d tree of cells from a bounded sample. The sample affects load balancing, not the result."""
    n_points = max(points.count(), 1)
    n_cells = min(
        max(n_points // POINTS_PER_CELL, get_shuffle_partitions(points.sparkSession)),
        _MAX_CELLS,
    )
    sample = (
        points.select("at")
        .sample(min(n_cells * _SAMPLES_PER_CELL / n_points, 1.0), seed=0)
        .toArrow()
    )
    return _KDTree(
        _coordinate_matrix(sample) if len(sample) else np.empty((0, 1)),
        _SAMPLES_PER_CELL,
    )


def _coordinate_matrix(table: pa.Table) -> np.ndarray:
    return table["at"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _knn_distance_bound(coords: np.ndarray, k: int) -> np.ndarray:
    """Return an upper bound on each point's k-NN distance: the distance to the k-th neighbour in its own leaf."""
    bounds = np.full(len(coords), np.inf)
    for indices in _indices_by_value(
        _KDTree(coords, _POINTS_PER_LEAF).locate(coords)
    ).values():
        if len(indices) > k:
            bounds[indices] = np.sort(
                _pairwise_distances(coords[indices], coords[indices]), axis=1
            )[:, k]
    return bounds


def _local_knn(
    coords: np.ndarray, radii: np.ndarray, n_local: int, k: int
) -> list[np.ndarray]:
    """Find each point's ``k`` nearest neighbours within its radius, among the first ``n_local`` points.

    Returns parallel arrays of query indices, neighbour indices and distances.
    """
    tree = _KDTree(coords[:n_local], _POINTS_PER_LEAF)
    indices_by_leaf = _indices_by_value(tree.locate(coords[:n_local]))
    query_idx, target_leaves = tree.within(coords, radii)
    matches = []
    for leaf, pair_idx in _indices_by_value(target_leaves).items():
        queries = query_idx[pair_idx]
        candidates = indices_by_leaf[leaf]
        distance_matrix = _pairwise_distances(coords[queries], coords[candidates])
        row, column = np.nonzero(
            (distance_matrix <= radii[queries, None]) & (queries[:, None] != candidates)
        )
        matches.append((queries[row], candidates[column], distance_matrix[row, column]))
    query_idx, match_idx, distances = map(np.concatenate, zip(*matches))
    order = np.lexsort((match_idx, distances, query_idx))
    nearest = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return [query_idx[nearest], match_idx[nearest], distances[nearest]]


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(((left[:, None] - right) ** 2).sum(axis=2))


def _indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values, kind="stable")
    unique_values, starts = np.unique(values[order], return_index=True)
    return dict(zip(unique_values, np.split(order, starts[1:])))


class _KDTree:
    """A k-d tree covering all of space, split until each leaf holds at most ``size`` of the given points."""

    def __init__(self, points: np.ndarray, size: int):
        unbounded = np.full(points.shape[1], np.inf)
        queue = deque([(points, -unbounded, unbounded)])
        nodes = []
        while queue:
            node_points, low, high = queue.popleft()
            axis, threshold = (
                _find_balanced_split(node_points)
                if len(node_points) > size
                else (0, -np.inf)
            )
            is_below = node_points[:, axis] < threshold
            left_child = len(nodes) + len(queue) + 1 if is_below.any() else 0
            nodes.append((low, high, axis, threshold, left_child))
            if left_child:
                axis_mask = np.arange(len(low)) == axis
                queue.append(
                    (node_points[is_below], low, np.where(axis_mask, threshold, high))
                )
                queue.append(
                    (node_points[~is_below], np.where(axis_mask, threshold, low), high)
                )
        self._low, self._high, self._axis, self._cut, self._lower_half = map(
            np.array, zip(*nodes)
        )

    def locate(self, coords: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        nodes = np.zeros(len(coords), dtype=np.int64)
        while len(active := np.flatnonzero(self._lower_half[nodes])):
            parents = nodes[active]
            nodes[active] = self._lower_half[parents] + (
                coords[active, self._axis[parents]] >= self._cut[parents]
            )
        return nodes

    def within(self, coords: np.ndarray, radii: np.ndarray) -> list[np.ndarray]:
        """Return parallel arrays of point and leaf indices, pairing each point with every leaf within its radius."""
        point_idx = np.arange(len(coords))
        nodes = np.zeros(len(coords), dtype=np.int64)
        pairs = []
        while len(point_idx):
            offsets = coords[point_idx] - np.clip(
                coords[point_idx], self._low[nodes], self._high[nodes]
            )
            in_range = np.sqrt((offsets**2).sum(axis=1)) <= radii[point_idx]
            point_idx, nodes, left_child = (
                point_idx[in_range],
                nodes[in_range],
                self._lower_half[nodes[in_range]],
            )
            is_leaf = left_child == 0
            pairs.append((point_idx[is_leaf], nodes[is_leaf]))
            point_idx = np.repeat(point_idx[~is_leaf], 2)
            nodes = (left_child[~is_leaf, None] + [0, 1]).ravel()
        return list(map(np.concatenate, zip(*pairs)))


def _find_balanced_split(points: np.ndarray) -> tuple[int, float]:
    """Return the axis and threshold of a median split, using the widest axis that ties do not unbalance."""
    sorted_coords = np.sort(points, axis=0)
    median = sorted_coords[len(points) // 2]
    thresholds = np.stack([median, np.nextafter(median, np.inf)])
    n_below = (points[:, None] < thresholds).sum(axis=0)
    smaller_side = np.minimum(n_below, len(points) - n_below)
    spread = sorted_coords[-1 - len(points) // 10] - sorted_coords[len(points) // 10]
    axis = np.where(
        smaller_side.max(axis=0) >= smaller_side.max() / 2, spread, -1
    ).argmax()
    return axis, thresholds[smaller_side[:, axis].argmax(), axis]
