"""Sufficient statistics for linear models, computed for all cross-validation folds in one scan."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode


@dataclass(frozen=True)
class Moments:
    """The Gram matrix of a group's rows, with a leading intercept column of ones. Additive across groups."""

    products: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.products + other.products)

    @property
    def count(self) -> float:
        return self.products[0, 0]

    @property
    def mean(self) -> np.ndarray:
        return self.products[0, 1:] / self.count

    @property
    def scatter(self) -> np.ndarray:
        """The scatter matrix: sums of products of deviations from the mean."""
        return self.products[1:, 1:] - self.count * np.outer(self.mean, self.mean)


def group_moments(
    df: DataFrame, group_col: Column, value_cols: Sequence[Column]
) -> dict[int, Moments]:
    """Compute the moments of non-null values for each of a small, fixed number of integer groups."""
    n_dims = len(value_cols) + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            group_ids, *columns = (column.to_numpy() for column in batch.columns)
            matrix = np.column_stack([np.ones(len(batch)), *columns])
            for group_id in np.unique(group_ids).tolist():
                group_matrix = matrix[group_ids == group_id]
                sums[group_id] = (
                    sums.get(group_id, 0) + (group_matrix.T @ group_matrix).ravel()
                )
        if sums:
            yield pa.record_batch(
                {"group": list(sums), "products": list(sums.values())}
            )

    columns = [
        value.cast("double").alias(f"_{index}")
        for index, value in enumerate(value_cols)
    ]
    partial_sums = df.select(
        group_col.cast("bigint").alias("group"), *columns
    ).mapInArrow(compute_partial_sums, "group bigint, products array<double>")
    matrix_entries = partial_sums.select(
        "group", posexplode("products").alias("cell", "product")
    )
    moments = {}
    for group_id, flat_index, total in (
        matrix_entries.groupBy("group", "cell").agg(F.sum("product")).collect()
    ):
        moments.setdefault(group_id, Moments(np.zeros((n_dims, n_dims)))).products.flat[
            flat_index
        ] = total
    return moments
