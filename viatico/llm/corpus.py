"""Spark helpers shared by the corpus operators: text normalization, row keys and common column expressions."""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    transform,
    translate,
    xxhash64,
)


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    With a plain alias, Spark may inline the expression into a lambda and re-evaluate it for each element.
    """
    return transform(array(value), func)[0]


class Corpus:
    """A table of ``doc_id`` and ``text``, with a 64-bit ``key`` that identifies each pair.

    The key is used to join shuffled results back to their rows. If ids are unique and non-null, it is the id
    itself, which compresses well. Otherwise it is a hash of the id and text.
    """

    def __init__(self, docs: DataFrame):
        self.spark = docs.sparkSession
        doc_id = col("doc_id").cast("long")
        self.n_rows, n_distinct_ids = docs.agg(
            count("*"), count_distinct(doc_id)
        ).first()
        self._has_unique_ids = n_distinct_ids == self.n_rows
        key = (
            doc_id
            if self._has_unique_ids
            else xxhash64(doc_id, doc_id.isNull(), text_or_empty())
        )
        self.rows = docs.select(
            key.alias("key"),
            doc_id.alias("doc_id"),
            text_or_empty().alias("text"),
            struct("*").alias("row"),
        )

    @property
    def distinct(self) -> DataFrame:
        """The ``rows`` deduplicated by key."""
        return self.rows if self._has_unique_ids else self.rows.dropDuplicates(["key"])

    @cached_property
    def n_bytes(self) -> int:
        return self.rows.agg(F.sum(octet_length("row.text"))).first()[0] or 0

    def per_row(self, results: DataFrame) -> DataFrame:
        """Left join ``results`` on ``key``, returning every row's ``doc_id`` with its result, or nulls if unmatched."""
        return (
            self.rows.select("key", "doc_id").join(results, "key", "left").drop("key")
        )
