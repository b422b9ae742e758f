"""Count all n-grams in a corpus and store them in sharded tables.

An n-gram is a row of word IDs. Texts are split on ASCII whitespace, with A-Z lowercased. ``END_TOKEN`` is appended
to each text and also pads the history of its first words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, inline

from viatico.llm.arrays import (
    GOLDEN_GAMMA,
    HashIndex,
    distinct_hashes,
    first_occurrences,
    hash_rows,
)
from viatico.llm.exchange import (
    BLOCK_SCHEMA,
    Exchange,
    Records,
    group_by_shard,
    concat_records,
    reduce_blocks,
    pack_records,
    take,
    unpack,
)
from viatico.llm.runtime import CheckpointStore
from viatico.llm.texts import Words, iter_text_slices
from viatico.session import get_shuffle_partitions

END_TOKEN = 0

_CACHE_BYTES = 1 << 19
_EMPTY_ARRAY = np.zeros(0, np.int64)


class Codebook:
    """Encodes the most frequent words by rank, which compresses well, and all other words as negative hashes.

    ``counts`` holds word frequencies indexed by rank, starting with ``END_TOKEN``.
    """

    def __init__(
        self,
        counts: np.ndarray = _EMPTY_ARRAY,
        frequent: np.ndarray = _EMPTY_ARRAY,
        n_texts: int = 0,
    ):
        self.counts = np.append(n_texts, counts[frequent != END_TOKEN])
        self._index = HashIndex(
            np.append(END_TOKEN, frequent[frequent != END_TOKEN]).view(np.uint64) << 1
        )

    def shorten(self, hashes: np.ndarray) -> np.ndarray:
        ranks = self._index.find(hashes.view(np.uint64) << 1)
        return np.where(ranks < 0, hashes, ranks)

    def ngrams(self, texts: pa.Array, order: int) -> tuple[Records, np.ndarray]:
        """Return the n-gram ending at each token, and the token count of each text."""
        tokens, n_tokens = concat_records(
            self._tokens(texts[rows]) for rows in iter_text_slices(texts, _CACHE_BYTES)
        )
        columns = [tokens]
        for lag in range(1, order):
            lagged_tokens = np.roll(columns[0], 1)
            columns.insert(
                0,
                (
                    lagged_tokens
                    if lag == 1
                    else np.where(columns[0] == END_TOKEN, END_TOKEN, lagged_tokens)
                ),
            )
        return columns, n_tokens

    def _tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        word_ids = self.shorten((words.hashes() | 1 << 63).view(np.int64))
        return (
            np.insert(word_ids, words.offsets[1:], END_TOKEN),
            np.diff(words.offsets) + 1,
        )


def ngram_keys(words: Records) -> np.ndarray:
    return hash_rows(words, len(words[-1]))


def history_keys(words: Records) -> np.ndarray:
    return hash_rows(words[:-1], len(words[-1]))


def _hash_to_buckets(words: np.ndarray, n_buckets: np.ndarray | int) -> np.ndarray:
    """Hash each word to a bucket in ``[0, n_buckets)``."""
    return (words.view(np.uint64) * GOLDEN_GAMMA >> 33).view(np.int64) * n_buckets >> 31


@dataclass(frozen=True)
class Layout:
    """Skew-aware partitioning of n-grams into shards.

    N-grams are partitioned by the last word of their history, which co-locates a history with its continuations.
    A hot key is salted with the preceding word, recursively; a full history that is still hot is salted with the
    predicted word. For each history length, ``hot`` holds the hot keys and the number of shards each is split across.
    """

    exchange: Exchange
    max_load: int
    hot: tuple[tuple[HashIndex, np.ndarray], ...] = ()

    @property
    def order(self) -> int:
        return len(self.hot) + 1

    def with_histories(
        self, counts: np.ndarray, words: Records, n_texts: int
    ) -> Layout:
        """Return the next order's layout, given this order's most frequent n-grams and their approximate counts."""
        start_of_text_key = ngram_keys([np.array([END_TOKEN])] * self.order)
        keys = np.append(start_of_text_key, ngram_keys(words))
        counts = np.append(n_texts, counts)
        splits = np.minimum(-(-counts // self.max_load), self.exchange.shards)
        return replace(
            self,
            hot=(
                *self.hot,
                (HashIndex(keys[splits > 1]), np.append(splits[splits > 1], 1)),
            ),
        )

    def splits(self, history: Records) -> np.ndarray:
        index, splits = self.hot[len(history) - 1]
        return splits[index.find(ngram_keys(history))]

    def shard_of(self, words: Records) -> np.ndarray:
        *history, word = words
        shard = _hash_to_buckets(history[-1] if history else word, self.exchange.shards)
        rows = np.arange(len(word))
        for length in range(1, len(history) + 1):
            splits = self.splits(
                take(history[-length:], rows if length > 1 else slice(None))
            )
            hot_indices = np.flatnonzero(splits > 1)
            rows = rows[hot_indices]
            salt = history[-length - 1] if length < len(history) else word
            shard[rows] = (
                shard[rows] + _hash_to_buckets(salt[rows], splits[hot_indices])
            ) % self.exchange.shards
        return shard

    def send(self, words: Records, *leading_columns: np.ndarray) -> pa.RecordBatch:
        """Pack n-grams into shuffle blocks by shard, with ``leading_columns`` placed before the word columns."""
        return self.exchange.send(self.shard_of(words), [*leading_columns, *words])


@dataclass(frozen=True)
class NgramCounts:
    """A table with one packed ``ngrams`` block (counts and words) per ``shard``, plus a histogram of the counts."""

    order: int
    table: DataFrame
    count_of_counts: dict[int, int]

    def threshold_for(self, max_ngrams: int) -> int:
        """Return the lowest count threshold that at most ``max_ngrams`` n-grams meet."""
        for count in sorted(self.count_of_counts, reverse=True):
            max_ngrams -= self.count_of_counts[count]
            if max_ngrams < 0:
                return count + 1
        return 1

    def most_frequent(self, max_ngrams: int) -> Records:
        """Return the counts and words of up to ``max_ngrams`` top n-grams, in descending order of count."""
        threshold = self.threshold_for(max_ngrams)
        column_names = ["count", *(f"word_{i}" for i in range(self.order))]

        def filter_frequent(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for records in read_stored_ngrams(batches):
                yield pa.record_batch(
                    take(records, records[0] >= threshold), column_names
                )

        frequent = (
            self.table.select("ngrams")
            .mapInArrow(
                filter_frequent, ", ".join(f"{name} long" for name in column_names)
            )
            .toArrow()
        )
        return [
            column.to_numpy()
            for column in frequent.sort_by(
                [(name, "descending") for name in column_names]
            ).columns
        ]


def read_stored_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
    return (unpack(block.as_py()) for batch in batches for block in batch["ngrams"])


def stored_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
    """Yield the stored counts and n-grams with the first word dropped.

    Every token ends exactly one n-gram of each order, so summing these gives the counts for the next lower order.
    """
    return ([counts, *words] for counts, _, *words in read_stored_ngrams(batches))


def count_ngrams(
    source_df: DataFrame,
    read_records: Callable[[Iterable[pa.RecordBatch]], Iterator[Records]],
    layout: Layout,
    checkpoints: CheckpointStore,
) -> NgramCounts:
    """Sum the n-gram counts that ``read_records`` extracts from the source, first per batch and then per shard."""

    def combine_and_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for counts, *words in map(_merged, read_records(batches)):
            yield layout.send(words, counts)

    def aggregate_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, blocks in group_by_shard(batches):
            records = reduce_blocks(blocks, _merged)
            records = take(records, _argsort_by_history(records[1:]))
            counts, n_ngrams = np.unique(records[0], return_counts=True)
            yield pa.record_batch(
                {
                    "shard": [shard],
                    "ngrams": [pack_records(records)],
                    "count": [counts],
                    "n": [n_ngrams],
                }
            )

    n_partitions = get_shuffle_partitions(source_df.sparkSession)
    shuffled_df = layout.exchange.gather(
        source_df.mapInArrow(combine_and_partition, BLOCK_SCHEMA),
        n_partitions,
        like_buckets=True,
    )
    schema = "shard long, ngrams binary, count array<long>, n array<long>"
    counts_df = checkpoints.save_bucketed(
        shuffled_df.mapInArrow(aggregate_shards, schema), "shard"
    )
    # Safe to collect: the distinct counts sum to at most the token count N, so there are fewer than sqrt(2N) of them.
    histogram = (
        counts_df.select(inline(arrays_zip("count", "n")))
        .groupBy("count")
        .agg(F.sum("n"))
        .toArrow()
    )
    return NgramCounts(
        layout.order,
        counts_df.select("shard", "ngrams"),
        dict(zip(*histogram.to_pydict().values())),
    )


def _merged(records: Records) -> Records:
    counts, *words = records
    rows, totals = distinct_hashes(ngram_keys(words), counts)
    return [totals, *take(words, rows)]


def _argsort_by_history(words: Records) -> np.ndarray:
    """Return indices that group n-grams by history, clustering histories by last word for better compression."""
    history_ids = first_occurrences(history_keys(words)).astype(np.uint64)
    index_bits = len(history_ids).bit_length()
    last_word = (
        np.minimum(words[-2].view(np.uint64), (1 << 64 - 2 * index_bits) - 1)
        if len(words) > 1
        else 0
    )
    sorted_keys = np.sort(
        (last_word << index_bits | history_ids) << index_bits
        | np.arange(len(history_ids), dtype=np.uint64)
    )
    return (sorted_keys & (1 << index_bits) - 1).view(np.int64)
