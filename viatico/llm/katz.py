"""A Katz backoff language model (Katz, 1987) over all n-grams of a corpus.

    P(w | h) = d(c(h w)) c(h w) / c(h)                     if h w was seen
               weight(h) P(w | h without its first word)   otherwise

``d`` is the Good-Turing discount for counts up to five, and ``weight(h)`` is the backoff weight that normalizes P.
The mass discounted from the unigrams goes to a single unknown word. A history with no discounted counts would leave
no mass for backoff, so its total is incremented by one. No n-grams are pruned.

Each order is stored as a Parquet table bucketed by shard. Scoring runs the recursion as a data flow: each token is
routed to the shard of its n-gram and, if the n-gram is unseen, picks up the backoff weight and continues with a
shorter history. The tables are never shuffled. Each order's most frequent n-grams are also broadcast, up to a fixed
limit, to avoid skewed shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, inline, lit, octet_length, sequence

from viatico.llm.arrays import HashIndex, lengths_to_offsets, lengths_to_run_ids, runs
from viatico.llm.corpus import Corpus, text_or_empty
from viatico.llm.exchange import (
    BLOCK_SCHEMA,
    Exchange,
    Records,
    unwrap_blocks,
    pack_records,
    wrap_blocks,
    sender_salt,
    sum_by_key,
    take,
    unpack,
    unpack_in_chunks,
)
from viatico.llm.ngram_counts import (
    END_TOKEN,
    Codebook,
    NgramCounts,
    Layout,
    count_ngrams,
    history_keys,
    ngram_keys,
    read_stored_ngrams,
    stored_suffixes,
)
from viatico.llm.runtime import BATCH_BYTES, CheckpointStore, broadcast
from viatico.llm.texts import to_list_array, split_batches
from viatico.operators.columns import union_by_name
from viatico.schemas import INTEGER, REAL, struct_of
from viatico.session import get_shuffle_partitions

MAX_DISCOUNTED_COUNT = 5
SHARD_TEXT_BYTES = 5 << 20
BROADCAST_NGRAMS = 1 << 18

_CHUNK_RECORDS = 400_000

# Expected occurrences, in the sample used to plan shard layouts, of a history that just exceeds one shard's load limit.
_SIGHTINGS = 1000

_LEVEL_SCHEMA = """shard long, ngrams binary, histories binary,
    frequent array<struct<key: long, count: long, history: long, total: double>>,
    split array<struct<history: long, count: long, freed: double, lower_mass: double>>"""
_SUMS_SCHEMA = struct_of(
    key=INTEGER, n_tokens=INTEGER, n_known=INTEGER, base_score=REAL, score=REAL
)


def good_turing_discounts(
    count_of_counts: dict[int, int], max_count: int = MAX_DISCOUNTED_COUNT
) -> np.ndarray:
    """Return Katz's discount for counts 0 to ``max_count + 1``, or 1 where there is no estimate between 0 and 1."""
    n = [count_of_counts.get(count, 0) for count in range(max_count + 2)]
    discounts = np.ones(max_count + 2)
    if n[1] > (max_count + 1) * n[max_count + 1]:
        correction = (max_count + 1) * n[max_count + 1] / n[1]
        for count in range(1, max_count + 1):
            discount = (
                ((count + 1) * n[count + 1] / (count * n[count]) - correction)
                / (1 - correction)
                if n[count]
                else 1
            )
            discounts[count] = discount if 0 < discount < 1 else 1
    return discounts


def _apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * discounts[np.minimum(counts, len(discounts) - 1)]


def _compute_backoff_weights(
    counts: np.ndarray, leftover_counts: np.ndarray, lower_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each history's total count and backoff weight.

    ``leftover_counts`` is the amount removed by discounting, and ``lower_mass`` is the total lower-order probability
    of the history's observed continuations.
    """
    pseudocounts = (leftover_counts == 0).astype(float)
    totals = counts + pseudocounts
    return totals, (leftover_counts + pseudocounts) / totals / (1 - lower_mass)


@dataclass(frozen=True)
class _LevelSummary:
    """Broadcast data for one order: its frequent n-grams and the histories split across multiple shards.

    Each array ends with a sentinel entry, which a lookup miss (index -1) selects.
    """

    discounts: np.ndarray
    frequent: HashIndex
    counts: np.ndarray
    probabilities: np.ndarray
    split: HashIndex
    totals: np.ndarray
    weights: np.ndarray

    def look_up(self, words: Records) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and probability of each frequent n-gram, and zeros for all others."""
        indices = self.frequent.find(ngram_keys(words))
        return self.counts[indices], self.probabilities[indices]

    def lacks(self, words: Records) -> np.ndarray:
        return self.frequent.find(ngram_keys(words)) < 0


class _ShardIndex:
    """Lookup index over one shard's row of an order's table. The index is empty if the shard has no row."""

    def __init__(self, rows: pa.Table, summary: _LevelSummary, order: int):
        empty = np.zeros(0, np.int64)
        counts, *words = (
            unpack(rows["ngrams"][0].as_py()) if len(rows) else [empty] * (order + 1)
        )
        run_starts, totals, weights = (
            unpack(rows["histories"][0].as_py()) if len(rows) else [empty] * 3
        )
        histories = history_keys(take(words, run_starts))
        split_indices = summary.split.find(histories)
        totals = np.repeat(
            np.where(split_indices < 0, totals, summary.totals[split_indices]),
            np.diff(run_starts, append=len(counts)),
        )
        self._summary = summary
        self._ngrams = HashIndex(ngram_keys(words))
        self._counts = np.append(counts, 0)
        self._probabilities = np.append(
            _apply_discounts(counts, summary.discounts) / totals, 0.0
        )
        self._history_keys = histories
        self._weights = np.append(weights.view(float), 1.0)

    def look_up(self, words: Records) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's count, and its probability if seen or its history's backoff weight otherwise."""
        indices = self._ngrams.find(ngram_keys(words))
        factors = self._probabilities[indices]
        unseen = np.flatnonzero(indices < 0)
        if len(unseen):
            keys = history_keys(take(words, unseen))
            local_indices = self._histories.find(keys)
            split_indices = self._summary.split.find(keys)
            factors[unseen] = np.where(
                split_indices < 0,
                self._weights[local_indices],
                self._summary.weights[split_indices],
            )
        return self._counts[indices], factors

    @cached_property
    def _histories(self) -> HashIndex:
        return HashIndex(self._history_keys)


@dataclass(frozen=True)
class NgramLevel:
    """The n-grams of one order, stored in a ``table`` with the ``ngrams`` and ``histories`` of each ``shard``."""

    order: int
    layout: Layout
    table: DataFrame
    summary: Broadcast

    def answer(
        self,
        requests: DataFrame,
        handler: Callable[[_ShardIndex, Records], pa.Table],
        n_replicas: int = 1,
    ) -> DataFrame:
        """Route request blocks to their shards and return the response blocks produced by ``handler``.

        Requests are salted across ``n_replicas`` replicas of each shard. Wrapped blocks pass through unchanged.
        """
        summary, order = self.summary, self.order

        def process_shard(rows: pa.Table, blocks: pa.Table) -> pa.Table:
            if not len(blocks):
                return pa.table({})
            if blocks["shard"][0].as_py() < 0:
                return blocks.select(["shard", "block"])
            shard = _ShardIndex(rows, summary.value, order)
            chunks = unpack_in_chunks(
                (block.as_py() for block in blocks["block"]), _CHUNK_RECORDS
            )
            return pa.concat_tables(handler(shard, chunk) for chunk in chunks)

        table = self.table
        routed = self.layout.exchange.deliver(requests)
        keys = ["shard"]
        if n_replicas > 1:
            table = table.withColumn(
                "copy", explode(sequence(lit(0), lit(n_replicas - 1)))
            )
            routed = routed.withColumn("copy", sender_salt(n_replicas))
            keys = ["shard", "copy"]
        return (
            table.groupBy(keys)
            .cogroup(routed.groupBy(keys))
            .applyInArrow(process_shard, BLOCK_SCHEMA)
        )


@dataclass(frozen=True)
class KatzModel:
    codebook: Broadcast
    levels: list[NgramLevel]
    n_tokens: int
    n_distinct: int
    capacity_bytes: int


def train_katz(
    docs: DataFrame,
    checkpoints: CheckpointStore,
    order: int = 3,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    broadcast_ngrams: int = BROADCAST_NGRAMS,
) -> KatzModel:
    """Train on the full ``text`` of every row, including duplicates, and save the tables in ``checkpoints``.

    A null text is treated as empty and yields a single end token. With empty input, every token is unknown and has
    probability 1. ``shard_text_bytes`` and ``broadcast_ngrams`` affect only the execution plan, not the model. The
    texts are tokenized twice, for the unigrams and for the highest order. Intermediate orders are aggregated from
    the highest.
    """
    if order < 1:
        raise ValueError("order must be positive")
    spark = docs.sparkSession
    texts = docs.select(text_or_empty().alias("text"))
    n_texts, n_bytes = docs.agg(
        F.count("*"), coalesce(F.sum(octet_length("text")), lit(0))
    ).first()
    # Assuming about six bytes per word, limit a single history to a fifth of a shard.
    layout = Layout(
        Exchange.sized_for(n_bytes + n_texts, shard_text_bytes),
        max(shard_text_bytes // 30, 1),
    )

    with CheckpointStore(spark) as temp_checkpoints:
        hashed_counts = count_ngrams(
            texts,
            _make_ngram_reader(broadcast(spark, Codebook()), 1),
            layout,
            temp_checkpoints,
        )
        frequent = hashed_counts.most_frequent(4 * broadcast_ngrams)
        codebook = broadcast(spark, Codebook(*frequent, n_texts))

        def recode_unigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
            return (
                [counts, codebook.value.shorten(words)]
                for counts, words in read_stored_ngrams(batches)
            )

        unigrams = count_ngrams(
            hashed_counts.table, recode_unigrams, layout, temp_checkpoints
        )
        unigram_level = _build_level(
            unigrams, None, layout, broadcast_ngrams, checkpoints
        )

    def build_levels(
        source: DataFrame, reader: Callable, layouts: list[Layout]
    ) -> list[NgramLevel]:
        if len(layouts) == 1:
            return [unigram_level]
        with CheckpointStore(spark) as temp_checkpoints:
            counts = count_ngrams(source, reader, layouts[-1], temp_checkpoints)
            lower_levels = build_levels(counts.table, stored_suffixes, layouts[:-1])
            return [
                *lower_levels,
                _build_level(
                    counts, lower_levels[-1], layouts[-1], broadcast_ngrams, checkpoints
                ),
            ]

    levels = build_levels(
        texts,
        _make_ngram_reader(codebook, order),
        _plan_layouts(docs, codebook, layout, order, broadcast_ngrams),
    )
    n_tokens = sum(count * n for count, n in unigrams.count_of_counts.items())
    n_distinct = sum(unigrams.count_of_counts.values())
    return KatzModel(
        codebook,
        levels,
        n_tokens,
        n_distinct,
        layout.exchange.shards * shard_text_bytes,
    )


def _plan_layouts(
    docs: DataFrame,
    codebook: Broadcast,
    lowest: Layout,
    order: int,
    max_hot_histories: int,
) -> list[Layout]:
    """Plan a shard layout for each order.

    Hot multi-word histories are detected by sampling, which does not affect counts or scores.
    """
    word_counts = codebook.value.counts
    stride = max(lowest.max_load // _SIGHTINGS, 1)
    n_texts = word_counts[END_TOKEN]
    sample = docs.sample(1 / stride, seed=0).select(text_or_empty().alias("text"))
    layouts = [
        lowest,
        lowest.with_histories(word_counts, [np.arange(len(word_counts))], n_texts),
    ]
    for length in range(2, order):
        with CheckpointStore(docs.sparkSession) as temp_checkpoints:
            sample_counts = count_ngrams(
                sample,
                _make_ngram_reader(codebook, length),
                layouts[-1],
                temp_checkpoints,
            )
            counts, *words = sample_counts.most_frequent(max_hot_histories)
        layouts.append(layouts[-1].with_histories(counts * stride, words, n_texts))
    return layouts[:order]


def _make_ngram_reader(
    codebook: Broadcast, order: int
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[Records]]:
    def read_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
        for batch in split_batches(batches, BATCH_BYTES):
            words, _ = codebook.value.ngrams(batch["text"], order)
            yield [np.ones_like(words[0]), *words]

    return read_ngrams


def _build_level(
    counts: NgramCounts,
    lower_level: NgramLevel | None,
    layout: Layout,
    broadcast_ngrams: int,
    checkpoints: CheckpointStore,
) -> NgramLevel:
    """Discount the counts of one order and compute its backoff weights."""
    discounts = good_turing_discounts(counts.count_of_counts)
    threshold = counts.threshold_for(broadcast_ngrams)
    lower_summary = lower_level and lower_level.summary

    def compute_shard_weights(rows: pa.Table, responses: pa.Table) -> pa.Table:
        raw_counts, *words = unpack(rows["ngrams"][0].as_py())
        keys = history_keys(words)
        run_starts, n_continuations = runs(keys)
        lower_mass = np.zeros(len(run_starts))
        if lower_summary:
            lower_mass += np.add.reduceat(
                lower_summary.value.look_up(words[1:])[1], run_starts
            )
        for history_ids, mass in unpack_in_chunks(
            responses["block"].to_pylist(), _CHUNK_RECORDS
        ):
            lower_mass += np.bincount(
                history_ids & 0xFFFFFFFF, mass.view(float), len(run_starts)
            )
        sums = [
            np.add.reduceat(raw_counts, run_starts),
            np.add.reduceat(
                raw_counts - _apply_discounts(raw_counts, discounts), run_starts
            ),
            lower_mass,
        ]
        totals, weights = _compute_backoff_weights(*sums)

        is_split = (
            layout.splits(take(words[:-1], run_starts)) > 1
            if lower_summary
            else np.ones(1, bool)
        )
        frequent_indices = np.flatnonzero(raw_counts >= threshold)
        frequent = [
            ngram_keys(take(words, frequent_indices)),
            raw_counts[frequent_indices],
            keys[frequent_indices],
            np.repeat(totals, n_continuations)[frequent_indices],
        ]
        return pa.table(
            {
                "shard": rows["shard"],
                "ngrams": rows["ngrams"],
                "histories": [
                    pack_records([run_starts, totals.astype(np.int64), weights])
                ],
                "frequent": _to_single_list_array(
                    frequent, ["key", "count", "history", "total"]
                ),
                "split": _to_single_list_array(
                    take([keys[run_starts], *sums], is_split),
                    ["history", "count", "freed", "lower_mass"],
                ),
            }
        )

    responses = (
        _lower_order_mass(counts, lower_level)
        if lower_level
        else counts.table.toDF("shard", "block").limit(0)
    )
    weighted = (
        counts.table.groupBy("shard")
        .cogroup(responses.groupBy("shard"))
        .applyInArrow(compute_shard_weights, _LEVEL_SCHEMA)
    )
    table = checkpoints.save_bucketed(weighted, "shard")

    split_sums = (
        table.select(inline("split"))
        .groupBy("history")
        .sum("count", "freed", "lower_mass")
    )
    histories, *sums = _collect_records(split_sums)
    split_histories = HashIndex(histories.view(np.uint64))
    totals, weights = (
        np.append(values, 1.0) for values in _compute_backoff_weights(*sums)
    )
    keys, raw_counts, histories, local_totals = _collect_records(
        table.select(inline("frequent"))
    )
    keys, split_indices = keys.view(np.uint64), split_histories.find(
        histories.view(np.uint64)
    )
    probabilities = _apply_discounts(raw_counts, discounts) / np.where(
        split_indices < 0, local_totals, totals[split_indices]
    )
    frequent = HashIndex(keys), np.append(raw_counts, 0), np.append(probabilities, 0.0)
    summary = broadcast(
        table.sparkSession,
        _LevelSummary(discounts, *frequent, split_histories, totals, weights),
    )
    return NgramLevel(
        layout.order, layout, table.select("shard", "ngrams", "histories"), summary
    )


def _to_single_list_array(columns: Records, names: list[str]) -> pa.Array:
    signed = [
        column.view(np.int64) if column.dtype == np.uint64 else column
        for column in columns
    ]
    return to_list_array(
        np.array([0, len(signed[0])]), pa.StructArray.from_arrays(signed, names)
    )


def _collect_records(rows: DataFrame) -> Records:
    return [column.to_numpy() for column in rows.toArrow().columns]


def _lower_order_mass(counts: NgramCounts, lower_level: NgramLevel) -> DataFrame:
    """Return blocks with the lower-order probability mass of each history's continuations, excluding broadcast ones."""
    layout = lower_level.layout
    summary = lower_level.summary

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, (_, *words) in zip(
                batch["shard"].to_pylist(), read_stored_ngrams([batch])
            ):
                history_ids = shard << 32 | lengths_to_run_ids(
                    runs(history_keys(words))[1]
                )
                misses = np.flatnonzero(summary.value.lacks(words[1:]))
                yield layout.send(take(words[1:], misses), history_ids[misses])

    def sum_probabilities(shard: _ShardIndex, requests: Records) -> pa.Table:
        history_ids, *words = requests
        run_starts, _ = runs(history_ids)
        mass = np.add.reduceat(shard.look_up(words)[1], run_starts)
        return pa.Table.from_batches(
            [
                layout.exchange.send(
                    history_ids[run_starts] >> 32, [history_ids[run_starts], mass]
                )
            ]
        )

    return layout.exchange.deliver(
        lower_level.answer(
            counts.table.mapInArrow(build_requests, BLOCK_SCHEMA), sum_probabilities
        )
    )


def score_texts(docs: DataFrame, model: KatzModel, smoothing: float = 0.1) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` and ``score``, the log10 probability of its text.

    ``base_score`` is a baseline from a unigram model with ``smoothing`` added to every count and to one unknown
    word. A null text is treated as empty. Duplicate rows produce duplicate results, other columns are ignored, and
    empty input produces empty output.
    """
    corpus = Corpus(docs)
    unigram_level = model.levels[0]
    highest_level = model.levels[-1]
    smoothed_total = model.n_tokens + smoothing * (model.n_distinct + 1)
    scorer = _Scorer(
        model.codebook,
        highest_level.layout,
        highest_level.summary,
        smoothing,
        smoothed_total,
    )
    # The shards were sized for the training data, so replicate them to spread the load of a much larger corpus.
    texts = corpus.distinct.select("key", "text")
    n_replicas = corpus.n_bytes // model.capacity_bytes
    with CheckpointStore(corpus.spark) as checkpoints:
        requests, responses = texts.mapInArrow(scorer.start, BLOCK_SCHEMA), []
        for level in reversed(model.levels):
            responses.append(
                checkpoints.save(level.answer(requests, scorer.back_off, n_replicas))
            )
            requests = responses[-1].filter("shard >= 0")
        unwrapped = checkpoints.save(unwrap_blocks(responses[0]))
        rare_word_sums = checkpoints.save(
            unigram_level.answer(
                unwrapped.filter("shard >= 0"), scorer.settle_rare_words, n_replicas
            )
        )
        partial_sums = union_by_name([*responses, unwrapped, rare_word_sums]).filter(
            "shard IS NULL"
        )
        totals = sum_by_key(
            partial_sums,
            _read_blocks,
            _SUMS_SCHEMA,
            corpus.n_rows,
            get_shuffle_partitions(corpus.spark),
        )
        return corpus.per_row(CheckpointStore(corpus.spark).save(totals))


@dataclass(frozen=True)
class _Scorer:
    """Executor-side scoring functions that emit lookup requests (text key and n-gram) and partial sums (null shard)."""

    codebook: Broadcast
    layout: Layout
    frequent_ngrams: Broadcast
    smoothing: float
    mass: float

    def start(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit the initial lookup request for every token whose n-gram is not broadcast.

        Partial sums computed from the broadcasts, and count requests for rare words, are emitted as wrapped blocks.
        """
        codebook = self.codebook.value
        summary = self.frequent_ngrams.value
        scores = np.append(np.log10(summary.probabilities[:-1]), 0.0)
        base_scores = np.append(self._base_score(codebook.counts), 0.0)
        is_known = np.append(codebook.counts > 0, False)
        for batch in split_batches(batches, BATCH_BYTES):
            words, n_tokens = codebook.ngrams(batch["text"], self.layout.order)
            keys = batch["key"].to_numpy()
            sum_per_text = partial(
                np.add.reduceat, indices=lengths_to_offsets(n_tokens)[:-1]
            )
            ngram_indices = summary.frequent.find(ngram_keys(words))
            word_ranks = np.maximum(words[-1], -1)
            metrics = {
                "n_known": sum_per_text(is_known[word_ranks]),
                "base_score": sum_per_text(base_scores[word_ranks]),
            }
            yield wrap_blocks(
                _build_sums_batch(
                    keys,
                    n_tokens=n_tokens,
                    **metrics,
                    score=sum_per_text(scores[ngram_indices]),
                )
            )

            keys = np.repeat(keys, n_tokens)
            rare_indices = np.flatnonzero(word_ranks < 0)
            misses = np.flatnonzero(ngram_indices < 0)
            yield wrap_blocks(
                self.layout.send([words[-1][rare_indices]], keys[rare_indices])
            )
            keys, *words = take([keys, *words], misses)
            yield self.layout.send(words, keys)

    def back_off(self, shard: _ShardIndex, requests: Records) -> pa.Table:
        """Run one backoff step: score seen n-grams; for unseen ones, apply the weight and request a shorter history."""
        keys, *words = requests
        counts, factors = shard.look_up(words)
        unseen = np.flatnonzero(counts == 0)
        backoff_requests = (
            [self.layout.send(take(words[1:], unseen), keys[unseen])]
            if len(words) > 1
            else []
        )
        return pa.Table.from_batches(
            [_build_sums_batch(keys, score=np.log10(factors)), *backoff_requests]
        )

    def settle_rare_words(self, shard: _ShardIndex, requests: Records) -> pa.Table:
        counts, _ = shard.look_up(requests[1:])
        return pa.Table.from_batches(
            [
                _build_sums_batch(
                    requests[0],
                    n_known=np.sign(counts),
                    base_score=self._base_score(counts),
                )
            ]
        )

    def _base_score(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + self.smoothing) / self.mass)


def _build_sums_batch(keys: np.ndarray, **metrics: np.ndarray) -> pa.RecordBatch:
    """Build a block with one ``_SUMS_SCHEMA`` record per run of equal keys. Omitted metrics default to zero."""
    run_starts, _ = runs(keys)
    sums = [
        (
            np.add.reduceat(metrics[name], run_starts)
            if name in metrics
            else 0 * run_starts
        )
        for name in _SUMS_SCHEMA.names[1:]
    ]
    return pa.record_batch(
        {
            "shard": pa.nulls(1, pa.int64()),
            "block": [pack_records([keys[run_starts], *sums])],
        }
    )


def _read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
    return (unpack(block.as_py()) for batch in batches for block in batch["block"])
