"""Exact substring deduplication across documents, using a distributed suffix sort.

A byte is removed if it lies in a window of ``min_length`` bytes that also occurs in a document with a smaller id.

The suffix array is built in shards. Each suffix is partitioned by its anchor (a minimizer: the smallest hash of any
short substring in its first window), so suffixes with equal windows always land in the same shard. Adjacent suffixes
usually share an anchor and are shuffled as one text segment, which costs a few bytes per suffix rather than a whole
window. Each shard sorts its suffixes with ``suffix_sort`` and keeps equal ones only in the earliest document.

Two measures prevent skew from very common passages. Duplicate segments are marked map-side before the shuffle, and
the windows of hot anchors, detected by sampling, are partitioned by their own hashes instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    octet_length,
    sort_array,
    when,
)

from viatico.llm.arrays import (
    HashIndex,
    changes,
    argsort_hashes,
    hash_rows,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    ragged_range,
    runs,
    window_hashes,
)
from viatico.llm.corpus import Corpus
from viatico.llm.exchange import (
    BLOCK_SCHEMA,
    Exchange,
    group_by_shard,
    concat_records,
    take,
    unpack_in_chunks,
)
from viatico.llm.runtime import BATCH_BYTES, CheckpointStore, broadcast
from viatico.llm.suffix_sort import Suffixes
from viatico.llm.texts import (
    to_binary_array,
    to_list_array,
    get_list_offsets,
    split_batches,
    is_utf8_start_byte,
    to_utf8_bytes,
)
from viatico.session import get_shuffle_partitions

WINDOWS_PER_SHARD = 1_500_000

# These settings only affect shard balance. The result does not depend on which anchors are treated as hot.
_SAMPLE_FRACTION = 0.02
_MAX_HOT_ANCHORS = 1 << 18

_CACHE_BYTES = 1 << 16
_SHUFFLE_BATCH_BYTES = 1 << 21
_SENTINEL_DOC_ID = np.iinfo(np.int64).max


class Segments(NamedTuple):
    """Byte ranges of documents. ``lost`` flags a known duplicate, whose text is zeroed to save space."""

    doc_id: np.ndarray
    key_xor_id: np.ndarray
    start: np.ndarray
    length: np.ndarray
    lost: np.ndarray
    text: np.ndarray

    def take(self, rows: np.ndarray) -> Segments:
        return Segments(*take(self, rows))

    def spans(
        self, rows: np.ndarray, offset: np.ndarray | int, length: np.ndarray
    ) -> pa.RecordBatch:
        """Return subranges of the selected segments as a document key and a packed span, ``start << 32 | end``."""
        start = self.start[rows] + offset
        return pa.record_batch(
            {
                "key": self.key_xor_id[rows] ^ self.doc_id[rows],
                "span": start << 32 | start + length,
            }
        )


@dataclass(frozen=True)
class _Segmenter:
    """Splits texts into runs of consecutive windows that share an anchor."""

    window: int
    anchor: int

    @classmethod
    def sized_for(cls, n_bytes: int, window_size: int) -> _Segmenter:
        """Scale anchor length with corpus size: shorter anchors yield fewer segments but repeat more by chance."""
        target_length = max(round(math.log2(n_bytes + 1)) - 16, 8)
        return cls(window_size, min(target_length, math.ceil(window_size * 2 / 3)))

    @property
    def reach(self) -> int:
        """The maximum number of windows that can contain one occurrence of an anchor."""
        return self.window - self.anchor + 1

    def runs(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return the start position, window count and anchor of each run."""
        chunk_starts = range(0, max(len(data), 1), _CACHE_BYTES)
        return concat_records(
            self._runs_from(chunk_start, data, offsets) for chunk_start in chunk_starts
        )

    def _runs_from(
        self, chunk_start: int, data: np.ndarray, offsets: np.ndarray
    ) -> list[np.ndarray]:
        anchors = window_hashes(
            data[chunk_start : chunk_start + _CACHE_BYTES + self.window - 1],
            self.anchor,
        )
        n_covered = 1
        while n_covered < self.reach:
            step = min(n_covered, self.reach - n_covered)
            anchors = np.minimum(anchors[:-step], anchors[step:])
            n_covered = n_covered + step
        local_offsets = (
            offsets[
                slice(
                    *np.searchsorted(
                        offsets, [chunk_start, chunk_start + len(anchors) + self.window]
                    )
                )
            ]
            - chunk_start
        )
        boundaries = np.concatenate([local_offsets, local_offsets - self.window + 1])
        is_run_start = changes(anchors)
        is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(anchors))]] = True
        starts = np.flatnonzero(is_run_start)
        ends = np.append(starts[1:], len(anchors))[: len(starts)]
        is_within_doc = (
            chunk_start + starts + self.window
            <= offsets[np.searchsorted(offsets, chunk_start + starts, "right")]
        )
        # Periodic text has the same anchor throughout, so split long runs into parts of at most ``reach`` windows.
        n_parts = np.where(is_within_doc, -((starts - ends) // self.reach), 0)
        run_ids = lengths_to_run_ids(n_parts)
        starts = starts[run_ids] + self.reach * ragged_range(0, n_parts)
        return [
            chunk_start + starts,
            np.minimum(ends[run_ids] - starts, self.reach),
            mix64(anchors[starts]),
        ]

    def texts(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return byte ranges of ``data`` as matrix rows, zero-padded to a multiple of eight bytes."""
        width = (self.reach + self.window + 6) // 8 * 8
        rows = sliding_window_view(
            np.concatenate([data, np.zeros(width, np.uint8)]), width
        )[starts]
        masks = np.tri(width + 1, width, -1, np.uint8)
        chunk_size = _CACHE_BYTES // width + 1
        for row in range(0, len(rows), chunk_size):
            rows[row : row + chunk_size] *= masks[lengths[row : row + chunk_size]]
        return rows


def find_duplicate_spans(
    corpus: Corpus, min_length: int, shard_windows: int = WINDOWS_PER_SHARD
) -> DataFrame:
    """Return the unmerged byte ranges to remove, as a document ``key`` and a ``span``, ``start << 32 | end``."""
    if min_length < 1:
        raise ValueError("min_length must be positive")
    exchange = Exchange.sized_for(corpus.n_bytes, shard_windows)
    segmenter = _Segmenter.sized_for(corpus.n_bytes, min_length)
    texts = corpus.distinct.select(
        "key", coalesce("doc_id", lit(_SENTINEL_DOC_ID)).alias("doc_id"), "text"
    )
    hot_anchors = broadcast(
        corpus.spark, _find_hot_anchors(texts, segmenter, shard_windows // 8)
    )

    def partition_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            yield from _partition_segments(
                batch, segmenter, hot_anchors.value, exchange
            )

    def find_shard_duplicates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, blocks in group_by_shard(batches):
            retained = []
            for chunk in unpack_in_chunks(blocks, 3 * shard_windows // segmenter.reach):
                segments = _mark_duplicate_segments(
                    Segments(*concat_records([*retained, chunk]))
                )
                duplicate_rows = np.flatnonzero(segments.lost)
                yield segments.spans(duplicate_rows, 0, segments.length[duplicate_rows])
                retained = [segments.take(np.flatnonzero(segments.lost == 0))]
            yield _find_duplicate_windows(retained[0], min_length)

    shards = exchange.gather(
        texts.mapInArrow(partition_batches, BLOCK_SCHEMA),
        get_shuffle_partitions(corpus.spark),
    )
    return CheckpointStore(corpus.spark).save(
        shards.mapInArrow(find_shard_duplicates, "key long, span long")
    )


def _find_hot_anchors(
    texts: DataFrame, segmenter: _Segmenter, min_windows: int
) -> HashIndex:
    def extract_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            _, n_windows, anchors = segmenter.runs(*to_utf8_bytes(batch["text"]))
            yield pa.record_batch({"anchor": anchors.view(np.int64), "n": n_windows})

    sampled = (
        texts.select("text")
        .sample(_SAMPLE_FRACTION, seed=0)
        .mapInArrow(extract_anchors, "anchor long, n long")
    )
    totals = (
        sampled.groupBy("anchor")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") > min_windows * _SAMPLE_FRACTION)
    )
    top_anchors = totals.orderBy(desc("n")).limit(_MAX_HOT_ANCHORS).toArrow()
    return HashIndex(top_anchors["anchor"].to_numpy().view(np.uint64))


def _partition_segments(
    batch: pa.RecordBatch,
    segmenter: _Segmenter,
    hot_anchors: HashIndex,
    exchange: Exchange,
) -> Iterator[pa.RecordBatch]:
    """Split a batch into segments and yield them as shuffle blocks keyed by shard."""
    data, offsets = to_utf8_bytes(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    keys = batch["key"].to_numpy()

    def build_segments(starts: np.ndarray, n_windows: np.ndarray) -> Segments:
        doc_idx = np.searchsorted(offsets, starts, "right") - 1
        lengths = n_windows + segmenter.window - 1
        locations = (
            doc_ids[doc_idx],
            (keys ^ doc_ids)[doc_idx],
            starts - offsets[doc_idx],
            lengths,
        )
        return _mark_duplicate_segments(
            Segments(
                *locations,
                np.zeros_like(starts),
                segmenter.texts(data, starts, lengths),
            )
        )

    def emit_blocks(
        segments: Segments, hashes: np.ndarray, mask: np.ndarray | bool = True
    ) -> Iterator[pa.RecordBatch]:
        # Known duplicates need no further comparison, so they can go to any shard.
        shard_ids = exchange.shard_of(
            np.where(segments.lost, mix64(segments.doc_id + segments.start), hashes)
        )
        # Packing copies the segments, which are several times larger than the text, so pack a few shards at a time.
        group_ids = (
            shard_ids
            * (segments.text.nbytes // _SHUFFLE_BATCH_BYTES + 1)
            // exchange.shards
        )
        for group_id in np.unique(group_ids):
            rows = np.flatnonzero((group_ids == group_id) & mask)
            yield exchange.send(shard_ids[rows], segments.take(rows))

    starts, n_windows, anchors = segmenter.runs(data, offsets)
    segments = build_segments(starts, n_windows)
    needs_split = (hot_anchors.find(anchors) >= 0) & (segments.lost == 0)
    yield from emit_blocks(segments, anchors, ~needs_split)
    del segments

    positions = ragged_range(starts[needs_split], n_windows[needs_split])
    chunk_size = max(len(starts), 1)
    for chunk_start in range(0, len(positions), chunk_size):
        window_starts = positions[chunk_start : chunk_start + chunk_size]
        windows = build_segments(window_starts, np.ones_like(window_starts))
        yield from emit_blocks(windows, _compute_fingerprints(windows))


def _compute_fingerprints(segments: Segments) -> np.ndarray:
    words = segments.text.view(np.uint64)
    weights = mix64(np.arange(words.shape[1])) | 1
    return mix64(hash_rows([words @ weights, segments.length], len(words)))


def _mark_duplicate_segments(segments: Segments) -> Segments:
    """Mark, in place, segments identical to one from an earlier document. One comparison covers all their windows."""
    unmarked_rows = np.flatnonzero(segments.lost == 0)
    rows = unmarked_rows[
        _duplicate_candidate_mask(
            _compute_fingerprints(segments)[unmarked_rows],
            segments.doc_id[unmarked_rows],
        )
    ]
    duplicate_rows = rows[
        _duplicate_suffix_mask(
            segments, rows, np.zeros_like(rows), segments.length[rows]
        )
    ]
    segments.lost[duplicate_rows], segments.text[duplicate_rows] = 1, 0
    return segments


def _find_duplicate_windows(segments: Segments, window_size: int) -> pa.RecordBatch:
    """Return the spans of consecutive windows that also occur in an earlier document within these segments."""
    n_windows = segments.length - window_size + 1
    width = segments.text.shape[1]
    window_offsets = lengths_to_offsets(n_windows)
    fingerprints = np.empty(window_offsets[-1], np.uint64)
    chunk_size = _CACHE_BYTES // width + 1
    for row in range(0, len(n_windows), chunk_size):
        counts = n_windows[row : row + chunk_size]
        chunk = slice(window_offsets[row], window_offsets[row + len(counts)])
        hashes = window_hashes(
            segments.text[row : row + chunk_size].ravel(), window_size
        )
        fingerprints[chunk] = hashes[
            ragged_range(np.arange(len(counts)) * width, counts)
        ]
    candidates = _duplicate_candidate_mask(
        fingerprints, np.repeat(segments.doc_id, n_windows)
    )
    del fingerprints
    rows = np.searchsorted(window_offsets, candidates, "right") - 1
    columns = candidates - window_offsets[rows]
    rows, columns = take(
        [rows, columns],
        _duplicate_suffix_mask(
            segments, rows, columns, np.full(len(rows), window_size)
        ),
    )
    starts, lengths = runs(rows, columns - np.arange(len(columns)))
    return segments.spans(rows[starts], columns[starts], lengths + window_size - 1)


def _duplicate_candidate_mask(
    fingerprints: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Return the sorted indices of suffixes sharing a fingerprint with another document. Only these need sorting."""
    order = argsort_hashes(fingerprints)
    is_group_start = changes(fingerprints[order])
    is_repeated = ~(
        is_group_start & np.append(is_group_start[1:], True)[: len(is_group_start)]
    )
    order = order[is_repeated]
    is_group_start = is_group_start[is_repeated]
    group_ids = np.cumsum(is_group_start) - 1
    has_multiple_docs = np.zeros(len(order), bool)
    has_multiple_docs[group_ids[changes(doc_ids[order]) & ~is_group_start]] = True
    return np.sort(order[has_multiple_docs[group_ids]])


def _duplicate_suffix_mask(
    segments: Segments, rows: np.ndarray, columns: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sort the given suffixes and flag those equal to one from an earlier document. ``rows`` must be ascending."""
    is_new_row = changes(rows)
    ranks = Suffixes(
        segments.text[rows[is_new_row]], np.cumsum(is_new_row) - 1, columns, lengths
    ).ranks()
    min_doc_ids = np.full(len(rows), _SENTINEL_DOC_ID)
    np.minimum.at(min_doc_ids, ranks, segments.doc_id[rows])
    return segments.doc_id[rows] > min_doc_ids[ranks]


def _cut(
    df: DataFrame, duplicate_spans: DataFrame, whole_characters: bool
) -> DataFrame:
    """Add a ``cut`` struct column with the remaining bytes (``kept``) and the merged removed ranges (``spans``)."""

    @arrow_udf("kept binary, spans array<struct<start: long, end: long>>")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        data, offsets = to_utf8_bytes(texts)
        doc_idx = lengths_to_run_ids(np.diff(get_list_offsets(spans)))
        packed = spans.flatten().to_numpy()
        starts = offsets[doc_idx] + (packed >> 32)
        ends = offsets[doc_idx] + (packed & 0xFFFFFFFF)
        if whole_characters:
            is_continuation = np.append(~is_utf8_start_byte(data), False)
            while is_continuation[starts].any() or is_continuation[ends].any():
                starts = starts - is_continuation[starts]
                ends = ends + is_continuation[ends]
        is_new_span = changes(doc_idx)
        is_new_span[1:] |= starts[1:] > np.maximum.accumulate(ends)[:-1]
        doc_idx = doc_idx[is_new_span]
        starts = starts[is_new_span]
        ends = np.maximum.reduceat(ends, np.flatnonzero(is_new_span))

        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        span_offsets = np.searchsorted(doc_idx, np.arange(len(offsets)))
        kept_bytes = to_binary_array(
            data[keep_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
        )
        merged_spans = pa.StructArray.from_arrays(
            [starts - offsets[doc_idx], ends - offsets[doc_idx]], ["start", "end"]
        )
        return pa.StructArray.from_arrays(
            [kept_bytes, to_list_array(span_offsets, merged_spans)], ["kept", "spans"]
        )

    spans_by_key = duplicate_spans.groupBy("key").agg(
        sort_array(collect_list("span")).alias("spans")
    )
    return df.join(spans_by_key, "key", "left").withColumn(
        "cut", remove_spans("text", "spans")
    )


def cut_repeats(
    docs: DataFrame, min_length: int = 50, shard_windows: int = WINDOWS_PER_SHARD
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, remaining UTF-8 bytes (``kept``) and removed ``spans``.

    Spans are maximal and end-exclusive. Windows never cross documents and are matched against the original input,
    not the deduplicated text. A null text is treated as empty. Rows with equal ids are not deduplicated against each
    other, and null ids sort last. Duplicate rows produce duplicate results, other columns are ignored, and empty
    input produces empty output.
    """
    corpus = Corpus(docs)
    deduped = _cut(
        corpus.rows,
        find_duplicate_spans(corpus, min_length, shard_windows),
        whole_characters=False,
    )
    return deduped.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        "cut.kept",
        "cut.spans",
    )


def remove_repeats(
    docs: DataFrame, min_length: int = 50, shard_windows: int = WINDOWS_PER_SHARD
) -> DataFrame:
    """Remove the spans found by ``cut_repeats`` from ``text``, preserving all rows and columns.

    A character is removed entirely if any of its bytes is. A null text stays null, and a text may become empty.
    """
    corpus = Corpus(docs)
    # Replace the text in the row struct with a not-null flag to avoid shuffling the text twice.
    df = corpus.rows.withColumn(
        "row", col("row").withField("text", col("row.text").isNotNull())
    )
    text = when(col("row.text"), col("cut.kept").cast("string"))
    deduped = _cut(
        df,
        find_duplicate_spans(corpus, min_length, shard_windows),
        whole_characters=True,
    )
    return deduped.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
