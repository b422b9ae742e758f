"""Approximate matching of benchmark passages in documents, using the q-gram lemma and banded alignment.

An edit changes at most q of a passage's q-grams and shifts its alignment by at most one diagonal. So if a passage
of m characters occurs with at most k edits, at least m + 1 - q (k + 1) of its q-grams occur within k + 1 adjacent
diagonals (Jokinen and Ukkonen, 1991). As in SWIFT (Rasmussen, Stoye and Myers, 2006), an item's q-grams are indexed
once, and those it shares with a text are counted in overlapping bands of diagonals, over a sliding window on the
item. Only passages that reach this threshold in a band are aligned there. The filter has no false negatives.

Matching only scans the documents. The benchmark is broadcast in blocks of bounded size, with one scan per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from viatico.llm.arrays import (
    changes,
    lengths_to_offsets,
    lengths_to_run_ids,
    ragged_range,
    runs,
    window_hashes,
)
from viatico.llm.corpus import Corpus, text_or_empty
from viatico.llm.exchange import Records, concat_records, take
from viatico.llm.phrases import PhraseIndex
from viatico.llm.runtime import broadcast
from viatico.llm.texts import (
    SPACE,
    build_character_table,
    to_code_points,
    to_list_array,
    get_list_offsets,
    split_batches,
)
from viatico.storage.scratch import ScratchFolder

# Each broadcast block of the benchmark holds about PASSAGES_PER_BLOCK * passage_chars characters.
PASSAGES_PER_BLOCK = 30_000

_SLICE_BYTES = 1 << 20
_HIT_BATCH_SIZE = 1 << 20
_CANDIDATE_BATCH_SIZE = 1 << 18
_BAND_BATCH_SIZE = 1 << 12
_PASSAGES_PER_CHUNK = 1 << 10


@dataclass(frozen=True)
class MatchRule:
    """Criteria for deciding whether a document contains a benchmark item.

    Texts are lowercased, and each run of non-alphanumeric characters is collapsed to one space. A passage is any
    ``passage_chars`` consecutive characters of an item, and the item matches if any passage occurs with at most
    ``edit_percent`` percent edits. A shorter item is a single passage, with edits capped so that one q-gram stays
    intact. An item shorter than ``min_chars`` must match exactly and on word boundaries; in scripts without spaces,
    such as Chinese, a word may begin anywhere. An item without letters or digits is empty and matches nothing.
    """

    passage_chars: int = 80
    edit_percent: int = 10
    q: int = 8
    min_chars: int = 30

    def __post_init__(self):
        if (
            not 1 <= self.q <= self.min_chars <= self.passage_chars <= 10_000
            or self.edit_percent < 0
        ):
            raise ValueError(
                "needs 1 <= q <= min_chars <= passage_chars <= 10000 and edit_percent >= 0"
            )
        if (
            self.edit_budget(self.passage_chars)
            < self.passage_chars * self.edit_percent // 100
        ):
            raise ValueError(
                "so many edits can spoil every q-gram of a passage; choose a smaller q"
            )

    def edit_budget(self, length: np.ndarray | int) -> np.ndarray:
        return np.minimum(length * self.edit_percent // 100, length // self.q - 1)


class _NormalizedTexts(NamedTuple):
    """Concatenated code points of the normalized texts, with the position of each in the original texts."""

    points: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray
    given_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, is_alphanumeric: np.ndarray) -> _NormalizedTexts:
        code_points, offsets = to_code_points(pc.utf8_lower(texts))
        in_word = is_alphanumeric[code_points]
        after_word = np.append(False, in_word)
        after_word[offsets] = False
        origins = np.flatnonzero(in_word | after_word[:-1])
        return cls(
            np.where(in_word, code_points, SPACE)[origins],
            np.searchsorted(origins, offsets),
            origins,
            offsets,
        )

    def given_span(
        self, doc: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> Records:
        """Map spans of ``points`` to start and end offsets in their original texts."""
        doc_offset = self.given_offsets[doc]
        return [
            self.origins[start] - doc_offset,
            self.origins[end - 1] + 1 - doc_offset,
        ]


def _slice_by_size(
    sizes: np.ndarray, target_size: int, overlap: int = 0
) -> list[slice]:
    """Return row slices whose sizes sum to about ``target_size``, each extended by ``overlap`` rows."""
    offsets = lengths_to_offsets(sizes)
    boundaries = np.unique(
        np.append(
            np.searchsorted(offsets, np.arange(0, offsets[-1], target_size)), len(sizes)
        )
    )
    return [
        slice(start, stop + overlap)
        for start, stop in zip(boundaries[:-1], boundaries[1:])
    ]


def _select_best_matches(matches: Records) -> Records:
    """Return the earliest match with the fewest edits for each (text, passage) pair, sorted by that pair."""
    matches = take(matches, np.lexsort(matches[::-1]))
    return take(matches, changes(*matches[:2]))


class PassageIndex:
    """Concatenated item chunks, their passages, and an inverted index from q-gram hash to chunk positions."""

    def __init__(self, chunks: pa.Table, rule: MatchRule):
        self.rule = rule
        self.item_ids = chunks["item_id"].combine_chunks()
        point_lists = chunks["points"].combine_chunks()
        starts = chunks["starts"].combine_chunks()
        self.points = point_lists.flatten().to_numpy()
        offsets = get_list_offsets(point_lists)
        chunk_sizes = np.diff(offsets)
        passage_lengths = np.minimum(chunk_sizes, rule.passage_chars)
        self.budgets = rule.edit_budget(passage_lengths)
        self.piece = lengths_to_run_ids(np.diff(get_list_offsets(starts)))
        self.starts = offsets[self.piece] + starts.flatten().to_numpy()
        self.ends = self.starts + passage_lengths[self.piece]
        # A band is two stripes wide, so the diagonals of any alignment within the edit budget fit in one band.
        self.stripe = max(int(rule.edit_budget(rule.passage_chars)), 1)

        self._needed = np.repeat(
            (passage_lengths + 1 - rule.q * (self.budgets + 1)).astype(np.int16),
            chunk_sizes,
        )
        chunk_positions = ragged_range(offsets[:-1], chunk_sizes - rule.q + 1)
        self._bits = min(len(chunk_positions).bit_length() + 4, 23)
        slots = self._slots(self.points)[chunk_positions]
        self._place = chunk_positions[np.argsort(slots, kind="stable")].astype(np.int32)
        self._sizes = np.bincount(slots, minlength=1 << self._bits).astype(np.int32)
        self._firsts = lengths_to_offsets(self._sizes).astype(np.int32)

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        """Hash each q-gram to a slot. Collisions only increase hit counts, so they cause no false negatives."""
        return (
            window_hashes(code_points.astype(np.uint8), self.rule.q) >> 64 - self._bits
        ).view(np.int64)

    def candidates(self, code_points: np.ndarray) -> Iterator[Records]:
        """Yield bounded batches of (passage, first diagonal) for each band where a passage has enough q-gram hits.

        A diagonal is a position in the text minus the aligned position in the chunks.
        """
        slots = self._slots(code_points)
        text_positions = np.flatnonzero(self._sizes[slots])
        slots = slots[text_positions]
        for hit_slice in _slice_by_size(
            self._sizes[slots],
            _HIT_BATCH_SIZE,
            self.rule.passage_chars + 2 * self.stripe,
        ):
            ranges = self._dense_ranges(text_positions[hit_slice], slots[hit_slice])
            for range_slice in _slice_by_size(ranges[1], _CANDIDATE_BATCH_SIZE):
                first, count, diagonal = take(ranges, range_slice)
                yield [ragged_range(first, count), np.repeat(diagonal, count)]

    def _dense_ranges(self, text_positions: np.ndarray, slots: np.ndarray) -> Records:
        """Return (first passage, count, first diagonal) for each range of passages with enough hits in a band."""
        sizes = self._sizes[slots]
        chunk_positions = self._place[ragged_range(self._firsts[slots], sizes)]
        hits = (
            np.repeat(text_positions, sizes) - chunk_positions
        ) // self.stripe << 32 | chunk_positions
        # Hits are packed as ``band << 32 | position``. Each counts in both bands that overlap its stripe.
        hits = np.sort(np.concatenate([hits, hits - (1 << 32)]))
        # A passage has n hits if it covers both hit i and hit i + n - 1 in the same band.
        nth_hit = np.arange(len(hits)) + self._needed[hits & 0xFFFFFFFF] - 1
        distance = hits.take(nth_hit, mode="clip") - hits
        dense = np.flatnonzero(
            (distance <= self.rule.passage_chars - self.rule.q) & (nth_hit < len(hits))
        )
        band = hits[dense] >> 32
        position = hits[dense] & 0xFFFFFFFF
        first = np.searchsorted(self.ends, position + distance[dense] + self.rule.q)
        stop = np.searchsorted(self.starts, position, "right")
        first = np.where(changes(band), first, np.maximum(first, np.roll(stop, 1)))
        return take([first, stop - first, band * self.stripe], first < stop)

    def align(self, texts: _NormalizedTexts, bands: Records) -> Records:
        """Return the banded edit distance of each chunk span, with the start and end of its match in the texts.

        Each band consists of a text index, its first diagonal, and the start and end of the chunk span.
        """
        slices = (
            slice(i, i + _BAND_BATCH_SIZE)
            for i in range(0, max(len(bands[0]), 1), _BAND_BATCH_SIZE)
        )
        return concat_records(
            self._align_part(texts, take(bands, band_slice)) for band_slice in slices
        )

    def _align_part(self, texts: _NormalizedTexts, bands: Records) -> Records:
        """Align one batch of bands. Each dynamic programming cell stores ``edits * width + start_diagonal``."""
        doc, diagonal, starts, ends = bands
        width = 2 * self.stripe
        lengths = ends - starts
        origin = diagonal + starts
        n_rows = lengths.max(initial=0)
        text_positions = origin + np.arange(n_rows + width)[:, None]
        in_bounds = (text_positions >= texts.offsets[doc]) & (
            text_positions < texts.offsets[doc + 1]
        )
        text = np.where(
            in_bounds, texts.points.view(np.int32).take(text_positions, mode="clip"), -1
        )
        cells = np.repeat(np.arange(width, dtype=np.int32)[:, None], len(doc), axis=1)
        last_row = np.zeros_like(cells)
        shifts = [1 << bit for bit in range((width - 1).bit_length())]
        for row in range(n_rows):
            is_mismatch = text[row : row + width] != self.points.take(
                starts + row, mode="clip"
            )
            prev_cells = cells
            cells = cells + np.int32(width) * is_mismatch
            np.minimum(cells[:-1], prev_cells[1:] + width, out=cells[:-1])
            for shift in shifts:
                np.minimum(
                    cells[shift:], cells[:-shift] + shift * width, out=cells[shift:]
                )
            finished = np.flatnonzero(lengths == row + 1)
            last_row[:, finished] = cells[:, finished]
        edits, start_diagonal = np.divmod(last_row.min(axis=0).astype(np.int64), width)
        start = np.maximum(origin + start_diagonal, texts.offsets[doc])
        return [
            edits,
            start,
            np.minimum(
                origin + last_row.argmin(axis=0) + lengths, texts.offsets[doc + 1]
            ),
        ]

    def _verified(
        self, texts: _NormalizedTexts, passage: np.ndarray, diagonal: np.ndarray
    ) -> Records:
        """Return (text, passage, edits, start, end) for the candidates that are within their edit budget."""
        # Align the overlap of nearby passages first, since its edit distance is a lower bound for all of them.
        chunk = self.piece[passage]
        starts = self.starts[passage]
        ends = self.ends[passage]
        run_start, run_length = runs(
            diagonal, chunk, starts // max(self.rule.passage_chars // 2, 1)
        )
        # The texts are concatenated, so a band is aligned against every text that it overlaps.
        min_pos = np.maximum(diagonal[run_start] + starts[run_start], 0)
        max_pos = (
            np.minimum(
                diagonal[run_start]
                + ends[run_start + run_length - 1]
                + 2 * self.stripe,
                len(texts.points),
            )
            - 1
        )
        first_doc, last_doc = (
            np.searchsorted(texts.offsets, pos, "right") - 1
            for pos in (min_pos, max_pos)
        )
        n_docs = np.maximum(last_doc - first_doc + 1, 0)
        doc = ragged_range(first_doc, n_docs)
        run_start = np.repeat(run_start, n_docs)
        run_length = np.repeat(run_length, n_docs)
        overlap_edits, *_ = self.align(
            texts,
            [
                doc,
                diagonal[run_start],
                starts[run_start + run_length - 1],
                ends[run_start],
            ],
        )
        doc, run_start, run_length = take(
            [doc, run_start, run_length],
            overlap_edits <= self.budgets[chunk[run_start]],
        )

        doc = np.repeat(doc, run_length)
        rows = ragged_range(run_start, run_length)
        matches = [
            doc,
            passage[rows],
            *self.align(texts, [doc, *take([diagonal, starts, ends], rows)]),
        ]
        return take(matches, matches[2] <= self.budgets[chunk[rows]])

    def search(self, texts: _NormalizedTexts) -> Records:
        """Return (text, chunk, matched passage count, minimum edits, start, end) per matching text and chunk."""
        matches = [np.zeros(0, np.int64)] * 5
        for candidates in self.candidates(texts.points):
            matches = _select_best_matches(
                concat_records([matches, self._verified(texts, *candidates)])
            )
        doc, passage, edits, start, end = matches
        run_start, run_length = runs(doc, self.piece[passage])
        edits = np.minimum.reduceat(edits, run_start)
        start = np.minimum.reduceat(start, run_start)
        return [
            doc[run_start],
            self.piece[passage[run_start]],
            run_length,
            edits,
            start,
            np.maximum.reduceat(end, run_start),
        ]


class ShortItemIndex:
    """Exact-match index for items that are too short to allow edits. Each item is one chunk and one passage."""

    def __init__(self, chunks: pa.Table):
        self.item_ids = chunks["item_id"].combine_chunks()
        point_lists = chunks["points"].combine_chunks()
        self._phrases = PhraseIndex(
            point_lists.flatten().to_numpy(), get_list_offsets(point_lists)
        )

    def search(self, texts: _NormalizedTexts) -> Records:
        """Return exact matches with the same columns as ``PassageIndex.search``."""
        doc, chunk, start, end = self._phrases.search(texts.points, texts.offsets)
        return [doc, chunk, np.ones_like(doc), np.zeros_like(doc), start, end]


def _build_indexes(
    chunks: pa.Table, rule: MatchRule
) -> tuple[PassageIndex, ShortItemIndex]:
    is_short = pc.less(pc.list_value_length(chunks["points"]), rule.min_chars)
    return PassageIndex(chunks.filter(pc.invert(is_short)), rule), ShortItemIndex(
        chunks.filter(is_short)
    )


def _chunk_benchmark_items(
    benchmark: DataFrame, rule: MatchRule, is_alphanumeric: np.ndarray
) -> DataFrame:
    """Split the normalized items into numbered chunks of bounded size, overlapping so each passage fits in one."""

    def split_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SLICE_BYTES):
            code_points, offsets, *_ = _NormalizedTexts.of(
                batch["text"], is_alphanumeric
            )
            lengths = np.diff(offsets) - (
                np.append(0, code_points)[offsets[1:]] == SPACE
            )
            last_start = np.maximum(lengths - rule.passage_chars, 0)
            n_chunks = np.where(lengths > 0, 1 + last_start // _PASSAGES_PER_CHUNK, 0)
            item = lengths_to_run_ids(n_chunks)
            chunk_starts = _PASSAGES_PER_CHUNK * ragged_range(0, n_chunks)
            sizes = np.minimum(
                lengths[item] - chunk_starts,
                _PASSAGES_PER_CHUNK + rule.passage_chars - 1,
            )
            point_lists = to_list_array(
                lengths_to_offsets(sizes),
                code_points[ragged_range(offsets[item] + chunk_starts, sizes)].astype(
                    np.int32
                ),
            )
            yield pa.record_batch(
                {"item_id": batch["item_id"].take(item), "points": point_lists}
            )

    items = benchmark.select(
        col("item_id").cast("long").alias("item_id"), text_or_empty().alias("text")
    )
    chunks = items.mapInArrow(split_items, "item_id long, points array<int>").distinct()
    return chunks.withColumn("piece", monotonically_increasing_id())


def _with_passage_starts(chunks: DataFrame, rule: MatchRule) -> DataFrame:
    """Add the sorted passage ``starts`` to each chunk, deduplicating passages that repeat within an item."""
    last_start = greatest(size("points") - rule.passage_chars, lit(0))
    passages = chunks.withColumn("start", explode(sequence(lit(0), last_start)))
    grouped = passages.groupBy(
        "item_id", F.slice("points", col("start") + 1, rule.passage_chars)
    )
    deduplicated = grouped.agg(F.min(struct("piece", "start")).alias("first")).select(
        "first.*"
    )
    return chunks.join(
        deduplicated.groupBy("piece").agg(
            sort_array(collect_list("start")).alias("starts")
        ),
        "piece",
    )


def _match_benchmark_items(
    corpus: Corpus, benchmark: DataFrame, rule: MatchRule, block_passages: int
) -> DataFrame:
    """Return one row per document ``key`` and matching ``item_id``."""
    scratch = ScratchFolder(corpus.spark)
    is_alphanumeric = build_character_table(pc.utf8_is_alnum)
    chunks = scratch.save(
        _with_passage_starts(
            scratch.save(_chunk_benchmark_items(benchmark, rule, is_alphanumeric)), rule
        )
    )
    n_chars = chunks.agg(F.sum(size("points"))).first()[0] or 0
    n_blocks = max(math.ceil(n_chars / (block_passages * rule.passage_chars)), 1)
    column_names = ["key", "item_id", "n_passages", "edits", "start", "end"]

    def match_block(block_id: int) -> DataFrame:
        block_chunks = chunks.filter(
            pmod(xxhash64("item_id", "points"), lit(n_blocks)) == block_id
        )
        broadcast_indexes = broadcast(
            corpus.spark,
            (_build_indexes(block_chunks.toArrow(), rule), is_alphanumeric),
        )

        def scan_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            indexes, char_table = broadcast_indexes.value
            for batch in split_batches(batches, _SLICE_BYTES):
                normalized = _NormalizedTexts.of(batch["text"], char_table)
                for index in indexes:
                    doc, chunk, n_passages, edits, start, end = index.search(normalized)
                    ids = [batch["key"].take(doc), index.item_ids.take(chunk)]
                    yield pa.record_batch(
                        [
                            *ids,
                            n_passages,
                            edits,
                            *normalized.given_span(doc, start, end),
                        ],
                        column_names,
                    )

        texts = corpus.distinct.select("key", "text")
        matches = scratch.save(
            texts.mapInArrow(
                scan_partition, ", ".join(f"{name} long" for name in column_names)
            )
        )
        broadcast_indexes.destroy()
        return matches

    matches = reduce(lambda acc, df: acc.union(df), map(match_block, range(n_blocks)))
    return matches.groupBy("key", "item_id").agg(
        F.sum("n_passages").alias("n_passages"),
        F.min("edits").alias("edits"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_passages: int = PASSAGES_PER_BLOCK,
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``leaks``: the benchmark items (``item_id``, ``text``) it contains.

    Each leak has the ``item_id``, the number of matched passages (``n_passages``), their minimum ``edits``, and the
    ``start`` and ``end``, as zero-based code point offsets, of the span covering each passage's best match. Ties go
    to the earliest match. Null texts are treated as empty, and items with the same id, including null, as one item.
    Duplicate rows produce duplicate results, other columns are ignored, and an empty benchmark produces no leaks.
    """
    corpus = Corpus(docs)
    leak = struct("item_id", "n_passages", "edits", "start", "end")
    leaks = (
        _match_benchmark_items(corpus, benchmark, rule, block_passages)
        .groupBy("key")
        .agg(collect_list(leak).alias("leaks"))
    )
    return corpus.per_row(leaks).withColumn(
        "leaks", sort_array(coalesce("leaks", array()))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return the rows for which ``find_leaks`` reports no leaks, preserving all columns."""
    corpus = Corpus(docs)
    contaminated = _match_benchmark_items(
        corpus, benchmark, rule, PASSAGES_PER_BLOCK
    ).select("key")
    return corpus.rows.join(contaminated, "key", "left_anti").select("row.*")
