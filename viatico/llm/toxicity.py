"""Toxic span tagging and document scoring with a conditional random field (CRF).

``train_tagger`` trains on texts with labelled toxic spans. When only document-level labels are available,
``derive_span_labels`` first infers span labels from them. The tagger uses only the text: a token is a
lower-cased run of letters and digits, and its features are the token itself and its prefixes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    expr,
    size,
    struct,
    transform,
    xxhash64,
)

from viatico.llm.arrays import (
    LOW_BYTE_MASKS,
    HashIndex,
    changes,
    distinct_hashes,
    hash_rows,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    ragged_range,
    runs,
)
from viatico.llm.corpus import text_or_empty
from viatico.llm.crf import ChainCrf, Features
from viatico.llm.exchange import concat_records
from viatico.llm.runtime import CheckpointStore, broadcast
from viatico.llm.texts import (
    SPACE,
    Words,
    build_character_table,
    to_code_points,
    to_list_array,
    get_list_offsets,
    split_batches,
    iter_text_slices,
)

PREFIX_LENGTHS = range(3, 8)

_SLICE_BYTES = 1 << 18
_COUNT_BATCH_BYTES = 1 << 22
_SPAN_SCHEMA = "start: long, end: long"


class _Tokens:
    """A tokenized batch of texts. Non-ASCII characters are represented by the low bits of their code points."""

    def __init__(self, texts: pa.Array, is_alphanumeric: np.ndarray):
        code_points, self.text_offsets = to_code_points(pc.utf8_lower(texts))
        symbols = code_points.astype(np.uint8) | (code_points > 127).view(np.uint8) << 7
        self.words = Words.split(
            np.where(is_alphanumeric[code_points], symbols, SPACE), self.text_offsets
        )
        self.doc = lengths_to_run_ids(np.diff(self.words.offsets))
        self.hashes = self.words.hashes()

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield token indices and feature hashes for each feature type: the full token, then each prefix length."""
        yield np.arange(len(self.doc)), self.hashes
        heads = self.words.heads()
        for length in PREFIX_LENGTHS:
            token_idx = np.flatnonzero(self.words.lengths > length)
            yield token_idx, mix64(heads[token_idx] & LOW_BYTE_MASKS[length])

    def known(self, index: HashIndex) -> Features:
        """Return the features found in ``index``, encoded as their ids in it."""
        token_idx, feature_ids = concat_records(
            (idx, index.find(hashes)) for idx, hashes in self.features()
        )
        found = np.flatnonzero(feature_ids >= 0)
        return Features(token_idx[found], feature_ids[found], changes(self.doc))

    def within(self, spans: pa.Array) -> np.ndarray:
        """Return a boolean mask of the tokens that overlap a span of their text."""
        doc_idx = lengths_to_run_ids(np.diff(get_list_offsets(spans)))
        flat_spans = spans.flatten()
        low = self.text_offsets[doc_idx]
        high = self.text_offsets[doc_idx + 1]
        start, end = (
            np.clip(low + field.fill_null(0).to_numpy(), low, high)
            for field in flat_spans.flatten()
        )
        first = np.searchsorted(
            self.words.starts + self.words.lengths, start[start < end], "right"
        )
        in_span = np.zeros(len(self.doc), bool)
        in_span[
            ragged_range(
                first, np.searchsorted(self.words.starts, end[start < end]) - first
            )
        ] = True
        return in_span

    def spans(self, token_idx: np.ndarray) -> pa.Array:
        """Merge consecutive tokens into ``start``/``end`` spans for each text. ``token_idx`` must be sorted."""
        starts, lengths = runs(
            token_idx - np.arange(len(token_idx)), self.doc[token_idx]
        )
        first = token_idx[starts]
        last = token_idx[starts + lengths - 1]
        doc_start = self.text_offsets[self.doc[first]]
        fields = [
            self.words.starts[first] - doc_start,
            self.words.starts[last] + self.words.lengths[last] - doc_start,
        ]
        offsets = np.searchsorted(first, self.words.offsets)
        return to_list_array(
            offsets, pa.StructArray.from_arrays(fields, ["start", "end"])
        )


@dataclass(frozen=True)
class SpanTagger:
    """A trained CRF and its feature vocabulary. The model size is bounded by ``max_features``."""

    index: HashIndex
    crf: ChainCrf
    is_alphanumeric: np.ndarray

    def tag(self, texts: pa.Array, threshold: float) -> pa.Array:
        """Return each text's ``score`` (maximum token marginal) and ``spans`` with marginals >= ``threshold``."""
        tokens = _Tokens(texts, self.is_alphanumeric)
        marginals = self.crf.marginals(tokens.known(self.index))
        scores = np.zeros(len(texts))
        np.maximum.at(scores, tokens.doc, marginals)
        spans = tokens.spans(np.flatnonzero(marginals >= threshold))
        return pa.StructArray.from_arrays([scores, spans], ["score", "spans"])

    def as_column(self, spark: SparkSession, text: Column, threshold: float) -> Column:
        broadcast_tagger = broadcast(spark, self)

        @arrow_udf(f"score double, spans array<struct<{_SPAN_SCHEMA}>>")
        def tag_texts(texts: pa.Array) -> pa.Array:
            chunks = [
                texts[rows] for rows in iter_text_slices(texts, _SLICE_BYTES)
            ] or [texts]
            return pa.concat_arrays(
                [broadcast_tagger.value.tag(chunk, threshold) for chunk in chunks]
            )

        return tag_texts(text)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Return ``text`` and boolean ``toxic`` for the rows whose ``doc_id`` has consistent 0 or 1 labels.

    If there are more than ``max_labels`` such ids, take a uniform, deterministic sample. The cap lets the labels be
    broadcast, so the join does not shuffle the corpus.
    """
    mean_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("toxic").alias("toxic"))
    )
    consistent = mean_labels.filter(col("toxic").isin(0, 1)).select(
        "doc_id", (col("toxic") == 1).alias("toxic")
    )
    sample = F.broadcast(consistent.orderBy(xxhash64("doc_id")).limit(max_labels))
    return (
        docs.select("doc_id", "text")
        .join(sample, "doc_id")
        .select(text_or_empty().alias("text"), "toxic")
    )


def derive_span_labels(
    labelled: DataFrame, min_support: int = 3, max_cues: int = 200_000
) -> DataFrame:
    """Convert document-level labels (``text``, ``toxic``) into span-level labels (``text``, ``spans``).

    A cue is a feature that occurs in at least ``min_support`` toxic texts and at most a quarter as many clean ones,
    counted over the whole dataset. Each of the top ``max_cues`` is kept only if it occurs in varied contexts, which
    excludes rare words from heavily duplicated texts, and is either the top-ranked cue of several texts or has too
    much support to be due to chance. In toxic texts, tokens that have a cue are labelled toxic.
    """
    spark = labelled.sparkSession
    is_alphanumeric = build_character_table(pc.utf8_is_alnum)
    candidates = _find_candidate_cues(labelled, is_alphanumeric, min_support, max_cues)
    cues = candidates[
        _select_cues(labelled.filter("toxic"), candidates, is_alphanumeric, min_support)
    ]
    broadcast_lookups = broadcast(spark, (HashIndex(cues), is_alphanumeric))

    def add_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, char_table = broadcast_lookups.value
        for batch in split_batches(batches, _SLICE_BYTES):
            tokens = _Tokens(batch["text"], char_table)
            yield batch.append_column(
                "spans", tokens.spans(np.unique(tokens.known(index).token))
            )

    toxic_df = (
        labelled.filter("toxic")
        .select("text")
        .mapInArrow(add_spans, f"text string, spans array<struct<{_SPAN_SCHEMA}>>")
    )
    return (
        CheckpointStore(spark)
        .save(toxic_df)
        .union(labelled.filter("NOT toxic").select("text", array()))
    )


def _find_candidate_cues(
    labelled: DataFrame, is_alphanumeric: np.ndarray, min_support: int, limit: int
) -> np.ndarray:
    """Return the hashes of the features associated with the toxic label, strongest association first."""

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _COUNT_BATCH_BYTES):
            for is_toxic in (False, True):
                tokens = _Tokens(
                    batch["text"].filter(pc.equal(batch["toxic"], is_toxic)),
                    is_alphanumeric,
                )
                for token_idx, hashes in tokens.features():
                    unique_per_text = hashes[
                        distinct_hashes(hashes ^ mix64(tokens.doc[token_idx]))[0]
                    ]
                    first_idx, n_texts = distinct_hashes(unique_per_text)
                    columns = [
                        unique_per_text[first_idx].view(np.int64),
                        n_texts * is_toxic,
                        n_texts * (not is_toxic),
                    ]
                    yield pa.record_batch(columns, ["feature", "toxic", "clean"])

    counts = labelled.mapInArrow(count_features, "feature long, toxic long, clean long")
    totals = counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    associated = totals.filter(f"toxic >= {min_support} AND toxic >= 4 * clean")
    top_features = associated.orderBy(expr("(clean + 2) / toxic"), "feature").limit(
        limit
    )
    return top_features.toArrow()["feature"].to_numpy().view(np.uint64)


def _select_cues(
    toxic_df: DataFrame, cues: np.ndarray, is_alphanumeric: np.ndarray, min_support: int
) -> np.ndarray:
    """Return the indices of the candidate cues that pass the context and support filters."""
    broadcast_lookups = broadcast(
        toxic_df.sparkSession, (HashIndex(cues), is_alphanumeric)
    )

    def extract_occurrences(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index, char_table = broadcast_lookups.value
        for batch in split_batches(batches, _SLICE_BYTES):
            tokens = _Tokens(batch["text"], char_table)
            token_idx, cue_ids, is_doc_start = tokens.known(index)
            order = np.lexsort([token_idx, cue_ids, tokens.doc[token_idx]])
            first_idx = order[changes(tokens.doc[token_idx[order]], cue_ids[order])]
            token_idx = token_idx[first_idx]
            cue_ids = cue_ids[first_idx]
            prev_hashes = np.where(is_doc_start, 0, np.roll(tokens.hashes, 1))[
                token_idx
            ]
            next_hashes = np.roll(np.where(is_doc_start, 0, tokens.hashes), -1)[
                token_idx
            ]
            context_hashes = hash_rows([prev_hashes, next_hashes], len(token_idx)).view(
                np.int64
            )
            yield pa.record_batch(
                [cue_ids, context_hashes, changes(tokens.doc[token_idx])],
                ["cue", "company", "is_best"],
            )

    occurrences = toxic_df.select("text").mapInArrow(
        extract_occurrences, "cue long, company long, is_best boolean"
    )
    contexts = occurrences.groupBy("cue", "company").agg(
        count("*").alias("n"), bool_or("is_best").alias("is_best")
    )
    cue_stats = contexts.groupBy("cue").agg(
        count("*").alias("support"),
        F.sum("n").alias("n_texts"),
        count_if("is_best").alias("votes"),
    )
    has_strong_support = f"support >= {2 * min_support} AND 2 * support >= n_texts"
    selected = cue_stats.filter(
        f"support >= {min_support} AND (votes >= 2 OR {has_strong_support})"
    )
    return selected.toArrow()["cue"].to_numpy()


def train_tagger(
    annotated: DataFrame,
    max_features: int = 200_000,
    max_windows: int = 60_000,
    radius: int = 3,
    l2: float = 0.1,
    iterations: int = 80,
) -> SpanTagger:
    """Train a tagger on rows of ``text`` and toxic ``spans`` (``start`` and ``end`` in code points).

    The vocabulary is the ``max_features`` most frequent features of toxic tokens. Every token with such a feature,
    toxic or not, yields a training window of ``radius`` tokens on each side. A uniform, deterministic sample of at
    most ``max_windows`` windows is collected to the driver to fit the CRF. A tagger trained without any spans tags
    nothing as toxic.
    """
    spark = annotated.sparkSession
    is_alphanumeric = build_character_table(pc.utf8_is_alnum)
    spans = transform("spans", lambda span: struct(span["start"], span["end"])).cast(
        f"array<struct<{_SPAN_SCHEMA}>>"
    )
    annotated = annotated.select(text_or_empty().alias("text"), spans.alias("spans"))
    vocabulary = _top_toxic_features(
        annotated.filter(size("spans") > 0), is_alphanumeric, max_features
    )
    index = HashIndex(vocabulary)
    broadcast_lookups = broadcast(spark, (index, is_alphanumeric))

    def generate_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SLICE_BYTES):
            yield _build_training_windows(batch, *broadcast_lookups.value, radius)

    windows = annotated.withColumn("seed", xxhash64("text", "spans")).mapInArrow(
        generate_windows,
        "lot long, tags array<boolean>, places array<long>, features array<long>",
    )
    sample = windows.orderBy("lot").limit(max_windows).toArrow()
    tags, positions, feature_ids = (
        sample[name].combine_chunks() for name in ("tags", "places", "features")
    )
    offsets = get_list_offsets(tags)
    token_idx = (
        np.repeat(offsets[:-1], np.diff(get_list_offsets(positions)))
        + positions.flatten().to_numpy()
    )
    features = Features(
        token_idx,
        feature_ids.flatten().to_numpy(),
        changes(lengths_to_run_ids(np.diff(offsets))),
    )
    tags = tags.flatten().cast(pa.int64()).to_numpy()
    return SpanTagger(
        index,
        ChainCrf.fit(features, tags, len(vocabulary), l2, iterations),
        is_alphanumeric,
    )


def _top_toxic_features(
    annotated: DataFrame, is_alphanumeric: np.ndarray, limit: int
) -> np.ndarray:
    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SLICE_BYTES):
            tokens = _Tokens(batch["text"], is_alphanumeric)
            token_idx, hashes = concat_records(tokens.features())
            yield pa.record_batch(
                {
                    "feature": hashes[tokens.within(batch["spans"])[token_idx]].view(
                        np.int64
                    )
                }
            )

    counts = (
        annotated.mapInArrow(extract_features, "feature long")
        .groupBy("feature")
        .count()
    )
    return (
        counts.orderBy(desc("count"), "feature")
        .limit(limit)
        .toArrow()["feature"]
        .to_numpy()
        .view(np.uint64)
    )


def _build_training_windows(
    batch: pa.RecordBatch, index: HashIndex, is_alphanumeric: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Return each window's sampling key (``lot``), token tags, feature positions (``places``) and feature ids."""
    tokens = _Tokens(batch["text"], is_alphanumeric)
    token_idx, feature_ids, _ = tokens.known(index)
    order = np.argsort(token_idx, kind="stable")
    token_idx = token_idx[order]
    feature_ids = feature_ids[order]
    centres = token_idx[changes(token_idx)]
    doc_idx = tokens.doc[centres]
    low = tokens.words.offsets[doc_idx]
    high = tokens.words.offsets[doc_idx + 1]
    starts = np.maximum(centres - radius, low)
    ends = np.minimum(centres + radius + 1, high)
    first, last = np.searchsorted(token_idx, [starts, ends])
    entries = ragged_range(first, last - first)
    offsets = lengths_to_offsets(last - first)
    tags = tokens.within(batch["spans"])[ragged_range(starts, ends - starts)]
    return pa.record_batch(
        {
            "lot": mix64(batch["seed"].to_numpy()[doc_idx] + centres - low).view(
                np.int64
            ),
            "tags": to_list_array(lengths_to_offsets(ends - starts), tags),
            "places": to_list_array(
                offsets, token_idx[entries] - np.repeat(starts, last - first)
            ),
            "features": to_list_array(offsets, feature_ids[entries]),
        }
    )


def train_from_document_labels(
    docs: DataFrame, labels: DataFrame, max_labels: int = 250_000
) -> SpanTagger:
    """Train a tagger on at most ``max_labels`` document-level labels (``doc_id``, ``toxic``).

    Null and conflicting labels are ignored.
    """
    with CheckpointStore(docs.sparkSession) as checkpoints:
        return train_tagger(
            derive_span_labels(
                checkpoints.save(sample_labelled_texts(docs, labels, max_labels))
            )
        )


def score_toxicity(
    docs: DataFrame, tagger: SpanTagger, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` and toxic ``spans`` (zero-based code point offsets).

    The score is the maximum per-token probability of being toxic, so length alone does not raise it. Null texts and
    texts without tokens score 0. Duplicate rows are preserved, other columns are ignored, and empty input gives
    empty output.
    """
    tagged = docs.select(
        "doc_id",
        tagger.as_column(docs.sparkSession, text_or_empty(), threshold).alias("tagged"),
    )
    return tagged.select("doc_id", "tagged.score", "tagged.spans")


def drop_toxic(
    docs: DataFrame, tagger: SpanTagger, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(
        tagger.as_column(docs.sparkSession, text_or_empty(), threshold)["score"]
        < threshold
    )
