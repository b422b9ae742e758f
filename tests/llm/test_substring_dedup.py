import hashlib
import itertools
import math
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, read_records
from tests.llm.corpora import documents, generate_text, with_edge_case_rows
from viatico.llm import queries
from viatico.llm.arrays import GOLDEN_GAMMA, HashIndex
from viatico.llm.exchange import Exchange, unpack
from viatico.llm.substring_dedup import (
    Segments,
    _Segmenter,
    _partition_segments,
    cut_repeats,
    remove_repeats,
)
from viatico.llm.suffix_sort import Suffixes


def reference_substring_dedup(rows: list[tuple], min_length: int) -> list[tuple]:
    ranked_texts = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window, results = {}, []
    for rank, data in sorted(ranked_texts, reverse=True):
        min_rank_by_window.update(
            (data[pos : pos + min_length], rank)
            for pos in range(len(data) - min_length + 1)
        )
    for (doc_id, _), (rank, data) in zip(rows, ranked_texts):
        keep_mask = bytearray(b"\1" * len(data))
        for pos in range(len(data) - min_length + 1):
            if min_rank_by_window[data[pos : pos + min_length]] < rank:
                keep_mask[pos : pos + min_length] = bytes(min_length)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\0+", keep_mask)
        ]
        results.append(
            (doc_id, len(data), bytes(itertools.compress(data, keep_mask)), spans)
        )
    return results


def build_all_suffixes(texts: list[bytes], base) -> tuple[Suffixes, list[bytes]]:
    positions = [
        (row, offset, len(text) - offset)
        for row, text in enumerate(texts)
        for offset in range(len(text))
    ]
    matrix = np.array(
        [list(text.ljust(40, b"\0")) for text in texts], np.uint8
    ).reshape(-1, 40)
    suffixes = Suffixes(matrix, *np.array(positions, np.int64).reshape(-1, 3).T, base)
    return suffixes, [texts[row][offset:] for row, offset, _ in positions]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(b"aaaaaaab\0\xff"), max_size=40).map(bytes)),
    st.sampled_from([GOLDEN_GAMMA, 1]),
)
def test_suffix_ranks_are_lexicographic(texts, base):
    suffixes, suffix_bytes = build_all_suffixes(texts, base)
    sorted_suffixes = sorted(set(suffix_bytes))
    assert [sorted_suffixes[rank] for rank in suffixes.ranks()] == suffix_bytes


def test_suffix_ranking_handles_hash_collisions():
    # With base 1 the hash is a plain sum, so "ab" and "ba" collide.
    suffixes, _ = build_all_suffixes([b"012345678abxxxxx", b"012345678baxxxxx"], base=1)
    assert suffixes.common_extension(np.array([0]), np.array([16])).tolist() == [16]
    assert suffixes.ranks()[0] < suffixes.ranks()[16]


@pytest.mark.parametrize(
    "length, shard_windows",
    [(50, 1_000_000), (50, 2000), (7, 5000), (1, 100_000), (200, 9000)],
)
def test_cut_repeats_matches_reference(spark, length, shard_windows):
    rng = random.Random(length)
    source = generate_text(rng, 30_000)
    boilerplate = generate_text(rng, 20)

    def sample_excerpt() -> str:
        start = rng.randrange(3000)
        return source[start : start + rng.choice([length - 1, length, length + 1, 300])]

    texts = [
        generate_text(rng, 9)
        + sample_excerpt()
        + rng.choice([boilerplate, "", "la " * 40])
        + sample_excerpt()
        for _ in range(300)
    ]
    texts += [
        source,
        source[60_000:70_000],
        boilerplate[:30],
        boilerplate[30:],
        *[texts[0]] * 40,
    ]
    rng.shuffle(texts)
    rows = with_edge_case_rows(texts)
    rng.shuffle(rows)
    assert_rows_equal(
        cut_repeats(documents(spark, rows), length, shard_windows),
        reference_substring_dedup(rows, length),
    )


def test_remove_repeats_preserves_schema_and_utf8_boundaries(spark):
    # The two accented letters share their first UTF-8 byte, so the repeated span ends mid-character.
    docs = documents(
        spark,
        [
            (1, "a shared lineé"),
            (2, "so: a shared lineè!"),
            (3, None),
            (4, "a shared line"),
        ],
    )
    deduped_df = remove_repeats(docs, min_length=10)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(1, "a shared lineé"), (2, "so: !"), (3, None), (4, "")],
    )


@pytest.mark.parametrize("operator", [cut_repeats, remove_repeats])
def test_suffix_sort_is_sharded_evenly_by_text_size(spark, monkeypatch, operator):
    shard_bytes, original_gather = [], Exchange.gather

    def gather_spy(exchange, blocks, partitions):
        shard_bytes.extend(
            size
            for _, size in blocks.groupBy("shard")
            .agg(F.sum(F.length("block")))
            .collect()
        )
        return original_gather(exchange, blocks, partitions)

    monkeypatch.setattr(Exchange, "gather", gather_spy)
    rng = random.Random(3)
    rows = [(doc_id, rng.randbytes(1000).hex()) for doc_id in range(50)]
    operator(documents(spark, rows), shard_windows=10_000)
    assert len(shard_bytes) == 10
    assert max(shard_bytes) < 0.15 * sum(shard_bytes)


def test_partition_segments_emits_one_block_per_shard_with_bounded_memory():
    rng, shards, n_windows = random.Random(4), [], 0
    ids = np.arange(2000)
    texts = [rng.randbytes(1000).hex() for _ in range(2000)]
    batch = pa.record_batch({"key": ids, "doc_id": ids, "text": texts})
    tracemalloc.start()
    try:
        for blocks in _partition_segments(
            batch, _Segmenter(50, 13), HashIndex(np.zeros(0, np.uint64)), Exchange(100)
        ):
            shards += blocks["shard"].to_pylist()
            n_windows += sum(
                (Segments(*unpack(block.as_py())).length - 49).sum()
                for block in blocks["block"]
            )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert shards == list(range(100)) and n_windows == 2000 * 1951
    assert peak_bytes < 13 * batch["text"].nbytes


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")], [(1, "short"), (2, "short")]]
)
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert_rows_equal(
        cut_repeats(documents(spark, rows)), reference_substring_dedup(rows, 50)
    )


def test_query_matches_reference(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_records(sample_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, deduped_bytes, spans in reference_substring_dedup(rows, 50)
    ]
    assert_rows_equal(queries.repeated_passages(spark, sample_dir), expected)
