from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_tuples
from tests.llm.corpora import split_lowercase_words
from viatico.llm.arrays import HashIndex, argsort_hashes, mix64
from viatico.llm.exchange import (
    BLOCK_SCHEMA,
    Exchange,
    group_by_shard,
    unwrap_blocks,
    pack_records,
    wrap_blocks,
    unpack,
    unpack_in_chunks,
)
from viatico.llm.texts import Words

integer_lists = st.lists(
    st.integers(-(2**63), 2**63 - 1) | st.integers(0, 3) | st.integers(2**24 - 2, 2**24)
)


@given(integer_lists)
def test_pack_unpack_round_trip(values):
    numbers = np.array(values, np.int64)
    records = [numbers, np.sort(numbers), numbers.view(np.uint8).reshape(-1, 8)]
    assert all(
        np.array_equal(unpacked, column)
        for unpacked, column in zip(unpack(pack_records(records)), records, strict=True)
    )


@given(integer_lists, integer_lists)
def test_hash_sort_and_lookup_handle_skew(indexed_keys, lookup_keys):
    hashes = np.array(indexed_keys, np.int64).view(np.uint64)
    assert np.array_equal(argsort_hashes(hashes), np.argsort(hashes, kind="stable"))
    positions = HashIndex(hashes).find(np.array(lookup_keys, np.int64).view(np.uint64))
    assert positions.tolist() == [
        indexed_keys.index(key) if key in indexed_keys else -1 for key in lookup_keys
    ]


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAAAAb\x00É \n", max_size=60)))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected = [split_lowercase_words(text) for text in texts]
    assert np.diff(words.offsets).tolist() == [len(doc_words) for doc_words in expected]
    all_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


@pytest.mark.parametrize("fan_out", [1024, 8, 3])
def test_routes_records_to_correct_shard_over_any_number_of_hops(spark, fan_out):
    exchange = Exchange(50, fan_out)

    def scatter(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            blocks = exchange.send(exchange.shard_of(mix64(ids)), [ids])
            if len(blocks) <= fan_out:
                yield blocks

    def receive(batches):
        for shard, blocks in group_by_shard(batches):
            for (ids,) in unpack_in_chunks(blocks, 20):
                yield pa.record_batch(
                    {"number": ids, "shard": np.full(len(ids), shard)}
                )

    shards_df = exchange.gather(spark.range(5000).mapInArrow(scatter, BLOCK_SCHEMA), 4)
    received = collect_tuples(shards_df.mapInArrow(receive, "number long, shard long"))
    assert sorted(received) == list(
        enumerate(exchange.shard_of(mix64(np.arange(5000))).tolist())
    )


def test_wrapped_blocks_are_relayed_unchanged_and_separate_from_other_blocks(spark):
    exchange = Exchange(9, fan_out=3)

    def scatter(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield exchange.send(ids, [ids])
            yield wrap_blocks(
                pa.record_batch(
                    {"shard": [ids[0], None], "block": [b"request", b"sum"]}
                )
            )
            yield wrap_blocks(exchange.send(ids[:0], [ids[:0]]))

    unwrapped_df = unwrap_blocks(
        exchange.deliver(spark.range(0, 9, 1, 3).mapInArrow(scatter, BLOCK_SCHEMA))
    )
    assert Counter(collect_tuples(unwrapped_df)) == {
        (0, b"request"): 1,
        (3, b"request"): 1,
        (6, b"request"): 1,
        (None, b"sum"): 3,
    }


@pytest.mark.parametrize(
    "shards, fan_out, border", [(70_000, 1024, 1 << 16), (1_000_000, 100, 3 << 16)]
)
def test_relays_route_shard_ids_exceeding_16_bits(shards, fan_out, border):
    exchange = Exchange(shards, fan_out)
    shard_ids = np.random.default_rng(0).permutation(
        np.arange(border - 300, border + 300)
    )
    batches = [exchange.send(shard_ids, [shard_ids])]
    for span in exchange._spans[1:]:
        batches = list(exchange._relay(span, batches))
    received = [
        (shard, n)
        for shard, blocks in group_by_shard(batches)
        for block in blocks
        for n in unpack(block)[0].tolist()
    ]
    assert sorted(received) == [(n, n) for n in sorted(shard_ids.tolist())]


def test_fan_out_exceeding_16_bits_routes_in_one_hop():
    shard_ids = np.array([69_999, 5, 65_536, 65_535, 0])
    shard_groups = group_by_shard(
        [Exchange(70_000, fan_out=70_000).send(shard_ids, [shard_ids])]
    )
    assert {
        shard: unpack(next(blocks))[0].tolist() for shard, blocks in shard_groups
    } == {n: [n] for n in shard_ids.tolist()}
