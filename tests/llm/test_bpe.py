import hashlib
import os
import random
import sys
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    read_records,
    collect_tuples,
)
from tests.llm.corpora import documents, generate_text, with_edge_case_rows
from viatico.llm import queries
from viatico.llm.bpe import BpeTokenizer, WordTrie, decode_ids, encode_texts, round_trip

TEXT_FRAGMENTS = [
    "'",
    "'s",
    "'ll",
    "re",
    "l",
    "d",
    "S",
    " ",
    "  ",
    "\n",
    " ",
    "\x1c",
    "7",
    "½",
    "é",
    "🙂",
    "!",
    "<|",
]


@pytest.fixture(scope="module")
def tokenizer() -> BpeTokenizer:
    return BpeTokenizer.from_file(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


def reference_token_ids(library: Tokenizer, texts: list[str | None]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in library.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def test_trie_stores_shared_prefix_once():
    trie = WordTrie(pa.array([b"tea", b"to", b"te", b"a"]))
    assert bytes(trie.byte) == b"ateao" and trie.depth.tolist() == [1, 1, 2, 3, 2]
    assert trie.ends_word.tolist() == [
        True,
        False,
        True,
        True,
        True,
    ] and trie.order.tolist() == [3, 2, 0, 1]


def test_large_trie_peak_memory_is_bounded_by_input_size():
    words = pa.array([f"a common stem {i:05}".encode() for i in range(100_000)])
    tracemalloc.start()
    try:
        trie = WordTrie(words)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(trie.byte) == len("a common stem ") + 111_110
    assert peak_bytes < 8 * words.nbytes


def test_large_high_cardinality_batch_matches_reference(spark, tokenizer, library):
    rng = random.Random(5)
    texts = [generate_text(rng, 1000, 10**7) for _ in range(80)]
    result = round_trip(documents(spark, list(enumerate(texts))).coalesce(1), tokenizer)
    assert_rows_equal(
        result, list(zip(range(80), reference_token_ids(library, texts), texts))
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.text()
        | st.lists(
            st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"]), max_size=12
        ).map("".join)
    )
)
def test_arbitrary_texts_match_reference(tokenizer, library, texts):
    assert tokenizer.encode(
        pa.array(texts, pa.string())
    ).to_pylist() == reference_token_ids(library, texts)


def test_long_words_runs_and_rare_characters_match_reference(tokenizer, library):
    rng = random.Random(4)
    texts = [
        unit * n
        for unit in ("a", "=", "-", " ", "0", "ab", ".", "ÃÂ")
        for n in (*range(1, 70), 5000)
    ]
    texts += [
        "".join(rng.choices("etaoins", k=size)) for size in (*range(1, 200), 100_000)
    ]
    texts += [
        f"a{chr(code_point)}'s 1{chr(code_point)}"
        for code_point in range(0xE000, sys.maxunicode, 37)
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_edge_case_rows_round_trip(spark, tokenizer, library):
    rows = with_edge_case_rows(
        [generate_text(random.Random(n), n) for n in (1, 2, 3, 4, 5, 100_000)]
    )
    result = decode_ids(encode_texts(documents(spark, rows), tokenizer), tokenizer)
    expected_ids = reference_token_ids(library, [text for _, text in rows])
    expected = [
        (doc_id, token_ids, text or "", "extra")
        for (doc_id, text), token_ids in zip(rows, expected_ids)
    ]
    assert_rows_equal(result.select("doc_id", "token_ids", "decoded", "key"), expected)
    assert_rows_equal(
        round_trip(documents(spark, rows), tokenizer), [row[:3] for row in expected]
    )
    assert not collect_tuples(
        decode_ids(encode_texts(documents(spark, []), tokenizer), tokenizer)
    )


def test_decoding_invalid_ids_matches_reference(spark, tokenizer, library):
    rng = random.Random(5)
    id_lists = [
        [rng.choice([rng.randrange(256), 50256, 60000]) for _ in range(8)]
        for _ in range(200)
    ]
    df = create_df(
        spark,
        "token_ids array<int>",
        [(ids,) for ids in [*id_lists, None, [None, -1, 64]]],
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists] + [
        "",
        "a",
    ]
    assert [text for _, text in collect_tuples(decode_ids(df, tokenizer))] == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BpeTokenizer.from_file("word_bpe_49k.json")


def test_query_matches_reference_and_encodes_once(spark, sample_dir, library):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows = read_records(sample_dir, "documents")
    result = queries.token_round_trip(spark, sample_dir)
    expected = [
        (
            row["doc_id"],
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(row["text"]),
        )
        for row, ids in zip(
            rows, reference_token_ids(library, [row["text"] for row in rows])
        )
    ]
    assert_rows_equal(result, expected)
    assert get_physical_plan(result).count(
        "encoded("
    ) == 1 and "Exchange" not in get_physical_plan(result)
