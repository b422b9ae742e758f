"""Byte-level BPE that encodes shared word prefixes only once.

Dropping the last token from a word's encoding gives the encoding of the remaining prefix, so storing the last token
of each prefix is enough to reconstruct every encoding. That token is the only vocabulary entry that is a suffix of
the prefix and forms a valid BPE pair with the last token of the remainder (van Antwerpen and Neubeck, 2024).

Each task builds a trie from the distinct words of a batch and traverses it depth first, keeping the states of the
current path on a stack. No shuffle is needed, and the running time is linear in the word length.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from viatico.llm.arrays import (
    changes,
    lengths_to_offsets,
    lengths_to_run_ids,
    ragged_range,
)
from viatico.llm.corpus import text_or_empty
from viatico.llm.pretokenizer import Pretokenizer
from viatico.llm.runtime import BATCH_BYTES, broadcast
from viatico.llm.texts import (
    to_list_array,
    get_list_offsets,
    iter_text_slices,
    to_utf8_bytes,
)

_CACHE_BYTES = 1 << 18
_CACHE_WORDS = 1 << 13
_MAX_CACHED_PAIRS = 500_000
_NO_MERGE_RANK = 1 << 30


class WordTrie:
    """A trie of distinct, non-empty words, with its nodes stored in depth-first order.

    Words are inserted in sorted order, so each adds only the nodes past its longest common prefix (LCP) with the
    previous word. Each node has a ``depth``, the ``byte`` on its incoming edge and an ``ends_word`` flag. ``order``
    holds the input indices of the sorted words.
    """

    def __init__(self, words: pa.Array):
        self.order = pc.sort_indices(words).to_numpy().astype(np.int64)
        data, offsets = to_utf8_bytes(words.take(self.order))
        lengths = np.diff(offsets)
        lcp = np.minimum(lengths, np.append(0, lengths)[:-1])
        for start in range(0, len(lcp), _CACHE_WORDS):
            max_lcp = lcp[start : start + _CACHE_WORDS]
            word_idx = start + lengths_to_run_ids(max_lcp)
            depth = ragged_range(0, max_lcp)
            mismatches = np.flatnonzero(
                data[offsets[word_idx] + depth] != data[offsets[word_idx - 1] + depth]
            )
            first_mismatches = mismatches[changes(word_idx[mismatches])]
            lcp[word_idx[first_mismatches]] = depth[first_mismatches]

        self.depth = ragged_range(lcp + 1, lengths - lcp)
        self.byte = data[ragged_range(offsets[:-1] + lcp, lengths - lcp)]
        self.ends_word = self.depth == np.repeat(lengths, lengths - lcp)


class BpeTokenizer:
    """A byte-level BPE tokenizer. Internally, a token is a byte value or 256 plus the rank of its merge."""

    def __init__(
        self,
        ids: dict[bytes, int],
        merges: list[tuple[bytes, bytes]],
        special_ids: dict[str, int],
    ):
        pieces = [bytes([byte]) for byte in range(256)] + [
            left + right for left, right in merges
        ]
        tokens = {piece: token for token, piece in enumerate(pieces)}
        self._halves = [(0, 0)] * 256 + [
            (tokens[left], tokens[right]) for left, right in merges
        ]
        if len(tokens) < len(pieces) or any(
            max(self._halves[token]) >= token for token in range(256, len(tokens))
        ):
            raise ValueError(
                "each token must come from one merge of two earlier tokens"
            )
        self._merged = {
            left << 32 | right: token
            for token, (left, right) in enumerate(self._halves)
            if token >= 256
        }
        self._sizes = [len(piece) for piece in pieces]
        self._ids = np.array([ids[piece] for piece in pieces], np.int32)
        self._special_ids = {
            text.encode(): token_id for text, token_id in special_ids.items()
        }
        self._pretokenizer = Pretokenizer(special_ids)
        self._build_matcher(
            {pieces[token]: token for token in self._reachable_tokens()}
        )

        id_to_piece = {
            token_id: piece for piece, token_id in (ids | self._special_ids).items()
        }
        self.spellings = pa.array(
            [id_to_piece.get(i, b"") for i in range(max(id_to_piece) + 1)], pa.binary()
        )

    @classmethod
    def from_file(
        cls, name: str | Path, folder: str | Path | None = None
    ) -> BpeTokenizer:
        """Load a Hugging Face ``tokenizers`` JSON file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
        spec = json.loads(
            Path(folder or os.environ.get("TOKENIZER_DIR", ""), name).read_text("utf-8")
        )
        _validate_byte_bpe_spec(spec)
        # The file stores printable bytes as is and maps the others, in order, to code points starting at U+0100.
        non_printable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
        byte_decoder = {0x100 + i: byte for i, byte in enumerate(non_printable)}

        def to_bytes(token: str) -> bytes:
            return token.translate(byte_decoder).encode("latin-1")

        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        ids = {
            to_bytes(token): token_id
            for token, token_id in spec["model"]["vocab"].items()
            if token not in special_ids
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        return cls(
            ids,
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            special_ids,
        )

    def _stay_apart(self, left: int, right: int, before: int = _NO_MERGE_RANK) -> bool:
        """Check that BPE produces these two adjacent tokens without an earlier merge crossing their boundary.

        Merges at the boundary are undone in reverse rank order. For merges of equal rank, BPE applies the leftmost
        first.
        """
        while self._merged.get(left << 32 | right, _NO_MERGE_RANK) >= before:
            if left < 256 and right < 256:
                return True
            if left > right:
                before, left = left, self._halves[left][1]
            else:
                before, right = right + 1, self._halves[right][0]
        return False

    def _reachable_tokens(self) -> set[int]:
        """Return the tokens whose bytes encode back to the same token. No others can appear in an encoding."""
        reachable = set(range(256))
        for token, (left, right) in enumerate(self._halves[256:], 256):
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(left, right, before=token)
            ):
                reachable.add(token)
        return reachable

    def _build_matcher(self, tokens: dict[bytes, int]) -> None:
        """Build an Aho-Corasick automaton. Each state lists the tokens that are suffixes of the input, longest first."""
        prefixes = sorted(
            {piece[:length] for piece in tokens for length in range(len(piece) + 1)},
            key=len,
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self._moves = {
            states[prefix[:-1]] << 8 | prefix[-1]: states[prefix]
            for prefix in prefixes[1:]
        }
        self._fallbacks, self._endings = [0], [()]
        for prefix in prefixes[1:]:
            failure_link = next(
                states[prefix[i:]]
                for i in range(1, len(prefix) + 1)
                if prefix[i:] in states
            )
            self._fallbacks.append(failure_link)
            self._endings.append(
                ((tokens[prefix],) if prefix in tokens else ())
                + self._endings[failure_link]
            )
        self._remembered: dict[int, bool] = {}

    def _walk(self, trie: WordTrie) -> tuple[array, array]:
        """Encode the trie's words and return their concatenated tokens (reversed within each word) and offsets."""
        transitions = self._moves
        failure_links = self._fallbacks
        suffix_tokens = self._endings
        token_lengths = self._sizes
        pair_cache = self._remembered
        states, last_tokens = ([0] * (trie.depth.max(initial=0) + 1) for _ in range(2))
        tokens, offsets = array("i"), array("q", [0])
        for depth, byte, ends_word in zip(
            trie.depth.data, trie.byte.data, trie.ends_word.data
        ):
            state = states[depth - 1]
            while (next_state := transitions.get(state << 8 | byte)) is None:
                state = failure_links[state]
            states[depth] = next_state
            for token in suffix_tokens[next_state]:
                prefix_len = depth - token_lengths[token]
                if not prefix_len:
                    break
                pair_key = last_tokens[prefix_len] * 1_000_003 + token
                if (is_valid_pair := pair_cache.get(pair_key)) is None:
                    is_valid_pair = pair_cache[pair_key] = self._stay_apart(
                        last_tokens[prefix_len], token
                    )
                if is_valid_pair:
                    break
            last_tokens[depth] = token
            if ends_word:
                while depth:
                    tokens.append(token := last_tokens[depth])
                    depth -= token_lengths[token]
                offsets.append(len(tokens))
        if len(pair_cache) > _MAX_CACHED_PAIRS:
            pair_cache.clear()
        return tokens, offsets

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word. The words must be distinct."""
        trie = WordTrie(words)
        tokens, offsets = map(np.asarray, self._walk(trie))
        # Reversing the array restores the token order within each word, but reverses the order of the words.
        encodings = to_list_array(offsets[-1] - offsets[::-1], self._ids[tokens[::-1]])
        positions = np.empty(len(words), np.int64)
        positions[trie.order[::-1]] = np.arange(len(words))
        special_idx = (
            pc.index_in(words, pa.array(list(self._special_ids), pa.binary()))
            .fill_null(-1)
            .to_numpy()
        )
        special_encodings = pa.array(
            [[token_id] for token_id in self._special_ids.values()], encodings.type
        )
        return pa.concat_arrays([encodings, special_encodings]).take(
            np.where(special_idx < 0, positions, len(words) + special_idx)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        chunks = [
            chunk
            for rows in iter_text_slices(texts, BATCH_BYTES)
            for chunk in self._encode_batch(texts[rows])
        ]
        # Otherwise Arrow's pool keeps the memory used for the words until the worker exits, and NumPy cannot reuse it.
        pa.default_memory_pool().release_unused()
        return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()

    def _encode_batch(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield the token ids of the texts in small chunks, encoding each distinct word once per batch."""
        pretokenized = (
            self._pretokenizer.split(texts[rows])
            for rows in iter_text_slices(texts, _CACHE_BYTES)
        )
        chunks = [(words.dictionary_encode(), counts) for words, counts in pretokenized]
        distinct_words = pa.concat_arrays(
            [words.dictionary for words, _ in chunks]
        ).dictionary_encode()
        pa.default_memory_pool().release_unused()
        encodings = self.encode_words(distinct_words.dictionary)
        offset = 0
        for words, counts in chunks:
            ids = encodings.take(distinct_words.indices[offset:].take(words.indices))
            offset += len(words.dictionary)
            yield to_list_array(
                ids.offsets.to_numpy()[lengths_to_offsets(counts)], ids.values
            )


def _validate_byte_bpe_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        token[name]
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or model.get("ignore_merges")
        or any(unsupported)
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix space, dropout or affixes"
        )


def encode_texts(
    docs: DataFrame, tokenizer: BpeTokenizer, output_col: str = "token_ids"
) -> DataFrame:
    """Add or replace ``output_col`` with the token ids of the full ``text``, keeping all rows and other columns.

    Null or empty text produces no tokens. Special token strings in the text are encoded as those tokens, and no
    special tokens are added.
    """
    tokenizer_bc = broadcast(docs.sparkSession, tokenizer)

    @arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return tokenizer_bc.value.encode(texts)

    # Mark the UDF nondeterministic so Spark does not inline it into a downstream Python UDF and encode everything twice.
    return docs.withColumn(output_col, encode_udf.asNondeterministic()(text_or_empty()))


def decode_ids(
    df: DataFrame,
    tokenizer: BpeTokenizer,
    ids: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add or replace ``output_col`` with the text decoded from each array of token ids.

    Null arrays, null ids and unknown ids decode to an empty string. Invalid UTF-8 is replaced with U+FFFD.
    """
    vocab_bc = broadcast(df.sparkSession, tokenizer.spellings)

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return _ids_to_bytes(id_lists, vocab_bc.value)

    return df.withColumn(output_col, _decode_utf8(decode_udf(ids)))


def round_trip(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``decoded``, like ``encode_texts`` then ``decode_ids`` but in one UDF."""
    tokenizer_bc = broadcast(docs.sparkSession, tokenizer)

    @arrow_udf("token_ids array<int>, spelled binary")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        ids = tokenizer_bc.value.encode(texts)
        chunks = [
            _ids_to_bytes(ids[rows], tokenizer_bc.value.spellings)
            for rows in iter_text_slices(texts, _CACHE_BYTES)
        ]
        decoded_bytes = pa.chunked_array(chunks, pa.binary()).combine_chunks()
        return pa.StructArray.from_arrays(
            [ids, decoded_bytes], ["token_ids", "spelled"]
        )

    encoded_df = docs.select("doc_id", round_trip_udf(text_or_empty()).alias("coded"))
    return encoded_df.select(
        "doc_id", "coded.token_ids", _decode_utf8(col("coded.spelled")).alias("decoded")
    )


def _ids_to_bytes(id_lists: pa.Array, vocab: pa.Array) -> pa.Array:
    token_ids = id_lists.flatten().fill_null(-1).to_numpy()
    pieces = vocab.take(
        pa.array(token_ids, mask=(token_ids < 0) | (token_ids >= len(vocab)))
    ).fill_null(b"")
    return pc.binary_join(to_list_array(get_list_offsets(id_lists), pieces), b"")


def _decode_utf8(raw_bytes: Column) -> Column:
    return make_valid_utf8(raw_bytes.cast("string"))
