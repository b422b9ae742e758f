"""Conversions between Arrow text batches and flat NumPy arrays of bytes, code points or word hashes."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viatico.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    uint64_windows,
    mix64,
    lengths_to_offsets,
    ragged_range,
)

SPACE = ord(" ")

_ASCII_NORMALIZATION_TABLE = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     "
)


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offset of each text. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``to_utf8_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offset of each list in ``lists.flatten()``. Nulls are treated as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offset of each text. Nulls are treated as empty."""
    code_points = np.frombuffer(
        str(to_utf8_bytes(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(
        pc.utf8_length(texts).fill_null(0).to_numpy()
    )


def build_character_table(predicate) -> np.ndarray:
    """Build a lookup table of an Arrow string predicate's results, indexed by code point."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0xFFFD
    data = np.frombuffer(str(code_points.tobytes(), "utf-32-le").encode(), np.uint8)
    characters = to_binary_array(
        data, np.append(np.flatnonzero(is_utf8_start_byte(data)), len(data))
    )
    return predicate(characters.cast(pa.string())).to_numpy(zero_copy_only=False)


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return whether each byte is the first of its UTF-8 sequence."""
    return (data & 0xC0) != 0x80


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts totaling at most ``max_bytes``. An oversized text gets its own slice."""
    cumulative_sizes = to_utf8_bytes(texts)[1] + np.arange(len(texts) + 1)
    start = 0
    while start < len(texts):
        stop = max(
            int(
                np.searchsorted(
                    cumulative_sizes, cumulative_sizes[start] + max_bytes, "right"
                )
            )
            - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each ``text`` column holds at most ``max_bytes``. An oversized text gets its own batch."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


@dataclass(frozen=True)
class Words:
    """The space-separated words of a batch. Words ``offsets[i]`` to ``offsets[i + 1]`` belong to text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Lowercase ASCII letters and tokenize on ASCII whitespace."""
        data, offsets = to_utf8_bytes(texts)
        return cls.split(
            np.frombuffer(
                data.tobytes().translate(_ASCII_NORMALIZATION_TABLE), np.uint8
            ),
            offsets,
        )

    @classmethod
    def split(cls, data: np.ndarray, text_offsets: np.ndarray) -> Words:
        is_word_byte = data != SPACE
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
        return cls(data, starts, lengths, np.searchsorted(starts, text_offsets))

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as an integer."""
        return (
            uint64_windows(self.data)[self.starts]
            & LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        hashes = mix64(self.heads()) + self.lengths.view(np.uint64) * GOLDEN_GAMMA
        long_word_idx = np.flatnonzero(self.lengths > 8)
        n_chunks = (self.lengths[long_word_idx] - 1) >> 3
        word_idx = np.repeat(long_word_idx, n_chunks)
        byte_offsets = 8 * ragged_range(1, n_chunks)
        chunks = (
            uint64_windows(self.data)[self.starts[word_idx] + byte_offsets]
            & LOW_BYTE_MASKS[np.minimum(self.lengths[word_idx] - byte_offsets, 8)]
        )
        hashes[long_word_idx] += np.add.reduceat(
            mix64(chunks ^ mix64(byte_offsets)), lengths_to_offsets(n_chunks)[:-1]
        )
        return hashes
