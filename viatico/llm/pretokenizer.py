r"""Vectorized pre-tokenization for byte-level BPE.

Texts are split into words equivalently to the regex

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each split point depends only on a few neighboring characters, so array operations can process a whole batch at once.
"""

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viatico.llm.texts import (
    SPACE,
    to_binary_array,
    build_character_table,
    to_code_points,
    is_utf8_start_byte,
    to_utf8_bytes,
)

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)
_CONTRACTIONS = "s", "t", "re", "ve", "m", "ll", "d"

# The code points with Unicode's White_Space property.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
_WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


class Pretokenizer:
    """Splits texts into words. Each special token is a single word, and the surrounding text is split separately."""

    def __init__(self, special_tokens: Iterable[str]):
        self._specials = sorted(special_tokens, key=len, reverse=True)
        is_letter = build_character_table(pc.utf8_is_alpha)
        is_number = build_character_table(pc.utf8_is_numeric)
        self._classes = np.select(
            [is_letter, is_number], [_LETTER, _NUMBER], _OTHER
        ).astype(np.uint8)
        self._classes[_WHITE_SPACE] = _WHITE

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words of all texts as a flat binary array, and the word count of each text."""
        code_points, offsets = to_code_points(texts)
        special_spans = self._special_spans(texts, offsets)
        # Boundaries mark the start and end of each text and special token; words never cross them.
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[offsets] = is_boundary[special_spans.ravel()] = True

        char_classes = self._classes[code_points]
        is_whitespace = char_classes == _WHITE
        is_word_start = is_boundary.copy()
        is_word_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
            code_points[:-1] != SPACE
        )
        is_word_start[:-2] |= (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
        )
        _split_contractions(code_points, is_word_start, is_boundary)
        for start, end in special_spans:
            is_word_start[start + 1 : end] = False

        utf8_bytes = to_utf8_bytes(texts)[0]
        word_starts = np.flatnonzero(is_word_start)
        byte_offsets = np.append(
            np.flatnonzero(is_utf8_start_byte(utf8_bytes)), len(utf8_bytes)
        )
        return to_binary_array(utf8_bytes, byte_offsets[word_starts]), np.diff(
            np.searchsorted(word_starts, offsets)
        )

    def _special_spans(self, texts: pa.Array, offsets: np.ndarray) -> np.ndarray:
        rows_per_token = (
            pc.indices_nonzero(pc.match_substring(texts, token))
            for token in self._specials
        )
        rows = {row for token_rows in rows_per_token for row in token_rows.tolist()}
        pattern = "|".join(map(re.escape, self._specials))
        spans = [
            offsets[row] + match.span()
            for row in rows
            for match in re.finditer(pattern, texts[row].as_py())
        ]
        return np.array(spans, np.int64).reshape(-1, 2)


def _split_contractions(
    code_points: np.ndarray, is_word_start: np.ndarray, is_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero(is_word_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
