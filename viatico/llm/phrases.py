"""Exact whole-word matching of many short phrases at once, using a trie traversal from each word start."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viatico.llm.arrays import lengths_to_offsets, ragged_range
from viatico.llm.exchange import Records, concat_records, take
from viatico.llm.texts import SPACE, build_character_table

_CODE_POINT_BITS = 21

# Scripts written without spaces between words, and the length, voicing and iteration marks shared by the kana scripts.
_UNSPACED_SCRIPTS = "Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tai_Le New_Tai_Lue Tai_Tham Tai_Viet"
_KANA_MARKS = "〆〱-〵ーｰﾞﾟ"


def _bounds_a_word(characters: pa.Array) -> pa.Array:
    scripts = "".join(rf"\p{{{script}}}" for script in _UNSPACED_SCRIPTS.split())
    return pc.match_substring_regex(characters, f"[ {scripts}{_KANA_MARKS}]")


class PhraseIndex:
    """A trie of non-empty phrases. Both phrases and texts are passed as flat code point arrays with offsets.

    Words are delimited by spaces. In scripts written without spaces, a word may start or end at any character.
    """

    def __init__(self, points: np.ndarray, offsets: np.ndarray):
        lengths = np.diff(offsets)
        self._bounds_a_word = (
            build_character_table(_bounds_a_word) if len(lengths) else None
        )
        # Each level holds its sorted node keys (``parent << 21 | code_point``) and the phrases that end at each node.
        self._levels = []
        phrase_ids = np.arange(len(lengths))
        node_ids = np.zeros(len(lengths), np.int64)
        for depth in range(lengths.max(initial=0)):
            node_keys, node_ids = np.unique(
                node_ids << _CODE_POINT_BITS | points[offsets[phrase_ids] + depth],
                return_inverse=True,
            )
            is_terminal = lengths[phrase_ids] == depth + 1
            phrase_offsets = lengths_to_offsets(
                np.bincount(node_ids[is_terminal], minlength=len(node_keys))
            ).astype(np.int32)
            self._levels.append(
                (
                    node_keys,
                    phrase_offsets,
                    phrase_ids[is_terminal][np.argsort(node_ids[is_terminal])],
                )
            )
            phrase_ids = phrase_ids[~is_terminal]
            node_ids = node_ids[~is_terminal]

    def search(self, points: np.ndarray, offsets: np.ndarray) -> Records:
        """Return the text index, phrase index, start and end of the first match of each phrase in each text."""
        matches = [[np.zeros(0, np.int64)] * 4]
        if not self._levels:
            return matches[0]
        is_boundary_char = self._bounds_a_word[points]
        is_boundary = np.append(is_boundary_char, True) | np.append(
            True, is_boundary_char
        )
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & (points != SPACE))
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        node_ids = np.zeros(len(starts), np.int64)
        for length, (node_keys, phrase_offsets, terminal_phrases) in enumerate(
            self._levels, 1
        ):
            lookup_keys = node_ids << _CODE_POINT_BITS | points.take(
                starts + length - 1, mode="clip"
            )
            node_ids = np.searchsorted(node_keys, lookup_keys)
            is_prefix_match = (node_keys.take(node_ids, mode="clip") == lookup_keys) & (
                starts + length <= offsets[doc_indices + 1]
            )
            doc_indices, starts, node_ids = take(
                [doc_indices, starts, node_ids], is_prefix_match
            )
            counts = phrase_offsets[node_ids + 1] - phrase_offsets[node_ids]
            rows = np.flatnonzero((counts > 0) & is_boundary[starts + length])
            rows = rows[
                np.unique(doc_indices[rows] << 32 | node_ids[rows], return_index=True)[
                    1
                ]
            ]
            phrase_ids = terminal_phrases[
                ragged_range(phrase_offsets[node_ids[rows]], counts[rows])
            ]
            rows = np.repeat(rows, counts[rows])
            matches.append(
                [doc_indices[rows], phrase_ids, starts[rows], starts[rows] + length]
            )
        return concat_records(matches)
