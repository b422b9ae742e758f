"""Suffix sorting by mergesort with logarithmic-time comparisons.

Polynomial prefix hashes test two substrings for equality in constant time. A binary search over that test finds
the longest common extension (LCE) of two suffixes, and the next byte determines their order. A hash collision
could produce a wrong order, so the result is verified against the raw bytes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from viatico.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    changes,
    uint64_windows,
    ragged_range,
    runs,
)

Comparator = Callable[[np.ndarray, np.ndarray], np.ndarray]

_SCAN_ROWS = 1 << 16


class Suffixes:
    """Selected suffixes of the rows of a byte matrix, each truncated to its ``length``, which must be at least 1."""

    def __init__(
        self,
        texts: np.ndarray,
        row: np.ndarray,
        column: np.ndarray,
        length: np.ndarray,
        base=GOLDEN_GAMMA,
    ):
        width = texts.shape[1] + 1
        padded = np.zeros((len(texts) + 1, width), np.uint8)
        padded[:-1, :-1] = texts
        powers = np.cumprod(np.full(width, base, np.uint64))
        prefix_hashes = np.zeros((len(texts), width), np.uint64)
        np.multiply(texts, powers[:-1], out=prefix_hashes[:, 1:])
        self._prefix_hashes = np.cumsum(
            prefix_hashes, axis=1, out=prefix_hashes
        ).ravel()
        self._bytes = padded.ravel()
        self._start = row * width + column
        self._length = length
        self._power = powers[column]

    def ranks(self) -> np.ndarray:
        """Return the dense lexicographic rank of each suffix. Suffixes share a rank if and only if they are equal."""
        order, ranks = self._mergesort(self._compare_by_hashes)
        duplicates = np.flatnonzero(order[ranks] != np.arange(len(ranks)))
        is_sorted = (self._compare_by_bytes(order[:-1], order[1:]) < 0).all()
        if (
            is_sorted
            and not self._compare_by_bytes(duplicates, order[ranks[duplicates]]).any()
        ):
            return ranks
        return self._mergesort(self._compare_by_bytes)[1]

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the common prefix length for each pair of suffix indices, assuming no hash collisions."""
        hashes = self._prefix_hashes
        start_a = self._start[a]
        start_b = self._start[b]
        power_a, power_b = self._power[a], self._power[b]
        # Multiplying each side by the other's power brings both hashes to the same degree.
        start_diff = hashes[start_a] * power_b - hashes[start_b] * power_a
        limit = np.minimum(self._length[a], self._length[b])
        lce = np.zeros(len(a), np.int64)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            candidate = np.minimum(lce + (1 << bit), limit)
            lce = np.where(
                hashes[start_a + candidate] * power_b
                - hashes[start_b + candidate] * power_a
                == start_diff,
                candidate,
                lce,
            )
        return lce

    def _compare_by_hashes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self._order_after(a, b, self.common_extension(a, b))

    def _compare_by_bytes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        lce = np.minimum(self._length[a], self._length[b])
        windows = sliding_window_view(self._bytes, lce.max(initial=0) + 1)
        for chunk_start in range(0, len(a), _SCAN_ROWS):
            chunk = slice(chunk_start, chunk_start + _SCAN_ROWS)
            mismatches = (
                windows[self._start[a[chunk]]] != windows[self._start[b[chunk]]]
            )
            mismatches[:, -1] = True
            lce[chunk] = np.minimum(lce[chunk], mismatches.argmax(axis=1))
        return self._order_after(a, b, lce)

    def _order_after(self, a: np.ndarray, b: np.ndarray, lce: np.ndarray) -> np.ndarray:
        """Return negative, zero or positive for a < b, a == b or a > b. End of string sorts before any byte."""

        def next_byte(suffix: np.ndarray) -> np.ndarray:
            byte_values = self._bytes[self._start[suffix] + lce].astype(np.int16)
            return np.where(lce < self._length[suffix], byte_values, -1)

        return next_byte(a) - next_byte(b)

    def _mergesort(self, compare: Comparator) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the distinct suffixes in sorted order, and the rank of every suffix.

        Suffixes are bucketed by their leading bytes, and each starts as a single-element run. Each pass merges
        every odd run into the preceding even run, across all buckets at once. Equal suffixes are deduplicated
        during the merge, so n copies cost at most n comparisons.
        """
        prefixes = (
            uint64_windows(self._bytes)[self._start]
            & LOW_BYTE_MASKS[np.minimum(self._length, 8)]
        ).byteswap()
        order = np.argsort(prefixes)
        run_ids = ragged_range(0, runs(prefixes[order])[1])
        is_run_start = np.ones(len(order), bool)
        duplicate_pairs = []
        while run_ids.any():
            is_odd = (run_ids & 1).astype(bool)
            even = np.flatnonzero(~is_odd)
            odd = np.flatnonzero(is_odd)
            bounds = np.append(np.flatnonzero(is_run_start[even]), len(even))
            pair_ids = np.cumsum(is_run_start & ~is_odd) - 1
            positions, is_equal = _binary_search(
                order[even],
                bounds[pair_ids[odd]],
                bounds[pair_ids[odd] + 1],
                order[odd],
                compare,
            )
            duplicate_pairs.append(
                (order[odd[is_equal]], order[even[positions[is_equal]]])
            )
            merged = np.insert(even, positions[~is_equal], odd[~is_equal])
            order = order[merged]
            run_ids = run_ids[merged] >> 1
            is_run_start = changes(pair_ids[merged])
        ranks = np.empty(len(prefixes), np.int64)
        ranks[order] = np.arange(len(order))
        for duplicates, representatives in reversed(duplicate_pairs):
            ranks[duplicates] = ranks[representatives]
        return order, ranks


def _binary_search(
    sorted_suffixes: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
    compare: Comparator,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each target's insertion point in its ``[low, high)`` range, and whether an equal suffix is there."""
    is_equal = np.zeros(len(targets), bool)
    active = np.arange(len(targets))
    while len(active):
        middle = (low[active] + high[active]) >> 1
        sign = compare(targets[active], sorted_suffixes[middle])
        is_equal[active] = sign == 0
        low[active] = np.where(sign < 0, low[active], middle + (sign > 0))
        high[active] = np.where(sign > 0, high[active], middle)
        active = active[low[active] < high[active]]
    return low, is_equal
