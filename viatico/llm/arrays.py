"""NumPy helpers for ragged data and 64-bit hashes, used inside tasks."""

from collections.abc import Sequence

import numpy as np

# The odd number nearest to 2^64 divided by the golden ratio, and the two multipliers of SplitMix64.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# LOW_BYTES[n] keeps the first n bytes of a little-endian 64-bit load.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every bit depends on all others."""
    mixed = values.view(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _SPLITMIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_rows(columns: Sequence[np.ndarray], size: int) -> np.ndarray:
    """A multilinear hash of each of ``size`` rows of 64-bit columns. Only its high bits are well mixed."""
    hashes = np.zeros(size, np.uint64)
    for column, factor in zip(columns, mix64(np.arange(len(columns))) | 1):
        hashes += column.view(np.uint64) * factor
    return hashes


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """For each byte, the 64-bit integer that starts there; zeros follow the last byte."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive bytes. Only its high bits are well mixed."""
    words = uint64_windows(data).copy()
    hashes = np.zeros(max(len(data) - width + 1, 0), np.uint64)
    for offset in range(0, width, 8):
        part = words[offset : offset + len(hashes)]
        if offset:
            hashes ^= hashes >> 29
        hashes += part if width - offset >= 8 else part & LOW_BYTE_MASKS[width - offset]
        hashes *= GOLDEN_GAMMA
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs of these lengths, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ragged_range(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``range(start, start + length)`` over all pairs."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it; the first does."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs of equal rows."""
    starts = np.flatnonzero(changes(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """A stable argsort that is quick for evenly spread values, as their high bits almost decide the order."""
    low_bits = np.uint64((1 << len(hashes).bit_length()) - 1)
    tagged = (hashes & ~low_bits) | np.arange(len(hashes), dtype=np.uint64)
    tagged.sort()
    order = (tagged & low_bits).view(np.int64)
    ordered = hashes[order]
    return (
        order
        if (ordered[:-1] <= ordered[1:]).all()
        else order[np.argsort(ordered, kind="stable")]
    )


def first_occurrences(hashes: np.ndarray) -> np.ndarray:
    """For each of some evenly spread hashes, the position of the first that equals it."""
    return _build_hash_table(hashes)[1]


def distinct_hashes(
    hashes: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """The rising positions at which the distinct hashes first occur, and their counts or total weights."""
    firsts = first_occurrences(hashes)
    is_first = firsts == np.arange(len(hashes), dtype=np.int32)
    totals = np.ones(len(hashes), np.int64) if weights is None else weights.copy()
    later = np.flatnonzero(~is_first)
    np.add.at(totals, firsts[later], totals[later])
    rows = np.flatnonzero(is_first)
    return rows, totals[rows]


def _build_hash_table(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash table of positions, with linear probing, and the position that stands in it for each hash.

    All hashes take their slots at once, and those that lose theirs to another move on together.
    """
    slots = np.full(1 << max((3 * len(hashes)).bit_length(), 16), -1, np.int32)
    at = _home_slots(hashes, slots)
    slots[at[::-1]] = np.arange(len(hashes) - 1, -1, -1, dtype=np.int32)
    holders = slots[at]
    waiting = np.flatnonzero(hashes.take(holders) != hashes)[::-1]
    at = at[waiting]
    while len(waiting):
        at = (at + 1) & (len(slots) - 1)
        is_free = slots[at] < 0
        slots[at[is_free]] = waiting[is_free]
        holders[waiting] = found = slots[at]
        is_other = hashes.take(found) != hashes[waiting]
        waiting, at = waiting[is_other], at[is_other]
    return slots, holders


def _home_slots(hashes: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (hashes >> 65 - len(slots).bit_length()).view(np.int64)


class HashIndex:
    """Finds many evenly spread hashes at once among a fixed array of them."""

    def __init__(self, hashes: np.ndarray):
        self._slots = _build_hash_table(hashes)[0]
        self._hashes = np.append(hashes, np.uint64(0))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The first position of each hash in the indexed array, or -1."""
        at = _home_slots(hashes, self._slots)
        found = self._slots[at].astype(np.int64)
        searching = np.flatnonzero((self._hashes[found] != hashes) & (found >= 0))
        at = at[searching]
        while len(searching):
            at = (at + 1) & (len(self._slots) - 1)
            found[searching] = holders = self._slots[at]
            is_other = (self._hashes.take(holders) != hashes[searching]) & (
                holders >= 0
            )
            searching, at = searching[is_other], at[is_other]
        return found
