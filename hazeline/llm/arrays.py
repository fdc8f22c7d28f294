"""NumPy building blocks for use inside tasks: ragged arrays and hashing.

A ragged array is a flat array with ``offsets``: item ``i`` lies from ``offsets[i]`` up to
``offsets[i + 1]``.
"""

import numpy as np

# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(1, 9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of items with these lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element, the item that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of all the ranges with these starts and lengths, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each item; 0 for an empty one."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = offsets[1:] > offsets[:-1]
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of rows that are equal in all ``columns``."""
    edge = np.ones(len(columns[0]) + 1, bool)
    edge[1:-1] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(edge)


def split_into_chunks(offsets: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Ranges of whole items that hold at most ``size`` elements and one more item each."""
    cuts = run_offsets(offsets[:-1] // size).tolist()
    return list(zip(cuts, cuts[1:]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """A 64-bit hash of each non-empty range of the bytes ``data``, read eight bytes at a time."""
    lengths = ends - starts
    lanes = (lengths + 7) >> 3
    offsets = lengths_to_offsets(lanes)
    lane = expand_ranges(0, lanes)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_bytes_at = np.ndarray(len(data), "<u8", padded, strides=(1,))
    values = eight_bytes_at[np.repeat(starts, lanes) + (lane << 3)]
    values[offsets[1:] - 1] &= _LOW_BYTE_MASKS[(lengths - 1) & 7]
    lane_keys = np.arange(1, lanes.max(initial=0) + 1, dtype=np.uint64) + np.uint64(
        seed << 32
    )
    values ^= mix64(lane_keys * GOLDEN_RATIO_64)[lane]
    return mix64(
        segment_sums(mix64(values), offsets, np.uint64) + lengths.astype(np.uint64)
    )


class HashIndex:
    """An open-addressing hash table that finds many unsigned 64-bit keys at once."""

    def __init__(self, keys: np.ndarray):
        self._bits = (3 * len(keys) + 1).bit_length()
        self._keys = np.append(keys, np.uint64(0))
        self._slots = np.full(1 << self._bits, -1, np.int32)
        waiting = np.arange(len(keys))
        slot = self._home(keys)
        while len(waiting):
            free = self._slots[slot] < 0
            self._slots[slot[free]] = waiting[free]
            lost = self._slots[slot] != waiting
            waiting = waiting[lost]
            slot = self._next(slot[lost])

    @property
    def keys(self) -> np.ndarray:
        """The keys that the table was built from."""
        return self._keys[:-1]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key among those that the table was built from, or -1."""
        slot = self._home(keys)
        found = self._slots[slot]
        probing = np.flatnonzero((found >= 0) & (self._keys[found] != keys))
        while len(probing):
            slot[probing] = self._next(slot[probing])
            found[probing] = entry = self._slots[slot[probing]]
            probing = probing[(entry >= 0) & (self._keys[entry] != keys[probing])]
        return found

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * GOLDEN_RATIO_64) >> np.uint64(64 - self._bits)).view(np.int64)

    def _next(self, slot: np.ndarray) -> np.ndarray:
        return (slot + 1) & (len(self._slots) - 1)
