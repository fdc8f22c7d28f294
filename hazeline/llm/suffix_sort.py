"""Sparse suffix sorting using hash comparisons instead of byte comparisons.

Polynomial prefix hashes test two substrings for equality in constant time. A binary search over the
length then finds the longest common prefix (LCP) of two suffixes, and the next byte determines
their order. A mergesort uses this comparator, and its output is verified against the actual bytes.
If a hash collision caused a wrong order, the sort is retried with a different base.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hazeline.llm.arrays import expand_ranges

# A prime small enough that the difference of two products of residues fits in 64 bits.
MODULUS = 2**31 - 1
MAX_ATTEMPTS = 64


@dataclass(frozen=True)
class Suffixes:
    """Suffixes of ``data`` beginning at ``starts`` and truncated to ``lengths``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def byte_after(self, indices: np.ndarray, prefix_len: np.ndarray) -> np.ndarray:
        """Return the byte at offset ``prefix_len`` of each given suffix, or -1 if it ends there."""
        byte = self.data.take(self.starts[indices] + prefix_len, mode="clip").astype(
            np.int16
        )
        return np.where(prefix_len < self.lengths[indices], byte, -1)


class SuffixComparator:
    """Compares pairs of suffixes in time logarithmic in their length."""

    def __init__(self, suffixes: Suffixes, base: int, modulus: int):
        self._suffixes, self._modulus = suffixes, modulus
        size = len(suffixes.data)
        powers = np.ones(size + 1, np.int64)
        for num_filled in (1 << bit for bit in range(size.bit_length())):
            next_powers = powers[num_filled : 2 * num_filled]
            next_powers[:] = self._reduced(
                powers[: len(next_powers)] * pow(base, num_filled, modulus)
            )
        self._powers = powers
        self._prefixes = np.zeros(size + 1, np.int64)
        np.cumsum(self._reduced(suffixes.data * powers[:-1]), out=self._prefixes[1:])

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of suffixes, assuming no hash collisions."""
        starts = self._suffixes.starts
        lengths = self._suffixes.lengths
        left_start = starts[left]
        right_start = starts[right]
        max_lcp = np.minimum(lengths[left], lengths[right])
        # A substring's hash is scaled by base**start, so cross-multiply to make them comparable.
        left_scale = self._powers[right_start]
        right_scale = self._powers[left_start]
        left_prefix = self._prefixes[left_start]
        right_prefix = self._prefixes[right_start]
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(int(max_lcp.max(initial=0)).bit_length())):
            candidate = np.minimum(lcp + (1 << bit), max_lcp)
            left_hash = (
                self._reduced(self._prefixes[left_start + candidate] - left_prefix)
                * left_scale
            )
            right_hash = (
                self._reduced(self._prefixes[right_start + candidate] - right_prefix)
                * right_scale
            )
            lcp = np.where(self._reduced(left_hash - right_hash) == 0, candidate, lcp)
        return lcp

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each ``left`` suffix sorts strictly before its ``right`` counterpart."""
        lcp = self.common_extension(left, right)
        return self._suffixes.byte_after(left, lcp) < self._suffixes.byte_after(
            right, lcp
        )

    def _reduced(self, values: np.ndarray) -> np.ndarray:
        # In NumPy, floor division by a constant is several times faster than the modulo operator.
        return values - values // self._modulus * self._modulus


def sort_suffixes(
    suffixes: Suffixes, groups: np.ndarray, modulus: int = MODULUS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of each group.

    ``groups`` holds the group offsets into ``suffixes``. Each LCP is relative to the previous
    entry, and is -1 for the first entry of a group. Both results are exact even if hashes collide.
    """
    for base in np.random.default_rng(0).integers(2, modulus, MAX_ATTEMPTS).tolist():
        order = _mergesort(SuffixComparator(suffixes, base, modulus), groups)
        lcp = _compute_verified_lcp(suffixes, order, groups)
        if lcp is not None:
            return order, lcp
    raise RuntimeError(
        f"hashes modulo {modulus} collided in each of {MAX_ATTEMPTS} sorts"
    )


def _mergesort(comparison: SuffixComparator, groups: np.ndarray) -> np.ndarray:
    """Run a stable bottom-up mergesort, vectorizing all merges of each width across all groups."""
    sizes = np.diff(groups)
    pos_in_group = expand_ranges(0, sizes)
    order = np.arange(groups[-1])
    for level in range(int(sizes.max() - 1).bit_length()):
        width = 1 << level
        in_right_run = pos_in_group & width != 0
        right = np.flatnonzero(in_right_run)
        rank = pos_in_group[right] & (width - 1)
        # Binary search the left run for the insertion point of each entry in the right run.
        low, high = right - rank - width, right - rank
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) >> 1
            is_less = comparison.precedes(order[right[active]], order[mid])
            high[active[is_less]] = mid[is_less]
            low[active[~is_less]] = mid[~is_less] + 1
        # Insertion points are monotonic unless hashes collide. Enforce this so that the result is
        # always a permutation.
        from_right = np.zeros(len(order), bool)
        from_right[np.maximum.accumulate(low) + rank] = True
        merged = np.empty_like(order)
        merged[from_right], merged[~from_right] = (
            order[in_right_run],
            order[~in_right_run],
        )
        order = merged
    return order


def _compute_verified_lcp(
    suffixes: Suffixes, order: np.ndarray, groups: np.ndarray
) -> np.ndarray | None:
    """Compute the LCP array from the actual bytes, or return None if ``order`` is not sorted."""
    lengths = suffixes.lengths[order]
    width = int(lengths.max()) + 1
    padded = np.concatenate([suffixes.data, np.zeros(width, np.uint8)])
    suffix_bytes = sliding_window_view(padded, width)[suffixes.starts[order]]
    mismatch = suffix_bytes[1:] != suffix_bytes[:-1]
    mismatch[np.arange(len(mismatch)), np.minimum(lengths[1:], lengths[:-1])] = True
    match_len = mismatch.argmax(axis=1)
    out_of_order = suffixes.byte_after(order[1:], match_len) < suffixes.byte_after(
        order[:-1], match_len
    )
    lcp = np.append(-1, match_len)
    lcp[groups[:-1]] = -1
    return None if (out_of_order & (lcp[1:] >= 0)).any() else lcp
