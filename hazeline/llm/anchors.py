"""Content-defined selection of a sparse set of anchor positions for finding duplicate substrings.

Each window of ``length`` bytes is anchored at the start of its k-gram with the minimum hash
(Schleimer et al., "Winnowing", 2003). Identical windows select the same relative offset, and
adjacent windows usually share an anchor.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from hazeline.llm.arrays import hash_ranges, run_offsets

_BLOCK_SIZE = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Anchors:
    """Parallel arrays of anchors and the windows that selected them.

    Windows starting from ``first`` through ``last`` share the anchor at ``position``. ``key`` is
    the hash of the k-gram at that position, which all of these windows contain.
    """

    key: np.ndarray
    position: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def select(self, mask: np.ndarray) -> "Anchors":
        return Anchors(
            *(array[mask] for array in (self.key, self.position, self.first, self.last))
        )


@dataclass(frozen=True)
class Sampling:
    """Anchor selection for windows of ``length`` bytes. Deeper levels use longer k-grams."""

    length: int
    level: int = 0

    @property
    def choices(self) -> int:
        """The number of candidate anchor positions per window."""
        return max(1, (self.length * 2 // 3) >> (4 * self.level))

    @property
    def gram(self) -> int:
        """The length of the k-gram that is hashed to produce an anchor's key."""
        return self.length - self.choices + 1

    def deeper(self) -> "Sampling":
        return Sampling(self.length, self.level + 1)

    def anchors(self, data: np.ndarray, is_window_start: np.ndarray) -> Anchors:
        """Compute anchors for the windows of ``data`` that start where ``is_window_start`` is set."""
        blocks = [np.zeros((3, 0), np.int64)]
        for block_start in range(0, len(data), _BLOCK_SIZE):
            starts = np.flatnonzero(
                is_window_start[block_start : block_start + _BLOCK_SIZE]
            )
            if len(starts):
                minimizers = self._choose(
                    data[block_start : block_start + starts[-1] + self.length]
                )[starts]
                runs = run_offsets(minimizers, starts - np.arange(len(starts)))
                block_anchors = (
                    minimizers[runs[:-1]],
                    starts[runs[:-1]],
                    starts[runs[1:] - 1],
                )
                blocks.append(np.stack(block_anchors) + block_start)
        position, first, last = np.hstack(blocks)
        key_chunks = [
            hash_ranges(
                data[chunk[0] : chunk[-1] + self.gram],
                gram_starts,
                gram_starts + self.gram,
                self.level,
            )
            for chunk in np.array_split(position, len(position) // _BLOCK_SIZE + 1)
            if len(gram_starts := chunk - chunk[:1])
        ]
        key = np.concatenate([np.zeros(0, np.uint64), *key_chunks]).view(np.int64)
        return Anchors(key, position, first, last)

    def _choose(self, data: np.ndarray) -> np.ndarray:
        hashes = _reduce_sliding_windows(
            data.astype(np.uint32), self.gram, _combine_hashes
        )
        sort_keys = (hashes.astype(np.int64) << 31) | np.arange(len(hashes))
        return _reduce_sliding_windows(sort_keys, self.choices, np.minimum) & (
            2**31 - 1
        )


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left * _HASH_MULTIPLIER + (right ^ (right >> np.uint32(15)))
    ) * _HASH_MULTIPLIER


def _reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the covered width."""
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        values = combine(values[:-step], values[step:])
        covered_width += step
    return values


def resolve_periodic_anchors(
    anchors: Anchors, data: np.ndarray, text_ids: np.ndarray, sampling: Sampling
) -> tuple[Anchors, np.ndarray, np.ndarray]:
    """Prune anchors in spans that repeat a short pattern and so have an anchor in every period.

    ``text_ids`` identifies the text each anchor belongs to. Returns the remaining anchors,
    including those in each span's first period, and the first and last window of each span.
    """
    is_repeat = (anchors.key[1:] == anchors.key[:-1]) & (text_ids[1:] == text_ids[:-1])
    periods = np.where(is_repeat, np.diff(anchors.position), 0)
    runs = run_offsets(periods)
    keep_mask = np.ones(len(text_ids), bool)
    periodic_spans = []
    for run in np.flatnonzero(periods[runs[:-1]]):
        run_slice = slice(runs[run], runs[run + 1] + 1)
        period = periods[runs[run]]
        start = anchors.position[run_slice][0]
        stop = anchors.position[run_slice][-1] + sampling.gram
        last_window = stop - sampling.length
        if start + period <= last_window and period <= sampling.length:
            if np.array_equal(data[start : stop - period], data[start + period : stop]):
                keep_mask[run_slice] &= (anchors.first[run_slice] < start + period) | (
                    anchors.last[run_slice] > last_window
                )
                periodic_spans.append((start, last_window))
    return (
        anchors.select(keep_mask),
        *np.array(periodic_spans, np.int64).reshape(-1, 2).T,
    )
