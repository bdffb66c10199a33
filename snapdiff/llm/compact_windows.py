"""MinHash compact windows and related interval operations (Peng, Wang and Deng, 2023).

In the Cartesian tree of a hash sequence, each node is the minimum of an interval, and its children are the minima
of the subintervals to its left and right. All subsequences of the interval that contain the node share its hash as
their MinHash, so one row represents them all. Intervals below the minimum length are pruned, which leaves about
2n / length nodes for n tokens.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from snapdiff.llm.arrays import (
    GOLDEN_RATIO,
    mark_group_starts,
    lengths_to_offsets,
    ranges,
    splitmix64,
    word_hashes,
)


class Windows(NamedTuple):
    """Cartesian tree nodes: the `minimum` of [`left`, `right`] and its first, next and last positions (centers)."""

    minimum: np.ndarray
    left: np.ndarray
    right: np.ndarray
    center: np.ndarray
    next_center: np.ndarray
    last_center: np.ndarray

    def start_range(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last start of a subsequence of `length` that fits the interval and contains a center."""
        return np.maximum(self.left, self.center - length + 1), np.minimum(
            self.last_center, self.right - length + 1
        )


def shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word shingle hashes of all texts, and the shingle count per text."""
    tokens, n_words = word_hashes(texts)
    count = max(len(tokens) - shingle_words + 1, 0)
    shingles = tokens[:count].copy()
    for offset in range(1, shingle_words):
        shingles *= GOLDEN_RATIO
        shingles += tokens[offset : offset + count]
    n_shingles = np.maximum(n_words - shingle_words + 1, 0)
    return (
        splitmix64(shingles[ranges(lengths_to_offsets(n_words)[:-1], n_shingles)]),
        n_shingles,
    )


def _sliding_extrema(
    ufunc: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the sliding-window minimum or maximum, depending on `ufunc`."""
    current_size = 1
    while step := min(current_size, window_size - current_size):
        values = ufunc(values[:-step], values[step:])
        current_size = current_size + step
    return values


def local_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the positions of values that are the minimum of at least one sliding window."""
    window_minima = np.pad(
        _sliding_extrema(np.minimum, values, window_size), window_size - 1
    )
    return np.flatnonzero(
        _sliding_extrema(np.maximum, window_minima, window_size) == values
        if len(values) >= window_size
        else []
    )


def compact_windows(values: np.ndarray, counts: np.ndarray, min_length: int) -> Windows:
    """Return the Cartesian tree nodes that span at least `min_length` values.

    `values` holds concatenated sequences with lengths given by `counts`. All trees are built together, level by
    level. Tied minima in an interval share one node, so a text that repeats a phrase produces a flat tree rather
    than a degenerate chain. Only local minima can be nodes, so other positions are skipped.
    """
    left = lengths_to_offsets(counts)[:-1]
    length = counts
    levels = [(values[:0], *[left[:0]] * 5)]
    minima = local_minima(values, min_length)
    while (is_long_enough := length >= min_length).any():
        left = left[is_long_enough]
        length = length[is_long_enough]
        minima_starts = np.searchsorted(minima, left)
        n_minima = np.searchsorted(minima, left + length) - minima_starts
        offsets = lengths_to_offsets(n_minima)
        positions = minima[ranges(minima_starts, n_minima)]
        candidate_values = values[positions]
        minimum = np.minimum.reduceat(candidate_values, offsets[:-1])
        center_indices = np.flatnonzero(
            candidate_values == np.repeat(minimum, n_minima)
        )
        centers = positions[center_indices]
        bounds = np.searchsorted(center_indices, offsets)
        first, last = bounds[:-1], bounds[1:] - 1
        end = left + length
        levels.append(
            (
                minimum,
                left,
                end - 1,
                centers[first],
                centers[np.minimum(first + 1, last)],
                centers[last],
            )
        )
        stops = np.append(centers[1:], 0)
        stops[last] = end
        left, length = np.concatenate([left, centers + 1]), np.concatenate(
            [centers[first] - left, stops - centers - 1]
        )
    return Windows(*map(np.concatenate, zip(*levels, strict=True)))


def find_covered_ranges(
    group: np.ndarray, start: np.ndarray, stop: np.ndarray, min_coverage: int
) -> tuple[np.ndarray, ...]:
    """Return maximal ranges covered by at least `min_coverage` ranges of a group, as sorted (group, start, stop)."""
    endpoints = np.concatenate([group << 32 | start, group << 32 | stop])
    order = np.argsort(endpoints)
    endpoints = endpoints[order]
    coverage = np.cumsum(np.where(order < len(start), 1, -1))
    is_last_at_position = np.roll(mark_group_starts(endpoints), -1)
    crossings = endpoints[is_last_at_position][
        np.diff(coverage[is_last_at_position] >= min_coverage, prepend=False)
    ]
    return (
        crossings[::2] >> 32,
        crossings[::2] & 0xFFFFFFFF,
        crossings[1::2] & 0xFFFFFFFF,
    )
