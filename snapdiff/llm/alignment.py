"""Pairwise excerpt alignment: find passages in a query excerpt that are similar to passages in a source excerpt.

The query is covered with runs of shingles that also occur in the source. A chain of runs below the similarity
threshold is split at its largest gap. If neither excerpt has duplicate shingles, the runs are unambiguous and their
lengths determine the similarity, so these pairs are aligned in vectorized batches. The remaining pairs are
prefiltered and aligned individually.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import compress, count, pairwise
from operator import gt

import numpy as np

from snapdiff.llm.arrays import mark_group_starts, lengths_to_offsets, slice_by_weight
from snapdiff.llm.tallies import columns_to_records

BOUNDS = ["start", "stop", "source_start", "source_stop"]
_MATCH_DTYPE = [
    ("pair", "i8"),
    *((name, "i4") for name in BOUNDS),
    ("similarity", "f8"),
]
# Step sizes for extending a common run. Only the tail of the run is compared shingle by shingle.
_STRIDES = (64, 8)
# Number of shingles per batch of source lookups.
_LOOKUPS = 1 << 19
_LOW_32_MASK = 0xFFFFFFFF
ROUNDING_TOLERANCE = 1e-6


class Excerpts:
    """Concatenated shingle hash sequences with lengths given by `counts`.

    `ids` assigns an ID to each distinct shingle, and `order` sorts all positions by ID, then by position. For each
    position, `text` holds the excerpt index and `again` flags whether the shingle occurred earlier in that excerpt.
    """

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        self.counts = counts
        self.offsets = lengths_to_offsets(counts)
        self.text = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        order = np.argsort(hashes)
        sorted_ids = np.cumsum(mark_group_starts(hashes[order])) - 1
        self.order = np.sort(sorted_ids << 32 | order) & _LOW_32_MASK
        self.ids = np.empty(len(hashes), np.int64)
        self.again = np.empty(len(hashes), bool)
        self.ids[self.order], self.again[self.order] = sorted_ids, ~mark_group_starts(
            sorted_ids, self.text[self.order]
        )


class _SourceIndex:
    """Positional index of a source excerpt's `shingles`, reusable across alignments."""

    def __init__(self, shingles: list[int]):
        self.shingles = shingles
        self.last_place = dict(zip(shingles, count()))
        self.several_places = defaultdict(list)
        if len(self.last_place) < len(shingles):
            for pos in compress(
                count(), map(gt, map(self.last_place.get, shingles), count())
            ):
                self.several_places[shingles[pos]].append(pos)
            for shingle, positions in self.several_places.items():
                positions.append(self.last_place[shingle])


def _find_common_runs(
    query: list[int], source: _SourceIndex, max_shift: int
) -> list[tuple[int, int, int]]:
    """Scan `query` left to right and return the runs shared with `source` as (start, stop, shift into the source)."""
    runs = []
    shift = 0
    stop = 0
    source_ids = source.shingles
    shared_positions = list(
        compress(count(), map(source.last_place.__contains__, query))
    )
    cursor = 0
    while (cursor := bisect_left(shared_positions, stop, cursor)) < len(
        shared_positions
    ):
        start = shared_positions[cursor]
        cursor = cursor + 1
        source_positions = source.several_places.get(query[start]) or [
            source.last_place[query[start]]
        ]
        if not (n_allowed := bisect_right(source_positions, start + max_shift)):
            continue
        # If the shingle repeats in the source, pick the occurrence that best continues the previous run.
        expected_pos = start + shift
        nearest = bisect_left(source_positions, expected_pos, hi=n_allowed - 1)
        if (
            nearest
            and expected_pos - source_positions[nearest - 1]
            <= source_positions[nearest] - expected_pos
        ):
            nearest -= 1
        shift = source_positions[nearest] - start
        stop = start + 1
        end = min(len(query), len(source_ids) - shift)
        for stride in _STRIDES:
            while (
                stop + stride <= end
                and query[stop : stop + stride]
                == source_ids[stop + shift : stop + shift + stride]
            ):
                stop += stride
        while stop < end and query[stop] == source_ids[stop + shift]:
            stop += 1
        runs.append((start, stop, shift))
    return runs


def _find_similar_chains(
    query: list[int],
    source: _SourceIndex,
    max_shift: int,
    min_shingles: int,
    min_similarity: float,
) -> list[tuple]:
    chains = [_find_common_runs(query, source, max_shift)]
    matches = []
    while chains:
        runs = chains.pop()
        if not runs or runs[-1][1] - runs[0][0] < min_shingles:
            continue
        source_start = min(start + shift for start, _, shift in runs)
        bounds = (
            runs[0][0],
            runs[-1][1],
            source_start,
            max(stop + shift for _, stop, shift in runs),
        )
        gaps = [curr[0] - prev[1] for prev, curr in pairwise(runs)]
        # A long match must not absorb an unmatched span that is long enough to be a passage itself.
        similarity = float(max(gaps, default=0) < min_shingles)
        if gaps and similarity:
            query_set = set(query[bounds[0] : bounds[1]])
            source_set = set(source.shingles[bounds[2] : bounds[3]])
            n_shared = len(query_set & source_set)
            similarity = n_shared / (len(query_set) + len(source_set) - n_shared)
        if similarity >= min_similarity:
            matches.append((*bounds, similarity))
        else:
            split_scores = [
                curr[0] - prev[1] + abs(curr[2] - prev[2])
                for prev, curr in pairwise(runs)
            ]
            split_idx = split_scores.index(max(split_scores)) + 1
            chains += [runs[split_idx:], runs[:split_idx]]
    return matches


def align_pair(
    query: np.ndarray,
    source: np.ndarray,
    max_shift: int,
    min_shingles: int,
    min_similarity: float,
) -> list[tuple]:
    """Align two shingle hash sequences and return the `BOUNDS` and similarity of each matching passage."""
    # Most excerpts are short enough that NumPy call overhead exceeds the cost of a Python loop.
    return _find_similar_chains(
        query.tolist(),
        _SourceIndex(source.tolist()),
        max_shift,
        min_shingles,
        min_similarity,
    )


def _runs(
    ids: list[np.ndarray],
    query: np.ndarray,
    source: np.ndarray,
    position_by_id: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Match each shingle to its last occurrence in the pair's source and return runs as (pair, start, stop, shift).

    `position_by_id` is a scratch buffer with one slot per ID. It must be zeroed on entry and is zeroed on return.
    """
    query_ids = [ids[excerpt_idx] for excerpt_idx in query.tolist()]
    source_positions = []
    offsets = lengths_to_offsets(list(map(len, query_ids)))
    for first, end in pairwise(
        [*np.flatnonzero(mark_group_starts(source)).tolist(), len(source)]
    ):
        source_ids = ids[source[first]]
        # Number positions from 2 so that none is consecutive with 0, the sentinel for a missing shingle.
        position_by_id[source_ids] = np.arange(2, len(source_ids) + 2)
        source_positions.append(
            position_by_id.take(np.concatenate(query_ids[first:end]))
        )
        position_by_id[source_ids] = 0
    source_positions = np.concatenate(source_positions)
    is_boundary = np.ones(len(source_positions) + 1, bool)
    is_shared = source_positions > 0
    is_boundary[1:-1] = np.diff(source_positions) != 1
    is_boundary[offsets] = True
    start = np.flatnonzero(is_boundary[:-1] & is_shared)
    stop = np.flatnonzero(is_boundary[1:] & is_shared) + 1
    pair = np.repeat(np.arange(len(query)), np.diff(np.searchsorted(start, offsets)))
    pair_offsets = offsets[pair]
    return (
        pair,
        start - pair_offsets,
        stop - pair_offsets,
        source_positions[start] - 2 - (start - pair_offsets),
    )


def _match_unique_shingle_runs(
    runs: list, is_eligible: Callable, min_shingles: int, min_similarity: float
) -> Iterator[np.ndarray]:
    """Vectorized `_find_similar_chains` for excerpts without duplicate shingles. Splits all chains together."""
    pair, start, stop, shift = runs
    is_chain_start = mark_group_starts(pair)
    while len(pair):
        first = np.flatnonzero(is_chain_start)
        chain_sizes = np.diff(first, append=len(pair))
        gaps = start - np.roll(stop, 1)
        split_scores = gaps + np.abs(shift - np.roll(shift, 1))
        gaps[first], split_scores[first] = 0, -1
        query_start = start[first]
        query_stop = stop[first + chain_sizes - 1]
        source_start = np.minimum.reduceat(start + shift, first)
        source_stop = np.maximum.reduceat(stop + shift, first)
        n_shared = np.add.reduceat(stop - start, first)
        similarity = n_shared / (
            query_stop - query_start + source_stop - source_start - n_shared
        )
        is_active = is_eligible(pair[first], query_start, query_stop)
        is_match = (
            is_active
            & (np.maximum.reduceat(gaps, first) < min_shingles)
            & (similarity >= min_similarity)
        )
        columns = zip(
            _MATCH_DTYPE,
            (
                pair[first],
                query_start,
                query_stop,
                source_start,
                source_stop,
                similarity,
            ),
            strict=True,
        )
        yield columns_to_records(
            _MATCH_DTYPE, **{name: column[is_match] for (name, _), column in columns}
        )
        packed_splits = np.maximum.reduceat(
            split_scores << 32 | _LOW_32_MASK - np.arange(len(pair)), first
        )
        is_chain_start[_LOW_32_MASK - (packed_splits & _LOW_32_MASK)] = True
        remaining = np.flatnonzero(np.repeat(is_active & ~is_match, chain_sizes))
        pair, start, stop, shift, is_chain_start = (
            column[remaining] for column in (pair, start, stop, shift, is_chain_start)
        )


def _find_candidate_pairs(
    runs: list,
    is_eligible: Callable,
    count_first_seen: Callable,
    min_shingles: int,
    min_similarity: float,
) -> np.ndarray:
    """Return the pairs with an eligible chain whose gaps are neither too long nor too diverse for the pair's overlap."""
    pair, start, stop, _ = runs
    is_chain_start = mark_group_starts(pair)
    gap_start = np.where(is_chain_start, start, np.roll(stop, 1))
    n_shared = np.bincount(pair, count_first_seen(pair, start, stop))[pair]
    n_unshared = np.maximum(count_first_seen(pair, gap_start, start), start > gap_start)
    is_chain_start |= (start - gap_start >= min_shingles) | (
        n_shared + ROUNDING_TOLERANCE < min_similarity * (n_shared + n_unshared)
    )
    pair = pair[is_chain_start]
    return np.unique(
        pair[
            is_eligible(pair, start[is_chain_start], stop[np.roll(is_chain_start, -1)])
        ]
    )


def align_pairs(
    excerpts: Excerpts,
    query: np.ndarray,
    source: np.ndarray,
    max_shift: np.ndarray,
    min_shingles: int,
    min_similarity: float,
    position_mask: np.ndarray | None = None,
) -> np.ndarray:
    """Align each `query` excerpt with its `source` and return sorted matches as `pair`, `BOUNDS` and `similarity`.

    A run may occur at most `max_shift` positions later in the source. If `position_mask` is given, only passages
    that overlap a selected position are returned.
    """
    ids = [
        excerpts.ids[start:stop] for start, stop in pairwise(excerpts.offsets.tolist())
    ]
    position_by_id = np.zeros(len(excerpts.ids), np.int32)
    query_offsets = excerpts.offsets[query]

    def make_range_counter(mask: np.ndarray) -> Callable:
        prefix_sums = lengths_to_offsets(mask)
        return (
            lambda pair, start, stop: prefix_sums[query_offsets[pair] + stop]
            - prefix_sums[query_offsets[pair] + start]
        )

    count_first_seen = make_range_counter(~excerpts.again)
    count_selected = make_range_counter(
        np.ones_like(excerpts.again) if position_mask is None else position_mask
    )

    def is_eligible(
        pair: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        return (stop - start >= min_shingles) & (count_selected(pair, start, stop) > 0)

    has_duplicates = np.bincount(excerpts.text[excerpts.again], minlength=len(ids)) > 0
    is_vectorizable = (
        ~has_duplicates[query]
        & ~has_duplicates[source]
        & (max_shift >= excerpts.counts[source] - 1)
    )
    pairs = np.flatnonzero((query != source) | has_duplicates[query] | (max_shift >= 0))
    pairs = pairs[np.argsort(source[pairs])]
    vectorized_matches = []
    fallback_matches = []
    indexed_source = None
    source_index = None
    for batch in slice_by_weight(excerpts.counts[query[pairs]], _LOOKUPS):
        pair, *bounds = _runs(
            ids, query[pairs[batch]], source[pairs[batch]], position_by_id
        )
        runs = [pairs[batch][pair], *bounds]
        vectorized_mask = is_vectorizable[runs[0]]
        vectorized_matches += _match_unique_shingle_runs(
            [column[vectorized_mask] for column in runs],
            is_eligible,
            min_shingles,
            min_similarity,
        )
        for pair_idx in _find_candidate_pairs(
            [column[~vectorized_mask] for column in runs],
            is_eligible,
            count_first_seen,
            min_shingles,
            min_similarity,
        ).tolist():
            if source[pair_idx] != indexed_source:
                indexed_source = source[pair_idx]
                source_index = _SourceIndex(ids[source[pair_idx]].tolist())
            pair_matches = _find_similar_chains(
                ids[query[pair_idx]].tolist(),
                source_index,
                int(max_shift[pair_idx]),
                min_shingles,
                min_similarity,
            )
            fallback_matches += [(pair_idx, *match) for match in pair_matches]
    matches = np.concatenate(
        [*vectorized_matches, np.array(fallback_matches, _MATCH_DTYPE)]
    )
    matches = matches.compress(
        is_eligible(matches["pair"], matches["start"], matches["stop"])
    )
    return matches.take(np.argsort(matches["pair"] << 32 | matches["start"]))
