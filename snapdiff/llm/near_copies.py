"""Near-duplicate matching of excerpts against all earlier candidate sources, without an all-pairs comparison.

Most shingles of a near duplicate and its source are repeated, so excerpts are first trimmed to spans dense in repeated
shingles, called cores. A common line surrounded by new text yields no core, and identical cores are deduplicated.
A shingle's posting list consists of the cores that contain it. Each query core is compared with the cores in its
posting lists in rounds of increasing size, until matches cover its shingles or no remaining candidate could match.
Query cores with the same candidates are grouped into a cell to avoid shuffling their text once per pair.

In a large cluster of near duplicates, many cores have a span that differs slightly too much to match any other core.
Two similarity bounds prune these without a comparison. First, a shingle counts once, however often it occurs in a core.
Second, if two cores are aligned (their shared shingles have the same relative positions), every gap in one is also a
gap in the other.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from snapdiff.llm.alignment import ROUNDING_TOLERANCE, Excerpts, align_pairs
from snapdiff.llm.arrays import (
    CACHED_CHUNK_BYTES,
    GOLDEN_RATIO,
    to_list_array,
    mark_group_starts,
    lengths_to_offsets,
    slice_by_weight,
    ranges,
    splitmix64,
    text_chunks,
)
from snapdiff.llm.compact_windows import find_covered_ranges, shingle_hashes
from snapdiff.llm.documents import DOC_KEY, place
from snapdiff.llm.tables import counted, outcome, materialize_scan
from snapdiff.llm.tallies import (
    BASE_TOTAL_FIELDS,
    Entries,
    AggregationSpec,
    any_repeat,
    columns_to_records,
    pack_records,
    unpack_records,
    join_key_totals,
)
from snapdiff.operators.joins import join_many_to_many, lookup
from snapdiff.session import full_parallelism

_ORDER = ["place", "text_hash", "start"]
_SOURCE = ["source_doc_id", "source_start_word", "source_end_word", "similarity"]
_MATCH = (
    "doc_id long, text_hash long, start_word int, end_word int, "
    "source_doc_id long, source_start_word int, source_end_word int, similarity double"
)
_MATCHES = f"array<struct<{_MATCH}>>"
_POSTINGS = (
    "excerpt long, borrowed binary, held array<struct<list: long, holders: long>>, "
    "repeats boolean, offset int, ties array<struct<earliest: long, shift: int, holders: long>>"
)
_STATE = f"excerpt long, astray long, borrowed binary, lists array<long>, anchor long, skips boolean, kept {_MATCHES}"
_SHINGLE = [("excerpt", "i8"), ("position", "i4")]
_USE = [*_SHINGLE, ("ago", "i4"), ("standing", "?")]
_LIST = [("list", "i8"), ("holders", "i8"), ("earliest", "i8")]
_LIST_TOTAL = [*BASE_TOTAL_FIELDS, *_LIST, ("origin", "i4")]
_BORROWED = [
    ("position", "i4"),
    ("ago", "i4"),
    ("standing", "?"),
    ("asked", "?"),
    *_LIST,
]
# Growth factor per round for the number of processed entries in each posting list.
_MORE_HOLDERS = 16
# All posting lists are processed in the same hash order, so the lists of one passage yield the same candidate pairs.
_TURN = "(hash(excerpt) / pow(2, 32) + 0.5D)"
# Query cores per cell, and the approximate maximum number of sources in each partition of a cell.
_CELL_CORES = 256
_PART_SOURCES = 1 << 10
# Sentinel threshold: a core with a duplicate shingle is never aligned with another, whatever the posting list size.
_ALWAYS_ASTRAY = 2**63 - 1
# Number of posting list entries that a task expands at once for its query shingles.
_LISTED = 1 << 19


def find_dense_spans(
    positions: np.ndarray,
    min_length: int,
    share: float,
    counts: np.ndarray | bool = True,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of the union of all dense spans, given marked `positions` in ascending order.

    A dense span starts and ends on a marked position, is at least `min_length` long, and has a marked fraction of at
    least `share`. Positions where `counts` is false add to the length but are excluded from that fraction.
    """
    gain = (1 - share) * lengths_to_offsets(np.broadcast_to(counts, len(positions)))
    penalty = share * (positions - np.arange(len(positions)))
    scores = gain[:-1] - penalty
    suffix_max = np.maximum.accumulate((gain[1:] - penalty)[::-1])[::-1]
    stops = positions[np.searchsorted(-suffix_max, ROUNDING_TOLERANCE - scores) - 1] + 1
    is_valid = (stops - positions >= min_length) & mark_group_starts(stops)
    return find_covered_ranges(
        np.zeros(is_valid.sum(), np.int64), positions[is_valid], stops[is_valid], 1
    )[1:]


def _find_dense_mark_ranges(
    is_text_start: np.ndarray,
    position: np.ndarray,
    min_length: int,
    share: float,
    counts: np.ndarray | bool = True,
) -> list[np.ndarray]:
    """Run `find_dense_spans` on many texts at once and return index ranges into `position`.

    `is_text_start` flags the first marked position of each text.
    """
    text_starts = np.flatnonzero(is_text_start)
    deltas = np.diff(position, prepend=0)
    sizes = np.diff(text_starts, append=len(position))
    # Pad the gaps between texts so that no dense span can cross a text boundary.
    deltas[text_starts] = (sizes + np.roll(sizes, 1)) / share + 2
    padded = np.cumsum(deltas)
    return [
        np.searchsorted(padded, bounds)
        for bounds in find_dense_spans(padded, min_length, share, counts)
    ]


def _deduplicate_by_core_and_list(
    rows: np.ndarray, core_idx: np.ndarray, list_ids: np.ndarray
) -> np.ndarray:
    """Return one index from `rows` per (core, posting list ID), sorted by that key."""
    rows = rows[mark_group_starts(core_idx[rows], list_ids[rows])]
    rows = rows[np.lexsort((list_ids[rows], core_idx[rows]))]
    return rows[mark_group_starts(core_idx[rows], list_ids[rows])]


def find_cores(
    excerpts: DataFrame, width: int, min_shingles: int, share: float
) -> DataFrame:
    """Return the spans of distinct `excerpts` whose fraction of repeated shingles is at least `share`.

    Identical spans are deduplicated, keeping the earliest. Words in an excerpt must be separated by single spaces.
    The cores' `excerpt` IDs increase in corpus order and are stable only once the result is materialized.
    """
    # A source may be shorter than its copy.
    min_length = math.ceil(share * min_shingles - ROUNDING_TOLERANCE)

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Entries:
        for chunk in text_chunks(batches, CACHED_CHUNK_BYTES):
            hashes, counts = shingle_hashes(chunk["text"], width)
            excerpt = np.repeat(chunk["excerpt"].to_numpy(), counts)
            position = ranges(np.zeros_like(counts), counts)
            yield columns_to_records(
                _SHINGLE, excerpt=excerpt, position=position
            ), columns_to_records(BASE_TOTAL_FIELDS, key=hashes)

    def extract_spans(repeats: np.ndarray, _: np.ndarray) -> dict:
        excerpt = repeats["excerpt"]
        position = repeats["position"]
        first, end = _find_dense_mark_ranges(
            mark_group_starts(excerpt), position, min_length, share
        )
        return {
            "excerpt": excerpt[first],
            "first": position[first],
            "size": position[end - 1] + 1 - position[first],
        }

    excerpts = excerpts.withColumn("excerpt", xxhash64(*_ORDER))
    agg_spec = AggregationSpec(_SHINGLE, BASE_TOTAL_FIELDS, any_repeat)
    schema = "excerpt long, first int, size int"
    dense_spans = join_key_totals(
        excerpts.select("excerpt", "text"),
        emit_shingles,
        agg_spec,
        extract_spans,
        schema,
    )
    text = expr(
        f"substring_index(substring_index(text, ' ', first + size + {width - 1}), ' ', {1 - width} - size)"
    )
    earliest = expr(
        "min(struct(place, text_hash, start + first AS start, start + first + size AS stop, doc_id))"
    )
    cores = (
        excerpts.join(dense_spans, "excerpt")
        .groupBy(text.alias("text"))
        .agg(earliest.alias("core"))
    )
    return (
        cores.select("core.*", "text")
        .orderBy(*_ORDER)
        .withColumn("excerpt", monotonically_increasing_id())
    )


def _emit_shingle_occurrences(width: int, batches: Iterator[pa.RecordBatch]) -> Entries:
    """Yield shingle occurrences and their partial posting list aggregates.

    `position` is the offset in the document, `ago` is the distance to the previous occurrence in the same core
    (0 if none), and `standing` is true if no existing match in `cuts` covers the occurrence.
    """
    for chunk in text_chunks(batches, CACHED_CHUNK_BYTES):
        hashes, counts = shingle_hashes(chunk["text"], width)
        cores, covered, start = (
            Excerpts(hashes, counts),
            chunk["cuts"].flatten(),
            chunk["start"].to_numpy(),
        )
        row = np.repeat(
            np.arange(len(chunk)), chunk["cuts"].value_lengths().fill_null(0).to_numpy()
        )
        bounds = (
            np.clip(covered.field(name).to_numpy() - start[row], 0, counts[row])
            for name in ("start", "stop")
        )
        n_starts, n_stops = (
            np.bincount(cores.offsets[row] + bound, minlength=len(hashes) + 1)
            for bound in bounds
        )
        lag = np.empty(len(hashes), np.int32)
        lag[cores.order], position = np.diff(cores.order, prepend=0), ranges(
            start, counts
        )
        flags = {
            "ago": lag * cores.again,
            "standing": np.cumsum(n_starts - n_stops)[:-1] == 0,
        }
        core_ids = chunk["excerpt"].to_numpy()
        excerpt = np.repeat(core_ids, counts)
        core_hashes = (
            np.repeat(splitmix64(core_ids.view(np.uint64) + GOLDEN_RATIO), counts)
            * ~cores.again
        )
        yield (
            columns_to_records(_USE, excerpt=excerpt, position=position, **flags),
            columns_to_records(
                _LIST_TOTAL,
                key=hashes,
                list=core_hashes,
                holders=~cores.again,
                earliest=excerpt,
                origin=position,
            ),
        )


def _combine_posting_lists(
    totals: np.ndarray, starts: np.ndarray
) -> dict[str, np.ndarray]:
    reducers = {"list": np.bitwise_xor, "holders": np.add, "earliest": np.minimum}
    lists = any_repeat(totals, starts) | {
        name: reducers[name].reduceat(totals[name], starts) for name in reducers
    }
    is_later = totals["earliest"] > np.repeat(
        lists["earliest"], np.diff(starts, append=len(totals))
    )
    return lists | {
        "origin": np.minimum.reduceat(
            np.where(is_later, np.iinfo(np.int32).max, totals["origin"]), starts
        )
    }


def _compute_core_alignments(
    uses: np.ndarray, lists: np.ndarray, core_idx: np.ndarray, n_cores: int
) -> dict:
    """Compute each core's `ties`: the `shift` of its frequent shingles relative to the `earliest` core containing them.

    A core's `offset` is its shift relative to the earliest core containing its most frequent shingles. Its near
    duplicates select the same reference core.
    """
    frequent = np.flatnonzero((lists["holders"] > _MORE_HOLDERS) & (uses["ago"] == 0))
    shift = uses["position"][frequent] - lists["origin"][frequent]
    columns = [
        core_idx[frequent],
        lists["earliest"][frequent],
        shift,
        lists["holders"][frequent],
    ]
    order = np.lexsort(columns[::-1])
    longest = order[
        np.roll(mark_group_starts(*(column[order] for column in columns[:3])), -1)
    ]
    core_idx, earliest, shift, list_sizes = (column[longest] for column in columns)
    max_sizes = np.zeros(n_cores, np.int64)
    offset = np.zeros(n_cores, np.int32)
    np.maximum.at(max_sizes, core_idx, list_sizes)
    most_frequent = np.flatnonzero(2 * list_sizes >= max_sizes[core_idx])
    reference_idx = most_frequent[mark_group_starts(core_idx[most_frequent])]
    offset[core_idx[reference_idx]] = shift[reference_idx]
    alignments = pa.StructArray.from_arrays(
        [earliest, shift, list_sizes], ["earliest", "shift", "holders"]
    )
    return {
        "offset": offset,
        "ties": to_list_array(np.bincount(core_idx, minlength=n_cores), alignments),
    }


def _aggregate_by_core(uses: np.ndarray, lists: np.ndarray) -> dict:
    is_core_start = mark_group_starts(uses["excerpt"])
    core_idx = np.cumsum(is_core_start) - 1
    n_cores = is_core_start.sum()
    is_repeat = uses["ago"] > 0
    borrowed = is_repeat | (uses["excerpt"] > lists["earliest"])
    has_uncovered = (
        np.bincount(core_idx[borrowed & uses["standing"]], minlength=n_cores) > 0
    )
    borrowed = np.flatnonzero(borrowed & has_uncovered[core_idx])
    columns = {name: uses[name][borrowed] for name in ("position", "ago", "standing")}
    records = columns_to_records(
        _BORROWED, **columns, **{name: lists[name][borrowed] for name, _ in _LIST}
    )
    list_rows = _deduplicate_by_core_and_list(
        np.arange(len(core_idx)), core_idx, lists["list"]
    )
    entries = pa.StructArray.from_arrays(
        [lists["list"][list_rows], lists["holders"][list_rows]], ["list", "holders"]
    )
    return {
        "excerpt": uses["excerpt"][is_core_start],
        "borrowed": pack_records(
            records, np.bincount(core_idx[borrowed], minlength=n_cores)
        ),
        "held": to_list_array(
            np.bincount(core_idx[list_rows], minlength=n_cores), entries
        ),
        "repeats": np.bincount(core_idx[is_repeat], minlength=n_cores) > 0,
    } | _compute_core_alignments(uses, lists, core_idx, n_cores)


def _build_core_postings(cores: DataFrame, found: DataFrame, width: int) -> DataFrame:
    """Return each core's posting lists (`held`) and its shingles that also occur in earlier text (`borrowed`).

    `borrowed` is empty if existing matches cover all of those shingles. Repeated shingles that occur in the same set
    of cores share a posting list, whose size is `holders`.

    `astray` is the alignment threshold. A shingle that occurs in more cores than this has the same position, relative
    to the core's offset, in this core as in the earliest one, so any two cores are aligned on such shingles.
    """
    span = expr(f"struct(start_word AS start, end_word - {width - 1} AS stop)")
    covered_spans = found.groupBy(place(), "text_hash").agg(
        collect_set(span).alias("cuts")
    )
    cores = cores.join(covered_spans, ["place", "text_hash"], "left").select(
        "excerpt", "start", "cuts", "text"
    )
    postings = join_key_totals(
        cores,
        partial(_emit_shingle_occurrences, width),
        AggregationSpec(_USE, _LIST_TOTAL, _combine_posting_lists),
        _aggregate_by_core,
        _POSTINGS,
    )
    earliest_offsets = postings.filter("size(ties) > 0").selectExpr(
        "excerpt AS earliest", "offset AS first_offset"
    )
    shifts = lookup(
        postings.select("excerpt", "offset", inline("ties")),
        earliest_offsets,
        ["earliest"],
        "inner",
    )
    unaligned = (
        shifts.filter("shift != offset - first_offset")
        .groupBy("excerpt")
        .agg(F.max("holders").alias("holders"))
    )
    threshold = when(col("repeats"), _ALWAYS_ASTRAY).otherwise(
        coalesce("holders", lit(_MORE_HOLDERS))
    )
    return postings.join(unaligned, "excerpt", "left").select(
        "excerpt", threshold.alias("astray"), "borrowed", "held"
    )


@dataclass(frozen=True)
class _MatchRound:
    """One round of comparing cores with their next candidates, after `met` entries per posting list are processed."""

    met: int
    width: int
    min_shingles: int
    share: float

    @property
    def upto(self) -> int:
        return max(self.met, 1) * _MORE_HOLDERS

    def _may_match(
        self, borrowed: np.ndarray, core_idx: np.ndarray, n_cores: int, share: float
    ) -> np.ndarray:
        """Flag cores where unfinished lists can supply a `share` of the distinct shingles around an uncovered one."""
        pending = borrowed["holders"] > self.met
        rows = np.flatnonzero(pending | (borrowed["ago"] > 0))
        position = borrowed["position"][rows]
        lag = borrowed["ago"][rows]
        # Extending a passage to the start of its run of marks costs nothing, so a repeat within that run never counts.
        is_run_start = mark_group_starts(
            core_idx[rows], position - np.arange(len(rows))
        )
        is_new = (lag == 0) | (
            position - lag < position[is_run_start][np.cumsum(is_run_start) - 1]
        )
        first, end = _find_dense_mark_ranges(
            mark_group_starts(core_idx[rows]),
            position,
            self.min_shingles,
            share,
            pending[rows] & is_new,
        )
        uncovered_cumsum = lengths_to_offsets(borrowed["standing"])
        candidate_starts = rows[first][
            uncovered_cumsum[rows[end - 1] + 1] > uncovered_cumsum[rows[first]]
        ]
        return np.bincount(core_idx[candidate_starts], minlength=n_cores) > 0

    def _to_ask(self, borrowed: np.ndarray, core_idx: np.ndarray) -> np.ndarray:
        """Return one index into `borrowed` for each posting list that a core must query.

        An undiscovered source shares only lists longer than `met`, so their shingles must form a dense span around an
        uncovered shingle. If that shingle occurs in more than `upto` cores, the shorter lists around it are finished
        first.
        """
        pending = borrowed["holders"] > self.met
        rows = np.flatnonzero(pending | (borrowed["ago"] > 0))
        first, end = _find_dense_mark_ranges(
            mark_group_starts(core_idx[rows]),
            borrowed["position"][rows],
            self.min_shingles,
            self.share,
        )
        span_rows = rows[ranges(first, end - first)]
        span_idx = np.repeat(np.arange(len(first)), end - first)
        span_rows, span_idx = (
            span_rows[pending[span_rows]],
            span_idx[pending[span_rows]],
        )
        uncovered = borrowed["standing"][span_rows]
        is_long = borrowed["holders"][span_rows] > self.upto
        has_long_list = (
            np.bincount(span_idx[uncovered & is_long], minlength=len(first)) > 0
        )
        return _deduplicate_by_core_and_list(
            span_rows[uncovered | (~is_long & has_long_list[span_idx])],
            core_idx,
            borrowed["list"],
        )

    def prepare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Apply the previous round's matches and yield each core's state for this round.

        `kept` holds the matches that cover a previously uncovered shingle, `lists` the posting lists to query, and
        `anchor` the earliest core in the longest of those lists. `skips` is true if no aligned candidate can match,
        given that each adds as many shingles of its own to a passage as it is missing from the query core.
        """
        for batch in batches:
            borrowed, counts = unpack_records(batch["borrowed"], _BORROWED)
            borrowed = borrowed.copy()
            matches = batch["matches"].flatten()
            match_offsets = lengths_to_offsets(
                batch["matches"].value_lengths().fill_null(0).to_numpy()
            )
            core_idx = np.repeat(np.arange(len(batch)), counts)
            keys = core_idx << 32 | borrowed["position"]
            key_prefix = np.repeat(np.arange(len(batch)), np.diff(match_offsets)) << 32
            first = np.searchsorted(
                keys, key_prefix | matches.field("start_word").to_numpy()
            )
            end = np.searchsorted(
                keys,
                key_prefix | matches.field("end_word").to_numpy() - self.width,
                side="right",
            )
            uncovered = borrowed["standing"]
            keep_mask = np.zeros(len(matches), bool)
            for i, span in enumerate(map(slice, first.tolist(), end.tolist())):
                keep_mask[i], uncovered[span] = uncovered[span].any(), False
            queried = self._to_ask(borrowed, core_idx)
            # Don't prune in the first round: it compares a core with itself, and a source that overlaps its copy
            # shares more than the `borrowed` shingles.
            if self.met:
                queried = queried[
                    self._may_match(borrowed, core_idx, len(batch), self.share)[
                        core_idx[queried]
                    ]
                ]
            aligned = batch["astray"].to_numpy() <= self.met
            skip_aligned = aligned & ~self._may_match(
                borrowed, core_idx, len(batch), 2 * self.share / (1 + self.share)
            )
            borrowed["asked"] = False
            borrowed["asked"][queried] = True
            n_lists = np.bincount(core_idx[queried], minlength=len(batch))
            anchors = np.zeros(len(batch), np.int64)
            longest_first = queried[
                np.lexsort((-borrowed["holders"][queried], core_idx[queried]))
            ]
            anchors[n_lists > 0] = borrowed["earliest"][
                longest_first[mark_group_starts(core_idx[longest_first])]
            ]
            is_query = n_lists > 0
            n_kept = np.diff(lengths_to_offsets(keep_mask)[match_offsets])
            state = {
                "excerpt": batch["excerpt"],
                "astray": batch["astray"],
                "borrowed": pack_records(
                    borrowed.compress(np.repeat(is_query, counts)), counts * is_query
                ),
                "lists": to_list_array(n_lists, borrowed["list"][borrowed["asked"]]),
                "anchor": anchors,
                "skips": skip_aligned,
                "kept": to_list_array(n_kept, matches.filter(keep_mask)),
            }
            yield pa.record_batch(state).filter(is_query | (n_kept > 0))

    def _pairs(
        self,
        cores: Excerpts,
        queried: np.ndarray,
        holders: np.ndarray,
        hash_ranks: np.ndarray,
    ) -> np.ndarray:
        """Return a boolean matrix of candidate pairs: query cores by the sources that follow them in `cores`.

        A source is a candidate if it is in this round's slice of the posting list of a `queried` position.
        """
        n_queries = len(cores.counts) - len(hash_ranks)
        postings = cores.order[((cores.text >= n_queries) & ~cores.again)[cores.order]]
        posting_sources = cores.text[postings] - n_queries
        ids = cores.ids[postings]
        first, end = (
            np.searchsorted(ids, cores.ids[queried], side=side)
            for side in ("left", "right")
        )
        pair_mask = np.zeros((n_queries, len(hash_ranks)), bool)
        for chunk in slice_by_weight(end - first, _LISTED):
            lengths = end[chunk] - first[chunk]
            source = posting_sources[ranges(first[chunk], lengths)]
            list_size = np.repeat(holders[chunk], lengths)
            rank = hash_ranks[source] * list_size
            in_round = (list_size <= self.upto) | (
                (self.met <= rank) & (rank < self.upto)
            )
            pair_mask[
                np.repeat(cores.text[queried[chunk]], lengths)[in_round],
                source[in_round],
            ] = True
        return pair_mask

    def _compare(
        self, queries: pa.RecordBatch, sources: pa.RecordBatch
    ) -> pa.RecordBatch:
        """Align query cores with a batch of sources and return the matching passages over uncovered shingles."""
        chunks = text_chunks([queries, sources], CACHED_CHUNK_BYTES)
        hashed = [shingle_hashes(chunk["text"], self.width) for chunk in chunks]
        cores = Excerpts(*map(np.concatenate, zip(*hashed, strict=True)))
        combined = pa.concat_batches(
            [side.select(["excerpt", "doc_id", *_ORDER]) for side in (queries, sources)]
        )
        excerpt, document, text_hash, start = (
            combined[name].to_numpy() for name in ("excerpt", *_ORDER)
        )
        borrowed, counts = unpack_records(queries["borrowed"], _BORROWED)
        shingle_idx = borrowed["position"] + np.repeat(
            (cores.offsets[:-1] - start)[: len(queries)], counts
        )
        uncovered = np.zeros(len(cores.ids), bool)
        queried = borrowed["asked"]
        uncovered[shingle_idx] = borrowed["standing"]
        pair_mask = self._pairs(
            cores,
            shingle_idx[queried],
            borrowed["holders"][queried],
            sources["turn"].to_numpy(),
        )
        pair_mask &= ~np.outer(
            queries["skips"].to_numpy(False), sources["in_step"].to_numpy(False)
        )
        if not self.met:
            pair_mask |= excerpt[len(queries) :] == excerpt[: len(queries), None]
        query, source = np.nonzero(
            pair_mask & (excerpt[len(queries) :] <= excerpt[: len(queries), None])
        )
        source += len(queries)
        # Use the same index on both sides of a self-pair, so a core with no duplicate shingles is known not to match.
        source = np.where(excerpt[source] == excerpt[query], query, source)
        # Within one text, a source must begin before the passage that repeats it.
        in_same_text = (document[query] == document[source]) & (
            text_hash[query] == text_hash[source]
        )
        max_shift = np.where(
            in_same_text, start[query] - start[source] - 1, cores.counts[source]
        )
        matches = align_pairs(
            cores, query, source, max_shift, self.min_shingles, self.share, uncovered
        )
        query, source = query[matches["pair"]], source[matches["pair"]]
        passages = {
            "start_word": start[query] + matches["start"],
            "end_word": start[query] + matches["stop"] + (self.width - 1),
            "source_doc_id": combined["doc_id"].take(source),
            "source_start_word": start[source] + matches["source_start"],
            "source_end_word": start[source]
            + matches["source_stop"]
            + (self.width - 1),
            "similarity": matches["similarity"].copy(),
        }
        return pa.record_batch(
            {name: combined[name].take(query) for name in ("excerpt", *DOC_KEY)}
            | passages
        )

    def _in_cells(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buffer each cell's query cores, which sort first, and stream its sources against them in chunks."""

        def split_by_key() -> Iterator[tuple[list, pa.RecordBatch]]:
            for chunk in text_chunks(batches):
                keys = [
                    chunk[name].to_numpy(zero_copy_only=False)
                    for name in ("cell", "part", "is_source")
                ]
                for start, stop in pairwise(
                    [*np.flatnonzero(mark_group_starts(*keys)).tolist(), len(chunk)]
                ):
                    yield [key[start] for key in keys], chunk[start:stop]

        queries = None
        for (_, _, is_source), group in groupby(split_by_key(), itemgetter(0)):
            if is_source:
                yield from (self._compare(queries, sources) for _, sources in group)
            else:
                queries = pa.concat_batches([batch for _, batch in group])

    def sources(self, queries: DataFrame, holders: DataFrame) -> DataFrame:
        """Return each cell's candidate sources for this round.

        A source must be in this round's slice of a posting list that is queried by a later core that does not skip it.
        """
        start, stop = self.met, self.upto
        in_round = f"holders <= {stop} OR floor({_TURN} * holders) BETWEEN {start} AND {stop - 1}"
        holders = holders.filter(f"holders > {start} AND ({in_round})").withColumn(
            "in_step", col("astray") <= start
        )
        # Alignment is computed only for longer posting lists, so no source is aligned in the first round.
        alignment_flags = expr(
            f"explode(if(skips OR {not start}, array(false), array(false, true)))"
        )
        requests = queries.withColumn("in_step", alignment_flags).withColumn(
            "list", explode("lists")
        )
        requests = requests.groupBy("cell", "list", "in_step").agg(
            F.max("excerpt").alias("last_asker")
        )
        sources = join_many_to_many(
            holders.select("excerpt", "list", "in_step"), requests, ["list", "in_step"]
        )
        sources = sources.filter("excerpt < last_asker").select(
            "cell", "excerpt", "in_step"
        )
        if not start:
            self_sources = queries.filter(col("astray") == _ALWAYS_ASTRAY).withColumn(
                "in_step", lit(False)
            )
            sources = sources.unionByName(self_sources.select(sources.columns))
        return sources.distinct()

    def matches(
        self, queries: DataFrame, sources: DataFrame, n_rows: int, cores: DataFrame
    ) -> DataFrame:
        """Return each query core's `matches` against its cell's sources, one per word range and longest first.

        `n_rows` is the combined row count of `queries` and `sources`.
        """
        query_rows = queries.select("cell", "excerpt", "borrowed", "skips")
        members = lookup(
            query_rows.unionByName(sources, allowMissingColumns=True),
            cores,
            ["excerpt"],
            "inner",
        )
        members = members.selectExpr(
            "*", "borrowed IS NULL AS is_source", f"{_TURN} AS turn"
        )
        partition_counts = sources.groupBy("cell").agg(
            ceil(F.count("*") / _PART_SOURCES).alias("parts")
        )
        salt = expr(
            "explode(if(is_source, array(pmod(xxhash64(excerpt), parts)), sequence(0, parts - 1)))"
        )
        members = members.join(broadcast(partition_counts), "cell").withColumn(
            "part", salt
        )
        n_partitions = min(
            full_parallelism(cores.sparkSession), math.ceil(n_rows / _CELL_CORES)
        )
        cells = members.repartition(n_partitions, "cell", "part").sortWithinPartitions(
            "cell", "part", "is_source"
        )
        passages = cells.mapInArrow(self._in_cells, f"excerpt long, {_MATCH}")
        spans = passages.groupBy("excerpt", *DOC_KEY, "start_word", "end_word").agg(
            F.min(struct(*_SOURCE)).alias("source")
        )
        match = struct(*DOC_KEY, "start_word", "end_word", "source.*").alias("match")
        ranked = sort_array(
            collect_list(struct(expr("start_word - end_word AS rank"), match))
        )
        return spans.groupBy("excerpt").agg(ranked["match"].alias("matches"))


def _assign_cells(queries: DataFrame) -> tuple[DataFrame, int]:
    """Assign cores with similar queries to the same `cell` and return them with their row count.

    All cells except the last are full.
    """
    ordered = queries.orderBy("anchor", "skips", "excerpt")
    numbered = ordered.withColumns(
        {"range": spark_partition_id(), "number": monotonically_increasing_id()}
    )
    numbered, count = counted(numbered, "asking-cores", share=1)
    # IDs have gaps between range partitions. A gap must not end a cell, since each gets its own copy of the sources.
    partition_stats = (
        sorted(numbered.groupBy("range").agg(F.min("number"), F.count("*")).collect())
        if count
        else []
    )
    id_offsets = [0] * (partition_stats[-1].range + 1 if partition_stats else 1)
    rows_before = 0
    for partition_id, first_id, size in partition_stats:
        id_offsets[partition_id], rows_before = (
            first_id - rows_before,
            rows_before + size,
        )
    rank = col("number") - lit(id_offsets)[col("range")]
    return numbered.withColumn("cell", floor(rank / _CELL_CORES)), count


def match_cores(
    cores: DataFrame, found: DataFrame, width: int, min_shingles: int, share: float
) -> list[DataFrame]:
    """Return passages among `cores` that cover repeated text not covered by `found`, as one DataFrame per round."""
    postings = outcome(
        cores.sparkSession,
        "core-postings",
        partial(_build_core_postings, cores, found, width),
        share=None,
    )
    posting_entries = postings.select("excerpt", "astray", inline("held"))
    pending = postings.filter("length(borrowed) > 0").withColumn(
        "matches", lit(None).cast(_MATCHES)
    )
    passages, n_processed = [], 0
    while True:
        match_round = _MatchRound(n_processed, width, min_shingles, share)
        prepared = pending.select(
            "excerpt", "astray", "borrowed", "matches"
        ).mapInArrow(match_round.prepare, _STATE)
        state = materialize_scan(prepared, "matched-cores")
        if n_processed:
            passages.append(state.select(inline("kept")))
        queries, n_queries = _assign_cells(state.filter("size(lists) > 0").drop("kept"))
        if not n_queries:
            return passages
        sources, n_sources = counted(
            match_round.sources(queries, posting_entries), "cell-sources"
        )
        matches = match_round.matches(queries, sources, n_queries + n_sources, cores)
        pending = queries.join(matches, "excerpt", "left")
        n_processed = match_round.upto
