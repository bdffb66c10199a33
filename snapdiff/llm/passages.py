"""Detect and remove passages that are exact or near duplicates of earlier text.

1. Compute each text's compact windows (ranges of subsequences that share a min-hash) under several hash functions.
2. Link every window of a repeated min-hash to that hash's first occurrence, which resolves most duplicates.
3. Generate a candidate pair wherever windows from enough hash functions overlap and point to the same source.
4. Align the candidates and keep those whose word shingles meet the Jaccard similarity threshold.
5. The first document with a min-hash may contain only a fragment of a passage that later documents share. To catch
   these, subsequences not covered in step 4 whose min-hashes all repeat are grouped by exact content.
6. A first occurrence can also mask the source of a near duplicate. Remaining subsequences that share enough
   min-hashes with earlier text are therefore compared with the other occurrences of those hashes, until one
   matches or none are left (see `near_copies`).

After step 5, no exact duplicate of the minimum length remains. Near duplicates are found with high probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    lead,
    lit,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from snapdiff.llm.alignment import BOUNDS, Excerpts, align_pair, align_pairs
from snapdiff.llm.arrays import (
    CACHED_CHUNK_BYTES,
    CHUNK_BYTES,
    to_list_array,
    mark_group_starts,
    lengths_to_offsets,
    slice_by_weight,
    ranges,
    splitmix64,
    text_chunks,
)
from snapdiff.llm.compact_windows import (
    compact_windows,
    find_covered_ranges,
    shingle_hashes,
)
from snapdiff.llm.documents import (
    DOC_KEY,
    WORD_PATTERN,
    apply_text_edits,
    select_keyed_texts,
    place,
)
from snapdiff.llm.near_copies import find_cores, match_cores
from snapdiff.llm.tables import (
    outcome,
    saved,
    materialize_scan,
    prepare_small_join_side,
    use_small_batches,
)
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
from snapdiff.operators.combine import union_all
from snapdiff.operators.joins import lookup

_RANGES = "place long, start int, stop int, source_place long, source_start int, source_stop int"
_EXCERPTS = "place long, start int, stop int, doc_id long, text_hash long, text string"
_MATCH = "struct<start: int, stop: int, source_start: int, source_stop: int, similarity: double>"
_SEQUENCES = "content long, doc_id long, text_hash long, position int"
_PASSAGE = [
    "start_word",
    "end_word",
    "source_doc_id",
    "source_start_word",
    "source_end_word",
    "similarity",
]
_STARTS = [("place", "i8"), ("start", "i4"), ("stop", "i4")]
_WINDOW = [*_STARTS, ("center", "i4")]
_FIRST_HOLDER = [*BASE_TOTAL_FIELDS, ("place", "i8"), ("origin", "i4")]
_SHARED = [
    ("signature", "u8"),
    ("source_place", "i8"),
    ("start", "i4"),
    ("stop", "i4"),
    ("shift", "i4"),
]
_SEQUENCE = [
    ("doc_id", "i8"),
    ("has_no_id", "?"),
    ("text_hash", "i8"),
    ("position", "i4"),
]
# Source excerpt bounds are rounded to multiples of this, so many candidates can reuse the same few excerpts.
_GRID = 16


@dataclass(frozen=True)
class PassageSearch:
    """Thresholds for repeated passages, including how many of the `hashes` must match to trigger verification.

    With the defaults, a pair of subsequences exactly at the similarity threshold shares enough hashes 98% of the time.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    hashes: int = 6
    min_shared_hashes: int = 3

    def __post_init__(self):
        sizes_valid = (
            1 <= self.shingle_words <= self.min_words
            and 1 <= self.min_shared_hashes <= self.hashes
        )
        if not sizes_valid or not 0 < self.min_similarity <= 1:
            raise ValueError(f"invalid settings: {self}")

    @property
    def min_shingles(self) -> int:
        return self.min_words - self.shingle_words + 1


def _cast_to_int32(**columns: np.ndarray) -> dict[str, np.ndarray]:
    return {name: values.astype(np.int32) for name, values in columns.items()}


def _emit_signature_windows(
    search: PassageSearch, batches: Iterator[pa.RecordBatch]
) -> Entries:
    """Yield compact windows with their min-hash signatures.

    All minimum-length subsequences starting in [`start`, `stop`) have the signature `key`. `origin` is the first
    position of the min-hash shingle in the text, and `center` is its position in this window.
    """
    for chunk in text_chunks(batches, CACHED_CHUNK_BYTES):
        shingles, counts = shingle_hashes(chunk["text"], search.shingle_words)
        offsets = lengths_to_offsets(counts)
        places = chunk["place"].to_numpy()
        shingle_to_text = np.repeat(np.arange(len(counts)), counts)
        for seed in splitmix64(np.arange(1, search.hashes + 1, dtype=np.uint64)):
            nodes = compact_windows(
                splitmix64(shingles ^ seed), counts, search.min_shingles
            )
            order = np.argsort(nodes.minimum)
            order = order[
                np.argsort(
                    np.cumsum(mark_group_starts(nodes.minimum[order])) << 32
                    | nodes.center[order]
                )
            ]
            nodes = nodes._make(column[order] for column in nodes)
            text_idx = shingle_to_text[nodes.center]
            is_origin = mark_group_starts(nodes.minimum, text_idx)
            window_places = places[text_idx]
            text_offset = offsets[text_idx]
            origin = nodes.center[is_origin][np.cumsum(is_origin) - 1] - text_offset
            center = np.where(is_origin, nodes.next_center, nodes.center) - text_offset
            first, last = nodes.start_range(search.min_shingles)
            # Min-hash values skew small, so rehash them to distribute the keys evenly.
            key = splitmix64(nodes.minimum)
            yield (
                columns_to_records(
                    _WINDOW,
                    place=window_places,
                    start=first - text_offset,
                    stop=last + 1 - text_offset,
                    center=center,
                ),
                columns_to_records(
                    _FIRST_HOLDER,
                    key=key,
                    wanted=center > origin,
                    place=window_places,
                    origin=origin,
                ),
            )


def _combine_first_occurrences(
    holders: np.ndarray, starts: np.ndarray
) -> dict[str, np.ndarray]:
    first_place = np.minimum.reduceat(holders["place"], starts)
    is_later = holders["place"] > np.repeat(
        first_place, np.diff(starts, append=len(holders))
    )
    origin = np.minimum.reduceat(
        np.where(is_later, np.iinfo(np.int32).max, holders["origin"]), starts
    )
    return {
        "wanted": np.logical_or.reduceat(holders["wanted"] | is_later, starts),
        "place": first_place,
        "origin": origin,
    }


def _find_shared_windows(texts: DataFrame, search: PassageSearch) -> DataFrame:
    """Return the `windows` with a repeated signature per `place`, each with its first occurrence and `shift` to it."""

    def pack_by_document(windows: np.ndarray, first_occurrences: np.ndarray) -> dict:
        source_columns = {
            "signature": first_occurrences["key"],
            "source_place": first_occurrences["place"],
        }
        shift = first_occurrences["origin"] - windows["center"]
        records = columns_to_records(
            _SHARED,
            start=windows["start"],
            stop=windows["stop"],
            shift=shift,
            **source_columns,
        )
        places, counts = np.unique(windows["place"], return_counts=True)
        return {
            "place": places,
            "windows": pack_records(records.take(np.argsort(windows["place"])), counts),
        }

    agg_spec = AggregationSpec(_WINDOW, _FIRST_HOLDER, _combine_first_occurrences)
    schema = "place long, windows binary"
    shared_windows = join_key_totals(
        texts.select("place", "text"),
        partial(_emit_signature_windows, search),
        agg_spec,
        pack_by_document,
        schema,
    )
    return shared_windows.groupBy("place").agg(
        sort_array(collect_list("windows")).alias("windows")
    )


def _unpack_window_columns(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Unpack a batch of shared windows into columns, adding each window's `place` and batch `row` index."""
    windows, counts = unpack_records(batch["windows"].flatten(), _SHARED)
    row_idx = np.repeat(
        np.repeat(np.arange(len(batch)), batch["windows"].value_lengths().to_numpy()),
        counts,
    )
    columns = {name: windows[name].astype(np.int64) for name, _ in _SHARED}
    return columns | {"row": row_idx, "place": batch["place"].to_numpy()[row_idx]}


def _is_repeat_occurrence(windows: dict[str, np.ndarray]) -> np.ndarray:
    return (windows["source_place"] != windows["place"]) | (windows["shift"] != 0)


def _candidates(
    windows: dict[str, np.ndarray], search: PassageSearch
) -> pa.RecordBatch:
    """Return padded word ranges where enough windows point to one source, with the matching source ranges."""
    repeat_idx = np.flatnonzero(_is_repeat_occurrence(windows))
    repeat_idx = repeat_idx[
        np.lexsort((windows["source_place"][repeat_idx], windows["row"][repeat_idx]))
    ]
    windows = {name: column[repeat_idx] for name, column in windows.items()}
    is_group_start = mark_group_starts(windows["place"], windows["source_place"])
    pair_idx = np.cumsum(is_group_start) - 1
    margin = search.min_words
    group, start, stop = find_covered_ranges(
        pair_idx, windows["start"], windows["stop"], search.min_shared_hashes
    )
    group, start, stop = find_covered_ranges(
        group, np.maximum(start - margin, 0), stop + search.min_words + margin, 1
    )
    # Locate each candidate in its source using the shifts of the windows that overlap it.
    first_overlap = np.searchsorted(
        group << 32 | stop, pair_idx << 32 | windows["start"], side="right"
    )
    overlap_counts = (
        np.searchsorted(group << 32 | start, pair_idx << 32 | windows["stop"])
        - first_overlap
    )
    candidate_idx = ranges(first_overlap, overlap_counts)
    window_idx = np.repeat(np.arange(len(pair_idx)), overlap_counts)
    min_shift = np.full(len(group), 1 << 31)
    max_shift = np.full(len(group), -(1 << 31))
    np.minimum.at(min_shift, candidate_idx, windows["shift"][window_idx])
    np.maximum.at(max_shift, candidate_idx, windows["shift"][window_idx])
    source_range = _cast_to_int32(
        source_start=np.maximum(start + min_shift, 0) // _GRID * _GRID,
        source_stop=(np.maximum(stop + max_shift, 0) // _GRID + 1) * _GRID,
    )
    target_range = {"place": windows["place"][is_group_start][group]} | _cast_to_int32(
        start=start, stop=stop
    )
    return pa.record_batch(
        target_range
        | {"source_place": windows["source_place"][is_group_start][group]}
        | source_range
    )


def _join_intervals(
    search: PassageSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's candidates and, with a null source, the start ranges where every signature repeats."""
    for windows in map(_unpack_window_columns, batches):
        yield _candidates(windows, search)
        is_group_start = mark_group_starts(windows["place"])
        group, start, stop = find_covered_ranges(
            np.cumsum(is_group_start) - 1,
            windows["start"],
            windows["stop"],
            search.hashes,
        )
        nulls = pa.nulls(len(group), pa.int32())
        null_source = {
            "source_place": nulls.cast(pa.int64()),
            "source_start": nulls,
            "source_stop": nulls,
        }
        yield pa.record_batch(
            {"place": windows["place"][is_group_start][group]}
            | _cast_to_int32(start=start, stop=stop)
            | null_source
        )


def _slice_word_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, CACHED_CHUNK_BYTES):
        words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(chunk["text"]))
        offsets, word_ranges = (
            words.offsets.to_numpy().astype(np.int64),
            chunk["ranges"].flatten(),
        )
        text_idx = np.repeat(
            np.arange(len(chunk)), chunk["ranges"].value_lengths().to_numpy()
        )
        bounds = {
            name: word_ranges.field(name).to_numpy() for name in ("start", "stop")
        }
        start, stop = (
            np.minimum(offsets[text_idx] + bound, offsets[text_idx + 1])
            for bound in bounds.values()
        )
        for part in slice_by_weight(stop - start, CACHED_CHUNK_BYTES):
            lengths, keys = stop[part] - start[part], chunk.select(
                ["place", *DOC_KEY]
            ).take(text_idx[part])
            excerpt_words = to_list_array(
                lengths, words.values.take(ranges(start[part], lengths))
            )
            range_columns = {"place": keys["place"]} | {
                name: bound[part] for name, bound in bounds.items()
            }
            excerpt_texts = pc.binary_join(
                excerpt_words, pa.scalar(" ", chunk["text"].type)
            )
            yield pa.record_batch(
                range_columns
                | {name: keys[name] for name in DOC_KEY}
                | {"text": excerpt_texts}
            )


def _extract_excerpts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Extract the `text` of each word range [`start`, `stop`) in `wanted`, joining to documents on `place`."""
    ranges_by_doc = wanted.groupBy("place").agg(
        sort_array(collect_set(struct("start", "stop"))).alias("ranges")
    )
    texts_with_ranges = texts.join(
        prepare_small_join_side(saved(ranges_by_doc, "wanted-ranges")), "place"
    )
    return texts_with_ranges.select("place", *DOC_KEY, "ranges", "text").mapInArrow(
        _slice_word_ranges, _EXCERPTS
    )


def align(
    own: np.ndarray, source: np.ndarray, max_shift: int, search: PassageSearch
) -> list[tuple]:
    """Return (start, stop, source start, source stop, similarity) for each passage of `own` similar to one in `source`.

    Both inputs are shingle hashes. A chain of matching runs below the similarity threshold is split at its widest gap.
    """
    return align_pair(
        own, source, max_shift, search.min_shingles, search.min_similarity
    )


def align_texts(
    own: pa.Array, source: pa.Array, max_shift: pa.Array, search: PassageSearch
) -> Iterator[list[tuple]]:
    """Align each pair of texts as in `align`. A text shared by neighbouring pairs is hashed and indexed only once."""
    for part in slice_by_weight(
        pc.binary_length(own).to_numpy() + pc.binary_length(source).to_numpy(),
        CHUNK_BYTES,
    ):
        texts = pa.concat_arrays([own[part], source[part]]).dictionary_encode()
        chunks = text_chunks(
            [pa.record_batch({"text": texts.dictionary})], CACHED_CHUNK_BYTES
        )
        hashed_chunks = [
            shingle_hashes(chunk["text"], search.shingle_words) for chunk in chunks
        ]
        excerpts = Excerpts(*map(np.concatenate, zip(*hashed_chunks, strict=True)))
        target_idx, source_idx = texts.indices.to_numpy().reshape(2, -1)
        shift_limits = max_shift[part].to_numpy()
        alignments = align_pairs(
            excerpts,
            target_idx,
            source_idx,
            shift_limits,
            search.min_shingles,
            search.min_similarity,
        )
        matches = alignments[[*BOUNDS, "similarity"]].tolist()
        pair_offsets = np.searchsorted(
            alignments["pair"], np.arange(len(target_idx) + 1)
        ).tolist()
        yield from (matches[start:stop] for start, stop in pairwise(pair_offsets))


def _align_pairs(pairs: DataFrame, search: PassageSearch) -> DataFrame:
    """Align each excerpt with its paired source and return one row per matching passage."""

    @arrow_udf(f"array<{_MATCH}>")
    def find_matches(own: pa.Array, source: pa.Array, max_shift: pa.Array) -> pa.Array:
        matches = align_texts(own, source, max_shift, search)
        fields = [
            (name, pa.int32())
            for name in ("start", "stop", "source_start", "source_stop")
        ]
        return pa.array(
            list(matches), pa.list_(pa.struct([*fields, ("similarity", pa.float64())]))
        )

    pairs = pairs.filter("source_place < place OR source_text_hash <= text_hash")
    # Within the same text, the source must start before its duplicate.
    in_same_text = expr("source_place = place AND source_text_hash = text_hash")
    max_shift = when(in_same_text, col("start") - col("source_start") - 1).otherwise(
        col("source_stop")
    )
    last_word_offset = search.shingle_words - 1
    return pairs.withColumn(
        "match", explode(find_matches("text", "source_text", max_shift))
    ).selectExpr(
        *DOC_KEY,
        "start + match.start AS start_word",
        f"start + match.stop + {last_word_offset} AS end_word",
        "source_doc_id",
        "source_start + match.source_start AS source_start_word",
        f"source_start + match.source_stop + {last_word_offset} AS source_end_word",
        "match.similarity",
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, search: PassageSearch
) -> DataFrame:
    source_keys = ["source_place", "source_start", "source_stop"]
    word_ranges = candidates.select("place", "start", "stop").union(
        candidates.select(*source_keys)
    )
    excerpts = materialize_scan(
        _extract_excerpts(texts, word_ranges).distinct(), "excerpts"
    )
    source_excerpts = excerpts.toDF(*(f"source_{name}" for name in excerpts.columns))
    pairs = lookup(
        candidates.join(excerpts, ["place", "start", "stop"]),
        source_excerpts,
        source_keys,
        "inner",
    )
    return _align_pairs(pairs, search)


def _find_uncovered_ranges(
    exact_candidates: DataFrame, verified: DataFrame, min_words: int
) -> DataFrame:
    """Return the word ranges of exact-duplicate candidates that are not contained in any verified passage."""

    def to_sweep_events(
        df: DataFrame, start: str, stop: str, candidate_delta: int, verified_delta: int
    ) -> DataFrame:
        stack_expr = f"stack(2, {start}, {candidate_delta}, {verified_delta}, {stop}, {-candidate_delta}, {-verified_delta}) AS (start, suspect, cut)"
        return df.selectExpr("place", stack_expr)

    verified_events = to_sweep_events(
        verified.select("*", place()),
        "start_word",
        f"end_word - {min_words - 1}",
        candidate_delta=0,
        verified_delta=1,
    )
    window_spec = Window.partitionBy("place").orderBy("start")
    intervals = (
        to_sweep_events(
            exact_candidates, "start", "stop", candidate_delta=1, verified_delta=0
        )
        .union(verified_events)
        .select(
            "place",
            "start",
            lead("start").over(window_spec).alias("next_edge"),
            (
                (F.sum("suspect").over(window_spec) > 0)
                & (F.sum("cut").over(window_spec) == 0)
            ).alias("stands"),
        )
    )
    return intervals.filter("stands AND next_edge > start").withColumn(
        "stop", col("next_edge") + min_words - 1
    )


def _emit_sequence_hashes(min_words: int, batches: Iterator[pa.RecordBatch]) -> Entries:
    for chunk in text_chunks(batches, CACHED_CHUNK_BYTES):
        content_hashes, counts = shingle_hashes(chunk["text"], min_words)
        doc_ids = chunk["doc_id"]
        key_columns = {
            "doc_id": doc_ids.fill_null(0),
            "has_no_id": doc_ids.is_null(),
            "text_hash": chunk["text_hash"],
        }
        key_columns = {
            name: np.repeat(column.to_numpy(zero_copy_only=False), counts)
            for name, column in key_columns.items()
        }
        position = ranges(chunk["start"].to_numpy(), counts)
        yield columns_to_records(
            _SEQUENCE, position=position, **key_columns
        ), columns_to_records(BASE_TOTAL_FIELDS, key=content_hashes)


def _build_sequence_columns(sequences: np.ndarray, totals: np.ndarray) -> dict:
    doc_id, is_null_id, text_hash, position = (
        sequences[name].copy() for name, _ in _SEQUENCE
    )
    key_columns = {"doc_id": pa.array(doc_id, mask=is_null_id), "text_hash": text_hash}
    return (
        {"content": totals["key"].astype(np.int64)}
        | key_columns
        | {"position": position}
    )


def _find_exact_repeats(excerpts: DataFrame, min_words: int) -> DataFrame:
    """Find sequences of `min_words` words that also occur in an earlier excerpt, and merge them into passages."""
    agg_spec = AggregationSpec(_SEQUENCE, BASE_TOTAL_FIELDS, any_repeat)
    repeated = join_key_totals(
        excerpts,
        partial(_emit_sequence_hashes, min_words),
        agg_spec,
        _build_sequence_columns,
        _SEQUENCES,
    )
    location = struct(place(), "text_hash", "position", "doc_id")
    sequences = repeated.withColumn("at", location)
    first_occurrences = sequences.groupBy("content").agg(F.min("at").alias("source"))
    duplicates = (
        lookup(sequences, first_occurrences, ["content"], "inner")
        .filter("at > source")
        .drop("at")
        .distinct()
    )
    pair_keys = [*DOC_KEY, "source.place", "source.text_hash", "source.doc_id"]
    # Gaps and islands: position minus row number is constant within a run of consecutive positions.
    run_id = col("position") - row_number().over(
        Window.partitionBy(*pair_keys).orderBy("position")
    )
    runs = duplicates.select(*DOC_KEY, "position", "source", run_id.alias("stretch"))
    passages = runs.groupBy(
        *DOC_KEY, col("source").dropFields("position").alias("origin"), "stretch"
    ).agg(
        F.min("position").alias("start_word"),
        (F.max("position") + min_words).alias("end_word"),
        F.min("source.position").alias("source_start_word"),
        (F.max("source.position") + min_words).alias("source_end_word"),
    )
    return passages.withColumns(
        {"source_doc_id": col("origin.doc_id"), "similarity": lit(1.0)}
    )


def _emit_probe_windows(
    search: PassageSearch, batches: Iterator[pa.RecordBatch]
) -> Entries:
    """Yield all shared windows, flagging the signatures to probe as `wanted`.

    A repeat window is flagged if it covers a start position outside all `cuts` where enough repeat windows overlap.
    """
    for batch in batches:
        windows, cuts = _unpack_window_columns(batch), batch["cuts"].flatten()
        row_idx = windows["row"]
        start = windows["start"]
        stop = windows["stop"]
        is_repeat = _is_repeat_occurrence(windows)
        group, *overlap_bounds = find_covered_ranges(
            row_idx[is_repeat],
            start[is_repeat],
            stop[is_repeat],
            search.min_shared_hashes,
        )
        cut_row_idx = np.repeat(
            np.arange(len(batch)), batch["cuts"].value_lengths().fill_null(0).to_numpy()
        )
        bounds = [group << 32 | bound for bound in overlap_bounds]
        bounds += [
            np.sort(cut_row_idx << 32 | cuts.field(name).to_numpy())
            for name in ("start", "stop")
        ]
        endpoints = np.sort(np.concatenate(bounds))
        endpoints = endpoints[mark_group_starts(endpoints)]
        n_started, n_ended, n_cuts_started, n_cuts_ended = (
            np.searchsorted(bound, endpoints, side="right") for bound in bounds
        )
        unresolved_idx = np.flatnonzero(
            (n_started > n_ended) & (n_cuts_started == n_cuts_ended)
        )
        n_preceding = np.searchsorted(
            endpoints[unresolved_idx + 1], row_idx << 32 | start, side="right"
        )
        is_probe = is_repeat & (
            np.searchsorted(endpoints[unresolved_idx], row_idx << 32 | stop)
            > n_preceding
        )
        records = columns_to_records(
            _STARTS, place=windows["place"], start=start, stop=stop
        )
        yield records, columns_to_records(
            BASE_TOTAL_FIELDS, key=windows["signature"], wanted=is_probe
        )


def _find_unresolved_ranges(
    shared_windows: DataFrame,
    known_passages: DataFrame,
    texts: DataFrame,
    search: PassageSearch,
) -> DataFrame:
    """Return the padded word ranges that still need a near-duplicate check.

    These cover unresolved subsequences that share enough signatures with earlier text, and all other subsequences
    that have enough of those signatures.
    """

    def combine_probe_flags(
        totals: np.ndarray, starts: np.ndarray
    ) -> dict[str, np.ndarray]:
        return {"wanted": np.logical_or.reduceat(totals["wanted"], starts)}

    def build_padded_ranges(windows: np.ndarray, _: np.ndarray) -> dict:
        is_group_start = mark_group_starts(windows["place"])
        margin = search.min_words
        group, start, stop = find_covered_ranges(
            np.cumsum(is_group_start) - 1,
            windows["start"],
            windows["stop"],
            search.min_shared_hashes,
        )
        group, start, stop = find_covered_ranges(
            group, np.maximum(start - margin, 0), stop + 2 * margin, 1
        )
        return {"place": windows["place"][is_group_start][group]} | _cast_to_int32(
            start=start, stop=stop
        )

    # Windows cannot distinguish texts that share a doc_id, so passages in those texts do not count as resolved.
    duplicate_ids = (
        texts.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1")
    )
    cut_range = expr(
        f"struct(start_word AS start, end_word - {search.min_words - 1} AS stop)"
    )
    cuts_by_doc = (
        known_passages.join(duplicate_ids, "doc_id", "anti")
        .groupBy(place())
        .agg(collect_set(cut_range).alias("cuts"))
    )
    emit_entries = partial(_emit_probe_windows, search)
    agg_spec = AggregationSpec(_STARTS, BASE_TOTAL_FIELDS, combine_probe_flags)
    return join_key_totals(
        shared_windows.join(cuts_by_doc, "place", "left"),
        emit_entries,
        agg_spec,
        build_padded_ranges,
        "place long, start int, stop int",
    )


def _find_near_repeats(
    shared_windows: DataFrame,
    known_passages: DataFrame,
    texts: DataFrame,
    search: PassageSearch,
) -> list[DataFrame]:
    """Find near duplicates not covered by `known_passages`, allowing any occurrence of a signature as the source."""
    match_params = (search.shingle_words, search.min_shingles, search.min_similarity)

    def build_cores() -> DataFrame:
        excerpts = _extract_excerpts(
            texts,
            _find_unresolved_ranges(shared_windows, known_passages, texts, search),
        ).distinct()
        return find_cores(
            materialize_scan(excerpts, "unsettled-excerpts"), *match_params
        )

    return match_cores(
        outcome(texts.sparkSession, "cores", build_cores, share=1),
        known_passages,
        *match_params,
    )


def find_repeated_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Return one row per passage that duplicates text from an earlier document or earlier in the same document.

    `start_word` and `end_word` (exclusive) are zero-based word offsets. `source_doc_id`, `source_start_word` and
    `source_end_word` locate the earlier occurrence, and `similarity` scores the match. A document's passages may
    overlap. First occurrences, null texts, texts under `min_words` words and empty input produce no rows.
    Duplicate rows of the same document are not matched against each other.
    """
    spark = docs.sparkSession
    texts = select_keyed_texts(docs).select("*", place())
    use_small_batches(spark)

    def build_candidate_ranges(shared_windows: DataFrame) -> DataFrame:
        return shared_windows.mapInArrow(partial(_join_intervals, search), _RANGES)

    def find_initial_passages(shared_windows: DataFrame) -> DataFrame:
        candidate_ranges = outcome(
            spark, "passage-candidates", partial(build_candidate_ranges, shared_windows)
        )
        candidate_pairs = candidate_ranges.filter("source_place IS NOT NULL")
        exact_candidates = candidate_ranges.filter("source_place IS NULL")
        verified = outcome(
            spark,
            "verified-passages",
            partial(_verify_candidates, candidate_pairs, texts, search),
        )
        exact_repeats = _find_exact_repeats(
            _extract_excerpts(
                texts,
                _find_uncovered_ranges(exact_candidates, verified, search.min_words),
            ),
            search.min_words,
        )
        return verified.union(exact_repeats.select(*DOC_KEY, *_PASSAGE))

    def find_all_passages() -> DataFrame:
        shared_windows = _find_shared_windows(texts, search)
        known_passages = outcome(
            spark, "first-passages", partial(find_initial_passages, shared_windows)
        )
        return union_all(
            df.select(*DOC_KEY, *_PASSAGE)
            for df in [
                known_passages,
                *_find_near_repeats(shared_windows, known_passages, texts, search),
            ]
        )

    return outcome(spark, "passages", find_all_passages)


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return every row of `docs` with the words in its `passages` removed, along with their trailing whitespace."""
    spans = passages.groupBy(*DOC_KEY).agg(
        collect_set(struct("start_word", "end_word")).alias("spans")
    )
    removed_indices = flatten(
        transform("spans", lambda span: sequence(span.start_word, span.end_word - 1))
    )

    def join_remaining_words(words: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(words) - 1), removed_indices
        )
        return array_join(transform(remaining_indices, lambda idx: words[idx]), "")

    whitespace = r"[\x20\x09-\x0D]*"
    wrapped_words = array(
        regexp_extract_all(
            "row.text", lit(f"{whitespace}{WORD_PATTERN}{whitespace}"), 0
        )
    )
    return apply_text_edits(
        docs,
        prepare_small_join_side(spans),
        transform(wrapped_words, join_remaining_words)[0],
    )
