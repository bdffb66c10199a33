"""Lines as word sets: a corpus-wide word ordering by frequency, and per-line summaries for the similarity join."""

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from snapdiff.llm.arrays import (
    CACHED_CHUNK_BYTES,
    to_list_array,
    mark_group_starts,
    ranges,
    text_chunks,
    word_hashes,
)

# Words are hashed into this many counters, which bounds the data collected and sent to tasks. Collisions only
# overestimate frequencies: any ordering that is consistent across lines gives the same result.
_NUM_COUNTERS = 1 << 21
_NUM_STRIPES = 32
_SUMMARY_SCHEMA = (
    "doc_id long, text_hash long, line_no int, set_hash long, size int, bitmap_low long, bitmap_high long,"
    "rarest array<int>, wide_bitmap binary"
)
# Sets with at least this many words saturate the 128-bit bitmap and all look alike, so they also get a wider one.
_LONG_LINE_WORDS = 160
WIDE_BITMAP_BITS = 512


def _get_counter_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes & _NUM_COUNTERS - 1).view(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_COUNTERS, np.int64)
    for chunk in text_chunks(batches, CACHED_CHUNK_BYTES):
        np.add.at(counts, _get_counter_indices(word_hashes(chunk["text"])[0]), 1)
    for stripe, stripe_counts in enumerate(np.split(counts, _NUM_STRIPES)):
        if stripe_counts.any():
            yield pa.record_batch(
                {"stripe": [stripe], "counts": [stripe_counts.tobytes()]}
            )


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(int)
    for batch in batches:
        for stripe, counts in zip(
            batch["stripe"].to_pylist(), batch["counts"], strict=True
        ):
            totals[stripe] += np.frombuffer(counts.as_buffer(), np.int64)
    for stripe, counts in totals.items():
        yield pa.record_batch(
            {"stripe": [stripe], "levels": [_quantize_counts(counts).tobytes()]}
        )


def _quantize_counts(counts: np.ndarray | int) -> np.ndarray:
    """Quantize counts to one-byte frequency levels on a log scale."""
    return (4 * np.log2(counts + 1)).astype(np.uint8)


def _estimate_word_frequencies(texts_df: DataFrame) -> np.ndarray:
    """Return the corpus-wide frequency level of each counter. Counters are shuffled in stripes, one per row."""
    counts_df = (
        texts_df.select("text")
        .mapInArrow(_count_words, "stripe long, counts binary")
        .repartition("stripe")
    )
    levels = np.zeros((_NUM_STRIPES, _NUM_COUNTERS // _NUM_STRIPES), np.uint8)
    for stripe, stripe_levels in counts_df.mapInArrow(
        _merge_counts, "stripe long, levels binary"
    ).collect():
        levels[stripe] = np.frombuffer(stripe_levels, np.uint8)
    return levels.ravel()


def ceil_fraction(fraction: Fraction, sizes: np.ndarray) -> np.ndarray:
    """Return `ceil(fraction * size)` for each size, using exact integer arithmetic."""
    return -(-sizes * fraction.numerator // fraction.denominator)


def _build_sorted_word_sets(
    lines: pa.Array, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the line index, hash and frequency level of each line's distinct words, sorted by level, then hash."""
    hashes, counts = word_hashes(lines)
    line_idx = np.repeat(np.arange(len(lines)), counts)
    word_levels = levels[_get_counter_indices(hashes)]
    line_and_level = (line_idx << 8 | word_levels).view(np.uint64)
    leading_bits = len(lines).bit_length() + 8
    packed_key = line_and_level << 64 - leading_bits | hashes >> leading_bits
    order = np.argsort(packed_key)
    is_distinct = mark_group_starts(line_idx, hashes[order])
    # One packed key sorts much faster than three keys. Fall back if two hashes differ only in the truncated bits.
    if not np.array_equal(is_distinct, mark_group_starts(packed_key[order])):
        order = np.lexsort((hashes, line_and_level))
        is_distinct = mark_group_starts(line_idx, hashes[order])
    order = order[is_distinct]
    return line_idx[order], hashes[order], word_levels[order]


def _build_wide_bitmaps(
    tokens: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Build a bitmap of `WIDE_BITMAP_BITS` bits for each long set, toggling one bit per word. Other sets get null."""
    is_long = sizes >= _LONG_LINE_WORDS
    bitmaps = np.zeros((is_long.sum(), WIDE_BITMAP_BITS // 64), np.uint64)
    bit_idx = (tokens[ranges(starts[is_long], sizes[is_long])] >> 8) % WIDE_BITMAP_BITS
    row_idx = np.repeat(np.arange(len(bitmaps)), sizes[is_long])
    np.bitwise_xor.at(
        bitmaps,
        (row_idx, (bit_idx >> 6).view(np.int64)),
        np.uint64(1) << (bit_idx & 63),
    )
    serialized = pa.array([bitmap.tobytes() for bitmap in bitmaps], pa.binary())
    return serialized.take(pa.array(np.cumsum(is_long) - 1, mask=~is_long))


def _summarize_batches(
    levels: np.ndarray,
    threshold: Fraction,
    common: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, CACHED_CHUNK_BYTES):
        lines = pc.split_pattern(chunk["text"], "\n")
        line_idx, tokens, word_levels = _build_sorted_word_sets(lines.flatten(), levels)
        if not len(line_idx):
            continue
        starts = np.flatnonzero(mark_group_starts(line_idx))
        line_idx, sizes = line_idx[starts], np.diff(starts, append=len(line_idx))
        bit_masks = np.uint64(1) << (tokens >> 24 & 63)
        is_high = tokens >> 30 & 1
        n_rarest = np.minimum(sizes - ceil_fraction(threshold, sizes) + 2, sizes)
        rarest_idx = ranges(starts, n_rarest)
        word_keys = tokens[rarest_idx] >> 33 << 1 | (
            word_levels[rarest_idx] >= _quantize_counts(common)
        )
        doc_idx = pc.list_parent_indices(lines).to_numpy()[line_idx]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_idx),
                "text_hash": chunk["text_hash"].take(doc_idx),
                "line_no": (line_idx - lines.offsets.to_numpy()[doc_idx]).astype(
                    np.int32
                ),
                "set_hash": np.add.reduceat(tokens, starts).view(np.int64),
                "size": sizes.astype(np.int32),
                "bitmap_low": np.bitwise_xor.reduceat(
                    bit_masks * (1 - is_high), starts
                ).view(np.int64),
                "bitmap_high": np.bitwise_xor.reduceat(
                    bit_masks * is_high, starts
                ).view(np.int64),
                "rarest": to_list_array(n_rarest, word_keys.astype(np.int32)),
                "wide_bitmap": _build_wide_bitmaps(tokens, starts, sizes),
            }
        )


def summarize_lines(texts_df: DataFrame, threshold: Fraction, common: int) -> DataFrame:
    """Summarize each line that has a word: its document, `line_no`, and its word set's `set_hash`, `size` and bitmaps.

    `rarest` includes the first two words shared with any line whose similarity is at least `threshold`. Each word is
    encoded as 31 hash bits plus a low bit that is set if it may occur more than `common` times in the corpus.
    """
    return texts_df.mapInArrow(
        partial(
            _summarize_batches, _estimate_word_frequencies(texts_df), threshold, common
        ),
        _SUMMARY_SCHEMA,
    )
