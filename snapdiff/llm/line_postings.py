"""Inverted index for the line similarity join. Each row holds a block of postings for one bucket of cells.

A line has about ten postings of a few numbers each. Shuffling them and transferring them to Python has a per-row
overhead, so each task packs its postings for the same bucket together. All postings for a cell share one bucket.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from snapdiff.llm.arrays import (
    to_list_array,
    mark_group_starts,
    lengths_to_offsets,
    slice_by_weight,
    ranges,
    splitmix64,
)
from snapdiff.llm.line_sets import WIDE_BITMAP_BITS, ceil_fraction

ASKS, ANSWERS = 1, 2
_BLOCK_SCHEMA = (
    "bucket int, n_postings int, postings binary, wide_bitmaps array<binary>"
)
_LINE_FIELDS = {
    "place": "<i8",
    "slot": "<i8",
    "bitmap_low": "<i8",
    "bitmap_high": "<i8",
    "size": "<i4",
}
_POSTING_FIELDS = {"position": "<i4", "cell": "<i8", "role": "i1"}
_RECORD_DTYPE = np.dtype(
    [*_LINE_FIELDS.items(), *_POSTING_FIELDS.items(), ("has_wide", "?")]
)
# Number of postings a task groups at a time, and number it returns to Spark per output batch.
_GROUPED_AT_ONCE, _PER_BATCH = 500_000, 50_000


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches so that each output batch, except possibly the last, has at least `min_rows` rows."""
    buffered, n_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        if (n_rows := n_rows + len(batch)) >= min_rows:
            combined = pa.concat_batches(buffered)
            buffered = []
            n_rows = 0
            yield combined
    if n_rows:
        yield pa.concat_batches(buffered)


def _blocks(
    batches: Iterable[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for postings in _coalesce_batches(batches, _GROUPED_AT_ONCE):
        bucket_ids = (
            splitmix64(postings["cell"].to_numpy().view(np.uint64)) % n_buckets
        ).astype(np.int32)
        order = np.argsort(bucket_ids)
        starts = np.flatnonzero(mark_group_starts(bucket_ids[order]))
        counts = np.diff(starts, append=len(order)).astype(np.int32)
        for batch_slice in slice_by_weight(counts, _PER_BATCH):
            rows = postings.take(
                order[ranges(starts[batch_slice], counts[batch_slice])]
            )
            offsets = lengths_to_offsets(counts[batch_slice])
            records = np.empty(len(rows), _RECORD_DTYPE)
            for name in _LINE_FIELDS | _POSTING_FIELDS:
                records[name] = rows[name].to_numpy()
            records["has_wide"] = (
                rows["wide_bitmap"].is_valid().to_numpy(zero_copy_only=False)
            )
            buffers = [
                None,
                pa.py_buffer((offsets * _RECORD_DTYPE.itemsize).astype(np.int32)),
                pa.py_buffer(records),
            ]
            n_wide = np.diff(lengths_to_offsets(records["has_wide"])[offsets])
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[order[starts[batch_slice]]],
                    "n_postings": counts[batch_slice],
                    "postings": pa.Array.from_buffers(
                        pa.binary(), len(n_wide), buffers
                    ),
                    "wide_bitmaps": to_list_array(
                        n_wide, rows["wide_bitmap"].drop_null()
                    ),
                }
            )


def pack_posting_blocks(postings_df: DataFrame, n_buckets: int) -> DataFrame:
    """Pack postings into blocks by bucket. Each input row is a line summary with its `cell`, `position` and `role`."""
    return postings_df.mapInArrow(
        lambda batches: _blocks(batches, n_buckets), _BLOCK_SCHEMA
    )


def build_prefix_blocks(
    sets_df: DataFrame,
    threshold: Fraction,
    hot_keys: pa.Table,
    pass_idx: int,
    n_passes: int,
    n_buckets: int,
) -> DataFrame:
    """Build posting blocks in which each line both probes and is indexed under its prefix words for pass `pass_idx`.

    Words in `hot_keys` are salted: each line is assigned by hash to one of the word's `parts`.
    """
    hot_words = hot_keys["word"].to_numpy()
    salt_counts = hot_keys["parts"].to_numpy()

    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for lines in batches:
            sizes = lines["size"].to_numpy().astype(np.int64)
            n_rarest = lines["rarest"].value_lengths().to_numpy()
            prefix_lengths = np.minimum(
                sizes - ceil_fraction(threshold, sizes) + 1, n_rarest
            )
            starts = lengths_to_offsets(n_rarest)[:-1]
            word_idx, line_idx = ranges(starts, prefix_lengths), np.repeat(
                np.arange(len(lines)), prefix_lengths
            )
            words = lines["rarest"].flatten().to_numpy()[word_idx]
            in_pass = np.flatnonzero((words >> 1) % n_passes == pass_idx)
            word_idx, line_idx, words = (
                word_idx[in_pass],
                line_idx[in_pass],
                words[in_pass],
            )
            n_salts = (
                pc.take(salt_counts, pc.index_in(words, pa.array(hot_words)))
                .fill_null(1)
                .to_numpy()
            )
            posting_columns = {
                "position": (word_idx - starts[line_idx]).astype(np.int32),
                "cell": (lines["line_hash"].to_numpy()[line_idx] % n_salts << 32)
                + words,
                "role": np.full(len(line_idx), ASKS | ANSWERS, np.int8),
            }
            yield pa.record_batch(
                {
                    name: lines[name].take(line_idx)
                    for name in [*_LINE_FIELDS, "wide_bitmap"]
                }
                | posting_columns
            )

    sets_df = sets_df.select(
        *_LINE_FIELDS,
        "wide_bitmap",
        "rarest",
        xxhash64("place", "slot").alias("line_hash"),
    )
    return sets_df.mapInArrow(
        lambda batches: _blocks(generate_postings(batches), n_buckets), _BLOCK_SCHEMA
    )


def unpack_posting_blocks(blocks: pa.Table) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Unpack blocks into posting columns and wide bitmaps. `wide_row` is a posting's bitmap index, or -1 if none."""
    records = np.frombuffer(b"".join(blocks["postings"].to_numpy()), _RECORD_DTYPE)
    wide_bitmaps = np.frombuffer(
        b"".join(pc.list_flatten(blocks["wide_bitmaps"]).to_numpy()), np.uint64
    )
    columns = {name: records[name] for name in _LINE_FIELDS | _POSTING_FIELDS}
    columns["wide_row"] = np.where(
        records["has_wide"], np.cumsum(records["has_wide"]) - 1, -1
    )
    return columns, wide_bitmaps.reshape(-1, WIDE_BITMAP_BITS // 64)
