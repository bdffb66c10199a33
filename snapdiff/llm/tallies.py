"""Aggregation by hash key over large numbers of small records, such as one per word of a corpus.

One Spark row per record would cost far more than producing the record, so records are packed thousands to a row.
Each block of records is pre-aggregated by key on the map side. Spark groups the subtotals by key range and joins
the totals back to their blocks. A key has one subtotal per block regardless of its frequency, which avoids skew.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from snapdiff.llm.arrays import mark_group_starts, lengths_to_offsets, ranges
from snapdiff.llm.tables import outcome, materialize_scan, estimate_source_bytes
from snapdiff.session import full_parallelism

# Approximate number of records a task buffers in memory, and the number packed into one row.
_RECORDS_PER_BLOCK = 1 << 19
_RECORDS_PER_ROW = 1 << 12
# Source table bytes per key-range bucket.
_BUCKET_BYTES = 4 << 20
_BLOCK_SCHEMA = "block long, first long, bucket long, records binary, totals binary"
# Leading fields of every total: a uniformly distributed hash key, and whether to output that key's records.
BASE_TOTAL_FIELDS = [("key", "u8"), ("wanted", "?")]

Entries = Iterator[tuple[np.ndarray, np.ndarray]]


class AggregationSpec(NamedTuple):
    """The `record` and `total` dtypes, and a `combine` function that reduces groups of totals by start index."""

    record: list[tuple]
    total: list[tuple]
    combine: Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]]

    @property
    def answer(self) -> list[tuple]:
        return [("slot", "i4"), ("total", f"V{np.dtype(self.total).itemsize}")]

    @property
    def stored(self) -> list[tuple]:
        return [("slot", "i4"), ("record", f"V{np.dtype(self.record).itemsize}")]


def any_repeat(totals: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """Combine totals, flagging keys with more than one record as `wanted`."""
    return {
        "wanted": totals["wanted"][starts] | (np.diff(starts, append=len(totals)) > 1)
    }


def columns_to_records(fields: list[tuple], **columns: np.ndarray) -> np.ndarray:
    """Build a structured array from equal-length columns. Fields without a column are zero-filled."""
    records = np.zeros(len(next(iter(columns.values()))), fields)
    for name, column in columns.items():
        records[name] = column
    return records


def pack_records(records: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack consecutive slices of records, with the given lengths, into a binary column."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * records.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(records.view(np.uint8))]
    )


def unpack_records(
    column: pa.Array | pa.ChunkedArray, fields: list[tuple]
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into its records and the record count per row."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    records = np.frombuffer(column.buffers()[2] or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(fields)
    return records, np.diff(offsets) // records.itemsize


def _view_as_void(records: np.ndarray) -> np.ndarray:
    """View records as raw bytes so that NumPy copies them whole instead of field by field."""
    return records.view(f"V{records.itemsize}")


def _encode_byte_stream_split(records: np.ndarray) -> bytes:
    """Encode records as one stream per byte position, which makes small numbers compress much better."""
    return records.view(np.uint8).reshape(-1, records.itemsize).T.ravel().tobytes()


def _decode_byte_stream_split(
    encoded_rows: list[bytes], fields: list[tuple]
) -> np.ndarray:
    """Decode rows produced by `_encode_byte_stream_split` into a single array of records."""
    size = np.dtype(fields).itemsize
    return np.concatenate(
        [
            np.frombuffer(row, np.uint8).reshape(size, -1).T.ravel()
            for row in encoded_rows
        ]
    ).view(fields)


def _reduce_by_key(
    totals: np.ndarray, spec: AggregationSpec
) -> tuple[np.ndarray, np.ndarray]:
    """Return one total per key in ascending key order, and the output index (slot) of each input total."""
    order = np.argsort(totals["key"])
    slots = np.empty(len(totals), np.int32)
    totals = totals.take(order)
    is_group_start = mark_group_starts(totals["key"])
    slots[order], starts = np.cumsum(
        is_group_start, dtype=np.int32
    ) - 1, np.flatnonzero(is_group_start)
    return (
        columns_to_records(
            spec.total, key=totals["key"][starts], **spec.combine(totals, starts)
        ),
        slots,
    )


def _batch_entries(entries: Entries) -> Entries:
    buffer, size = [], 0
    for entry in entries:
        buffer.append(map(_view_as_void, entry))
        if (size := size + len(entry[0])) >= _RECORDS_PER_BLOCK:
            block = tuple(map(np.concatenate, zip(*buffer, strict=True)))
            buffer = []
            size = 0
            yield block
    if size:
        yield tuple(map(np.concatenate, zip(*buffer, strict=True)))


def _serialize_blocks(
    entries: Entries, spec: AggregationSpec, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's packed `records`, then its `totals` by `bucket`. `first` is a row's offset in the block."""
    for block_id, (records, totals) in enumerate(
        _batch_entries(entries), TaskContext.get().partitionId() << 32
    ):
        totals, slots = _reduce_by_key(totals.view(spec.total), spec)
        starts = np.arange(0, len(records), _RECORDS_PER_ROW)
        stored = columns_to_records(spec.stored, slot=slots, record=records)
        payload = pa.array(
            map(_encode_byte_stream_split, np.split(stored, starts[1:])), pa.binary()
        )
        metadata = {
            "block": np.full(len(starts), block_id),
            "first": starts,
            "bucket": pa.nulls(len(starts), pa.int64()),
        }
        yield pa.record_batch(
            metadata
            | {"records": payload, "totals": pa.nulls(len(starts), pa.binary())}
        )
        bucket_ids = ((totals["key"] >> 32) * num_buckets >> 32).view(np.int64)
        starts = np.flatnonzero(mark_group_starts(bucket_ids))
        payload = pack_records(totals, np.diff(starts, append=len(totals)))
        metadata = {
            "block": np.full(len(starts), block_id),
            "first": starts,
            "bucket": bucket_ids[starts],
        }
        yield pa.record_batch(
            metadata
            | {"records": pa.nulls(len(starts), pa.binary()), "totals": payload}
        )


def join_key_totals(
    df: DataFrame,
    extract_entries: Callable[[Iterator[pa.RecordBatch]], Entries],
    spec: AggregationSpec,
    finalize: Callable[[np.ndarray, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Join records with a `wanted` key to that key's total over `df`, and build the output columns with `finalize`.

    `extract_entries` yields arrays of records along with each record's contribution to its total. Records from one
    array are passed to `finalize` together and in order. The result is materialized, and the much larger
    intermediate records are deleted.
    """

    def aggregate_bucket(subtotals: pa.Table) -> pa.Table:
        totals, lengths = unpack_records(subtotals["totals"], spec.total)
        totals, slots = _reduce_by_key(totals, spec)
        selected = np.flatnonzero(totals["wanted"][slots])
        block_slots = ranges(subtotals["first"].to_numpy(), lengths)[selected]
        slot_totals = columns_to_records(
            spec.answer,
            slot=block_slots,
            total=_view_as_void(totals.take(slots[selected])),
        )
        counts = np.diff(np.searchsorted(selected, lengths_to_offsets(lengths)))
        return pa.table(
            {"block": subtotals["block"], "answers": pack_records(slot_totals, counts)}
        ).filter(counts > 0)

    def join_block_totals(block: pa.Table, block_totals: pa.Table) -> pa.Table:
        stored = _decode_byte_stream_split(
            block.sort_by("first")["records"].to_pylist(), spec.stored
        )
        slot_totals, _ = unpack_records(block_totals["answers"], spec.answer)
        index_by_slot = np.full(len(stored), -1, np.int32)
        index_by_slot[slot_totals["slot"]] = np.arange(len(slot_totals))
        total_indices = index_by_slot[stored["slot"]]
        matched = np.flatnonzero(total_indices >= 0)
        records = stored["record"].take(matched)
        totals = slot_totals["total"].take(total_indices[matched])
        return pa.table(finalize(records.view(spec.record), totals.view(spec.total)))

    def build_result() -> DataFrame:
        num_buckets = max(
            full_parallelism(df.sparkSession),
            math.ceil((estimate_source_bytes(df) or 0) / _BUCKET_BYTES),
        )
        blocks_df = df.mapInArrow(
            lambda batches: _serialize_blocks(
                extract_entries(batches), spec, num_buckets
            ),
            _BLOCK_SCHEMA,
        )
        blocks_df = materialize_scan(blocks_df, "blocks")
        by_bucket = (
            blocks_df.filter("bucket IS NOT NULL").drop("records").groupBy("bucket")
        )
        totals_df = materialize_scan(
            by_bucket.applyInArrow(aggregate_bucket, "block long, answers binary"),
            "totals",
        )
        by_block = (
            blocks_df.filter("bucket IS NULL")
            .select("block", "first", "records")
            .groupBy("block")
        )
        return by_block.cogroup(totals_df.groupBy("block")).applyInArrow(
            join_block_totals, schema
        )

    return outcome(df.sparkSession, "tallied", build_result, share=None)
