"""Assign documents to shards balanced by bytes, tokens and rows, using vector bin packing.

Identical texts form a group with a load in all three dimensions. Groups are assigned largest first, each to the
shard that maximizes the dot product of the group's load and the remaining capacity (Panigrahy et al., 2011).

That heuristic is sequential, so groups are processed in tiers by load. Each tier is split into bounded partitions
(lanes) that fill their share of the remaining capacity in parallel. Tiers of smaller groups correct the imbalance
left by earlier tiers.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    floor,
    greatest,
    lit,
    log,
    octet_length,
    pmod,
    regexp_count,
    row_number,
    struct,
    when,
    xxhash64,
)

from snapdiff.llm.documents import (
    DOC_KEY,
    WORD_PATTERN,
    select_keyed_rows,
    select_keyed_texts,
)
from snapdiff.llm.tables import outcome, saved, materialize_scan
from snapdiff.operators.combine import union_all
from snapdiff.operators.joins import lookup

# Bytes per row in addition to the text, to account for the id.
ROW_OVERHEAD_BYTES = 8
_LOAD_COLUMNS = ["bytes", "tokens", "rows"]
_GROUP_KEY = ["text_hash", "piece"]
_PLACEMENT_SCHEMA = (
    "text_hash long, piece long, bytes long, tokens long, rows long, shard int"
)
# Load ratio between consecutive tier boundaries.
_TIER_RATIO = 4096
_FILLERS_PER_BIN = 16
_PIECES_PER_SHARD = 8
_ROWS_PER_SLOT_BLOCK = 100_000


def _get_packing_order(loads: np.ndarray, num_bins: int) -> np.ndarray:
    """Return item indices sorted by largest dimension, descending.

    The last few are sorted by the first dimension only, to fill that dimension as tightly as possible.
    """
    order = np.argsort(-loads.max(axis=1), kind="stable")
    tail = order[-_FILLERS_PER_BIN * num_bins :]
    tail[:] = tail[np.argsort(-loads[tail, 0], kind="stable")]
    return order


def pack_bins(loads: np.ndarray, capacities: np.ndarray) -> np.ndarray:
    """Return the bin index assigned to each load.

    Rows of both arrays are vectors in comparable units, and the first dimension is a hard limit. A load that fits
    in no bin goes to the one with the most remaining capacity in that dimension. Ties go to the first bin.
    """
    remaining = capacities.astype(float)
    bins = np.empty(len(loads), np.int32)
    for item in _get_packing_order(loads, len(remaining)):
        fits = remaining[:, 0] >= loads[item, 0]
        bins[item] = (
            np.where(fits, remaining @ loads[item], -np.inf).argmax()
            if fits.any()
            else remaining[:, 0].argmax()
        )
        remaining[bins[item]] -= loads[item]
    return bins


def _pack_in_lanes(
    groups_df: DataFrame, num_lanes: int, remaining: np.ndarray, totals: np.ndarray
) -> DataFrame:
    def pack_lane(lane_pdf: pd.DataFrame) -> pd.DataFrame:
        lane_pdf = lane_pdf.sort_values(_GROUP_KEY)
        # Rotate the shard order per lane so that ties do not always favour the same shard.
        shard_ids = np.roll(
            np.arange(len(remaining), dtype=np.int32), int(lane_pdf["lane"].iloc[0])
        )
        bins = pack_bins(
            lane_pdf[_LOAD_COLUMNS].to_numpy() / totals,
            remaining[shard_ids] / num_lanes / totals,
        )
        return lane_pdf[[*_GROUP_KEY, *_LOAD_COLUMNS]].assign(shard=shard_ids[bins])

    lanes_df = groups_df.withColumn("lane", pmod(xxhash64(*_GROUP_KEY), lit(num_lanes)))
    return lanes_df.groupBy("lane").applyInPandas(pack_lane, _PLACEMENT_SCHEMA)


def _sum_load_columns() -> list[Column]:
    return [F.sum(name).alias(name) for name in _LOAD_COLUMNS]


def _assign_groups_to_shards(
    groups_df: DataFrame, totals: np.ndarray, num_shards: int, lane_size: int
) -> DataFrame:
    load_fraction = greatest(
        *(
            col(name) / total
            for name, total in zip(_LOAD_COLUMNS, totals.tolist(), strict=True)
        )
    )
    groups_df = groups_df.withColumn(
        "tier", floor(-log(float(_TIER_RATIO), load_fraction))
    )
    remaining = np.tile(totals / num_shards, (num_shards, 1))
    assignment_dfs = [groups_df.sparkSession.createDataFrame([], _PLACEMENT_SCHEMA)]
    for tier, count in sorted(groups_df.groupBy("tier").count().collect()):
        packed_df = _pack_in_lanes(
            groups_df.where(col("tier") == tier),
            math.ceil(count / lane_size),
            remaining,
            totals,
        )
        assignment_dfs.append(saved(packed_df, "placed-groups"))
        for shard, *load in (
            assignment_dfs[-1].groupBy("shard").agg(*_sum_load_columns()).collect()
        ):
            remaining[shard] -= load
    return union_all(assignment_dfs).select(*_GROUP_KEY, "shard")


def _split_oversized_groups(df: DataFrame, capacity: float) -> DataFrame:
    """Split groups that exceed shard capacity into pieces by id hash. There are fewer such groups than shards."""
    oversized = (
        df.groupBy("text_hash")
        .agg(F.sum("bytes").alias("bytes"))
        .where(col("bytes") > capacity)
        .collect()
    )
    num_pieces = when(lit(False), 1)
    for text_hash, size in oversized:
        num_pieces = num_pieces.when(
            col("text_hash") == text_hash,
            math.ceil(size / capacity * _PIECES_PER_SHARD),
        )
    return df.withColumn("piece", pmod(xxhash64("doc_id"), num_pieces.otherwise(1)))


def _assign_slots(df: DataFrame, rows_per_shard: float) -> DataFrame:
    """Number each shard's rows in blocks, so that no task has to sort a whole shard."""
    num_blocks = math.ceil(rows_per_shard / _ROWS_PER_SLOT_BLOCK)
    df = df.withColumn("block", pmod(xxhash64(*DOC_KEY), lit(num_blocks)))
    block_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("block")
    ) - col("count")
    offsets_df = (
        df.groupBy("shard", "block")
        .count()
        .select("shard", "block", block_offset.alias("offset"))
    )
    block_row_number = row_number().over(
        Window.partitionBy("shard", "block").orderBy(xxhash64(*DOC_KEY), *DOC_KEY)
    )
    return df.join(offsets_df, ["shard", "block"]).withColumn(
        "slot", col("offset") + block_row_number - 1
    )


def assign_shards(
    docs: DataFrame, num_shards: int, lane_size: int = 20_000
) -> DataFrame:
    """Assign each row a `shard` and a `slot`, and return them with its `bytes`, `tokens` (words) and `text_crc32`.

    Slots are consecutive from 0 within each shard. Shards are balanced primarily by bytes (UTF-8 text length plus
    `ROW_OVERHEAD_BYTES`), then by tokens and rows as far as possible. Identical texts share a shard unless their
    total bytes exceed its capacity. Null and empty texts are treated as identical and have checksum 0. Duplicate
    rows each get a slot; empty input returns no rows. The result is independent of input partitioning and order.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")

    def compute_assignments() -> DataFrame:
        metrics_df = select_keyed_texts(docs).select(
            *DOC_KEY,
            (octet_length("text").cast("long") + ROW_OVERHEAD_BYTES).alias("bytes"),
            regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("tokens"),
            crc32(col("text").cast("binary")).alias("text_crc32"),
        )
        loads_df = materialize_scan(metrics_df, "row-loads").withColumn("rows", lit(1))
        totals = np.array(
            [total or 1 for total in loads_df.agg(*_sum_load_columns()).first()],
            dtype=float,
        )
        loads_df = _split_oversized_groups(loads_df, totals[0] / num_shards)
        groups_df = saved(
            loads_df.groupBy(*_GROUP_KEY).agg(*_sum_load_columns()), "group-loads"
        )
        return lookup(
            loads_df,
            _assign_groups_to_shards(groups_df, totals, num_shards, lane_size),
            _GROUP_KEY,
            "inner",
        ).drop("rows", "piece")

    assignments_df = outcome(docs.sparkSession, "shards", compute_assignments)
    return _assign_slots(
        assignments_df, max(assignments_df.count(), 1) / num_shards
    ).select(*assignments_df.columns, "slot")


def write_shards(docs: DataFrame, assignments_df: DataFrame, folder: str) -> None:
    """Write each document's `slot` and full `row` to a new Parquet dataset, partitioned by `shard` and sorted by slot.

    If several rows share a document key, one of them is written to all of that document's slots.
    """
    join_key = struct(*DOC_KEY).alias("key")
    deduplicated_df = (
        select_keyed_rows(docs).select(join_key, "row").dropDuplicates(["key"])
    )
    joined_df = deduplicated_df.join(
        assignments_df.select(join_key, "shard", "slot"), "key"
    ).select("shard", "slot", "row")
    sorted_df = joined_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)
