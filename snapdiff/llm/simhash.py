"""Detect near-duplicate documents using SimHash and the pigeonring filter (Qin and Xiao, 2018).

Arrange the bits of two fingerprints in a ring of m segments. If they differ in at most d bits, there is a starting
segment from which every chain of l consecutive segments differs in at most l * d / m bits. With m = 2d + 1, the
first two segments of that chain must be equal, so they serve as a bucket key; longer chains prune a bucket's pairs
before all bits are compared. A bucket too large for one task is split by applying the same filter to its remaining
bits, so no edge is lost. Only distinct fingerprints are compared, and each task returns a spanning forest of its
edges instead of all matching pairs.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, repeat
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from snapdiff.llm.arrays import rebatch_by_group
from snapdiff.llm.documents import (
    DOC_KEY,
    select_keyed_rows,
    select_keyed_texts,
    place,
    join_on_doc_key,
    exclude_documents,
)
from snapdiff.llm.tables import (
    counted,
    outcome,
    saved,
    prepare_small_join_side,
    use_small_batches,
)
from snapdiff.operators.combine import union_all
from snapdiff.operators.components import connected_components
from snapdiff.operators.joins import lookup

FINGERPRINT_BITS = 64
_SEED = 42
_EDGE_SCHEMA = "node long, target long"
_EDGES_PER_TASK = 500_000


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a signed long: the bits set in over half the XXH64 hashes of its word shingles.

    ASCII letters are lowercased first. A text shorter than a shingle is one shingle; one with no words hashes to 0.
    """

    @arrow_udf("long")
    def compute_simhashes(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return compute_simhashes(text.cast("binary"))


def chains(fixed_mask: int, max_distance: int) -> list[list[int]]:
    """Return the bitmasks for chains of 1, 2, ... segments from each starting segment of a ring.

    The ring is built from the bits outside `fixed_mask`. Every mask includes `fixed_mask`, so the last mask for
    each starting segment covers the whole fingerprint.
    """
    free_bits = [
        1 << bit for bit in range(FINGERPRINT_BITS) if not fixed_mask >> bit & 1
    ]
    num_segments = 2 * max_distance + 1
    segments = [
        sum(
            free_bits[
                len(free_bits)
                * i
                // num_segments : len(free_bits)
                * (i + 1)
                // num_segments
            ]
        )
        for i in range(num_segments)
    ]
    return [
        list(accumulate(segments[i:] + segments[:i], or_, initial=fixed_mask))[1:]
        for i in range(num_segments)
    ]


def _build_spanning_forest(nodes: np.ndarray, targets: np.ndarray) -> pa.RecordBatch:
    """Link each node to the smallest node in its connected component, preserving components with the fewest edges."""
    node_ids, endpoints = np.unique(
        np.concatenate([nodes, targets]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(node_ids))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = parent != np.arange(len(node_ids))
    return pa.record_batch(
        {"node": node_ids[is_non_root], "target": node_ids[parent[is_non_root]]}
    )


def _find_edges_in_buckets(
    masks: np.ndarray, max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints within each bucket, pruning a pair at the first chain over its Hamming distance limit."""
    num_segments = masks.shape[1]
    for batch in rebatch_by_group(batches, "bucket", least=20_000):
        buckets = batch["bucket"]
        fingerprints = batch["fingerprint"]
        nodes = [fingerprints[:0]]
        targets = [fingerprints[:0]]
        remaining_in_bucket = (
            np.searchsorted(buckets, buckets, side="right")
            - np.arange(len(buckets))
            - 1
        )
        active = np.flatnonzero(remaining_in_bucket)
        for offset in range(1, remaining_in_bucket.max() + 1):
            left = active = active[remaining_in_bucket[active] >= offset]
            for length in range(3, num_segments + 1):
                diff_bits = (fingerprints[left] ^ fingerprints[left + offset]) & masks[
                    batch["chain"][left], length - 1
                ]
                left = left[
                    np.bitwise_count(diff_bits.view(np.uint64))
                    <= length * max_distance // num_segments
                ]
            nodes.append(fingerprints[left])
            targets.append(fingerprints[left + offset])
        yield _build_spanning_forest(np.concatenate(nodes), np.concatenate(targets))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's edges to spanning forests, buffering a bounded number of edges at a time."""

    def build_forest(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        return _build_spanning_forest(
            *(column.to_numpy() for column in pa.Table.from_batches(buffer).columns)
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= 2 * _EDGES_PER_TASK:
            yield build_forest(buffer)
            buffer = []
    if buffer:
        yield build_forest(buffer)


def build_similarity_edges(
    fingerprints_df: DataFrame, max_distance: int, bucket_size: int = 1024
) -> DataFrame:
    """Return edges (`node`, `target`) with the same connectivity as all `fingerprint` pairs within `max_distance`.

    `bucket_size` limits how many fingerprints a task compares pairwise; it does not affect connectivity.
    """
    if not max_distance:
        return fingerprints_df.sparkSession.createDataFrame([], _EDGE_SCHEMA)
    chains_per_ring = 2 * max_distance + 1
    pending_df = saved(
        fingerprints_df.select("fingerprint").distinct(), "fingerprints"
    ).withColumn("ring", lit(0))
    ring_masks, edge_dfs, num_edges = [0], [], 0
    while ring_masks:
        all_chains = [
            chain
            for fixed_mask in ring_masks
            for chain in chains(fixed_mask, max_distance)
        ]
        masks = np.array(all_chains, np.uint64).view(np.int64)
        first_chain = col("ring") * chains_per_ring
        key_bits = col("fingerprint").bitwiseAND(
            lit(masks[:, 1].tolist())[col("chain")]
        )
        entries_df = pending_df.select(
            "fingerprint",
            explode(sequence(first_chain, first_chain + chains_per_ring - 1)).alias(
                "chain"
            ),
        )
        entries_df = entries_df.withColumn("bucket", xxhash64("chain", key_bits))
        bucket_sizes_df = entries_df.groupBy("bucket", "chain").count()
        oversized_df = prepare_small_join_side(
            saved(
                bucket_sizes_df.filter(
                    col("count") > max(bucket_size, 2**max_distance)
                ),
                "crowded",
            )
        )
        small_buckets_df = (
            entries_df.join(oversized_df, ["bucket", "chain"], "anti")
            .repartition("bucket")
            .sortWithinPartitions("bucket")
        )
        edges_df, count = counted(
            small_buckets_df.mapInArrow(
                partial(_find_edges_in_buckets, masks, max_distance), _EDGE_SCHEMA
            ),
            "links",
        )
        edge_dfs.append(edges_df)
        num_edges += count
        chains_to_split = sorted(oversized_df.agg(collect_set("chain")).first()[0])
        ring_masks = [all_chains[chain][1] for chain in chains_to_split]
        ring_index = (
            array_position(lit(chains_to_split).cast("array<int>"), col("chain")).cast(
                "int"
            )
            - 1
        )
        pending_df = entries_df.join(oversized_df, ["bucket", "chain"], "semi").select(
            "fingerprint", ring_index.alias("ring")
        )
    return (
        union_all(edge_dfs)
        .coalesce(math.ceil(num_edges / _EDGES_PER_TASK) or 1)
        .mapInArrow(_contract_edges, _EDGE_SCHEMA)
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `fingerprint`, `component_id` and an `is_first` flag for the first document in its group.

    Groups are connected components of fingerprints within Hamming distance `max_distance`. `component_id` is the
    group's smallest id, or null if no member has one. Null texts and texts with no words have fingerprint 0 and
    are grouped like any other. Returns one row per input row; empty input returns no rows.
    """
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS // 2:
        raise ValueError(
            f"shingles need a word, and the distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}"
        )

    def label_components() -> DataFrame:
        fingerprint_column = fingerprint(col("text"), shingle_words)
        fingerprints_df = saved(
            select_keyed_texts(docs).select(
                *DOC_KEY, fingerprint_column.alias("fingerprint")
            ),
            "simhashes",
        )
        components_df = connected_components(
            build_similarity_edges(fingerprints_df, max_distance)
        )
        labelled_df = lookup(
            fingerprints_df,
            components_df.withColumnRenamed("node", "fingerprint"),
            ["fingerprint"],
        )
        return labelled_df.withColumn("component", coalesce("component", "fingerprint"))

    use_small_batches(docs.sparkSession)
    labelled_df = outcome(docs.sparkSession, "near-duplicates", label_components)
    sort_key = struct(place(), "text_hash")
    first_docs_df = labelled_df.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.min(sort_key).alias("first")
    )
    return lookup(labelled_df, first_docs_df, ["component"], "inner").select(
        *DOC_KEY,
        "fingerprint",
        "component_id",
        (sort_key == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row, with all columns, for the first document in each group, even if it has duplicate rows."""
    groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance)
    key_counts_df = groups_df.groupBy(*DOC_KEY, "is_first").count()
    duplicate_keys_df = prepare_small_join_side(
        saved(
            key_counts_df.filter("NOT is_first OR count > 1").drop("count"), "surplus"
        )
    )
    deduplicated_df = join_on_doc_key(
        select_keyed_rows(docs), duplicate_keys_df.filter("is_first"), "semi"
    ).dropDuplicates(list(DOC_KEY))
    return exclude_documents(docs, duplicate_keys_df).union(
        deduplicated_df.select("row.*")
    )
