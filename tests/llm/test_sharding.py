import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from snapdiff.llm import queries
from snapdiff.llm.sharding import assign_shards, pack_bins, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, sort_by_repr, frame, with_clashing_columns


def shard_imbalance(rows, n_shards):
    """Return the maximum relative deviation from the mean shard load for bytes, tokens and row count."""
    loads = np.zeros((n_shards, 3))
    slots = defaultdict(list)
    for row in rows:
        loads[row.shard] += (row.bytes, row.tokens, 1)
        slots[row.shard].append(row.slot)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return np.abs(loads / loads.mean(axis=0) - 1).max(axis=0)


def make_varied_texts(count):
    rng = random.Random(1)
    return [
        (
            n,
            f"{n} "
            + ("x" * rng.choice((1, 4, 30)) + " ") * int(rng.lognormvariate(3, 1)),
        )
        for n in range(count)
    ]


def test_pack_bins_picks_feasible_bin_with_highest_dot_product():
    capacities = np.array([[5, 9, 1], [5, 1, 9], [0.5, 99, 99]])
    assert pack_bins(
        np.array([[1, 0, 3], [1, 4, 0], [6, 0, 0]]), capacities
    ).tolist() == [1, 1, 0]
    assert pack_bins(np.array([[1, 0, 3], [1, 4, 0]]), capacities).tolist() == [1, 0]


@pytest.mark.parametrize("lane_size", [20_000, 1500])
def test_balances_bytes_tokens_and_rows_regardless_of_input_order(spark, lane_size):
    rows = make_varied_texts(12_000)
    rows += [(20_000 + n, rows[n % 30][1]) for n in range(300)]
    actual = assign_shards(frame(spark, rows), 8, lane_size).collect()
    assert (
        len(actual) == len(rows)
        and (shard_imbalance(actual, 8) < (0.01, 0.03, 0.03)).all()
    )
    assert len({(row.text_hash, row.shard) for row in actual}) == 12_000
    assert sorted(
        assign_shards(frame(spark, rows[::-1]).repartition(5), 8, lane_size).collect()
    ) == sorted(actual)


def test_oversized_duplicate_group_is_split_across_shards(spark):
    rows = make_varied_texts(4000) + [
        (10_000 + n, "the same text " * 40) for n in range(2000)
    ]
    assert (
        shard_imbalance(assign_shards(frame(spark, rows), 12).collect(), 12)[0] < 0.02
    )


def test_edge_case_rows_are_assigned_slots_and_written(spark, tmp_path):
    docs_df = with_clashing_columns(frame(spark, EDGE_CASE_ROWS))
    assignment_df = assign_shards(docs_df, 3)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    assert sort_by_repr(
        assignment_df.select("doc_id", "bytes", "text_crc32").collect()
    ) == sort_by_repr(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded
    )
    shard_imbalance(assignment_df.collect(), 3)
    write_shards(docs_df, assignment_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sort_by_repr(written_df.select("row.*").collect()) == sort_by_repr(
        docs_df.collect()
    )
    assert sort_by_repr(written_df.select("shard", "slot").collect()) == sort_by_repr(
        assignment_df.select("shard", "slot").collect()
    )
    assert assign_shards(frame(spark, []), 3).count() == 0


def test_query_produces_evenly_sized_shards(spark, medium_tables):
    sizes = [
        row[1]
        for row in queries.sharding(spark, medium_tables)
        .groupBy("shard")
        .sum("size")
        .collect()
    ]
    assert len(sizes) == queries.SHARDS and max(sizes) < 1.01 * min(sizes)
