"""Tests for table data copy and repair jobs: file layout, verification and reruns."""

import pytest

from snapdiff.data import queries
from snapdiff.data.repair import merge_matched, resync
from snapdiff.data.transfer import (
    CopyTarget,
    copy_managed_tables,
    copy_pending_partitions,
    resume_copy,
    snapshot_tables,
)
from snapdiff.operators.fingerprints import CopyMismatchError, fingerprints
from snapdiff.sources import stored
from tests.support import (
    bag,
    data_files,
    with_task_failure,
    frame,
    metastore,
    table_row,
    read_raw_parquet,
    write_metastore,
)

ROW_SCHEMA = "part int, id int, value string"


@pytest.fixture
def lose_repeats(monkeypatch):
    """Return a callable that simulates faulty storage by dropping duplicate rows from all subsequent writes."""
    write = stored._write
    return lambda: monkeypatch.setattr(
        stored, "_write", lambda df, *args: write(df.distinct(), *args)
    )


@pytest.fixture
def target(tmp_path):
    return CopyTarget(f"{tmp_path}/copy", ["part"])


def populate_target(spark, target, rows):
    stored.save(frame(spark, ROW_SCHEMA, rows), target.path, target.keys)


def content(spark, target):
    return read_raw_parquet(spark, target.path, "part", "id", "value")


def test_managed_copy_partitions_by_table_and_preserves_target_on_mismatch(
    spark, tmp_path, lose_repeats
):
    tables = [
        table_row("c.s.t", table_type="MANAGED"),
        table_row("c.s.x", table_type="EXTERNAL"),
    ]

    def run_copy(label, rows):
        source = metastore(
            spark, tmp_path / label, meta_tables=tables, table_rows=rows
        ).catalog("c")
        copy_managed_tables(source, "new", f"{tmp_path}/out")

    run_copy("first", [table_row("c.s.t", year=2022, month=1)])
    run_copy("second", [table_row("c.s.t", year=2023, month=4), table_row("c.s.x")])
    assert list(
        tmp_path.glob("out/table_schema=s/table_name=t/year=2023/month=4/*.parquet")
    )
    lose_repeats()
    with pytest.raises(CopyMismatchError):
        run_copy("third", [table_row("c.s.t", year=2024)] * 2)
    assert read_raw_parquet(
        spark, tmp_path / "out", "table_catalog", "table_name", "year"
    ) == bag([("new", "t", 2023)])


def test_snapshot_manifest_counts_mismatched_rows(spark, tmp_path, lose_repeats):
    tables = {
        "repeats": frame(spark, "b int, a array<int>", [(1, [None])] * 3),
        "empty": frame(spark, ROW_SCHEMA, []),
    }
    three_row_hash, one_row_hash = (
        fingerprints(tables["repeats"].limit(n), []).first().fingerprint for n in (3, 1)
    )
    empty_entry = ("empty", 0, "part,id,value", 0, "0", False)

    def run_snapshot():
        return bag(
            snapshot_tables(spark, tables, str(tmp_path)).drop(
                "storage_format", "columns"
            )
        )

    assert (
        run_snapshot()
        == run_snapshot()
        == bag([("repeats", 3, "b,a", 0, three_row_hash, False), empty_entry])
    )
    assert read_raw_parquet(spark, tmp_path / "repeats") == bag(tables["repeats"])
    lose_repeats()
    assert run_snapshot() == bag(
        [("repeats", 1, "b,a", 2, one_row_hash, False), empty_entry]
    )


@pytest.mark.parametrize("waves", [1, 3])
def test_resume_copy_skips_completed_partitions_without_duplicating_rows(
    spark, target, waves
):
    source = frame(
        spark,
        ROW_SCHEMA,
        [(part, n // 2, "x") for part in (1, 2, 3, None) for n in range(4)],
    )
    copy_pending_partitions(source.filter("part = 1"), target)
    stored.save_partitions(
        source.filter("part = 2 AND id = 0"), target.path, target.keys
    )
    completed_files = data_files(f"{target.path}/part=1")

    partitions = resume_copy(source, target, waves)
    assert bag(partitions) == bag(
        [(1, 4, True), (2, 4, False), (3, 4, False), (None, 4, False)]
    )
    assert content(spark, target) == bag(source)
    assert completed_files == data_files(f"{target.path}/part=1")


def test_resume_copy_fails_if_completed_partition_differs_from_source(spark, target):
    copy_pending_partitions(frame(spark, ROW_SCHEMA, [(1, 1, "old")]), target)
    with pytest.raises(CopyMismatchError):
        resume_copy(frame(spark, ROW_SCHEMA, [(1, 1, "new")]), target)


def test_resync_writes_only_changed_partitions_and_is_idempotent(spark, target):
    source = frame(
        spark,
        ROW_SCHEMA,
        [(1, 1, "same"), (None, 1, "twice"), (None, 1, "twice"), (3, 1, "new")],
    )
    copy_pending_partitions(
        frame(spark, ROW_SCHEMA, [(1, 1, "same"), (None, 1, "twice"), (4, 1, "extra")]),
        target,
    )
    unchanged_files = data_files(f"{target.path}/part=1")
    assert bag(resync(source, target)) == bag(
        [
            (1, "KEPT", 1, 1),
            (None, "REPLACED", 1, 2),
            (3, "ADDED", 0, 1),
            (4, "REMOVED", 1, 0),
        ]
    )
    assert content(spark, target) == bag(source)
    assert read_raw_parquet(spark, target.record) == bag([(1,), (None,), (3,)])
    assert unchanged_files == data_files(f"{target.path}/part=1")

    files_before = data_files(target.path)
    assert {row.action for row in resync(source, target).collect()} == {"KEPT"}
    assert data_files(target.path) == files_before


def test_resync_detects_corrupt_write_before_overwriting_partition(
    spark, target, lose_repeats
):
    populate_target(spark, target, [(1, 1, "old")])
    lose_repeats()
    with pytest.raises(CopyMismatchError):
        resync(frame(spark, ROW_SCHEMA, [(1, 1, "new")] * 2), target)
    assert content(spark, target) == bag([(1, 1, "old")])


def test_merge_quarantines_ambiguous_keys_and_rewrites_only_changed_partitions(
    spark, tmp_path, target
):
    initial_rows = [(1, 1, "a"), (1, 1, "b"), (1, 2, "c"), (2, 4, "right")]
    source = frame(
        spark,
        ROW_SCHEMA,
        [
            (0, 1, None),
            (0, 1, None),
            (0, 2, "x"),
            (0, 2, "y"),
            (0, 3, "z"),
            (0, 4, "right"),
        ],
    )
    populate_target(spark, target, initial_rows)
    with pytest.raises(Exception, match="made up"):
        merge_matched(
            target,
            with_task_failure(source, "value"),
            ["id"],
            ["value"],
            f"{tmp_path}/quarantine",
        )
    assert content(spark, target) == bag(initial_rows)

    for expected_rewrites in ({"part=1"}, set()):
        files_before = data_files(target.path)
        valid_keys = merge_matched(
            target, source, ["id"], ["value"], f"{tmp_path}/quarantine"
        )
        assert content(spark, target) == bag(
            [(1, 1, None), (1, 1, None), (1, 2, "c"), (2, 4, "right")]
        )
        assert {
            file.parent.name
            for file in data_files(target.path).keys() - files_before.keys()
        } == expected_rewrites
    assert bag(valid_keys) == bag([(1,), (3,), (4,)])
    assert read_raw_parquet(spark, tmp_path / "quarantine") == bag(
        [(0, 2, "x"), (0, 2, "y")]
    )


def test_merge_can_move_rows_between_partitions(spark, tmp_path, target):
    populate_target(spark, target, [(1, 1, "moves"), (2, 2, "stays")])
    merge_matched(
        target,
        frame(spark, ROW_SCHEMA, [(2, 1, "ignored")]),
        ["id"],
        ["part"],
        f"{tmp_path}/quarantine",
    )
    assert content(spark, target) == bag([(2, 1, "moves"), (2, 2, "stays")])


def test_merged_replica_file_count_does_not_grow_with_month_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(queries, "new_folder", lambda _, label: f"{tmp_path}/{label}")
    sides = ("depot", "depot_new")
    months = range(1, 13)
    rows = [
        table_row(f"{side}.s.t", id=month, name=side, year=2024, month=month)
        for side in sides
        for month in months
    ]
    merged_df = queries.merge_matched_rows(
        spark, write_metastore(tmp_path / "in", table_rows=rows)
    )
    assert bag(merged_df.select("month", "name", "matched")) == bag(
        (month, "depot", True) for month in months
    )
    assert len(data_files(tmp_path / "merge/target")) == 1
