"""Stored tables contain only current rows, survive failed writes, and never delete unrelated files."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from snapdiff.operators.combine import run_concurrently
from snapdiff.operators.sides import SchemaMismatchError
from snapdiff.scratch import LoopState, cleaning_up, materialize, new_folder
from snapdiff.sources import stored
from snapdiff.sources.bucketed import BucketedTable
from snapdiff.sources.snapshot import IncompleteSnapshotError, Snapshot, save_snapshot
from tests.support import bag, data_files, with_task_failure, frame, read_raw_parquet

KEY_VALUE_SCHEMA = "k string, v int"


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


def test_save_overwrites_its_own_input_and_archives_previous_version(spark, path):
    original_df = stored.save(frame(spark, KEY_VALUE_SCHEMA, [("a", 1)]), path)
    stored.save(original_df.selectExpr("k", "v + 1 AS v"), path)
    assert read_raw_parquet(spark, path) == bag([("a", 2)])
    [archived_path] = stored.superseded(spark, path)
    assert bag(stored.load(spark, archived_path)) == bag([("a", 1)])


def test_save_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "unrelated.txt").write_text("kept")
    with pytest.raises(FileExistsError):
        stored.save(spark.range(1), str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["unrelated.txt"]


def test_failed_write_leaves_table_unchanged(spark, tmp_path, path):
    df = frame(spark, KEY_VALUE_SCHEMA, [("a", 1)])
    with pytest.raises(FileNotFoundError):
        stored.load(spark, path)
    stored.save(df, path, ["k"])
    for write in (stored.save, stored.save_partitions):
        with pytest.raises(Exception, match="made up"):
            write(with_task_failure(df, "v"), path, ["k"])
    assert read_raw_parquet(spark, path, "k", "v") == bag([("a", 1)])
    assert [folder.name for folder in tmp_path.iterdir()] == ["table"]


def test_failed_move_rolls_back_all_partitions(spark, path, monkeypatch):
    def failing_move(session, source, target):
        if "/rows/k=b" in source:
            raise OSError("made up for the test")
        original_move(session, source, target)

    df = frame(spark, KEY_VALUE_SCHEMA, [(key, 1) for key in "abc"])
    original_move = stored.move
    stored.save(df, path, ["k"])
    monkeypatch.setattr(stored, "move", failing_move)
    with pytest.raises(OSError, match="made up"):
        stored.save_partitions(df.selectExpr("k", "2 AS v"), path, ["k"])
    assert read_raw_parquet(spark, path, "k", "v") == bag(df)


def test_save_partitions_matches_columns_by_name_and_rejects_type_mismatch(spark, path):
    stored.save_partitions(frame(spark, KEY_VALUE_SCHEMA, [("a", 1)]), path, ["k"])
    stored.save_partitions(frame(spark, "v int, k string", [(2, "b")]), path, ["k"])
    with pytest.raises(SchemaMismatchError):
        stored.save_partitions(
            frame(spark, "k string, v double", [("c", 2.5)]), path, ["k"]
        )
    assert bag(stored.load(spark, path)) == bag([("a", 1), ("b", 2)])


def test_special_partition_values_round_trip_and_can_be_removed(spark, path):
    null_like_keys = [None, "", "__TEXT__", "__HIVE_DEFAULT_PARTITION__"]
    keys = [
        *null_like_keys,
        "007",
        "a/b=c",
        "a%2Fb",
        "a+b c",
        "集計",
        "A",
        "a",
        "\n",
        "*",
    ]
    df = frame(spark, KEY_VALUE_SCHEMA, [(key, n) for n, key in enumerate(keys)])
    assert bag(stored.save(df, path, ["k"])) == bag(df)
    stored.save_partitions(df.filter("v = 4"), path, ["k"], remove=df)
    assert bag(stored.load(spark, path)) == bag([("007", 4)])


def test_empty_partitioned_table_preserves_schema(spark, path):
    assert stored.save(frame(spark, KEY_VALUE_SCHEMA, []), path, ["k"]).dtypes == [
        ("k", "string"),
        ("v", "int"),
    ]


def test_partitions_are_replaced_added_and_removed_without_touching_others(spark, path):
    stored.save(
        frame(
            spark, KEY_VALUE_SCHEMA, [("kept", 1), ("kept", 1), (None, 2), ("gone", 3)]
        ),
        path,
        ["k"],
    )
    files_before = data_files(f"{path}/k=kept")
    remove_df = frame(spark, "k string", [("gone",)])
    stored.save_partitions(
        frame(spark, KEY_VALUE_SCHEMA, [(None, 4), ("new", 5)]),
        path,
        ["k"],
        remove=remove_df,
    )
    assert read_raw_parquet(spark, path, "k", "v") == bag(
        [("kept", 1), ("kept", 1), (None, 4), ("new", 5)]
    )
    assert files_before == data_files(f"{path}/k=kept")
    assert read_raw_parquet(spark, *stored.superseded(spark, path), "k", "v") == bag(
        [(None, 2), ("gone", 3)]
    )


def test_fully_replaced_parent_partition_is_moved_as_one_directory(
    spark, path, monkeypatch
):
    def monthly_rows(names, value):
        return [
            (name, year, month, value)
            for name in names
            for year in (1, None)
            for month in range(3)
        ]

    schema = "k string, year int, month int, v int"
    partition_cols = ["k", "year", "month"]
    stored.save(
        frame(spark, schema, monthly_rows(["all", "some", "gone"], 0)),
        path,
        partition_cols,
    )
    move_calls, original_move = [], stored.move
    monkeypatch.setattr(
        stored, "move", lambda *args: move_calls.append(args) or original_move(*args)
    )
    new_rows = [*monthly_rows(["all", "added"], 1), ("some", 1, 0, 1)]
    stored.save_partitions(
        frame(spark, schema, new_rows),
        path,
        partition_cols,
        remove=frame(spark, schema, monthly_rows(["gone"], 0)),
    )
    assert read_raw_parquet(spark, path, *partition_cols, "v") == bag(
        [*new_rows, *monthly_rows(["some"], 0)[1:]]
    )
    replaced_rows = [*monthly_rows(["all", "gone"], 0), ("some", 1, 0, 0)]
    assert read_raw_parquet(
        spark, *stored.superseded(spark, path), *partition_cols, "v"
    ) == bag(replaced_rows)
    assert len(move_calls) == 6


def test_partition_overwrite_preserves_unrelated_sibling_files(spark, path):
    df = frame(spark, "k string, year int, v int", [("a", 1, 0)])
    stored.save(df, path, ["k", "year"])
    Path(path, "k=a", "_note").write_text("kept")
    stored.save_partitions(df, path, ["k", "year"])
    assert Path(path, "k=a", "_note").read_text() == "kept"


def test_upsert_rewrites_only_affected_buckets(spark, path):
    expected = {str(n): n for n in range(40)} | {None: 0}
    BucketedTable(spark, path, KEY_VALUE_SCHEMA, ["k"], buckets=4).upsert(
        frame(spark, KEY_VALUE_SCHEMA, expected.items())
    )
    for changes in [{"7": -1}, {}, {None: 5}, {"new": 1}]:
        files_before = data_files(path)
        table = BucketedTable(spark, path, KEY_VALUE_SCHEMA, ["k"])
        table.upsert(frame(spark, KEY_VALUE_SCHEMA, changes.items()))
        expected |= changes
        assert (
            bag(table.read())
            == read_raw_parquet(spark, path, "k", "v")
            == bag(expected.items())
        )
        assert len(files_before) == 4 and len(
            files_before.keys() - data_files(path).keys()
        ) == len(changes)


def test_incomplete_snapshot_is_rejected_and_can_be_resumed(spark, tmp_path):
    old_df = frame(spark, KEY_VALUE_SCHEMA, [("a", 1)])
    new_df = frame(spark, KEY_VALUE_SCHEMA, [("b", 2), ("b", 2)])
    location = str(tmp_path)
    with pytest.raises(IncompleteSnapshotError):
        Snapshot(spark, location)
    save_snapshot(
        spark, {"first": old_df, "second": old_df, "dropped": old_df}, location, "shop"
    )
    with pytest.raises(Exception, match="made up"):
        save_snapshot(
            spark,
            {"first": new_df, "second": with_task_failure(new_df, "v")},
            location,
            "shop",
        )

    with pytest.raises(IncompleteSnapshotError):
        Snapshot(spark, location)
    with pytest.raises(ValueError):
        save_snapshot(spark, {"first": old_df}, location, "another", resume=True)

    completed_files = data_files(tmp_path / "first")
    manifest_df = save_snapshot(
        spark, {"first": new_df, "second": new_df}, location, "shop", resume=True
    )
    format_and_schema = ("parquet", "k STRING,v INT")
    assert bag(manifest_df) == bag(
        [
            ("first", 2, True, *format_and_schema),
            ("second", 2, False, *format_and_schema),
        ]
    )
    assert data_files(tmp_path / "first") == completed_files
    assert read_raw_parquet(spark, f"{location}/second") == bag(new_df)
    assert not (tmp_path / "dropped").exists()
    archived_relations = {
        Path(folder).parent.name for folder in stored.superseded(spark, location)
    }
    assert archived_relations == {"first", "second", "dropped", "manifest"}


def test_resuming_complete_snapshot_creates_new_snapshot(spark, tmp_path):
    save_snapshot(spark, {"only": spark.range(1)}, str(tmp_path), "shop")
    manifest_df = save_snapshot(
        spark, {"only": spark.range(3)}, str(tmp_path), "shop", resume=True
    )
    assert bag(manifest_df.select("relation", "n_rows", "reused")) == bag(
        [("only", 3, False)]
    )


def test_cleanup_removes_only_scratch_directories_created_in_context(spark):
    def materialize_and_list_files(label):
        return [
            Path(uri.removeprefix("file://"))
            for uri in materialize(spark.range(1), label).inputFiles()
        ]

    existing_files = materialize_and_list_files("earlier")
    with cleaning_up(spark):
        scoped_files = (
            materialize_and_list_files("inside")
            + run_concurrently(spark, materialize_and_list_files, ["thread"])["thread"]
        )
        assert all(file.exists() for file in scoped_files)
    assert all(file.exists() for file in existing_files) and not any(
        file.exists() for file in scoped_files
    )


def test_loop_state_retains_only_latest_checkpoint(spark):
    loop_state = LoopState("test")
    first_df, _ = loop_state.save(spark.range(3))
    files = [Path(uri.removeprefix("file://")) for uri in first_df.inputFiles()]
    assert all(file.exists() for file in files)
    second_df, _ = loop_state.save(first_df.filter("id > 0"))
    assert second_df.count() == 2 and not any(file.exists() for file in files)


def test_scratch_directory_on_cluster_requires_checkpoint_dir():
    def mock_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn", applicationId="app", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    folder = new_folder(
        mock_cluster_session({"spark.checkpoint.dir": "hdfs://shared/"}), "x"
    )
    assert folder.startswith("hdfs://shared/snapdiff-app/x-")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_folder(mock_cluster_session({}), "x")
