"""Test diffing two backups and planning how to apply the changes to a replica."""

from datetime import timedelta

import pytest

from snapdiff.drift.history import compare_backups, plan_catch_up
from snapdiff.sources.snapshot import IncompleteSnapshotError, save_snapshot
from tests.support import (
    JUNE,
    bag,
    data_files,
    frame,
    metastore,
    table_row,
    read_raw_parquet,
)


@pytest.fixture
def back_up(spark, tmp_path):
    def save_backup(label, extra_relations=None, **relations):
        catalog = metastore(spark, tmp_path / f"{label}-in", **relations).catalog("c")
        save_snapshot(
            spark,
            catalog.metadata() | (extra_relations or {}),
            f"{tmp_path}/{label}",
            "c",
        )
        return f"{tmp_path}/{label}"

    return save_backup


def grant_row(catalog, grantee, grantor="ann", inherited_from="NONE"):
    return catalog, "s", None, "SCHEMA", grantee, "SELECT", grantor, inherited_from


def test_additions_removals_and_changed_attributes_are_reported(
    spark, tmp_path, back_up
):
    old_backup = back_up(
        "old",
        meta_catalogs=[{"catalog_name": "c", "comment": None}],
        meta_tables=[
            table_row("c.s.renamed"),
            table_row("c.s.touched", last_altered=JUNE),
        ],
        meta_columns=[
            table_row("c.s.t", column_name="a", ordinal_position=0, data_type="INT")
        ],
        meta_privileges=[
            grant_row("c", "bo"),
            grant_row("c", "bo"),
            grant_row("c", "cy"),
        ],
    )
    new_backup = back_up(
        "new",
        {
            "meta_routines": frame(
                spark, "routine_catalog string, routine_name string", [("c", "f")]
            )
        },
        meta_catalogs=[{"catalog_name": "c", "comment": "None"}],
        meta_tables=[
            table_row("c.s.new_name"),
            table_row("c.s.touched", last_altered=JUNE + timedelta(1)),
        ],
        meta_columns=[
            table_row("c.s.t", column_name="a", ordinal_position=10, data_type="LONG")
        ],
        meta_privileges=[grant_row("c", "bo", grantor="dee")],
    )
    original_files = data_files(old_backup) | data_files(new_backup)
    assert bag(
        compare_backups(spark, old_backup, new_backup, f"{tmp_path}/out")
    ) == bag(
        [
            ("catalogs", None, None, None, "CHANGED", "comment", None, "None"),
            ("tables", "s", "renamed", None, "REMOVED", None, None, None),
            ("tables", "s", "new_name", None, "ADDED", None, None, None),
            ("columns", "s", "t", "a", "CHANGED", "ordinal_position", "0", "10"),
            ("columns", "s", "t", "a", "CHANGED", "data_type", "INT", "LONG"),
            (
                "privileges",
                "s",
                None,
                "SCHEMA|cy|SELECT|NONE",
                "REMOVED",
                None,
                None,
                None,
            ),
            ("routines", None, None, "f", "ADDED", None, None, None),
        ]
    )
    assert ("meta_routines", "new") in read_raw_parquet(
        spark, tmp_path / "out/relations"
    )
    compare_backups(spark, new_backup, new_backup, f"{tmp_path}/out")
    assert not read_raw_parquet(
        spark, tmp_path / "out/changes"
    ) and original_files == data_files(old_backup) | data_files(new_backup)
    with pytest.raises(IncompleteSnapshotError):
        compare_backups(spark, old_backup, f"{tmp_path}/nothing", f"{tmp_path}/out")


def test_catch_up_marks_changes_as_done_pending_or_quarantined(
    spark, tmp_path, back_up
):
    def make_table_rows(catalog, **owners):
        return [
            table_row(f"{catalog}.s.{table}", table_owner=owner)
            for table, owner in owners.items()
        ]

    def make_view_rows(catalog, query):
        return [table_row(f"{catalog}.s.v", view_definition=query)]

    old_backup = back_up(
        "old",
        meta_schemata=[{"catalog_name": "c", "schema_name": "missed"}],
        meta_tables=make_table_rows(
            "c", done="ann", open="ann", clash="ann", lost="ann", same="ann"
        ),
        meta_views=make_view_rows("c", "FROM c.s.a"),
    )
    new_backup = back_up(
        "new",
        meta_schemata=[{"catalog_name": "c", "schema_name": "missed"}],
        meta_tables=[
            *make_table_rows(
                "c", done="bo", open=None, clash="bo", lost="ann", same="ann"
            ),
            table_row("c.missed.t"),
        ],
        meta_columns=[
            table_row("c.s.lost", column_name="a", ordinal_position=1),
            table_row("c.information_schema.t"),
        ],
        meta_views=make_view_rows("c", "FROM c.s.b"),
        meta_privileges=[
            grant_row("c", "bo"),
            grant_row("c", "cy", inherited_from="CATALOG"),
        ],
    )
    tables = make_table_rows("r", done="bo", open="ann", clash="cy", same="cy")
    replica = metastore(
        spark,
        tmp_path / "in",
        meta_tables=tables,
        meta_views=make_view_rows("r", "FROM r.s.a"),
    ).catalog("r")
    assert bag(
        plan_catch_up(old_backup, new_backup, replica, f"{tmp_path}/out")
    ) == bag(
        [
            ("tables", "s", "done", None, "table_owner", "ann", "bo", "bo", "DONE"),
            ("tables", "s", "open", None, "table_owner", "ann", None, "ann", "APPLY"),
            (
                "tables",
                "s",
                "clash",
                None,
                "table_owner",
                "ann",
                "bo",
                "cy",
                "CONFLICT",
            ),
            ("tables", "missed", "t", None, "exists", None, "YES", None, "NO_TARGET"),
            ("columns", "s", "lost", "a", "exists", None, "YES", None, "NO_TARGET"),
            (
                "views",
                "s",
                "v",
                None,
                "view_definition",
                "FROM c.s.a",
                "FROM c.s.b",
                "FROM c.s.a",
                "APPLY",
            ),
            (
                "privileges",
                "s",
                None,
                "SCHEMA|bo|SELECT",
                "exists",
                None,
                "YES",
                None,
                "APPLY",
            ),
        ]
    )
    assert read_raw_parquet(spark, tmp_path / "out/quarantine", "table_name") == bag(
        [("clash",), ("t",), ("lost",)]
    )
    assert plan_catch_up(old_backup, old_backup, replica, f"{tmp_path}/out").isEmpty()
    assert not read_raw_parquet(spark, tmp_path / "out/quarantine")
