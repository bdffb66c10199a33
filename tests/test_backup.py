"""Tests for the stored output of backups and their behavior on reruns."""

import gzip
import json
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from snapdiff.backup.all_catalogs import backup_catalogs, open_saved_catalog
from snapdiff.backup.captures import CAPTURED_COLUMNS
from snapdiff.backup.catalog import (
    FAILURES_RELATION,
    backup_catalog,
    backup_with_data,
    open_backup,
    update_view_definitions,
    with_ddl_placeholder,
)
from snapdiff.backup.history import DefinitionBackup
from snapdiff.backup.integrity import audit
from snapdiff.backup.legacy import backup_legacy_views
from snapdiff.drift.catalog import compare_with_backup
from snapdiff.model import TABLE
from snapdiff.operators.fingerprints import CopyMismatchError
from snapdiff.sources import stored
from snapdiff.sources.metastore import Metastore
from snapdiff.sources.schemas import SCHEMAS
from snapdiff.sources.snapshot import IncompleteSnapshotError, Snapshot
from snapdiff.sources.stored import save
from tests.support import (
    JUNE,
    bag,
    with_task_failure,
    frame,
    metastore,
    table_row,
    read_raw_parquet,
)


def test_backup_saves_all_relations_and_is_idempotent(spark, small_tables, tmp_path):
    source = Metastore(spark, small_tables).catalog("depot")
    first_result = bag(backup_catalog(source, str(tmp_path)))
    assert bag(backup_catalog(source, str(tmp_path))) == first_result

    backup = open_backup(spark, str(tmp_path))
    assert backup.name == "depot"
    for name, source_df in source.metadata().items():
        saved_df = spark.read.parquet(f"{tmp_path}/{name}").drop(*CAPTURED_COLUMNS)
        assert saved_df.dtypes == source_df.dtypes
        assert bag(saved_df.drop("storage_sub_directory")) == bag(
            source_df.drop("storage_sub_directory")
        )
    failed_tables = bag(
        backup.tables.filter("storage_sub_directory = 'ERROR'").select(TABLE)
    )
    assert (
        failed_tables
        and bag(backup.read(FAILURES_RELATION).select(TABLE)) == failed_tables
    )


def test_backup_preserves_undeclared_columns(spark, tmp_path):
    store = metastore(spark, tmp_path / "in")
    pq.write_table(
        pa.table({"catalog_name": ["depot"], "quota": [42]}),
        tmp_path / "in/meta_catalogs.parquet",
    )
    backup_catalog(store.catalog("depot"), f"{tmp_path}/out")
    assert bag(open_backup(spark, f"{tmp_path}/out").catalogs) == bag([("depot", 42)])


def test_extra_metadata_relations_are_saved_and_compared(spark, tmp_path):
    store = metastore(
        spark, tmp_path / "in", meta_catalogs=[{"catalog_name": name} for name in "ab"]
    )
    routines = pa.table(
        {"routine_catalog": ["a", "a", "b"], "routine_name": ["f", "g", "f"]}
    )
    pq.write_table(routines, tmp_path / "in/meta_routines.parquet")
    pq.write_table(pa.table({"region": ["north"]}), tmp_path / "in/meta_sites.parquet")

    backup_catalog(store.catalog("a"), f"{tmp_path}/backup")
    report = compare_with_backup(
        store.catalog("b"), f"{tmp_path}/backup", f"{tmp_path}/report"
    )
    assert bag(
        [("meta_routines", 2, 1, 1, 0, "ERROR"), ("meta_sites", 1, 1, 0, 0, "PASSED")]
    ) < bag(report)
    empty_catalog = metastore(spark, tmp_path / "bare").catalog("b")
    mismatch_report = compare_with_backup(
        empty_catalog, f"{tmp_path}/backup", f"{tmp_path}/report"
    )
    assert {row.status for row in mismatch_report.collect()} == {"NAMES_DIFFER"}

    backup_catalogs(store, f"{tmp_path}/all")
    assert bag(
        open_saved_catalog(spark, f"{tmp_path}/all", "b").read("meta_routines")
    ) == bag([("b", "f")])


@pytest.mark.parametrize(
    ("fingerprint", "damaged"),
    [(False, {"meta_schemata"}), (True, {"meta_schemata", "meta_catalogs"})],
)
def test_audit_detects_duplicates_and_fingerprints_detect_modified_values(
    spark, tmp_path, fingerprint, damaged
):
    rows = [{"catalog_name": "c"}]
    source = metastore(
        spark, tmp_path / "in", meta_catalogs=rows, meta_schemata=rows
    ).catalog("c")
    backup_catalog(source, f"{tmp_path}/backup", fingerprint=fingerprint)
    snapshot = Snapshot(spark, f"{tmp_path}/backup")

    # Simulate corruption by duplicating rows and modifying values.
    source.schemata.write.mode("append").parquet(f"{tmp_path}/backup/meta_schemata")
    save(source.catalogs.fillna("altered"), f"{tmp_path}/backup/meta_catalogs")
    assert {
        row.relation for row in audit(snapshot).collect() if row.status == "DAMAGED"
    } == damaged


def test_view_definition_merge_is_idempotent_and_preserves_data_on_failure(
    spark, awkward_tables, tmp_path
):
    source = Metastore(spark, awkward_tables).catalog("depot")
    views_path = f"{tmp_path}/views"
    save(with_ddl_placeholder(source.views), views_path)
    merged = bag(update_view_definitions(views_path, source.captures))
    with pytest.raises(Exception, match="made up"):
        update_view_definitions(views_path, with_task_failure(source.captures, "ddl"))
    assert read_raw_parquet(spark, views_path) == merged
    assert bag(update_view_definitions(views_path, source.captures)) == merged


def test_single_catalog_backup_leaves_other_catalogs_unchanged(spark, tmp_path):
    catalogs = [{"catalog_name": "a"}, {"catalog_name": "b"}]
    location = f"{tmp_path}/out"
    tables = [table_row(f"{catalog}.s.t") for catalog in "abc"]
    before = metastore(
        spark, tmp_path / "1", meta_catalogs=catalogs, meta_tables=tables
    )
    after = metastore(
        spark,
        tmp_path / "2",
        meta_catalogs=catalogs,
        meta_tables=[table_row("b.s.later")],
    )
    backup_catalogs(before, location)
    manifest = backup_catalogs(after, location, only=["a"])

    assert bag(
        manifest.filter("relation = 'meta_tables'").select("catalog_name", "n_rows")
    ) == bag([("a", 0), ("b", 1)])
    assert read_raw_parquet(
        spark, f"{location}/meta_tables", "table_catalog", "table_name"
    ) == bag([("b", "t")])
    assert open_saved_catalog(spark, location, "a").tables.isEmpty()
    assert bag(open_saved_catalog(spark, location, "b").tables) == bag(
        before.catalog("b").tables
    )
    with pytest.raises(IncompleteSnapshotError):
        open_saved_catalog(spark, location, "c")
    backup_catalogs(after, location)
    assert read_raw_parquet(
        spark, f"{location}/meta_tables/table_catalog=b", "table_name"
    ) == bag([("later",)])


def test_definition_upsert_ignores_duplicate_stale_and_failed_captures(spark, tmp_path):
    def make_captures(*entries):
        rows = [
            table_row(
                f"c.s.{t}", capture_id=n, captured_at=JUNE + timedelta(n), ddl=ddl
            )
            for n, t, ddl in entries
        ]
        return frame(spark, SCHEMAS["ddl_captures"], rows)

    def upsert_and_collect(batch):
        return bag(backup.upsert(batch).select("table_name", "capture_id", "change"))

    backup = DefinitionBackup(spark, f"{tmp_path}/definitions")
    first_batch = make_captures((1, "t", "A"), (2, "u", "A"))
    second_batch = make_captures(
        (3, "t", "A"), (4, "u", "B"), (5, "v", "A"), (6, "v", None)
    )
    backup.upsert(first_batch)
    assert upsert_and_collect(second_batch) == bag(
        [("t", 1, "UNCHANGED"), ("u", 4, "UPDATED"), ("v", 5, "INSERTED")]
    )
    with pytest.raises(Exception, match="made up"):
        backup.upsert(with_task_failure(second_batch, "ddl"))
    out_of_order_batch = make_captures((2, "t", "B"))
    for batch in (second_batch, first_batch, out_of_order_batch):
        assert upsert_and_collect(batch) == bag(
            [("t", 1, "UNCHANGED"), ("u", 4, "UNCHANGED"), ("v", 5, "UNCHANGED")]
        )


def test_legacy_views_are_saved_only_on_request(spark, tmp_path):
    views_df = frame(
        spark,
        SCHEMAS["legacy_views"],
        [("d", "v", False, None), ("d", "v", True, "temporary")],
    )
    with pytest.raises(ValueError):
        backup_legacy_views(views_df, save=True)
    assert bag(backup_legacy_views(views_df, location=str(tmp_path))) == bag(
        [("d", "v", None)]
    )
    assert not any(tmp_path.iterdir())
    for _ in range(2):
        backup_legacy_views(views_df, save=True, location=str(tmp_path))
    assert read_raw_parquet(spark, tmp_path / "legacy_views") == bag([("d", "v", None)])


@pytest.mark.parametrize("data_format", ["orc", "json"])
def test_non_parquet_backup_preserves_all_values(
    spark, awkward_tables, tmp_path, data_format
):
    source = Metastore(spark, awkward_tables).catalog("depot")
    backup_with_data(
        Metastore(spark, awkward_tables).catalog("depot_new"),
        str(tmp_path),
        data_format,
    )
    for entry in backup_with_data(source, str(tmp_path), data_format).collect():
        saved_df = spark.read.load(
            f"{tmp_path}/{entry.relation}", entry.storage_format, entry.columns
        )
        assert bag(saved_df) == bag(source.read_whole(entry.relation))
    assert bag(open_backup(spark, str(tmp_path)).columns) == bag(source.columns)


def test_json_backup_is_compressed_and_readable_without_spark(spark, tmp_path):
    source = metastore(
        spark,
        tmp_path / "in",
        table_rows=[table_row("c.s.t", id=n) for n in range(2000)],
    ).catalog("c")
    backup_with_data(source, f"{tmp_path}/backup", "json")
    compressed = b"".join(
        file.read_bytes() for file in tmp_path.glob("backup/table_rows/part-*")
    )
    decompressed = gzip.decompress(compressed)
    assert sorted(json.loads(line)["id"] for line in decompressed.splitlines()) == list(
        range(2000)
    )
    assert len(compressed) < len(decompressed) / 5


def test_backup_fails_on_lossy_format(spark, tmp_path, monkeypatch):
    row = table_row("c.s.t", updated_at=JUNE + timedelta(microseconds=1))
    source = metastore(spark, tmp_path / "in", table_rows=[row]).catalog("c")
    monkeypatch.setattr(stored, "EXACT_TIMES", {})
    with pytest.raises(CopyMismatchError, match="table_rows"):
        backup_with_data(source, f"{tmp_path}/backup", "json")
    with pytest.raises(IncompleteSnapshotError):
        open_backup(spark, f"{tmp_path}/backup")
