"""Test generating scripts from saved backups and comparing a catalog with a backup."""

import re

import pyarrow.parquet as pq
import pytest

from snapdiff.backup.catalog import backup_catalog, open_backup
from snapdiff.drift.catalog import VOLATILE_COLUMNS, compare_with_backup
from snapdiff.plans.prerequisites import split_by_readiness
from snapdiff.plans.teardown import build_teardown_script
from snapdiff.plans.trial import prepare_trial_catalog
from snapdiff.plans.views import build_view_statements
from snapdiff.sources.metastore import Metastore
from snapdiff.sources.stored import load
from tests.support import bag, external_tables, frame, metastore, table_row


@pytest.fixture(scope="module")
def source(spark, awkward_tables):
    return Metastore(spark, awkward_tables).catalog("depot")


@pytest.fixture(scope="module")
def backup_location(source, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("backup"))
    backup_catalog(source, location)
    return location


def test_teardown_quotes_identifiers_with_special_characters_by_default(
    spark, tmp_path
):
    denied_drop = table_row(
        "c.s.a-b", statement_type="DROP_TABLE", error="PERMISSION_DENIED"
    )
    tables = [table_row("c.s.a-b", table_type="MANAGED")]
    store = metastore(
        spark, tmp_path, meta_tables=tables, statement_log=[denied_drop] * 2
    )
    assert bag(
        build_teardown_script(store.catalog("c"), "o`neil").select("step", "statement")
    ) == bag(
        [
            (1, "ALTER TABLE c.s.`a-b` SET OWNER TO `o``neil`"),
            (2, "DROP TABLE IF EXISTS c.s.`a-b`"),
            (4, "DROP CATALOG c"),
        ]
    )


def test_empty_quarantine_is_written_when_all_tables_are_ready(spark, tmp_path):
    store = metastore(
        spark,
        tmp_path / "in",
        **external_tables({"c.default.t": "CREATE TABLE c.default.t"}),
    )
    split_by_readiness(store.catalog("c"), f"{tmp_path}/out")
    assert bag(load(spark, f"{tmp_path}/out/ready")) == bag([("default", "t", "READY")])
    assert load(spark, f"{tmp_path}/out/quarantine").isEmpty()


def test_trial_table_is_external_partitioned_and_populated_by_column_name(
    spark, tmp_path
):
    schema = "month int, year int, age int, other int, name string, id bigint"
    input_df = frame(spark, schema, [(13, None, 30, 0, "", 1)] * 2)
    trial_df = prepare_trial_catalog(
        input_df, "spark_catalog", str(tmp_path), "ann", schema="trial"
    )
    assert bag(trial_df) == bag([(1, "", 30, None, 13)] * 2)
    assert spark.catalog.getTable("trial.test_external_table").tableType == "EXTERNAL"
    columns = spark.catalog.listColumns("trial.test_external_table")
    assert [column.name for column in columns if column.isPartition] == [
        "year",
        "month",
    ]
    assert [
        row.statement
        for row in load(spark, f"{tmp_path}/script").orderBy("step").collect()
    ] == [
        "CREATE CATALOG IF NOT EXISTS spark_catalog",
        "ALTER CATALOG spark_catalog SET OWNER to `ann`",
        "GRANT ALL PRIVILEGES ON CATALOG spark_catalog TO `ann`",
        "GRANT ALL PRIVILEGES ON SCHEMA spark_catalog.trial TO `ann`",
        "GRANT ALL PRIVILEGES ON TABLE spark_catalog.trial.test_external_table TO `ann`",
    ]


def test_saved_differences_match_reported_counts(
    spark, awkward_tables, backup_location, tmp_path
):
    replica = Metastore(spark, awkward_tables).catalog("depot_new")
    for row in compare_with_backup(replica, backup_location, str(tmp_path)).collect():
        counts_by_side = dict(
            load(spark, f"{tmp_path}/differences/{row.relation}")
            .groupBy("side")
            .sum("n")
            .collect()
        )
        assert (
            counts_by_side.get("missing", 0),
            counts_by_side.get("unexpected", 0),
        ) == (row.missing, row.unexpected)
    assert not load(spark, f"{tmp_path}/leftovers").isEmpty()


def test_catalog_matches_its_backup_unless_locations_are_compared(
    source, backup_location, tmp_path
):
    def get_failed_relations(ignored_columns):
        report_df = compare_with_backup(
            source, backup_location, str(tmp_path), ignored_columns
        )
        return [row.relation for row in report_df.collect() if row.status != "PASSED"]

    assert get_failed_relations(VOLATILE_COLUMNS) == []
    assert get_failed_relations(
        [name for name in VOLATILE_COLUMNS if name != "storage_sub_directory"]
    ) == ["meta_tables"]


def test_relation_name_mismatches_are_saved_and_stale_differences_removed(
    spark, tmp_path
):
    tables = [
        table_row("a.information_schema.tags"),
        table_row("b.information_schema.routines"),
    ]
    store = metastore(spark, tmp_path / "in", meta_tables=tables)
    output_dir = tmp_path / "out"
    backup_catalog(store.catalog("a"), f"{tmp_path}/backup")
    compare_with_backup(store.catalog("a"), f"{tmp_path}/backup", str(output_dir))
    assert len(list(output_dir.glob("differences/meta_*"))) == 7

    report_df = compare_with_backup(
        store.catalog("b"), f"{tmp_path}/backup", str(output_dir)
    )
    assert bag(report_df.drop("relation")) == bag(
        [(None, None, None, None, "NAMES_DIFFER")] * 7
    )
    assert bag(load(spark, f"{output_dir}/differing_names")) == bag(
        [("tags", "backup"), ("routines", "catalog")]
    )
    assert not list(output_dir.glob("differences/meta_*"))
