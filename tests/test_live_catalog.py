"""Test applying scripts and exporting a metastore through a fake endpoint."""

from functools import partial

import pytest

from snapdiff.backup.captures import capture_failures, restorable_tables
from snapdiff.backup.catalog import open_backup
from snapdiff.backup.export import export_metastore, list_legacy_views
from snapdiff.plans.teardown import build_teardown_script
from snapdiff.runs.apply import apply_teardown, live, get_unresolved_failures
from snapdiff.sources.endpoint import Endpoint
from snapdiff.sources.information_schema import information_schema
from tests.fake_endpoint import CannedResponseConnection, FileBackedConnection
from tests.support import bag, frame, metastore, table_row


def test_denied_drop_is_retried_after_taking_ownership(spark, tmp_path):
    for name, state in {
        "c": "",
        "c.s": "",
        "c.s.mine": "",
        "c.s.theirs": "locked",
    }.items():
        (tmp_path / name).write_text(state)
    store = metastore(
        spark,
        tmp_path / "in",
        meta_schemata=[{"catalog_name": "c", "schema_name": "s"}],
        meta_tables=[
            table_row(f"c.s.{name}", table_type="MANAGED")
            for name in ("mine", "theirs", "gone")
        ],
    )
    endpoint = Endpoint(partial(FileBackedConnection, str(tmp_path)), connections=2)
    log_df = apply_teardown(
        build_teardown_script(store.catalog("c"), "ann"), live(endpoint)
    )

    assert not list(tmp_path.glob("c*"))
    assert bag(log_df.filter("attempt = 1").select("statement", "error")) == bag(
        [
            ("ALTER TABLE c.s.theirs SET OWNER TO `ann`", None),
            ("DROP TABLE IF EXISTS c.s.theirs", None),
        ]
    )
    assert bag(get_unresolved_failures(log_df).select("error")) == bag(
        [("c.s.gone not found",)]
    )


@pytest.fixture(scope="module")
def described(spark):
    """Create the views of a minimal information schema and return the schema name."""
    table_cols = "'c' table_catalog, 's' table_schema"
    constraint_cols = "'c' constraint_catalog, 's' constraint_schema"
    grant_cols = "'bo' grantee, 'SELECT' privilege_type"
    external_cols = "'EXTERNAL' table_type, 'CSV' data_source_format, 'ann' table_owner"
    reference_cols = "'c' unique_constraint_catalog, 's' unique_constraint_schema, 'pk' unique_constraint_name"
    views = {
        "catalogs": "'c' catalog_name, timestamp'2025-01-01 00:00:00Z' created",
        "schemata": "'c' catalog_name, 's' schema_name",
        "tables": f"{table_cols}, explode(array('a-b', 'locked')) table_name, {external_cols}",
        "views": f"{table_cols}, 'v' table_name",
        "columns": f"{table_cols}, 'a-b' table_name",
        "catalog_privileges": f"'c' catalog_name, {grant_cols}",
        "schema_privileges": f"'c' catalog_name, 's' schema_name, {grant_cols}",
        "table_privileges": f"{table_cols}, 'a-b' table_name, {grant_cols}",
        "table_constraints": f"{constraint_cols}, explode(array('pk', 'fk')) constraint_name",
        "referential_constraints": f"{constraint_cols}, 'fk' constraint_name, {reference_cols}",
        "table_tags": "'c' catalog_name, 'gold' tag_name",
    }
    spark.sql("CREATE SCHEMA described")
    for view, columns in views.items():
        spark.sql(f"CREATE VIEW described.{view} AS SELECT {columns}")
    return "described"


def test_live_metastore_is_exported_in_backup_input_format(spark, described, tmp_path):
    responses = {
        "DESCRIBE EXTENDED c.s.`a-b`": [
            ("id", "int", None),
            ("", None, None),
            ("Location", "s3://b/t", ""),
        ],
        "SHOW CREATE TABLE c.s.`a-b`": [("CREATE TABLE t",)],
        "SHOW DATABASES IN old": [("d",), ("empty",)],
        "SHOW VIEWS IN old.d": [("d", "v", False), ("", "scratch", True)],
        "SHOW VIEWS IN old.empty": [],
        "SHOW CREATE TABLE old.d.v": [("CREATE VIEW d.v",)],
    }
    endpoint = Endpoint(partial(CannedResponseConnection, responses), connections=2)
    exported = export_metastore(
        information_schema(spark, described),
        endpoint,
        str(tmp_path),
        legacy_catalog="old",
    )

    catalog = exported.catalog("c")
    restorable_df = restorable_tables(catalog).select("storage_sub_directory", "ddl")
    assert bag(restorable_df) == bag([("s3://b/t", "CREATE TABLE t")])
    assert bag(
        capture_failures(catalog).selectExpr("table_name", "error IS NOT NULL")
    ) == bag([("locked", True)])
    assert bag(catalog.catalogs.selectExpr("string(created)")) == bag(
        [("2025-01-01 00:00:00",)]
    )
    assert bag(
        catalog.privileges.select("object_type", "schema_name", "table_name")
    ) == bag([("CATALOG", None, None), ("SCHEMA", "s", None), ("TABLE", "s", "a-b")])
    constraints_df = catalog.constraints.select(
        "constraint_name", "unique_constraint_name"
    )
    assert bag(constraints_df) == bag([("pk", None), ("fk", "pk")])
    assert bag(catalog.metadata()["meta_table_tags"]) == bag([("c", "gold")])
    assert bag(exported.legacy_views) == bag(
        [("d", "v", False, "CREATE VIEW d.v"), ("d", "scratch", True, None)]
    )
    with pytest.raises(Exception, match="SHOW DATABASES IN unknown"):
        list_legacy_views(spark, endpoint, "unknown")
