"""End-to-end tests for CLI workflows."""

import shlex

import pytest

from snapdiff.cli import main
from snapdiff.queries import discover_queries
from snapdiff.sources.metastore import Metastore
from snapdiff.sources.stored import load
from tests.support import bag, external_tables, metastore, table_row


@pytest.fixture
def run(spark, small_tables, tmp_path):
    common_args = {
        "store": f"--metastore {small_tables}",
        "live": "--connect tests.fake_endpoint:AcceptingConnection",
    }
    return lambda command: main(
        shlex.split(command.format(tmp=tmp_path, **common_args))
    )


def test_backup_restore_apply_and_compare(run, tmp_path):
    assert run("backup {store} --catalog depot --backup {tmp}/backup") == 0
    assert (
        run("restore --backup {tmp}/backup --replica standby --output {tmp}/plan") == 0
    )
    assert run("script-text --script {tmp}/plan/script --output {tmp}/sql") == 0
    sql = "".join(path.read_text() for path in sorted(tmp_path.glob("sql/part-*")))
    assert (
        sql.startswith("CREATE CATALOG IF NOT EXISTS standby COMMENT")
        and "\nLOCATION '" not in sql
    )
    assert run("apply --script {tmp}/plan/script {live} --output {tmp}/log") == 0
    assert (
        run(
            "compare {store} --catalog depot --backup {tmp}/backup --output {tmp}/report"
        )
        == 0
    )
    assert (
        run(
            "compare {store} --catalog depot_new --backup {tmp}/backup --output {tmp}/report"
        )
        == 1
    )


def test_audit_compare_and_fully_restore_backups(run):
    assert (
        run("backup {store} --catalog depot --backup {tmp}/earlier --fingerprint") == 0
    )
    assert (
        run("backup {store} --catalog depot_new --backup {tmp}/later --format orc") == 0
    )
    assert run("audit --backup {tmp}/earlier --output {tmp}/audit") == 0
    backup_args = "--backup {tmp}/earlier --later-backup {tmp}/later"
    assert (
        run(
            f"catch-up {backup_args} {{store}} --replica depot_new --output {{tmp}}/catch-up"
        )
        == 0
    )
    assert run(f"compare-backups {backup_args} --output {{tmp}}/changes") == 1
    assert (
        run(
            "restore-all --backup {tmp}/earlier --replica standby --managed-root s3://m/ --output {tmp}/plan"
        )
        == 0
    )


def test_teardown_scripts_run_only_via_apply_teardown(run):
    assert (
        run("teardown {store} --catalog sandbox --user ann --output {tmp}/teardown")
        == 0
    )
    assert (
        run("repair {store} --catalog depot --replica depot_new --output {tmp}/repair")
        == 0
    )
    with pytest.raises(ValueError, match="is a teardown script"):
        run("apply --script {tmp}/teardown/script {live} --output {tmp}/log")
    with pytest.raises(ValueError, match="not a teardown script"):
        run("apply-teardown --script {tmp}/repair/script {live} --output {tmp}/log")
    assert (
        run("apply-teardown --script {tmp}/teardown/script {live} --output {tmp}/log")
        == 0
    )
    assert (
        run(
            "apply --script {tmp}/repair/script {live} --connections 2 --output {tmp}/log"
        )
        == 0
    )


def test_statement_log_is_used_by_reports_and_resumed_restores(spark, run, tmp_path):
    tables = external_tables(
        {f"c.s.{name}": f"CREATE TABLE c.s.{name} (id INT)" for name in "tu"}
    )
    store = metastore(
        spark, tmp_path / "in", **tables, meta_catalogs=[{"catalog_name": "c"}]
    )
    Metastore(spark, f"{tmp_path}/logs").append("statement_log", store.log)
    resume_command = "restore-rest --metastore {tmp}/logs --backup {tmp}/backup --replica new --output {tmp}/rest"

    assert run("backup --metastore {tmp}/in --catalog c --backup {tmp}/backup") == 0
    assert run(resume_command) == 0
    assert (
        run(
            "apply --script {tmp}/rest/script {live} --output {tmp}/log --log-to {tmp}/logs"
        )
        == 0
    )
    summary = discover_queries()["restore_run_summary"](spark, f"{tmp_path}/logs")
    assert bag(summary.select("statement_type", "n_statements", "n_failed")) == bag(
        [("CREATE_TABLE", 2, 0)]
    )
    assert run(resume_command) == 0
    assert load(spark, f"{tmp_path}/rest/script").isEmpty()


def test_capture_appends_on_rerun(spark, run, tmp_path):
    store = metastore(
        spark,
        tmp_path / "in",
        meta_catalogs=[{"catalog_name": "c"}],
        meta_tables=[table_row("c.s.t")],
    )
    Metastore(spark, f"{tmp_path}/export").add(store.metadata())
    for _ in range(2):
        assert (
            run("capture --metastore {tmp}/export --catalog c {live} --connections 1")
            == 0
        )
    assert (
        Metastore(spark, f"{tmp_path}/export")
        .captures.select("capture_id")
        .distinct()
        .count()
        == 2
    )


def test_compare_tables_detects_session_table_changes_since_backup(spark, run, request):
    request.addfinalizer(lambda: spark.catalog.dropTempView("stock"))
    spark.range(5).createOrReplaceTempView("stock")
    assert run("backup-tables --tables stock --backup {tmp}/backup") == 0
    assert run("audit --backup {tmp}/backup --output {tmp}/audit") == 0
    assert run("compare-tables --backup {tmp}/backup --output {tmp}/report") == 0
    spark.range(6).createOrReplaceTempView("stock")
    assert run("compare-tables --backup {tmp}/backup --output {tmp}/report") == 1


def test_separately_computed_fingerprints_detect_mismatched_partitions(
    spark, small_tables, run, tmp_path
):
    for catalog in ("depot", "depot_new"):
        assert (
            run(f"fingerprint {{store}} --catalog {catalog} --output {{tmp}}/{catalog}")
            == 0
        )
    assert (
        run(
            "compare-fingerprints --of-source {tmp}/depot --of-replica {tmp}/depot --output {tmp}/out"
        )
        == 0
    )
    assert (
        run(
            "compare-fingerprints --of-source {tmp}/depot --of-replica {tmp}/depot_new --output {tmp}/out"
        )
        == 1
    )
    comparison_df = discover_queries()["partition_fingerprints"](spark, small_tables)
    assert bag(load(spark, f"{tmp_path}/out")) == bag(
        comparison_df.filter("NOT matches")
    )


def test_copy_then_resync_saves_per_partition_results(
    spark, medium_tables, run, tmp_path
):
    path_args = f"--metastore {medium_tables} --location {tmp_path}/copy --output {tmp_path}/outcome"
    assert run(f"copy --catalog depot_new {path_args}") == 0
    assert run(f"resync --catalog depot {path_args} --clustered") == 0
    result = load(spark, f"{tmp_path}/outcome")
    assert result.count() > 50
    assert (
        result.groupBy().sum("n_after").first()[0]
        == Metastore(spark, medium_tables).catalog("depot").rows.count()
    )


def test_query_accepts_catalog_overrides_and_replaces_previous_output(
    spark, run, tmp_path, capsys
):
    run("query drift_tables {store} --output {tmp}/drift")
    run(
        "query drift_tables {store} --output {tmp}/drift --source sandbox --against sandbox"
    )
    assert load(spark, f"{tmp_path}/drift").isEmpty()
    capsys.readouterr()
    run("superseded --location {tmp}/drift")
    assert not load(spark, capsys.readouterr().out.strip()).isEmpty()


@pytest.mark.parametrize(
    "command",
    [
        "prepare {store} --catalog spark_catalog --location {tmp}/out --user ann",
        "backup-all {store} --backup {tmp}/out --only sandbox",
        "backup-with-data {store} --catalog sandbox --backup {tmp}/out",
        "backup-legacy {store} --save-to {tmp}/out",
        "teardown {store} --catalog sandbox --output {tmp}/out --literal",
        "copy-managed {store} --catalog depot --replica standby --location {tmp}/out",
        "stream failures {store} --location {tmp}/out",
    ],
)
def test_other_commands_write_parquet_output(run, tmp_path, command):
    assert run(command) == 0
    assert list(tmp_path.glob("out/**/*.parquet"))


def test_all_builtin_queries_have_docstrings():
    assert all(query.__doc__ for query in discover_queries().values())
