"""Command-line interface: `python -m snapdiff <job> ...`."""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence
from datetime import datetime
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from snapdiff.backup.all_catalogs import backup_catalogs
from snapdiff.backup.catalog import (
    FAILURES_RELATION,
    backup_catalog,
    backup_with_data,
    import_backup,
    open_backup,
)
from snapdiff.backup.export import capture_definitions, export_metastore
from snapdiff.backup.integrity import audit
from snapdiff.backup.legacy import backup_legacy_views
from snapdiff.data.compare import compare_tables, diff_tables, open_table
from snapdiff.data.migration import migrate_database
from snapdiff.data.repair import resync
from snapdiff.data.replication import replicate_database
from snapdiff.data.transfer import (
    PARTITION,
    CopyTarget,
    copy_managed_tables,
    resume_copy,
    snapshot_tables,
)
from snapdiff.drift.catalog import compare_live, compare_with_backup
from snapdiff.drift.history import compare_backups, plan_catch_up
from snapdiff.functions.predicates import in_user_schema
from snapdiff.operators.fingerprints import compare_fingerprints, fingerprints
from snapdiff.operators.sides import union_sides
from snapdiff.plans.full_restore import plan_full_restore
from snapdiff.plans.repairs import plan_repair
from snapdiff.plans.restore import plan_restore
from snapdiff.plans.script import Target, export_sql
from snapdiff.plans.teardown import plan_teardown
from snapdiff.plans.trial import prepare_trial_catalog
from snapdiff.queries import discover_queries
from snapdiff.runs.apply import (
    apply_script,
    apply_teardown,
    to_statement_log,
    live,
    get_unresolved_failures,
)
from snapdiff.runs.log import save_remaining_tables
from snapdiff.scratch import cleaning_up
from snapdiff.session import build_session
from snapdiff.settings import DEFAULTS, Settings
from snapdiff.sources import stored
from snapdiff.sources.endpoint import Endpoint
from snapdiff.sources.information_schema import (
    read_information_schema_dump,
    information_schema,
)
from snapdiff.sources.metastore import Catalog, Metastore, Relations
from snapdiff.sources.snapshot import Snapshot
from snapdiff.streaming.definitions import DefinitionStream
from snapdiff.streaming.restores import OpenFailureStream, ProgressStream
from snapdiff.streaming.rows import CopyStream, DriftStream

Arguments = argparse.Namespace
# A job returns its exit status, or None if it has no failure status to report.
Job = Callable[[SparkSession, Arguments], int | None]

_OPTIONS = {
    "--metastore": {
        "required": True,
        "help": "folder with one <relation>.parquet per relation",
    },
    "--catalog": {"required": True, "help": "name of the catalog to work on"},
    "--replica": {"required": True, "help": "name of its replica"},
    "--backup": {"required": True, "help": "folder of the backup"},
    "--later-backup": {
        "required": True,
        "help": "folder of the backup to compare with it",
    },
    "--location": {"required": True, "help": "folder in which the job keeps its data"},
    "--output": {"required": True, "help": "folder for the results"},
    "--of-source": {"required": True, "help": "folder of the source's fingerprints"},
    "--of-replica": {"required": True, "help": "folder of the replica's fingerprints"},
    "--script": {"required": True, "help": "folder of a saved script"},
    "--user": {
        "help": "the user on whose behalf statements run (default: the session's user)"
    },
    "--information-schema": {
        "required": True,
        "help": "the schema in which the metastore describes itself",
    },
    "--dump": {
        "required": True,
        "help": "folder with one subfolder per view of an information schema",
    },
    "--format": {
        "default": "parquet",
        "help": "the storage format, such as orc or delta (default: %(default)s)",
    },
    "--database": {"required": True, "help": "a database of the session's catalog"},
    "--new-name": {"required": True, "help": "the name of the new database"},
    "--table": {"required": True, "help": "a table of the session, or a folder"},
    "--with-table": {
        "required": True,
        "help": "the table or folder to compare with it",
    },
    "--partition-by": {
        "nargs": "+",
        "default": [],
        "metavar": "COLUMN",
        "help": "the copy's partition columns",
    },
    "--live-catalog": {
        "help": "the live catalog to compare (default: the one that was backed up)"
    },
    "--legacy-catalog": {
        "help": "the catalog name under which an older metastore is reached"
    },
    "--connect": {
        "required": True,
        "metavar": "MODULE:FUNCTION",
        "help": "returns a DB-API connection",
    },
    "--connections": {
        "type": int,
        "default": 16,
        "help": "how many connections to use at once",
    },
    "--managed-location": {"help": "where the new catalog keeps managed tables"},
    "--managed-root": {
        "required": True,
        "help": "the folder under which the source keeps managed tables",
    },
    "--with-locations": {
        "action": "store_true",
        "help": "a real restore: tables point at the source's files",
    },
    "--literal": {
        "action": "store_true",
        "help": "leave names unquoted and edit definitions as plain text",
    },
    "--resume": {
        "action": "store_true",
        "help": "keep the relations that a stopped backup finished",
    },
    "--fingerprint": {
        "action": "store_true",
        "help": "record fingerprints, so that an audit finds altered values",
    },
    "--only": {
        "nargs": "+",
        "metavar": "CATALOG",
        "help": "save just these catalogs again",
    },
    "--tables": {
        "required": True,
        "nargs": "+",
        "metavar": "TABLE",
        "help": "the tables to save",
    },
    "--log-to": {
        "metavar": "METASTORE",
        "help": "add the run to the statement log in this metastore folder",
    },
    "--save-to": {"required": True, "help": "folder to save the list in"},
    "--clustered": {
        "action": "store_true",
        "help": "the source's files are grouped by partition: do not shuffle",
    },
    "--waves": {
        "type": int,
        "default": 1,
        "help": "record progress this many times during the copy",
    },
    "--source": {
        "default": DEFAULTS.source,
        "help": "the source catalog (default: %(default)s)",
    },
    "--against": {
        "default": DEFAULTS.replica,
        "help": "its replica (default: %(default)s)",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "default": DEFAULTS.recovery_point,
        "help": "the recovery point",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every e.g. '1 minute'",
    },
    "kind": {"choices": ["definitions", "progress", "failures", "copy", "drift"]},
    "name": {
        "choices": list(discover_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}

_JOBS: dict[str, tuple[Job, Sequence[str]]] = {}


def _register_job(name: str, *options: str) -> Callable[[Job], Job]:
    """Register a function as a job that accepts the given `_OPTIONS`; its docstring becomes the help text."""

    def register(handler: Job) -> Job:
        _JOBS[name] = handler, options
        return handler

    return register


def _require_catalog(relations: Relations, name: str) -> Catalog:
    """Return the catalog or exit if it is missing, so a typo cannot overwrite valid results with empty ones."""
    catalog = relations.catalog(name)
    if catalog.catalogs.isEmpty():
        raise SystemExit(f"there is no catalog {name}")
    return catalog


def _catalog(spark: SparkSession, args: Arguments, name: str | None = None) -> Catalog:
    return _require_catalog(Metastore(spark, args.metastore), name or args.catalog)


class _ValidatedSettings(Settings):
    """Settings that check the replica exists only when it is read; scripting a new replica needs just its name."""

    def open_both(self, spark: SparkSession, data_dir: str) -> tuple[Catalog, Catalog]:
        return self.open_source(spark, data_dir), _require_catalog(
            Metastore(spark, data_dir), self.replica
        )


def _resolve_user(spark: SparkSession, args: Arguments) -> str:
    return args.user or spark.sql("SELECT current_user()").first()[0]


def _create_endpoint(args: Arguments) -> Endpoint:
    return Endpoint(resolve_name(args.connect), args.connections)


def _show_preview(df: DataFrame) -> None:
    """Print a truncated preview of a result that has already been saved in full."""
    df.show(50, truncate=100)


def _show_and_get_exit_status(df: DataFrame, failure_condition: str = "true") -> int:
    """Preview a result and return the exit status: 1 if any row matches the SQL `failure_condition`, else 0."""
    _show_preview(df)
    return 0 if df.filter(failure_condition).isEmpty() else 1


@_register_job(
    "export",
    "--information-schema",
    "--connect",
    "--connections",
    "--metastore",
    "--legacy-catalog",
)
def _export(spark: SparkSession, args: Arguments) -> None:
    """Export a live metastore to a new folder, which the other jobs read."""
    live_relations = information_schema(spark, args.information_schema)
    _show_preview(
        export_metastore(
            live_relations, _create_endpoint(args), args.metastore, args.legacy_catalog
        ).catalogs
    )


@_register_job("capture", "--metastore", "--catalog", "--connect", "--connections")
def _capture(spark: SparkSession, args: Arguments) -> None:
    """Recapture the DDL of a catalog's objects and append the results to the exported captures."""
    objects_df = _catalog(spark, args).tables.filter(in_user_schema())
    Metastore(spark, args.metastore).append(
        "ddl_captures", capture_definitions(objects_df, _create_endpoint(args))
    )


@_register_job("prepare", "--metastore", "--catalog", "--location", "--user")
def _prepare(spark: SparkSession, args: Arguments) -> None:
    """Set up a test schema with a partitioned external table."""
    rows_df = Metastore(spark, args.metastore).rows
    _show_preview(
        prepare_trial_catalog(
            rows_df, args.catalog, args.location, _resolve_user(spark, args)
        )
    )


@_register_job(
    "backup",
    "--metastore",
    "--catalog",
    "--backup",
    "--resume",
    "--fingerprint",
    "--format",
)
def _backup(spark: SparkSession, args: Arguments) -> None:
    """Back up one catalog's metadata, locations and definitions, and show the tables that could not be captured."""
    _show_preview(
        backup_catalog(
            _catalog(spark, args),
            args.backup,
            args.resume,
            args.fingerprint,
            args.format,
        )
    )
    _show_preview(open_backup(spark, args.backup).read(FAILURES_RELATION))


@_register_job("backup-with-data", "--metastore", "--catalog", "--backup", "--format")
def _backup_with_data(spark: SparkSession, args: Arguments) -> None:
    """Back up a catalog's metadata and table rows unmodified, and verify that the format preserves every value."""
    _show_preview(backup_with_data(_catalog(spark, args), args.backup, args.format))


@_register_job("backup-all", "--metastore", "--backup", "--only")
def _backup_all(spark: SparkSession, args: Arguments) -> None:
    """Back up the metadata of all catalogs."""
    _show_preview(
        backup_catalogs(Metastore(spark, args.metastore), args.backup, args.only)
    )


@_register_job("backup-legacy", "--metastore", "--save-to")
def _backup_legacy(spark: SparkSession, args: Arguments) -> None:
    """Save the legacy metastore's view definitions."""
    _show_preview(
        backup_legacy_views(
            Metastore(spark, args.metastore).legacy_views,
            save=True,
            location=args.save_to,
        )
    )


@_register_job(
    "import-backup", "--dump", "--format", "--catalog", "--backup", "--fingerprint"
)
def _import_backup(spark: SparkSession, args: Arguments) -> None:
    """Create a backup from an information schema dump whose tables and views have a ddl column."""
    dump = _require_catalog(
        read_information_schema_dump(spark, args.dump, args.format), args.catalog
    )
    _show_preview(import_backup(dump, args.backup, args.fingerprint))


@_register_job("audit", "--backup", "--output")
def _audit(spark: SparkSession, args: Arguments) -> int:
    """Check a backup's files against its manifest; exit with 1 if any relation is damaged."""
    return _show_and_get_exit_status(
        stored.save(audit(Snapshot(spark, args.backup)), args.output),
        "status <> 'INTACT'",
    )


@_register_job(
    "teardown", "--metastore", "--catalog", "--user", "--output", "--literal"
)
def _teardown(spark: SparkSession, args: Arguments) -> None:
    """Generate a script that drops a catalog."""
    _show_preview(
        plan_teardown(
            _catalog(spark, args), _resolve_user(spark, args), args.output, args.literal
        )
    )


@_register_job(
    "restore",
    "--backup",
    "--replica",
    "--output",
    "--managed-location",
    "--with-locations",
    "--literal",
)
def _restore(spark: SparkSession, args: Arguments) -> None:
    """Generate a script that restores a backup's schemas, external tables, grants and owners to a new catalog."""
    target = Target(
        args.replica,
        args.managed_location,
        test=not args.with_locations,
        literal=args.literal,
    )
    _show_preview(plan_restore(spark, args.backup, target, args.output))


@_register_job(
    "restore-all",
    "--backup",
    "--replica",
    "--output",
    "--managed-root",
    "--managed-location",
    "--with-locations",
)
def _restore_all(spark: SparkSession, args: Arguments) -> None:
    """Generate a restore script that also covers managed tables and views, and adds foreign keys last."""
    target = Target(args.replica, args.managed_location, test=not args.with_locations)
    _show_preview(
        plan_full_restore(spark, args.backup, target, args.managed_root, args.output)
    )


@_register_job(
    "restore-rest",
    "--metastore",
    "--backup",
    "--replica",
    "--output",
    "--with-locations",
    "--literal",
)
def _restore_remaining(spark: SparkSession, args: Arguments) -> None:
    """Generate a restore script for the tables that the logged runs have not created yet."""
    target = Target(args.replica, test=not args.with_locations, literal=args.literal)
    log_df = Metastore(spark, args.metastore).log
    _show_preview(
        save_remaining_tables(
            log_df, open_backup(spark, args.backup), target, f"{args.output}/script"
        )
    )


@_register_job("repair", "--metastore", "--catalog", "--replica", "--output")
def _repair(spark: SparkSession, args: Arguments) -> None:
    """Generate a script that reconciles a replica's grants and tables with the source catalog."""
    _show_preview(
        plan_repair(
            _catalog(spark, args), _catalog(spark, args, args.replica), args.output
        )
    )


@_register_job("script-text", "--script", "--output")
def _export_script(spark: SparkSession, args: Arguments) -> None:
    """Write a saved script as SQL text files."""
    export_sql(stored.load(spark, args.script), args.output)


def _record_attempts(
    spark: SparkSession, args: Arguments, attempts_df: DataFrame
) -> int:
    """Save the attempts of a live run, show the unresolved failures, and return the exit status."""
    log_df = stored.save(attempts_df, args.output)
    if args.log_to:
        Metastore(spark, args.log_to).append(
            "statement_log", to_statement_log(log_df, run_id=time.time_ns() // 1000)
        )
    return _show_and_get_exit_status(get_unresolved_failures(log_df))


@_register_job(
    "apply", "--script", "--connect", "--connections", "--output", "--log-to"
)
def _apply(spark: SparkSession, args: Arguments) -> int:
    """Execute a restore or repair script on a live catalog; exit with 1 if a statement fails permanently."""
    return _record_attempts(
        spark,
        args,
        apply_script(stored.load(spark, args.script), live(_create_endpoint(args))),
    )


@_register_job(
    "apply-teardown", "--script", "--connect", "--connections", "--output", "--log-to"
)
def _apply_teardown(spark: SparkSession, args: Arguments) -> int:
    """Execute a teardown script, which drops a live catalog; exit with 1 if a statement fails permanently."""
    return _record_attempts(
        spark,
        args,
        apply_teardown(stored.load(spark, args.script), live(_create_endpoint(args))),
    )


@_register_job("compare", "--metastore", "--catalog", "--backup", "--output")
def _compare(spark: SparkSession, args: Arguments) -> int:
    """Compare a catalog with a backup; exit with 1 if they differ."""
    return _show_and_get_exit_status(
        compare_with_backup(_catalog(spark, args), args.backup, args.output),
        "status <> 'PASSED'",
    )


@_register_job(
    "compare-live", "--information-schema", "--backup", "--output", "--live-catalog"
)
def _compare_live(spark: SparkSession, args: Arguments) -> int:
    """Compare a backup directly with a live information schema; exit with 1 if they differ."""
    report_df = compare_live(
        spark, args.information_schema, args.backup, args.output, args.live_catalog
    )
    return _show_and_get_exit_status(report_df, "status <> 'PASSED'")


@_register_job("compare-backups", "--backup", "--later-backup", "--output")
def _compare_backups(spark: SparkSession, args: Arguments) -> int:
    """Report the changes between two backups; exit with 1 if there are any."""
    return _show_and_get_exit_status(
        compare_backups(spark, args.backup, args.later_backup, args.output)
    )


@_register_job(
    "catch-up", "--backup", "--later-backup", "--metastore", "--replica", "--output"
)
def _catch_up(spark: SparkSession, args: Arguments) -> int:
    """Check which changes between two backups can be applied to a replica; exit with 1 if any cannot."""
    plan_df = plan_catch_up(
        args.backup, args.later_backup, _catalog(spark, args, args.replica), args.output
    )
    return _show_and_get_exit_status(plan_df, "status IN ('CONFLICT', 'NO_TARGET')")


@_register_job("backup-tables", "--tables", "--backup", "--resume", "--format")
def _backup_tables(spark: SparkSession, args: Arguments) -> int:
    """Snapshot the data of tables that the session can read; exit with 1 if a copy differs from its source."""
    tables = {name: spark.table(name) for name in args.tables}
    return _show_and_get_exit_status(
        snapshot_tables(spark, tables, args.backup, args.resume, args.format),
        "n_different > 0",
    )


@_register_job("compare-tables", "--backup", "--output")
def _compare_tables(spark: SparkSession, args: Arguments) -> int:
    """Compare the tables of a data snapshot with their current versions; exit with 1 if any differs."""
    backup_tables = Snapshot(spark, args.backup).relations()
    report_df = compare_tables(
        backup_tables, {name: spark.table(name) for name in backup_tables}
    )
    return _show_and_get_exit_status(
        stored.save(report_df, args.output), "status <> 'PASSED'"
    )


@_register_job(
    "copy-managed", "--metastore", "--catalog", "--replica", "--location", "--clustered"
)
def _copy_managed(spark: SparkSession, args: Arguments) -> None:
    """Copy and verify the data of a catalog's managed tables."""
    _show_preview(
        copy_managed_tables(
            _catalog(spark, args), args.replica, args.location, args.clustered
        )
    )


@_register_job(
    "copy",
    "--metastore",
    "--catalog",
    "--location",
    "--output",
    "--waves",
    "--clustered",
)
def _copy(spark: SparkSession, args: Arguments) -> None:
    """Copy all of a catalog's data, resuming from where an earlier run stopped."""
    result_df = resume_copy(
        _catalog(spark, args).data(),
        CopyTarget(args.location, PARTITION, args.clustered),
        args.waves,
    )
    _show_preview(stored.save(result_df, args.output))


@_register_job(
    "resync", "--metastore", "--catalog", "--location", "--output", "--clustered"
)
def _resync(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the partitions of a copy that differ from the catalog's data."""
    result_df = resync(
        _catalog(spark, args).data(),
        CopyTarget(args.location, PARTITION, args.clustered),
    )
    _show_preview(stored.save(result_df, args.output))


@_register_job(
    "sync-table", "--table", "--location", "--partition-by", "--output", "--clustered"
)
def _sync_table(spark: SparkSession, args: Arguments) -> None:
    """Copy any table, or rewrite the partitions of its copy that differ."""
    result_df = resync(
        open_table(spark, args.table),
        CopyTarget(args.location, args.partition_by, args.clustered),
    )
    _show_preview(stored.save(result_df, args.output))


@_register_job("replicate", "--database", "--location", "--output")
def _replicate(spark: SparkSession, args: Arguments) -> None:
    """Copy a database's managed tables, or rewrite the partitions of their copies that differ."""
    _show_preview(
        stored.save(
            replicate_database(spark, args.database, args.location), args.output
        )
    )


@_register_job("migrate", "--database", "--new-name", "--location")
def _migrate(spark: SparkSession, args: Arguments) -> int:
    """Recreate a database's external tables and views under a new name; exit with 1 if their metadata differs."""
    migrate_database(spark, args.database, args.location, args.new_name)
    return _show_and_get_exit_status(stored.load(spark, f"{args.location}/differences"))


@_register_job("diff", "--table", "--with-table", "--output")
def _diff(spark: SparkSession, args: Arguments) -> int:
    """Save the row-level differences between two tables; exit with 1 if there are any."""
    return _show_and_get_exit_status(
        diff_tables(
            open_table(spark, args.table),
            open_table(spark, args.with_table),
            args.output,
        )
    )


@_register_job("fingerprint", "--metastore", "--catalog", "--output")
def _fingerprint(spark: SparkSession, args: Arguments) -> None:
    """Save one fingerprint per partition of a catalog's data, to be compared at another site."""
    _show_preview(
        stored.save(fingerprints(_catalog(spark, args).data(), PARTITION), args.output)
    )


@_register_job("compare-fingerprints", "--of-source", "--of-replica", "--output")
def _compare_fingerprints(spark: SparkSession, args: Arguments) -> int:
    """List the partitions whose saved fingerprints differ, without reading any data; exit with 1 if there are any."""
    comparison_df = compare_fingerprints(
        union_sides(
            stored.load(spark, args.of_source), stored.load(spark, args.of_replica)
        )
    )
    return _show_and_get_exit_status(
        stored.save(comparison_df.filter("NOT matches"), args.output)
    )


@_register_job(
    "stream", "kind", "--metastore", "--location", "--source", "--against", "--every"
)
def _stream(spark: SparkSession, args: Arguments) -> None:
    """Start or resume a streaming job."""
    relation, job = {
        "definitions": ("ddl_captures", DefinitionStream(spark, args.location)),
        "progress": ("statement_log", ProgressStream(spark, args.location)),
        "failures": ("statement_log", OpenFailureStream(spark, args.location)),
        "copy": ("table_rows", CopyStream(spark, args.location, args.source)),
        "drift": (
            "table_rows",
            DriftStream(spark, args.location, args.source, args.against),
        ),
    }[args.kind]
    for catalog_name in {
        "copy": [args.source],
        "drift": [args.source, args.against],
    }.get(args.kind, []):
        _catalog(spark, args, catalog_name)
    job.start(
        Metastore(spark, args.metastore).stream(relation), args.every
    ).awaitTermination()
    _show_preview(job.read())


@_register_job(
    "query", "name", "--metastore", "--output", "--source", "--against", "--as-of"
)
def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in query and save its result."""
    query = discover_queries()[args.name]
    query_kwargs = {}
    if "settings" in inspect.signature(query).parameters:
        _catalog(spark, args, args.source)
        query_kwargs["settings"] = _ValidatedSettings(
            args.source, args.against, recovery_point=args.as_of
        )
    _show_preview(
        stored.save(query(spark, args.metastore, **query_kwargs), args.output)
    )


@_register_job("superseded", "--location")
def _superseded(spark: SparkSession, args: Arguments) -> None:
    """List the folders holding superseded data for a location or for the results directly under it."""
    for folder in stored.superseded(spark, args.location):
        print(folder)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="snapdiff", description="Back up, restore and reconcile data catalogs."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--verbose", action="store_true", help="log the progress of the job"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (handler, options) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        job_parser.set_defaults(run=handler)
        for option in options:
            job_parser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, clean up its scratch folders, and return its exit status."""
    args = _parser().parse_args(argv)
    if args.verbose:
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("snapdiff").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        args.master, dict(s.split("=", 1) for s in args.conf)
    )
    with cleaning_up(spark):
        return args.run(spark, args) or 0
