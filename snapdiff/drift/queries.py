"""Predefined queries that compare source and replica metadata in a metastore directory."""

from pyspark.sql import DataFrame, SparkSession

from snapdiff.backup.catalog import backup_catalog
from snapdiff.drift import access, attributes, catalog, coverage, history, layout, views
from snapdiff.operators.combine import run_concurrently
from snapdiff.scratch import new_folder
from snapdiff.settings import DEFAULTS, Settings
from snapdiff.sources.later import later_state
from snapdiff.sources.metastore import Metastore
from snapdiff.sources.snapshot import save_snapshot


def compare_catalog_with_backup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Back up the source to a scratch directory and report, per relation, how the replica differs from it.

    This is the acceptance test for a restore. A relation's status is 'PASSED' if no rows are missing or unexpected,
    ignoring the columns that a restore always changes.
    """
    source, replica = settings.open_both(spark, data_dir)
    scratch_dir = new_folder(spark, "compare")
    backup_catalog(source, f"{scratch_dir}/backup")
    return catalog.compare_with_backup(
        replica, f"{scratch_dir}/backup", f"{scratch_dir}/result"
    )


def _back_up_both_states(
    metastore: Metastore, name: str, output_dir: str
) -> tuple[str, str]:
    """Snapshot a catalog's earlier and later metadata unmodified, and return the two locations."""
    states = {
        f"{output_dir}/old": metastore,
        f"{output_dir}/new": later_state(metastore),
    }

    def back_up(location: str) -> None:
        save_snapshot(
            metastore.spark, states[location].catalog(name).metadata(), location, name
        )

    return tuple(run_concurrently(metastore.spark, back_up, states))


def compare_two_backups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Back up the source's earlier and later state, and report what was added, removed or changed in between.

    The result is the catalog's change log for that period, across all relations. Audit columns are ignored,
    and a rename appears as a removal and an addition.
    """
    scratch_dir = new_folder(spark, "history")
    old_location, new_location = _back_up_both_states(
        Metastore(spark, data_dir), settings.source, scratch_dir
    )
    return history.compare_backups(
        spark, old_location, new_location, f"{scratch_dir}/result"
    )


def catch_up_replica(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify the source's changes since the earlier backup by whether they can be applied to the replica.

    Returns one row per changed attribute. Changes that conflict with the replica, or whose target table is missing,
    are quarantined for manual review.
    """
    source, replica = settings.open_both(spark, data_dir)
    scratch_dir = new_folder(spark, "catch-up")
    old_location, new_location = _back_up_both_states(
        Metastore(spark, data_dir), source.name, scratch_dir
    )
    return history.plan_catch_up(
        old_location, new_location, replica, f"{scratch_dir}/plan"
    )


def relation_name_compare(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether each of the other catalogs exposes the same metadata relations as the source.

    Row-level comparison requires matching relation lists. Returns one row per catalog and relation.
    """
    metastore = Metastore(spark, data_dir)
    return catalog.compare_relation_names(metastore.catalog(settings.source), metastore)


def drift_schemas(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the schemas, with their owners, that differ between source and replica.

    A schema whose owner changed appears twice: as 'missing' with the old owner and as 'unexpected' with the new one.
    """
    return catalog.relation_drift(
        "meta_schemata", *settings.open_both(spark, data_dir)
    ).drop("n")


def drift_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the tables, with format and owner, that differ between source and replica.

    These are the rows counted by the standard comparison. A changed table appears once per side, and views are
    excluded.
    """
    return catalog.relation_drift(
        "meta_tables", *settings.open_both(spark, data_dir)
    ).drop("n")


def drift_columns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the column definitions found on only one side, excluding views and tables that were not captured.

    Position, comment and full data type are ignored here; `column_changes` reports position and type.
    """
    return catalog.relation_drift(
        "meta_columns", *settings.open_both(spark, data_dir)
    ).drop("n")


def drift_constraints(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the primary and foreign key definitions found on only one side.

    The catalog that a key references is ignored, since a restore is expected to change it.
    """
    return catalog.relation_drift(
        "meta_constraints", *settings.open_both(spark, data_dir)
    ).drop("n")


def drift_grants(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the grants whose row counts differ between source and replica.

    Inherited and built-in grants are included. The grantor is ignored, since a restore reissues every grant.
    """
    grants = catalog.relation_drift(
        "meta_privileges", *settings.open_both(spark, data_dir)
    )
    return grants.select(
        "side",
        "object_type",
        "schema_name",
        "table_name",
        "grantee",
        "privilege_type",
        "inherited_from",
        "n",
    )


def drift_views(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each view as missing, identical, reformatted or changed.

    A restored view differs from its source in at least the catalog name, so a plain text comparison would flag
    every view. `reads_source` marks replica views that still depend on the source.
    """
    return views.view_drift(*settings.open_both(spark, data_dir))


def column_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the columns that were added, dropped, retyped, reordered or otherwise altered.

    There is one row per column and change type. A column counts as reordered only if its position among the shared
    columns changed.
    """
    return layout.column_changes(*settings.open_both(spark, data_dir))


def renamed_table_matches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find missing tables that were likely renamed in the replica.

    Returns one row per table pair that shares at least 80% of its columns, by name and type. A missing table without
    a match is probably absent rather than renamed.
    """
    return layout.find_renamed_tables(*settings.open_both(spark, data_dir))


def table_attribute_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return changes to table type, format, owner, comment and location.

    The standard comparison ignores most of these, so it would not flag an external table restored as a managed table.
    """
    return attributes.attribute_changes(*settings.open_both(spark, data_dir))


def table_property_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the table properties that were lost, added or changed.

    A restore strips the properties from every table's DDL; this shows which were lost as a result.
    """
    return attributes.property_changes(*settings.open_both(spark, data_dir))


def restore_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the fraction of source objects present in the replica, by schema and object type, with subtotals.

    A null type marks the subtotal of a schema, and a null schema the grand total.
    """
    return coverage.coverage(*settings.open_both(spark, data_dir))


def non_external_leftovers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the non-external tables that a restore skips, flagging those already in the replica.

    Use this list to track the managed and streaming tables that must be cloned or rebuilt separately.
    """
    return coverage.find_non_external_tables(*settings.open_both(spark, data_dir))


def read_access_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the grantees who lost or gained effective read access to each restored table.

    Comparing grants alone is misleading, because read access can be granted on the table, its schema or the catalog.
    """
    return access.read_access_drift(*settings.open_both(spark, data_dir))
