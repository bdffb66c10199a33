"""Built-in script queries and restore checks for a metastore directory. Writes go to a new scratch directory."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from snapdiff.backup.catalog import backup_catalog
from snapdiff.backup.legacy import backup_legacy_views
from snapdiff.model import OBJECT_KEY
from snapdiff.plans import (
    full_restore,
    managed,
    prerequisites,
    repairs,
    restore,
    rewrites,
    teardown,
    trial,
    views,
)
from snapdiff.scratch import new_folder
from snapdiff.settings import DEFAULTS, Settings
from snapdiff.sources.metastore import Metastore


def prepare_test_catalog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load all table rows into a new partitioned external table in the session's catalog.

    The table provides test data for backups and restores. Returns its contents after the write.
    """
    return trial.prepare_trial_catalog(
        Metastore(spark, data_dir).rows,
        catalog=spark.catalog.currentCatalog(),
        location=new_folder(spark, "trial"),
        owner=settings.acting_user,
        schema=f"test_schema_{uuid.uuid4().hex}",
    )


def teardown_catalog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Generate the script that drops the replica, without executing it.

    Use it to clean up after a failed or trial restore. The script first transfers ownership to the acting user for
    tables where an earlier DROP failed with a permission error.
    """
    _, replica = settings.open_both(spark, data_dir)
    script = teardown.plan_teardown(
        replica, settings.acting_user, new_folder(spark, "teardown"), literal=True
    )
    return script.select("step", "object_name", "statement")


def retarget_definitions_safely(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rewrite the source's DDL to target the replica, changing only catalog references.

    String literals, paths and longer identifiers are preserved. Matching is case-insensitive and includes
    backtick-quoted names. `n_replaced` counts the replacements.
    """
    return rewrites.retarget_latest_definitions(
        settings.open_source(spark, data_dir), settings.replica
    )


def rewrite_hazards(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find table definitions that the literal rewrite would handle incorrectly.

    Returns one row per table and hazard. Review these manually, or use the safe rewrite.
    """
    return rewrites.find_rewrite_hazards(settings.open_source(spark, data_dir))


def restore_view_definitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Generate the statements that recreate the source's views in the replica.

    Returns one row per view. A view without captured DDL has a null statement and the `status` NO_DEFINITION.
    """
    return views.build_view_statements(
        settings.open_source(spark, data_dir), settings.replica
    )


def convert_legacy_views(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rewrite the legacy metastore's views for the replica and flag name conflicts.

    Two-level names are qualified with the catalog so that the views can be migrated to it.
    """
    metastore = Metastore(spark, data_dir)
    legacy_views = backup_legacy_views(metastore.legacy_views)
    return views.build_legacy_view_statements(
        legacy_views, metastore.catalog(settings.replica)
    )


def render_column_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the column list and partition list of every stored table as SQL.

    These can be used to build a CREATE statement when no DDL was captured.
    """
    column_lists = managed.build_column_lists(Metastore(spark, data_dir))
    return column_lists.select(
        *OBJECT_KEY, "n_columns", "column_list", "partition_list"
    )


def table_repair_script(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Generate statements that sync the replica's table columns, properties, comments and owners with the source.

    They repair drift without another restore, and never drop a column or change its type.
    """
    script = repairs.build_table_repairs(*settings.open_both(spark, data_dir))
    return script.select("step", "action", "object_name", "statement")


def restore_readiness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each source object can be restored and, if not, why.

    Returns one row per object. Ready and blocked objects are saved separately so that blockers can be resolved first.
    """
    return prerequisites.split_by_readiness(
        settings.open_source(spark, data_dir), new_folder(spark, "readiness")
    )


def required_storage_roots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the buckets that the recovery site needs access to.

    Returns one row per bucket with its table and schema counts. Access must be configured before the restore.
    """
    return prerequisites.get_storage_roots(settings.open_source(spark, data_dir))


def required_principals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the users and groups that must exist at the recovery site.

    Grants and ownership changes fail for unknown principals. Returns one row per principal, with counts of its
    owned objects and grants.
    """
    return prerequisites.find_required_principals(*settings.open_both(spark, data_dir))


def overlapping_locations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find external tables with identical or nested locations, which would conflict during a restore.

    Returns one row per affected table, with counts of other tables at the same, enclosing and nested locations.
    """
    return prerequisites.overlapping_locations(settings.open_source(spark, data_dir))
