"""Built-in dependency queries over a metastore directory."""

from pyspark.sql import DataFrame, SparkSession

from snapdiff.dependencies import impact, links, order
from snapdiff.settings import DEFAULTS, Settings
from snapdiff.sources.metastore import Metastore


def object_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all foreign key and view references, flagging broken and cross-catalog ones.

    A broken reference fails during a restore. A cross-catalog reference requires that catalog at the recovery site.
    """
    return links.object_references(Metastore(spark, data_dir))


def restore_retry_passes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the pass (the initial attempt or one of four retries) in which each restorable table can be created.

    A table must be created after the tables its foreign keys reference. A null pass means that the table cannot be
    created within the retry limit.
    """
    return order.assign_retry_passes(settings.open_source(spark, data_dir))


def restore_order_levels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign the source's tables and views to topological levels, each depending only on earlier levels.

    Objects at the same `level` can be created in parallel. Objects in or downstream of a cycle have a null level.
    """
    return order.restore_levels(settings.open_source(spark, data_dir))


def independent_restore_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the groups of tables and views that can be migrated or restored independently.

    A large migration can proceed one group at a time without breaking a foreign key or view. Each group is named
    after the member whose name sorts first.
    """
    return order.independent_groups(settings.open_source(spark, data_dir))


def foreign_key_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups of tables whose foreign keys form cycles.

    Retries cannot resolve circular dependencies, so these foreign keys must be added after the tables are created.
    """
    return order.foreign_key_cycles(Metastore(spark, data_dir).constraints)


def blocked_by_failed_capture(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the objects that each missing definition prevents from being restored.

    The counts include transitive dependents and can be used to rank failed captures by impact.
    """
    return impact.blocked_by_missing_definitions(settings.open_source(spark, data_dir))


def view_base_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each view's base tables, and whether they are available to the replica.

    Nested views are resolved recursively, giving one row per view and base table. A view works only if all its base
    tables are `available`.
    """
    return impact.resolve_view_base_tables(
        Metastore(spark, data_dir), settings.source, settings.replica
    )


def teardown_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the objects in other catalogs that would break if the source catalog were dropped.

    Run this before a teardown. The result includes replica views that still reference the source.
    """
    return impact.find_cross_catalog_dependents(
        Metastore(spark, data_dir), settings.source
    )
