"""Predefined backup queries over a metastore directory. Any writes go to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from snapdiff.backup import (
    all_catalogs,
    captures,
    catalog,
    descriptions,
    history,
    integrity,
    legacy,
)
from snapdiff.functions.values import timestamp_ntz_literal
from snapdiff.model import OBJECT_KEY
from snapdiff.operators.combine import run_concurrently, union_with_label
from snapdiff.operators.profile import profile_relations
from snapdiff.scratch import new_folder
from snapdiff.settings import DEFAULTS, Settings
from snapdiff.sources.later import LATER_PREFIX, later_state
from snapdiff.sources.metastore import Metastore
from snapdiff.sources.schemas import METADATA_PREFIX
from snapdiff.sources.snapshot import Snapshot
from snapdiff.sources.stored import save


def backup_catalog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Back up the source catalog and return its saved tables with their locations and DDL.

    This is the input to a restore. An external table whose lookup failed has 'ERROR' as its location and a null
    `ddl`; objects that skip the lookup have the string 'None' as `ddl`.
    """
    location = new_folder(spark, "backup")
    catalog.backup_catalog(settings.open_source(spark, data_dir), location)
    tables = catalog.open_backup(spark, location).tables
    return tables.select(
        *OBJECT_KEY,
        "table_type",
        "data_source_format",
        "table_owner",
        "storage_sub_directory",
        "ddl",
    )


def audit_backup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Back up the source catalog with fingerprints, then validate the saved files against the manifest.

    Returns one row per saved relation. On an older backup, the same check detects missing or modified files before
    they are needed for recovery.
    """
    location = new_folder(spark, "backup")
    catalog.backup_catalog(
        settings.open_source(spark, data_dir), location, fingerprint=True
    )
    return integrity.audit(Snapshot(spark, location))


def backup_in_format(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Back up the source's later-state metadata and its data twice per storage format, and profile the saved data.

    Returns row, non-null and distinct counts per format, relation and column. Counts that match the source show
    that the format is lossless and that the second backup overwrote the first.
    """
    source = later_state(Metastore(spark, data_dir)).catalog(settings.source)
    output_dir = new_folder(spark, "formats")

    def backup_and_profile(data_format: str) -> DataFrame:
        for _ in range(2):
            catalog.backup_with_data(source, f"{output_dir}/{data_format}", data_format)
        saved_relations = Snapshot(spark, f"{output_dir}/{data_format}").relations()
        return profile_relations(
            {
                name.replace(METADATA_PREFIX, LATER_PREFIX): df
                for name, df in saved_relations.items()
            }
        )

    return union_with_label(
        run_concurrently(spark, backup_and_profile, settings.storage_formats),
        "storage_format",
    )


def backup_view_definitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save the source catalog's views, then merge their captured DDL into the saved rows.

    The latest capture is used even if it failed, in which case `ddl` is null. Views with no capture keep 'None'.
    """
    source = settings.open_source(spark, data_dir)
    views_path = f"{new_folder(spark, 'backup')}/meta_views"
    save(catalog.with_ddl_placeholder(source.read_whole("meta_views")), views_path)
    return catalog.update_view_definitions(views_path, source.captures).select(
        *OBJECT_KEY, "view_definition", "ddl"
    )


def backup_all_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the metadata of every catalog and return the row count of each saved relation.

    Returns one row per listed catalog and relation. Each catalog can later be opened or backed up independently.
    """
    manifest = all_catalogs.backup_catalogs(
        Metastore(spark, data_dir), new_folder(spark, "catalogs")
    )
    return manifest.select("catalog_name", "relation", "n_rows")


def backup_legacy_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the DDL of the legacy metastore's permanent views.

    These views do not belong to a catalog, so catalog backups do not cover them. Temporary views are excluded.
    """
    legacy_views = Metastore(spark, data_dir).legacy_views
    return legacy.backup_legacy_views(
        legacy_views, save=True, location=new_folder(spark, "legacy")
    )


def capture_failures(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the external tables that a backup cannot capture, with the failure reason.

    A restore skips these tables, so their owners should be notified in advance. Only the latest capture is used.
    """
    return captures.capture_failures(settings.open_source(spark, data_dir))


def table_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per described table with its type, location, provider and owner.

    Attributes are parsed only from the details section, so a table column named Location or Owner is not
    mistaken for an attribute.
    """
    return descriptions.table_details(Metastore(spark, data_dir).descriptions)


def merge_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects captured more than once, which would match multiple source rows in a merge.

    The counts distinguish harmless duplicates from conflicting DDL, and `tied` flags objects whose latest captures
    share a timestamp.
    """
    return captures.find_duplicate_captures(Metastore(spark, data_dir).captures)


def orphan_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects that are inconsistent across metadata relations.

    Returns one row per object and problem type, such as columns without a table or a table without a schema.
    These inconsistencies suggest that the catalog changed while it was being read.
    """
    return integrity.orphan_metadata(Metastore(spark, data_dir))


def incremental_definition_backup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load captures before `settings.incremental_from`, upsert the rest, and return each definition's change type.

    Only buckets containing captured objects are rewritten, which keeps frequent backups small. Rows are never deleted.
    """
    all_captures = Metastore(spark, data_dir).captures
    is_before_cutoff = col("captured_at") < timestamp_ntz_literal(
        settings.incremental_from
    )
    backup = history.DefinitionBackup(
        spark, f"{new_folder(spark, 'backup')}/definitions"
    )
    backup.upsert(all_captures.filter(is_before_cutoff))
    return backup.upsert(all_captures.filter(~is_before_cutoff)).select(
        *OBJECT_KEY, "capture_id", "ddl", "change"
    )


def definition_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each definition with its validity interval.

    Consecutive captures with identical DDL form one version, and failed captures are skipped. The current version
    has a null `valid_to`.
    """
    return history.definition_history(Metastore(spark, data_dir).captures)


def definition_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines added or removed by each new version of a definition.

    Use this to review a change without comparing the full DDL. Lines that were only reordered are ignored.
    """
    return history.line_changes(
        history.definition_history(Metastore(spark, data_dir).captures)
    )


def definitions_as_of(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the source catalog's definitions as of the recovery point, flagging those that have changed since.

    This is the state to roll back to after a bad change. Objects dropped after the recovery point are included.
    """
    source = settings.open_source(spark, data_dir)
    return history.definitions_as_of(source.captures, settings.recovery_point).drop(
        "table_catalog"
    )


def outdated_definitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find source objects with no successful capture since their last change.

    These changes would be lost if the catalog had to be recovered now.
    """
    return history.outdated_definitions(settings.open_source(spark, data_dir))
