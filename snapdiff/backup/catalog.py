"""Back up a single catalog's metadata relations, enriched with locations and DDL."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from snapdiff.backup.captures import (
    LOOKUP_FAILURE,
    MANAGED_DDL,
    failed_lookups,
    latest_captures,
    lookup_failure,
    with_location_and_ddl,
)
from snapdiff.model import LOOKUP_FAILED, OBJECT_KEY, PLACEHOLDER
from snapdiff.operators.fingerprints import (
    compare_fingerprints,
    fingerprint_relations,
    require_matches,
)
from snapdiff.operators.merge import update_matched
from snapdiff.operators.sides import union_sides
from snapdiff.scratch import materialize
from snapdiff.sources import stored
from snapdiff.sources.metastore import Catalog
from snapdiff.sources.snapshot import Snapshot, SnapshotWriter

# Name of the relation listing the tables that a backup failed to capture.
FAILURES_RELATION = "capture_failures"


def with_ddl_placeholder(objects: DataFrame) -> DataFrame:
    """Add a placeholder `ddl` column to be populated by a later merge."""
    return objects.withColumn("ddl", lit(PLACEHOLDER))


def _merge_view_definitions(views: DataFrame, captures: DataFrame) -> DataFrame:
    return update_matched(
        views, latest_captures(captures).select(*OBJECT_KEY, "ddl"), OBJECT_KEY
    )


def _write_backup(
    writer: SnapshotWriter, relations: Mapping[str, DataFrame], fingerprint: bool
) -> DataFrame:
    """Write the relations, the failed lookups and the manifest, in that order."""
    writer.save(relations)
    writer.save({FAILURES_RELATION: failed_lookups(writer.relations["meta_tables"])})
    return writer.finish(
        fingerprint_relations(writer.relations) if fingerprint else None
    )


def backup_catalog(
    catalog: Catalog,
    location: str,
    resume: bool = False,
    fingerprint: bool = False,
    data_format: str = "parquet",
) -> DataFrame:
    """Back up a catalog to `location`, overwriting any existing backup, and return the manifest.

    A failed table lookup does not abort the backup: the table is flagged and listed in `capture_failures`.
    With `resume`, an interrupted backup keeps its completed relations. With `fingerprint`, the manifest records
    each relation's fingerprint alongside its row count, so an audit can also detect modified values.
    """
    relations = catalog.metadata()
    relations["meta_tables"] = with_location_and_ddl(relations["meta_tables"], catalog)
    relations["meta_views"] = _merge_view_definitions(
        with_ddl_placeholder(relations["meta_views"]), catalog.captures
    )
    return _write_backup(
        SnapshotWriter(catalog.spark, location, catalog.name, resume, data_format),
        relations,
        fingerprint,
    )


def backup_with_data(
    catalog: Catalog, location: str, data_format: str = "parquet"
) -> DataFrame:
    """Back up a catalog's metadata and table rows unchanged, in any format that the session can write.

    Each relation is read back and validated against its source fingerprint. If the round trip is lossy, the job
    fails and the backup remains incomplete. Returns the manifest.
    """
    relations = catalog.metadata() | {"table_rows": catalog.read_whole("table_rows")}
    writer = SnapshotWriter(
        catalog.spark, location, catalog.name, data_format=data_format
    )
    writer.save(relations)
    saved_fingerprints = materialize(
        fingerprint_relations(writer.relations), "saved-fingerprints"
    )
    require_matches(
        compare_fingerprints(
            union_sides(fingerprint_relations(relations), saved_fingerprints)
        )
    )
    return writer.finish(saved_fingerprints)


def import_backup(dump: Catalog, location: str, fingerprint: bool = False) -> DataFrame:
    """Create a backup from an information schema dump whose tables and views already have a `ddl` column.

    A table whose location is 'ERROR' is treated as a failed lookup, regardless of its `ddl`.
    """
    relations = dump.metadata()
    is_failed = col("storage_sub_directory").eqNullSafe(LOOKUP_FAILED)
    null_string = lit(None).cast("string")
    failure = lookup_failure(
        no_location=is_failed, no_definition=is_failed, error=null_string
    )
    column_updates = {
        "ddl": when(~is_failed, col("ddl")),
        LOOKUP_FAILURE: failure,
        MANAGED_DDL: null_string,
    }
    relations["meta_tables"] = relations["meta_tables"].withColumns(column_updates)
    return _write_backup(
        SnapshotWriter(dump.spark, location, dump.name), relations, fingerprint
    )


def open_backup(spark: SparkSession, location: str) -> Catalog:
    """Open the catalog saved at `location`. Raises an error if the backup is incomplete."""
    snapshot = Snapshot(spark, location)
    return Catalog(spark, snapshot.subject, snapshot.read, snapshot.names)


def update_view_definitions(views_path: str, captures: DataFrame) -> DataFrame:
    """Update each saved view with the DDL from its latest capture, even if null, and return the reloaded views."""
    return stored.save(
        _merge_view_definitions(
            stored.load(captures.sparkSession, views_path), captures
        ),
        views_path,
    )
