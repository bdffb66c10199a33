"""Migrate a database's external tables and views to a new database in the session's catalog.

Only definitions are migrated: the new tables point to the same data files, which are neither fully scanned nor modified.
"""

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, collect_set

from snapdiff.functions.definitions import add_if_not_exists, retarget_outside_quotes
from snapdiff.operators.combine import count_relations, run_concurrently
from snapdiff.operators.diff import diff
from snapdiff.sources.database import CatalogObject, list_objects, quote_qualified_name
from snapdiff.sources.snapshot import Snapshot, save_snapshot
from snapdiff.sources.stored import save

_DEFINITIONS_SCHEMA = (
    "table_catalog string, table_name string, table_type string, comment string, "
    "columns array<struct<name: string, type: string>>, partition_columns array<string>, location string, "
    "ddl string, error string"
)
_COMPARED_COLUMNS = [
    "table_name",
    "table_type",
    "comment",
    "columns",
    "partition_columns",
    "location",
]


def _capture_object(
    spark: SparkSession, obj: CatalogObject
) -> tuple[str | None, str | None, str | None]:
    """Return `(location, ddl, None)` for an object, or `(None, None, error)` if the lookup fails."""
    try:
        describe_rows = spark.sql(f"DESCRIBE EXTENDED {obj.sql_name}").collect()
        locations = [
            row.data_type
            for row in describe_rows[len(obj.columns) :]
            if row.col_name == "Location"
        ]
        return (
            next(reversed(locations), None),
            spark.sql(f"SHOW CREATE TABLE {obj.sql_name}").first()[0],
            None,
        )
    except PySparkException as exc:
        return None, None, str(exc)


def capture_database(spark: SparkSession, database: str) -> DataFrame:
    """Return one row per external table and view: type, comment, columns, partition columns, `location` and `ddl`."""
    objects = {
        obj.name: obj
        for obj in list_objects(spark, database)
        if obj.table_type != "MANAGED"
    }
    captures = run_concurrently(
        spark, lambda name: _capture_object(spark, objects[name]), objects
    )
    catalog = spark.catalog
    rows = [
        (
            catalog.currentCatalog(),
            name,
            obj.table_type,
            obj.comment,
            list(obj.columns.items()),
            obj.partition_columns,
        )
        + captures[name]
        for name, obj in objects.items()
    ]
    return spark.createDataFrame(rows, _DEFINITIONS_SCHEMA)


def save_definitions(spark: SparkSession, database: str, location: str) -> DataFrame:
    """Save the output of `capture_database` as a snapshot and return the manifest."""
    return save_snapshot(
        spark, {"definitions": capture_database(spark, database)}, location, database
    )


def _create_objects_with_retries(
    spark: SparkSession, database: str, objects: dict[str, Row]
) -> dict[str, str]:
    """Run each object's DDL, retrying failures until a pass makes no progress; return the remaining errors by name."""
    # Use a separate session so unqualified names in views resolve to the new database without affecting the caller.
    session = spark.newSession()
    session.catalog.setCurrentCatalog(spark.catalog.currentCatalog())
    session.catalog.setCurrentDatabase(database)

    def create_object(name: str) -> str | None:
        try:
            session.sql(objects[name].statement)
            if objects[name].partition_columns:
                session.catalog.recoverPartitions(quote_qualified_name(name))
        except PySparkException as exc:
            return str(exc)
        return None

    pending = list(objects)
    while True:
        errors = {
            name: error
            for name, error in run_concurrently(session, create_object, pending).items()
            if error
        }
        if len(errors) in (0, len(pending)):
            return errors
        pending = list(errors)


def recreate_database(
    spark: SparkSession, location: str, target_database: str, output_path: str
) -> DataFrame:
    """Create the backed-up objects in `target_database` and return their resulting catalog metadata.

    Objects that cannot be created are recorded in `output_path/errors` and do not abort the run. Differences between
    the backed-up and recreated metadata are written to `output_path/differences`. The operation is idempotent.
    """
    backup = Snapshot(spark, location)
    catalog = spark.catalog.currentCatalog()
    definitions_df = backup.read("definitions")
    statement = col("ddl")
    for source_catalog in definitions_df.agg(collect_set("table_catalog")).first()[0]:
        statement = retarget_outside_quotes(
            statement,
            f"{source_catalog}.{backup.subject}",
            f"{catalog}.{target_database}",
        )
    statement = retarget_outside_quotes(statement, backup.subject, target_database)
    script_df = definitions_df.withColumn(
        "statement", add_if_not_exists(add_if_not_exists(statement, "TABLE"), "VIEW")
    )

    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_qualified_name(target_database)}")
    # Only the session can modify its catalog, so collect the statements (one per object) to the driver.
    statement_rows = (
        script_df.filter("ddl IS NOT NULL")
        .select("table_name", "statement", "partition_columns")
        .collect()
    )
    errors = _create_objects_with_retries(
        spark, target_database, {row.table_name: row for row in statement_rows}
    )
    errors_df = spark.createDataFrame(
        list(errors.items()), "table_name string, error string"
    )
    save(
        errors_df.union(definitions_df.filter("ddl IS NULL").select(errors_df.columns)),
        f"{output_path}/errors",
    )

    recreated_df = capture_database(spark, target_database).select(_COMPARED_COLUMNS)
    save(
        diff(definitions_df.select(_COMPARED_COLUMNS), recreated_df),
        f"{output_path}/differences",
    )
    return recreated_df


def with_row_counts(objects_df: DataFrame, database: str) -> DataFrame:
    """Add an `n_rows` column with each object's row count, which also verifies that the object is readable."""
    spark = objects_df.sparkSession
    tables = {
        name: spark.table(quote_qualified_name(database, name))
        for [name] in objects_df.select("table_name").collect()
    }
    return objects_df.join(
        count_relations(spark, tables).withColumnRenamed("relation", "table_name"),
        "table_name",
    )


def migrate_database(
    spark: SparkSession, source_database: str, location: str, target_database: str
) -> DataFrame:
    """Save definitions to `location/backup` and recreate them in `target_database`, leaving the source unchanged."""
    save_definitions(spark, source_database, f"{location}/backup")
    return recreate_database(spark, f"{location}/backup", target_database, location)
