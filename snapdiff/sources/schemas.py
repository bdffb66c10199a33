"""Schema definitions for the metastore relations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

OBJECT_COLUMNS = "table_catalog string, table_schema string, table_name string"
_AUDIT = "created timestamp_ntz, created_by string, last_altered timestamp_ntz, last_altered_by string"

SCHEMAS = {
    "meta_catalogs": f"catalog_name string, catalog_owner string, comment string, {_AUDIT}",
    "meta_schemata": f"catalog_name string, schema_name string, schema_owner string, comment string, {_AUDIT}",
    "meta_tables": (
        f"{OBJECT_COLUMNS}, table_type string, data_source_format string, storage_sub_directory string, "
        f"table_owner string, is_insertable_into string, comment string, {_AUDIT}"
    ),
    "meta_views": f"{OBJECT_COLUMNS}, view_definition string, is_updatable string, is_insertable_into string",
    "meta_columns": (
        f"{OBJECT_COLUMNS}, column_name string, ordinal_position int, column_default string, is_nullable string, "
        "full_data_type string, data_type string, partition_index int, comment string"
    ),
    "meta_privileges": (
        "catalog_name string, schema_name string, table_name string, object_type string, grantee string, "
        "privilege_type string, grantor string, inherited_from string"
    ),
    "meta_constraints": (
        "constraint_catalog string, constraint_schema string, constraint_name string, table_name string, "
        "constraint_type string, unique_constraint_catalog string, unique_constraint_schema string, "
        "unique_constraint_name string"
    ),
    "describe_rows": f"{OBJECT_COLUMNS}, line_no int, col_name string, data_type string, comment string",
    "ddl_captures": f"capture_id bigint, {OBJECT_COLUMNS}, captured_at timestamp_ntz, ddl string, error string",
    "legacy_views": "view_schema string, view_name string, is_temporary boolean, ddl string",
    "statement_log": (
        f"statement_id bigint, run_id bigint, started_at timestamp_ntz, statement_type string, {OBJECT_COLUMNS}, "
        "attempt int, duration_ms bigint, error string"
    ),
    "table_rows": (
        f"{OBJECT_COLUMNS}, id bigint, name string, age int, year int, month int, score double, tags array<string>, "
        "attrs array<struct<attr_name:string,attr_value:string>>, updated_at timestamp_ntz"
    ),
}

# Name prefix of the catalog metadata relations. A backup includes every relation with this prefix.
METADATA_PREFIX = "meta_"
# Metadata relations required in every metastore.
METADATA_RELATIONS = tuple(name for name in SCHEMAS if name.startswith(METADATA_PREFIX))


def catalog_column(columns: Sequence[str]) -> str | None:
    """Return the name of the column that identifies a row's catalog, or None if there is no such column."""
    preferred = [
        name
        for name in ("catalog_name", "constraint_catalog", "table_catalog")
        if name in columns
    ]
    fallbacks = [name for name in columns if name.endswith("_catalog")]
    return next(iter(preferred + fallbacks), None)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
