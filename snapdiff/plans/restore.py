"""Generate the script that recreates a catalog under a new name: namespaces, external tables, grants and owners.

The `source` argument can be either a live catalog or one loaded from a backup.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from snapdiff.backup.captures import LOOKUP_FAILURE, restorable_tables
from snapdiff.backup.catalog import open_backup
from snapdiff.functions.predicates import in_user_schema
from snapdiff.functions.statements import (
    optional_clause,
    set_owner,
    string_literal,
    text,
)
from snapdiff.model import (
    DEFAULT_SCHEMA,
    FOREIGN_FORMAT,
    INFORMATION_SCHEMA,
    OBJECT_KEY,
    TABLE,
)
from snapdiff.operators.combine import union_all, union_with_label
from snapdiff.plans.grants import grant_statements
from snapdiff.plans.script import (
    SUBJECT,
    Step,
    Target,
    about_catalog,
    about_schemas,
    about_tables,
    save_script,
    step_number,
)
from snapdiff.sources.metastore import Catalog
from snapdiff.sources.stored import save

# Restore steps in execution order, numbered from 1.
NAMESPACE_STEPS = [
    Step("CREATE", "CATALOG"),
    Step("SET_OWNER", "CATALOG"),
    Step("GRANT", "CATALOG"),
    Step("CREATE", "SCHEMA"),
    Step("SET_OWNER", "SCHEMA"),
    Step("GRANT", "SCHEMA"),
]
STEPS = [
    *NAMESPACE_STEPS,
    Step("CREATE", "TABLE"),
    Step("GRANT", "TABLE"),
    Step("SET_OWNER", "TABLE"),
]


def _get_schemas_to_create(source: Catalog) -> DataFrame:
    """Return all schemas except the two that are created automatically with a new catalog."""
    return about_schemas(
        source.schemata.filter(
            ~col("schema_name").isin(INFORMATION_SCHEMA, DEFAULT_SCHEMA)
        )
    )


def build_namespace_statements(source: Catalog, target: Target) -> DataFrame:
    """Build idempotent CREATE statements for the catalog and its schemas, preserving the source's comments."""
    location_clause = optional_clause(
        " MANAGED LOCATION ",
        string_literal(lit(target.managed_location).cast("string")),
    )
    namespaces = [
        about_catalog(source.catalogs).withColumn("managed", location_clause),
        _get_schemas_to_create(source),
    ]
    statement = text(
        "CREATE ",
        col("object_type"),
        " IF NOT EXISTS ",
        target.sql_name(),
        optional_clause(col("managed")),
        optional_clause(" COMMENT ", string_literal(col("comment"))),
    )
    return union_all(namespaces).select(
        *SUBJECT, target.object_name(), statement.alias("statement")
    )


def build_table_statements(source: Catalog, target: Target) -> DataFrame:
    """Build a CREATE statement for each restorable table."""
    statement = target.create_table(col("ddl"), source.name)
    return about_tables(restorable_tables(source)).select(
        *SUBJECT, target.object_name(), statement.alias("statement")
    )


def build_table_definitions(source: Catalog, target: Target) -> DataFrame:
    """Build each restorable table's restore `statement` and a `test_statement` that omits the location."""
    return restorable_tables(source).select(
        *TABLE,
        replace(target, test=False)
        .create_table(col("ddl"), source.name)
        .alias("statement"),
        replace(target, test=True)
        .create_table(col("ddl"), source.name)
        .alias("test_statement"),
    )


def get_namespace_owners(source: Catalog) -> DataFrame:
    """Return the catalog and schemas that a restore creates, each with its `owner` (null if unknown)."""
    catalog = about_catalog(source.catalogs).selectExpr(
        *SUBJECT, "catalog_owner AS owner"
    )
    return catalog.union(
        _get_schemas_to_create(source).selectExpr(*SUBJECT, "schema_owner AS owner")
    )


def build_owner_statements(source: Catalog, target: Target) -> DataFrame:
    """Build statements that restore ownership of the catalog, schemas and tables whose owners are known."""
    tables = about_tables(restorable_tables(source)).selectExpr(
        *SUBJECT, "table_owner AS owner"
    )
    owned_objects = (
        get_namespace_owners(source).union(tables).filter("owner IS NOT NULL")
    )
    statement = set_owner(col("object_type"), target.sql_name(), col("owner"))
    return owned_objects.select("*", target.object_name(), statement.alias("statement"))


def build_restore_script(source: Catalog, target: Target) -> DataFrame:
    """Build all restore statements with their `step`, plus `principal` and `privilege_type` where applicable."""
    statements_by_action = {
        "CREATE": build_namespace_statements(source, target).unionByName(
            build_table_statements(source, target)
        ),
        "SET_OWNER": build_owner_statements(source, target).withColumnRenamed(
            "owner", "principal"
        ),
        "GRANT": grant_statements(source, target).withColumnRenamed(
            "grantee", "principal"
        ),
    }
    return union_with_label(statements_by_action, "action").select(
        step_number(STEPS),
        "action",
        *SUBJECT,
        "object_name",
        "principal",
        "privilege_type",
        "statement",
    )


def find_unscriptable_tables(backup: Catalog) -> DataFrame:
    """Find a saved backup's external tables for which no CREATE statement can be built, with the reason in `error`."""
    failure = col(LOOKUP_FAILURE)
    reason = (
        when(col("data_source_format") == FOREIGN_FORMAT, "the table is a foreign one")
        .when(isnull("data_source_format"), "the format is unknown")
        .when(failure["no_location"], "no location was captured")
        .when(
            failure["no_definition"],
            text("no definition was captured", optional_clause(": ", failure["error"])),
        )
    )
    external_tables = backup.tables.filter(
        in_user_schema() & (col("table_type") == "EXTERNAL")
    )
    return external_tables.select(*OBJECT_KEY, reason.alias("error")).filter(
        "error IS NOT NULL"
    )


def plan_restore(
    spark: SparkSession, backup_location: str, target: Target, output_dir: str
) -> DataFrame:
    """Write the restore script for a complete backup to `output_dir/script` and return the saved script.

    Tables that cannot be scripted are written to `output_dir/errors`.
    """
    backup = open_backup(spark, backup_location)
    save(find_unscriptable_tables(backup), f"{output_dir}/errors")
    return save_script(build_restore_script(backup, target), f"{output_dir}/script")
