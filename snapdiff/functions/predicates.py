"""Filter predicates for catalog objects and grants. Null handling is specific to each predicate."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from snapdiff.model import (
    FOREIGN_FORMAT,
    INFORMATION_SCHEMA,
    NOT_INHERITED,
    SYSTEM_GRANTOR,
)


def in_user_schema(schema_col: str = "table_schema") -> Column:
    """Match rows outside `information_schema`, including rows with a null schema."""
    return ~col(schema_col).eqNullSafe(INFORMATION_SCHEMA)


def is_stored_table() -> Column:
    """Match user tables of any type, excluding views."""
    return in_user_schema() & (col("table_type") != "VIEW")


def has_external_files() -> Column:
    """Match external tables, excluding foreign tables and tables with a null format."""
    return (col("table_type") == "EXTERNAL") & (
        col("data_source_format") != FOREIGN_FORMAT
    )


def is_direct_grant() -> Column:
    """Match grants made on the object itself rather than inherited from its schema or catalog."""
    return col("inherited_from") == NOT_INHERITED


def is_user_grant() -> Column:
    """Match direct grants not issued by the system, including those with a null grantor."""
    return is_direct_grant() & ~col("grantor").eqNullSafe(SYSTEM_GRANTOR)


def is_replayable_grant() -> Column:
    """Match the grants a restore replays: all user grants except CREATE_VIEW on a schema."""
    return is_user_grant() & ~expr(
        "object_type = 'SCHEMA' AND privilege_type = 'CREATE_VIEW'"
    )
