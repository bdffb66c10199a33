"""Resolve captured locations and DDL, and determine which tables can be restored from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    nullif,
    sha2,
    struct,
    when,
)

from snapdiff.backup.descriptions import locations
from snapdiff.functions.predicates import has_external_files, in_user_schema
from snapdiff.functions.values import column
from snapdiff.model import LOOKUP_FAILED, OBJECT_KEY, PLACEHOLDER, TABLE
from snapdiff.sources.metastore import Catalog

# Sort key that identifies the latest capture, since captures can arrive late or be duplicated.
CAPTURE_ORDER = ["captured_at", "capture_id"]
# Column that records why a saved table's lookup failed.
LOOKUP_FAILURE = "lookup_failure"
# Column that stores a managed table's DDL. The table is restored by cloning; its key constraints come from the DDL.
MANAGED_DDL = "managed_ddl"
# Columns that a backup adds to the saved relations.
CAPTURED_COLUMNS = ("ddl", LOOKUP_FAILURE, MANAGED_DDL)


def latest(value: Column | str, among: Column | None = None) -> Column:
    """Build an aggregate that returns `value` from a group's latest capture, even if the value is null.

    If `among` is given, only captures matching that condition are considered.
    """
    sort_key = struct(*CAPTURE_ORDER)
    return max_by(value, sort_key if among is None else when(among, sort_key))


def latest_captures(captures: DataFrame) -> DataFrame:
    """Return the latest capture per object. `defined` lets callers check for DDL without shuffling the text."""
    agg_exprs = (
        latest(name).alias(name)
        for name in ("capture_id", "captured_at", "ddl", "error")
    )
    return captures.groupBy(OBJECT_KEY).agg(
        *agg_exprs, latest(isnotnull("ddl")).alias("defined")
    )


def lookup_failure(no_location: Column, no_definition: Column, error: Column) -> Column:
    """Build a struct of lookup failure reasons, or null if neither the location nor the definition is missing."""
    reasons = struct(
        no_location.alias("no_location"),
        no_definition.alias("no_definition"),
        error.alias("error"),
    )
    return when(no_location | no_definition, reasons)


def with_location_and_ddl(tables: DataFrame, catalog: Catalog) -> DataFrame:
    """Enrich each external table with its location, as `storage_sub_directory`, and its latest `ddl`.

    If either is missing, the location is set to 'ERROR', `ddl` is null and `lookup_failure` records the reason.
    Tables without external files skip the lookup: they keep their directory and get the placeholder as `ddl`.
    """
    table_locations = locations(catalog.descriptions).selectExpr(
        *OBJECT_KEY, "first_location AS _location"
    )
    definitions = latest_captures(catalog.captures).selectExpr(
        *OBJECT_KEY, "ddl AS _ddl", "defined AS _defined", "error AS _error"
    )
    needs_lookup = has_external_files()
    no_location = isnull("_location")
    no_definition = expr("_defined IS NOT TRUE")
    is_captured = ~no_location & ~no_definition
    location = when(is_captured, col("_location")).otherwise(LOOKUP_FAILED)
    column_updates = {
        "storage_sub_directory": when(needs_lookup, location).otherwise(
            col("storage_sub_directory")
        ),
        "ddl": when(needs_lookup, when(is_captured, col("_ddl"))).otherwise(
            PLACEHOLDER
        ),
        LOOKUP_FAILURE: when(
            needs_lookup, lookup_failure(no_location, no_definition, col("_error"))
        ),
        MANAGED_DDL: when(col("table_type") == "MANAGED", col("_ddl")),
    }
    # All three inputs have one row per object, so the two joins share one partitioning and cannot be skewed.
    joined = tables.join(table_locations, OBJECT_KEY, "left").join(
        definitions, OBJECT_KEY, "left"
    )
    return joined.withColumns(column_updates).select(
        *map(column, tables.columns), *CAPTURED_COLUMNS
    )


def external_tables(catalog: Catalog) -> DataFrame:
    """Return the external tables of a live or saved catalog with their `ddl` and a `captured` flag."""
    tables = catalog.tables.filter(has_external_files())
    if LOOKUP_FAILURE not in tables.columns:
        tables = with_location_and_ddl(tables, catalog)
    return tables.withColumn("captured", isnull(LOOKUP_FAILURE))


def restorable_tables(catalog: Catalog) -> DataFrame:
    """Return the tables that a restore creates: successfully captured external tables in user schemas."""
    return external_tables(catalog).filter(in_user_schema() & col("captured"))


def managed_tables_with_ddl(catalog: Catalog) -> DataFrame:
    """Return the managed table names of a live or saved catalog with their `ddl` (null if not captured)."""
    tables = catalog.tables.filter(in_user_schema() & (col("table_type") == "MANAGED"))
    if MANAGED_DDL in tables.columns:
        return tables.select(*OBJECT_KEY, col(MANAGED_DDL).alias("ddl"))
    return tables.select(OBJECT_KEY).join(
        latest_captures(catalog.captures).select(*OBJECT_KEY, "ddl"), OBJECT_KEY, "left"
    )


def views_with_ddl(catalog: Catalog) -> DataFrame:
    """Return the views of a live or saved catalog with their `ddl` (null if not captured)."""
    if "ddl" not in catalog.views.columns:
        return catalog.views.join(
            latest_captures(catalog.captures).select(*OBJECT_KEY, "ddl"),
            OBJECT_KEY,
            "left",
        )
    return catalog.views.withColumn("ddl", nullif("ddl", lit(PLACEHOLDER)))


def failed_lookups(tables: DataFrame) -> DataFrame:
    """Return the tables whose location or DDL lookup failed, with the failure reason."""
    return tables.filter(isnotnull(LOOKUP_FAILURE)).select(
        *TABLE, "table_owner", f"{LOOKUP_FAILURE}.*"
    )


def capture_failures(catalog: Catalog) -> DataFrame:
    """Return the external tables of a live or saved catalog that a backup cannot capture."""
    return failed_lookups(external_tables(catalog))


def find_duplicate_captures(captures: DataFrame) -> DataFrame:
    """Find objects with multiple capture rows, which would make a merge ambiguous, and summarize the differences."""
    capture_counts = captures.groupBy(
        *OBJECT_KEY, *CAPTURE_ORDER, sha2("ddl", 256).alias("definition")
    ).count()
    # `~` reverses the id order, so this is the lowest id at the latest timestamp; `latest` returns the highest.
    lowest_id = expr("max_by(capture_id, struct(captured_at, ~capture_id))")
    return (
        capture_counts.groupBy(OBJECT_KEY)
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_captures"),
            count_distinct("definition").alias("n_definitions"),
            (latest("capture_id") != lowest_id).alias("tied"),
        )
        .filter("n_rows > 1")
    )
