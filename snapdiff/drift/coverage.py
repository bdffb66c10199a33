"""Report which source objects exist in the replica."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from snapdiff.functions.predicates import in_user_schema
from snapdiff.model import LOOKUP_FAILED, TABLE
from snapdiff.operators.joins import flag_present, join_old_and_new
from snapdiff.sources.metastore import Catalog


def find_non_external_tables(source: Catalog, replica: Catalog) -> DataFrame:
    """Return the stored tables that an external-table restore skips. Views have no storage path and are excluded."""
    is_non_external = (col("table_type") != "EXTERNAL") & (
        col("storage_sub_directory") != LOOKUP_FAILED
    )
    tables = source.tables.filter(in_user_schema() & is_non_external)
    table_details = tables.select(
        *TABLE, "table_type", "table_owner", "storage_sub_directory"
    )
    return flag_present(table_details, replica.tables, TABLE, "in_replica")


def coverage(source: Catalog, replica: Catalog) -> DataFrame:
    """Return the fraction of source objects present in the replica, per schema and type, per schema, and in total."""
    columns = [*TABLE, "table_type", "table_owner"]
    sides = (
        side.tables.filter(in_user_schema()).select(columns)
        for side in (source, replica)
    )
    return (
        join_old_and_new(*sides, TABLE, "left")
        .withColumn("table_type", col("old.table_type"))
        .rollup("table_schema", "table_type")
        .agg(
            count("*").alias("n_objects"),
            count("new").alias("n_restored"),
            expr(
                "count_if(new IS NOT NULL AND old.table_owner <=> new.table_owner) AS n_same_owner"
            ),
        )
        .withColumn("coverage", col("n_restored") / col("n_objects"))
    )
