"""Rewrite captured DDL for a new catalog and detect rewrite hazards."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from snapdiff.backup.captures import latest_captures
from snapdiff.functions.definitions import (
    count_catalog_references,
    retarget_outside_quotes,
    detect_rewrite_hazards,
)
from snapdiff.model import TABLE
from snapdiff.sources.metastore import Catalog


def retarget_latest_definitions(source: Catalog, target_catalog: str) -> DataFrame:
    """Return each object's latest DDL with the catalog renamed in identifiers only, plus the replacement count."""
    ddl = col("ddl")
    return (
        latest_captures(source.captures)
        .filter("ddl IS NOT NULL")
        .select(
            *TABLE,
            retarget_outside_quotes(ddl, source.name, target_catalog).alias(
                "statement"
            ),
            count_catalog_references(ddl, source.name).alias("n_replaced"),
        )
    )


def find_rewrite_hazards(source: Catalog) -> DataFrame:
    """Return one row per table and `hazard` that would affect a literal rewrite of its DDL."""
    tables = latest_captures(source.captures).filter("startswith(ddl, 'CREATE TABLE')")
    return tables.select(
        *TABLE, explode(detect_rewrite_hazards(col("ddl"), source.name)).alias("hazard")
    )
