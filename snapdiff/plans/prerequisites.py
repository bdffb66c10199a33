"""Pre-restore checks: object readiness, and the required storage locations and principals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    when,
)

from snapdiff.backup.captures import latest_captures
from snapdiff.backup.descriptions import locations
from snapdiff.functions.locations import (
    enclosing_folders,
    storage_root,
    without_trailing_slashes,
)
from snapdiff.functions.predicates import (
    has_external_files,
    in_user_schema,
    is_user_grant,
)
from snapdiff.model import DEFAULT_SCHEMA, FOREIGN_FORMAT, OBJECT_KEY, TABLE
from snapdiff.operators.combine import union_all
from snapdiff.operators.joins import flag_present, lookup
from snapdiff.scratch import materialize
from snapdiff.sources.metastore import Catalog
from snapdiff.sources.stored import save


def readiness(source: Catalog) -> DataFrame:
    """Return each user object's `status`: 'READY', or the first reason it cannot be restored."""
    schemas = source.schemata.selectExpr("schema_name AS table_schema")
    objects = (
        flag_present(
            source.tables.filter(in_user_schema()),
            schemas,
            ["table_schema"],
            "schema_listed",
        )
        .join(locations(source.descriptions), OBJECT_KEY, "left")
        .join(latest_captures(source.captures), OBJECT_KEY, "left")
    )
    status = (
        when(col("table_type") != "EXTERNAL", "NOT_EXTERNAL")
        .when(col("data_source_format") == FOREIGN_FORMAT, "FOREIGN")
        .when(isnull("data_source_format"), "NO_FORMAT")
        .when(isnull("location"), "NO_LOCATION")
        .when(expr("defined IS NOT TRUE"), "NO_DEFINITION")
        .when(
            ~col("schema_listed") & (col("table_schema") != DEFAULT_SCHEMA), "NO_SCHEMA"
        )
        .otherwise("READY")
    )
    return objects.select(*TABLE, status.alias("status"))


def split_by_readiness(source: Catalog, output_path: str) -> DataFrame:
    """Write ready objects to `output_path/ready` and the rest to `output_path/quarantine`.

    Returns the union of both outputs, read back from storage.
    """
    objects = materialize(readiness(source), "readiness")
    is_ready = col("status") == "READY"
    return save(objects.filter(is_ready), f"{output_path}/ready").union(
        save(objects.filter(~is_ready), f"{output_path}/quarantine")
    )


def get_storage_roots(source: Catalog) -> DataFrame:
    """Count external tables and their schemas per storage bucket. Tables without a usable location get a null root."""
    tables = source.tables.filter(has_external_files() & in_user_schema())
    return (
        tables.join(locations(source.descriptions), OBJECT_KEY, "left")
        .groupBy(storage_root(col("location")).alias("root"))
        .agg(
            count("*").alias("n_tables"),
            count_distinct("table_schema").alias("n_schemas"),
        )
    )


def overlapping_locations(source: Catalog) -> DataFrame:
    """Find external tables whose location equals (`n_same`), is nested under, or contains another table's location.

    Tables are pre-aggregated by directory, and each directory is joined only to its own ancestors, which avoids
    a pairwise join of tables.
    """
    tables = (
        source.tables.filter("table_type = 'EXTERNAL'")
        .join(locations(source.descriptions), OBJECT_KEY)
        .select(*TABLE, without_trailing_slashes(col("location")).alias("location"))
        .filter("contains(location, '://')")
    )
    tables = materialize(tables, "locations")
    location_counts = tables.groupBy("location").agg(count("*").alias("n"))
    ancestors = location_counts.withColumn(
        "parent", explode(enclosing_folders(col("location")))
    )
    nested = lookup(
        ancestors, location_counts.toDF("parent", "n_parent"), ["parent"], "inner"
    ).selectExpr(
        "stack(2, location, n_parent, 0L, parent, 0L, n) AS (location, n_enclosing, n_inside)"
    )
    shared = location_counts.filter("n > 1").selectExpr("location", "n - 1 AS n_same")
    sum_exprs = (
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("n_same", "n_enclosing", "n_inside")
    )
    return lookup(
        tables,
        union_all([shared, nested]).groupBy("location").agg(*sum_exprs),
        ["location"],
        "inner",
    )


def _get_owners_and_grantees(catalog: Catalog) -> tuple[DataFrame, DataFrame]:
    """Return the owners of user objects and the direct grants on user objects, each with a `principal` column."""
    owners = union_all(
        [
            catalog.catalogs.selectExpr("catalog_owner AS principal"),
            catalog.schemata.filter(in_user_schema("schema_name")).selectExpr(
                "schema_owner AS principal"
            ),
            catalog.tables.filter(in_user_schema()).selectExpr(
                "table_owner AS principal"
            ),
        ]
    )
    grants = catalog.privileges.filter(
        is_user_grant() & in_user_schema("schema_name")
    ).selectExpr(
        "grantee AS principal",
        "object_type",
        "schema_name",
        "table_name",
        "privilege_type",
    )
    return owners.filter("principal IS NOT NULL"), grants


def find_required_principals(source: Catalog, replica: Catalog) -> DataFrame:
    """Return the principals that own objects or hold grants in the source, flagging those present in the replica."""
    owners, grants = _get_owners_and_grantees(source)
    counts = (
        union_all([owners, grants.distinct()])
        .groupBy("principal")
        .agg(
            count_if(isnull("privilege_type")).alias("n_owned"),
            count("privilege_type").alias("n_grants"),
        )
    )
    replica_principals = (
        union_all(_get_owners_and_grantees(replica)).select("principal").distinct()
    )
    return flag_present(counts, replica_principals, ["principal"], "in_replica")
