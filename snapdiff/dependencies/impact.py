"""Analyze the direct and transitive impact of missing or dropped objects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, struct, when

from snapdiff.backup.captures import latest_captures
from snapdiff.dependencies.links import (
    dependency_edges,
    as_node,
    full_name,
    internal_edges,
    user_objects,
    view_links,
)
from snapdiff.functions.predicates import in_user_schema
from snapdiff.operators.dependents import count_dependents
from snapdiff.operators.joins import anti_join, flag_present, lookup
from snapdiff.operators.paths import nearest, reachable, find_reachable_nodes
from snapdiff.scratch import materialize
from snapdiff.sources.metastore import Catalog, Relations


def _with_initial_hop_count(edges_df: DataFrame) -> DataFrame:
    return edges_df.withColumn("hops", lit(1))


def blocked_by_missing_definitions(catalog: Catalog) -> DataFrame:
    """For each object without a definition, return its direct and total dependent counts and their maximum distance."""
    defined_df = latest_captures(catalog.captures).filter("defined").select(as_node())
    undefined_df = materialize(
        anti_join(user_objects(catalog), defined_df, ["node"]).toDF("target"),
        "undefined",
    )
    edges_df = internal_edges(catalog)
    direct_counts_df = edges_df.groupBy("target").agg(count("*").alias("n_direct"))
    return (
        undefined_df.join(direct_counts_df, "target", "left")
        .join(count_dependents(edges_df, undefined_df), "target", "left")
        .selectExpr(
            "target.table_schema",
            "target.table_name",
            "n_direct",
            "n_dependents AS n_blocked",
            "max_distance",
        )
        .fillna(0)
    )


def resolve_view_base_tables(
    metastore: Relations, source_catalog: str, replica_catalog: str
) -> DataFrame:
    """Resolve each source view to its base tables, with their depth and availability after a restore."""
    views_df = metastore.views.select(as_node().alias("target"))
    edges_df = materialize(
        flag_present(view_links(metastore.views), views_df, ["target"], "is_view"),
        "reads",
    )
    is_source_view = (col("node.table_catalog") == source_catalog) & in_user_schema(
        "node.table_schema"
    )
    source_edges_df = edges_df.filter(is_source_view)
    other_edges_df = edges_df.filter(~is_source_view)
    # Resolve other views only if they are reachable from a source view.
    start_nodes_df = (
        source_edges_df.filter("is_view")
        .selectExpr("target AS node")
        .filter(~is_source_view)
    )
    edges_df = source_edges_df.unionByName(
        lookup(
            other_edges_df,
            find_reachable_nodes(other_edges_df.filter("is_view"), start_nodes_df),
            ["node"],
            "semi",
        )
    )
    base_tables_df = reachable(
        edges_df.filter("is_view"),
        _with_initial_hop_count(edges_df.filter("NOT is_view")),
    ).filter(is_source_view)

    base_catalog = col("target.table_catalog")
    restored_target = col("target").withField(
        "table_catalog",
        when(base_catalog == source_catalog, replica_catalog).otherwise(base_catalog),
    )
    existing_tables_df = metastore.tables.select(as_node().alias("sought"))
    return flag_present(
        base_tables_df.withColumn("sought", restored_target),
        existing_tables_df,
        ["sought"],
        "available",
    ).select(
        "node.table_schema",
        "node.table_name",
        full_name("target").alias("base_name"),
        col("hops").cast("int").alias("depth"),
        "available",
    )


def find_cross_catalog_dependents(metastore: Relations, catalog: str) -> DataFrame:
    """Find objects in other catalogs that depend on `catalog`, with the `distance` to their nearest dependency in it."""

    def with_sort_key(node_col: str) -> Column:
        # Break distance ties by fully qualified name, which sorts differently from (catalog, schema, table).
        return struct(
            full_name(node_col).alias("name"), col(node_col).alias("id")
        ).alias(node_col)

    targets_catalog = col("target.table_catalog") == catalog
    edges_df = dependency_edges(metastore).filter(col("node.table_catalog") != catalog)
    edges_df = materialize(
        edges_df.select(
            with_sort_key("node"),
            with_sort_key("target"),
            targets_catalog.alias("enters"),
        ),
        "links",
    )
    nearest_df = nearest(
        edges_df.filter("NOT enters"),
        _with_initial_hop_count(edges_df.filter("enters")),
    )
    return nearest_df.selectExpr(
        "node.id.*", "int(hops) AS distance", "target.name AS source_name"
    )
