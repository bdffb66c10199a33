"""Compute a catalog's restore order and the groups of objects that can be restored independently."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, count, lit

from snapdiff.backup.captures import restorable_tables
from snapdiff.dependencies.links import (
    as_node,
    foreign_key_edges,
    full_name,
    internal_edges,
    user_objects,
)
from snapdiff.model import RETRIES
from snapdiff.operators.components import (
    connected_components,
    find_strongly_connected_components,
)
from snapdiff.operators.joins import flag_present, lookup
from snapdiff.operators.paths import levels
from snapdiff.scratch import materialize
from snapdiff.sources.metastore import Catalog

_TABLE = ["node.table_schema", "node.table_name"]


def _with_topological_levels(
    nodes_df: DataFrame, edges_df: DataFrame, up_to: int | None = None
) -> DataFrame:
    """Add each node's topological level: 0 if it has no dependencies, null if it reaches a cycle or exceeds `up_to`."""
    joined_df = nodes_df.join(
        levels(edges_df, up_to).withColumn("linked", lit(True)), "node", "left"
    )
    return joined_df.selectExpr("node", "if(linked, level, 0) AS level")


def restore_levels(catalog: Catalog) -> DataFrame:
    """Return each object's `n_dependencies` and `level`. Objects at the same level can be created in parallel."""
    edges_df = internal_edges(catalog)
    return (
        _with_topological_levels(user_objects(catalog), edges_df)
        .join(edges_df.groupBy("node").count(), "node", "left")
        .selectExpr(*_TABLE, "coalesce(count, 0) AS n_dependencies", "level")
    )


def assign_retry_passes(catalog: Catalog, max_retries: int = RETRIES) -> DataFrame:
    """Assign each restorable table the first pass (0 to `max_retries`) in which its foreign key dependencies are met.

    For a table that cannot be created by the last pass, `n_waiting` counts its missing dependencies.
    """
    tables_df = materialize(restorable_tables(catalog).select(as_node()), "restorable")
    dependencies_df = lookup(
        foreign_key_edges(catalog.constraints).filter("node <> target"),
        tables_df,
        ["node"],
        "semi",
    ).distinct()
    dependencies_df = materialize(
        flag_present(
            dependencies_df, tables_df.toDF("target"), ["target"], "restorable"
        ),
        "needs",
    )
    # Model a dependency on an unrestorable table as a self-loop, so the dependent table is never assigned a pass.
    edges_df = dependencies_df.selectExpr(
        "node", "if(restorable, target, node) AS target"
    )
    passes_df = _with_topological_levels(
        tables_df, edges_df, up_to=max_retries
    ).withColumnRenamed("level", "created_in_pass")
    created_df = passes_df.filter("created_in_pass IS NOT NULL").selectExpr(
        "node AS target"
    )
    missing_counts_df = (
        lookup(dependencies_df, created_df, ["target"], "anti")
        .groupBy("node")
        .agg(count("*").alias("n"))
    )
    return passes_df.join(missing_counts_df, "node", "left").selectExpr(
        *_TABLE, "created_in_pass", "coalesce(n, 0) AS n_waiting"
    )


def _label_components(members_df: DataFrame, name_col: Column) -> DataFrame:
    """Label each node with its component's minimum name (`group_name`) and node count (`group_size`)."""
    groups_df = members_df.groupBy("component").agg(
        F.min(name_col).alias("group_name"), count("*").alias("group_size")
    )
    return lookup(members_df, groups_df, ["component"], "inner").select(
        "node.*", "group_name", "group_size"
    )


def independent_groups(catalog: Catalog) -> DataFrame:
    """Group a catalog's objects by connected component, so that no dependency spans two groups."""
    members_df = user_objects(catalog).join(
        connected_components(internal_edges(catalog)), "node", "left"
    )
    members_df = members_df.withColumn("component", coalesce("component", "node"))
    return _label_components(members_df, concat_ws(".", *_TABLE)).drop("table_catalog")


def foreign_key_cycles(constraints_df: DataFrame) -> DataFrame:
    """Find foreign key cycles (strongly connected components), in which no table can be created first."""
    return _label_components(
        find_strongly_connected_components(foreign_key_edges(constraints_df)),
        full_name("node"),
    )
