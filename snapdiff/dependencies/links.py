"""Dependency graph edges from an object (`node`) to an object that it depends on (`target`).

Both columns are structs of catalog, schema and table name, so identifiers that contain dots stay unambiguous.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, struct

from snapdiff.functions.definitions import names_read
from snapdiff.functions.predicates import in_user_schema
from snapdiff.functions.statements import join_name_parts
from snapdiff.model import OBJECT_KEY
from snapdiff.operators.combine import union_with_label
from snapdiff.operators.joins import flag_present, lookup
from snapdiff.scratch import materialize
from snapdiff.sources.metastore import Catalog, Relations


def as_node(*name_parts: Column | str) -> Column:
    """Build a `node` struct from a three-part name, defaulting to the `OBJECT_KEY` columns."""
    name_cols = (
        F.col(part) if isinstance(part, str) else part
        for part in name_parts or OBJECT_KEY
    )
    return struct(
        *(col.alias(name) for col, name in zip(name_cols, OBJECT_KEY, strict=True))
    ).alias("node")


def full_name(node_col: str) -> Column:
    """Format a node as `catalog.schema.table`."""
    return join_name_parts(*(F.col(f"{node_col}.{field}") for field in OBJECT_KEY))


def foreign_key_edges(
    constraints_df: DataFrame, keep_dangling: bool = False
) -> DataFrame:
    """Return one edge per foreign key. Dangling keys are dropped, or get a null target if `keep_dangling` is set."""
    table_node = as_node("constraint_catalog", "constraint_schema", "table_name")
    join_keys = ["constraint_catalog", "constraint_schema", "constraint_name"]
    foreign_keys_df = constraints_df.filter("constraint_type = 'FOREIGN KEY'").select(
        table_node, *(F.col(f"unique_{key}").alias(key) for key in join_keys)
    )
    referenced_df = constraints_df.select(*join_keys, table_node.alias("target"))
    return lookup(
        foreign_keys_df, referenced_df, join_keys, "left" if keep_dangling else "inner"
    ).select("node", "target")


def view_links(views_df: DataFrame) -> DataFrame:
    """Return an edge from each view to every object its query references, whether or not that object exists."""
    references_df = views_df.select(
        as_node(), explode(names_read(F.col("view_definition"))).alias("name")
    )
    return references_df.select(
        "node",
        as_node(*(expr(f"split_part(name, '.', {n})") for n in (1, 2, 3))).alias(
            "target"
        ),
    )


def dependency_edges(relations: Relations) -> DataFrame:
    """Return all foreign key and view edges, including duplicates."""
    return foreign_key_edges(relations.constraints).unionByName(
        view_links(relations.views)
    )


def user_objects(catalog: Catalog) -> DataFrame:
    """Return a catalog's tables and views as nodes, excluding its information schema."""
    return catalog.tables.filter(in_user_schema()).select(as_node())


def internal_edges(catalog: Catalog) -> DataFrame:
    """Materialize the distinct edges between a catalog's user objects, excluding self-loops."""
    nodes_df = user_objects(catalog)
    outgoing_edges_df = lookup(
        dependency_edges(catalog).filter("node <> target"), nodes_df, ["node"], "semi"
    )
    return materialize(
        lookup(
            outgoing_edges_df, nodes_df.toDF("target"), ["target"], "semi"
        ).distinct(),
        "links",
    )


def object_references(relations: Relations) -> DataFrame:
    """Return every distinct edge with its `kind` and a `status` that flags broken and cross-catalog references."""
    fk_edges_df = foreign_key_edges(relations.constraints, keep_dangling=True)
    view_edges_df = view_links(relations.views)
    edges_df = union_with_label(
        {"FOREIGN_KEY": fk_edges_df, "VIEW": view_edges_df}, "kind"
    ).distinct()
    status = expr("""CASE WHEN NOT listed THEN 'BROKEN'
                WHEN target.table_catalog <> node.table_catalog THEN 'OTHER_CATALOG'
                ELSE 'SAME_CATALOG' END""")
    flagged_df = flag_present(
        edges_df,
        relations.tables.select(as_node().alias("target")),
        ["target"],
        "listed",
    )
    return flagged_df.select(
        "node.*", "kind", full_name("target").alias("target"), status.alias("status")
    )
