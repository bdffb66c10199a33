"""Trace cascading restore failures back to their root-cause tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from snapdiff.dependencies.links import as_node, foreign_key_edges
from snapdiff.model import TABLE
from snapdiff.operators.joins import lookup
from snapdiff.operators.paths import nearest
from snapdiff.runs.log import SEND_ORDER, filter_create_statements
from snapdiff.scratch import materialize
from snapdiff.sources.metastore import Catalog


def find_root_causes(source: Catalog, log: DataFrame) -> DataFrame:
    """Return each table whose latest CREATE failed, with its root-cause table, `distance` and `cause_error`.

    A failed table is blocked by any table that its foreign keys reference and that was not created. The root cause
    is the nearest unblocked table along these dependencies, which may be the failed table itself. `cause_error` is
    null if that table's creation was never attempted. A table blocked only by a cycle has no root cause.
    Cross-catalog foreign keys are ignored.
    """
    outcomes = (
        filter_create_statements(log)
        .groupBy(TABLE)
        .agg(expr(f"max_by(error, {SEND_ORDER}) AS error"))
    )
    outcomes = materialize(
        outcomes.select(as_node(lit(source.name), *TABLE), "error"), "outcomes"
    )
    failed_tables = outcomes.filter("error IS NOT NULL").select("node")
    created_tables = outcomes.filter("error IS NULL").selectExpr("node AS target")

    fk_edges = lookup(
        foreign_key_edges(source.constraints).filter("node <> target"),
        failed_tables,
        ["node"],
        "semi",
    )
    blocking_edges = materialize(
        lookup(fk_edges, created_tables, ["target"], "anti"), "waits"
    )
    missing_tables = failed_tables.union(blocking_edges.select("target")).distinct()
    roots = lookup(
        missing_tables, blocking_edges.select("node").distinct(), ["node"], "anti"
    )
    causes = nearest(
        blocking_edges, roots.selectExpr("node", "node AS target", "0 AS hops")
    )
    causes_with_errors = lookup(
        causes, outcomes.toDF("target", "cause_error"), ["target"]
    )
    return failed_tables.join(causes_with_errors, "node", "left").selectExpr(
        "node.table_schema",
        "node.table_name",
        "target.table_schema AS cause_schema",
        "target.table_name AS cause_table",
        "int(hops) AS distance",
        "cause_error",
    )
