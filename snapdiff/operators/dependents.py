"""Count the transitive dependents of target nodes in a directed graph without building the transitive closure.

Nodes with a single outgoing edge form trees, whose sizes and heights can be aggregated. Only a branching node can
reach a target by multiple paths and needs deduplication, so only branching nodes are paired with their targets.
Each one contributes its entire subtree to the count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from snapdiff.operators.joins import flag_present, lookup
from snapdiff.operators.paths import levels, reachable, reverse_edges
from snapdiff.scratch import LoopState, materialize


def _compute_subtree_stats(forest: DataFrame) -> DataFrame:
    """Compute the descendant count (`below`) and subtree `height` of each non-leaf `node` by pointer doubling.

    After k iterations, a node's stats cover descendants up to 2^k edges away, and `up` is its 2^k-th ancestor.
    """

    def aggregate_by_node(df: DataFrame) -> DataFrame:
        return df.groupBy("node").agg(
            *map(expr, ["max(up) up", "sum(below) below", "max(height) height"])
        )

    loop = LoopState("trees")
    stride = 1
    columns = "(node, up, below, height)"
    partial_stats = forest.selectExpr(
        f"stack(2, node, target, 0L, 0L, target, NULL, 1L, 1L) AS {columns}"
    )
    while True:
        state, metrics = loop.save(
            aggregate_by_node(partial_stats),
            deeper=expr("count_if(up IS NOT NULL AND below > 0)"),
        )
        if not metrics["deeper"]:
            return state.filter("below > 0").drop("up")
        active_nodes = lookup(
            state.filter("up IS NOT NULL"),
            state.selectExpr("node AS up", "up AS next"),
            ["up"],
        )
        ancestor_update = f"up, NULL, below, if(below > 0, height + {stride}, 0)"
        partial_stats = active_nodes.selectExpr(
            f"stack(2, node, next, below, height, {ancestor_update}) AS {columns}"
        )
        partial_stats = partial_stats.unionByName(state.filter("up IS NULL"))
        stride = 2 * stride


def _find_reachable_from_branching(
    branching_edges: DataFrame, forest: DataFrame, targets: DataFrame
) -> DataFrame:
    """Pair each branching node with every reachable target other than itself, and the minimum `hops` to it."""
    entry_nodes = branching_edges.selectExpr(
        "target AS node", "target", "0 AS hops"
    ).distinct()
    ancestors = reachable(reverse_edges(forest), entry_nodes).selectExpr(
        "target AS entry", "node AS target", "hops + 1 AS hops"
    )
    shortcuts = lookup(
        branching_edges.selectExpr("node", "target AS entry"),
        ancestors,
        ["entry"],
        "inner",
    )
    shortcuts = materialize(
        shortcuts.groupBy("node", "target").agg(F.min("hops").alias("hops")), "jumps"
    )
    contracted_edges = lookup(
        shortcuts, branching_edges.selectExpr("node AS target"), ["target"], "semi"
    )
    return reachable(
        contracted_edges, lookup(shortcuts, targets, ["target"], "semi"), col("hops")
    ).filter("node <> target")


def count_dependents(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute `n_dependents` and their `max_distance` for each `target` with dependents. Edges must be distinct."""
    branching_nodes = edges.groupBy("node").count().filter("count > 1").select("node")
    # A node reachable from a cycle may be part of that cycle, so exclude it from the forest.
    reachable_from_cycle = (
        levels(reverse_edges(edges)).filter("level IS NULL").select("node")
    )
    edges = materialize(
        flag_present(
            edges,
            branching_nodes.union(reachable_from_cycle).distinct(),
            ["node"],
            "branches",
        ),
        "links",
    )
    forest = edges.filter("NOT branches")
    subtree_stats = _compute_subtree_stats(forest)
    pairs = lookup(
        _find_reachable_from_branching(edges.filter("branches"), forest, targets),
        subtree_stats,
        ["node"],
    ).fillna(0)
    target_subtrees = lookup(
        subtree_stats.withColumnRenamed("node", "target"), targets, ["target"], "semi"
    )
    return (
        target_subtrees.unionByName(
            pairs.selectExpr("target", "below + 1 AS below", "hops + height AS height")
        )
        .groupBy("target")
        .agg(
            F.sum("below").alias("n_dependents"),
            F.max("height").cast("int").alias("max_distance"),
        )
    )
