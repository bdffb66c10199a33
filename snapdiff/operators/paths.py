"""Shortest and longest paths in a directed graph of arbitrary depth.

Edges (`links`) have the columns `node` and `target`, of the same orderable type. Each node collects *labels*,
which record the distance in hops to a target, from its successors. Each iteration also applies pointer jumping:
an edge to a node with a single outgoing edge is redirected to that edge's target, and an edge to a sink node is
dropped because it has no more labels to propagate. A chain of n edges therefore takes about log2(n) iterations,
and the edge count never grows. The state of each iteration is checkpointed to shared storage.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    every,
    expr,
    isnull,
    least,
    lit,
    when,
)

from snapdiff.operators.joins import lookup
from snapdiff.scratch import LoopState, ShrinkingState, materialize

# Edge lengths on a cycle double every iteration. This cap exceeds any real path length and prevents overflow.
_INFINITE_HOPS = 1 << 40
_STEPWISE_PASSES = 5


def reverse_edges(links: DataFrame) -> DataFrame:
    """Reverse the direction of every edge."""
    return links.selectExpr("target AS node", "node AS target")


def _find_next_hops(links: DataFrame) -> DataFrame:
    """Return the pointer-jumping target of each non-sink node: its only successor, or itself if it has several."""
    successors = links.groupBy("node").agg(
        F.min("target").alias("low"),
        F.max("target").alias("high"),
        F.min("hops").alias("hops"),
    )
    return successors.selectExpr(
        "node",
        "if(low = high, low, node) AS target",
        "if(low = high, hops, 0) AS hops",
        "true AS is_link",
        "low = high AS fresh",
    )


def _propagate_labels(state: DataFrame, keep_all: bool) -> DataFrame:
    """Propagate labels across edges, apply pointer jumping, and keep the minimum hops per label and edge.

    The state holds both edges and labels, distinguished by `is_link`, so a single join updates both. A row is
    `fresh` if the previous iteration changed it; unchanged labels are not propagated again over unchanged edges.
    """
    links = state.filter("is_link")
    labels = state.filter("NOT is_link")
    messages = labels.unionByName(_find_next_hops(links)).withColumnRenamed(
        "node", "via"
    )
    edges = links.selectExpr(
        "node", "target AS via", "hops AS length", "fresh AS moved"
    )
    propagated = (
        lookup(edges, messages, ["via"], "inner")
        .filter("is_link OR fresh OR moved")
        .selectExpr(
            "node",
            "target",
            f"least(length + hops, {_INFINITE_HOPS}) AS hops",
            "is_link",
            "fresh OR NOT is_link AS fresh",
        )
    )
    candidates = labels.withColumn("fresh", lit(False)).unionByName(propagated)
    # Deduplicate per target. If only the nearest target is needed, all labels of a node form one group.
    dedup_key = expr("target" if keep_all else "if(is_link, target, NULL)").alias(
        "rivals"
    )
    # Ties go to the row that is not fresh, so `fresh` marks only strict improvements.
    best = candidates.groupBy("node", "is_link", dedup_key).agg(
        expr("min(struct(hops, target, fresh)) AS best")
    )
    return best.select("node", "best.target", "best.hops", "is_link", "best.fresh")


def _compute_shortest_paths(
    links: DataFrame, labels: DataFrame, link_length: Column | int, keep_all: bool
) -> DataFrame:
    state = (
        links.select(
            "node",
            "target",
            lit(link_length).cast("bigint").alias("hops"),
            lit(True).alias("is_link"),
        )
        .unionByName(
            labels.selectExpr(
                "node", "target", "bigint(hops) AS hops", "false AS is_link"
            )
        )
        .withColumn("fresh", lit(True))
    )
    loop = LoopState("paths")
    metrics = {
        "links": count_if("is_link"),
        "improved": expr("count_if(fresh AND NOT is_link)"),
    }
    state, counts = loop.save(state, **metrics)
    while counts["links"] and counts["improved"]:
        state, counts = loop.save(_propagate_labels(state, keep_all), **metrics)
    return state.filter("NOT is_link").select("node", "target", "hops")


def reachable(
    links: DataFrame, labels: DataFrame, link_length: Column | int = 1
) -> DataFrame:
    """Return every labelled target reachable from each node, with the shortest distance as `hops`.

    `labels` (`node`, `target`, `hops`) holds the initial distances, without duplicates. Each edge adds its length.
    """
    return _compute_shortest_paths(links, labels, link_length, keep_all=True)


def nearest(links: DataFrame, labels: DataFrame, link_length: int = 1) -> DataFrame:
    """Like `reachable`, but return only each node's nearest target. Ties go to the smallest target."""
    nearest_labels = (
        labels.groupBy("node")
        .agg(expr("min(struct(hops, target)) AS best"))
        .select("node", "best.*")
    )
    return _compute_shortest_paths(links, nearest_labels, link_length, keep_all=False)


def find_reachable_nodes(links: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return every `node` reachable from `start_nodes`, including the start nodes themselves.

    Starts with a breadth-first search that writes only the visited nodes. If that does not converge within a few
    iterations, falls back to pointer jumping over the whole graph.
    """
    loop = LoopState("reached")
    visited = start_nodes.selectExpr("node", "true AS fresh")
    for _ in range(_STEPWISE_PASSES):
        visited, counts = loop.save(
            visited.groupBy("node").agg(every("fresh").alias("fresh")),
            fresh=count_if("fresh"),
        )
        if not counts["fresh"]:
            return visited.select("node")
        frontier_edges = lookup(
            links, visited.filter("fresh").select("node"), ["node"], "semi"
        )
        visited = visited.selectExpr("node", "false AS fresh").union(
            frontier_edges.selectExpr("target", "true")
        )
    return nearest(
        reverse_edges(links), visited.selectExpr("node", "node AS target", "0 AS hops")
    ).select("node")


def _aggregate_node_state(state: DataFrame) -> DataFrame:
    """Return each node's longest `finished` path, and the min/max target and max length of its unresolved edges."""
    return state.groupBy("node").agg(
        expr("max(hops) FILTER (WHERE target IS NULL) AS finished"),
        F.min("target").alias("low"),
        F.max("target").alias("high"),
        expr("max(hops) FILTER (WHERE target IS NOT NULL) AS onward"),
    )


def _advance_edges(state: DataFrame, skip_ahead: bool) -> DataFrame:
    """Resolve edges to nodes with no unresolved edges. With `skip_ahead`, also jump over nodes with exactly one.

    A row with a null target represents a finished path of length `hops`.
    """
    target_state = _aggregate_node_state(state).withColumnRenamed("node", "target")
    jump_condition = "low = high" if skip_ahead else "false"
    advanced = lookup(
        state.filter("target IS NOT NULL"), target_state, ["target"]
    ).selectExpr(
        "node",
        f"""stack(2,
            NULL, if(low IS NULL OR {jump_condition}, hops + coalesce(finished, 0), NULL),
            if({jump_condition}, low, target), if(low IS NULL, NULL, hops + if({jump_condition}, onward, 0))) AS (target, hops)""",
    )
    paths = advanced.filter("hops IS NOT NULL").unionByName(
        state.filter("target IS NULL")
    )
    return paths.groupBy("node", "target").agg(
        least(F.max("hops"), lit(_INFINITE_HOPS)).alias("hops")
    )


def _resolve_two_levels(state: DataFrame) -> DataFrame:
    """Resolve at least two more levels, and mark resolved nodes that are no longer needed as `done`."""
    state = _advance_edges(state, skip_ahead=True)
    done_flags = state.groupBy("node").agg(expr("count(target) = 0 AS done"))
    return lookup(
        _advance_edges(state, skip_ahead=False), done_flags, ["node"], "inner"
    )


def levels(links: DataFrame, up_to: int | None = None) -> DataFrame:
    """Return the length of the longest path from each node with outgoing edges, as `level`.

    The level is null if the node reaches a cycle or the path is longer than `up_to`, which allows stopping early.
    Resolved nodes are removed from the state, so later iterations neither shuffle nor write them.
    """
    state = materialize(links.selectExpr("node", "target", "1L AS hops"), "chains")
    loop = ShrinkingState(state, "levels")
    previous_edge_count = None
    resolved_levels = 0
    while True:
        state, counts = loop.save(_resolve_two_levels(state), links=count("target"))
        resolved_levels += 2
        # If an iteration removes no edges, all remaining edges lead to cycles.
        if counts["links"] in (0, previous_edge_count) or (
            up_to is not None and resolved_levels >= up_to
        ):
            break
        previous_edge_count = counts["links"]
    level = when(
        isnull("low")
        & (col("finished") <= (_INFINITE_HOPS if up_to is None else up_to)),
        col("finished"),
    )
    return _aggregate_node_state(state.unionByName(loop.done())).select(
        "node", level.cast("int").alias("level")
    )
