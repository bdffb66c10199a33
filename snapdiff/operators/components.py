"""Connected and strongly connected components of a graph given as edges from `node` to `target`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
)

from snapdiff.operators.combine import union_all
from snapdiff.operators.joins import lookup
from snapdiff.operators.paths import levels, nearest
from snapdiff.scratch import LoopState


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, or to the node itself if none is smaller."""
    min_neighbours = links.groupBy(col("node").alias("via")).agg(
        F.min("target").alias("smallest")
    )
    joined = lookup(links.selectExpr("node", "target AS via"), min_neighbours, ["via"])
    return joined.selectExpr(
        "node", "coalesce(smallest, via) AS target", "smallest IS NOT NULL AS moved"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("node").agg(F.min("target").alias("smallest"))
    return lookup(links, min_neighbours, ["node"], "inner").selectExpr(
        "if(target = smallest, node, target) AS node",
        "smallest AS target",
        "moved OR target <> smallest AS moved",
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1, meaning there is nothing left to merge."""
    endpoints = links.selectExpr(
        "stack(2, node, true, target, false) AS (node, starts)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("any(starts) AND count(*) > 1 AS joins"))
        .filter("joins")
        .isEmpty()
    )


def _stars_to_members(stars: DataFrame) -> DataFrame:
    """Convert the edges of a star forest to (`node`, `component`) rows, including the star centres."""
    centres = stars.selectExpr("target AS node", "target AS component").distinct()
    return stars.selectExpr("node", "target AS component").unionByName(centres)


def connected_components(links: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with the smallest node of its `component`, ignoring direction and self-loops.

    This is the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). Edges always point from the larger node to the smaller, never grow in number, and converge to one star
    per component after O(log^2 n) iterations.
    """
    loop = LoopState("components")
    links = links.filter("node <> target").selectExpr(
        "greatest(node, target) AS node", "least(node, target) AS target"
    )
    links, _ = loop.save(links)
    converged = _is_star_forest(links)
    while not converged:
        stars = (
            _small_star(_large_star(links))
            .groupBy("node", "target")
            .agg(bool_or("moved").alias("moved"))
        )
        links, metrics = loop.save(stars, moved=count_if("moved"))
        converged = not metrics["moved"]
    return _stars_to_members(links)


def _union_with_reverse_graph(links: DataFrame) -> DataFrame:
    """Return the disjoint union of the graph and its reverse, so that one traversal covers both directions."""

    def tag_endpoint(name: str, forward: bool) -> Column:
        return struct(lit(forward).alias("forward"), col(name).alias("id"))

    forward_edge = struct(
        tag_endpoint("node", True).alias("node"),
        tag_endpoint("target", True).alias("target"),
    )
    reverse_edge = struct(
        tag_endpoint("target", False).alias("node"),
        tag_endpoint("node", False).alias("target"),
    )
    return links.select(inline(array(forward_edge, reverse_edge)))


def _filter_intra_class_edges(links: DataFrame, node_classes: DataFrame) -> DataFrame:
    """Keep the edges whose endpoints both appear in `node_classes` with the same `class`."""
    labeled_edges = lookup(links, node_classes, ["node"], "inner")
    return lookup(
        labeled_edges,
        node_classes.withColumnRenamed("node", "target"),
        ["target", "class"],
        "semi",
    ).drop("class")


def _find_min_rank_reachable(links: DataFrame, seed: int) -> DataFrame:
    """Find each node's minimum-rank descendant (`ahead`) and ancestor (`behind`), which may be the node itself."""
    combined_edges = _union_with_reverse_graph(links)
    nodes = combined_edges.select(
        explode(array("node", "target")).alias("node")
    ).distinct()
    ranks = nodes.selectExpr("node", "node AS target", f"hash(node.id, {seed}) AS hops")
    return (
        nearest(combined_edges, ranks, link_length=0)
        .groupBy(col("node.id").alias("node"))
        .agg(
            expr("max(target.id) FILTER (WHERE target.forward) AS ahead"),
            expr("max(target.id) FILTER (WHERE NOT target.forward) AS behind"),
        )
    )


def find_strongly_connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` on a cycle of two or more nodes with a representative of its `component`.

    Nodes without a cycle both upstream and downstream are trimmed first. Each remaining node is then labeled with
    its minimum-rank descendant and ancestor. If these are the same node, it represents the component. Edges
    between nodes with different labels cannot be on a cycle, so they are dropped and the search repeats on the rest.
    Ranks are hashes, so a long chain of cycles is decomposed in about log n iterations.
    """
    loop = LoopState("cycles")
    links, _ = loop.save(
        links.select("node", "target").filter("node <> target"), links=count("*")
    )
    nodes_reaching_cycle = levels(_union_with_reverse_graph(links)).filter(
        "level IS NULL"
    )
    direction_counts = nodes_reaching_cycle.groupBy(col("node.id").alias("node")).agg(
        count("*").alias("class")
    )
    links, metrics = loop.save(
        _filter_intra_class_edges(links, direction_counts.filter("class = 2")),
        links=count("*"),
    )
    component_stars = []
    while metrics["links"]:
        labels = _find_min_rank_reachable(links, seed=len(component_stars))
        component_stars.append(
            labels.filter("ahead = behind AND node <> ahead").selectExpr(
                "node", "ahead AS target"
            )
        )
        unassigned = labels.filter("ahead <> behind").selectExpr(
            "node", "struct(ahead, behind) AS class"
        )
        links, metrics = loop.save(
            _filter_intra_class_edges(links, unassigned), links=count("*")
        )
    return _stars_to_members(union_all([links, *component_stars]))
