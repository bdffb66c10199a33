"""Test the graph operators against pure-Python reference implementations."""

import random
from collections import defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import count

from snapdiff.dependencies.impact import (
    blocked_by_missing_definitions,
    resolve_view_base_tables,
)
from snapdiff.operators import paths
from snapdiff.operators.combine import run_concurrently
from snapdiff.operators.components import (
    connected_components,
    find_strongly_connected_components,
)
from snapdiff.operators.dependents import count_dependents
from snapdiff.scratch import LoopState, ShrinkingState
from tests.support import bag, frame, metastore, table_row


def make_mixed_graph(seed):
    """Return the edges of disjoint subgraphs: sparse random, dense DAG, ladder, chain, ring, star and linked cycles."""
    rng = random.Random(seed)
    links = [(rng.randrange(80), rng.randrange(80)) for _ in range(100)]
    links += [tuple(sorted(rng.sample(range(100, 130), 2))) for _ in range(60)]
    links += [(n, n - step) for n in range(202, 212) for step in (1, 2)]
    links += [(n, n + 1) for n in range(300, 370)]
    links += [(400 + n, 400 + (n + 1) % 37) for n in range(37)] + [(410, 300)]
    links += [(n, 500) for n in range(501, 560)]
    links += [
        link
        for n in range(600, 624, 2)
        for link in [(n, n + 1), (n + 1, n), (n + 1, n + 2)]
    ]
    links += [(700, 700), (701, 702), (701, 702)]
    node_ids = rng.sample(range(1000), 1000)
    return [(node_ids[a], node_ids[b]) for a, b in links]


def build_adjacency(links):
    neighbours = defaultdict(set)
    for node, target in links:
        neighbours[node].add(target)
    return dict(neighbours)


def shortest_path_lengths(links):
    """Return the minimum hop count (at least one) from each node with outgoing edges to every node it reaches."""
    neighbours, result = build_adjacency(links), {}
    for start in neighbours:
        distances, frontier, hops = {}, neighbours[start], 1
        while frontier:
            distances |= dict.fromkeys(frontier, hops)
            frontier, hops = {
                n for node in frontier for n in neighbours.get(node, ())
            } - distances.keys(), hops + 1
        result[start] = distances
    return result


@pytest.fixture(
    scope="module", params=[make_mixed_graph(1), []], ids=["mixed", "empty"]
)
def links(request):
    return request.param


@pytest.fixture(scope="module")
def results(spark, links):
    """Collect the result of each graph operator. They run concurrently, since each is too small to saturate Spark."""
    edges_df = frame(spark, "node int, target int", links)
    labels_df = (
        edges_df.filter("target % 5 = 0").selectExpr("*", "1 AS hops").distinct()
    )
    targets_df = edges_df.select("target").filter("target % 3 > 0").distinct()
    operators = {
        "reachable": lambda: paths.reachable(edges_df, labels_df),
        "nearest": lambda: paths.nearest(edges_df, labels_df),
        "levels": lambda: paths.levels(edges_df),
        "levels up to 0": lambda: paths.levels(edges_df, up_to=0),
        "levels up to 4": lambda: paths.levels(edges_df, up_to=4),
        "reached": lambda: paths.find_reachable_nodes(
            edges_df, edges_df.select("node").filter("node % 50 = 0")
        ),
        "dependents": lambda: count_dependents(edges_df.distinct(), targets_df),
        "connected": lambda: connected_components(edges_df),
        "strong": lambda: find_strongly_connected_components(edges_df),
    }
    return run_concurrently(spark, lambda name: operators[name]().collect(), operators)


def test_reachable_and_nearest_targets(results, links):
    reachable = {
        node: sorted(
            (hops, target) for target, hops in distances.items() if target % 5 == 0
        )
        for node, distances in shortest_path_lengths(links).items()
    }
    assert bag(results["reachable"]) == bag(
        (n, t, hops) for n, targets in reachable.items() for hops, t in targets
    )
    nearest = [
        (node, target, hops)
        for node, targets in reachable.items()
        for hops, target in targets[:1]
    ]
    assert bag(results["nearest"]) == bag(nearest)


def test_finds_nodes_reachable_from_start_nodes(results, links):
    reachable = {
        n
        for node, distances in shortest_path_lengths(links).items()
        if node % 50 == 0
        for n in (node, *distances)
    }
    assert bag(results["reached"]) == bag((node,) for node in reachable)


def test_counts_distinct_dependents(results, links):
    hops_by_target = defaultdict(list)
    for node, distances in shortest_path_lengths(links).items():
        for target in distances.keys() - {node}:
            hops_by_target[target].append(distances[target])
    assert bag(results["dependents"]) == bag(
        (t, len(hops), max(hops)) for t, hops in hops_by_target.items() if t % 3
    )


def test_level_is_longest_path_or_null_if_cycle_is_reachable(results, links):
    neighbours = build_adjacency(links)
    path_lengths = shortest_path_lengths(links)
    cycle_nodes = {
        node for node, distances in path_lengths.items() if node in distances
    }

    @cache
    def get_level(node):
        return 1 + max(map(get_level, neighbours[node])) if node in neighbours else 0

    expected = [
        (n, None if cycle_nodes & distances.keys() else get_level(n))
        for n, distances in path_lengths.items()
    ]
    assert bag(results["levels"]) == bag(expected)
    for limit in (0, 4):
        capped = [
            (node, level if level and level <= limit else None)
            for node, level in expected
        ]
        assert bag(results[f"levels up to {limit}"]) == bag(capped)


def test_connected_components(results, links):
    reachable = shortest_path_lengths(
        [pair for a, b in links if a != b for pair in [(a, b), (b, a)]]
    )
    assert bag(results["connected"]) == bag(
        (node, min(targets)) for node, targets in reachable.items()
    )


def test_strongly_connected_components(results, links):
    reachable = shortest_path_lengths(links)
    sccs = {
        frozenset(t for t in targets if node in reachable.get(t, ()))
        for node, targets in reachable.items()
    }
    members = defaultdict(list)
    for node, component in results["strong"]:
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        sorted(scc) for scc in sccs if len(scc) > 1
    )


@pytest.fixture
def written(monkeypatch):
    """Record the number of rows written by each iteration of any loop."""
    row_counts = []

    def with_row_count(save):
        def save_and_count(loop, df, **metrics):
            state, observed_metrics = save(loop, df, all_rows=count("*"), **metrics)
            row_counts.append(observed_metrics["all_rows"])
            return state, observed_metrics

        return save_and_count

    for state_class in (LoopState, ShrinkingState):
        monkeypatch.setattr(state_class, "save", with_row_count(state_class.save))
    return row_counts


@pytest.mark.parametrize("search", [paths.levels, connected_components])
def test_long_chain_converges_in_logarithmic_iterations(spark, written, search):
    result = dict(
        search(spark.range(3000).selectExpr("id + 1 AS node", "id AS target")).collect()
    )
    assert result[3000] == (3000 if search is paths.levels else 0)
    assert len(written) <= 16


def test_levels_skips_resolved_nodes_and_advances_multiple_levels_per_iteration(
    spark, written
):
    ladder = [(n, n - step) for n in range(2, 22) for step in (1, 2)]
    star = [(n, 0) for n in range(100, 1100)]
    result = dict(
        paths.levels(frame(spark, "node int, target int", ladder + star)).collect()
    )
    assert (result[21], result[100], len(result)) == (20, 1, 1020)
    assert len(written) <= 10 and max(written[1:]) < 100


def make_view_chain(catalog, length, base_table):
    sources = [base_table, *(f"{catalog}.s.v{n}" for n in range(length - 1))]
    return [
        table_row(f"{catalog}.s.v{n}", view_definition=f"FROM {src} JOIN far.s.t{n}")
        for n, src in enumerate(sources)
    ]


def test_counts_blocked_view_chain_without_materializing_transitive_closure(
    spark, tmp_path, written
):
    views = make_view_chain("c", 1000, "far.s.base")
    store = metastore(spark, tmp_path, meta_tables=views, meta_views=views)
    blocked_df = blocked_by_missing_definitions(store.catalog("c"))
    assert bag(blocked_df) == bag(
        ("s", f"v{n}", int(n < 999), 999 - n, 999 - n) for n in range(1000)
    )
    assert max(written) <= 2000


def test_views_unreachable_from_source_catalog_are_not_resolved(
    spark, tmp_path, written
):
    views = make_view_chain("other", 1000, "far.s.base") + make_view_chain(
        "c", 1, "other.s.v1"
    )
    base_tables_df = resolve_view_base_tables(
        metastore(spark, tmp_path, meta_views=views), "c", "new"
    ).select("base_name", "depth")
    assert bag(base_tables_df) == bag(
        [("far.s.t0", 1), ("far.s.t1", 2), ("far.s.base", 3)]
    )
    assert max(written) < 20
