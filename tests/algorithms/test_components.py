"""Test connected components, articulation points and reachability against brute force."""

from __future__ import annotations

from itertools import permutations

import pyarrow as pa
import pytest

from knotwork import Graph
from knotwork.algorithms.components import split_by_component, weak_components
from knotwork.algorithms.cut_nodes import find_articulation_points
from knotwork.algorithms.dominators import compute_dominators
from knotwork.algorithms.loops import find_feedback_edges
from knotwork.algorithms.reach import betweenness, downstream_reach
from knotwork.algorithms.shrinking import resolve_roots, trim_sources_and_sinks
from knotwork.algorithms.strong_components import find_cycle_members, strong_components
from knotwork.operators.projection import from_edges
from knotwork.runtime import TASK_EDGES
from tests import brute_force
from tests.algorithms.graphs import make_path_edges, make_random_graph
from tests.support import assert_rows_equal, create_edges_df, frame, rows, settings


def make_graph(spark, nodes, edges) -> Graph:
    return Graph(frame(spark, zip(nodes), "id BIGINT"), create_edges_df(spark, edges))


def test_weak_components(spark, either_method):
    nodes, edges = make_random_graph(seed=1, size=80, density=0.8)
    actual = weak_components(make_graph(spark, nodes, edges))
    assert dict(rows(actual)) == brute_force.weak_components(nodes, edges)


def test_long_path_and_star_each_contract_to_one_component(spark):
    edges = make_path_edges(range(1500)) + [
        (9000, leaf, 1.0) for leaf in range(2000, 3000)
    ]
    with settings(spark, {TASK_EDGES: 100}):
        actual = dict(
            rows(
                weak_components(
                    from_edges(create_edges_df(spark, edges).repartition(8))
                )
            )
        )
    assert actual == {
        node: 0 if node < 2000 else 2000 for edge in edges for node in edge[:2]
    }


@pytest.mark.parametrize(
    "node", ["'é' || {}", "struct(string({0} > 0) AS side, {0} AS number)"]
)
def test_weak_components_supports_string_and_struct_ids(spark, node):
    edges = create_edges_df(spark, make_random_graph(seed=2, density=0.7)[1])
    converted_edges = edges.selectExpr(
        *(f"{node.format(column)} AS {column}" for column in ("src", "dst"))
    )
    pairs = rows(converted_edges)
    expected = brute_force.weak_components(
        {endpoint for pair in pairs for endpoint in pair}, pairs
    )
    assert dict(rows(weak_components(from_edges(converted_edges)))) == expected


def test_only_components_within_task_limit_are_small(spark):
    with settings(spark, {TASK_EDGES: 5}):
        components = split_by_component(
            create_edges_df(
                spark, make_path_edges(range(6)) + make_path_edges(range(10, 17))
            )
        )
    assert rows(components.small.groupBy("component").count()) == [(0, 5)]
    assert rows(components.large.groupBy("component").count()) == [(10, 6)]


@pytest.mark.parametrize("fragmented", [False, True])
def test_strong_components(spark, either_method, fragmented):
    nodes, edges = make_random_graph(seed=3)
    chained_cycles = make_path_edges(range(16)) + [
        (n + 1, n, 1.0) for n in range(0, 16, 2)
    ]
    nodes = [*nodes, *range(16)]
    edges = edges + chained_cycles
    actual = strong_components(make_graph(spark, nodes, edges), fragmented=fragmented)
    assert dict(rows(actual)) == brute_force.strong_components(nodes, edges)


def test_finds_cycle_longer_than_recursion_limit(spark):
    edges = create_edges_df(spark, make_path_edges([*range(5000), 0]) + [(-1, -1, 1.0)])
    actual = find_cycle_members(edges, fragmented=True)
    assert rows(actual) == [(node, 0, 5000) for node in range(5000)]


def test_articulation_points(spark, either_method):
    _, edges = make_random_graph(seed=4, density=1.15)
    figure_eight = make_path_edges([1, 2, 3, 4, 5, 1, 6, 7, 8, 1]) + make_path_edges(
        [3, 9, 10, 11, 12, 13, 9]
    )
    edges += figure_eight
    assert rows(find_articulation_points(create_edges_df(spark, edges))) == sorted(
        brute_force.articulation_points(edges)
    )


def test_downstream_reach(spark, either_method):
    nodes, edges = make_random_graph(seed=5)
    adjacency = brute_force.build_adjacency(edges)
    expected = []
    for node in nodes:
        hops = list(brute_force.bfs_distances(adjacency, node).values())
        if len(hops) > 1:
            expected.append((node, hops.count(1), len(hops) - 1, max(hops)))
    assert rows(downstream_reach(create_edges_df(spark, edges))) == sorted(expected)


def test_map_small_processes_whole_components_in_bounded_batches(spark):
    edges = [
        edge
        for start in range(0, 2000, 10)
        for edge in make_path_edges(range(start, start + 4))
    ]
    components = split_by_component(create_edges_df(spark, edges))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10}):
        batch_sizes = rows(
            components.map_small(
                lambda batch: pa.table({"n": [len(batch)]}), "n BIGINT"
            )
        )
    assert sum(n for (n,) in batch_sizes) == len(edges)
    assert all(n <= 12 and n % 3 == 0 for (n,) in batch_sizes)


def test_betweenness(spark, either_method):
    edges = (
        make_random_graph(seed=6, size=20, density=2)[1]
        + make_path_edges([1, 2, 4])
        + make_path_edges([1, 3, 4])
    )
    actual = rows(betweenness(create_edges_df(spark, edges)))
    assert_rows_equal(actual, brute_force.betweenness(edges).items())


def test_feedback_edges_break_cycle_at_entry_from_source(spark):
    """Cycle 1-2-3 is entered at 1 from a cycle that no source reaches, and at 3 from a source."""
    edges = (
        make_random_graph(seed=7)[1]
        + make_path_edges([7, 8, 7, 1, 2, 3, 1])
        + make_path_edges([9, 3])
    )
    brute_force.assert_valid_feedback_arc_set(
        edges, rows(find_feedback_edges(create_edges_df(spark, edges)))
    )


def test_parent_pointers_resolve_to_root_or_min_id_in_cycle(spark):
    pointers = (
        make_path_edges(range(100, 130))
        + make_path_edges([1, 2, 15, 12, 14, 11, 13, 15])
        + make_path_edges([7, 8, 7])
    )
    actual = resolve_roots(
        frame(spark, pointers, "id BIGINT, parent BIGINT")
    ).frame.select("id", "root")
    expected = dict.fromkeys(range(100, 129), 129) | dict.fromkeys(
        [1, 2, *range(11, 16)], 11
    )
    assert dict(rows(actual)) == expected | {7: 7, 8: 7}


def test_trimming_separates_cycles_that_share_a_sink(spark):
    subgraphs = [
        make_path_edges([n, n + 1, n + 2, n + 1, n + 3, -1]) for n in range(0, 500, 10)
    ]
    components = split_by_component(
        trim_sources_and_sinks(
            create_edges_df(spark, sum(subgraphs, [])).drop("weight")
        )
    )
    assert rows(components.small.groupBy("component").count()) == [
        (n, 2) for n in range(1, 500, 10)
    ]


def test_long_cycles_over_task_limit_contract_instead_of_iterating_per_hop(spark):
    cycle = [*range(1000, 1200), 1000]
    figure_eight = [*range(200), 0, *range(200, 400), 0]
    edges = (
        make_path_edges(cycle)
        + make_path_edges(figure_eight)
        + make_path_edges([7, *range(2000, 2200)])
    )
    with settings(spark, {TASK_EDGES: 100}):
        actual = rows(
            find_cycle_members(create_edges_df(spark, edges), fragmented=True)
        )
    assert actual == [
        *((n, 0, 400) for n in range(400)),
        *((n, 1000, 200) for n in cycle[:-1]),
    ]


@pytest.mark.parametrize("shape", ["nested returns", "everyone feeds everyone"])
def test_feedback_edges_break_cycles_over_task_limit(spark, shape):
    edges = make_path_edges([-1, *range(10, 30), *range(10), 10]) + [
        (n + 2, n, 1.0) for n in range(0, 27, 3)
    ]
    if shape == "everyone feeds everyone":
        edges = [(-1, 2), *permutations(range(5), 2)]
    with settings(spark, {TASK_EDGES: 12}):
        feedback_edges = rows(find_feedback_edges(create_edges_df(spark, edges)))
    brute_force.assert_valid_feedback_arc_set(edges, feedback_edges)


def test_dominators(spark, either_method):
    """Cover a random graph, a bypass, a cycle with two entries and a cycle no source reaches."""
    edges = (
        make_path_edges([1, 2, 3, 4, 5, 6, 7, 8])
        + make_path_edges([2, 5, 7, 6])
        + make_path_edges([11, 12, 11, 8, 9, 8])
    )
    edges += make_random_graph(seed=8, size=9, density=1.3)[1]
    nodes = {endpoint for src, dst, _ in edges if src != dst for endpoint in (src, dst)}
    assert rows(
        compute_dominators(create_edges_df(spark, edges))
    ) == brute_force.dominators(nodes, edges)
