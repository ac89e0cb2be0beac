"""Test shortest paths and tie-breaking against brute force."""

from __future__ import annotations

import math
import random

from knotwork.algorithms.cells import partition_into_cells
from knotwork.algorithms.nearest import find_nearest_target, find_path_to_nearest
from knotwork.algorithms.paths import Router
from knotwork.runtime import TASK_EDGES
from tests import brute_force
from tests.algorithms.graphs import (
    make_path_edges,
    make_grid_edges,
    make_random_graph,
    with_unit_weights,
)
from tests.support import (
    assert_rows_equal,
    create_edges_df,
    frame,
    get_logged_args,
    rows,
    settings,
)

TRIP_SCHEMA = "source BIGINT, target BIGINT, closed BIGINT"


def test_weighted_routes_with_and_without_closed_node(spark, either_method):
    nodes, edges = make_random_graph(seed=6, size=25, density=3)
    rng = random.Random(0)
    trips = [
        (src, dst, rng.choice([None, *nodes[:2]]))
        for src in [*nodes, 7]
        for dst in nodes
    ]
    trips += trips[:5]
    routes = Router(create_edges_df(spark, edges), "weight").route(
        frame(spark, trips, TRIP_SCHEMA), "closed"
    )
    expected = [
        (src, dst, closed, *brute_force.shortest_path(edges, src, {dst}, closed))
        for src, dst, closed in trips
    ]
    assert_rows_equal(rows(routes), expected)


def test_ties_resolve_to_lexicographically_smallest_path(spark, either_method):
    """Both detours take seven hops. The one via 34 wins as 34 < 104, even though 27 < 29 later."""
    edges = make_path_edges([69, 68, 67, 32, 104, 230, 24]) + make_path_edges(
        [32, 34, 29, 25, 24]
    )
    edges += make_path_edges([104, 27, 25])
    router = Router(create_edges_df(spark, brute_force.to_undirected(edges)))
    trips = frame(spark, [(69, 24, None), (69, 24, 230), (69, 24, 32)], TRIP_SCHEMA)
    assert rows(router.route(trips, "closed").select("closed", "path")) == [
        (None, [69, 68, 67, 32, 104, 230, 24]),
        (32, None),
        (230, [69, 68, 67, 32, 34, 29, 25, 24]),
    ]


def test_invalid_weights_and_null_endpoints_return_no_route(spark):
    edges = [
        (1, 2, None),
        (1, 3, -1.0),
        (1, 4, math.nan),
        (1, 5, 9.0),
        (1, 5, 2.0),
        (1, 5, -1.0),
    ]
    trips = frame(
        spark,
        [(1, 2), (1, 3), (1, 4), (1, 5), (5, 1), (None, 1), (None, None)],
        TRIP_SCHEMA,
    )
    routes = Router(create_edges_df(spark, edges), "weight").route(trips)
    assert routes.count() == 7
    assert rows(routes.filter("path IS NOT NULL").select("cost", "path")) == [
        (2.0, [1, 5])
    ]


def test_finds_nearest_of_multiple_targets(spark, either_method):
    nodes, edges = make_random_graph(seed=7, density=2)
    targets = [*nodes[:5], nodes[-7], nodes[-1]]
    adjacency = brute_force.build_adjacency(edges)
    expected = []
    for node in nodes:
        hops = brute_force.bfs_distances(adjacency, node)
        if reachable := [
            (hops[target], target) for target in targets if target in hops
        ]:
            expected.append((node, *min(reachable)))
    actual = find_nearest_target(
        create_edges_df(spark, edges), frame(spark, zip(targets), "id BIGINT")
    )
    assert rows(actual) == sorted(expected)


def test_finds_path_to_nearest_of_multiple_targets(spark, either_method):
    nodes, edges = make_random_graph(seed=8, density=2)
    targets = {*nodes[:4], nodes[-7], nodes[-1]}
    paths = {
        n: brute_force.shortest_path(with_unit_weights(edges), n, targets)[1]
        for n in set(nodes) - targets
    }
    actual = find_path_to_nearest(
        create_edges_df(spark, edges), frame(spark, zip(targets), "id BIGINT")
    )
    assert rows(actual) == sorted((node, path) for node, path in paths.items() if path)


def test_large_network_stores_labels_only_at_cell_boundaries(spark, caplog):
    caplog.set_level("INFO", "knotwork")
    side_length, rng = 150, random.Random(2)
    edges = make_grid_edges(side_length, seed=1)
    trips = [(*rng.sample(range(side_length * side_length), 2), None) for _ in range(6)]
    base_path = brute_force.shortest_path(edges, trips[0][0], {trips[0][1]})[1]
    trips += [
        (base_path[0], base_path[-1], base_path[len(base_path) // 2]),
        (base_path[1], base_path[-1], None),
    ]
    with settings(spark, {TASK_EDGES: 20_000}):
        router = Router(create_edges_df(spark, edges), "weight")
        actual = rows(router.route(frame(spark, trips, TRIP_SCHEMA), "closed"))
    expected = [
        (src, dst, closed, *brute_force.shortest_path(edges, src, {dst}, closed))
        for src, dst, closed in trips
    ]
    assert_rows_equal(actual, expected)
    [(num_steps, num_labels)], num_searches = (
        get_logged_args(caplog, "cell_search"),
        len(trips) - 1,
    )
    assert num_labels < num_searches * side_length * side_length / 8
    assert num_steps < max(len(path) for *_, path in actual) / 5


def test_cells_stay_within_task_limit_even_with_hub(spark):
    edges = make_grid_edges(12, seed=3) + [(-1, node, 1.0) for node in range(1000)]
    with settings(spark, {TASK_EDGES: 100}):
        cells = partition_into_cells(create_edges_df(spark, edges))
    assert rows(cells.arcs.drop("cell", "exits")) == sorted(edges)
    assert max(size for _, size in rows(cells.arcs.groupBy("cell").count())) <= 100
    assert rows(cells.homes.groupBy("id").count().filter("count > 1")) == [(-1, 20)]
