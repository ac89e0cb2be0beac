"""Tests for graph pattern joins and projections."""

from __future__ import annotations

import random
from functools import partial
from itertools import product

import pytest

from knotwork import Graph
from knotwork.operators import patterns, projection
from tests import brute_force
from tests.support import create_edges_df, frame, rows

TYPED_EDGE_SCHEMA = "src BIGINT, dst BIGINT, type STRING"


@pytest.mark.parametrize("max_packed", [2048, 12, 0])
def test_common_neighbors_with_array_join_and_hybrid_strategies(spark, max_packed):
    rng = random.Random(2)
    sources = [*range(15), *[0] * 8]
    edges = [tuple(map(rng.choice, (sources, range(40), "abc"))) for _ in range(330)]
    type_groups = {"first": ["a"], "both": ["a", "b"]}
    adjacencies = [
        brute_force.build_adjacency(e for e in edges if e[2] in types)
        for types in type_groups.values()
    ]
    pairs = list(product(range(16), repeat=2))
    expected = []
    for a, b in pairs:
        counts = [
            n
            for adj in adjacencies
            for n in (len(adj[a] & adj[b]), len(adj[a] | adj[b]))
        ]
        expected += [(a, b, *counts)] * any(counts[::2])
    actual = patterns.count_common_neighbors(
        frame(spark, pairs, "src BIGINT, dst BIGINT"),
        frame(spark, edges, TYPED_EDGE_SCHEMA),
        type_groups,
        max_packed,
    )
    assert rows(actual) == expected


@pytest.mark.parametrize("max_packed", [2048, 3])
def test_common_neighbors_with_precomputed_count_and_endpoint_filter(spark, max_packed):
    edges = [
        (src, dst, edge_type)
        for src in (1, 2, 3)
        for dst, edge_type in ((7, "a"), (8, "b"))
    ]
    edges += [(1, 7, "a"), (1, 9, "a")]
    actual = patterns.count_common_neighbors(
        frame(
            spark, [(1, 2, 1), (1, 3, 1), (2, 3, 1)], "src BIGINT, dst BIGINT, a BIGINT"
        ),
        frame(spark, edges, TYPED_EDGE_SCHEMA),
        {"a": ["a"], "b": ["b"]},
        max_packed,
        filter_ends=lambda endpoints: endpoints.filter("src != 2"),
    )
    assert rows(actual) == [(1, 3, 1, 2, 1, 1)]


@pytest.mark.parametrize("max_packed", [2048, 1])
def test_common_neighbors_include_null_endpoints_unless_filtered(spark, max_packed):
    edges = frame(spark, [(src, 7, "a") for src in (None, 1, 1, 2)], TYPED_EDGE_SCHEMA)
    pairs = frame(spark, [(None, 1), (2, None), (1, 2)], "src BIGINT, dst BIGINT")
    count_neighbors = partial(
        patterns.count_common_neighbors, pairs, edges, {"a": ["a"]}, max_packed
    )
    assert rows(count_neighbors()) == [(*pair, 1, 1) for pair in rows(pairs)]
    assert rows(count_neighbors(filter_ends=lambda endpoints: endpoints)) == [
        (1, 2, 1, 1)
    ]


def test_all_edges_count_towards_max_in_degree(spark):
    card_edges = [
        (1, 8, "card"),
        (2, 8, "card"),
        (2, 8, "card"),
        (1, 9, "card"),
        (2, 9, "card"),
    ]
    edges = frame(
        spark, [*card_edges, (3, 9, "other"), (3, 9, "other")], TYPED_EDGE_SCHEMA
    )
    pairs = patterns.shared_neighbor_pairs(
        edges.filter("type = 'card'"), edges, max_in_degree=3
    )
    assert rows(pairs) == [(1, 2, 8)]


def test_optional_expand_keeps_unmatched_sources(spark):
    nodes = frame(spark, [(1,), (2,), (3,)], "id BIGINT")
    edges = create_edges_df(spark, [(1, 3), (1, 3), (1, 2), (2, 1), (4, 3)])
    actual = patterns.optional_expand(nodes, edges, nodes.filter("id = 3")).select(
        "src", "dst"
    )
    assert rows(actual) == [(1, 3), (1, 3), (2, None), (3, None)]


def test_symmetrize_edges_duplicates_self_loops_unless_loops_once(spark):
    edges = create_edges_df(spark, [(1, 2, 5.0), (3, 3, 6.0)])
    expected = [(1, 2, 5.0), (2, 1, 5.0), (3, 3, 6.0)]
    assert rows(projection.symmetrize_edges(edges, loops_once=True)) == expected
    assert rows(projection.symmetrize_edges(edges)) == [*expected, (3, 3, 6.0)]


def test_exclude_nodes_removes_incident_edges_and_ignores_nulls(spark):
    edges = create_edges_df(spark, [(1, 2), (2, 3), (3, 1)]).drop("weight")
    excluded = frame(spark, [(2,), (2,), (None,), (9,)], "id BIGINT")
    subgraph = projection.exclude_nodes(
        Graph(projection.endpoints(edges), edges), excluded
    )
    assert (rows(subgraph.nodes), rows(subgraph.edges)) == ([(1,), (3,)], [(3, 1)])
