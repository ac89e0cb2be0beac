"""Test PageRank, k-means clustering and reach estimates."""

from __future__ import annotations

import random

import numpy as np
import pytest

from knotwork import Graph
from knotwork.algorithms.kmeans import kmeans
from knotwork.algorithms.pagerank import build_mirrored_transitions, pagerank
from knotwork.algorithms.sketches import estimate_shared_neighbor_reach
from knotwork.operators.projection import symmetrize_edges, from_edges
from tests import brute_force
from tests.algorithms.graphs import (
    make_path_edges,
    make_random_graph,
    with_unit_weights,
)
from tests.support import assert_rows_equal, create_edges_df, frame, rows


def test_pagerank_counts_parallel_edges_and_self_loops(spark):
    nodes, edges = make_random_graph(seed=9)
    scores = pagerank(
        Graph(frame(spark, zip(nodes), "id BIGINT"), create_edges_df(spark, edges))
    )
    assert_rows_equal(
        rows(scores), brute_force.pagerank(nodes, with_unit_weights(edges)).items()
    )


def test_weighted_pagerank_with_hub(spark, either_method):
    nodes, edges = make_random_graph(seed=10)
    edges += [
        (nodes[1], nodes[0], 1.0),
        *((nodes[0], node, 2.0) for node in nodes[:30]),
    ]
    graph = Graph(frame(spark, zip(nodes), "id BIGINT"), create_edges_df(spark, edges))
    expected = brute_force.pagerank(
        nodes, [e for e in edges if e[2] > 0], damping=0.5, updates=3
    )
    actual = pagerank(graph, weight="weight", damping=0.5, updates=3)
    assert_rows_equal(rows(actual), expected.items())


def test_hub_edges_are_spread_across_partitions_and_all_mirrors_receive_score(spark):
    num_spokes = 300_000
    star = symmetrize_edges(
        spark.range(1, num_spokes + 1).selectExpr("0L src", "id dst", "1D weight")
    )
    hub_edges = (
        build_mirrored_transitions(star, base=0.5)
        .filter("src = 0")
        .repartition(8, "src", "mirror")
    )
    partition_counts = rows(
        hub_edges.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert (
        len(partition_counts) > 5
        and max(count for _, count in partition_counts) < num_spokes / 3
    )

    scores = (
        pagerank(from_edges(star), damping=0.5, updates=2)
        .filter("id > 0")
        .groupBy("score")
    )
    assert_rows_equal(
        rows(scores.count()),
        [(0.5 + 0.5 * (0.5 + 0.25 * num_spokes) / num_spokes, num_spokes)],
    )


def test_hub_of_two_production_lines_ranks_first(spark):
    extra_edges = [
        (6, 5),
        (9, 8),
        (3, 11),
        (10, 19),
        (1, 20),
        (2, 20),
        (3, 20),
        (4, 20),
    ]
    edges = create_edges_df(
        spark,
        [*make_path_edges(range(1, 11)), *make_path_edges(range(11, 21)), *extra_edges],
    )
    top_ranked = sorted(rows(pagerank(from_edges(edges))), key=lambda row: -row[1])[:3]
    assert [(node, round(score, 6)) for node, score in top_ranked] == [
        (20, 1.510392),
        (19, 1.229331),
        (9, 0.872002),
    ]


def test_pagerank_rejects_damping_of_one(spark):
    with pytest.raises(ValueError, match="damping"):
        pagerank(from_edges(create_edges_df(spark, [])), damping=1)


@pytest.mark.parametrize("distinct_points", [1, 3])
def test_kmeans_with_fewer_distinct_points_than_clusters(spark, distinct_points):
    points = [(n, [float(n % distinct_points), 1.0]) for n in range(12)]
    actual = rows(
        kmeans(frame(spark, points, "id BIGINT, vector ARRAY<DOUBLE>"), k=8, restarts=2)
    )
    assert (
        len({(n % distinct_points, cluster) for n, cluster, _ in actual})
        == distinct_points
    )
    assert [distance for _, _, distance in actual] == [0] * 12


def test_reach_estimates_with_overlapping_hubs(spark):
    rng = random.Random(1)
    edges = [(n, -1) for n in range(4000)] + [(n, -2) for n in range(2000, 7000)]
    edges += [(rng.randrange(8000), rng.randrange(3000)) for _ in range(9000)]
    successors = brute_force.build_adjacency(edges)
    predecessors = brute_force.build_adjacency(e[::-1] for e in edges)
    actual = rows(
        estimate_shared_neighbor_reach(create_edges_df(spark, edges + edges[:100]))
    )
    assert [(node, count) for node, count, _ in actual] == sorted(
        (n, len(successors[n])) for n in successors
    )
    for node, _, estimate in actual:
        exact_reach = (
            len(set().union(*(predecessors[target] for target in successors[node]))) - 1
        )
        assert abs(estimate - exact_reach) <= 0.06 * exact_reach
