"""Test top-k similarity search against a brute-force all-pairs comparison."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from knotwork.algorithms.jaccard import node_similarity
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    create_edges_df,
    frame,
    get_logged_args,
    rows,
    settings,
)

VECTOR_SCHEMA = "id BIGINT, vector ARRAY<DOUBLE>, kind STRING"


def make_item_sets(num_sets: int) -> list[tuple]:
    """Return ``(node, item)`` edges for sets drawn from ten clusters.

    Most sets contain item 0, many contain nothing else, and a third are identical.
    """
    rng, edges = random.Random(3), []
    for node in range(num_sets):
        cluster_offset = 100 * rng.randint(1, 10)
        items = {cluster_offset + rng.randrange(12) for _ in range(rng.randrange(8))}
        items |= {rng.randrange(5000, 6000) for _ in range(rng.randrange(3))}
        items |= {0} if rng.random() < 0.8 else set()
        edges += [(node, item) for item in ({0, 101, 102} if node % 3 == 0 else items)]
    return edges + edges[:20]


def make_clustered_vectors(num_vectors: int, dim: int = 8) -> dict[int, list[float]]:
    """Return vectors clustered around twelve centroids. A third of the vectors are identical."""
    rng = np.random.default_rng(4)
    centroids = rng.normal(size=(12, dim))
    points = centroids[rng.integers(12, size=num_vectors)] + 0.5 * rng.normal(
        size=(num_vectors, dim)
    )
    points[::3] = points[0]
    return dict(enumerate(points.tolist()))


@pytest.mark.parametrize(
    "limits", [{}, {"tile_rows": 8}, {"max_packed_set": 4}], ids=str
)
def test_exact_set_similarity(spark, limits):
    edges = make_item_sets(300)
    expected = brute_force.most_similar_sets(brute_force.build_adjacency(edges), 5)
    assert_rows_equal(
        rows(node_similarity(create_edges_df(spark, edges), 5, **limits)), expected
    )


@pytest.mark.parametrize("max_packed_set", [1024, 7])
def test_approximate_set_similarity_returns_exact_scores_and_near_optimal_matches(
    spark, max_packed_set
):
    edges = make_item_sets(1200)
    sets = brute_force.build_adjacency(edges)
    limits = {"tile_rows": 256, "max_packed_set": max_packed_set}
    actual = rows(node_similarity(create_edges_df(spark, edges), exact=False, **limits))
    assert all(src != dst for src, _, dst, _ in actual)
    assert len({(src, dst) for src, _, dst, _ in actual}) == len(actual)
    assert all(
        0 < score == brute_force.jaccard(sets[a], sets[b]) for a, _, b, score in actual
    )
    optimal_total = sum(row[3] for row in brute_force.most_similar_sets(sets, 10))
    assert sum(row[3] for row in actual) > 0.95 * optimal_total


@pytest.mark.parametrize("max_packed_set", [1024, 4])
def test_matches_can_be_restricted_to_candidate_sets(spark, max_packed_set):
    edges, expected = make_item_sets(120), []
    sets = brute_force.build_adjacency(edges)
    for node in sets.keys() - range(60):
        candidates = {
            other: sets[other] for other in sets if other < 60 or other == node
        }
        expected += [
            row
            for row in brute_force.most_similar_sets(candidates, 3)
            if row[0] == node
        ]
    options = {"among": spark.range(60), "max_packed_set": max_packed_set}
    assert_rows_equal(
        rows(node_similarity(create_edges_df(spark, edges), 3, **options)), expected
    )


@pytest.mark.parametrize("exact", [True, False])
def test_large_sets_are_scored_on_all_items_with_few_candidate_pairs(
    spark, caplog, exact
):
    """All sets share item 0. The large sets form clusters, and one has many duplicates."""
    caplog.set_level("INFO", "knotwork")
    rng = random.Random(5)
    sets = {n: {0, *rng.sample(range(1, 3000), rng.randrange(6))} for n in range(1200)}
    for cluster_start in range(2000, 2040, 4):
        item_pool = rng.sample(range(1, 3000), 150)
        sets |= {cluster_start + n: {0, *rng.sample(item_pool, 120)} for n in range(4)}
    sets |= dict.fromkeys(range(3000, 3030), sets[2000])
    edges = create_edges_df(
        spark, [(node, item) for node in sets for item in sets[node]]
    )
    actual = rows(node_similarity(edges, 5, exact=exact, max_packed_set=50))
    expected = brute_force.most_similar_sets(sets, 5)
    if exact:
        assert_rows_equal(actual, expected)
    top_k_cutoffs = {src: score for src, _, _, score in expected}
    assert all(
        score == brute_force.jaccard(sets[a], sets[b]) for a, _, b, score in actual
    )
    assert (
        sum(score >= top_k_cutoffs[a] for a, _, _, score in actual if a >= 2000)
        >= 0.9 * 5 * 70
    )
    assert (
        sum(num_pairs for (num_pairs,) in get_logged_args(caplog, "large_sets"))
        < 70 * len(sets) / 10
    )
