"""Test Louvain community quality and determinism."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from knotwork.algorithms.louvain import louvain
from knotwork.algorithms.parcels import xxhash64
from knotwork.algorithms.ties import track_community_weights
from knotwork.runtime import TASK_EDGES, snapshot
from tests import brute_force
from tests.support import (
    create_edges_df,
    get_executed_plan,
    frame,
    rows,
    settings,
    has_shuffle_above_scan,
)


def make_community_edges(seed: int, size: int = 400) -> list[tuple]:
    """Return weighted edges, about two thirds of which stay within a 20-node community."""
    rng, edges = random.Random(seed), []
    for node in [*range(size)] * 3:
        community_peer = node - node % 20 + rng.randrange(20)
        dst = community_peer if rng.random() < 2 / 3 else rng.randrange(size)
        edges.append((node, dst, float(rng.randint(1, 3))))
    return edges


def test_cliques_joined_by_one_edge_form_separate_communities(spark):
    edges = [*combinations(range(6), 2), *combinations(range(10, 16), 2)]
    edges += [(5, 10), (20, 21), (30, 30)]
    actual = dict(rows(louvain(create_edges_df(spark, edges))))
    assert actual == {node: node - node % 10 for edge in edges for node in edge}


def test_communities_have_near_baseline_modularity_and_are_deterministic(spark):
    edges = [
        (src, dst, weight / 7) for src, dst, weight in make_community_edges(seed=1)
    ]
    actual = rows(louvain(create_edges_df(spark, edges), weight="weight"))
    baseline_modularity = brute_force.modularity(edges, brute_force.louvain(edges))
    assert brute_force.modularity(edges, dict(actual)) > baseline_modularity - 0.02

    reversed_edges = create_edges_df(
        spark, [(dst, src, weight) for src, dst, weight in reversed(edges)]
    )
    distributed_conf = {
        TASK_EDGES: 10,
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, distributed_conf):
        assert rows(louvain(reversed_edges.repartition(5), weight="weight")) == actual


def test_handles_empty_and_self_loop_only_graphs(spark):
    assert rows(louvain(create_edges_df(spark, []))) == []
    assert rows(louvain(create_edges_df(spark, [(1, 1), (2, 2)]))) == [(1, 1), (2, 2)]


def test_block_steps_store_one_row_per_block_and_match_join_based_result(
    spark, snapshots
):
    edges = [
        ((a - 50) << 56, (b - 50) << 56)
        for a, b, _ in make_community_edges(seed=2, size=100)
    ]
    edges += [
        *combinations(range(1, 13), 2),
        *((-(2**63), leaf) for leaf in range(20, 60)),
    ]
    with settings(spark, {TASK_EDGES: 300}):
        block_result = rows(louvain(create_edges_df(spark, edges)))
    rows_per_step = [
        sum(partition_sizes)
        for columns, partition_sizes in snapshots
        if "gain" in columns
    ]
    assert len(rows_per_step) > 2 and 2 < max(rows_per_step) <= 6

    snapshots.clear()
    with settings(spark, {TASK_EDGES: 1}):
        assert rows(louvain(create_edges_df(spark, edges))) == block_result
    assert max(
        sum(partition_sizes)
        for columns, partition_sizes in snapshots
        if "gain" in columns
    ) == len(block_result)


def test_xxhash64_matches_spark_sql(spark):
    ids = np.array([-(2**63), -1, 0, 7, 2**63 - 1])
    hash_exprs = "xxhash64(id)", "xxhash64(id, ~id)", "xxhash64(id, 0, 70000)"
    expected = rows(
        frame(spark, zip(ids.tolist()), "id BIGINT").selectExpr("id", *hash_exprs)
    )
    assert (
        list(zip(ids, xxhash64(ids), xxhash64(ids, ~ids), xxhash64(ids, 0, 70_000)))
        == expected
    )


def make_level_arcs(spark, pairs: list[tuple]):
    """Return unit-weight arcs in both directions, plus a zero-weight self-loop on every node."""
    arcs = [(a, b, 1) for a, b in brute_force.to_undirected(pairs)]
    self_loops = {(a, a, 0) for a, _, _ in arcs}
    return snapshot(
        frame(spark, [*arcs, *self_loops], "src BIGINT, dst BIGINT, weight BIGINT")
    )


def test_only_moved_nodes_and_their_neighbours_are_reevaluated(spark):
    def apply_move(node: int, target_community: int) -> list[tuple]:
        proposals = tracker.nodes.selectExpr(
            "*", "id AS community", f"{target_community}L AS wanted"
        )
        tracker.move(proposals.filter(f"id = {node}"))()
        assignments = tracker.nodes.selectExpr(
            "*", f"if(id = {node}, {target_community}, id) AS community"
        )
        return rows(tracker.changed(assignments).select("id", "option", "tie"))

    with track_community_weights(
        make_level_arcs(spark, [(n, n + 1) for n in range(50)])
    ) as tracker:
        assert apply_move(0, 1) == [(0, 1, 1), (1, 1, 1), (1, 2, 1)]
        tracker.undo()
        assert apply_move(2, 0) == [
            *[(1, 0, 2), (1, 1, 0)],
            *[(2, 0, 0), (2, 1, 1), (2, 3, 1)],
            *[(3, 0, 1), (3, 3, 0), (3, 4, 1)],
        ]
    assert not spark.catalog.tableExists(tracker.table.name)


def test_hub_edges_are_balanced_across_buckets_and_only_nodes_are_shuffled(spark):
    star = make_level_arcs(spark, [(0, leaf) for leaf in range(1, 40_001)])
    with settings(spark, {TASK_EDGES: 500}), track_community_weights(star) as tracker:
        bucket_counts = rows(
            tracker.table.read()
            .filter("src = 0")
            .groupBy("_metadata.file_name")
            .count()
        )
        assert len(bucket_counts) == tracker.table.buckets > 1
        assert max(count for _, count in bucket_counts) < 2 * 40_000 / len(
            bucket_counts
        )

        tracker.move(
            tracker.nodes.filter("id > 0").selectExpr(
                "*", "id AS community", "0L AS wanted"
            )
        )
        changed = tracker.changed(tracker.nodes.selectExpr("*", "0L AS community"))
        assert rows(changed.filter("id < 2").select("option", "tie")) == [
            (0, 1),
            (0, 40_000),
        ]
        plan = get_executed_plan(changed)
    assert "Union" in plan and not has_shuffle_above_scan(plan, "Union")
