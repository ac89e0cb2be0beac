"""Shared helpers for distributed (join-based) and task-local shortest-path searches.

Searches run backward from the target and relax a whole frontier per step. Ties on cost are broken
by fewest hops, then by the lexicographically smallest path. That path is found by always stepping
to the optimal neighbour with the smallest id, so a search stores one next-hop pointer (``via``) per
node instead of full paths.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.blocks import Adjacency
from knotwork.operators.frames import union_all
from knotwork.runtime import snapshot

# The initial label of a join-based search, and the label a node propagates to its neighbours.
INITIAL_LABEL_EXPR = "struct(0D AS cost, 0 AS hops, id AS via) AS label"
NEXT_HOP_LABEL_EXPR = (
    "struct(label.cost + weight AS cost, label.hops + 1 AS hops, src AS via)"
)

# Trips with equal values in these columns share a search.
SEARCH_KEYS = ["target", "shunned"]
# Arcs used by many searches are replicated across tasks, each running about this many searches.
SEARCHES_PER_SLICE = 256
# Limit on (searches x arcs) that a task processes at once.
ARCS_PER_SWEEP = 4_000_000

_HOPS_PER_SNAPSHOT = 4


def trace_paths_distributed(
    sources: DataFrame, labels: DataFrame, search_keys: list[str]
) -> DataFrame:
    """Add a ``path`` column by following the ``via`` pointers of each ``source``'s search."""
    non_target_labels = labels.filter("label.hops > 0")
    pointers = non_target_labels.selectExpr(
        *search_keys, "id", "label.via", "label.hops = 1 AS arrives"
    )
    return follow_pointers(sources, pointers, search_keys)


def follow_pointers(
    sources: DataFrame, pointers: DataFrame, search_keys: list[str]
) -> DataFrame:
    """Add a ``path`` column by following ``id, via`` pointers from each ``source``.

    A path ends after the first pointer whose ``arrives`` flag is true.
    """
    pointers = pointers.selectExpr("*", "0L AS berth")
    walks = sources.selectExpr(
        "*", "source AS id", "array(source) AS path", "true AS under_way"
    )
    finished = []
    while True:
        for _ in range(_HOPS_PER_SNAPSHOT):
            # Salt the join key of finished walks to avoid skew on popular targets.
            salted_walks = walks.withColumn(
                "berth", F.expr("if(under_way, 0, xxhash64(source) | 1)")
            )
            walks = salted_walks.join(
                pointers, [*search_keys, "id", "berth"], "left"
            ).selectExpr(
                *sources.columns,
                "coalesce(via, id) AS id",
                "if(via IS NULL, path, array_append(path, via)) AS path",
                "arrives IS FALSE AS under_way",
            )
        state = snapshot(walks, under_way=F.count_if("under_way"))
        finished.append(
            state.frame.filter("NOT under_way").select(*sources.columns, "path")
        )
        if not state.metrics["under_way"]:
            return union_all(finished)
        walks = state.frame.filter("under_way")


def relax(
    arcs: Adjacency,
    cost: np.ndarray,
    frontier: np.ndarray,
    goals: np.ndarray | None = None,
) -> np.ndarray:
    """Relax arcs from ``frontier``, updating ``cost`` in place, and return the next-hop pointers.

    Entries are addressed by the flat index ``search * arcs.size + node``. Only a strictly lower cost
    is accepted, and step k finds the paths of k hops, so an entry's last update comes from its
    cheapest path with the fewest hops. If the flat indices ``goals`` are given, each search is
    pruned at the cost of its most expensive goal.
    """
    next_hop = np.full(len(cost), arcs.size)
    while len(frontier):
        nodes = frontier % arcs.size
        tails, arc_idx = arcs.leaving(nodes)
        neighbors = (frontier - nodes)[tails] + arcs.dst[arc_idx]
        new_cost = cost[frontier][tails] + arcs.weight[arc_idx]
        improved = np.flatnonzero(new_cost < cost[neighbors])
        np.minimum.at(cost, neighbors[improved], new_cost[improved])
        best = improved[new_cost[improved] == cost[neighbors[improved]]]
        neighbors = neighbors[best]
        parents = nodes[tails[best]]
        next_hop[neighbors] = arcs.size
        np.minimum.at(next_hop, neighbors, parents)
        frontier = neighbors[next_hop[neighbors] == parents]
        if goals is not None:
            max_goal_cost = np.zeros(len(cost) // arcs.size)
            np.maximum.at(max_goal_cost, goals // arcs.size, cost[goals])
            frontier = frontier[cost[frontier] < max_goal_cost[frontier // arcs.size]]
    return next_hop


def trace_paths_local(
    ids: pa.Array, next_hop: np.ndarray, flat_idx: np.ndarray
) -> pa.ListArray:
    """Return the path of node ids found by following ``next_hop`` from each of ``flat_idx``."""
    path_idx = np.arange(len(flat_idx))
    path_idx_chunks = [path_idx]
    node_chunks = [flat_idx % len(ids)]
    while len(flat_idx):
        has_next = next_hop[flat_idx] < len(ids)
        path_idx = path_idx[has_next]
        flat_idx = flat_idx[has_next]
        path_idx_chunks.append(path_idx)
        node_chunks.append(next_hop[flat_idx])
        flat_idx = flat_idx - flat_idx % len(ids) + next_hop[flat_idx]
    path_idx = np.concatenate(path_idx_chunks)
    path_nodes = np.concatenate(node_chunks)[np.argsort(path_idx, kind="stable")]
    offsets = np.concatenate(([0], np.cumsum(np.bincount(path_idx))))
    return pa.ListArray.from_arrays(offsets, ids.take(path_nodes))
