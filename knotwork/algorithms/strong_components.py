"""Strongly connected components (SCCs): maximal sets of mutually reachable nodes.

The graph is decomposed with joins (based on Slota, Rajamanickam and Madduri, "BFS and
Coloring-based Parallel Algorithms for Strongly Connected Components", 2014). Trimming removes the
sources and sinks that link otherwise separate cycles, and long chains are contracted to one node
(see ``shrinking``). In the remaining graph, each node is colored with its highest-priority ancestor
and descendant. If the two are the same node, it belongs to that node's SCC. Edges between nodes
with different color pairs cannot lie on a cycle and are dropped. Small subgraphs are solved in
parallel with Kosaraju's algorithm, and large ones are processed recursively.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.blocks import (
    Adjacency,
    encode,
    find_roots,
    first_index_per_group,
)
from knotwork.algorithms.components import split_by_component, with_component
from knotwork.algorithms.shrinking import contract_chains, trim_sources_and_sinks
from knotwork.algorithms.spread import propagate_min_label
from knotwork.graph import Graph
from knotwork.operators.frames import get_column_type, union_all
from knotwork.operators.groups import skew_join, with_group_totals
from knotwork.operators.patterns import expand
from knotwork.operators.projection import edges_among, reverse_edges, simple_edges
from knotwork.runtime import materialize, run_concurrently


def strong_components(graph: Graph, *, fragmented: bool = False) -> DataFrame:
    """Return the graph's nodes with a ``component`` column: the smallest id in each node's SCC."""
    members = find_cycle_members(graph.edges, fragmented=fragmented)
    return with_component(graph.nodes, members.drop("size"), "id")


def find_cycle_members(edges: DataFrame, *, fragmented: bool = False) -> DataFrame:
    """Return ``id, component, size`` for the nodes in SCCs of two or more nodes.

    A coloring pass takes one iteration per hop. Set ``fragmented`` to skip the first pass when the
    graph already consists of many disconnected subgraphs. This does not change the result.
    """
    distinct_edges = simple_edges(edges)
    return (
        _find_sccs_by_weak_component(distinct_edges, salt=0)
        if fragmented
        else _find_sccs_distributed(
            trim_sources_and_sinks(distinct_edges).frame, salt=0
        )
    )


def _find_sccs_by_weak_component(edges: DataFrame, salt: int) -> DataFrame:
    id_type = get_column_type(edges, "src")
    weak_components = split_by_component(trim_sources_and_sinks(edges))
    local_sccs = weak_components.map_small(
        _find_sccs_local, f"id {id_type}, component {id_type}, size BIGINT"
    )
    if weak_components.large is None:
        return local_sccs
    return local_sccs.unionByName(
        _find_sccs_distributed(weak_components.large.drop("component"), salt)
    )


def _find_sccs_distributed(edges: DataFrame, salt: int) -> DataFrame:
    """Contract chains, then run a coloring pass unless contraction removed a third of the edges."""
    chain_nodes, contracted_edges = contract_chains(edges)
    scc_dfs = []
    remaining_edges = contracted_edges.frame
    if 2 * chain_nodes.rows < contracted_edges.rows:
        members, remaining_edges = _split_by_coloring(remaining_edges, salt)
        scc_dfs.append(members)
    members = union_all(
        [*scc_dfs, _find_sccs_by_weak_component(remaining_edges, salt + 1)]
    )
    if not chain_nodes.rows:
        return members
    members = materialize(members.drop("size"))
    cycle_roots = chain_nodes.frame.filter("id = root").selectExpr(
        "id", "id AS component"
    )
    chain_members = skew_join(
        chain_nodes.frame, members.union(cycle_roots).toDF("root", "component"), "root"
    )
    all_members = materialize(members.union(chain_members.select(members.columns)))
    with_totals = with_group_totals(
        all_members, "component", smallest=F.min("id"), size=F.count("*")
    )
    return with_totals.selectExpr("id", "smallest AS component", "size")


def _split_by_coloring(edges: DataFrame, salt: int) -> tuple[DataFrame, DataFrame]:
    """Return the SCCs found by one coloring pass, and the edges that may still lie on a cycle."""
    endpoints = edges.selectExpr(
        "stack(2, src, 1, 0, dst, 0, 1) AS (id, leaves, enters)"
    )
    degree_products = endpoints.groupBy("id").agg(
        F.expr("double(sum(leaves)) * sum(enters) AS ways")
    )
    # Prioritize high-degree nodes, which tend to lie in a giant component. Break ties by hash
    # so that a long chain is split near its middle rather than one node at a time.
    priority = f"struct(-floor(log2(ways)) AS quiet, xxhash64(id, {salt}) AS draw, id) AS label"
    seeds = materialize(degree_products.filter("ways > 0").selectExpr("id", priority))
    seed_edges = materialize(edges_among(edges, seeds))
    ancestors, descendants = run_concurrently(
        edges.sparkSession,
        lambda: propagate_min_label(seeds, seed_edges, "label").selectExpr(
            "id", "label.id AS above"
        ),
        lambda: propagate_min_label(
            seeds, reverse_edges(seed_edges), "label"
        ).selectExpr("id", "label.id AS below"),
    )
    colors = materialize(ancestors.join(descendants, "id"))

    resolved = with_group_totals(
        colors.filter("above = below"),
        "above",
        component=F.min("id"),
        size=F.count("*"),
    )
    unresolved = colors.filter("above != below")
    remaining_edges = expand(unresolved, seed_edges, unresolved).filter(
        "src_above = dst_above AND src_below = dst_below"
    )
    return resolved.filter("size > 1").select(
        "id", "component", "size"
    ), remaining_edges.select("src", "dst")


def _find_sccs_local(edges: pa.Table) -> pa.Table:
    ids, (src, dst) = encode(edges["src"], edges["dst"])
    _, postorder, _ = Adjacency(len(ids), src, dst).depth_first(range(len(ids)))
    _, _, parent = Adjacency(len(ids), dst, src).depth_first(reversed(postorder))
    component = first_index_per_group(find_roots(np.array(parent)))
    size = np.bincount(component)[component]
    return pa.table({"id": ids, "component": ids.take(component), "size": size}).filter(
        size > 1
    )
