"""Find articulation points (cut nodes): nodes whose removal disconnects their component.

Both methods find the *branches* of a spanning tree that connect to the rest of the graph through
a single node. Small components use depth-first search within a task (Hopcroft and Tarjan, 1973).
Large components use a breadth-first tree whose edges are grouped by shared cycles (based on Tarjan
and Vishkin, "An Efficient Parallel Biconnectivity Algorithm", 1985).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.blocks import Adjacency, encode, find_roots
from knotwork.algorithms.components import (
    component_labels,
    split_by_component,
    with_component,
)
from knotwork.algorithms.spread import propagate_min_label
from knotwork.operators.frames import get_column_type, union_all
from knotwork.operators.groups import skew_join
from knotwork.operators.patterns import expand
from knotwork.operators.projection import (
    symmetrize_edges,
    canonicalize_edges,
    simple_edges,
)
from knotwork.runtime import materialize, run_concurrently, snapshot


def find_articulation_points(edges: DataFrame) -> DataFrame:
    """Return ``id, pieces, stranded`` for each articulation point, treating edges as undirected.

    ``pieces`` is the number of parts its component splits into when the node is removed, and
    ``stranded`` is the number of nodes outside the largest part.
    """
    components = split_by_component(simple_edges(canonicalize_edges(edges)))
    schema = f"id {get_column_type(edges, 'src')}, branch BIGINT, whole BIGINT"
    branches = components.map_small(_find_branches_local, schema)
    if components.large is not None:
        branches = branches.unionByName(_find_branches_distributed(components.large))
    branch_stats = branches.groupBy("id").agg(
        F.expr("count(*) AS branches"),
        F.expr("max(branch) AS largest"),
        F.expr("max(whole) - 1 AS others"),
        F.expr("max(whole) - 1 - sum(branch) AS rest"),
    )
    return branch_stats.selectExpr(
        "id",
        "branches + int(rest > 0) AS pieces",
        "others - greatest(largest, rest) AS stranded",
    ).filter("pieces > 1")


def _find_branches_local(edges: pa.Table) -> pa.Table:
    ids, (edge_src, edge_dst) = encode(edges["src"], edges["dst"])
    src = np.concatenate((edge_src, edge_dst))
    dst = np.concatenate((edge_dst, edge_src))
    preorder, postorder, parent = Adjacency(len(ids), src, dst).depth_first(
        range(len(ids))
    )
    discovery_time = np.argsort(preorder)
    low_link = discovery_time.copy()
    np.minimum.at(low_link, src, discovery_time[dst])
    low_link = low_link.tolist()
    subtree_size = [1] * len(ids)
    for node in postorder:
        if (parent_node := parent[node]) != node:
            low_link[parent_node] = min(low_link[parent_node], low_link[node])
            subtree_size[parent_node] += subtree_size[node]
    parent = np.array(parent)
    subtree_size = np.array(subtree_size)
    is_branch = (np.array(low_link) >= discovery_time[parent]) & (
        parent != np.arange(len(ids))
    )
    branches = {
        "id": ids.take(parent),
        "branch": subtree_size,
        "whole": subtree_size[find_roots(parent)],
    }
    return pa.table(branches).filter(is_branch)


def _find_branches_distributed(edges: DataFrame) -> DataFrame:
    """Find branches by grouping tree edges, keyed by child id, into biconnected components."""
    roots = edges.selectExpr("component AS root", "component AS id").distinct()
    edges = edges.select("src", "dst")
    tree = propagate_min_label(
        roots.selectExpr("*", "struct(0 AS depth, id AS parent) AS label"),
        symmetrize_edges(edges),
        "struct(label.depth + 1 AS depth, src AS parent)",
        ["root"],
    ).select("id", "root", "label.*")
    subtree_sizes, block_labels = run_concurrently(
        edges.sparkSession,
        lambda: _compute_subtree_sizes(tree),
        lambda: component_labels(_find_cycle_edge_pairs(edges, tree.drop("root"))),
    )
    nodes = materialize(
        with_component(tree.join(subtree_sizes, "id"), block_labels, "id")
    )

    parent_blocks = nodes.selectExpr("id AS parent", "component AS block_above")
    branch_roots = skew_join(nodes, parent_blocks, "parent").filter(
        "component != block_above"
    )
    branches = branch_roots.groupBy("parent", "root", "component").agg(
        F.expr("sum(size) AS branch")
    )
    component_sizes = nodes.filter("depth = 0").selectExpr("root", "size AS whole")
    return skew_join(branches, component_sizes, "root").selectExpr(
        "parent AS id", "branch", "whole"
    )


def _compute_subtree_sizes(tree: DataFrame) -> DataFrame:
    """Compute subtree sizes. Iteration k counts each node's descendants k levels below it."""
    parents = tree.filter("depth > 0").select("id", "parent")
    level_counts = [snapshot(tree.selectExpr("id", "1L AS size"))]
    while level_counts[-1].rows:
        parent_counts = (
            level_counts[-1].frame.join(parents, "id").groupBy("parent").sum("size")
        )
        level_counts.append(snapshot(parent_counts.toDF("id", "size")))
    return (
        union_all(counts.frame for counts in level_counts)
        .groupBy("id")
        .agg(F.expr("sum(size) AS size"))
    )


def _find_cycle_edge_pairs(edges: DataFrame, tree: DataFrame) -> DataFrame:
    """Find pairs of tree edges that share a cycle.

    Walks both endpoints of each non-tree edge up to their lowest common ancestor.
    """
    non_tree_edges = expand(tree, edges, tree).filter(
        "src_parent != dst AND dst_parent != src"
    )
    frontier = snapshot(non_tree_edges.select("src", "dst"))
    edge_pairs = [frontier.frame]
    while frontier.rows:
        ancestors = expand(
            tree, frontier.frame.select("src", "dst").distinct(), tree
        ).selectExpr(
            "src AS src_below",
            "dst AS dst_below",
            "if(src_depth >= dst_depth, src_parent, src) AS src",
            "if(dst_depth >= src_depth, dst_parent, dst) AS dst",
        )
        frontier = snapshot(ancestors.filter("src != dst"))
        edge_pairs.append(
            frontier.frame.selectExpr(
                "stack(2, src_below, src, dst_below, dst) AS (src, dst)"
            )
        )
    return union_all(edge_pairs)
