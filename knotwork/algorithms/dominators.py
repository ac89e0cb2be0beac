"""Dominator analysis: a node dominates another if it lies on every path to it from any source node.

Components within the task budget get their dominator trees computed locally, in parallel (Cooper,
Harvey and Kennedy, "A Simple, Fast Dominance Algorithm", 2001). In larger components, each node
stores its dominator set, and joins intersect it with its predecessors' sets until convergence.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.blocks import Adjacency, encode
from knotwork.algorithms.components import split_by_component
from knotwork.operators.frames import get_column_type, union_all
from knotwork.operators.groups import skew_join
from knotwork.operators.projection import find_source_nodes, simple_edges
from knotwork.runtime import snapshot


def compute_dominators(edges: DataFrame) -> DataFrame:
    """Return ``id, reached, dominated, dominators, nearest`` for each node with an edge.

    A node is ``reached`` if it is a source node (no incoming edges) or is reachable from one.
    ``dominated`` counts the nodes it strictly dominates, and ``dominators`` counts its strict
    dominators. ``nearest`` is its immediate dominator, or null. Self-loops are ignored.
    """
    id_type = get_column_type(edges, "src")
    components = split_by_component(simple_edges(edges))
    schema = f"id {id_type}, reached BOOLEAN, dominated LONG, dominators LONG, nearest {id_type}"
    local_result = components.map_small(_compute_dominators_local, schema)
    return (
        local_result
        if components.large is None
        else local_result.unionByName(_compute_dominators_distributed(components.large))
    )


def _compute_dominators_distributed(arcs: DataFrame) -> DataFrame:
    dominator_sets = _compute_dominator_sets(arcs)
    depths = dominator_sets.selectExpr("id", "bigint(size(members) - 1) AS depth")
    pairs = dominator_sets.selectExpr("id", "explode(members) AS member").filter(
        "id != member"
    )
    pairs_with_depth = skew_join(pairs, depths.toDF("member", "level"), "member")
    frames = [
        arcs.selectExpr("dst AS id"),
        depths,
        pairs_with_depth,
        pairs.selectExpr("member id", "1 below"),
    ]
    return (
        union_all(frames)
        .groupBy("id")
        .agg(
            F.expr("count(depth) > 0 AS reached"),
            F.expr("count(below) AS dominated"),
            F.expr("count(member) AS dominators"),
            F.expr("max_by(member, level) AS nearest"),
        )
    )


def _compute_dominator_sets(arcs: DataFrame) -> DataFrame:
    """Return ``id, members``: each reachable node's dominator set, including the node itself."""
    state = snapshot(
        find_source_nodes(arcs).selectExpr(
            "id", "array(id) AS members", "true AS changed"
        )
    )
    num_changed = state.rows
    while num_changed:
        frontier = state.frame.filter("changed").selectExpr("id AS src", "members")
        messages = skew_join(arcs, frontier, "src").selectExpr(
            "dst AS id", "array_union(members, array(dst)) AS members"
        )
        recipients = messages.select("id").distinct()
        current_sets = state.frame.join(recipients, "id").selectExpr(
            "id", "members", "size(members) AS before"
        )
        all_sets = union_all([messages, current_sets])
        set_counts = all_sets.groupBy("id").agg(
            F.expr("count(*) AS count"), F.expr("max(before) before")
        )
        member_counts = (
            all_sets.selectExpr("id", "explode(members) AS member")
            .groupBy("id", "member")
            .count()
        )
        intersection = skew_join(member_counts, set_counts, ["id", "count"]).groupBy(
            "id", "before"
        )
        updated = intersection.agg(
            F.expr("collect_list(member) AS members")
        ).selectExpr("id", "members", "NOT size(members) <=> before AS changed")
        unchanged = state.frame.join(recipients, "id", "left_anti").withColumn(
            "changed", F.lit(False)
        )
        prev_state = state
        state = snapshot(updated.union(unchanged), changed=F.count_if("changed"))
        prev_state.release()
        num_changed = state.metrics["changed"]
    return state.frame.drop("changed")


def _compute_dominators_local(edges: pa.Table) -> pa.Table:
    ids, (src, dst) = encode(edges["src"], edges["dst"])
    # Add a virtual root with an edge to every source node.
    root, sources = len(ids), np.setdiff1d(src, dst)
    src = np.append(src, np.full(len(sources), root))
    dst = np.append(dst, sources)
    _, postorder, parent = Adjacency(root + 1, src, dst).depth_first([root])
    postorder_index = dict(zip(postorder, range(len(postorder))))
    predecessors = {node: [] for node in reversed(postorder[:-1])}
    for predecessor, node in zip(src.tolist(), dst.tolist()):
        if predecessor in postorder_index:
            predecessors[node].append(predecessor)

    def find_common_ancestor(a: int, b: int) -> int:
        while a != b:
            a, b = (
                (parent[a], b)
                if postorder_index[a] < postorder_index[b]
                else (a, parent[b])
            )
        return a

    prev_parent = None
    while parent != prev_parent:
        prev_parent = parent.copy()
        for node, node_predecessors in predecessors.items():
            parent[node] = reduce(find_common_ancestor, node_predecessors)

    depth = [0] * root + [-1]
    num_descendants = [0] * (root + 1)
    for node in predecessors:
        depth[node] = depth[parent[node]] + 1
    for node in postorder[:-1]:
        num_descendants[parent[node]] += num_descendants[node] + 1
    idom = np.array(parent[:root])
    return pa.table(
        {
            "id": ids,
            "reached": idom >= 0,
            "dominated": num_descendants[:root],
            "dominators": depth[:root],
            "nearest": ids.take(pa.array(idom, mask=(idom < 0) | (idom == root))),
        }
    )
