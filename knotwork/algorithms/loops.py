"""Find a minimal feedback edge set whose removal preserves reachability from source nodes.

Each strongly connected component (SCC) is searched depth first from an entry node. Removing the
back edges breaks every cycle, each back edge closes a cycle of its own, and the DFS tree keeps
every node reachable. Components are independent, so they are searched in parallel.

A component that exceeds the task budget is first reduced by joins. A node with a single predecessor
is contracted into it, since that edge can never be cut (Hecht and Ullman, "Flow Graph
Reducibility", 1972). When contraction stalls, one long path from the entry is used as the start of
the DFS, and the remaining nodes split into smaller components (Aggarwal and Anderson, "A Random NC
Algorithm for Depth First Search", 1988).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.blocks import Adjacency, encode, map_group_blocks
from knotwork.algorithms.searches import (
    INITIAL_LABEL_EXPR,
    NEXT_HOP_LABEL_EXPR,
    trace_paths_distributed,
)
from knotwork.algorithms.shrinking import resolve_roots
from knotwork.algorithms.spread import propagate_min_label
from knotwork.algorithms.strong_components import find_cycle_members
from knotwork.operators.frames import union_all
from knotwork.operators.groups import skew_join
from knotwork.operators.patterns import expand
from knotwork.operators.projection import find_source_nodes, simple_edges
from knotwork.runtime import (
    Snapshot,
    materialize,
    snapshot,
    compute_num_tasks,
    get_max_edges_per_task,
)

# Contraction is repeated as long as it leaves at most this fraction of the edges.
_STALL_RATIO = 0.9
_EDGE_COLUMNS = ["src", "dst"]


def find_feedback_edges(edges: DataFrame) -> DataFrame:
    """Return ``src, dst, component, is_cut`` for the distinct edges inside SCCs.

    Removing the cut edges makes the graph acyclic, and restoring any one of them creates a cycle.
    Nodes reachable from a source node (no incoming edges) remain reachable from at least one.
    Self-loops are ignored. The solution is not unique and depends on the graph and the task budget.
    """
    cycle_edges = _find_cycle_edges(simple_edges(edges))
    flagged = cycle_edges.frame.join(
        _cuts(cycle_edges).withColumn("cut", F.lit(True)), _EDGE_COLUMNS, "left"
    )
    return flagged.selectExpr(*_EDGE_COLUMNS, "component", "cut IS NOT NULL AS is_cut")


def _find_cycle_edges(edges: DataFrame) -> Snapshot:
    """Return the edges inside each SCC, with its ``component`` id and ``entry`` node."""
    arcs = materialize(edges)
    members = materialize(find_cycle_members(arcs, fragmented=True).drop("size"))
    labeled_edges = materialize(expand(members, arcs, members, "left"))
    # Condense each component to one node so reachability need not propagate around its cycles.
    condensed_edges = labeled_edges.filter(
        "(src_component = dst_component) IS NOT TRUE"
    ).selectExpr(
        "coalesce(src_component, src) AS src",
        "coalesce(dst_component, dst) AS dst",
        "dst_component AS component",
        "dst AS entry",
    )
    reachable = propagate_min_label(
        find_source_nodes(arcs).selectExpr("id", "0 AS label"), condensed_edges, "label"
    )
    entry_edges = skew_join(
        condensed_edges, reachable.selectExpr("id AS src"), "src", "left_semi"
    )
    entries = entry_edges.groupBy("component").agg(F.expr("min(entry) AS entry"))
    internal_edges = labeled_edges.filter("src_component = dst_component").select(
        *_EDGE_COLUMNS, "src_component"
    )
    with_entry = skew_join(
        internal_edges.toDF(*_EDGE_COLUMNS, "component"), entries, "component", "left"
    )
    return snapshot(with_entry.withColumn("entry", F.coalesce("entry", "component")))


def _cuts(cycle_edges: Snapshot) -> DataFrame:
    """Return the ``src, dst`` edges to cut, given SCC edges with an ``entry`` node."""
    spark = cycle_edges.frame.sparkSession
    max_edges = get_max_edges_per_task(spark)
    schema = cycle_edges.frame.select(_EDGE_COLUMNS).schema.toDDL()
    edge_counts = cycle_edges.frame.groupBy("component").count()
    oversized = snapshot(
        edge_counts.filter(f"count > {max_edges}"), edges=F.sum("count")
    )
    small_component_edges = skew_join(
        cycle_edges.frame, oversized.frame, "component", "left_anti"
    )
    num_tasks = compute_num_tasks(spark, cycle_edges.rows, max(max_edges, 1_000))
    local_cuts = map_group_blocks(
        small_component_edges, "component", _find_back_edges, schema, num_tasks
    )
    if not oversized.rows:
        return local_cuts

    contracted = _contract_cycle_edges(
        skew_join(cycle_edges.frame, oversized.frame, "component", "left_semi")
    )
    cross_edges = contracted.filter("root != dst").selectExpr(
        "root AS src", "dst", "component", "entry"
    )
    reduced = snapshot(cross_edges.distinct())
    original_count = oversized.metrics["edges"]
    reduced_cuts = (
        _cuts(reduced)
        if reduced.rows <= _STALL_RATIO * original_count
        else _find_cuts_along_path(reduced.frame)
    )
    expanded_cuts = skew_join(
        contracted, reduced_cuts.toDF("root", "dst"), ["root", "dst"], "left_semi"
    )
    return materialize(
        union_all([local_cuts, contracted.filter("root = dst"), expanded_cuts]).select(
            _EDGE_COLUMNS
        )
    )


def _contract_cycle_edges(cycle_edges: DataFrame) -> DataFrame:
    """Return the edges that may be cut, each with the ``root`` its source is contracted into."""
    sole_predecessor = F.expr("if(count(*) = 1, min(src), NULL) AS parent")
    parents = (
        cycle_edges.filter("dst != entry")
        .groupBy(F.col("dst").alias("id"))
        .agg(sole_predecessor)
    )
    roots = resolve_roots(parents.filter("parent IS NOT NULL")).frame
    candidate_edges = skew_join(
        cycle_edges, roots.selectExpr("id AS dst"), "dst", "left_anti"
    )
    with_root = skew_join(
        candidate_edges, roots.selectExpr("id AS src", "root"), "src", "left"
    )
    return materialize(with_root.withColumn("root", F.coalesce("root", "src")))


def _find_cuts_along_path(cycle_edges: DataFrame) -> DataFrame:
    """Compute ``_cuts`` with a DFS that starts along the path to the node farthest from the entry.

    On backtracking, every other node is discovered from the deepest path node that reaches it. All
    edges into the path can thus be classified at once, and cycles can remain only among nodes
    discovered from the same path node.
    """
    arcs = cycle_edges.selectExpr(*_EDGE_COLUMNS, "1D AS weight")
    entries = cycle_edges.selectExpr("component", "entry AS id").distinct()
    tree = propagate_min_label(
        entries.selectExpr("*", INITIAL_LABEL_EXPR),
        arcs,
        NEXT_HOP_LABEL_EXPR,
        ["component"],
    )
    farthest_nodes = tree.groupBy("component").agg(
        F.expr("max(struct(label.hops, id)).id AS source")
    )
    paths = trace_paths_distributed(farthest_nodes, tree, ["component"])
    path_nodes = materialize(paths.selectExpr("posexplode(path) AS (label, id)"))
    off_path_edges = materialize(
        skew_join(arcs, path_nodes.selectExpr("id AS dst"), "dst", "left_anti")
    )
    labels = propagate_min_label(path_nodes, off_path_edges, "label")
    back_edges = expand(labels, arcs, path_nodes).filter("src_label <= dst_label")
    remaining_edges = expand(labels, off_path_edges, labels).filter(
        "src_label = dst_label"
    )
    return back_edges.select(_EDGE_COLUMNS).unionByName(
        _cuts(_find_cycle_edges(remaining_edges.select(_EDGE_COLUMNS)))
    )


def _find_back_edges(edges: pa.Table) -> pa.Table:
    ids, (src, dst, entry) = encode(edges["src"], edges["dst"], edges["entry"])
    _, postorder, _ = Adjacency(len(ids), src, dst).depth_first(
        np.unique(entry).tolist()
    )
    postorder_index = np.argsort(postorder)
    return edges.select(_EDGE_COLUMNS).filter(
        postorder_index[dst] > postorder_index[src]
    )
