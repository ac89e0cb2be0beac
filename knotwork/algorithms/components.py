"""Compute weakly connected components and split a graph by component.

Components are found by iterative pruning (based on Lulli et al., "Fast Connected Components
Computation in Large Graphs by Vertex Pruning", 2017). Each task reduces its edges to a forest. A
node that appears in several tasks' trees links their roots, and only those links pass to the next
level. When no links remain, labels are propagated back down through the levels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.blocks import (
    Kernel,
    encode,
    local_component_labels,
    map_blocks,
    map_group_blocks,
)
from knotwork.graph import Graph
from knotwork.operators.frames import get_column_type
from knotwork.operators.groups import skew_join, relabel_by_min_id
from knotwork.runtime import (
    Snapshot,
    coalesce_for_write,
    materialize,
    snapshot,
    compute_num_tasks,
    get_max_edges_per_task,
)

# Rooting trees at their smallest id avoids relabelling, but a path with ascending ids would shrink
# by only one node per level. Later levels pick roots by hash, which prunes a fraction of any graph.
_LEVELS_BY_ID = 2


def weak_components(graph: Graph) -> DataFrame:
    """Return the nodes with ``component``, the smallest id in their weakly connected component."""
    return with_component(graph.nodes, component_labels(graph.edges), "id")


def with_component(df: DataFrame, labels: DataFrame, node_col: str) -> DataFrame:
    """Add the ``component`` of ``node_col``, defaulting to the node's own id if it has no label."""
    labelled = skew_join(df, labels.withColumnRenamed("id", node_col), node_col, "left")
    return labelled.withColumn("component", F.coalesce("component", node_col))


def component_labels(edges: DataFrame) -> DataFrame:
    """Return ``id, component`` for each node with an edge, using the component's smallest id."""
    return _compute_labels(edges.select("src", "dst"), level=0)


def _compute_labels(edges: DataFrame, level: int) -> DataFrame:
    def rank_expr(node_col: str) -> str:
        return "0L" if level < _LEVELS_BY_ID else f"xxhash64({node_col}, {level})"

    id_type = get_column_type(edges, "src")
    ranked = edges.selectExpr(
        "*",
        *(f"{rank_expr(endpoint)} AS {endpoint}_rank" for endpoint in ("src", "dst")),
    )
    local_roots = map_blocks(
        ranked,
        _find_local_roots,
        f"id {id_type}, root {id_type}",
        get_max_edges_per_task(edges.sparkSession),
    )
    # The collected set stays small: a node has at most one root per block, regardless of degree.
    roots_agg = F.expr(
        f"sort_array(collect_set(struct({rank_expr('root')}, root))).root AS roots"
    )
    node_roots = snapshot(
        coalesce_for_write(local_roots.groupBy("id").agg(roots_agg)),
        ties=F.sum(F.size("roots") - 1),
    )
    leaders = node_roots.frame.selectExpr("id", "roots[0] AS leader")
    if not node_roots.metrics["ties"]:
        return leaders.withColumnRenamed("leader", "component")

    root_edges = node_roots.frame.selectExpr(
        "explode(slice(roots, 2, size(roots))) AS src", "roots[0] AS dst"
    )
    root_labels = _compute_labels(root_edges.distinct(), level + 1)
    if level + 1 == _LEVELS_BY_ID:
        root_labels = relabel_by_min_id(root_labels, "component")
    labels = with_component(leaders, root_labels, "leader").drop("leader")
    # Propagating labels back down is a single chain of joins, so only materialize the final result.
    return labels if level else materialize(coalesce_for_write(labels))


def _find_local_roots(edges: pa.Table) -> pa.Table:
    """Map each node to its root: the connected node in this block with the lowest (rank, id)."""
    ids, (src, dst) = encode(edges["src"], edges["dst"])
    rank = np.empty(len(ids), np.int64)
    rank[src], rank[dst] = edges["src_rank"].to_numpy(), edges["dst_rank"].to_numpy()
    order = np.argsort(rank, kind="stable")
    position = np.argsort(order)
    root = order[
        local_component_labels(len(ids), position[src], position[dst])[position]
    ]
    return pa.table({"id": ids, "root": ids.take(root)})


@dataclass(frozen=True)
class ComponentSplit:
    """A graph's edges, tagged with their ``component`` and split by component size.

    Paths, cycles and communities never span weak components. Components within the task budget
    (``small``) are therefore distributed across the cluster and solved in parallel in one stage.
    Only the rest (``large``, None if there are none) need a join per iteration.
    """

    labels: DataFrame
    small: DataFrame
    large: DataFrame | None
    tasks: int

    def in_large(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to rows whose ``component`` is large."""
        return skew_join(
            df, self.large.select("component").distinct(), "component", "left_semi"
        )

    def map_small(
        self, kernel: Kernel, schema: str, edges: DataFrame | None = None
    ) -> DataFrame:
        """Apply ``kernel`` to blocks of complete small components.

        Pass ``edges`` to override ``small`` when the kernel needs additional columns.
        """
        edges = self.small if edges is None else edges
        return map_group_blocks(edges, "component", kernel, schema, self.tasks)


def split_by_component(edges: DataFrame | Snapshot) -> ComponentSplit:
    """Find the weak components of ``edges`` and split them by whether they fit the task budget.

    If ``edges`` is a snapshot, this function takes ownership of it and may release it.
    """
    edge_snapshot = edges if isinstance(edges, Snapshot) else snapshot(edges)
    spark = edge_snapshot.frame.sparkSession
    max_edges = get_max_edges_per_task(spark)
    labels = component_labels(edge_snapshot.frame)
    small = with_component(edge_snapshot.frame, labels, "src")
    large = None
    num_small_edges = edge_snapshot.rows
    if edge_snapshot.rows > max_edges:
        labelled_edges = materialize(small)
        edge_snapshot.release()
        sizes = labelled_edges.groupBy("component").count()
        oversized = snapshot(sizes.filter(f"count > {max_edges}"), edges=F.sum("count"))
        small = skew_join(labelled_edges, oversized.frame, "component", "left_anti")
        if oversized.rows:
            large = materialize(
                skew_join(labelled_edges, oversized.frame, "component", "left_semi")
            )
            num_small_edges -= oversized.metrics["edges"]
    return ComponentSplit(
        labels, small, large, compute_num_tasks(spark, num_small_edges, max_edges)
    )
