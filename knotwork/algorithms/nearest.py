"""Find each node's nearest target with a single multi-source search from all targets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.blocks import Adjacency, encode
from knotwork.algorithms.components import split_by_component, with_component
from knotwork.algorithms.searches import (
    INITIAL_LABEL_EXPR,
    NEXT_HOP_LABEL_EXPR,
    trace_paths_distributed,
    relax,
    trace_paths_local,
)
from knotwork.algorithms.spread import propagate_min_label
from knotwork.operators.frames import get_column_type
from knotwork.operators.groups import skew_join
from knotwork.operators.projection import reverse_edges, simple_edges
from knotwork.runtime import snapshot


def find_nearest_target(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``id, hops, target`` for each target and every node that can reach one.

    ``targets`` must be distinct. Ties between equally near targets are broken by the smallest id.
    """
    seeds = targets.selectExpr("id", "struct(0 AS hops, id AS target) AS label")
    arcs = snapshot(_build_reverse_arcs(edges, targets))
    next_label_expr = "struct(label.hops + 1 AS hops, label.target AS target)"
    labels = propagate_min_label(seeds, arcs.frame, next_label_expr)
    arcs.release()
    return labels.select("id", "label.*")


def find_path_to_nearest(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``id, path`` for every non-target node that can reach a target.

    ``targets`` must be distinct. Among equally short paths to any target, the lexicographically
    smallest is chosen.
    """
    components = split_by_component(_build_reverse_arcs(edges, targets))
    target_flags = targets.selectExpr("id AS src", "true AS from_target")
    flagged_arcs = components.small.join(target_flags, "src", "left").fillna(
        False, ["from_target"]
    )
    id_type = get_column_type(edges, "src")
    local_paths = components.map_small(
        _find_paths_local, f"id {id_type}, path ARRAY<{id_type}>", flagged_arcs
    )
    if components.large is None:
        return local_paths
    seeds = components.in_large(
        with_component(targets.select("id"), components.labels, "id")
    )
    arcs = components.large.withColumn("weight", F.lit(1.0))
    labels = propagate_min_label(
        seeds.selectExpr("id", INITIAL_LABEL_EXPR), arcs, NEXT_HOP_LABEL_EXPR
    )
    sources = labels.filter("label.hops > 0").selectExpr("id AS source")
    return local_paths.unionByName(
        trace_paths_distributed(sources, labels, []).selectExpr("source AS id", "path")
    )


def _build_reverse_arcs(edges: DataFrame, targets: DataFrame) -> DataFrame:
    # A path ends at the first target it reaches, so a target's outgoing edges can be dropped.
    return reverse_edges(
        simple_edges(
            skew_join(edges, targets.selectExpr("id AS src"), "src", "left_anti")
        )
    )


def _find_paths_local(edges: pa.Table) -> pa.Table:
    ids, (src, dst) = encode(edges["src"], edges["dst"])
    targets = np.unique(src[edges["from_target"].to_numpy()])
    cost = np.full(len(ids), np.inf)
    cost[targets] = 0
    next_hop = relax(Adjacency(len(ids), src, dst), cost, targets)
    reached = np.flatnonzero(next_hop < len(ids))
    return pa.table(
        {"id": ids.take(reached), "path": trace_paths_local(ids, next_hop, reached)}
    )
