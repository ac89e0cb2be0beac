"""Join-based reductions of a directed graph that preserve cycle membership."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.operators.groups import skew_join
from knotwork.operators.projection import edges_among
from knotwork.runtime import Snapshot, snapshot

# Stop trimming once a pass retains more than this fraction of edges, to keep the total cost linear.
_STALL_RATIO = 0.85


def trim_sources_and_sinks(edges: DataFrame) -> Snapshot:
    """Iteratively drop edges from nodes with in-degree 0 and to nodes with out-degree 0."""
    current = snapshot(edges)
    while True:
        remaining = current.frame
        for endpoint, opposite in (("src", "dst"), ("dst", "src")):
            remaining = skew_join(
                remaining,
                current.frame.selectExpr(f"{opposite} AS {endpoint}").distinct(),
                endpoint,
                "semi",
            )
        previous, current = current, snapshot(remaining)
        previous.release()
        if not 0 < current.rows <= _STALL_RATIO * previous.rows:
            return current


def contract_chains(edges: DataFrame) -> tuple[Snapshot, Snapshot]:
    """Contract every chain of nodes with in-degree and out-degree 1 into its last node.

    Returns ``id, root`` for the contracted nodes, and the remaining ``src, dst`` edges. A chain lies
    on a cycle if and only if its root does. A chain that is itself a cycle is removed entirely, and
    its root is included in the contracted nodes.
    """
    endpoints = edges.selectExpr("stack(2, src, true, dst, false) AS (id, leaves)")
    chain_flags = endpoints.groupBy("id").agg(
        F.expr("count(*) = 2 AND count_if(leaves) = 1 AS passing")
    )
    contracted = resolve_roots(
        edges_among(edges, chain_flags.filter("passing")).toDF("id", "parent")
    )
    remaining = skew_join(
        edges, contracted.frame.selectExpr("id AS src"), "src", "left_anti"
    )
    with_roots = skew_join(
        remaining, contracted.frame.selectExpr("id AS dst", "root"), "dst", "left"
    )
    return contracted, snapshot(
        with_roots.selectExpr("src", "coalesce(root, dst) AS dst")
    )


def resolve_roots(pointers: DataFrame) -> Snapshot:
    """Resolve the ``root`` of each ``id, parent`` row by pointer jumping. Ids must be distinct.

    A cycle resolves to its smallest id. Each iteration doubles the distance covered (Wyllie, "The
    Complexity of Parallel Computations", 1979), so a million hops take twenty iterations.
    """
    state = snapshot(
        pointers.selectExpr("id", "parent root", "id lowest", "true climbing")
    )
    num_unresolved = state.rows
    while num_unresolved:
        ancestors = state.frame.toDF("root", "next", "lowest_ahead", "onward")
        # Two consecutive segments have the same minimum id only if they wrap around a cycle.
        jumped = skew_join(
            state.frame.filter("climbing"), ancestors, "root", "left"
        ).selectExpr(
            "id",
            "if(lowest = lowest_ahead, lowest, coalesce(next, root)) AS root",
            "least(lowest, lowest_ahead) AS lowest",
            "(onward AND lowest != lowest_ahead) IS TRUE AS climbing",
        )
        updated = jumped.unionByName(state.frame.filter("NOT climbing"))
        previous = state
        state = snapshot(updated, climbing=F.count_if("climbing"))
        previous.release()
        num_unresolved = state.metrics["climbing"]
    return state
