"""Job that runs an algorithm on a saved graph and writes the result as a node property."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.components import weak_components, with_component
from knotwork.algorithms.fastrp import fastrp
from knotwork.algorithms.louvain import louvain
from knotwork.algorithms.pagerank import pagerank
from knotwork.algorithms.strong_components import strong_components
from knotwork.graph import Graph
from knotwork.operators.projection import construct_graph
from knotwork.runtime import snapshot, snapshot_scope
from knotwork.sources.store import NODES_TABLE, ChangeSet, Store


def _detect_communities(graph: Graph, **settings: Any) -> DataFrame:
    """Run Louvain community detection, assigning each isolated node to its own community."""
    assignments = louvain(graph.edges, **settings).toDF("id", "component")
    return with_component(graph.nodes, assignments, "id")


# Each algorithm takes a graph and keyword settings, and returns all nodes with one result column.
ALGORITHMS = {
    "weak-components": weak_components,
    "strong-components": strong_components,
    "pagerank": pagerank,
    "embeddings": fastrp,
    "communities": _detect_communities,
}


def run_algorithm(
    store: Store,
    name: str,
    algorithm: str,
    write_property: str,
    *,
    labels: Sequence[str] = (),
    types: Sequence[str] = (),
    settings: Mapping[str, Any] | None = None,
) -> int:
    """Run an algorithm on a saved graph and write the result to a node property.

    The algorithm runs on the nodes with any of ``labels`` and the edges of any of ``types`` between
    them; an empty filter selects everything. ``settings`` are passed as keyword arguments, e.g.
    ``{"damping": 0.9, "weight": "amount"}``. Every selected node gets a value, even if isolated,
    and all other nodes get null. Existing values of the property are overwritten; other node data
    is preserved. Only the node table is written, in one atomic commit, so the call is safe to
    interrupt and retry.

    Returns the number of nodes that received a value.
    """
    if algorithm not in ALGORITHMS:
        raise ValueError(f"{algorithm!r} is none of {', '.join(ALGORITHMS)}")
    if not write_property.isidentifier() or write_property.lower() in ("id", "labels"):
        raise ValueError(f"{write_property!r} cannot name a property")
    graph = store.load_graph(name)
    for filter_values, column, df in (
        (labels, "labels", graph.nodes),
        (types, "type", graph.edges),
    ):
        if filter_values and column not in df.columns:
            raise ValueError(
                f"The graph {name!r} has no column {column!r} to choose by"
            )

    label_filter = (
        F.arrays_overlap("labels", F.lit(list(labels))) if labels else F.lit(True)
    )
    with snapshot_scope(store.spark):
        nodes = snapshot(graph.nodes.filter(label_filter).select("id").distinct())
        subgraph = construct_graph(
            nodes.frame, graph.typed(*types) if types else graph.edges, stored=True
        )
        results = ALGORITHMS[algorithm](subgraph, **(settings or {})).toDF(
            "id", write_property
        )
        store.commit(
            name, ChangeSet(replace={NODES_TABLE: graph.with_results(results).nodes})
        )
    store.prune(name)
    return nodes.rows
