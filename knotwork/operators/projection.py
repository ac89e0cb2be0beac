"""Graph construction from tables and subgraph projection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.graph import Graph
from knotwork.operators.groups import skew_join
from knotwork.runtime import snapshot


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst``, preserving edge properties."""
    return edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def symmetrize_edges(edges: DataFrame, *, loops_once: bool = False) -> DataFrame:
    """Return each edge and its reverse in a single scan, without deduplicating.

    With ``loops_once``, self-loops are emitted only once, as in an undirected pattern match.
    """
    properties = [f"`{name}`" for name in edges.columns if name not in ("src", "dst")]
    directions_expr = "array(struct(src, dst), struct(dst AS src, src AS dst))"
    if loops_once:
        directions_expr = f"if(src = dst, array(struct(src, dst)), {directions_expr})"
    return edges.selectExpr(f"inline({directions_expr})", *properties)


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge so that ``src <= dst``."""
    return edges.withColumns(
        {"src": F.least("src", "dst"), "dst": F.greatest("src", "dst")}
    )


def simple_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct ``src, dst`` pairs, excluding self-loops."""
    return edges.filter("src != dst").select("src", "dst").distinct()


def weighted_pairs(edges: DataFrame, weight: str | None = None) -> DataFrame:
    """Aggregate parallel edges into ``src, dst, weight`` by counting them or summing ``weight``.

    Edges with a null, non-positive or non-finite weight are dropped.
    """
    if weight is None:
        return edges.groupBy("src", "dst").agg(F.expr("double(count(*)) AS weight"))
    valid_edges = edges.filter(f"`{weight}` > 0 AND `{weight}` < double('Infinity')")
    return valid_edges.groupBy("src", "dst").agg(
        F.expr(f"sum(double(`{weight}`)) AS weight")
    )


def endpoints(edges: DataFrame) -> DataFrame:
    """Return the distinct ``src`` and ``dst`` values as ``id``."""
    return edges.selectExpr("explode(array(src, dst)) AS id").distinct()


def find_source_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct ``id`` of each node with outgoing edges but no incoming edges."""
    target_ids = edges.selectExpr("dst AS id").distinct()
    return edges.selectExpr("src AS id").distinct().join(target_ids, "id", "left_anti")


def edges_among(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return edges with both endpoints in ``nodes``, which may contain duplicate ids."""
    for endpoint in ("src", "dst"):
        edges = skew_join(
            edges, nodes.selectExpr(f"id AS {endpoint}"), endpoint, "left_semi"
        )
    return edges


def exclude_incident_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return edges with neither endpoint in ``nodes``."""
    for endpoint in ("src", "dst"):
        edges = skew_join(
            edges, nodes.selectExpr(f"id AS {endpoint}"), endpoint, "left_anti"
        )
    return edges


def incident_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return edges with at least one endpoint in ``nodes``, without introducing duplicates."""
    flagged_edges = with_endpoint_flags(edges, nodes, nodes)
    return flagged_edges.filter("src_known OR dst_known").select(edges.columns)


def with_endpoint_flags(
    edges: DataFrame, sources: DataFrame, targets: DataFrame
) -> DataFrame:
    """Add ``src_known`` and ``dst_known``, true when the endpoint exists in its node table."""
    for endpoint, nodes in (("src", sources), ("dst", targets)):
        known_ids = (
            nodes.select("id")
            .distinct()
            .selectExpr(f"id AS {endpoint}", f"true AS {endpoint}_known")
        )
        edges = skew_join(edges, known_ids, endpoint, "left")
    return edges.fillna(False, ["src_known", "dst_known"])


def construct_graph(
    nodes: DataFrame, edges: DataFrame, *, stored: bool = False
) -> Graph:
    """Build a graph from all ``nodes``, including isolated ones, and drop dangling edges.

    Set ``stored`` when the edges are cheap to scan twice. Unknown endpoints are then computed
    first, which avoids shuffling the edges and their properties unless many endpoints are unknown.
    """
    if not stored:
        return Graph(nodes, edges_among(edges, nodes))
    unknown_ids = snapshot(
        skew_join(endpoints(edges), nodes.select("id"), "id", "left_anti")
    )
    return Graph(
        nodes,
        exclude_incident_edges(edges, unknown_ids.frame) if unknown_ids.rows else edges,
    )


def from_edges(edges: DataFrame) -> Graph:
    """Build a graph from ``edges`` and their endpoints. The result has no isolated nodes."""
    return Graph(endpoints(edges), edges)


def project_links(graph: Graph, label: str, *types: str) -> Graph:
    """Project all nodes with ``label`` and the ``types`` edges between them, with ``src < dst``."""
    nodes = graph.labelled(label).select("id", "labels")
    edges = graph.typed(*types).filter("src != dst").select("src", "dst", "type")
    return construct_graph(nodes, canonicalize_edges(edges))


def project_property(
    graph: Graph, name: str, *extra_columns: str, stored: bool = False
) -> Graph:
    """Return the subgraph induced by the nodes whose ``name`` property is not null.

    Nodes keep their id, labels, that property and ``extra_columns``. See :func:`construct_graph`
    for ``stored``.
    """
    nodes = graph.nodes.filter(F.col(name).isNotNull()).select(
        "id", "labels", name, *extra_columns
    )
    return construct_graph(nodes, graph.edges.select("src", "dst"), stored=stored)


def exclude_nodes(graph: Graph, excluded: DataFrame) -> Graph:
    """Remove the nodes whose ``id`` is in ``excluded``, along with their incident edges."""
    nodes = graph.nodes.join(excluded.select("id").distinct(), "id", "left_anti")
    return Graph(
        nodes, exclude_incident_edges(graph.edges, excluded.select("id").distinct())
    )
