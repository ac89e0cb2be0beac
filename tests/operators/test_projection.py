"""Tests for building graphs from materialized tables."""

from __future__ import annotations

import pytest

from knotwork import Graph
from knotwork.operators.projection import construct_graph, project_property
from knotwork.runtime import materialize
from tests.support import create_edges_df, get_physical_plan, rows, settings

RING_EDGES = [(node, (node + 1) % 5000, float(node)) for node in range(5000)]
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "8k"}


@pytest.mark.parametrize(
    "strays", [[], [(1, -1, 1.0), (-2, 1, 1.0), (None, 1, 1.0), (1, None)]]
)
def test_construct_graph_drops_dangling_edges_without_shuffle(spark, strays):
    nodes = spark.range(6000).union(spark.range(10))
    edges = materialize(create_edges_df(spark, [*RING_EDGES, RING_EDGES[0], *strays]))
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        valid_edges = construct_graph(nodes, edges, stored=True).edges
        assert "Exchange hashpartitioning" not in get_physical_plan(valid_edges)
    assert rows(valid_edges) == [RING_EDGES[0], *RING_EDGES]


def test_project_property_does_not_shuffle_stored_edges(spark):
    nodes = spark.range(5000).selectExpr(
        "id", "array('Machine') labels", "nullif(id, 0) AS rank"
    )
    graph = Graph(nodes, materialize(create_edges_df(spark, RING_EDGES)))
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        projected_edges = project_property(graph, "rank", stored=True).edges
        assert "Exchange hashpartitioning" not in get_physical_plan(projected_edges)
    assert rows(projected_edges) == [edge[:2] for edge in RING_EDGES[1:-1]]
