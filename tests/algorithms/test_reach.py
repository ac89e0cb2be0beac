"""Test searches from every node of a component too large for a single task."""

from __future__ import annotations

from knotwork.algorithms import reach
from knotwork.runtime import TASK_EDGES
from tests.support import frame, rows, settings


def test_source_nodes_are_processed_in_batches(spark, monkeypatch):
    rows_per_batch = []
    original_layers = reach._layers

    def spy_layers(*args):
        layers = original_layers(*args)
        rows_per_batch.append(sum(layer.rows for layer in layers))
        return layers

    monkeypatch.setattr(reach, "_layers", spy_layers)
    spokes = range(1, 201)
    arcs = [(n, 0) for n in spokes] + [(0, -n) for n in spokes]
    edges = frame(spark, arcs, "src BIGINT, dst BIGINT")
    with settings(spark, {TASK_EDGES: 25}):
        actual = rows(reach.downstream_reach(edges))
        assert sum(rows_per_batch) == 200 * 202 > max(rows_per_batch)
        assert actual == [(0, 200, 200, 1)] + [(n, 1, 201, 2) for n in spokes]
        assert rows(reach.betweenness(edges)) == [(0, 200 * 200)]
