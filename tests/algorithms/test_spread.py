"""Test label propagation over a long tail of iterations with few updates."""

from __future__ import annotations

from knotwork.algorithms.spread import propagate_min_label
from knotwork.runtime import TASK_EDGES
from tests.algorithms.graphs import make_path_edges
from tests.support import create_edges_df, frame, rows, settings


def test_cheaper_path_found_later_updates_earlier_labels(spark):
    """The star converges immediately. The path reaches node 18 long after the costly shortcut."""
    star = [(0, leaf, 1.0) for leaf in range(100, 400)]
    arcs = create_edges_df(
        spark, [*star, *make_path_edges(range(21)), (0, 18, 50.0), (5, 2, 0.0)]
    )
    seeds = frame(spark, [(0, 0.0)], "id BIGINT, label DOUBLE")
    with settings(spark, {TASK_EDGES: 10}):
        actual = rows(propagate_min_label(seeds, arcs, "label + weight"))
    assert actual == [(n, float(n)) for n in range(21)] + [
        (leaf, 1.0) for _, leaf, _ in star
    ]
