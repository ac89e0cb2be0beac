"""Join-based label propagation.

Most labels converge in a few dense iterations, followed by a long tail in which few nodes change.
A dense iteration rewrites all labels. A sparse iteration only scans them and writes its updates
as a separate delta (compare Shun and Blelloch, "Ligra", 2013). Its small tables are broadcast
based on their actual size, so it shuffles neither the edges nor the labels.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.operators.frames import union_all
from knotwork.runtime import Snapshot, materialize, snapshot, get_max_edges_per_task

_SPARSE_UPDATE_RATIO = 0.02
_MAX_CONSECUTIVE_SPARSE_STEPS = 16
_MIN_LABEL_EXPR = "min(label) AS label"


def propagate_min_label(
    seeds: DataFrame,
    edges: DataFrame,
    message_expr: str,
    keys: Sequence[str] = (),
    prune: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the minimum ``label`` that reaches each ``id``, separately for each value of ``keys``.

    ``seeds`` has ``keys``, ``id`` and ``label``. In each iteration, nodes whose label just improved
    send a message along their outgoing edges. ``message_expr`` is the SQL expression for that
    message, over ``label`` and the edge columns. ``prune(messages, labels)`` may drop messages that
    cannot affect the result; the labels it receives may include stale ones. There is no iteration
    limit: a message is never smaller than the label it was derived from, so the loop terminates.

    Messages to a hub are combined map-side, and adaptive query execution splits a hub's outgoing
    edges.
    """
    node_keys = [*keys, "id"]
    max_edges_per_task = get_max_edges_per_task(seeds.sparkSession)
    snapshots = [snapshot(seeds.select(*node_keys, "label"))]
    labels = frontier = snapshots[0].frame
    frontier_size = snapshots[0].rows
    while frontier_size:
        frontier_edges = edges.join(frontier.withColumnRenamed("id", "src"), "src")
        messages = frontier_edges.selectExpr(
            *keys, "dst AS id", f"{message_expr} AS label"
        )
        if prune:
            messages = prune(messages, labels)
        is_sparse = snapshots[0].rows > max(
            max_edges_per_task, frontier_size / _SPARSE_UPDATE_RATIO
        )
        if is_sparse and len(snapshots) <= _MAX_CONSECUTIVE_SPARSE_STEPS:
            snapshots.append(_find_improved_labels(labels, messages, node_keys))
            frontier = snapshots[-1].frame
            frontier_size = snapshots[-1].rows
        else:
            stale_snapshots, snapshots = snapshots, [
                _merge_labels(labels, messages, node_keys)
            ]
            frontier = snapshots[0].frame.filter("improved")
            frontier_size = snapshots[0].metrics["improved"]
            for snap in stale_snapshots:
                snap.release()
        labels = union_all(snap.frame.drop("improved") for snap in snapshots)
    return (
        labels
        if len(snapshots) == 1
        else materialize(labels.groupBy(node_keys).agg(F.expr(_MIN_LABEL_EXPR)))
    )


def _merge_labels(
    labels: DataFrame, messages: DataFrame, node_keys: list[str]
) -> Snapshot:
    """Return each node's minimum label, flagged as ``improved`` if a message lowered it."""
    combined = labels.selectExpr("*", "label AS held").unionByName(
        messages, allowMissingColumns=True
    )
    improved = F.expr("NOT min(label) <=> min(held) AS improved")
    min_labels = combined.groupBy(node_keys).agg(F.expr(_MIN_LABEL_EXPR), improved)
    return snapshot(min_labels, improved=F.count_if("improved"))


def _find_improved_labels(
    labels: DataFrame, messages: DataFrame, node_keys: list[str]
) -> Snapshot:
    """Return each node's minimum message, if it is smaller than all of the node's previous labels."""
    min_messages = snapshot(messages.groupBy(node_keys).agg(F.expr(_MIN_LABEL_EXPR)))
    joined = labels.withColumnRenamed("label", "held").join(
        min_messages.frame, node_keys
    )
    updates = snapshot(
        min_messages.frame.join(joined.filter("held <= label"), node_keys, "left_anti")
    )
    min_messages.release()
    return updates
