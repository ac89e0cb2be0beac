"""Downstream reach and betweenness centrality, computed by breadth-first search from every node.

Both results are exact, so the cost grows with the number of connected ordered pairs: low for flow
lines, high for a graph with a giant cycle. Small components are searched in parallel within tasks.
Large ones are searched with joins that write each hop's new pairs once. Origins are processed in
batches so that scratch space does not grow with the number of pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextvars import copy_context
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.blocks import Adjacency, Kernel, encode, map_group_slices
from knotwork.algorithms.components import ComponentSplit, split_by_component
from knotwork.operators.frames import get_column_type, union_all
from knotwork.operators.groups import skew_join
from knotwork.operators.projection import simple_edges
from knotwork.runtime import (
    Snapshot,
    materialize,
    snapshot,
    snapshot_scope,
    get_max_edges_per_task,
)

# A component with many nodes is replicated across tasks, each searching from this many origins.
_ORIGINS_PER_SLICE = 1_000
# Limit on (searches x arcs) that a task processes at once.
_ARCS_PER_SWEEP = 8_000_000
# Target number of pairs stored per join-based batch, as a multiple of the task budget.
_BUDGETS_PER_BATCH = 1_000
_BATCH_GROWTH = 16


def downstream_reach(edges: DataFrame) -> DataFrame:
    """Return ``id, direct, reached, max_hops`` for every node with an edge to another node.

    ``direct`` counts the other nodes one hop away, ``reached`` counts those at any distance, and
    ``max_hops`` is the maximum shortest-path distance.
    """
    components = split_by_component(simple_edges(edges))
    local_reach = _search_small_components(
        components, _compute_reach_local, "direct BIGINT, reached BIGINT, max_hops INT"
    )
    return union_all(
        [local_reach, *_search_large_components(components, _compute_reach_from_layers)]
    )


def betweenness(edges: DataFrame) -> DataFrame:
    """Return ``id, betweenness`` for the intermediate nodes of shortest directed paths.

    Every connected ordered pair splits a weight of 1 evenly among its paths with the fewest hops.
    Dependencies are accumulated backward, layer by layer (Brandes, "A Faster Algorithm for
    Betweenness Centrality", 2001). The result is not normalized.
    """
    components = split_by_component(simple_edges(edges))
    partial_scores = [
        _search_small_components(
            components, _compute_betweenness_local, "through DOUBLE"
        )
    ]
    partial_scores += _search_large_components(
        components, partial(_compute_betweenness_from_layers, components.large)
    )
    by_node = union_all(partial_scores).filter("through > 0").groupBy("id")
    return by_node.agg(F.expr("sum(through) AS betweenness"))


def _search_large_components(
    components: ComponentSplit, summarize: Callable[[list[DataFrame]], DataFrame]
) -> list[DataFrame]:
    """Apply ``summarize`` to the BFS layers of each batch of origins, then release the layers.

    The first batch is sized for the worst case, where every origin reaches every node. Each later
    batch is sized from the number of pairs that the previous one stored.
    """
    if (arcs := components.large) is None:
        return []
    spark = arcs.sparkSession
    num_arcs = arcs.count()
    outer_context = copy_context()
    pair_budget = _BUDGETS_PER_BATCH * get_max_edges_per_task(spark)
    unit_hash = F.xxhash64("src") / 2.0**64 + 0.5
    lower_bound = 0.0
    fraction = pair_budget / num_arcs**2
    summaries = []
    while lower_bound <= 1:
        fraction = max(fraction, 1 / num_arcs)
        with snapshot_scope(spark):
            if layers := _layers(
                arcs.filter(
                    (unit_hash >= lower_bound) & (unit_hash < lower_bound + fraction)
                ),
                arcs,
            ):
                summary = summarize([layer.frame for layer in layers])
                summaries.append(outer_context.run(materialize, summary))
        lower_bound += fraction
        fraction *= min(
            _BATCH_GROWTH, pair_budget / max(sum(layer.rows for layer in layers), 1)
        )
    return summaries


def _compute_reach_from_layers(layers: list[DataFrame]) -> DataFrame:
    pairs = union_all(
        layer.withColumn("hops", F.lit(hops)) for hops, layer in enumerate(layers, 1)
    )
    totals = pairs.groupBy("origin").agg(
        F.expr("count_if(hops = 1)"), F.count("*"), F.max("hops")
    )
    return totals.toDF("id", "direct", "reached", "max_hops")


def _compute_betweenness_from_layers(
    arcs: DataFrame, layers: list[DataFrame]
) -> DataFrame:
    dependencies = [layers[-1].selectExpr("*", "0D AS through")]
    for layer in reversed(layers[:-1]):
        contributions = dependencies[-1].selectExpr(
            "origin", "id AS dst", "(1 + through) / paths AS owed"
        )
        by_predecessor = skew_join(contributions, arcs, "dst").groupBy(
            "origin", F.col("src").alias("id")
        )
        accumulated = layer.join(
            by_predecessor.agg(F.expr("sum(owed) AS owed")), ["origin", "id"], "left"
        )
        dependencies.append(
            materialize(
                accumulated.withColumn("through", F.expr("paths * coalesce(owed, 0)"))
            )
        )
    return union_all(dependencies).groupBy("id").agg(F.expr("sum(through) AS through"))


def _layers(first_hops: DataFrame, arcs: DataFrame) -> list[Snapshot]:
    """Return the BFS layers at distances 1, 2, and so on.

    Each layer holds the ``origin, id`` pairs at that distance and their number of shortest ``paths``.
    """
    frontier = snapshot(
        first_hops.selectExpr("src AS origin", "dst AS id", "1D AS paths")
    )
    layers = []
    while frontier.rows:
        layers.append(frontier)
        expanded = skew_join(frontier.frame.withColumnRenamed("id", "src"), arcs, "src")
        by_pair = expanded.filter("dst != origin").groupBy(
            "origin", F.col("dst").alias("id")
        )
        candidates = snapshot(by_pair.agg(F.expr("sum(paths) AS paths")))
        # Semi-join with the candidates first, so earlier layers are scanned but need not be shuffled.
        previous_layers = union_all(layer.frame for layer in layers)
        visited = previous_layers.join(candidates.frame, ["origin", "id"], "left_semi")
        frontier = snapshot(
            candidates.frame.join(visited, ["origin", "id"], "left_anti")
        )
        candidates.release()
    return layers


def _search_small_components(
    components: ComponentSplit, kernel: Kernel, value_schema: str
) -> DataFrame:
    return map_group_slices(
        components.small,
        components.small.selectExpr("component", "src AS id").distinct(),
        ["component"],
        kernel,
        f"id {get_column_type(components.small, 'src')}, {value_schema}",
        slices=F.ceil(F.count("*") / _ORIGINS_PER_SLICE),
        by=["id"],
        tasks=components.tasks,
    )


def _iter_bfs_batches(
    arcs: Adjacency, origins: np.ndarray
) -> Iterator[tuple[int, list[tuple]]]:
    """Run BFS in batches, yielding the index of each batch's first origin and the batch's layers.

    A layer holds its flat indices (``search * size + node``) and its incoming arcs. Each arc is
    given by its tail's position in the previous layer and its head's position in this one.
    """
    batch_size = min(len(origins), max(1, _ARCS_PER_SWEEP // len(arcs.dst)))
    visited = np.zeros(batch_size * arcs.size, bool)
    for batch_start in range(0, len(origins), batch_size):
        batch = origins[batch_start : batch_start + batch_size]
        frontier, tails, heads, layers = (
            np.arange(len(batch)) * arcs.size + batch,
            None,
            None,
            [],
        )
        while len(frontier):
            visited[frontier] = True
            layers.append((frontier, tails, heads))
            nodes = frontier % arcs.size
            tails, arc_idx = arcs.leaving(nodes)
            neighbors = (frontier - nodes)[tails] + arcs.dst[arc_idx]
            tails = tails[~visited[neighbors]]
            frontier, heads = np.unique(
                neighbors[~visited[neighbors]], return_inverse=True
            )
        yield batch_start, layers
        visited[np.concatenate([layer[0] for layer in layers])] = False


def _compute_reach_local(edges: pa.Table, starts: pa.Table) -> pa.Table:
    ids, (src, dst, origins) = encode(edges["src"], edges["dst"], starts["id"])
    arcs = Adjacency(len(ids), src, dst)
    reached = np.full(len(origins), -1)
    max_hops = np.zeros(len(origins), np.int32)
    for batch_start, layers in _iter_bfs_batches(arcs, origins):
        for hops, (frontier, _, _) in enumerate(layers):
            np.add.at(reached, batch_start + frontier // arcs.size, 1)
            max_hops[batch_start + frontier // arcs.size] = hops
    counts = {
        "direct": np.diff(arcs.starts)[origins],
        "reached": reached,
        "max_hops": max_hops,
    }
    return pa.table({"id": starts["id"], **counts})


def _compute_betweenness_local(edges: pa.Table, starts: pa.Table) -> pa.Table:
    ids, (src, dst, origins) = encode(edges["src"], edges["dst"], starts["id"])
    centrality = np.zeros(len(ids))
    for _, layers in _iter_bfs_batches(Adjacency(len(ids), src, dst), origins):
        path_counts = [np.ones(len(layers[0][0]))]
        for _, tails, heads in layers[1:]:
            path_counts.append(np.bincount(heads, path_counts[-1][tails]))
        dependency = 0
        for hops in range(len(layers) - 2, 0, -1):
            (frontier, _, _), (_, tails, heads) = layers[hops : hops + 2]
            contributions = ((1 + dependency) / path_counts[hops + 1])[heads]
            dependency = path_counts[hops] * np.bincount(
                tails, contributions, len(frontier)
            )
            np.add.at(centrality, frontier % len(ids), dependency)
    return pa.table({"id": ids, "through": centrality}).filter(centrality > 0)
