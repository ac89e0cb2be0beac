"""Block-centric shortest paths that cross one cell per step and store labels only at cell borders.

Based on Yan et al., "Blogel: A Block-Centric Framework for Distributed Computation on Real-World
Graphs", 2014. Each task receives a cell (see ``cells``) and its labels for a batch of searches. It
computes all distances within the cell, emits those at the destinations of exit arcs, and discards
the rest. A cell is revisited only by searches that found a shorter path into it. A search therefore
takes one step per cell its routes cross, and no table stores (search, interior node) pairs.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.blocks import Adjacency, encode, map_group_slices, find_roots
from knotwork.algorithms.cells import CellPartitioning
from knotwork.algorithms.searches import (
    ARCS_PER_SWEEP,
    SEARCH_KEYS,
    SEARCHES_PER_SLICE,
    relax,
)
from knotwork.operators.frames import get_column_type, union_all
from knotwork.operators.groups import skew_join
from knotwork.runtime import Snapshot, snapshot

log = logging.getLogger(__name__)


def compute_border_labels(cells: CellPartitioning, trips: DataFrame) -> Snapshot:
    """Compute each search's ``cost`` at its source nodes and at cell borders.

    ``trips`` has columns ``source, target, shunned``, and arcs point away from the target. From
    each ``id``, the shortest path runs through cell ``across`` to ``gate``, the next labelled node.
    A search is pruned at the cost of its farthest source. Unreachable sources have infinite cost.
    """
    id_type = get_column_type(trips, "target")
    label_fields = f"id {id_type}, cost DOUBLE, hops DOUBLE, via {id_type}, gate {id_type}, across LONG"
    schema = f"target {id_type}, shunned {id_type}, {label_fields}, entering BOOLEAN"
    endpoints_expr = "stack(2, target, 0D, false, source, double('Infinity'), true) AS (id, cost, sought)"
    init_exprs = (
        "0D AS hops",
        "id AS via",
        "id AS gate",
        "0L AS across",
        "NOT sought AS entering",
    )
    labels = snapshot(
        trips.selectExpr(*SEARCH_KEYS, endpoints_expr)
        .distinct()
        .selectExpr("*", *init_exprs)
    )
    for step in count():
        active_labels = snapshot(_filter_to_active_cells(labels.frame, cells))
        if not active_labels.rows:
            active_labels.release()
            log.info("The searches took %d steps and hold %d labels", step, labels.rows)
            return labels
        candidates = map_cells(cells, active_labels.frame, _relax_cell, schema)
        previous_labels = labels
        labels = snapshot(_select_best_labels(labels.frame, candidates))
        previous_labels.release()
        active_labels.release()


def map_cells(
    cells: CellPartitioning,
    work: DataFrame,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to the arcs and ``work`` rows of each ``cell``, in batches of searches."""
    num_slices = F.ceil(
        F.approx_count_distinct(F.xxhash64(*SEARCH_KEYS)) / SEARCHES_PER_SLICE
    )
    slice_options = {"slices": num_slices, "by": SEARCH_KEYS, "tasks": cells.tasks}
    return map_group_slices(cells.arcs, work, ["cell"], kernel, schema, **slice_options)


def _filter_to_active_cells(labels: DataFrame, cells: CellPartitioning) -> DataFrame:
    """Return each search's labels in the cells it has just entered within its cost bound."""
    cost_bounds = (
        labels.filter("sought")
        .groupBy(SEARCH_KEYS)
        .agg(F.expr("max(cost) AS farthest"))
    )
    cell_labels = skew_join(labels, cells.homes, "id")
    entry_costs = (
        cell_labels.filter("entering")
        .groupBy(*SEARCH_KEYS, "cell")
        .agg(F.expr("min(cost) AS cheapest"))
    )
    active_cells = skew_join(entry_costs, cost_bounds, SEARCH_KEYS).filter(
        "cheapest <= farthest"
    )
    active_labels = skew_join(cell_labels, active_cells, [*SEARCH_KEYS, "cell"])
    return active_labels.select(*SEARCH_KEYS, "cell", "id", "cost", "hops", "farthest")


def _select_best_labels(labels: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep each node's best label. Ties go to the newer, as tie-breaks en route may have changed."""
    existing = labels.drop("entering").selectExpr(
        "*", "false AS entering", "true AS old"
    )
    min_length_expr = "min(struct(cost, hops))"
    return (
        union_all(
            [existing, candidates.selectExpr("*", "false AS sought", "false AS old")]
        )
        .groupBy(*SEARCH_KEYS, "id")
        .agg(
            F.expr("min(struct(cost, hops, via, old, gate, across)) AS best"),
            F.expr("bool_or(sought) AS sought"),
            F.expr(
                f"NOT {min_length_expr} <=> {min_length_expr} FILTER (WHERE NOT entering) AS entering"
            ),
        )
        .select(*SEARCH_KEYS, "id", "best.*", "sought", "entering")
        .drop("old")
    )


def _relax_cell(edges: pa.Table, labels: pa.Table) -> pa.Table:
    """Relax a cell's arcs and return candidates for exit destinations and its labelled nodes."""
    id_columns = (
        edges["src"],
        edges["dst"],
        labels["id"],
        labels["target"],
        labels["shunned"],
    )
    ids, (src, dst, node, target, shunned) = encode(*id_columns)
    num_nodes = len(ids)
    # NumPy orders complex numbers lexicographically, so hops in the imaginary part break cost ties.
    adjacency = Adjacency(num_nodes, src, dst, edges["weight"].to_numpy() + 1j)
    label_costs = labels["cost"].to_numpy() + 1j * labels["hops"].to_numpy()
    is_external = np.zeros(num_nodes, bool)
    is_external[dst[edges["exits"].to_numpy()]] = True
    searches, first_rows, search_idx = np.unique(
        target * num_nodes + shunned, True, True
    )
    cost_bounds = labels["farthest"].to_numpy()[first_rows]
    batch_size = max(1, ARCS_PER_SWEEP // (4 * max(num_nodes, len(src))))
    candidates = []
    for start in range(0, len(searches), batch_size):
        targets, excluded = np.divmod(searches[start : start + batch_size], num_nodes)
        rows = np.flatnonzero((search_idx >= start) & (search_idx < start + batch_size))
        label_pos = (search_idx[rows] - start) * num_nodes + node[rows]
        cost = np.full(len(targets) * num_nodes, np.inf, complex)
        cost[np.arange(len(targets)) * num_nodes + excluded] = -np.inf
        cost[label_pos] = label_costs[rows]
        via = _relax_until_stable(
            adjacency, cost, label_pos[np.isfinite(label_costs[rows])]
        )

        positions = np.arange(len(cost))
        search, node_idx = np.divmod(positions, num_nodes)
        next_pos = np.where(via < num_nodes, search * num_nodes + via, positions)
        gate_parent = next_pos.copy()
        emit_mask = is_external[node_idx]
        gate_parent[label_pos], emit_mask[label_pos] = label_pos, True
        emit_pos = np.flatnonzero(
            emit_mask & (via < num_nodes) & (cost.real <= cost_bounds[start + search])
        )
        output_columns = {
            "target": ids.take(targets[search[emit_pos]]),
            "shunned": ids.take(excluded[search[emit_pos]]),
            "id": ids.take(node_idx[emit_pos]),
            "cost": cost.real[emit_pos],
            "hops": cost.imag[emit_pos],
            "via": ids.take(via[emit_pos]),
            "gate": ids.take(find_roots(gate_parent)[next_pos[emit_pos]] % num_nodes),
            "across": pa.repeat(edges["cell"][0], len(emit_pos)),
            "entering": is_external[node_idx[emit_pos]],
        }
        candidates.append(pa.table(output_columns))
    return pa.concat_tables(candidates)


def _relax_until_stable(
    adjacency: Adjacency, cost: np.ndarray, start_pos: np.ndarray
) -> np.ndarray:
    """Run ``relax``, then break ties by smallest predecessor.

    The start nodes have different hop counts, so tied candidates can arrive in different steps.
    """
    via = relax(adjacency, cost, start_pos)
    min_via = np.full(len(cost), adjacency.size)
    reached = np.flatnonzero(np.isfinite(cost))
    node = reached % adjacency.size
    src_idx, arc_idx = adjacency.leaving(node)
    dst_pos = (reached - node)[src_idx] + adjacency.dst[arc_idx]
    is_tight = cost[reached][src_idx] + adjacency.weight[arc_idx] == cost[dst_pos]
    np.minimum.at(min_via, dst_pos[is_tight], node[src_idx[is_tight]])
    return np.where(min_via < adjacency.size, min_via, via)
