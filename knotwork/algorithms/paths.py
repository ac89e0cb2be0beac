"""Batch shortest-path routing for a table of trips.

Ties on cost are broken by fewest hops, then by the lexicographically smallest path. Components that
fit in the task budget are searched locally, in parallel. Larger ones are partitioned into cells and
searched between border nodes (see ``cell_search``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.blocks import Adjacency, encode, map_group_slices
from knotwork.algorithms.cell_search import compute_border_labels, map_cells
from knotwork.algorithms.cells import partition_into_cells
from knotwork.algorithms.components import split_by_component, with_component
from knotwork.algorithms.searches import (
    ARCS_PER_SWEEP,
    SEARCH_KEYS,
    SEARCHES_PER_SLICE,
    follow_pointers,
    relax,
    trace_paths_local,
)
from knotwork.operators.frames import get_column_type
from knotwork.operators.groups import skew_join
from knotwork.operators.projection import reverse_edges
from knotwork.runtime import (
    materialize,
    snapshot,
    compute_num_tasks,
    get_max_edges_per_task,
)

_TRIPS_PER_TASK = 10_000


class Router:
    """A directed graph, preprocessed once and reused across routing requests.

    A hop costs the minimum ``weight`` among its parallel edges, or 1 if no weight is given. Edges
    with a null, negative or non-finite weight are ignored.
    """

    def __init__(self, edges: DataFrame, weight: str | None = None) -> None:
        cost_expr = f"double(`{weight}`)" if weight else "1D"
        valid_edges = edges.filter(
            f"src != dst AND {cost_expr} >= 0 AND {cost_expr} < double('Infinity')"
        )
        min_cost_edges = valid_edges.groupBy("src", "dst").agg(
            F.expr(f"min({cost_expr}) AS weight")
        )
        self._backward = split_by_component(reverse_edges(min_cost_edges))
        large_arcs = self._backward.large
        id_type = get_column_type(edges, "src")
        self._cells = (
            None
            if large_arcs is None
            else partition_into_cells(large_arcs.drop("component"))
        )
        trip_schema = f"source {id_type}, target {id_type}, shunned {id_type}"
        self._routed = f"{trip_schema}, cost DOUBLE, path ARRAY<{id_type}>"

    def route(self, trips: DataFrame, avoid: str | None = None) -> DataFrame:
        """Add ``cost`` and ``path`` to rows with a ``source`` and a ``target``; null if no route.

        The path includes both endpoints. A trip whose source equals its target has a single-node
        path at cost 0. ``avoid`` names a column holding a node to exclude for that row only. Trips
        to the same target share a search, and duplicate trips are solved once. ``trips`` is read
        twice.
        """
        avoid_col = f"`{avoid}`" if avoid else "NULL"
        # A route never passes through its own target, so the target is the "avoid nothing" sentinel.
        avoid_expr = f"if({avoid_col} IN (source, target), NULL, coalesce({avoid_col}, target)) AS shunned"
        requests = trips.selectExpr("*", avoid_expr)
        keys = ["source", "target", "shunned"]
        unique_trips = (
            requests.filter("source != target AND shunned IS NOT NULL")
            .select(keys)
            .distinct()
        )
        candidate_trips = snapshot(self._within_one_component(unique_trips))

        routes = self._route_small(candidate_trips.frame, candidate_trips.rows)
        if self._cells:
            large_component_trips = materialize(
                self._backward.in_large(candidate_trips.frame).select(keys)
            )
            routes = routes.unionByName(self._route_large(large_component_trips))
        is_self_trip = "source = target AND shunned IS NOT NULL"
        result_columns = {
            "cost": F.expr(f"if({is_self_trip}, 0D, cost)"),
            "path": F.expr(f"if({is_self_trip}, array(source), path)"),
        }
        return (
            skew_join(requests, routes, keys, "left")
            .withColumns(result_columns)
            .drop("shunned")
        )

    def _within_one_component(self, trips: DataFrame) -> DataFrame:
        labels = self._backward.labels
        labeled_trips = with_component(trips, labels, "source").withColumnRenamed(
            "component", "start"
        )
        return (
            with_component(labeled_trips, labels, "target")
            .filter("start = component")
            .drop("start")
        )

    def _route_small(self, trips: DataFrame, trip_count: int) -> DataFrame:
        spark = trips.sparkSession
        # Trips that share a search have distinct sources, so their count is bounded by the node count.
        search_slices = (
            F.approx_count_distinct(F.xxhash64(*SEARCH_KEYS)) / SEARCHES_PER_SLICE
        )
        return map_group_slices(
            self._backward.small,
            trips,
            ["component"],
            _route_local,
            self._routed,
            slices=F.ceil(
                F.greatest(search_slices, F.count("*") / get_max_edges_per_task(spark))
            ),
            by=SEARCH_KEYS,
            tasks=max(
                compute_num_tasks(spark, trip_count, _TRIPS_PER_TASK),
                self._backward.tasks,
            ),
        )

    def _route_large(self, trips: DataFrame) -> DataFrame:
        """Find the border nodes on each route, then fill in the intra-cell legs between them."""
        labels = compute_border_labels(self._cells, trips).frame.filter("hops > 0")
        costs = labels.selectExpr(*SEARCH_KEYS, "id AS source", "cost")
        reachable_trips = trips.join(costs, [*SEARCH_KEYS, "source"])
        pointers = labels.selectExpr(
            *SEARCH_KEYS, "id", "gate AS via", "gate = target AS arrives"
        )
        border_paths = follow_pointers(reachable_trips, pointers, SEARCH_KEYS)
        waypoints = border_paths.selectExpr(
            *reachable_trips.columns, "posexplode(path) AS (leg, id)"
        )
        next_waypoints = labels.select(*SEARCH_KEYS, "id", "gate", "across")
        legs = materialize(skew_join(waypoints, next_waypoints, [*SEARCH_KEYS, "id"]))

        leg_requests = legs.selectExpr(
            "id source", "gate target", "shunned", "across cell"
        ).distinct()
        cell_routes = map_cells(self._cells, leg_requests, _route_local, self._routed)
        leg_paths = cell_routes.selectExpr(
            "source id", "target gate", "shunned", "path"
        )
        steps_expr = "sort_array(collect_list(struct(leg, slice(path, 2, size(path)) AS steps))).steps"
        full_path = F.expr(f"array_prepend(flatten({steps_expr}), source) AS path")
        return (
            skew_join(legs, leg_paths, ["id", "gate", "shunned"])
            .groupBy(reachable_trips.columns)
            .agg(full_path)
        )


def _route_local(edges: pa.Table, trips: pa.Table) -> pa.Table:
    trips = trips.select(["source", "target", "shunned"])
    ids, (src, dst, source, target, avoided) = encode(
        edges["src"], edges["dst"], *trips.columns
    )
    num_nodes = len(ids)
    arcs = Adjacency(num_nodes, src, dst, edges["weight"].to_numpy())
    searches, search_idx = np.unique(target * num_nodes + avoided, return_inverse=True)
    batch_size = max(1, ARCS_PER_SWEEP // max(num_nodes, len(src)))
    results = []
    for batch_start in range(0, len(searches), batch_size):
        targets, blocked = np.divmod(
            searches[batch_start : batch_start + batch_size], num_nodes
        )
        offsets = np.arange(len(targets)) * num_nodes
        cost = np.full(len(targets) * num_nodes, np.inf)
        cost[offsets + blocked] = -np.inf
        cost[offsets + targets] = 0
        rows = np.flatnonzero(
            (search_idx >= batch_start) & (search_idx < batch_start + batch_size)
        )
        source_idx = (search_idx[rows] - batch_start) * num_nodes + source[rows]
        next_hop = relax(arcs, cost, offsets + targets, goals=source_idx)
        reached = np.isfinite(cost[source_idx])
        routes = trips.take(rows[reached]).append_column(
            "cost", pa.array(cost[source_idx[reached]])
        )
        results.append(
            routes.append_column(
                "path", trace_paths_local(ids, next_hop, source_idx[reached])
            )
        )
    return pa.concat_tables(results)
