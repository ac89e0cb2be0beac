"""Routing for trips requested by station name, and the impact of station closures on routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.paths import Router
from knotwork.graph import Graph
from knotwork.operators.frames import union_all
from knotwork.operators.groups import skew_join
from knotwork.operators.projection import exclude_nodes
from knotwork.runtime import materialize, run_concurrently

HAS_UNKNOWN_STATION = "source IS NULL OR target IS NULL"


def resolve_trips(requests: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Deduplicate requests and add ``source`` and ``target`` ids (null for unknown names)."""
    trips = requests.select("request_id", "source_station", "target_station")
    return resolve_names(trips.distinct(), crosswalk)


def resolve_names(trips: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Look up the ``source`` and ``target`` ids by station name (null for unknown names)."""
    for end in ("source", "target"):
        id_lookup = crosswalk.selectExpr(
            f"station_name AS {end}_station", f"station_id AS {end}"
        )
        trips = skew_join(trips, id_lookup, f"{end}_station", "left")
    return trips


def route_with_closures(
    router: Router, trips: DataFrame, closures: DataFrame
) -> DataFrame:
    """Add ``end_closed`` and ``path``. ``router`` must already exclude the closed stations."""
    for end in ("source", "target"):
        trips = skew_join(
            trips, closures.selectExpr(f"id AS {end}", f"1 AS {end}_shut"), end, "left"
        )
    flagged = trips.withColumn(
        "end_closed", F.expr("coalesce(source_shut, target_shut) <=> 1")
    )
    routed = router.route(flagged.drop("source_shut", "target_shut"))
    return routed.withColumn("path", F.expr("if(end_closed, NULL, path)")).drop("cost")


def compare_routes(network: Graph, trips: DataFrame, closures: DataFrame) -> DataFrame:
    """Compare each trip's route before and after applying all ``closures`` at once.

    Returns ``request_id, route_before, route_after, outcome``. A route with no closed station is
    still optimal, so only blocked trips are rerouted.
    """
    baseline, detour_router = run_concurrently(
        trips.sparkSession,
        lambda: materialize(Router(network.edges).route(trips).drop("cost")),
        lambda: Router(exclude_nodes(network, closures).edges),
    )
    stops = baseline.selectExpr("request_id", "source", "target", "explode(path) AS id")
    blocked = materialize(
        skew_join(stops, closures, "id", "left_semi").drop("id").distinct()
    )
    detours = route_with_closures(detour_router, blocked, closures).drop(
        "source", "target"
    )
    joined = baseline.withColumnRenamed("path", "route_before").join(
        detours, "request_id", "left"
    )
    joined = joined.withColumn(
        "path", F.expr("if(end_closed IS NULL, route_before, path)")
    )
    outcome = f"""
        CASE WHEN {HAS_UNKNOWN_STATION} THEN 'unknown_station'
             WHEN route_before IS NULL THEN 'no_route'
             WHEN end_closed THEN 'end_closed'
             WHEN path IS NULL THEN 'cut_off'
             WHEN size(path) > size(route_before) THEN 'longer'
             ELSE 'same_length' END AS outcome"""
    return joined.selectExpr(
        "request_id", "route_before", "path AS route_after", outcome
    )


def build_itineraries(
    routes: DataFrame, route_col: str, crosswalk: DataFrame
) -> DataFrame:
    """``request_id, step_no, station_id, station_name``: the column ``route``, stop by stop."""
    stops = routes.selectExpr(
        "request_id", f"posexplode({route_col}) AS (step_no, station_id)"
    )
    display_names = crosswalk.filter("is_display_name").select(
        "station_id", "station_name"
    )
    return skew_join(stops, display_names, "station_id", "left")


def find_fallback_routes(router: Router, routes: DataFrame) -> DataFrame:
    """Return each routed trip's baseline route, plus a detour per ``closed`` intermediate stop.

    ``extra_hops`` compares the new ``path`` with the baseline; both are null if no detour exists.
    """
    baseline = routes.filter("path IS NOT NULL").withColumn("usual", F.col("cost"))
    via_stop = F.expr("explode(slice(path, 2, greatest(size(path) - 2, 0)))")
    detours = router.route(
        baseline.withColumn("closed", via_stop).drop("cost", "path"), avoid="closed"
    )
    return union_all([baseline, detours]).withColumn(
        "extra_hops", F.expr("int(cost - usual)")
    )


def with_stop_names(routes: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add ``stop_names``, the display name of each stop in ``path``. Reads ``routes`` twice."""
    paths = routes.select("path").distinct().withColumn("request_id", F.col("path"))
    stop_names = F.expr(
        "sort_array(collect_list(struct(step_no, station_name))).station_name"
    )
    path_names = (
        build_itineraries(paths, "path", crosswalk)
        .groupBy("request_id")
        .agg(stop_names)
    )
    return skew_join(routes, path_names.toDF("path", "stop_names"), "path", "left")


def find_unrouted_requests(routes: DataFrame) -> DataFrame:
    """Return the requests that have no ``path``, with a ``reason`` column."""
    reason = f"if({HAS_UNKNOWN_STATION}, 'unknown_station', 'no_route') AS reason"
    unrouted = routes.filter("path IS NULL")
    return unrouted.selectExpr("*", reason).drop("source", "target", "cost", "path")


def filter_diverted_trips(comparison: DataFrame) -> DataFrame:
    """Return the trips that were successfully rerouted around a closed station."""
    return comparison.filter("route_before != route_after")


def compute_station_loads(network: Graph, comparison: DataFrame) -> DataFrame:
    """Count the routes that include each station, as ``station_id, trips_before, trips_after``."""
    routes = comparison.selectExpr(
        "stack(2, route_before, true, route_after, false) AS (route, old)"
    )
    loads = (
        routes.selectExpr("explode(route) AS id", "old")
        .groupBy("id")
        .agg(
            F.expr("count_if(old) AS trips_before"),
            F.expr("count_if(NOT old) AS trips_after"),
        )
    )
    all_loads = (
        network.nodes.select("id")
        .join(loads, "id", "left")
        .fillna(0, loads.columns[1:])
    )
    return all_loads.withColumnRenamed("id", "station_id")


def compute_closure_impact(
    router: Router, trips: DataFrame, closures: DataFrame
) -> DataFrame:
    """Count the trips that each closure, applied on its own, would block, cut off or lengthen.

    Only trips whose baseline route includes the station are affected, so only those are rerouted.
    """
    demand = trips.groupBy("source", "target").agg(F.expr("count(*) AS trips"))
    stops = router.route(demand).selectExpr(
        "source", "target", "trips", "cost AS usual", "explode(path) AS id"
    )
    affected = materialize(skew_join(stops, closures, "id", "left_semi"))
    is_endpoint = "id IN (source, target)"
    impact = (
        router.route(affected, avoid="id")
        .groupBy("id")
        .agg(
            F.expr(f"sum(trips) FILTER (WHERE {is_endpoint}) AS trips_blocked"),
            F.expr(
                f"sum(trips) FILTER (WHERE cost IS NULL AND NOT {is_endpoint}) AS trips_cut_off"
            ),
            F.expr("sum(trips) FILTER (WHERE cost > usual) AS trips_longer"),
            F.expr("sum(trips * bigint(cost - usual)) AS extra_hops"),
        )
    )
    closure_impact = closures.join(impact, "id", "left").fillna(0, impact.columns[1:])
    return closure_impact.withColumnRenamed("id", "station_id")
