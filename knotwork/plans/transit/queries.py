"""Transit queries, each computed from the input files in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from knotwork.algorithms.cut_nodes import find_articulation_points
from knotwork.algorithms.paths import Router
from knotwork.graph import Graph
from knotwork.operators.projection import exclude_nodes
from knotwork.plans.transit import job, network, routing
from knotwork.runtime import materialize, run_concurrently
from knotwork.sources.store import Store
from knotwork.sources.tables import read_table, read_tables


def transit_disruption_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the disruption job and return each request's before and after routes and its outcome."""
    return job.plan_disruption(spark, data_dir, Store.scratch(spark).root).read(
        job.ROUTES_DATASET
    )


def transit_graph_construct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the bidirectional network and its data quality reports, and return its edges."""
    stations, links = read_tables(spark, data_dir, "stations", "station_links")
    store = Store.scratch(spark)
    saved_graph, _ = run_concurrently(
        spark,
        lambda: store.save_graph(
            job.NETWORK_DATASET, network.build_network(stations, links)
        ),
        lambda: store.write_all(**network.find_input_errors(stations, links)),
    )
    return saved_graph.edges.withColumnsRenamed(
        {"src": "source_node_id", "dst": "target_node_id"}
    )


def transit_station_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup table between station names and ids."""
    return network.build_station_crosswalk(read_table(spark, data_dir, "stations"))


def transit_named_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route with the fewest stops for each request, and save the unrouted requests."""
    router, trips = _load_router_and_trips(spark, data_dir)
    routes = materialize(router.route(trips))
    Store.scratch(spark).write(
        "unrouted_requests", routing.find_unrouted_requests(routes)
    )
    return routing.build_itineraries(
        routes, "path", transit_station_crosswalk(spark, data_dir)
    )


def transit_quickest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route with the shortest travel time for each routable request."""
    router, trips = _load_router_and_trips(spark, data_dir, weight="run_seconds")
    routes = router.route(trips).filter("path IS NOT NULL")
    return routes.selectExpr(
        "request_id",
        "bigint(cost) AS total_seconds",
        "size(path) - 1 AS hops",
        "path AS station_ids",
    )


def transit_close_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the network without its closed stations and compare neighbour counts before and after."""
    full_network = _read_network(spark, data_dir)
    open_network = exclude_nodes(full_network, _read_closed_stations(spark, data_dir))
    saved_graph = Store.scratch(spark).save_graph(
        job.OPEN_NETWORK_DATASET, open_network
    )
    return network.compare_neighbors(full_network, saved_graph)


def transit_closure_reroute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new itinerary of each trip whose baseline route passes through a closed station."""
    diverted_trips = routing.filter_diverted_trips(
        _load_route_comparison(spark, data_dir)
    )
    return routing.build_itineraries(
        diverted_trips, "route_after", transit_station_crosswalk(spark, data_dir)
    )


def transit_fallback_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested journey's baseline route and a fallback avoiding each intermediate stop.

    Journeys with an unknown station name or no route are saved as ``unrouted_journeys``.
    """
    crosswalk = materialize(transit_station_crosswalk(spark, data_dir))
    journeys = read_table(spark, data_dir, "trip_requests").select(
        "source_station", "target_station"
    )
    router = Router(_read_network(spark, data_dir).edges)
    baseline_routes = materialize(
        router.route(routing.resolve_names(journeys.distinct(), crosswalk))
    )
    Store.scratch(spark).write(
        "unrouted_journeys", routing.find_unrouted_requests(baseline_routes)
    )
    return routing.with_stop_names(
        materialize(routing.find_fallback_routes(router, baseline_routes)), crosswalk
    ).selectExpr(
        *journeys.columns,
        "closed AS closed_station_id",
        "path AS station_ids",
        "stop_names AS station_names",
        "extra_hops",
    )


def transit_station_load_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips through each station before and after the closures."""
    return routing.compute_station_loads(
        _read_network(spark, data_dir), _load_route_comparison(spark, data_dir)
    )


def transit_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impact of each planned closure, evaluated in isolation."""
    station_ids = network.get_station_ids(read_table(spark, data_dir, "stations"))
    closed_stations = _read_closed_stations(spark, data_dir).join(
        station_ids, "id", "left_semi"
    )
    return routing.compute_closure_impact(
        *_load_router_and_trips(spark, data_dir), closed_stations
    )


def transit_cut_off_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open stations that closures disconnect from their network's largest component."""
    return network.find_disconnected_stations(
        _read_network(spark, data_dir), _read_closed_stations(spark, data_dir)
    )


def transit_critical_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articulation points: stations whose closure alone would split their network."""
    articulation_points = find_articulation_points(_read_network(spark, data_dir).edges)
    return articulation_points.toDF("station_id", "piece_count", "stranded_count")


def _read_network(spark: SparkSession, data_dir: str) -> Graph:
    return network.build_network(
        *read_tables(spark, data_dir, "stations", "station_links")
    )


def _read_closed_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.get_station_ids(read_table(spark, data_dir, "station_closures"))


def _read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "trip_requests")
    return materialize(
        routing.resolve_trips(requests, transit_station_crosswalk(spark, data_dir))
    )


def _load_router_and_trips(
    spark: SparkSession, data_dir: str, weight: str | None = None
) -> list:
    return run_concurrently(
        spark,
        lambda: Router(_read_network(spark, data_dir).edges, weight),
        lambda: _read_trips(spark, data_dir),
    )


def _load_route_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    full_network = _read_network(spark, data_dir)
    closed_stations = _read_closed_stations(spark, data_dir)
    return routing.compare_routes(
        full_network, _read_trips(spark, data_dir), closed_stations
    )
