"""Transit jobs: batch routing around planned closures, and single-trip routing by station name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from knotwork.algorithms.paths import Router
from knotwork.operators.frames import create_literal_df
from knotwork.operators.projection import exclude_nodes
from knotwork.plans.transit import routing
from knotwork.plans.transit.network import (
    build_network,
    build_station_crosswalk,
    find_input_errors,
    get_station_ids,
)
from knotwork.runtime import materialize, run_concurrently, snapshot_scope
from knotwork.sources.store import Store
from knotwork.sources.tables import validate_input_schemas, read_tables

INPUT_TABLES = ("stations", "station_links", "trip_requests", "station_closures")
NETWORK_DATASET = "network"
OPEN_NETWORK_DATASET = "open_network"
ROUTES_DATASET = "routes"


def plan_disruption(spark: SparkSession, input_dir: str, output_dir: str) -> Store:
    """Route every requested trip in the full network, and again with the closed stations removed.

    Reads ``stations``, ``station_links``, ``trip_requests`` and ``station_closures``, and writes to
    ``output_dir``:

    * the graphs ``network`` and ``open_network``, and the lookup table ``station_names``;
    * ``routes``, with both routes and an outcome per request;
    * ``itineraries_before`` and ``itineraries_after``, with the stop names in travel order;
    * the data quality reports ``repeated_stations``, ``rejected_links`` and ``unknown_names``.

    Every output is fully overwritten, so the job is idempotent and can be restarted at any point.
    """
    store = Store(spark, output_dir)
    validate_input_schemas(spark, input_dir, *INPUT_TABLES)
    stations, links, requests, closures = read_tables(spark, input_dir, *INPUT_TABLES)
    closed_stations = get_station_ids(closures)
    with snapshot_scope(spark):
        network, crosswalk, _ = run_concurrently(
            spark,
            lambda: store.save_graph(NETWORK_DATASET, build_network(stations, links)),
            lambda: store.write("station_names", build_station_crosswalk(stations)),
            lambda: store.write_all(**find_input_errors(stations, links)),
        )
        trips = materialize(routing.resolve_trips(requests, crosswalk))
        routes, *_ = run_concurrently(
            spark,
            lambda: store.write(
                ROUTES_DATASET, routing.compare_routes(network, trips, closed_stations)
            ),
            lambda: store.save_graph(
                OPEN_NETWORK_DATASET, exclude_nodes(network, closed_stations)
            ),
            lambda: store.write(
                "unknown_names", trips.filter(routing.HAS_UNKNOWN_STATION)
            ),
        )
        store.write_all(
            itineraries_before=routing.build_itineraries(
                routes, "route_before", crosswalk
            ),
            itineraries_after=routing.build_itineraries(
                routes, "route_after", crosswalk
            ),
        )
    store.prune()
    return store


def route_by_name(
    spark: SparkSession,
    input_dir: str,
    source: str,
    target: str,
    closed: str | None = None,
) -> DataFrame:
    """Return the shortest route between two stations, optionally avoiding a ``closed`` station.

    Reads ``stations`` and ``station_links``, and returns ``step_no, station_id, station_name`` in
    travel order, or no rows if there is no route. Raises ``ValueError`` for an unknown station name.
    """
    stations, links = read_tables(spark, input_dir, "stations", "station_links")
    crosswalk = materialize(build_station_crosswalk(stations))
    requested_names = {source, target, closed} - {None}
    matched_stations = crosswalk.filter(
        crosswalk.station_name.isin(*requested_names)
    ).select("station_name", "station_id")
    id_by_name = dict(matched_stations.collect())
    if unknown_names := requested_names - id_by_name.keys():
        raise ValueError(
            f"No station is called {' or '.join(map(repr, sorted(unknown_names)))}"
        )
    trip_row = (0, id_by_name[source], id_by_name[target], id_by_name.get(closed))
    trip = create_literal_df(
        spark, [trip_row], "request_id INT, source LONG, target LONG, closed LONG"
    )
    route = Router(build_network(stations, links).edges).route(trip, avoid="closed")
    return (
        routing.build_itineraries(materialize(route), "path", crosswalk)
        .drop("request_id")
        .sort("step_no")
    )
