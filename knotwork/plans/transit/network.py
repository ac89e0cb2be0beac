"""The bidirectional station graph, the station name lookup, and connectivity after closures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.components import weak_components
from knotwork.graph import Graph
from knotwork.operators.groups import skew_join, top_per_group, with_group_totals
from knotwork.operators.profile import find_rejected_edges, find_duplicate_ids
from knotwork.operators.projection import (
    symmetrize_edges,
    edges_among,
    exclude_nodes,
    simple_edges,
)
from knotwork.runtime import materialize, run_concurrently

_LINK_COLUMN_MAPPING = {"source_node_id": "src", "target_node_id": "dst"}


def get_station_ids(df: DataFrame) -> DataFrame:
    """Return the distinct non-null station ids in a stations or closures table, as ``id``."""
    return df.filter("station_id IS NOT NULL").selectExpr("station_id AS id").distinct()


def build_network(stations: DataFrame, links: DataFrame) -> Graph:
    """Build a graph of all stations and their links in both directions, keeping duplicate links."""
    nodes = get_station_ids(stations)
    return Graph(
        nodes,
        symmetrize_edges(
            edges_among(links.withColumnsRenamed(_LINK_COLUMN_MAPPING), nodes)
        ),
    )


def find_input_errors(stations: DataFrame, links: DataFrame) -> dict[str, DataFrame]:
    """Return data quality reports by name: duplicate stations, and rejected links with reasons."""
    station_ids = stations.selectExpr("station_id AS id")
    return {
        "repeated_stations": find_duplicate_ids(station_ids),
        "rejected_links": find_rejected_edges(
            links.withColumnsRenamed(_LINK_COLUMN_MAPPING), station_ids
        ),
    }


def build_station_crosswalk(stations: DataFrame) -> DataFrame:
    """Build the two-way lookup table ``station_name, station_id, id_count, is_display_name``.

    Each name maps to the id in its latest record by ``line_no``. If several names map to one id,
    the latest is the display name. Names are matched exactly.
    """
    crosswalk = (
        stations.filter("station_name IS NOT NULL")
        .groupBy("station_name")
        .agg(
            F.expr("max_by(station_id, line_no) AS station_id"),
            F.expr("count(DISTINCT station_id) AS id_count"),
            F.expr("max(line_no) AS last_line"),
        )
    )
    return with_group_totals(
        crosswalk, "station_id", latest=F.max("last_line")
    ).selectExpr(
        "station_name",
        "station_id",
        "id_count",
        "last_line = latest AS is_display_name",
    )


def compare_neighbors(full_network: Graph, open_network: Graph) -> DataFrame:
    """Count each open station's distinct neighbours before and after the closures."""
    counts = open_network.nodes.select("id")
    for column, graph in (
        ("neighbors_before", full_network),
        ("neighbors_after", open_network),
    ):
        degrees = simple_edges(graph.edges).groupBy("src").count().toDF("id", column)
        counts = counts.join(degrees, "id", "left").fillna(0, [column])
    return counts.withColumnRenamed("id", "station_id")


def find_disconnected_stations(network: Graph, closed_stations: DataFrame) -> DataFrame:
    """Return the open stations disconnected from their network's largest remaining component."""
    components_before, components_after = run_concurrently(
        closed_stations.sparkSession,
        lambda: weak_components(network).toDF("station_id", "network_id"),
        lambda: weak_components(exclude_nodes(network, closed_stations)).toDF(
            "station_id", "piece_id"
        ),
    )
    station_components = materialize(
        components_before.join(components_after, "station_id")
    )
    component_sizes = station_components.groupBy("network_id", "piece_id").agg(
        F.expr("count(*) AS piece_size")
    )
    largest_components = top_per_group(
        component_sizes, ["network_id"], [F.desc("piece_size"), "piece_id"], 1
    )
    disconnected_components = skew_join(
        component_sizes, largest_components.select("piece_id"), "piece_id", "left_anti"
    )
    return skew_join(
        station_components, disconnected_components, ["network_id", "piece_id"]
    )
