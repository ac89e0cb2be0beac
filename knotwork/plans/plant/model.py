"""Plant graph model: machines feed other machines, and sensors log readings to machines.

Machines and sensors have separate id spaces, so a node's key is its ``label`` and ``number``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.graph import Graph
from knotwork.operators.merge import get_latest_records
from knotwork.operators.numbering import merge_id_spaces
from knotwork.operators.projection import edges_among

# Node labels and edge types of the plant graph.
MACHINE = "Machine"
SENSOR = "Sensor"
FEEDS_INTO = "FEEDS_INTO"
LOGS = "LOGS"

MACHINE_PROPERTIES = ("machine_type", "current_status", "risk_level")
READING_PROPERTIES = ("reading_type", "reading_value", "ts")
READING_COLUMNS = ("src_sensor_id", "dst_machine_id", *READING_PROPERTIES)
IS_COMPLETE_READING = " AND ".join(f"{name} IS NOT NULL" for name in READING_COLUMNS)
WORKFLOW_TABLES = ("machines", "machine_feeds", "sensor_logs")

NODE_KEY = ("label", "number")
IS_MACHINE = f"label = '{MACHINE}'"
PARALLEL = "parallel"
# Result columns that the analyses write to stored nodes, with their SQL types.
RESULT_COLUMN_TYPES = {
    "wcc": "BIGINT",
    "scc": "BIGINT",
    "pagerank": "DOUBLE",
    "embedding": "ARRAY<DOUBLE>",
}


def get_machine_numbers(machines: DataFrame) -> DataFrame:
    """Return the distinct machine numbers as ``id``."""
    return machines.selectExpr("machine_id AS id").distinct()


def get_latest_machine_records(machines: DataFrame) -> DataFrame:
    """Return the latest record for each machine, by ``line_no``."""
    return get_latest_records(machines, ["machine_id"], "line_no")


def normalize_feed_writes(feeds: DataFrame) -> DataFrame:
    """Rename the machine id columns of feed writes to ``src`` and ``dst``."""
    return feeds.withColumnsRenamed({"src_machine_id": "src", "dst_machine_id": "dst"})


def build_production_flow(feeds: DataFrame, machine_numbers: DataFrame) -> DataFrame:
    """Return one edge per connected pair of known machines, from the pair's latest feed write."""
    return edges_among(
        get_latest_records(normalize_feed_writes(feeds), ["src", "dst"], "write_seq"),
        machine_numbers,
    )


def deduplicate_readings(logs: DataFrame) -> DataFrame:
    """Drop incomplete readings and deduplicate the rest."""
    return logs.filter(IS_COMPLETE_READING).select(*READING_COLUMNS).distinct()


def build_plant_graph(flow: DataFrame, readings: DataFrame) -> Graph:
    """Build a graph from the production flow and the readings, excluding isolated nodes.

    Extra columns in either input become edge properties. Machines get smaller ids than sensors,
    so the smallest id in any component belongs to a machine.
    """
    feed_edges = flow.selectExpr(
        "*", f"'{MACHINE}' AS src_label", f"'{FEEDS_INTO}' AS type"
    )
    reading_edges = readings.withColumnsRenamed(
        {"src_sensor_id": "src", "dst_machine_id": "dst"}
    )
    reading_edges = reading_edges.selectExpr(
        "*", f"'{SENSOR}' AS src_label", f"'{LOGS}' AS type"
    )
    edges = feed_edges.unionByName(reading_edges, allowMissingColumns=True)
    return merge_id_spaces(
        edges.withColumn("dst_label", F.lit(MACHINE)), [MACHINE, SENSOR]
    )


def build_full_workflow(
    machines: DataFrame, feeds: DataFrame, logs: DataFrame
) -> Graph:
    """Build the graph with one edge per current feed and one per distinct reading."""
    flow = build_production_flow(feeds, get_machine_numbers(machines)).select(
        "src", "dst"
    )
    return build_plant_graph(flow, deduplicate_readings(logs).drop(*READING_PROPERTIES))


def workflow(machines: DataFrame, feeds: DataFrame, logs: DataFrame) -> Graph:
    """Build the analysis graph, collapsing parallel edges into one with a ``parallel`` count."""
    flow = build_production_flow(feeds, get_machine_numbers(machines))
    readings_by_pair = deduplicate_readings(logs).groupBy(
        "src_sensor_id", "dst_machine_id"
    )
    return build_plant_graph(
        flow.selectExpr("src", "dst", f"1L AS {PARALLEL}"),
        readings_by_pair.agg(F.expr(f"count(*) AS {PARALLEL}")),
    )
