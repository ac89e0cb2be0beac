"""Referential integrity checks for the node and edge tables in ``data_dir``."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from knotwork.operators.frames import union_all
from knotwork.operators.profile import audit_edges
from knotwork.sources.tables import read_table


class EdgeEndpoint(NamedTuple):
    """An edge table's foreign key column, and the node table and key it references."""

    column: str
    table: str
    key: str


EDGE_TABLES = {
    "pay_edges": (
        EdgeEndpoint("src_id", "pay_nodes", "node_id"),
        EdgeEndpoint("dst_id", "pay_nodes", "node_id"),
    ),
    "machine_feeds": (
        EdgeEndpoint("src_machine_id", "machines", "machine_id"),
        EdgeEndpoint("dst_machine_id", "machines", "machine_id"),
    ),
    "sensor_logs": (
        EdgeEndpoint("src_sensor_id", "sensors", "sensor_id"),
        EdgeEndpoint("dst_machine_id", "machines", "machine_id"),
    ),
    "station_links": (
        EdgeEndpoint("source_node_id", "stations", "station_id"),
        EdgeEndpoint("target_node_id", "stations", "station_id"),
    ),
}


def graph_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of data quality metrics per edge table.

    Covers null and unknown endpoints, self-loops, parallel edges and duplicate node ids.
    """

    def read_node_ids(endpoint: EdgeEndpoint) -> DataFrame:
        return read_table(spark, data_dir, endpoint.table).selectExpr(
            f"{endpoint.key} AS id"
        )

    audits = []
    for table, (source, target) in EDGE_TABLES.items():
        edges = read_table(spark, data_dir, table).select(source.column, target.column)
        target_ids = None if target.table == source.table else read_node_ids(target)
        audit = audit_edges(edges.toDF("src", "dst"), read_node_ids(source), target_ids)
        audits.append(audit.selectExpr(f"'{table}' AS edge_table", "*"))
    return union_all(audits)
