"""Payment graph model: accounts, their transfers, and their cards, devices and IP addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.functions.labels import has_label
from knotwork.graph import Graph
from knotwork.sources.tables import read_table

# Node labels and edge types from the payment export, plus those derived by the analysis.
USER = "User"
FLAGGED_USER = "FlaggedUser"
FRAUD_RISK_USER = "FraudRiskUser"
TRANSFER = "P2P"
CARD = "HAS_CC"
DEVICE = "USED"
ADDRESS = "HAS_IP"
SHARED_CARD_LINK = "P2P_WITH_SHARED_CARD"
SHARED_IDS_LINK = "SHARED_IDS"

IDENTIFIERS = (CARD, DEVICE, ADDRESS)
LINKS = (SHARED_CARD_LINK, SHARED_IDS_LINK)
FLAG = "fraud_money_transfer"

_NODE_COLUMNS = {"node_id": "id", "node_labels": "labels"}
_EDGE_COLUMNS = {"src_id": "src", "dst_id": "dst", "rel_type": "type"}


def to_graph_columns(pay_edges: DataFrame) -> DataFrame:
    """Rename the columns of a batch or streaming edge export to match the graph schema."""
    return pay_edges.withColumnsRenamed(_EDGE_COLUMNS)


def to_export_columns(df: DataFrame) -> DataFrame:
    """Rename node or edge columns to match the export schema."""
    column_mapping = _NODE_COLUMNS | _EDGE_COLUMNS
    return df.withColumnsRenamed(
        {graph_col: export_col for export_col, graph_col in column_mapping.items()}
    )


def read_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nodes of the payment export in ``data_dir``."""
    return read_table(spark, data_dir, "pay_nodes").withColumnsRenamed(_NODE_COLUMNS)


def read_edges(spark: SparkSession, data_dir: str, *edge_types: str) -> DataFrame:
    """Read the edges of the payment export in ``data_dir``, filtered to ``edge_types`` if given."""
    edges = to_graph_columns(read_table(spark, data_dir, "pay_edges"))
    return edges.filter(F.col("type").isin(*edge_types)) if edge_types else edges


def read_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Read the payment export in ``data_dir`` as a graph."""
    return Graph(read_nodes(spark, data_dir), read_edges(spark, data_dir))


def is_flagged() -> Column:
    """Return a predicate matching users flagged by the chargeback rule. Never null."""
    return has_label(USER) & F.expr(f"{FLAG} <=> 1")


def select_users(nodes: DataFrame) -> DataFrame:
    """Return ``id, flagged`` for every user."""
    return nodes.filter(has_label(USER)).selectExpr("id", f"{FLAG} <=> 1 AS flagged")
