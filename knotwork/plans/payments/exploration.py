"""Exploratory queries over the payment graph in ``data_dir``: counts, patterns and structure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.algorithms.components import weak_components
from knotwork.algorithms.louvain import louvain
from knotwork.algorithms.pagerank import pagerank
from knotwork.algorithms.sketches import estimate_shared_neighbor_reach
from knotwork.algorithms.strong_components import find_cycle_members
from knotwork.graph import Graph
from knotwork.operators import patterns, profile
from knotwork.operators.frames import create_literal_df
from knotwork.operators.groups import skew_join, with_group_totals
from knotwork.operators.projection import (
    symmetrize_edges,
    construct_graph,
    from_edges,
    project_property,
)
from knotwork.plans.payments.flows import AMOUNT, exchange_totals
from knotwork.plans.payments.links import DEFAULT_RULES
from knotwork.plans.payments.model import (
    ADDRESS,
    CARD,
    DEVICE,
    FLAG,
    IDENTIFIERS,
    TRANSFER,
    USER,
    to_export_columns,
    read_edges,
    read_graph,
    read_nodes,
    select_users,
)
from knotwork.runtime import materialize
from knotwork.sources.store import NODES_TABLE, Store


def graph_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nodes by label."""
    return profile.label_counts(read_nodes(spark, data_dir))


def graph_edge_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edges by type."""
    return profile.type_counts(read_edges(spark, data_dir))


def graph_hub_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nodes above the link in-degree threshold, with their source counts and edge types."""
    edges = read_edges(spark, data_dir)
    hubs = materialize(patterns.find_hubs(edges, DEFAULT_RULES.max_in_degree))
    edges_by_hub = skew_join(edges, hubs, "dst").groupBy("dst", "in_degree")
    hub_stats = edges_by_hub.agg(
        F.count_distinct("src"), F.sort_array(F.collect_set("type"))
    )
    return hub_stats.toDF("node_id", "in_degree", "source_count", "rel_types")


def graph_expand_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transfer sent by a user, with the properties of both endpoints."""
    graph = read_graph(spark, data_dir)
    return patterns.expand(
        graph.labelled(USER), graph.typed(TRANSFER), graph.nodes
    ).selectExpr(
        "edge_id",
        "src AS src_id",
        "dst AS dst_id",
        AMOUNT,
        f"src_{FLAG} AS src_flag",
        f"dst_{FLAG} AS dst_flag",
        "dst_labels",
    )


def graph_user_exchange_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's transfer count, counterparty count and amounts across both directions."""
    graph = read_graph(spark, data_dir)
    totals = exchange_totals(graph.typed(TRANSFER), select_users(graph.nodes))
    return totals.withColumnRenamed("id", "user_id")


def graph_optional_flagged_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every user with their payments to other flagged users, or nulls if they made none."""
    graph = read_graph(spark, data_dir)
    accounts = select_users(graph.nodes)
    transfers = graph.typed(TRANSFER).filter("src != dst")
    payments = patterns.optional_expand(accounts, transfers, accounts.filter("flagged"))
    return payments.selectExpr("src AS user_id", "edge_id", "dst AS payee_id", AMOUNT)


def graph_shared_neighbor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account pairs that share a non-hub identifier, with those identifiers."""
    edges = read_edges(spark, data_dir)
    identifier_edges = read_edges(spark, data_dir, *IDENTIFIERS)
    shared_neighbors = patterns.shared_neighbor_pairs(
        identifier_edges, edges, DEFAULT_RULES.max_in_degree
    )
    pairs = shared_neighbors.groupBy("src", "dst").agg(
        F.sort_array(F.collect_list("neighbor")), F.count("*")
    )
    return pairs.toDF("first_id", "second_id", "shared_ids", "shared_count")


def graph_pair_common_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cards, devices and IP addresses shared by each sender-receiver pair."""
    pairs = (
        read_edges(spark, data_dir, TRANSFER).filter("src != dst").select("src", "dst")
    )
    types_by_column = {
        "shared_cards": [CARD],
        "shared_devices": [DEVICE],
        "shared_ips": [ADDRESS],
    }
    neighbor_counts = patterns.count_common_neighbors(
        pairs.distinct(), read_edges(spark, data_dir), types_by_column
    )
    return to_export_columns(neighbor_counts.select("src", "dst", *types_by_column))


def identifier_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many other accounts share an identifier with each account."""
    reach = estimate_shared_neighbor_reach(read_edges(spark, data_dir, *IDENTIFIERS))
    return reach.toDF("node_id", "identifier_count", "reach")


def graph_property_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the subgraph of nodes with a flag value and return it with endpoint properties."""
    projection = project_property(read_graph(spark, data_dir), FLAG)
    saved_graph = Store.scratch(spark).save_graph("assessed_accounts", projection)
    return patterns.optional_expand(
        saved_graph.nodes, saved_graph.edges, saved_graph.nodes
    ).selectExpr(
        "src AS source_id",
        "dst AS target_id",
        f"src_{FLAG} AS source_flag",
        f"dst_{FLAG} AS target_flag",
        "src_labels AS source_labels",
        "dst_labels AS target_labels",
    )


def graph_write_node_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each sender's transfer count to the stored nodes and read the users back."""
    graph = read_graph(spark, data_dir)
    store = Store.scratch(spark)
    saved_graph = Graph(store.write(NODES_TABLE, graph.nodes), graph.edges)
    sent_counts = (
        graph.typed(TRANSFER).groupBy("src").count().toDF("id", "transfers_sent")
    )
    updated_graph = Graph(
        store.write(NODES_TABLE, saved_graph.with_results(sent_counts).nodes),
        graph.edges,
    )
    store.write(
        "write_report",
        updated_graph.nodes.selectExpr("count(transfers_sent) AS nodes_written"),
    )
    return to_export_columns(updated_graph.labelled(USER))


def graph_save_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop, save, overwrite and drop a named graph, and return its stored state after each step."""
    graph = read_graph(spark, data_dir)
    store = Store.scratch(spark)
    name = "payments"

    def get_graph_state() -> tuple:
        if not store.exists(name):
            return False, None, None, None
        saved_graph = store.load_graph(name)
        edge_count, type_count = saved_graph.edges.selectExpr(
            "count(*)", "count(DISTINCT type)"
        ).first()
        return True, saved_graph.nodes.count(), edge_count, type_count

    states = []
    for graph_to_save in (
        None,
        graph,
        construct_graph(graph.labelled(USER), graph.typed(TRANSFER)),
        None,
    ):
        if graph_to_save is None:
            store.drop(name)
        else:
            store.save_graph(name, graph_to_save)
        states.append((len(states) + 1, *get_graph_state()))
    counts_schema = "node_count BIGINT, edge_count BIGINT, type_count BIGINT"
    return create_literal_df(
        spark, states, f"step_no INT, graph_exists BOOLEAN, {counts_schema}"
    )


def graph_weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every node with its weakly connected component and that component's size."""
    graph = read_graph(spark, data_dir)
    members = weak_components(construct_graph(graph.nodes.select("id"), graph.edges))
    return to_export_columns(
        with_group_totals(members, "component", component_size=F.count("*"))
    )


def transfer_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts on transfer cycles, with their strongly connected components."""
    members = find_cycle_members(read_edges(spark, data_dir, TRANSFER))
    return members.toDF("node_id", "component", "component_size")


def transfer_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of every account in the transfer network."""
    return to_export_columns(
        pagerank(from_edges(read_edges(spark, data_dir, TRANSFER)))
    )


def transfer_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's Louvain community in the transfer network and its transfer count."""
    transfers = (
        read_edges(spark, data_dir, TRANSFER).filter("src != dst").select("src", "dst")
    )
    strengths = (
        symmetrize_edges(transfers).groupBy("src").count().toDF("id", "strength")
    )
    return to_export_columns(strengths.join(louvain(transfers), "id"))
