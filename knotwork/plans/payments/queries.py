"""Fraud analysis queries over the payment export in ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.functions.labels import add_label, label_set
from knotwork.graph import Graph
from knotwork.operators.patterns import optional_expand
from knotwork.operators.projection import project_links
from knotwork.plans.payments import backtest, flows, job, links, rings
from knotwork.plans.payments.model import (
    FLAGGED_USER,
    LINKS,
    TRANSFER,
    USER,
    to_export_columns,
    is_flagged,
    read_graph,
    read_nodes,
)
from knotwork.sources.store import NODES_TABLE, Store


def fraud_ring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fraud ring job and return each user's stored flag, component id and fraud risk."""
    store = job.find_fraud_rings(spark, data_dir, Store.scratch(spark).root)
    users_df = store.load_graph(job.GRAPH).labelled(USER)
    return users_df.select(
        F.col("id").alias("user_id"),
        is_flagged().alias("flagged"),
        "wcc_id",
        "fraud_risk",
    )


def fraud_rule_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nine link threshold settings, comparing recovered and newly at-risk accounts."""
    store = backtest.backtest_rules(spark, data_dir, Store.scratch(spark).root)
    return store.read(backtest.COMPARISON)


def fraud_flag_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label known fraudsters, write the nodes, and count users by flag value."""
    labels = F.when(is_flagged(), add_label(FLAGGED_USER)).otherwise(F.col("labels"))
    labelled_df = read_nodes(spark, data_dir).withColumn("labels", labels)
    return rings.flag_counts(Store.scratch(spark).write(NODES_TABLE, labelled_df))


def fraud_shared_card_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sender-receiver pairs that share a card."""
    links_df = links.shared_card_links(read_graph(spark, data_dir))
    return links_df.toDF("src_id", "dst_id", "shared_cards")


def fraud_shared_id_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account pairs sharing 3+ identifiers, including a rarely used card or device."""
    links_df = links.shared_id_links(read_graph(spark, data_dir))
    return links_df.toDF("src_id", "dst_id", "shared_count")


def graph_merge_derived_edges(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Derive links from the edges before ``cutoff``, then from all edges, and merge both runs."""
    graph = read_graph(spark, data_dir)
    store = Store.scratch(spark)
    pre_cutoff_edges = graph.edges.filter(f"created_at < TIMESTAMP_NTZ '{cutoff}'")
    for report_name, edges in (
        ("first_run", pre_cutoff_edges),
        ("second_run", graph.edges),
    ):
        links_df = links.identity_links(Graph(graph.nodes, edges))
        merged_df = links.merge_links(store, job.GRAPH, links_df)
        store.write(report_name, links.summarize_merge(merged_df))
    return to_export_columns(merged_df)


def fraud_link_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the user link projection and return its edges; every user appears as a source."""
    graph = read_graph(spark, data_dir)
    store = Store.scratch(spark)
    projection = project_links(
        Graph(graph.nodes, links.identity_links(graph)), USER, *LINKS
    )
    saved_graph = store.save_graph(job.PROJECTION, projection)
    store.write("projection_size", store.graph_size(job.PROJECTION))
    expanded_df = optional_expand(saved_graph.nodes.select("id"), saved_graph.edges)
    return expanded_df.selectExpr(
        "src AS source_id", "dst AS target_id", "type AS rel_type"
    )


def fraud_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve accounts into linked groups and return each group with its members."""
    return rings.group_members(rings.account_groups(read_graph(spark, data_dir)))


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nodes with their fraud risk and return the at-risk users."""
    graph = read_graph(spark, data_dir)
    risk_graph = rings.with_risk(graph, rings.account_groups(graph))
    nodes_df = Store.scratch(spark).write(NODES_TABLE, risk_graph.nodes)
    return nodes_df.filter("fraud_risk = 1").select(
        F.col("id").alias("user_id"),
        "wcc_id",
        label_set().alias("node_labels"),
        (~is_flagged()).alias("newly_found"),
    )


def fraud_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flagged accounts and the additional at-risk accounts in their groups."""
    return rings.risk_summary(rings.account_groups(read_graph(spark, data_dir)))


def fraud_community_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count account groups, users and at-risk users per group size band."""
    report_df = rings.size_report(rings.account_groups(read_graph(spark, data_dir)))
    return report_df.orderBy("component_size")


def fraud_flagged_flow_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of flagged users' external volume involving newly at-risk accounts."""
    graph = read_graph(spark, data_dir)
    return flows.flagged_flow_share(graph.typed(TRANSFER), rings.account_groups(graph))


def fraud_total_flow_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of total transfer volume sent or received by newly at-risk accounts."""
    graph = read_graph(spark, data_dir)
    return flows.total_flow_share(graph.typed(TRANSFER), rings.account_groups(graph))


def fraud_ring_money_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the internal, inbound and outbound transfers of each group with a known fraudster."""
    graph = read_graph(spark, data_dir)
    return flows.ring_flow_totals(graph.typed(TRANSFER), rings.account_groups(graph))


def fraud_distance_to_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of transfer hops from each user to the nearest known fraudster."""
    distances_df = rings.distance_to_flagged(read_graph(spark, data_dir))
    return distances_df.toDF("user_id", "hops", "nearest_flagged_id")


def fraud_risk_evidence_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest link path from each newly at-risk account to a known fraudster."""
    return rings.evidence_chains(read_graph(spark, data_dir)).selectExpr(
        "id AS user_id",
        "element_at(path, -1) AS flagged_id",
        "size(path) - 1 AS hops",
        "path AS chain_ids",
    )


def user_identifier_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten most likely duplicate accounts."""
    duplicates_df = links.find_likely_duplicates(read_graph(spark, data_dir))
    return duplicates_df.toDF("user_id", "peer_rank", "peer_id", "similarity")
