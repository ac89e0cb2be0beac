"""Group linked accounts and propagate fraud risk from known fraudsters to their whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.components import weak_components
from knotwork.algorithms.nearest import find_nearest_target, find_path_to_nearest
from knotwork.functions.labels import has_label
from knotwork.functions.money import rounded_ratio
from knotwork.graph import Graph
from knotwork.operators.groups import skew_join
from knotwork.operators.projection import symmetrize_edges, construct_graph, edges_among
from knotwork.plans.payments.links import DEFAULT_RULES, LinkRules, identity_links
from knotwork.plans.payments.model import (
    FLAG,
    FLAGGED_USER,
    FRAUD_RISK_USER,
    TRANSFER,
    USER,
    is_flagged,
    select_users,
)

# Size report bands, keyed by inclusive upper bound. Leading spaces keep the labels in sort order.
SIZE_BANDS = {1: " 1", 2: " 2", 3: " 3", 10: " 4-10", 50: "11-50"}
LARGEST_BAND = ">50"


def flag_counts(nodes: DataFrame) -> DataFrame:
    """Count all users and those with the flagged label per flag value, including null."""
    labelled_count = F.count_if(has_label(FLAGGED_USER)).alias("labelled_count")
    users_by_flag = nodes.filter(has_label(USER)).groupBy(FLAG)
    return users_by_flag.agg(F.expr("count(*) AS user_count"), labelled_count)


def account_groups(graph: Graph, rules: LinkRules = DEFAULT_RULES) -> DataFrame:
    """Return ``id, flagged, wcc_id, fraud_risk`` for every user in a payment graph."""
    return group_accounts(select_users(graph.nodes), identity_links(graph, rules))


def group_accounts(accounts: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``wcc_id`` and ``fraud_risk`` to ``id, flagged`` rows.

    ``wcc_id`` is the smallest account id in the weakly connected component. ``fraud_risk`` is 1
    if the component contains a flagged account, and null otherwise.
    """
    components_df = weak_components(construct_graph(accounts, links)).withColumnRenamed(
        "component", "wcc_id"
    )
    at_risk_df = (
        components_df.filter("flagged")
        .selectExpr("wcc_id", "1 AS fraud_risk")
        .distinct()
    )
    return skew_join(components_df, at_risk_df, "wcc_id", "left")


def with_risk(graph: Graph, groups: DataFrame) -> Graph:
    """Add both fraud labels, ``wcc_id`` and ``fraud_risk`` to the graph's user nodes."""
    labelled_graph = graph.with_label(FLAGGED_USER, is_flagged())
    risk_graph = labelled_graph.with_results(
        groups.select("id", "wcc_id", "fraud_risk")
    )
    return risk_graph.with_label(FRAUD_RISK_USER, F.expr("fraud_risk = 1"))


def size_report(groups: DataFrame) -> DataFrame:
    """Count groups, users and at-risk users per size band."""
    sizes_df = groups.groupBy("wcc_id").agg(
        F.expr("count(*) AS users"), F.expr("count(fraud_risk) AS at_risk")
    )
    when_clauses = " ".join(
        f"WHEN users <= {max_size} THEN '{name}'"
        for max_size, name in SIZE_BANDS.items()
    )
    return sizes_df.groupBy(
        F.expr(f"CASE {when_clauses} ELSE '{LARGEST_BAND}' END AS component_size")
    ).agg(
        F.expr("count(*) AS number_of_components"),
        F.expr("sum(users) AS total_user_count"),
        F.expr("sum(at_risk) AS fraud_user_count"),
    )


def risk_summary(groups: DataFrame) -> DataFrame:
    """Return a one-row summary of the flagged accounts and those newly at risk through grouping."""
    sizes_df = groups.groupBy("wcc_id").agg(
        F.expr("count(*) AS users"),
        F.expr("count_if(flagged) AS flagged"),
        F.expr("count(fraud_risk) - count_if(flagged) AS found"),
    )
    totals_df = sizes_df.selectExpr(
        "coalesce(sum(users), 0) AS user_count",
        "coalesce(sum(flagged), 0) AS flagged_count",
        "count_if(users = 1 AND flagged = 1) AS flagged_alone_count",
        "coalesce(sum(found), 0) AS newly_found_count",
    )
    newly_found_count = F.col("newly_found_count")
    return totals_df.withColumns(
        {
            "increase": rounded_ratio(newly_found_count, F.col("flagged_count")),
            "share_of_users": rounded_ratio(newly_found_count, F.col("user_count")),
        }
    )


def group_members(groups: DataFrame) -> DataFrame:
    """Return one row per group with its sorted member ids.

    Intended for display, as each group is collected into a single array. Downstream processing
    should use the one-row-per-user input instead.
    """
    return groups.groupBy("wcc_id").agg(
        F.expr("sort_array(collect_list(id)) AS member_ids"),
        F.expr("count(*) AS member_count"),
        F.expr("count_if(flagged) AS flagged_count"),
    )


def evidence_chains(graph: Graph, rules: LinkRules = DEFAULT_RULES) -> DataFrame:
    """Return ``id, path``: each unflagged at-risk user's shortest link path to a fraudster."""
    accounts = select_users(graph.nodes)
    links = symmetrize_edges(edges_among(identity_links(graph, rules), accounts))
    return find_path_to_nearest(links, accounts.filter("flagged").select("id"))


def distance_to_flagged(graph: Graph) -> DataFrame:
    """Return ``id, hops, target``: each user's distance in transfers to the nearest fraudster.

    ``hops`` and ``target`` are null if no fraudster is reachable.
    """
    accounts = select_users(graph.nodes)
    nearest_df = find_nearest_target(
        symmetrize_edges(graph.typed(TRANSFER)), accounts.filter("flagged")
    )
    return accounts.select("id").join(nearest_df, "id", "left")
