"""Entity resolution rules for linking accounts likely to be controlled by the same people."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.graph import Graph
from knotwork.operators.frames import union_all
from knotwork.operators.groups import skew_join, top_per_group
from knotwork.operators.merge import find_new_rows
from knotwork.operators.patterns import (
    count_common_neighbors,
    find_hubs,
    shared_neighbor_pairs,
)
from knotwork.operators.projection import (
    symmetrize_edges,
    edges_among,
    canonicalize_edges,
)
from knotwork.plans.payments.model import (
    CARD,
    DEVICE,
    IDENTIFIERS,
    SHARED_CARD_LINK,
    SHARED_IDS_LINK,
    TRANSFER,
    USER,
)
from knotwork.runtime import materialize
from knotwork.sources.store import ChangeSet, Store

LINK_TABLE = "edges_derived"
_EDGE_COUNT_COL = "parallel"


@dataclass(frozen=True)
class LinkRules:
    """Criteria for linking two accounts by their shared identifiers.

    They must share a *personal* identifier with in-degree at most ``max_in_degree``, which excludes
    hubs such as public terminals, and at least ``min_shared`` identifiers in total, hubs included.
    """

    personal: tuple[str, ...] = (CARD, DEVICE)
    identifiers: tuple[str, ...] = IDENTIFIERS
    max_in_degree: int = 10
    min_shared: int = 3


DEFAULT_RULES = LinkRules()


def shared_card_links(graph: Graph) -> DataFrame:
    """Link users to payees they share cards with, as ``src, dst, shared`` (the card count).

    The card must be reached through two distinct edges, so a self-transfer counts only if the user
    has parallel edges to a card.
    """
    pairs = _filter_edges_from_users(graph, _transfer_pairs(graph).distinct())
    neighbor_counts = count_common_neighbors(pairs, graph.edges, {"shared": [CARD]})
    return neighbor_counts.select("src", "dst", "shared").unionByName(
        _self_links(graph)
    )


def shared_id_links(graph: Graph, rules: LinkRules = DEFAULT_RULES) -> DataFrame:
    """Link users to accounts by shared identifiers, as ``src < dst, shared`` (identifier count)."""
    graph = _aggregate_parallel_edges(graph, rules)
    pairs = _filter_edges_from_users(
        graph, _shared_personal_id_pairs(graph, rules).select("src", "dst").distinct()
    )
    neighbor_counts = count_common_neighbors(
        pairs, graph.edges, {"shared": rules.identifiers}
    )
    return neighbor_counts.filter(f"shared >= {rules.min_shared}").select(
        "src", "dst", "shared"
    )


def identity_links(graph: Graph, rules: LinkRules = DEFAULT_RULES) -> DataFrame:
    """Return both link types as ``src, dst, type`` edges, scanning the graph's edges once."""
    graph = _aggregate_parallel_edges(graph, rules, TRANSFER, CARD)
    card_type_expr = f"'{SHARED_CARD_LINK}' AS type"
    transfer_pairs = _transfer_pairs(graph).selectExpr("*", card_type_expr)
    shared_id_pairs = _shared_personal_id_pairs(graph, rules).selectExpr(
        "src", "dst", f"'{SHARED_IDS_LINK}' AS type"
    )
    candidates = _filter_edges_from_users(
        graph, transfer_pairs.unionByName(shared_id_pairs).distinct()
    )
    types_by_column = {"identifiers": rules.identifiers, "cards": [CARD]}
    link_condition = (
        f"if(type = '{SHARED_CARD_LINK}', cards > 0, identifiers >= {rules.min_shared})"
    )
    links = count_common_neighbors(candidates, graph.edges, types_by_column).filter(
        link_condition
    )
    self_loops = _self_links(graph, _EDGE_COUNT_COL).selectExpr(
        "src", "dst", card_type_expr
    )
    return links.select(self_loops.columns).unionByName(self_loops)


def link_evidence(graph: Graph, loosest_rules: LinkRules) -> DataFrame:
    """Return ``src < dst, by_card, rarest, shared`` for user pairs ``loosest_rules`` might link.

    ``rarest`` is the minimum in-degree of the shared personal identifiers and ``shared`` counts all
    shared identifiers, so stricter thresholds can be applied by filtering the result.
    """
    graph = _aggregate_parallel_edges(graph, loosest_rules, TRANSFER, CARD)
    in_degrees = find_hubs(graph.edges, 0, _EDGE_COUNT_COL).toDF("neighbor", "rarest")
    shared_id_pairs = skew_join(
        _shared_personal_id_pairs(graph, loosest_rules), in_degrees, "neighbor"
    )
    transfer_pairs = canonicalize_edges(_transfer_pairs(graph)).withColumn(
        "paid", F.lit(True)
    )
    by_pair = edges_among(
        union_all([shared_id_pairs, transfer_pairs]), graph.labelled(USER)
    ).groupBy("src", "dst")
    pairs = by_pair.agg(
        F.expr("min(rarest) AS rarest"), F.expr("count(paid) > 0 AS paid")
    )
    types_by_column = {"shared": loosest_rules.identifiers, "cards": [CARD]}
    neighbor_counts = count_common_neighbors(pairs, graph.edges, types_by_column)
    return neighbor_counts.selectExpr(
        "src", "dst", "paid AND cards > 0 AS by_card", "rarest", "shared"
    )


def build_link_changes(store: Store, name: str, links: DataFrame) -> ChangeSet:
    """Build a change set that appends the ``links`` missing from the stored graph ``name``."""
    return ChangeSet(
        append={
            LINK_TABLE: find_new_rows(links, store.read(name, LINK_TABLE, like=links))
        }
    )


def merge_links(store: Store, name: str, links: DataFrame) -> DataFrame:
    """Merge ``links`` into the store and return every stored link with its ``merge_state``.

    The state is ``created`` for a new link, ``matched`` for an existing link that is also in
    ``links``, and ``kept`` for one found only by an earlier run.
    """
    links = materialize(links)
    existing_links = store.read(name, LINK_TABLE, like=links)
    store.commit(name, build_link_changes(store, name, links))
    state_expr = (
        "CASE WHEN old IS NULL THEN 'created' WHEN found THEN 'matched' ELSE 'kept' END"
    )
    return (
        store.read(name, LINK_TABLE)
        .join(existing_links.selectExpr("*", "true AS old"), links.columns, "left")
        .join(links.selectExpr("*", "true AS found"), links.columns, "left")
        .selectExpr(*links.columns, f"{state_expr} AS merge_state")
    )


def summarize_merge(merged_links: DataFrame) -> DataFrame:
    """Summarize a :func:`merge_links` result as ``type, matched, created, found`` counts."""
    return merged_links.groupBy("type").agg(
        F.expr("count_if(merge_state = 'matched') AS matched"),
        F.expr("count_if(merge_state = 'created') AS created"),
        F.expr("count_if(merge_state != 'kept') AS found"),
    )


def find_likely_duplicates(
    graph: Graph, k: int = 10, rules: LinkRules = DEFAULT_RULES
) -> DataFrame:
    """Return each user's top ``k`` matches by identifiers, as ``src, rank, dst, similarity``.

    Users who share a non-hub identifier are candidates, ranked by the Jaccard index of their full
    identifier sets, hubs included. Candidate generation already counts the shared non-hub
    identifiers, so only the hubs remain to be compared.
    """
    hubs = find_hubs(graph.edges, rules.max_in_degree)
    identifier_edges = skew_join(graph.typed(*rules.identifiers), hubs, "dst", "left")
    type_expr = "if(in_degree IS NULL, 'rare', 'hub') AS type"
    identifier_edges = materialize(identifier_edges.selectExpr("src", "dst", type_expr))
    rare_edges = identifier_edges.filter("type = 'rare'")
    # Hubs are already filtered out, so pass no edges for the in-degree count.
    shared_id_pairs = shared_neighbor_pairs(
        rare_edges, graph.edges.limit(0), rules.max_in_degree
    )
    pairs = shared_id_pairs.groupBy("src", "dst").agg(F.expr("count(neighbor) AS rare"))
    types_by_column = {"rare": ["rare"], "hub": ["hub"]}
    # Materialize the user filter so its join runs once, outside the task with a skewed user's edges.
    neighbor_counts = count_common_neighbors(
        pairs,
        identifier_edges,
        types_by_column,
        filter_ends=lambda endpoints: materialize(
            _filter_edges_from_users(graph, endpoints)
        ),
    )
    similarity_expr = "(rare + hub) / (rare_either + hub_either) AS similarity"
    scored_pairs = symmetrize_edges(
        neighbor_counts.selectExpr("src", "dst", similarity_expr)
    )
    top_matches = top_per_group(scored_pairs, ["src"], [F.desc("similarity"), "dst"], k)
    return top_matches.select("src", "rank", "dst", "similarity")


def _aggregate_parallel_edges(
    graph: Graph, rules: LinkRules, *extra_types: str
) -> Graph:
    """Collapse parallel edges into one row with a count, materialized for reuse across rules.

    Edge types outside ``rules`` and ``extra_types`` only affect in-degrees, so they are aggregated
    into one row per destination, with null source and type.
    """
    is_needed = F.col("type").isin(*rules.personal, *rules.identifiers, *extra_types)
    src_col, type_col = (
        F.when(is_needed, F.col(name)).alias(name) for name in ("src", "type")
    )
    aggregated_edges = graph.edges.groupBy(src_col, "dst", type_col).agg(
        F.count("*").alias(_EDGE_COUNT_COL)
    )
    return Graph(graph.nodes, materialize(aggregated_edges))


def _transfer_pairs(graph: Graph) -> DataFrame:
    return graph.typed(TRANSFER).filter("src != dst").select("src", "dst")


def _shared_personal_id_pairs(graph: Graph, rules: LinkRules) -> DataFrame:
    personal_edges = graph.typed(*rules.personal)
    return shared_neighbor_pairs(
        personal_edges, graph.edges, rules.max_in_degree, _EDGE_COUNT_COL
    )


def _self_links(graph: Graph, weight_expr: str = "1") -> DataFrame:
    """Return self-loops for users with a self-transfer, counting their cards with parallel edges."""
    card_edge_counts = (
        graph.typed(CARD)
        .groupBy("src", "dst")
        .agg(F.expr(f"sum({weight_expr}) AS edges"))
    )
    duplicate_card_counts = (
        card_edge_counts.filter("edges > 1")
        .groupBy("src")
        .agg(F.expr("count(*) AS shared"))
    )
    self_transfers = _filter_edges_from_users(
        graph, graph.typed(TRANSFER).filter("src = dst")
    )
    linked_users = duplicate_card_counts.join(
        self_transfers.select("src").distinct(), "src"
    )
    return linked_users.selectExpr("src", "src AS dst", "shared")


def _filter_edges_from_users(graph: Graph, edges: DataFrame) -> DataFrame:
    return skew_join(
        edges, graph.labelled(USER).selectExpr("id AS src"), "src", "left_semi"
    )
