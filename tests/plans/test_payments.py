"""Tests for the fraud job on a small, hand-checkable graph and for scores with no SQL reference."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations, product

import pyarrow.parquet as pq
import pytest

from knotwork import Graph
from knotwork.operators.patterns import MAX_PACKED_NEIGHBORS
from knotwork.plans.payments import exploration, job, links, queries
from knotwork.plans.payments.links import LinkRules
from knotwork.plans.payments.model import FLAG, FRAUD_RISK_USER, LINKS, read_graph
from knotwork.sources.schemas import SCHEMAS, SchemaMismatchError
from tests import brute_force
from tests.support import frame, get_physical_plan, rows, fetch_sql_rows, write_tables

USERS = [*range(1, 10), *range(11, 20)]
HOLDERS = {
    "HAS_CC": {101: [1, 2], 102: [3, 4], 103: [5], 104: [8, 9]},
    "USED": {201: [2, 3], 202: [5, 6, *range(11, 20)]},
    "HAS_IP": {301: [2, 3], 302: [2, 3], 303: [5, 6], 304: [5, 6], 305: [3, 4]},
}
TRANSFERS = [(1, 2, 100), (1, 2, 50), (2, 3, 40), (4, 1, 50), (5, 5, 10), (7, 1, 30)]
TRANSFERS += [(5, 6, 120), (8, 9, 100)]


@pytest.fixture
def small_export(spark, tmp_path) -> str:
    """Write a small payments export and return its directory.

    Users 1 and 7 are flagged. Users 5 and 6 share three identifiers, but device 202 is a hub.
    """
    edges = [(src, dst, "P2P", float(amount)) for src, dst, amount in TRANSFERS]
    nodes = [(user, ["User"], None, int(user in (1, 7))) for user in USERS]
    for edge_type, holders in HOLDERS.items():
        nodes += [(identifier, []) for identifier in holders]
        edges += [
            (user, identifier, edge_type)
            for identifier in holders
            for user in holders[identifier]
        ]
    edge_rows = [(edge_id, *edge) for edge_id, edge in enumerate(edges)]
    return write_tables(tmp_path / "in", pay_nodes=nodes, pay_edges=edge_rows)


def test_fraud_job_writes_links_labels_and_reports(spark, small_export, store):
    job.find_fraud_rings(spark, small_export, store.root)
    graph = store.load_graph(job.GRAPH)
    assert rows(graph.typed(*LINKS).select("src", "dst", "type")) == [
        (1, 2, "P2P_WITH_SHARED_CARD"),
        (2, 3, "SHARED_IDS"),
        (8, 9, "P2P_WITH_SHARED_CARD"),
    ]
    at_risk = graph.labelled(FRAUD_RISK_USER).select("id", "wcc_id", "fraud_risk")
    assert rows(at_risk) == [(1, 1, 1), (2, 1, 1), (3, 1, 1), (7, 7, 1)]
    assert rows(store.read("projection_size")) == [(18, 3)]
    assert rows(store.read("flag_counts")) == [(0, 16, 0), (1, 2, 2)]
    size_buckets = [(" 1", 13, 13, 1), (" 2", 1, 2, 0), (" 3", 1, 3, 3)]
    assert rows(store.read("community_report")) == size_buckets
    assert rows(store.read("flagged_flow_share")) == [(0.75,)]
    assert rows(store.read("total_flow_share")) == [(0.46,)]


def test_missing_flag_column_raises_instead_of_reporting_no_fraud(
    spark, small_export, store
):
    nodes_path = f"{small_export}/pay_nodes.parquet"
    pq.write_table(pq.read_table(nodes_path).drop_columns(FLAG), nodes_path)
    with pytest.raises(SchemaMismatchError, match=FLAG):
        job.find_fraud_rings(spark, small_export, store.root)


def test_higher_max_in_degree_allows_more_links(spark, small_export):
    actual = links.shared_id_links(
        read_graph(spark, small_export), LinkRules(max_in_degree=11)
    )
    assert rows(actual) == [(2, 3, 3), (5, 6, 3)]


def test_identifier_reach_is_close_to_exact_count(spark, any_dir):
    edge_sql = "SELECT src_id, dst_id FROM pay_edges WHERE rel_type IN ('HAS_CC', 'USED', 'HAS_IP')"
    edges = fetch_sql_rows(edge_sql, any_dir)
    identifiers = brute_force.build_adjacency(edges)
    holders = brute_force.build_adjacency(e[::-1] for e in edges)
    actual = rows(exploration.identifier_reach_approx(spark, any_dir))
    assert [row[:2] for row in actual] == sorted(
        (node, len(identifiers[node])) for node in identifiers
    )
    for node, _, reach in actual:
        exact_reach = (
            len(set().union(*(holders[target] for target in identifiers[node]))) - 1
        )
        assert abs(reach - exact_reach) <= 0.06 * exact_reach


def test_transfer_communities(spark, any_dir):
    transfers_clause = "FROM pay_edges WHERE rel_type = 'P2P' AND src_id != dst_id"
    edges = fetch_sql_rows(f"SELECT src_id, dst_id, 1 {transfers_clause}", any_dir)
    actual = rows(exploration.transfer_communities(spark, any_dir))
    assert {row[0]: row[1] for row in actual} == Counter(
        node for edge in edges for node in edge[:2]
    )
    community = {row[0]: row[2] for row in actual}
    reference_modularity = brute_force.modularity(edges, brute_force.louvain(edges))
    assert brute_force.modularity(edges, community) > reference_modularity - 0.03
    component = brute_force.weak_components(community, edges)
    assert all(component[node] == component[label] for node, label in community.items())


def test_merge_reports_count_matched_and_created_edges_per_run(
    spark, awkward_dir, scratch_store
):
    merged = rows(queries.graph_merge_derived_edges(spark, awkward_dir))
    expected_first, expected_second = [], []
    for edge_type in LINKS:
        status_counts = Counter(row[3] for row in merged if row[2] == edge_type)
        matched = status_counts["matched"]
        created = status_counts["created"]
        existing = matched + status_counts["kept"]
        expected_first += [(edge_type, 0, existing, existing)] * bool(existing)
        expected_second += [(edge_type, matched, created, matched + created)] * bool(
            matched + created
        )
    assert expected_first and rows(scratch_store.read("first_run")) == expected_first
    assert rows(scratch_store.read("second_run")) == expected_second


def test_write_report_counts_nodes_written(spark, awkward_dir, scratch_store):
    exploration.graph_write_node_property(spark, awkward_dir)
    sender_filter = "node_id IN (SELECT src_id FROM pay_edges WHERE rel_type = 'P2P')"
    expected = fetch_sql_rows(
        f"SELECT count(*) FROM pay_nodes WHERE {sender_filter}", awkward_dir
    )
    assert rows(scratch_store.read("write_report")) == expected


def test_flagging_users_does_not_require_edge_table(spark, tmp_path):
    nodes = frame(
        spark, [(1, ["User"], None, 1), (2, ["Card"], None, 1)], SCHEMAS["pay_nodes"]
    )
    nodes.write.parquet(f"{tmp_path}/pay_nodes.parquet")
    assert rows(queries.fraud_flag_users(spark, str(tmp_path))) == [(1, 1, 1)]


def test_identity_links_read_materialized_aggregate_instead_of_raw_edges(
    spark, awkward_dir
):
    actual = links.identity_links(read_graph(spark, awkward_dir))
    assert not any("pay_edges" in file for file in actual.inputFiles())


def test_all_edge_types_count_towards_identifier_in_degree_limit(spark):
    nodes = frame(
        spark, [(1, ["User"]), (2, ["User"])], "id BIGINT, labels ARRAY<STRING>"
    )
    card_edges = [(user, card, "HAS_CC") for user in (1, 2) for card in (7, 8, 9)]
    for extra_degree, expected in ((8, [(1, 2, 3)]), (9, [])):
        extra_edges = [
            (n, card, ("P2P", None)[n % 2])
            for n in range(extra_degree)
            for card in (7, 8, 9)
        ]
        edges = frame(
            spark, card_edges + extra_edges, "src BIGINT, dst BIGINT, type STRING"
        )
        assert rows(links.shared_id_links(Graph(nodes, edges))) == expected


def test_backtest_matches_brute_force_for_each_rule_setting(spark, any_dir):
    flags_sql = f"SELECT node_id, {FLAG} = 1 FROM pay_nodes WHERE list_contains(node_labels, 'User')"
    flagged = dict(fetch_sql_rows(flags_sql, any_dir))
    edges = fetch_sql_rows("SELECT src_id, dst_id, rel_type FROM pay_edges", any_dir)
    payees, cards, devices, ips = (
        brute_force.build_adjacency(edge for edge in edges if edge[2] == edge_type)
        for edge_type in ("P2P", "HAS_CC", "USED", "HAS_IP")
    )
    in_degree = Counter(edge[1] for edge in edges)
    candidates = []
    personal_ids = {user: cards[user] | devices[user] for user in flagged}
    for a, b in combinations(flagged, 2):
        if shared_personal_ids := personal_ids[a] & personal_ids[b]:
            has_card_link = cards[a] & cards[b] and (a in payees[b] or b in payees[a])
            shared_ids = (personal_ids[a] | ips[a]) & (personal_ids[b] | ips[b])
            candidates.append(
                (
                    a,
                    b,
                    has_card_link,
                    min(map(in_degree.get, shared_personal_ids)),
                    len(shared_ids),
                )
            )

    expected = []
    for max_in_degree, min_shared in product((5, 10, 20), (2, 3, 4)):
        linked_pairs = [
            e
            for e in candidates
            if e[2] or e[3] <= max_in_degree and e[4] >= min_shared
        ]
        component = brute_force.weak_components(flagged, linked_pairs)
        flagged_counts = Counter(component[user] for user in flagged if flagged[user])
        newly_flagged = sum(
            component[user] in flagged_counts for user in flagged if not flagged[user]
        )
        rediscovered = sum(n for n in flagged_counts.values() if n > 1)
        counts = max(Counter(component.values()).values()), rediscovered, newly_flagged
        expected.append((max_in_degree, min_shared, len(linked_pairs), *counts))
    assert rows(queries.fraud_rule_backtest_job(spark, any_dir)) == expected


def test_likely_duplicates_use_pairwise_intersection_only_for_hubs(spark, small_export):
    plan = get_physical_plan(
        links.find_likely_duplicates(read_graph(spark, small_export))
    )
    assert set(re.findall(r"array_intersect\(src_(\w+)#", plan)) == {"hub"}
    assert "pay_edges" not in plan
    assert "pay_nodes" not in plan


def test_likely_duplicates_use_hash_joins_and_do_not_shuffle_collected_sets(
    spark, small_export
):
    plan = get_physical_plan(
        links.find_likely_duplicates(read_graph(spark, small_export))
    )
    assert set(re.findall(r"ShuffledHashJoin .*, (\w+), BuildRight", plan)) == {
        "LeftSemi",
        "Inner",
    }
    assert not re.search(r"Exchange .*\n.*partial_collect_set", plan)


def test_empty_graph_has_no_likely_duplicates(spark, empty_dir):
    assert rows(links.find_likely_duplicates(read_graph(spark, empty_dir))) == []


@pytest.mark.parametrize(
    ("parallel", "best"), [(11, 2 / 3), (MAX_PACKED_NEIGHBORS + 1, 2 / 4)]
)
def test_likely_duplicates_handle_nulls_duplicate_rows_and_non_user_holders(
    spark, parallel, best
):
    nodes = [(user, ["User"]) for user in (1, 2, 2, 4, 5, None)] + [
        (3, ["Shop"]),
        (6, None),
    ]
    holders = {101: [1, 1, 2, 3, 6, None], 102: [0, 2, 4], 103: [5], None: [2, 4, 5]}
    edges = [
        (src, dst, "HAS_CC") for dst, sources in holders.items() for src in sources
    ]
    edges += [(1, 101, "USED"), (4, 101, None), (5, 101, "P2P")]
    edges += [(1, 301, "HAS_IP")] * parallel + [(2, 301, "HAS_IP"), (5, 301, "HAS_IP")]
    graph = Graph(
        frame(spark, nodes, "id BIGINT, labels ARRAY<STRING>"),
        frame(spark, edges, "src BIGINT, dst BIGINT, type STRING"),
    )
    # A null dst makes users 2 and 5 a candidate pair, but it is included in a neighbor set
    # only for pairs counted with the join strategy.
    assert rows(links.find_likely_duplicates(graph)) == [
        (1, 1, 2, best),
        (2, 1, 1, best),
        (2, 2, 4, 1 / 3),
        (2, 3, 5, 1 / 4),
        (4, 1, 2, 1 / 3),
        (5, 1, 2, 1 / 4),
    ]
