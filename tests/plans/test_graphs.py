"""Tests for building graphs from arbitrary CSV tables and running algorithms, on synthetic data."""

from __future__ import annotations

import json
from dataclasses import asdict
from datetime import date
from unittest.mock import patch

import pytest

from knotwork import Graph
from knotwork.__main__ import main
from knotwork.plans.graphs.building import REJECTED, EdgeTable, NodeTable, build_graph
from knotwork.plans.graphs.queries import graph_run_algorithm_job
from knotwork.plans.graphs.running import run_algorithm
from knotwork.sources import records
from tests import brute_force
from tests.support import assert_rows_equal, frame, rows, fetch_sql_rows

FILES = {
    "people.csv": "ID,full.name,zip\r\n1,Ann,007\n2,Bo,\r\n2,Al,8\n,Nobody,\n3,Cy,\n",
    "clubs.csv": "code,zip,type\nx,12,chess\n1,,choir\n",
    "members.csv": "who,club,since\n1,x,2024-01-02\n01 ,1,\n1,x,2024-01-02\n,x,\n9,x,\nAnn,x,\n",
}


def make_club_tables(directory) -> tuple[list[NodeTable], list[EdgeTable]]:
    for name, text in FILES.items():
        (directory / name).write_bytes(text.encode())
    people, clubs, members = (str(directory / name) for name in FILES)
    nodes = [NodeTable(people, "Person", "id"), NodeTable(clubs, "Club", "code")]
    return nodes, [EdgeTable(members, "IN", "Person", "who", "Club", "club")]


def test_build_graph_maps_table_columns_to_properties(spark, tmp_path, store):
    store.write("clubs", spark.range(1))
    report = build_graph(store, "clubs", *make_club_tables(tmp_path))
    assert rows(report) == [("Club", 2, 2, 0), ("IN", 6, 3, 3), ("Person", 5, 3, 2)]
    graph = store.load_graph("clubs")
    assert graph.nodes.columns == [
        "id",
        "labels",
        "ID_",
        "full.name",
        "zip",
        "code",
        "type_",
    ]
    assert rows(graph.nodes.drop("ID_", "code")) == [
        (("Club", "1"), ["Club"], None, None, "choir"),
        (("Club", "x"), ["Club"], None, "12", "chess"),
        (("Person", "1"), ["Person"], "Ann", "007", None),
        (("Person", "2"), ["Person"], "Al", "8", None),
        (("Person", "3"), ["Person"], "Cy", None, None),
    ]
    duplicate_edge = (("Person", "1"), ("Club", "x"), "IN", date(2024, 1, 2))
    assert rows(graph.edges) == [
        (("Person", "1"), ("Club", "1"), "IN", None),
        duplicate_edge,
        duplicate_edge,
    ]
    reasons = [reason for _, reason, _, _ in rows(store.read("clubs", REJECTED))]
    assert reasons == [
        "null end",
        "unknown end",
        "unknown end",
        "null key",
        "repeated key",
    ]
    assert "rows" not in store.row_counts("clubs") and store.unused_folders() == []


def test_build_graph_scans_record_boundaries_and_materializes_once_per_table(
    tmp_path, store, snapshots
):
    with patch.object(
        records, "_beginnings", wraps=records._beginnings
    ) as boundary_scan:
        build_graph(store, "clubs", *make_club_tables(tmp_path))
    assert (boundary_scan.call_count, len(snapshots)) == (len(FILES), len(FILES))


def test_build_graph_reports_null_keys_duplicates_and_empty_tables(tmp_path, store):
    tables = make_club_tables(tmp_path)
    (tmp_path / "people.csv").write_text("id,name\n,Al\n,Al\n,Bo\n1,Di\n1,Cy\n1,Cy\n")
    (tmp_path / "clubs.csv").write_text("code\n")
    (tmp_path / "members.csv").write_text("who,club\n1,x\n1,x\n1,\n")
    report = build_graph(store, "clubs", *tables)
    assert rows(report) == [("Club", 0, 0, 0), ("IN", 3, 0, 3), ("Person", 6, 1, 5)]
    assert rows(store.read("clubs", REJECTED)) == [
        ("IN", "null end", '{"who":"1"}', 1),
        *[("IN", "unknown end", '{"who":"1","club":"x"}', 1)] * 2,
        *[("Person", "null key", '{"name":"Al"}', 1)] * 2,
        ("Person", "null key", '{"name":"Bo"}', 1),
        ("Person", "repeated key", '{"id":1,"name":"Cy"}', 2),
    ]


def test_malformed_edge_fails_build_and_saves_nothing(tmp_path, store):
    tables = make_club_tables(tmp_path)
    # The last record is synthetic and deliberately missing a field.
    (tmp_path / "members.csv").write_text("who,club\n1,x\n1\n")
    with pytest.raises(Exception, match="Malformed record"):
        build_graph(store, "clubs", *tables)
    assert not store.exists("clubs")


def test_cli_builds_graph_and_runs_pagerank(spark, tmp_path, store):
    nodes, edges = (
        [json.dumps(asdict(t)) for t in tables] for tables in make_club_tables(tmp_path)
    )
    main(["build-graph", store.root, "clubs", "--nodes", *nodes, "--edges", *edges])
    options = "--settings", '{"damping": 0.5, "updates": 1}', "--types", "IN"
    main(["run-algorithm", store.root, "clubs", "pagerank", "rank", *options])
    ranks = store.load_graph("clubs").labelled("Club").select("code", "rank")
    assert_rows_equal(rows(ranks), [("1", 0.5 + 0.25 / 3), ("x", 0.5 + 0.5 / 3)])


def test_run_algorithm_overwrites_only_its_output_property(spark, store):
    node_rows = [(n, ["A"] if n < 4 else ["B"], f"n{n}") for n in range(1, 6)]
    nodes = frame(spark, node_rows, "id BIGINT, labels ARRAY<STRING>, score STRING")
    edges = frame(
        spark,
        [(1, 2, "T"), (2, 3, "U"), (3, 4, "T")],
        "src LONG, dst LONG, type STRING",
    )
    saved = store.save_graph("g", Graph(nodes, edges))

    assert run_algorithm(store, "g", "weak-components", "part") == 5
    assert (
        run_algorithm(store, "g", "embeddings", "place", settings={"dimension": 3}) == 5
    )
    assert (
        run_algorithm(store, "g", "communities", "part", labels=["A"], types=["T"]) == 3
    )
    updated = store.load_graph("g")
    actual = rows(updated.nodes.selectExpr(*nodes.columns, "size(place)", "part"))
    assert actual == [
        (*node, 3, community)
        for node, community in zip(node_rows, [1, 1, 3, None, None])
    ]
    assert set(updated.edges.inputFiles()) == set(saved.edges.inputFiles())
    assert store.unused_folders() == []


@pytest.mark.parametrize("algorithm, name", [("astrology", "sign"), ("pagerank", "ID")])
def test_rejects_unknown_algorithm_or_reserved_property(store, algorithm, name):
    with pytest.raises(ValueError, match=f"{algorithm}|{name}"):
        run_algorithm(store, "g", algorithm, name)


def test_algorithm_job_matches_brute_force_on_saved_graphs(spark, any_dir):
    sql_by_graph = {
        "payments": (
            "SELECT node_id, list_contains(node_labels, 'User') FROM pay_nodes",
            "SELECT src_id, dst_id, rel_type = 'P2P' FROM pay_edges",
        ),
        "transit": (
            "SELECT station_id, true FROM stations",
            "SELECT source_node_id, target_node_id, true FROM station_links",
        ),
    }
    algorithms = (
        brute_force.weak_components,
        brute_force.strong_components,
        brute_force.pagerank,
    )
    expected = []
    for name, (node_sql, edge_sql) in sql_by_graph.items():
        node_mask = dict(fetch_sql_rows(node_sql, any_dir))
        valid_edges = [
            edge
            for edge in fetch_sql_rows(edge_sql, any_dir)
            if node_mask.keys() >= {*edge[:2]}
        ]
        nodes = [node for node in node_mask if node_mask[node]]
        edges = [
            (a, b, 1.0)
            for a, b, selected in valid_edges
            if selected and node_mask[a] and node_mask[b]
        ]
        results, out_degrees = [
            algorithm(nodes, edges) for algorithm in algorithms
        ], dict.fromkeys(node_mask, 0)
        for source, _, _ in valid_edges:
            out_degrees[source] += 1
        expected += [
            (name, n, *(result.get(n) for result in results), out_degrees[n])
            for n in node_mask
        ]
    assert_rows_equal(rows(graph_run_algorithm_job(spark, any_dir)), expected)
