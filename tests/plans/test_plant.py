"""Tests for plant loading and for embedding-based results, which have no SQL reference."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from knotwork.__main__ import main
from knotwork.algorithms.components import split_by_component
from knotwork.algorithms.shrinking import trim_sources_and_sinks
from knotwork.plans.plant import job, loading, queries, sql
from knotwork.sources.schemas import SchemaMismatchError
from knotwork.sources.tables import read_table
from tests import brute_force
from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    frame,
    rows,
    fetch_sql_rows,
    write_tables,
)


def reference_top_k_scores(vectors: dict, k: int) -> dict:
    scores = defaultdict(list)
    for node, _, _, score in brute_force.nearest_vectors(vectors, k):
        scores[node].append(score)
    return scores


def test_machine_twins_have_high_recall_on_large_dataset(spark, large_dir):
    actual = rows(queries.plant_machine_twins(spark, large_dir))
    vectors = np.array([row[2] for row in actual if row[5]])
    assert brute_force.recall_at_k(vectors, [row[5] for row in actual if row[5]]) >= 0.9


def test_bottlenecks_and_loop_breaking_feeds(spark, any_dir):
    feeds = fetch_sql_rows(f"{sql.WITH_PLANT} SELECT src, dst FROM flow", any_dir)
    machines = fetch_sql_rows("SELECT DISTINCT machine_id FROM machines", any_dir)
    scores = brute_force.betweenness(feeds)
    actual = rows(queries.plant_flow_bottlenecks(spark, any_dir))
    assert_rows_equal(actual, [(machine, scores[machine]) for (machine,) in machines])
    marked_feeds = rows(queries.plant_loop_breaking_feeds(spark, any_dir))
    brute_force.assert_valid_feedback_arc_set(feeds, marked_feeds)


def test_single_points_of_failure(spark, any_dir):
    feeds = fetch_sql_rows(f"{sql.WITH_PLANT} SELECT src, dst FROM flow", any_dir)
    machine_ids = [
        row[0]
        for row in fetch_sql_rows("SELECT DISTINCT machine_id FROM machines", any_dir)
    ]
    actual = rows(queries.plant_single_points_of_failure(spark, any_dir))
    assert actual == brute_force.dominators(machine_ids, feeds)


def test_trimming_splits_largest_component_for_cycle_detection(spark, large_dir):
    feeds = fetch_sql_rows(
        f"{sql.WITH_PLANT} SELECT src, dst FROM flow WHERE src != dst", large_dir
    )
    edges = frame(spark, feeds, "src BIGINT, dst BIGINT")
    original_max_size, trimmed_max_size = (
        max(
            size
            for _, size in rows(
                split_by_component(df).small.groupBy("component").count()
            )
        )
        for df in (edges, trim_sources_and_sinks(edges))
    )
    assert trimmed_max_size < original_max_size / 10


def test_second_merge_reports_no_new_nodes(spark, awkward_dir, scratch_store):
    labels = [row[0] for row in rows(queries.plant_merge_nodes(spark, awkward_dir))]
    created_counts = [labels.count("Machine"), labels.count("Sensor"), 0, 0]
    expected = list(zip(range(1, 5), ["Machine", "Sensor"] * 2, created_counts))
    assert rows(scratch_store.read("merge_report")) == expected


def test_risk_job_applies_options_and_stores_results_as_node_properties(
    spark, tmp_path, store
):
    machines = [(1, 1, "Press"), (2, 2, "Saw"), (3, 3, "Spare")]
    main(["plant-load", write_tables(tmp_path / "a", machines=machines), store.root])
    feeds_dir = write_tables(tmp_path / "b", machine_feeds=[(1, 1, 2, 50)])
    main(
        [
            "plant-risk",
            feeds_dir,
            store.root,
            "--damping",
            "0.5",
            "--embedding-size",
            "3",
        ]
    )
    graph = store.load_graph("plant")
    nodes = graph.nodes.selectExpr("machine_type", "pagerank", "size(embedding)")
    assert rows(nodes) == [("Press", 0.5, 3), ("Saw", 0.75, 3), ("Spare", None, None)]


def test_incremental_load_accepts_feeds_between_existing_machines(
    spark, tmp_path, store
):
    first_dir = write_tables(
        tmp_path / "first",
        machines=[(1, 1, "Press"), (2, 2, "Saw")],
        machine_feeds=[(5, 1, 2, 50)],
        sensor_logs=[(1, 3, "noise", 1.0, "n/a"), (1, 3, None, 1.0, None)],
    )
    second_dir = write_tables(
        tmp_path / "second", machine_feeds=[(4, 1, 2, 9), (6, 2, 1), (7, 2, 3)]
    )
    loading.load_plant_graph(spark, first_dir, store.root)
    reasons = store.read(loading.GRAPH, loading.REJECTED_READINGS_TABLE).select(
        "reason"
    )
    assert rows(reasons) == [("null in reading_type, ts",)]

    plant_store = loading.PlantGraphStore(
        loading.load_plant_graph(spark, second_dir, store.root)
    )
    assert rows(plant_store.feeds()) == [(1, 2, 50, 5), (2, 1, None, 6)]
    rejected = store.read(loading.GRAPH, loading.REJECTED_FEEDS_TABLE)
    assert rows(rejected) == [(7, 2, 3, None, "unknown_end")]
    expected_nodes = [("Machine", 1), ("Machine", 2), ("Machine", 3), ("Sensor", 1)]
    assert (
        rows(plant_store.workflow().nodes.select("label", "number")) == expected_nodes
    )


def test_reload_overwrites_tables_only_if_schemas_match(spark, tmp_path, store):
    loading.reload_plant_tables(
        spark, write_tables(tmp_path / "a", sensors=[(1, "x")]), store.root
    )
    invalid_dir = write_tables(tmp_path / "b", sensors=[(2, "y")])
    pq.write_table(
        create_arrow_table([], "write_seq STRING"),
        f"{invalid_dir}/machine_feeds.parquet",
    )
    with pytest.raises(SchemaMismatchError, match="machine_feeds"):
        loading.reload_plant_tables(spark, invalid_dir, store.root)
    assert rows(store.read(loading.PLANT_TABLES_DATASET, "sensors")) == [(1, "x")]

    loading.reload_plant_tables(spark, write_tables(tmp_path / "c"), store.root)
    assert rows(store.read(loading.PLANT_TABLES_DATASET, "sensors")) == []


def test_raw_readings_are_parsed_or_quarantined(spark, tmp_path, store):
    # The malformed lines are synthetic test data.
    lines = [
        "SRC_SENSOR_ID,DST_MACHINE_ID,READING_TYPE,READING_VALUE,TS",
        "9007199254740993  ,2 , Noise  ,1.5  ,2024-03-09T16:05:00+02:00  ",
        "1,2,noise,loud,2024-03-09T14:05:00Z",
        "1,2,noise,1.5,2024-02-30T14:05:00Z",
        "1,2,noise,1.5,2024-03-09T14:05:00Z,surplus",
    ]
    (tmp_path / "readings.csv").write_bytes("\r\n".join(lines).encode())
    loading.load_readings(spark, str(tmp_path / "readings.csv"), store.root)
    [(*values, timestamp)] = rows(
        store.read(loading.READINGS_DATASET, loading.VALID_TABLE)
    )
    assert (*values, str(timestamp)) == (
        9007199254740993,
        2,
        " Noise",
        1.5,
        "2024-03-09 14:05:00",
    )
    quarantined = store.read(loading.READINGS_DATASET, loading.QUARANTINE_TABLE).select(
        "raw.*"
    )
    assert rows(quarantined.select("reading_value", "ts", "malformed_record")) == [
        ("1.5", "2024-02-30T14:05:00Z", None),
        ("1.5", "2024-03-09T14:05:00Z", lines[-1]),
        ("loud", "2024-03-09T14:05:00Z", None),
    ]


def test_new_endpoints_are_merged_without_rescanning_readings(spark, tmp_path, store):
    readings = [(n % 2, 1, "noise", float(n), "noon") for n in range(20)]
    logs = read_table(
        spark, write_tables(tmp_path / "in", sensor_logs=readings), "sensor_logs"
    )
    nodes = (
        loading.PlantGraphStore(store).merge_readings(logs).append[loading.NODES_TABLE]
    )
    assert rows(nodes.select("label", "number")) == [
        ("Machine", 1),
        ("Sensor", 0),
        ("Sensor", 1),
    ]
    assert not set(nodes.inputFiles()) & set(logs.inputFiles())
