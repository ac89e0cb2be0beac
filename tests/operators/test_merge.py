"""Tests for the merge and row numbering operators."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from knotwork.operators.merge import get_latest_records, find_new_rows
from knotwork.operators.numbering import merge_id_spaces, number_rows
from knotwork.operators.patterns import expand
from tests import support
from tests.support import frame, rows

WRITE_SCHEMA = "sequence INT, key INT, value INT"
nullable_small_int_strategy = st.none() | st.integers(0, 3)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(nullable_small_int_strategy, nullable_small_int_strategy), max_size=12
    ),
    st.randoms(),
)
def test_keeps_latest_record_with_duplicate_and_out_of_order_writes(
    spark, changes, rng
):
    writes = [(sequence, *change) for sequence, change in enumerate(changes)]
    incoming = rng.sample(2 * writes, 2 * len(writes))
    split_index = rng.randint(0, len(incoming))
    stored = frame(spark, [], WRITE_SCHEMA)
    for batch in (incoming[:split_index], incoming[split_index:]):
        stored = get_latest_records(
            stored.union(frame(spark, batch, WRITE_SCHEMA)), ["key"], "sequence"
        )
    assert rows(stored) == sorted({write[1]: write for write in writes}.values())


def test_find_new_rows_matches_stored_nulls_and_nans(spark):
    schema = "name STRING, value DOUBLE"
    existing = [(None, math.nan), ("a", None)]
    incoming = frame(spark, [*existing, ("A", None), ("A", None), ("a", 0.0)], schema)
    assert rows(find_new_rows(incoming, frame(spark, existing, schema))) == [
        ("A", None),
        ("a", 0.0),
    ]


@pytest.mark.parametrize("narrowed", [False, True])
def test_find_new_rows_keeps_one_intact_row_per_new_edge_case_key(spark, narrowed):
    schema = "name STRING, value DOUBLE, low INT, high INT"
    existing = [
        (None, math.nan, 1, 2),
        ("a", 0.0, 1, 2),
        ("a", 0.0, 3, 4),
        ("gone", 1.0, 1, 2),
    ]
    duplicates = [(None, None, None, 2), (None, None, 3, None)]
    incoming = frame(
        spark, [(None, math.nan), ("a", -0.0), ("", 0.0, 5, 6), *duplicates], schema
    )
    stored = frame(spark, existing, schema)
    keys = ["name", "value"]
    deduplicated_row, unique_row = rows(
        find_new_rows(incoming, stored, keys, narrowed=narrowed)
    )
    assert deduplicated_row in duplicates and unique_row == ("", 0.0, 5, 6)
    assert rows(find_new_rows(incoming.limit(0), stored, keys, narrowed=narrowed)) == []
    assert (
        find_new_rows(incoming, stored.limit(0), keys, narrowed=narrowed).count() == 4
    )


def test_narrowed_merge_scans_each_side_once_and_shuffles_once(spark):
    incoming, stored = (
        spark.range(n, 9).selectExpr("id", "id % 2 AS odd") for n in (0, 4)
    )
    plan = support.get_physical_plan(
        find_new_rows(incoming, stored, ["id"], narrowed=True)
    )
    assert (plan.count("Range ("), plan.count("Exchange")) == (2, 1)


def test_row_numbers_are_exact_and_consecutive_across_partitions(spark):
    keys = spark.range(5000).selectExpr("xxhash64(id) AS key")
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = number_rows(keys, ["key"], "number", start=10**18)
    assert len(numbered.inputFiles()) > 1
    assert [number for _, number in rows(numbered)] == list(
        range(10**18, 10**18 + 5000)
    )


@pytest.mark.parametrize(
    ("low", "high"), [(-4, 9), (2**63 - 9, 2**63 - 1), (-(2**63), 2**63 - 1)]
)
def test_merged_ids_are_unique_across_labels_and_preserve_order(spark, low, high):
    edges = [("a", high, "a", low), ("b", low, "a", low), ("b", high, "a", high)]
    schema = "src_label STRING, src BIGINT, dst_label STRING, dst BIGINT"
    graph = merge_id_spaces(frame(spark, edges, schema), ["b", "a"])
    sorted_nodes = [
        row[1:] for row in rows(graph.nodes.select("id", "label", "number"))
    ]
    assert sorted_nodes == [("a", low), ("a", high), ("b", low), ("b", high)]
    triplets = expand(graph.nodes, graph.edges, graph.nodes)
    assert (
        rows(triplets.select("src_label", "src_number", "dst_label", "dst_number"))
        == edges
    )
