"""Tests for graph updates and column functions."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from knotwork import Graph
from knotwork.functions.labels import has_label
from knotwork.functions.money import rounded_ratio, total
from knotwork.functions.times import parse_iso_instant
from tests.awkward import TIMESTAMP_STRINGS
from tests.support import create_edges_df, frame, rows


@pytest.fixture
def graph(spark) -> Graph:
    nodes = [(1, ["B", "A"], 10), (2, [None], 20), (3, [], None)]
    schema = "id BIGINT, labels ARRAY<STRING>, size INT"
    return Graph(frame(spark, nodes, schema), create_edges_df(spark, []))


def test_with_label_is_idempotent(graph):
    has_positive_size = F.col("size") > 0
    labelled = graph.with_label("A", has_positive_size).with_label(
        "A", has_positive_size
    )
    assert rows(labelled.nodes.drop("size")) == [
        (1, ["B", "A"]),
        (2, [None, "A"]),
        (3, []),
    ]


def test_negated_has_label_keeps_nodes_with_null_label(graph):
    assert rows(graph.nodes.filter(~has_label("A")).select("id")) == [(2,), (3,)]


def test_with_property_updates_only_matching_nodes(graph):
    condition = F.col("id") == 1
    updated = graph.with_property("size", F.lit(0), condition).with_property(
        "new", F.lit("x"), condition
    )
    assert rows(updated.nodes.drop("labels")) == [
        (1, 0, "x"),
        (2, 20, None),
        (3, None, None),
    ]


def test_with_results_overwrites_property_without_adding_nodes(spark, graph):
    results_df = frame(spark, [(3, 5), (4, 6)], "id BIGINT, size INT")
    updated = graph.with_results(results_df).with_results(results_df)
    assert rows(updated.nodes.drop("labels")) == [(1, None), (2, None), (3, 5)]


def test_parse_iso_instant_accepts_only_complete_valid_timestamps(spark):
    parsed_df = (
        frame(spark, zip(TIMESTAMP_STRINGS), "ts STRING")
        .select(parse_iso_instant("ts"))
        .dropna()
    )
    expected_ts = datetime(2024, 3, 9, 14, 5)
    assert rows(parsed_df) == [
        (expected_ts,),
        (expected_ts,),
        (datetime(2025, 1, 1, 5, 29, 59),),
    ]


def test_rounded_ratio_is_null_when_amounts_sum_to_zero(spark):
    amounts_df = frame(
        spark, zip([0.1, 0.2, -0.3, None, math.nan, math.inf]), "amount DOUBLE"
    )
    agg_df = amounts_df.agg(
        rounded_ratio(F.lit(1.0), total("amount")), total("amount", F.lit(False))
    )
    assert rows(agg_df) == [(None, 0.0)]


def test_rounded_ratio_rounds_half_up(spark):
    assert rows(spark.range(1).select(rounded_ratio(F.lit(1), F.lit(16)))) == [(0.063,)]
