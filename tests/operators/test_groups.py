"""Tests for per-group operators and how their query plans handle data skew."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from knotwork.operators.groups import skew_join, top_per_group, with_group_totals
from knotwork.operators.projection import edges_among
from tests.support import get_executed_plan, frame, rows, settings

# Lower the thresholds so that a small table behaves like one too large to broadcast.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed edge DataFrame in which a third of the edges point to node 0."""
    ids = spark.range(90_000, numPartitions=8)
    return ids.selectExpr(
        "id AS src", "if(id % 3 = 0, 0, id) AS dst", "md5(string(id)) AS note"
    )


def test_skew_join_is_null_safe(spark):
    left = frame(spark, [(1,), (None,), (2,)], "key INT")
    right = frame(spark, [(1, "one"), (None, "none")], "key INT, name STRING")
    assert rows(skew_join(left, right, "key", "left")) == [
        (None, "none"),
        (1, "one"),
        (2, None),
    ]


def test_with_group_totals_splits_skewed_partition(spark, skewed):
    with settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" in get_executed_plan(
            with_group_totals(skewed, "dst", size=F.count("*"))
        )


def test_edges_among_splits_skewed_partition(spark, skewed):
    nodes = skewed.selectExpr("src + 0 * dst AS id").distinct()
    with settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" in get_executed_plan(edges_among(skewed, nodes))


def test_top_per_group_applies_limit_before_shuffle(skewed):
    top_df = top_per_group(skewed, ["dst"], [F.desc("src")], 2)
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)
    assert rows(top_df.filter("dst = 0").select("rank", "src")) == [
        (1, 89_997),
        (2, 89_994),
    ]
