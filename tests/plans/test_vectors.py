"""Tests for the approximate nearest-neighbour graph of stored vectors."""

from __future__ import annotations

import numpy as np
import pytest
from knotwork.algorithms.tiles import TopKSearch
from knotwork.runtime import materialize
from tests.support import frame, get_physical_plan, rows, settings


def test_group_is_split_into_tiles_before_shuffle(spark):
    columns = "id", "id DIV 3000 AS group", "array(rand(1)) AS vector", "0D AS floor"
    vectors = materialize(spark.range(3000).selectExpr(*columns))
    search = TopKSearch(
        ["group", "vector"], lambda a, b: np.ones((len(a), len(b))), 1, 9, 500
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        matches = search.compare(vectors, vectors, ["group"], 3000, few_buckets=True)
        [shuffle] = [
            line
            for line in get_physical_plan(matches).splitlines()
            if "hashpart" in line
        ]
    assert "tile" in shuffle
