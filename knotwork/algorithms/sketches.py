"""Estimate how many other nodes share a neighbour with each node, without enumerating pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.operators.groups import skew_join
from knotwork.runtime import materialize

# 2^12 registers give a standard error of 1.6%.
_REGISTER_BITS = 12


def estimate_shared_neighbor_reach(edges: DataFrame) -> DataFrame:
    """Return ``id, neighbors, reach`` for each source node.

    ``neighbors`` counts its distinct targets. ``reach`` estimates how many other sources point to
    any of them, by merging the HyperLogLog sketches of the shared targets. The estimate is clamped
    between the maximum and the sum of the per-target counts of other sources.
    """
    distinct_edges = materialize(edges.select("src", "dst").distinct())
    sketch = F.expr(f"hll_sketch_agg(xxhash64(src), {_REGISTER_BITS}) AS sketch")
    shared_targets = (
        distinct_edges.groupBy("dst")
        .agg(F.expr("count(*) - 1 AS others"), sketch)
        .filter("others > 0")
    )
    estimate_expr = "hll_sketch_estimate(hll_union_agg(sketch)) - 1"
    reach_expr = (
        f"greatest(0L, max(others), least(sum(others), {estimate_expr})) AS reach"
    )
    by_source = skew_join(distinct_edges, shared_targets, "dst", "left").groupBy(
        F.col("src").alias("id")
    )
    return by_source.agg(F.expr("count(*) AS neighbors"), F.expr(reach_expr))
