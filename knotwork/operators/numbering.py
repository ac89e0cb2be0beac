"""Assign 64-bit node ids without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.graph import Graph
from knotwork.operators.groups import skew_join
from knotwork.runtime import materialize, snapshot

# monotonically_increasing_id() puts the row number in these low bits and the partition id above.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Add a sequential BIGINT ``output_col`` from ``start``, sorted by the unique key ``order_by``.

    Each range partition numbers its own rows, offset by the sizes of the preceding partitions.
    The partitions are materialized first, because their bounds are sampled and could change on
    recomputation. Only one count per partition is collected to the driver.
    """
    indexed_df = materialize(
        df.orderBy(*order_by).withColumn("_place", F.monotonically_increasing_id())
    )
    partition_expr = f"int(shiftright(_place, {_ROW_BITS}))"
    partition_sizes = dict(indexed_df.groupBy(F.expr(partition_expr)).count().collect())
    preceding_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets_sql = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_sizes, initial=start)
    )
    row_number = F.expr(
        f"array({offsets_sql})[{partition_expr}] + (_place & {2**_ROW_BITS - 1})"
    )
    return indexed_df.withColumn(output_col, row_number).drop("_place")


def merge_id_spaces(edges: DataFrame, labels: Sequence[str]) -> Graph:
    """Build one graph from edges between node types that have separate id spaces.

    ``edges`` identifies each endpoint by one of ``labels`` and a number:
    ``src_label, src, dst_label, dst``. The endpoints become nodes with columns
    ``id, labels, label, number``, whose ids sort by label and then by number. If the labels' id
    ranges fit in 64 bits together, each label gets a fixed offset, which avoids a join; otherwise
    the nodes are renumbered.
    """
    edges_snapshot = snapshot(
        edges, low=F.min(F.least("src", "dst")), high=F.max(F.greatest("src", "dst"))
    )
    min_id = edges_snapshot.metrics["low"] or 0
    edges = edges_snapshot.frame
    range_size = (edges_snapshot.metrics["high"] or 0) - min_id + 1
    endpoints_df = edges.selectExpr(
        "stack(2, src_label, src, dst_label, dst) AS (label, number)"
    )
    distinct_endpoints_df = endpoints_df.distinct()
    if range_size * len(labels) < 2**63:
        indexed_labels = enumerate(sorted(labels))
        offset_cases = " ".join(
            f"WHEN '{label}' THEN {index * range_size}L"
            for index, label in indexed_labels
        )

        def to_global_id(label_col: str, number_col: str) -> Column:
            return F.expr(
                f"CASE {label_col} {offset_cases} END + ({number_col} - ({min_id}L))"
            )

        nodes = materialize(
            distinct_endpoints_df.withColumn("id", to_global_id("label", "number"))
        )
        edges = edges.withColumns(
            {
                endpoint: to_global_id(f"{endpoint}_label", endpoint)
                for endpoint in ("src", "dst")
            }
        )
    else:
        nodes = number_rows(distinct_endpoints_df, ["label", "number"], "id")
        for endpoint in ("src", "dst"):
            joined_df = skew_join(
                edges,
                nodes.toDF(f"{endpoint}_label", endpoint, "id"),
                [f"{endpoint}_label", endpoint],
            )
            edges = joined_df.withColumn(endpoint, F.col("id")).drop("id")
    nodes = nodes.selectExpr("id", "array(label) AS labels", "label", "number")
    return Graph(nodes, edges.drop("src_label", "dst_label"))
