"""Profiling and data quality checks for graphs and their source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.labels import label_set
from knotwork.operators.projection import with_endpoint_flags

NULL_END = "null_end"
UNKNOWN_END = "unknown_end"


def label_counts(nodes: DataFrame) -> DataFrame:
    """Return ``node_label, node_count``, counting each node once per label."""
    labels = nodes.select(F.explode(label_set()).alias("node_label"))
    return labels.groupBy("node_label").agg(F.expr("count(*) AS node_count"))


def type_counts(edges: DataFrame) -> DataFrame:
    """Return ``rel_type, relationship_count``, including parallel edges and self-loops."""
    return edges.groupBy("type").count().toDF("rel_type", "relationship_count")


def find_duplicate_ids(nodes: DataFrame) -> DataFrame:
    """Return each duplicate node ``id`` with its row count as ``listings``."""
    return (
        nodes.groupBy("id").agg(F.expr("count(*) AS listings")).filter("listings > 1")
    )


def with_rejection_reason(
    edges: DataFrame, sources: DataFrame, targets: DataFrame
) -> DataFrame:
    """Add ``reason``: ``null_end`` (checked first), ``unknown_end``, or null for a valid edge."""
    reason_expr = f"""
        CASE WHEN src IS NULL OR dst IS NULL THEN '{NULL_END}'
             WHEN NOT (src_known AND dst_known) THEN '{UNKNOWN_END}' END AS reason"""
    return with_endpoint_flags(edges, sources, targets).select(
        *edges.columns, F.expr(reason_expr)
    )


def find_rejected_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return edges with an endpoint that is null or missing from ``nodes``, with the ``reason``."""
    return with_rejection_reason(edges, nodes, nodes).filter("reason IS NOT NULL")


def audit_edges(
    edges: DataFrame, nodes: DataFrame, targets: DataFrame | None = None
) -> DataFrame:
    """Return one row of edge data quality metrics and the count of duplicate ids in ``nodes``.

    If ``targets`` is given, ``dst`` references that separate node table, so edges with equal
    endpoint ids are not counted as self-loops.
    """
    pair_counts = edges.groupBy("src", "dst").agg(F.expr("count(*) AS copies"))
    validated = with_rejection_reason(
        pair_counts, nodes, nodes if targets is None else targets
    )
    predicates = {
        "edge_rows": "true",
        "null_end_rows": f"reason = '{NULL_END}'",
        "dangling_rows": f"reason = '{UNKNOWN_END}'",
        "sound_rows": "reason IS NULL",
        "self_loop_rows": f"reason IS NULL AND src = dst AND {targets is None}",
    }
    return validated.unionByName(
        find_duplicate_ids(nodes), allowMissingColumns=True
    ).selectExpr(
        *(
            f"coalesce(sum(if({predicate}, copies, 0)), 0) AS {name}"
            for name, predicate in predicates.items()
        ),
        "count(if(reason IS NULL, copies, NULL)) AS distinct_pairs",
        "count(listings) AS repeated_node_ids",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return ``column_name, row_count, null_count, distinct_count`` from one scan of ``df``."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count(*) - count(`{name}`) AS null_count"),
            F.expr(f"count(DISTINCT `{name}`) AS distinct_count"),
        )
        for name in df.columns
    ]
    return df.agg(F.array(*column_stats).alias("figures")).selectExpr("inline(figures)")
