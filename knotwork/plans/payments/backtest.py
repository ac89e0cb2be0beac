"""Backtest job: evaluate identity link thresholds against known fraud."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.algorithms.components import component_labels
from knotwork.graph import Graph
from knotwork.operators.frames import create_literal_df
from knotwork.plans.payments.links import LinkRules, link_evidence
from knotwork.plans.payments.model import read_graph, select_users
from knotwork.runtime import materialize, snapshot_scope
from knotwork.sources.store import Store
from knotwork.sources.tables import validate_input_schemas

COMPARISON = "rule_comparison"
_THRESHOLD_COLUMNS = ["max_in_degree", "min_shared"]


def backtest_rules(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    max_in_degree: Sequence[int] = (5, 10, 20),
    min_shared: Sequence[int] = (2, 3, 4),
) -> Store:
    """Evaluate every combination of the two link thresholds against known fraud.

    Reads ``pay_nodes`` and ``pay_edges``, and overwrites ``rule_comparison`` in ``output_dir``.
    Each row reports the number of linked user pairs, the largest group size, the number of flagged
    users grouped with another flagged user, and the number of unflagged users marked as at risk.
    """
    store = Store(spark, output_dir)
    validate_input_schemas(spark, input_dir, "pay_nodes", "pay_edges")
    thresholds = sorted(set(product(max_in_degree, min_shared)))
    with snapshot_scope(spark):
        store.write(
            COMPARISON, compare_thresholds(read_graph(spark, input_dir), thresholds)
        )
    store.prune()
    return store


def compare_thresholds(
    graph: Graph, thresholds: Sequence[tuple[int, int]]
) -> DataFrame:
    """Return metrics per threshold pair, computing link evidence and components once for all."""
    accounts = select_users(graph.nodes)
    evidence = link_evidence(
        graph, LinkRules(max_in_degree=max(limit for limit, _ in thresholds))
    )
    threshold_structs = ", ".join(
        f"struct({a} AS max_in_degree, {b} AS min_shared)" for a, b in thresholds
    )
    candidates = evidence.selectExpr("*", f"inline(array({threshold_structs}))")
    links = materialize(
        candidates.filter("by_card OR rarest <= max_in_degree AND shared >= min_shared")
    )

    endpoint_exprs = (
        f"struct(max_in_degree, min_shared, {endpoint} AS id) AS {endpoint}"
        for endpoint in ("src", "dst")
    )
    members = component_labels(links.selectExpr(*endpoint_exprs)).select(
        "id.*", "component"
    )
    groups = members.join(accounts, "id").groupBy(*_THRESHOLD_COLUMNS, "component")
    group_sizes = groups.agg(
        F.expr("count(*) AS users"), F.expr("count_if(flagged) AS flagged")
    )
    metrics = group_sizes.groupBy(_THRESHOLD_COLUMNS).agg(
        F.expr("max(users) AS largest_group"),
        F.expr("sum(flagged) FILTER (WHERE flagged > 1) AS rediscovered_count"),
        F.expr("sum(users - flagged) FILTER (WHERE flagged > 0) AS newly_found_count"),
    )
    return (
        create_literal_df(
            links.sparkSession, thresholds, "max_in_degree INT, min_shared INT"
        )
        .join(
            links.groupBy(_THRESHOLD_COLUMNS).agg(F.expr("count(*) AS linked_pairs")),
            _THRESHOLD_COLUMNS,
            "left",
        )
        .join(metrics, _THRESHOLD_COLUMNS, "left")
        .fillna(0 if accounts.isEmpty() else 1, ["largest_group"])
        .fillna(0)
    )
