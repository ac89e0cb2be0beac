"""Fraud ring job: build a labelled graph and its reports from a payment export."""

from __future__ import annotations

from pyspark.sql import SparkSession

from knotwork.graph import Graph
from knotwork.operators.profile import label_counts, type_counts
from knotwork.operators.projection import project_links
from knotwork.plans.payments import flows, rings
from knotwork.plans.payments.links import (
    DEFAULT_RULES,
    LinkRules,
    identity_links,
    build_link_changes,
)
from knotwork.plans.payments.model import (
    FLAGGED_USER,
    LINKS,
    TRANSFER,
    USER,
    is_flagged,
    read_graph,
    select_users,
)
from knotwork.runtime import materialize, run_concurrently, snapshot_scope
from knotwork.sources.layout import get_edge_layout
from knotwork.sources.store import EDGES_TABLE, NODES_TABLE, ChangeSet, Store
from knotwork.sources.tables import validate_input_schemas

GRAPH = "payments"
PROJECTION = "linked_users"


def find_fraud_rings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rules: LinkRules = DEFAULT_RULES,
) -> Store:
    """Link accounts that share identifiers, group them, and propagate fraud risk within each group.

    Reads ``pay_nodes`` and ``pay_edges``, and writes to ``output_dir``:

    * the graph ``payments``, with the derived links, both fraud labels, ``wcc_id`` and
      ``fraud_risk``, and the projection ``linked_users`` with its ``projection_size``;
    * ``label_counts``, ``edge_type_counts`` and ``flag_counts``, which profile the input;
    * ``community_report``, ``flagged_flow_share`` and ``total_flow_share``.

    Links are merged into the stored table, so links from earlier runs are retained, but groups use
    only the current run's links. All other outputs are overwritten, so the job is idempotent and
    can be restarted at any point.
    """
    store = Store(spark, output_dir)
    validate_input_schemas(spark, input_dir, "pay_nodes", "pay_edges")
    input_graph = read_graph(spark, input_dir)
    graph = input_graph.with_label(FLAGGED_USER, is_flagged())
    with snapshot_scope(spark):
        links, _ = run_concurrently(
            spark,
            lambda: materialize(identity_links(input_graph, rules)),
            lambda: store.write_all(
                label_counts=label_counts(input_graph.nodes),
                edge_type_counts=type_counts(input_graph.edges),
                flag_counts=rings.flag_counts(graph.nodes),
            ),
        )
        projection = project_links(Graph(graph.nodes, links), USER, *LINKS)
        link_graph = store.save_graph(PROJECTION, projection)
        groups = materialize(
            rings.group_accounts(select_users(input_graph.nodes), link_graph.edges)
        )
        risk_graph = rings.with_risk(input_graph, groups)
        tables = {NODES_TABLE: risk_graph.nodes, EDGES_TABLE: risk_graph.edges}
        graph_changes = ChangeSet(
            replace=tables, layouts={EDGES_TABLE: get_edge_layout(risk_graph.edges)}
        )
        transfers = input_graph.typed(TRANSFER)
        run_concurrently(
            spark,
            lambda: store.commit(
                GRAPH, graph_changes | build_link_changes(store, GRAPH, links)
            ),
            lambda: store.write_all(
                projection_size=store.graph_size(PROJECTION),
                community_report=rings.size_report(groups),
                flagged_flow_share=flows.flagged_flow_share(transfers, groups),
                total_flow_share=flows.total_flow_share(transfers, groups),
            ),
        )
    store.prune()
    return store
