"""Streaming payment totals and risk alerts. ``pay_edges`` is a stream of edge export rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from knotwork.functions.money import total_to_cents
from knotwork.operators.patterns import expand
from knotwork.plans.payments.flows import AMOUNT
from knotwork.plans.payments.model import TRANSFER, to_graph_columns
from knotwork.sources.store import ROWS_TABLE, ChangeSet, Store
from knotwork.streaming.batches import Sink

DAILY_TOTALS_DATASET = "daily_edge_totals"
ALERTS_DATASET = "risk_alerts"

_ALERT_SCHEMA = "edge_id BIGINT, src_id BIGINT, dst_id BIGINT, total_amount DOUBLE, risk_side STRING"


def start_daily_totals(pay_edges: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain ``daily_edge_totals``: the edge count and total amount per edge type and UTC day."""
    totals = pay_edges.groupBy("rel_type", F.expr("date(created_at) AS edge_date")).agg(
        F.expr("count(*) AS edge_count"), total_to_cents(AMOUNT).alias("amount")
    )
    return sink.maintain(
        DAILY_TOTALS_DATASET,
        totals,
        lambda df: ChangeSet(replace={ROWS_TABLE: df}),
        mode="complete",
    )


def start_risk_alerts(
    pay_edges: DataFrame, at_risk: DataFrame, sink: Sink
) -> StreamingQuery:
    """Append an alert for every transfer whose sender or receiver is in ``at_risk``.

    The IDs in ``at_risk`` must be unique. The query is stateless, so Spark's file sink alone
    provides exactly-once delivery.
    """
    watchlist = at_risk.selectExpr("id", "true AS at_risk")
    transfers = to_graph_columns(pay_edges).filter(F.col("type") == TRANSFER)
    risk_side_expr = """CASE WHEN src_at_risk AND dst_at_risk THEN 'both'
                   WHEN src_at_risk THEN 'sender' ELSE 'receiver' END AS risk_side"""
    alerts = (
        expand(watchlist, transfers, watchlist, "left")
        .filter("src_at_risk OR dst_at_risk")
        .selectExpr("edge_id", "src AS src_id", "dst AS dst_id", AMOUNT, risk_side_expr)
    )
    return sink.writer(alerts, ALERTS_DATASET).start(
        f"{sink.store.root}/{ALERTS_DATASET}", format="parquet"
    )


def read_alerts(store: Store) -> DataFrame:
    """Read all alerts written so far."""
    return store.spark.read.schema(_ALERT_SCHEMA).parquet(
        f"{store.root}/{ALERTS_DATASET}"
    )
