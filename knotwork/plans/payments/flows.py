"""Money flow metrics between flagged users, the accounts grouped with them, and other accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.money import CENT_DECIMALS, rounded_ratio, total, total_to_cents
from knotwork.operators.groups import skew_join
from knotwork.operators.patterns import expand
from knotwork.operators.projection import symmetrize_edges

AMOUNT = "total_amount"


def flagged_flow_share(transfers: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``p``, newly identified accounts' share of flow between flagged users and others."""
    with_status = _with_fraud_status(transfers, groups.filter("fraud_risk = 1"))
    boundary_transfers = with_status.filter(
        "(src_flagged IS TRUE) != (dst_flagged IS TRUE)"
    )
    identified_amount = total(AMOUNT, F.expr("src_found OR dst_found"))
    return boundary_transfers.agg(
        rounded_ratio(identified_amount, total(AMOUNT)).alias("p")
    )


def total_flow_share(transfers: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``p``, the amount newly identified accounts sent or received over the total users sent.

    A transfer between two such accounts counts for both, so the share can exceed 1.
    """
    sent = total(AMOUNT, F.col("src_found"))
    received = total(AMOUNT, F.expr("dst_found AND src != dst"))
    sent_by_users = total(AMOUNT, F.expr("src_flagged IS NOT NULL"))
    return _with_fraud_status(transfers, groups).agg(
        rounded_ratio(sent + received, sent_by_users).alias("p")
    )


def ring_flow_totals(transfers: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the size and the internal, inbound and outbound amounts of each fraud ring."""
    members = groups.filter("fraud_risk = 1").selectExpr("id", "wcc_id AS ring")
    unpivot_expr = """stack(2,
        src_ring, if(src_ring <=> dst_ring, 'inside', 'out'),
        nullif(dst_ring, src_ring), 'in') AS (wcc_id, kind)"""
    flow_rows = expand(members, transfers, members, "left").selectExpr(
        unpivot_expr, AMOUNT
    )
    member_rows = members.selectExpr("ring AS wcc_id", "'member' AS kind")
    ring_rows = flow_rows.filter("wcc_id IS NOT NULL").unionByName(
        member_rows, allowMissingColumns=True
    )
    amount_aggs = [
        total_to_cents(AMOUNT, F.expr(f"kind = '{kind}'")).alias(f"amount_{kind}")
        for kind in ("inside", "in", "out")
    ]
    member_count = F.expr("count_if(kind = 'member') AS member_count")
    return ring_rows.groupBy("wcc_id").agg(member_count, *amount_aggs)


def exchange_totals(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate transfers in both directions for each ``id, flagged`` row of ``accounts``.

    Returns transfer and counterparty counts, the total amount, and the amount with flagged users.
    """
    symmetric_transfers = symmetrize_edges(
        transfers.select("src", "dst", AMOUNT), loops_once=True
    )
    pair_totals = symmetric_transfers.groupBy("src", "dst").agg(
        F.expr("count(*) AS transfers"), total(AMOUNT).alias("amount")
    )
    flagged_accounts = accounts.filter("flagged").selectExpr("id AS dst", "flagged")
    totals = (
        skew_join(pair_totals, flagged_accounts, "dst", "left")
        .groupBy(F.col("src").alias("id"))
        .agg(
            F.expr("sum(transfers) AS transfer_count"),
            F.expr("count(*) AS partner_count"),
            F.expr(f"round(sum(amount), {CENT_DECIMALS}) AS amount"),
            F.expr(
                f"round(sum(if(flagged, amount, 0D)), {CENT_DECIMALS}) AS flagged_amount"
            ),
        )
    )
    return (
        accounts.select("id").join(totals, "id", "left").fillna(0, totals.columns[1:])
    )


def _with_fraud_status(transfers: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``flagged`` and ``found`` (newly identified) per endpoint; null if not in ``groups``."""
    fraud_status = groups.selectExpr(
        "id", "flagged", "fraud_risk <=> 1 AND NOT flagged AS found"
    )
    return expand(fraud_status, transfers, fraud_status, "left")
