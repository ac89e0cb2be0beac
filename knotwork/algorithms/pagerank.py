"""PageRank (Brin and Page, 1998), with one join and one aggregation per iteration.

Edges are partitioned by a vertex cut (Gonzalez et al., "PowerGraph", 2012). A node with high
out-degree has its edges split across several *mirrors*, and its score is replicated to each.
Incoming contributions are aggregated map-side, so neither high in-degree nor high out-degree
causes task skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.graph import Graph
from knotwork.operators.groups import skew_join
from knotwork.operators.projection import weighted_pairs
from knotwork.runtime import materialize, snapshot, get_max_edges_per_task

DAMPING = 0.85
NUM_ITERATIONS = 20
# Iterations in one query plan reuse a single edge shuffle, but longer plans are slower to optimize.
_ITERATIONS_PER_SNAPSHOT = 7
_EDGES_PER_MIRROR = 4_096


def pagerank(
    graph: Graph,
    *,
    weight: str | None = None,
    damping: float = DAMPING,
    updates: int = NUM_ITERATIONS,
) -> DataFrame:
    """Return the graph's nodes with their PageRank in a ``score`` column.

    Scores start at ``1 - damping``. Each iteration sets them to that base plus ``damping`` times the
    sum of incoming contributions. A node splits its score across its outgoing edges in proportion
    to ``weight``, or evenly if none is given. Parallel edges and self-loops are counted, the scores
    of sink nodes are not redistributed, and the result is not normalized.
    """
    if not 0 <= damping < 1 or updates < 1:
        raise ValueError(
            "damping must be at least 0 and below 1, and updates at least 1"
        )
    base = round(1.0 - damping, 15)
    transitions = materialize(
        build_mirrored_transitions(weighted_pairs(graph.edges, weight), base)
    )
    score_expr = F.expr(f"{base!r}D + {damping!r}D * sum(share * score + steady)")
    contributions = transitions.withColumn("score", F.lit(base))
    state = None
    for iteration in range(1, updates):
        scores = (
            contributions.groupBy("dst")
            .agg(score_expr, F.max("mirrors"))
            .toDF("src", "score", "copies")
        )
        if iteration % _ITERATIONS_PER_SNAPSHOT == 0:
            previous, state = state, snapshot(scores)
            scores = state.frame
            if previous:
                previous.release()
        mirror_scores = scores.selectExpr(
            "src", "explode(sequence(0L, copies - 1)) AS mirror", "score"
        )
        contributions = transitions.join(mirror_scores, ["src", "mirror"])
    scores = contributions.groupBy("dst").agg(score_expr).toDF("id", "score")
    return graph.with_results(scores).nodes.fillna(base, ["score"])


def build_mirrored_transitions(edge_weights: DataFrame, base: float) -> DataFrame:
    """Build the transition table, keyed by ``src, mirror, dst``.

    ``share`` is the fraction of the source's score transferred, and ``steady`` is an additional
    constant contribution. A node with no incoming edges always has the base score, so its edges are
    replaced by self-loops on their targets that carry a constant contribution. Iterations then only
    process scores that can change. Each hub gets a zero-weight self-loop that records its number of
    ``mirrors``.
    """
    edges_per_mirror = min(
        _EDGES_PER_MIRROR, get_max_edges_per_task(edge_weights.sparkSession)
    )
    endpoints = edge_weights.selectExpr(
        "stack(2, src, weight, dst, NULL) AS (src, outgoing)"
    )
    node_stats = endpoints.groupBy("src").agg(
        F.expr("sum(outgoing) AS outflow"),
        F.expr(f"ceil(count(outgoing) / {edges_per_mirror}) AS mirrors"),
        F.expr("count(*) > count(outgoing) AS fed"),
    )
    transition_row = (
        "src, pmod(xxhash64(dst), mirrors), dst, weight / outflow, 0D, 1L, fed"
    )
    constant_row = f"dst, 0L, dst, 0D, {base!r}D * weight / outflow, 1L, NOT fed"
    mirror_count_row = "src, 0L, src, 0D, 0D, mirrors, fed AND mirrors > 1"
    columns = "src, mirror, dst, share, steady, mirrors, applies"
    stacked = skew_join(edge_weights, node_stats, "src").selectExpr(
        f"stack(3, {transition_row}, {constant_row}, {mirror_count_row}) AS ({columns})"
    )
    agg_exprs = (
        "sum(share) AS share",
        "sum(steady) AS steady",
        "max(mirrors) AS mirrors",
    )
    return (
        stacked.filter("applies")
        .groupBy("src", "mirror", "dst")
        .agg(*map(F.expr, agg_exprs))
    )
