"""Louvain community detection (Blondel et al., "Fast unfolding of communities", 2008).

Nodes move to the neighbouring community with the highest modularity gain, each community is
contracted to one node, and the process repeats. In each step, a hash-sampled fraction of the nodes
moves simultaneously (after Hamann et al., "Distributed Graph Clustering using Modularity and Map
Equation", 2018). Only neighbours of moved nodes recompute their edge weights to each community.
The other nodes just re-evaluate their previous target against the updated community sizes.

A level runs on blocks of nodes that exchange packed arrays (see ``moves``). If a node's arcs exceed
the task budget, or the ids are not bigints, the same moves are computed by joins (see ``ties``).
All sums are exact and sampling depends only on ids, so the partition depends only on the graph.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.moves import (
    FIXED_POINT_UNIT,
    SAMPLING_BUCKETS,
    MANY_THRESHOLD,
    BlockLevel,
    MoveSample,
)
from knotwork.algorithms.ties import CommunityWeights, track_community_weights
from knotwork.operators.groups import skew_join, relabel_by_min_id
from knotwork.operators.patterns import expand
from knotwork.operators.projection import symmetrize_edges, weighted_pairs
from knotwork.runtime import (
    Snapshot,
    materialize,
    run_concurrently,
    snapshot,
    get_max_edges_per_task,
)

TOLERANCE = 0.002
# Move only a fraction of the nodes per step; neighbours that all move at once would oscillate.
_MOVE_FRACTION = 0.65
# Once the potential gain drops below this fraction of a level's gain, contracting converges faster.
_CONVERGENCE_RATIO = 0.02
_NODE_COLUMNS = ["id", "strength", "mirrors", "community"]


def louvain(
    edges: DataFrame, *, weight: str | None = None, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return ``id, community`` for each node with an edge, labelling communities by smallest id.

    Direction is ignored, and parallel edges are summed, each counting as 1 or as its ``weight``.
    A level ends at the latest when a step improves modularity by less than ``tolerance``. The
    algorithm stops when the total potential gain of all candidate merges is less than half of that.
    """
    if tolerance <= 0:
        raise ValueError("The tolerance must be positive")
    arcs = _merge_parallel_arcs(symmetrize_edges(_quantize_weights(edges, weight)))
    level_assignments = []
    while True:
        with _open_level(arcs) as level:
            state, converged = _move_nodes(
                level, tolerance, salt=len(level_assignments)
            )
            level_assignments.append(level.members(state))
            if converged:
                break
            arcs = _merge_parallel_arcs(level.between(state))
    assignments = level_assignments.pop()
    for finer_assignments in reversed(level_assignments):
        joined = skew_join(
            finer_assignments, assignments.toDF("community", "merged"), "community"
        )
        assignments = joined.selectExpr("id", "merged AS community")
    return relabel_by_min_id(materialize(assignments), "community")


def community_quality(
    edges: DataFrame, members: DataFrame, weight: str | None = None
) -> DataFrame:
    """Return ``community, size, inside, crossing, modularity`` for an ``id, community`` partition.

    ``inside`` and ``crossing`` are the total weights of the community's internal and boundary edges.
    ``modularity`` is its contribution, so the column sums to the modularity of the partition.
    """
    pairs = snapshot(weighted_pairs(edges, weight), total=F.sum("weight"))
    volume = f"{2 * (pairs.metrics['total'] or 1.0)!r}D"
    assignments = members.select("id", "community")
    community_edges = expand(assignments, pairs.frame, assignments).selectExpr(
        "src_community AS src", "dst_community AS dst", "weight"
    )
    by_community = symmetrize_edges(community_edges).groupBy(
        F.col("src").alias("community")
    )
    weights = by_community.agg(
        F.expr("sum(if(src = dst, weight / 2, 0D)) AS inside"),
        F.expr("sum(if(src = dst, 0D, weight)) AS crossing"),
    )
    sizes = assignments.groupBy("community").agg(F.expr("count(*) AS size"))
    modularity_expr = f"2 * inside / {volume} - pow((2 * inside + crossing) / {volume}, 2) AS modularity"
    community_stats = sizes.join(weights, "community", "left").fillna(
        0.0, ["inside", "crossing"]
    )
    return community_stats.selectExpr("*", modularity_expr)


def _quantize_weights(edges: DataFrame, weight: str | None) -> DataFrame:
    """Return ``src, dst, weight`` with integer weights, at the finest scale whose sum fits 64 bits."""
    if weight is None:
        return edges.selectExpr("src", "dst", "1L AS weight")
    weighted_edges = edges.selectExpr("src", "dst", f"double(`{weight}`) AS weight")
    valid_edges = weighted_edges.filter("weight > 0 AND weight < double('Infinity')")
    num_edges, max_weight = valid_edges.agg(F.count("*"), F.max("weight")).first()
    unit = math.ldexp(1, math.frexp(max_weight or 1)[1] + num_edges.bit_length() - 61)
    return valid_edges.withColumn("weight", F.ceil(F.col("weight") / unit))


def _merge_parallel_arcs(arcs: DataFrame) -> Snapshot:
    """Sum parallel arcs and add zero-weight self-loops so a node can always keep its community."""
    with_self_loops = arcs.toDF("src", "other", "amount").selectExpr(
        "src", "stack(2, other, amount, src, 0L) AS (dst, weight)"
    )
    pairs = with_self_loops.groupBy("src", "dst").agg(F.expr("sum(weight) AS weight"))
    return snapshot(
        pairs, volume=F.sum("weight"), unnamed=F.expr("count_if(src IS NULL)")
    )


class _JoinLevel:
    """Join-based equivalent of ``BlockLevel`` that splits hubs across tasks and accepts any id type."""

    def __init__(self, ties: CommunityWeights, volume: int) -> None:
        self._ties, self._volume = ties, volume

    def start(self, opening: bool) -> Snapshot:
        singleton_columns = (
            "id AS community",
            "0L AS inside",
            "id AS wanted",
            "0L AS pull",
        )
        return _assess(
            self._ties.nodes.selectExpr("*", *singleton_columns),
            self._ties,
            self._volume,
            opening,
        )

    def step(self, state: Snapshot, draw: MoveSample) -> Snapshot:
        is_sampled = f"pmod(xxhash64(id, {draw.salt}, {draw.step}), {SAMPLING_BUCKETS}) < {draw.below}"
        should_move = (
            f"wanted != community AND ({is_sampled} OR xxhash64(id) = {draw.keenest}L)"
        )
        store_moves = self._ties.move(state.frame.filter(should_move))
        updated = state.frame.withColumn(
            "community", F.expr(f"if({should_move}, wanted, community)")
        )
        assess = partial(_assess, updated, self._ties, self._volume)
        return run_concurrently(updated.sparkSession, assess, store_moves)[0]

    def undo(self) -> None:
        self._ties.undo()

    def members(self, state: Snapshot) -> DataFrame:
        return state.frame.select("id", "community")

    def between(self, state: Snapshot) -> DataFrame:
        return self._ties.between(state.frame.select("id", "mirrors", "community"))


@contextmanager
def _open_level(arcs: Snapshot) -> Iterator[BlockLevel | _JoinLevel]:
    """Yield a ``BlockLevel`` if possible, else a ``_JoinLevel``. Takes ownership of the snapshot."""
    volume = arcs.metrics["volume"] or 1
    max_edges = get_max_edges_per_task(arcs.frame.sparkSession)
    has_bigint_ids = (
        dict(arcs.frame.dtypes)["src"] == "bigint" and not arcs.metrics["unnamed"]
    )
    hubs = arcs.frame.groupBy("src").count().filter(f"count > {max_edges}")
    if has_bigint_ids and (arcs.rows <= max_edges or hubs.isEmpty()):
        with closing(BlockLevel(arcs, volume)) as level:
            yield level
    else:
        with track_community_weights(arcs) as community_weights:
            yield _JoinLevel(community_weights, volume)


def _move_nodes(
    level: BlockLevel | _JoinLevel, tolerance: float, salt: int
) -> tuple[Snapshot, bool]:
    """Run one level of local moves. Return the final state and whether it had already converged.

    A step that does not improve modularity is retried with fewer nodes moving. The best move is
    always included and is an improvement on its own, so every level makes progress.
    """
    state = level.start(opening=salt == 0)
    converged = (state.metrics["promised"] or 0) * FIXED_POINT_UNIT < tolerance / 2
    move_fraction = _MOVE_FRACTION
    for step in () if converged else count():
        next_state = level.step(
            state,
            MoveSample(
                salt,
                step,
                int(move_fraction * SAMPLING_BUCKETS),
                state.metrics["keenest"],
            ),
        )
        gain = next_state.metrics["modularity"] - state.metrics["modularity"]
        if gain <= 0 and move_fraction * state.metrics["nodes"] >= 0.1:
            level.undo()
            next_state.release()
            move_fraction /= 2
            continue
        state.release()
        state = next_state
        potential_gain = state.metrics["promised"]
        level_gain = state.metrics["modularity"]
        if (
            min(gain, potential_gain) * FIXED_POINT_UNIT < tolerance
            or potential_gain < _CONVERGENCE_RATIO * level_gain
        ):
            break
    return state, converged


def _assess(
    state: DataFrame, ties: CommunityWeights, volume: int, opening: bool = False
) -> Snapshot:
    """Recompute each node's target community (``wanted``) and the metrics of the current state.

    Each node caches its edge weight to its own community (``inside``) and to the target (``pull``).
    These stay valid until a neighbour moves, when the recomputed weights take precedence. The
    ``modularity`` metric omits constant terms that no move can change.

    In the ``opening`` step, a node with many candidates of nearly equal gain prefers the one with
    the highest strength, so that neighbours pick the same community instead of forming pairs.
    """
    cached_weights_expr = "stack(2, community, inside, wanted, pull) AS (option, tie)"
    cached_weights = state.selectExpr(
        *_NODE_COLUMNS, cached_weights_expr, "false AS fresh"
    )
    updated_weights = ties.changed(state.select(_NODE_COLUMNS)).selectExpr(
        "*", "true AS fresh"
    )
    community_stats = state.groupBy(F.col("community").alias("option")).agg(
        F.expr("sum(strength) AS there"), F.expr("count(*) = 1 AS lone")
    )
    expected_weight = (
        f"strength * ((there - if(option = community, strength, 0)) / {volume}D)"
    )
    fixed_point_score = f"bigint((tie {{}} {expected_weight}) / {volume}D / {FIXED_POINT_UNIT!r}D)".format
    prefer_strongest = f"{opening} AND tie BETWEEN {MANY_THRESHOLD} * {expected_weight} AND strength / {MANY_THRESHOLD}"
    priority = (
        f"if({prefer_strongest}, {fixed_point_score('+')}, {fixed_point_score('-')})"
    )
    tiebreaker = f"if({prefer_strongest}, xxhash64(option), xxhash64(id, option))"
    sort_keys = f"fresh, {priority}, option = community, {tiebreaker}, {fixed_point_score('-')} AS worth"
    candidate = f"struct({sort_keys}, option, tie, lone)"
    # To keep two singletons from swapping communities, only the lower-strength one may move.
    is_stronger = "strength > there OR strength = there AND xxhash64(community) > xxhash64(option)"
    current = "(max(offer) FILTER (WHERE option = community))"
    best = f"if({current}.lone, max(offer) FILTER (WHERE NOT (lone AND ({is_stronger}))), max(offer))"
    best_moves = (
        skew_join(
            updated_weights.unionByName(cached_weights), community_stats, "option"
        )
        .selectExpr("*", f"{candidate} AS offer")
        .groupBy(_NODE_COLUMNS)
        .agg(
            F.expr(f"{current}.tie AS inside"),
            F.expr(f"{best}.option AS wanted"),
            F.expr(f"{best}.tie AS pull"),
            F.expr(f"{current}.worth AS stay"),
            F.expr(f"{best}.worth - {current}.worth AS gain"),
        )
    )
    max_gain_node_hash = F.expr("max(struct(gain, xxhash64(id) AS node)).node")
    metrics = {
        "nodes": F.count("*"),
        "modularity": F.sum("stay"),
        "promised": 2 * F.sum("gain"),
    }
    return snapshot(best_moves, **metrics, keenest=max_gain_node_hash)
