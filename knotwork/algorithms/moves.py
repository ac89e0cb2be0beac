"""Local-moving steps of one Louvain level, run on node blocks that exchange record ``parcels``.

Each step takes three shuffles. Blocks send partial community totals to the block that owns the
community id, receive the global totals, and send each node's community and its size along the arcs.
Every node can then evaluate its candidates locally. The selected moves are identical to those of
the join-based implementation in ``louvain``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.parcels import PARCEL_FIELDS, RecordType, deliver, xxhash64
from knotwork.runtime import (
    Snapshot,
    materialize,
    snapshot,
    compute_num_tasks,
    get_max_edges_per_task,
)

# An edge counts as one of many if its weight is at least this factor above the expected weight
# and at least this factor below its node's strength.
MANY_THRESHOLD = 8
# Modularity is summed in integer multiples of this unit, so the result is order-independent.
FIXED_POINT_UNIT = 2.0**-58
SAMPLING_BUCKETS = 1 << 20

_MIN_ARCS_PER_BLOCK = 50_000
_METRIC_FIELDS = (
    "nodes bigint, stay bigint, gain bigint, best_gain bigint, keenest bigint"
)


def _int64_fields(names: str) -> list[tuple[str, str]]:
    return [(name, "<i8") for name in names.split()]


_NODE_RECORD = RecordType(
    "nodes",
    [*_int64_fields("id strength loop community inside wanted pull"), ("moved", "?")],
)
_ARC_RECORD = RecordType("arcs", [("place", "<i4"), *_int64_fields("dst tie")])
_SIZE_RECORD = RecordType(
    "sizes", [*_int64_fields("community there members"), ("asker", "<i4")]
)
_OFFER_RECORD = RecordType(
    "offers", [*_int64_fields("dst option there tie"), ("lone", "?"), ("moved", "?")]
)


@dataclass(frozen=True)
class MoveSample:
    """Sampling parameters that select the nodes allowed to move in a step.

    A node is selected if its hash bucket (out of ``SAMPLING_BUCKETS``) is less than ``below``. The
    node with the highest gain, whose id hash is ``keenest``, is always selected.
    """

    salt: int
    step: int
    below: int
    keenest: int


class BlockLevel:
    """A block-partitioned Louvain level.

    Ids must be non-null bigints, and each node's arcs must fit in one task. States are snapshots
    with the metrics ``nodes, modularity, promised, keenest``. The constructor takes ownership of
    the ``src, dst, weight`` snapshot and releases it.
    """

    def __init__(self, arcs: Snapshot, volume: int) -> None:
        spark = arcs.frame.sparkSession
        arcs_per_block = math.ceil(get_max_edges_per_task(spark) / 2)
        max_blocks = max(
            2, math.ceil(arcs.rows / min(arcs_per_block, _MIN_ARCS_PER_BLOCK))
        )
        blocks = min(max_blocks, compute_num_tasks(spark, arcs.rows, arcs_per_block))
        self._blocks, self._volume = blocks, float(volume)
        bucketed_arcs = arcs.frame.selectExpr(
            "*", f"int(pmod(xxhash64(src), {blocks})) AS block"
        )
        self._packed = snapshot(
            deliver(bucketed_arcs, blocks, partial(_pack_block, blocks=blocks))
        )
        arcs.release()

    def start(self, opening: bool) -> Snapshot:
        """Return the initial state, with every node in a singleton community."""
        return self._assess(self._offers(self._stored(_NODE_RECORD)), opening)

    def step(self, state: Snapshot, draw: MoveSample) -> Snapshot:
        """Return the state after moving the sampled nodes to their preferred communities."""
        return self._assess(self._offers(state.frame, draw), opening=False)

    def undo(self) -> None:
        """Do nothing, since steps have no side effects to roll back."""

    def members(self, state: Snapshot) -> DataFrame:
        """Return ``id, community`` for every node."""
        nodes = state.frame.select("kind", "data")
        return materialize(
            nodes.mapInArrow(_extract_memberships, "id bigint, community bigint")
        )

    def between(self, state: Snapshot) -> DataFrame:
        """Return the weighted arcs with each endpoint replaced by its community."""
        schema = "src bigint, dst bigint, weight bigint"
        return deliver(
            self._offers(state.frame), self._blocks, _contract_communities, schema
        )

    def close(self) -> None:
        """Release the stored arcs."""
        self._packed.release()

    def _stored(self, record_type: RecordType) -> DataFrame:
        return self._packed.frame.filter(f"kind = '{record_type.name}'")

    def _offers(self, nodes: DataFrame, draw: MoveSample | None = None) -> DataFrame:
        blocks = self._blocks
        partial_totals = nodes.mapInArrow(
            partial(_apply_moves, draw=draw, blocks=blocks), PARCEL_FIELDS
        )
        sizes = deliver(partial_totals, blocks, _aggregate_community_totals)
        return deliver(
            sizes.union(self._stored(_ARC_RECORD)),
            blocks,
            partial(_send_offers, blocks=blocks),
        )

    def _assess(self, offers: DataFrame, opening: bool) -> Snapshot:
        choose_moves = partial(_choose_best_moves, volume=self._volume, opening=opening)
        return snapshot(
            deliver(
                offers, self._blocks, choose_moves, f"{PARCEL_FIELDS}, {_METRIC_FIELDS}"
            ),
            nodes=F.expr("sum(nodes)"),
            modularity=F.expr("sum(stay)"),
            promised=F.expr("2 * sum(gain)"),
            keenest=F.expr("max(struct(best_gain, keenest)).keenest"),
        )


def _pack_block(block: int, arcs: pa.Table, blocks: int) -> Iterator[pa.RecordBatch]:
    """Yield a block's nodes as singletons sorted by id, and its arcs sorted by destination block."""
    src, dst, weight = (arcs[name].to_numpy() for name in ("src", "dst", "weight"))
    ids, node_idx = np.unique(src, return_inverse=True)
    nodes = _NODE_RECORD.of(len(ids), id=ids, community=ids, wanted=ids)
    nodes["strength"] = _sum_by_index(node_idx, weight, len(ids))
    nodes["loop"] = _sum_by_index(node_idx, weight * (src == dst), len(ids))
    yield _NODE_RECORD.kept(nodes, block)
    order = np.lexsort((dst, xxhash64(dst) % blocks))
    out_arcs = _ARC_RECORD.of(len(src), place=node_idx, dst=dst, tie=weight).take(
        order[(src != dst)[order]]
    )
    yield _ARC_RECORD.kept(out_arcs, block)


def _apply_moves(
    batches: Iterator[pa.RecordBatch], draw: MoveSample | None, blocks: int
) -> Iterator[pa.RecordBatch]:
    """Apply the sampled moves, and yield each block's nodes and partial community totals.

    Totals cover the nodes' current and preferred communities. If ``draw`` is None, no node changes
    community but all are flagged as moved.
    """
    for parcel in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        block = parcel["block"][0].as_py()
        nodes = _NODE_RECORD.read(parcel)
        nodes["moved"] = True
        if draw:
            is_sampled = (
                xxhash64(nodes["id"], draw.salt, draw.step) % SAMPLING_BUCKETS
                < draw.below
            )
            is_sampled |= xxhash64(nodes["id"]) == draw.keenest
            nodes["moved"] = is_sampled & (nodes["wanted"] != nodes["community"])
            nodes["community"] = np.where(
                is_sampled, nodes["wanted"], nodes["community"]
            )
        yield _NODE_RECORD.kept(nodes, block)

        referenced_ids = np.concatenate((nodes["community"], nodes["wanted"]))
        community_ids, community_idx = np.unique(referenced_ids, return_inverse=True)
        partial_totals = _SIZE_RECORD.of(
            len(community_ids), community=community_ids, asker=block
        )
        partial_totals["there"] = _sum_by_index(
            community_idx[: len(nodes)], nodes["strength"], len(community_ids)
        )
        partial_totals["members"] = np.bincount(
            community_idx[: len(nodes)], minlength=len(community_ids)
        )
        yield _SIZE_RECORD.sent(partial_totals, xxhash64(community_ids) % blocks)


def _aggregate_community_totals(
    block: int, parcels: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Sum the partial totals per community and send the result back to each requesting block.

    A community receives at most one partial total per block.
    """
    yield _NODE_RECORD.kept(_NODE_RECORD.read(parcels), block)
    sizes = _SIZE_RECORD.read(parcels)
    community_idx = _factorize(sizes["community"])
    for name in ("there", "members"):
        sizes[name] = _sum_by_index(community_idx, sizes[name], len(sizes))[
            community_idx
        ]
    yield _SIZE_RECORD.sent(sizes, sizes["asker"])


def _send_offers(
    block: int, parcels: pa.Table, blocks: int
) -> Iterator[pa.RecordBatch]:
    """Send each node's community to all of its neighbours as a move candidate."""
    nodes, sizes, arcs = (
        record_type.read(parcels)
        for record_type in (_NODE_RECORD, _SIZE_RECORD, _ARC_RECORD)
    )
    sizes = sizes.take(np.argsort(sizes["community"]))
    yield _NODE_RECORD.kept(nodes, block)
    yield _SIZE_RECORD.kept(sizes, block)
    node_offers, _ = _build_offers(nodes["community"], sizes, moved=nodes["moved"])
    offers = node_offers.take(arcs["place"])
    offers["dst"], offers["tie"] = arcs["dst"], arcs["tie"]
    yield _OFFER_RECORD.sent(offers, xxhash64(arcs["dst"]) % blocks)


def _build_offers(
    community_ids: np.ndarray, sizes: np.ndarray, **extra_fields: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return offer records for ``community_ids`` and a mask of the non-empty communities.

    ``sizes`` must be sorted by community.
    """
    totals = sizes.take(sizes["community"].searchsorted(community_ids))
    fields = {
        "option": community_ids,
        "there": totals["there"],
        "lone": totals["members"] == 1,
    }
    return (
        _OFFER_RECORD.of(len(community_ids), **fields, **extra_fields),
        totals["members"] > 0,
    )


def _collect_move_candidates(
    nodes: np.ndarray, parcels: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return node indices and offers, one per node and candidate community, sorted by node.

    If neither a node nor any of its neighbours moved, its only candidates are its current community
    and its previously preferred one.
    """
    sizes = _SIZE_RECORD.read(parcels)
    offers = _OFFER_RECORD.read(parcels)
    node_idx = nodes["id"].searchsorted(offers["dst"])
    is_active = nodes["moved"].copy()
    is_active[node_idx[offers["moved"]]] = True
    stay_offers, _ = _build_offers(
        nodes["community"], sizes, tie=np.where(is_active, 0, nodes["inside"])
    )
    cached_offers, has_members = _build_offers(
        nodes["wanted"], sizes, tie=nodes["pull"]
    )
    cached_idx = np.flatnonzero(
        has_members & ~is_active & (nodes["wanted"] != nodes["community"])
    )
    active_rows = np.flatnonzero(is_active[node_idx])
    node_idx = np.concatenate(
        (node_idx[active_rows], np.arange(len(nodes)), cached_idx)
    )
    offers = np.concatenate(
        (offers.take(active_rows), stay_offers, cached_offers.take(cached_idx))
    )
    pair_rows, weights = _sum_by_pair(node_idx, offers["option"], offers["tie"])
    offers = offers.take(pair_rows)
    offers["tie"] = weights
    return node_idx[pair_rows], offers


def _choose_best_moves(
    block: int, parcels: pa.Table, volume: float, opening: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the block's nodes with their preferred communities, plus its ``_METRIC_FIELDS``."""
    nodes = _NODE_RECORD.read(parcels)
    node_idx, offers = _collect_move_candidates(nodes, parcels)
    ids, strength, community = (
        nodes[name][node_idx] for name in ("id", "strength", "community")
    )
    candidate, total_strength, weight, is_singleton = (
        offers[name] for name in ("option", "there", "tie", "lone")
    )
    is_current = candidate == community
    current_rows = np.flatnonzero(is_current)

    expected = strength * ((total_strength - strength * is_current) / volume)
    priority = score = ((weight - expected) / volume / FIXED_POINT_UNIT).astype(
        np.int64
    )
    tiebreaker = xxhash64(ids, candidate)
    if opening:
        one_of_many = (weight >= MANY_THRESHOLD * expected) & (
            weight <= strength / MANY_THRESHOLD
        )
        priority = np.where(
            one_of_many,
            ((weight + expected) / volume / FIXED_POINT_UNIT).astype(np.int64),
            score,
        )
        tiebreaker = np.where(one_of_many, xxhash64(candidate), tiebreaker)

    # To stop two singletons from swapping communities, only the lower-strength one may move.
    both_singletons = is_singleton & is_singleton[current_rows][node_idx]
    eligible = ~both_singletons | (strength < total_strength)
    tied = both_singletons & (strength == total_strength)
    eligible[tied] = xxhash64(community[tied]) <= xxhash64(candidate[tied])
    group_starts = np.flatnonzero(np.diff(node_idx, prepend=-1))
    for rank_key in (priority, is_current, tiebreaker):
        rank_key = np.where(eligible, rank_key, np.iinfo(np.int64).min)
        eligible &= rank_key == np.maximum.reduceat(rank_key, group_starts)[node_idx]
    best_rows = np.flatnonzero(eligible)
    best_rows = best_rows[best_rows.searchsorted(group_starts)]

    nodes["inside"], nodes["wanted"], nodes["pull"] = (
        weight[current_rows],
        candidate[best_rows],
        weight[best_rows],
    )
    gain = score[best_rows] - score[current_rows]
    best_node_hash = xxhash64(nodes["id"][gain == gain.max()]).max()
    metrics = (
        len(nodes),
        score[current_rows].sum(),
        gain.sum(),
        gain.max(),
        best_node_hash,
    )
    row = _NODE_RECORD.kept(nodes, block)
    for name, value in zip(_METRIC_FIELDS.split()[::2], metrics):
        row = row.append_column(name, pa.array([value], pa.int64()))
    yield row


def _contract_communities(block: int, parcels: pa.Table) -> Iterator[pa.RecordBatch]:
    """Aggregate a block's arcs and self-loops into ``src, dst, weight`` between communities."""
    nodes = _NODE_RECORD.read(parcels)
    offers = _OFFER_RECORD.read(parcels)
    communities = nodes["community"]
    src = np.concatenate(
        (communities[nodes["id"].searchsorted(offers["dst"])], communities)
    )
    dst = np.concatenate((offers["option"], communities))
    weights = np.concatenate((offers["tie"], nodes["loop"]))
    pair_rows, weights = _sum_by_pair(_factorize(src), dst, weights)
    yield pa.record_batch(
        {"src": src[pair_rows], "dst": dst[pair_rows], "weight": weights}
    )


def _extract_memberships(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for nodes in map(_NODE_RECORD.read, batches):
        yield pa.record_batch(
            {name: nodes[name].copy() for name in ("id", "community")}
        )


def _factorize(values: np.ndarray) -> np.ndarray:
    """Encode each distinct value as an integer code below ``len(values)``."""
    return pc.dictionary_encode(values.copy()).indices.to_numpy().astype(np.int64)


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Return the exact integer sum of ``values`` for each index below ``size``."""
    totals = np.zeros(size, np.int64)
    np.add.at(totals, indices, np.ascontiguousarray(values))
    return totals


def _sum_by_pair(
    indices: np.ndarray, labels: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative row and the sum for each (index, label) pair, sorted by index."""
    keys = indices * len(labels) + _factorize(labels)
    order = np.argsort(keys)
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return order[group_starts], np.add.reduceat(values[order], group_starts)
