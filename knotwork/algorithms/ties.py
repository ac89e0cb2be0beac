"""Node-to-community edge weights, updated incrementally as nodes move between communities.

The edges are shuffled once, into a table bucketed by source. Initially each node is its own
community, so the edges serve as the community weights. A move appends two deltas to each neighbor's
bucket, one for the old community and one for the new. Only the edges of moved nodes produce
updates, and summing a node's weights needs no shuffle.

To limit skew, a hub's rows are sharded by target community across several *mirrors*. The bucket key
is the node and the mirror, so no bucket holds more than a fraction of a hub's rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.operators.groups import skew_join
from knotwork.operators.patterns import expand
from knotwork.runtime import (
    BucketedTable,
    Snapshot,
    temp_bucketed_table,
    snapshot,
    compute_num_tasks,
    get_max_edges_per_task,
)

_BUCKET_KEYS = ["src", "mirror"]
_ARCS_PER_MIRROR = 65_536
_ARCS_PER_BUCKET = 1_000_000
_MIN_ARCS_PER_BUCKET = 20_000


class CommunityWeights:
    """Node-to-community weights for one graph. ``nodes`` has ``id, strength, mirrors``."""

    def __init__(self, table: BucketedTable, nodes: DataFrame, has_hubs: bool) -> None:
        self.table, self.nodes = table, nodes
        self._has_hubs = has_hubs
        self._arcs = self._changed = table.read().filter("step = 0")
        self._step, self._valid_steps = 0, [0]

    def move(self, moved_nodes: DataFrame) -> Callable[[], None]:
        """Update the neighbors' weights for nodes that move from ``community`` to ``wanted``.

        ``moved_nodes`` also has ``id`` and ``mirrors``. ``changed`` reflects the move immediately.
        The returned callback persists it and must be called before the next move.
        """
        delta_expr = "stack(2, community, -tie, wanted, tie) AS (option, change)"
        deltas = _join_source_nodes(self._arcs, moved_nodes).selectExpr(
            "dst AS src", "dst_mirrors", delta_expr
        )
        update_exprs = (
            "src",
            "pmod(xxhash64(option), dst_mirrors) mirror",
            "option dst",
            "change tie",
        )
        updates = deltas.selectExpr(*update_exprs)
        if self._has_hubs:
            # Pre-aggregate, since many neighbors may send a hub deltas for the same community.
            # Every mirror of an affected hub must also be marked as changed.
            summed_deltas = deltas.groupBy("src", "dst_mirrors", "option").agg(
                F.expr("sum(change) change")
            )
            hubs = (
                summed_deltas.filter("dst_mirrors > 1")
                .select("src", "dst_mirrors")
                .distinct()
            )
            mirror_markers = hubs.selectExpr(
                "src", "explode(sequence(0L, dst_mirrors - 1))", "NULL", "0L"
            )
            updates = summed_deltas.selectExpr(*update_exprs).union(mirror_markers)

        partitioned_updates = updates.repartition(self.table.buckets, *_BUCKET_KEYS)
        changed_keys = (
            partitioned_updates.select(_BUCKET_KEYS).distinct().hint("shuffle_hash")
        )
        stored = self.table.read().filter(F.col("step").isin(self._valid_steps))
        self._changed = (
            stored.select(updates.columns)
            .join(changed_keys, _BUCKET_KEYS, "left_semi")
            .union(partitioned_updates)
        )
        self._step += 1
        self._valid_steps.append(self._step)
        null_columns = "NULL AS weight", "NULL AS dst_mirrors"
        return partial(
            self.table.append,
            updates.selectExpr("*", f"{self._step} AS step", *null_columns),
        )

    def undo(self) -> None:
        """Invalidate the last ``move`` so that the next one replaces it."""
        self._valid_steps.pop()

    def changed(self, nodes: DataFrame) -> DataFrame:
        """Return candidate communities for the most recently moved nodes and their neighbors.

        Each row has a candidate (``option``) and the node's weight to it (``tie``). ``nodes`` has
        ``id``, ``mirrors`` and ``community``, which is a candidate even if its weight is zero.
        Before the first move, all nodes count as changed.
        """
        node_columns = [name for name in nodes.columns if name != "id"]
        by_candidate = _join_source_nodes(self._changed, nodes).groupBy(
            *_BUCKET_KEYS, *node_columns, "dst"
        )
        candidates = by_candidate.agg(F.expr("sum(tie) AS tie")).filter(
            "tie > 0 OR dst = community"
        )
        return candidates.selectExpr("src AS id", *node_columns, "dst AS option", "tie")

    def between(self, members: DataFrame) -> DataFrame:
        """Return the weighted edges with both endpoints mapped to their ``community`` in ``members``."""
        src_aggregated = (
            _join_source_nodes(self._arcs, members)
            .groupBy("community", "dst")
            .agg(F.sum("weight"))
        )
        dst_communities = members.selectExpr("id AS dst", "community AS target")
        community_edges = skew_join(
            src_aggregated.toDF("source", "dst", "weight"), dst_communities, "dst"
        )
        return community_edges.selectExpr("source AS src", "target AS dst", "weight")


@contextmanager
def track_community_weights(arcs: Snapshot) -> Iterator[CommunityWeights]:
    """Yield the ``CommunityWeights`` for an edge list of ``src, dst, weight`` rows.

    ``arcs`` must be symmetric and have a self-loop at every node. This function takes ownership of
    the snapshot and releases it.
    """
    spark = arcs.frame.sparkSession
    mirror_count = F.expr(
        f"ceil(count(*) / {min(_ARCS_PER_MIRROR, get_max_edges_per_task(spark))}) AS mirrors"
    )
    by_node = arcs.frame.groupBy(F.col("src").alias("id"))
    node_stats = by_node.agg(F.expr("sum(weight) AS strength"), mirror_count)
    nodes = snapshot(node_stats, hubs=F.expr("count_if(mirrors > 1)"))
    hubs = nodes.frame.filter("mirrors > 1" if nodes.metrics["hubs"] else "false").drop(
        "strength"
    )
    initial_weights = expand(hubs, arcs.frame, hubs, "left").selectExpr(
        "src",
        "pmod(xxhash64(dst), coalesce(src_mirrors, 1)) AS mirror",
        "dst",
        "if(src = dst, 0, weight) AS tie",
        "0 AS step",
        "weight",
        "coalesce(dst_mirrors, 1) AS dst_mirrors",
    )
    # Spark does not treat a single partition as hash-partitioned and would shuffle it again.
    max_buckets = max(2, math.ceil(arcs.rows / _MIN_ARCS_PER_BUCKET))
    num_buckets = min(
        max_buckets, compute_num_tasks(spark, arcs.rows, _ARCS_PER_BUCKET)
    )
    with temp_bucketed_table(initial_weights, _BUCKET_KEYS, num_buckets) as table:
        arcs.release()
        yield CommunityWeights(table, nodes.frame, bool(nodes.metrics["hubs"]))
    nodes.release()


def _join_source_nodes(bucketed_df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join each row to its source node, replicating the node once per mirror."""
    replicated_nodes = nodes.selectExpr(
        "*", "id AS src", "explode(sequence(0L, mirrors - 1)) AS mirror"
    )
    return bucketed_df.join(replicated_nodes.hint("shuffle_hash"), _BUCKET_KEYS)
