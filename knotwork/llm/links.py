"""Link counting and connected components for near-duplicate operators, without materializing pairs.

Rows with the same content are deduplicated into one *node*. Nodes are compared in bounded tiles.
Each tile emits only per-node link counts and a spanning forest, never a row per pair.

A *clique* (the ``crowd`` column) is a large group of nodes so close to one centroid that they are
known to be linked. Its members need no pairwise comparison, so a million near-duplicates cost a
million comparisons with their centroid.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.blocks import local_component_labels
from knotwork.algorithms.components import component_labels
from knotwork.llm.tasks import checkpoint
from knotwork.operators.groups import skew_join, with_group_totals

LINK_FIELDS = "node bigint, root bigint, links bigint"
MIN_CHUNK_SIZE = 128


def group_by_content(rows: DataFrame, id_col: str, *extra_aggs: Column) -> DataFrame:
    """Return ``content, node, copies, first_id`` and ``extra_aggs`` for each non-null content."""
    groups = rows.filter("content IS NOT NULL").groupBy("content")
    totals = groups.agg(
        F.count("*").alias("copies"), F.min(id_col).alias("first_id"), *extra_aggs
    )
    return checkpoint(totals, row_id="node").frame


def chunk_count(group_size: Column) -> Column:
    """Return the number of chunks to split a group into for an all-pairs comparison.

    Chunk size grows with the square root of the group size, capped to fit in a task. Small chunks
    spread a modest group over many tasks, and large ones limit the replication of a huge group.
    """
    chunk_size = F.least(
        F.greatest(4 * F.sqrt(group_size), F.lit(MIN_CHUNK_SIZE)), F.lit(2048)
    )
    return F.ceil(group_size / chunk_size)


def in_tiles(rows: DataFrame, group_cols: Sequence[str], id_col: str) -> DataFrame:
    """Replicate rows into ``tile``s so that each cross-clique pair in a group is compared once.

    Two rows in a tile are compared if their ``side`` values sum to 0. A group's largest clique gets
    dedicated chunks, which are paired only with the other chunks. Rows with nothing to be compared
    against are dropped.
    """
    group_sizes = rows.groupBy(*group_cols).count().filter("count > 1")
    clique_sizes = (
        rows.filter("crowd IS NOT NULL").groupBy(*group_cols, "crowd").count()
    )
    large_cliques = clique_sizes.filter(f"count > {MIN_CHUNK_SIZE}").groupBy(
        *group_cols
    )
    largest_clique = large_cliques.agg(
        F.max(F.struct("count", "crowd")).alias("largest")
    )
    largest_size = F.coalesce("largest.count", F.lit(0))
    chunks = group_sizes.join(largest_clique, list(group_cols), "left").select(
        *group_cols,
        F.col("largest.crowd").alias("settled"),
        chunk_count(F.col("count") - largest_size).alias("mixed"),
        chunk_count(largest_size).alias("pure"),
    )
    id_hash = f"xxhash64({id_col})"
    replicated = skew_join(rows, chunks.filter("mixed > 0"), group_cols).selectExpr(
        "*",
        f"if(crowd = settled, mixed + pmod({id_hash}, pure), pmod({id_hash}, mixed)) AS own",
        "explode(sequence(0L, if(crowd = settled, mixed, mixed + pure) - 1)) AS other",
    )
    tile = "least(own, other) * (mixed + pure) + greatest(own, other) AS tile"
    return replicated.selectExpr(
        *rows.columns, tile, "tinyint(sign(own - other)) AS side"
    )


def get_clique_ids(batch: pa.RecordBatch, id_col: str) -> np.ndarray:
    """Return each row's ``crowd``, or its own id if null. Rows with equal ids are not compared."""
    return pc.coalesce(batch["crowd"], batch[id_col]).to_numpy()


def build_clique_links(members: DataFrame) -> DataFrame:
    """Convert ``node, copies, crowd`` to ``LINK_FIELDS``, treating each clique as fully linked."""
    totals = with_group_totals(
        members, "crowd", root=F.min("node"), total=F.sum("copies")
    )
    return totals.selectExpr("node", "root", "total - copies AS links").filter(
        "links > 0"
    )


def build_link_rows(
    nodes: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return ``LINK_FIELDS`` for a tile's linked ``nodes``, given each link once as an index pair."""
    n_nodes = len(nodes)
    links = np.bincount(left, copies[right], n_nodes) + np.bincount(
        right, copies[left], n_nodes
    )
    roots = nodes[local_component_labels(n_nodes, left, right)]
    return np.stack((nodes, roots, links.astype(np.int64)))[:, links > 0]


def compute_linked_groups(nodes: DataFrame, link_rows: DataFrame) -> DataFrame:
    """Return ``content, n_links, component_id, leads`` per node from the tiles' ``LINK_FIELDS``.

    ``n_links`` counts linked rows, including a node's own duplicates. ``leads`` marks each
    component's representative: the content with the smallest id.
    """
    edges = checkpoint(
        link_rows.groupBy("node", "root").agg(F.sum("links").alias("links"))
    ).frame
    labels = component_labels(edges.selectExpr("node AS src", "root AS dst"))
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    linked = link_counts.join(labels.withColumnRenamed("id", "node"), "node").join(
        nodes, "node"
    )
    sort_key = F.struct(F.isnull("first_id").alias("nameless"), "first_id", "content")
    snapshot = checkpoint(
        linked.select("node", "links", "component", sort_key.alias("standing"))
    )
    with_leader = with_group_totals(
        snapshot.frame, "component", leader=F.min("standing")
    )
    return nodes.join(with_leader, "node", "left").selectExpr(
        "content",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(leader.first_id, first_id) AS component_id",
        "coalesce(leader.content = content, true) AS leads",
    )


def with_groups(rows: DataFrame, groups: DataFrame, id_col: str) -> DataFrame:
    """Join ``n_links`` and ``component_id`` on ``content``. Rows with null content are singletons."""
    defaults = {"n_links": F.lit(0), "component_id": F.col(id_col)}
    joined = skew_join(rows, groups, "content", "left")
    return joined.withColumns(
        {name: F.coalesce(name, value) for name, value in defaults.items()}
    )
