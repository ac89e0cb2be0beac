"""Partition a large graph into cells: subgraphs of bounded size with few boundary arcs.

Every node starts as a cell containing its outgoing arcs. Each coarsening pass samples a third of
the cells as hosts and merges every other cell into its most strongly linked host, if the size limit
allows. The table of links between cells shrinks with each pass, so the total cost is a small
multiple of the first pass. The partitioning affects only search performance, never the results.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.operators.groups import skew_join
from knotwork.operators.patterns import expand
from knotwork.runtime import (
    Snapshot,
    materialize,
    snapshot,
    compute_num_tasks,
    get_max_edges_per_task,
)

MAX_CELL_ARCS = 131_072
# Stop merging when more than this fraction of the links between cells remains after a pass.
_STALL_RATIO = 0.9
# Cells smaller than the limit by this factor are bucketed together to avoid undersized tasks.
_TINY_CELL_THRESHOLD = 64


@dataclass(frozen=True)
class CellPartitioning:
    """A graph's ``arcs``, each tagged with its ``cell`` and whether it ``exits`` that cell.

    ``homes`` maps each node ``id`` to the ``cell`` containing its outgoing arcs. Only hub nodes
    map to more than one cell.
    """

    arcs: DataFrame
    homes: DataFrame
    tasks: int


def partition_into_cells(arcs: DataFrame) -> CellPartitioning:
    """Partition ``src, dst, weight`` rows into cells capped by ``MAX_CELL_ARCS`` and task budget."""
    spark = arcs.sparkSession
    limit = min(MAX_CELL_ARCS, get_max_edges_per_task(spark))
    hashed_arcs = arcs.selectExpr(
        "struct(*) AS arc", "xxhash64(src) AS src", "xxhash64(dst) AS dst"
    )
    links = _aggregate_links(hashed_arcs.selectExpr("src", "dst", "1L AS weight"))
    merge_maps = []
    while links.metrics["between"]:
        merge_maps.append(
            snapshot(_choose_cell_merges(links.frame, limit, salt=len(merge_maps)))
        )
        relabelled = expand(
            merge_maps[-1].frame, links.frame, merge_maps[-1].frame, "left"
        )
        merged = relabelled.selectExpr(
            "src_cell src", "coalesce(dst_cell, src_cell) dst", "weight"
        )
        previous_links = links
        links = _aggregate_links(merged)
        previous_links.release()
        if links.metrics["between"] > _STALL_RATIO * previous_links.metrics["between"]:
            break

    num_arcs = links.metrics["arcs"] or 0
    bucket_expr = f"if(size * {_TINY_CELL_THRESHOLD} < {limit}, pmod(id, {math.ceil(2 * num_arcs / limit)}), id) AS cell"
    assignments = _compute_cell_sizes(links.frame).selectExpr("id", bucket_expr, "size")
    for merge_map in reversed(merge_maps):
        assignments = skew_join(
            merge_map.frame.toDF("part", "id"), assignments, "id"
        ).drop("id")
        assignments = assignments.withColumnRenamed("part", "id")
    # Only a single-node cell can exceed the limit. Salt its arcs across dedicated cells.
    salted_cell_expr = f"xxhash64(src_cell, pmod(dst, ceil(2 * src_size / {limit})))"
    assigned_arcs = expand(assignments, hashed_arcs, assignments, "left").selectExpr(
        "arc.*",
        f"if(src_size > {limit}, {salted_cell_expr}, src_cell) AS cell",
        "dst_cell",
    )
    cell_arcs = materialize(
        assigned_arcs.selectExpr("*", "NOT cell <=> dst_cell AS exits").drop("dst_cell")
    )
    for intermediate in (links, *merge_maps):
        intermediate.release()
    node_cells = materialize(cell_arcs.selectExpr("src AS id", "cell").distinct())
    return CellPartitioning(
        cell_arcs, node_cells, compute_num_tasks(spark, num_arcs, 4 * MAX_CELL_ARCS)
    )


def _aggregate_links(links: DataFrame) -> Snapshot:
    aggregated = links.groupBy("src", "dst").agg(F.expr("sum(weight) AS weight"))
    return snapshot(
        aggregated, between=F.expr("count_if(src != dst)"), arcs=F.sum("weight")
    )


def _compute_cell_sizes(links: DataFrame) -> DataFrame:
    return links.groupBy(F.col("src").alias("id")).agg(F.expr("sum(weight) AS size"))


def _choose_cell_merges(links: DataFrame, limit: int, salt: int) -> DataFrame:
    """Map each cell ``id`` to the ``cell`` it merges into, or to itself if it is not merged."""
    sizes = _compute_cell_sizes(links)
    is_host = f"pmod(xxhash64({{}}, {salt}), 3) = 0".format
    candidates = expand(
        sizes, links.filter(f"{is_host('src')} AND NOT {is_host('dst')}"), sizes
    )
    best_host = F.expr("max(struct(weight / sqrt(src_size), src, src_size)) AS host")
    proposals = (
        candidates.filter(f"src_size + dst_size <= {limit}")
        .groupBy("dst", "dst_size")
        .agg(best_host)
    )
    # A host has an arc to every cell proposed for it, so each window has fewer rows than the limit.
    running_size = "host.src_size + sum(dst_size) OVER (PARTITION BY host.src ORDER BY dst_size, dst)"
    merges = proposals.selectExpr(
        "dst AS id", "host.src AS cell", f"{running_size} <= {limit} AS fits"
    )
    assignments = sizes.join(merges.filter("fits"), "id", "left")
    return assignments.selectExpr("id", "coalesce(cell, id) AS cell")
