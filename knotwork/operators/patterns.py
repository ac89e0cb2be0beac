"""Graph pattern matching with joins: expand, optional expand, and common neighbors."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.operators.groups import skew_join
from knotwork.operators.projection import incident_edges, endpoints
from knotwork.runtime import materialize, run_concurrently, snapshot

MAX_PACKED_NEIGHBORS = 2048


def _prefix_node_columns(nodes: DataFrame, prefix: str) -> DataFrame:
    """Rename ``id`` to ``<prefix>`` and every other column to ``<prefix>_<name>``."""
    return nodes.toDF(
        *(prefix if name == "id" else f"{prefix}_{name}" for name in nodes.columns)
    )


def expand(
    sources: DataFrame, edges: DataFrame, targets: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join edges to their source and target nodes, adding ``src_*`` and ``dst_*`` columns.

    With ``how="left"``, all edges are kept and the columns of an unmatched endpoint are null.
    """
    return skew_join(
        skew_join(edges, _prefix_node_columns(sources, "src"), "src", how),
        _prefix_node_columns(targets, "dst"),
        "dst",
        how,
    )


def optional_expand(
    sources: DataFrame, edges: DataFrame, targets: DataFrame | None = None
) -> DataFrame:
    """Like :func:`expand`, but keep one null-padded row for each unmatched source.

    Apply match predicates to ``edges`` and ``targets`` beforehand. Filtering the result would drop
    the unmatched rows that an optional match should preserve.
    """
    if targets is not None:
        edges = skew_join(edges, _prefix_node_columns(targets, "dst"), "dst")
    source_nodes = _prefix_node_columns(sources, "src")
    # Avoid an outer join: it cannot split skewed partitions on its non-preserved side (the edges).
    unmatched = source_nodes.join(edges.select("src").distinct(), "src", "left_anti")
    return skew_join(edges, source_nodes, "src").unionByName(
        unmatched, allowMissingColumns=True
    )


def find_hubs(edges: DataFrame, max_in_degree: int, weight: str = "1") -> DataFrame:
    """Return ``dst, in_degree`` for nodes whose in-degree exceeds ``max_in_degree``.

    Each row counts as ``weight`` edges.
    """
    in_degrees = edges.groupBy("dst").agg(F.expr(f"sum({weight}) AS in_degree"))
    return in_degrees.filter(f"in_degree > {max_in_degree}")


def shared_neighbor_pairs(
    edges: DataFrame, all_edges: DataFrame, max_in_degree: int, weight: str = "1"
) -> DataFrame:
    """Return ``src, dst, neighbor`` (``src < dst``) for each shared non-hub neighbor in ``edges``.

    Hubs are identified by running :func:`find_hubs` on ``all_edges``. They are removed before
    pairing, so ``max_in_degree`` bounds the number of pairs per neighbor regardless of the data.
    """
    hubs = find_hubs(all_edges, max_in_degree, weight)
    non_hub_edges = skew_join(edges.select("src", "dst"), hubs, "dst", "left_anti")
    sources_by_neighbor = non_hub_edges.groupBy(F.col("dst").alias("neighbor")).agg(
        F.expr("collect_set(src) AS users")
    )
    pairs = (
        sources_by_neighbor.filter("size(users) > 1")
        .selectExpr("explode(users) AS src", "users", "neighbor")
        .selectExpr("src", "explode(users) AS dst", "neighbor")
    )
    return pairs.filter("src < dst")


def count_common_neighbors(
    pairs: DataFrame,
    edges: DataFrame,
    kinds: Mapping[str, Sequence[str]],
    max_packed: int = MAX_PACKED_NEIGHBORS,
    *,
    filter_ends: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Count the distinct out-neighbors shared by ``src`` and ``dst`` in each row of ``pairs``.

    Rows of ``pairs`` must be distinct. ``kinds`` maps each output column name to the edge types it
    counts; ``<name>_either`` holds the size of the union of the two neighbor sets. Pairs with no
    common neighbors are dropped.

    Cost scales with the pairs, so a neighbor with a high in-degree adds no extra work. Neighbors
    are collected into an array for nodes with at most ``max_packed`` edges. Pairs involving
    higher-degree nodes fall back to joins.

    If ``pairs`` already has a count column named after a kind, only the size of that array is
    shuffled. ``filter_ends`` receives the distinct endpoints of all pairs as ``src``; a pair is
    dropped if either endpoint is filtered out or null. This is cheaper than filtering the edges
    by source.
    """
    predicates = {name: F.col("type").isin(*types) for name, types in kinds.items()}
    edges = edges.filter(reduce(or_, predicates.values())).select("src", "dst", "type")
    high_degree_ids = (
        edges.groupBy("src").count().filter(f"count > {max_packed}").select("src")
    )
    pairs, high_degree = run_concurrently(
        edges.sparkSession,
        partial(materialize, pairs),
        partial(snapshot, high_degree_ids),
    )
    endpoint_ids = endpoints(pairs).toDF("src")
    if filter_ends:
        # Endpoint ids are distinct, so hashing them uses less memory than sorting their edges.
        endpoint_ids = filter_ends(endpoint_ids.dropna()).hint("shuffle_hash")
        if not high_degree.rows:
            # With no skewed or null keys, the aggregation can reuse a plain join's partitioning.
            return _intersect_arrays(
                pairs, edges.join(endpoint_ids, "src", "left_semi"), predicates
            )
    edges = skew_join(edges, endpoint_ids, "src", "left_semi")
    if not high_degree.rows:
        return _intersect_arrays(pairs, edges, predicates)
    low_degree_counts = _intersect_arrays(
        pairs, skew_join(edges, high_degree.frame, "src", "left_anti"), predicates
    )
    high_degree_pairs = incident_edges(pairs.drop(*kinds), high_degree.frame.toDF("id"))
    return low_degree_counts.unionByName(
        _intersect_by_joins(high_degree_pairs, edges, predicates)
    )


def _intersect_arrays(
    pairs: DataFrame, edges: DataFrame, predicates: dict[str, Column]
) -> DataFrame:
    """Count common neighbors by array intersection, dropping pairs if an endpoint has no edges."""
    set_exprs = [
        F.collect_set(F.when(predicate, F.col("dst"))).alias(name)
        for name, predicate in predicates.items()
    ]
    adjacency = edges.groupBy(F.col("src").alias("id")).agg(*set_exprs)
    count_exprs = []
    for name in predicates:
        if name in pairs.columns:
            adjacency = adjacency.withColumn(name, F.size(name))
            intersection_size = name
            union_size = f"src_{name} + dst_{name} - {name}"
        else:
            intersection_size = f"bigint(size(array_intersect(src_{name}, dst_{name})))"
            union_size = f"size(src_{name}) + size(dst_{name}) - {intersection_size}"
        count_exprs += [
            f"{intersection_size} AS {name}",
            f"{union_size} AS {name}_either",
        ]
    # When sizes replace arrays, hashing one row per node is cheaper than sorting the pairs.
    targets = (
        adjacency.hint("shuffle_hash")
        if predicates.keys() & pairs.columns
        else adjacency
    )
    pair_counts = expand(adjacency, pairs, targets).selectExpr(
        *pairs.drop(*predicates).columns, *count_exprs
    )
    return pair_counts.filter(" OR ".join(f"{name} > 0" for name in predicates))


def _intersect_by_joins(
    pairs: DataFrame, edges: DataFrame, predicates: dict[str, Column]
) -> DataFrame:
    """Count common neighbors by joining each pair's smaller neighbor set to its larger one."""
    pairs = materialize(pairs)
    neighbors = materialize(
        skew_join(edges, endpoints(pairs).toDF("src"), "src", "left_semi")
        .groupBy("src", "dst")
        .agg(
            F.struct(
                *(
                    F.bool_or(predicate).alias(name)
                    for name, predicate in predicates.items()
                )
            ).alias("by")
        )
    )
    size_exprs = [F.expr(f"count_if(by.{name}) AS {name}") for name in predicates]
    degrees = neighbors.groupBy(F.col("src").alias("id")).agg(
        F.expr("count(*) AS degree"), *size_exprs
    )
    oriented_pairs = expand(degrees, pairs, degrees).selectExpr(
        "*",
        "if(src_degree <= dst_degree, src, dst) AS walker",
        "if(src_degree <= dst_degree, dst, src) AS other",
    )
    candidates = skew_join(
        oriented_pairs, neighbors.toDF("walker", "neighbor", "walker_by"), "walker"
    )
    matches = skew_join(
        candidates,
        neighbors.toDF("other", "neighbor", "other_by"),
        ["other", "neighbor"],
    )
    count_exprs = []
    for name in predicates:
        intersection_size = f"count_if(walker_by.{name} AND other_by.{name})"
        count_exprs += [
            f"{intersection_size} AS {name}",
            f"max(src_{name} + dst_{name}) - {intersection_size} {name}_either",
        ]
    return matches.groupBy(pairs.columns).agg(*map(F.expr, count_exprs))
