"""Treatment similarity analyses: communities, treatment programs and procedure recommendations.

``treatments`` holds distinct ``src, dst`` edges from patients to procedure codes. ``peers`` holds
the ``src, rank, dst, similarity`` rows produced by running node similarity on those edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.louvain import community_quality, louvain
from knotwork.graph import Graph
from knotwork.operators.groups import skew_join
from knotwork.operators.projection import (
    symmetrize_edges,
    from_edges,
    canonicalize_edges,
    simple_edges,
)
from knotwork.runtime import materialize


def build_similarity_graph(peers: DataFrame) -> Graph:
    """Build a graph with an edge from each patient to each peer, weighted by similarity."""
    return from_edges(peers.selectExpr("src", "dst", "similarity AS weight"))


def compute_degree_stats(graph: Graph) -> DataFrame:
    """Compute degrees, mutual peer count and incoming weight per node of a similarity graph."""
    directions_expr = (
        "stack(2, src, dst, NULL, dst, src, weight) AS (id, other, incoming)"
    )
    neighbors = (
        graph.edges.selectExpr(directions_expr)
        .groupBy("id", "other")
        .agg(F.expr("count(*) AS ways"), F.expr("max(incoming) AS incoming"))
    )
    return neighbors.groupBy("id").agg(
        F.expr("sum(ways) - count(incoming) AS out_degree"),
        F.expr("count(incoming) AS in_degree"),
        F.expr("count_if(ways = 2) AS mutual_count"),
        F.expr("coalesce(sum(incoming), 0D) AS in_weight"),
    )


def detect_communities(peers: DataFrame) -> DataFrame:
    """Return ``id, degree, community`` from Louvain on the undirected, unweighted peer graph."""
    edges = simple_edges(canonicalize_edges(peers))
    degrees = symmetrize_edges(edges).groupBy("src").count().toDF("id", "degree")
    return degrees.join(louvain(edges), "id")


def compute_cohesion(peers: DataFrame) -> DataFrame:
    """Compute each community's size, internal and external edge counts, and modularity."""
    edges = materialize(simple_edges(canonicalize_edges(peers)))
    return community_quality(edges, materialize(louvain(edges))).selectExpr(
        "community",
        "size AS member_count",
        "bigint(inside) AS inside_ties",
        "bigint(crossing) AS outside_ties",
        "modularity",
    )


def build_treatment_programs(treatments: DataFrame, members: DataFrame) -> DataFrame:
    """Return each member's own codes, their community's program, and the program codes they lack.

    A community's program is the set of procedure codes shared by more than half of its members.
    """
    community_sizes = members.groupBy("community").agg(F.expr("count(*) AS size"))
    member_treatments = treatments.selectExpr("src AS id", "dst AS code").join(
        members, "id"
    )
    code_counts = skew_join(
        member_treatments.groupBy("community", "code").count(),
        community_sizes,
        "community",
    )
    sorted_codes = F.expr("sort_array(collect_list(code))")
    programs = (
        code_counts.filter("2 * count > size")
        .groupBy("community")
        .agg(sorted_codes.alias("program"))
    )
    member_codes = member_treatments.groupBy("id", "community").agg(
        sorted_codes.alias("own_codes")
    )
    return skew_join(member_codes, programs, "community", "left").selectExpr(
        "id",
        "own_codes",
        "community",
        "coalesce(program, array()) AS program_codes",
        "coalesce(array_except(program, own_codes), array()) AS missing_codes",
    )


def suggest_procedures(treatments: DataFrame, peers: DataFrame) -> DataFrame:
    """Recommend procedures that a patient's peers have had but the patient has not.

    Returns ``id, procedure_code, peer_count, score``.
    """
    peer_treatments = peers.join(treatments.toDF("dst", "procedure_code"), "dst")
    candidates = peer_treatments.groupBy(
        F.col("src").alias("id"), "procedure_code"
    ).agg(F.expr("count(*) AS peer_count"), F.expr("sum(similarity) AS score"))
    return candidates.join(
        treatments.toDF("id", "procedure_code"), candidates.columns[:2], "left_anti"
    )
