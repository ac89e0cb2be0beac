"""Structural risk analysis: subsystems, rework loops, criticality and interchangeable machines.

``graph`` is the full workflow graph; ``flow_edges`` holds only the feeds, keyed by machine number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.components import weak_components
from knotwork.algorithms.pagerank import DAMPING, NUM_ITERATIONS, pagerank
from knotwork.algorithms.strong_components import find_cycle_members
from knotwork.functions.times import parse_iso_instant
from knotwork.graph import Graph
from knotwork.operators.groups import skew_join, top_rows, with_group_totals
from knotwork.operators.projection import simple_edges
from knotwork.plans.plant import model
from knotwork.plans.plant.model import FEEDS_INTO, IS_MACHINE, LOGS, PARALLEL

_FINGERPRINT_WORDS = 3


def find_subsystems(graph: Graph) -> DataFrame:
    """Add ``wcc`` to each node: the smallest machine number in its weakly connected component."""
    return _label_by_machine_number(weak_components(graph), graph, "wcc")


def find_loop_members(graph: Graph) -> DataFrame:
    """Return ``id, size, scc`` for machines in a loop; ``scc`` is its smallest machine number."""
    return _label_by_machine_number(
        find_cycle_members(graph.typed(FEEDS_INTO), fragmented=True), graph, "scc"
    )


def _label_by_machine_number(
    members: DataFrame, graph: Graph, output_column: str
) -> DataFrame:
    component_labels = graph.nodes.selectExpr(
        "id AS component", f"number AS {output_column}"
    )
    return skew_join(members, component_labels, "component").drop("component")


def get_largest_subsystems(subsystem_members: DataFrame, k: int = 5) -> DataFrame:
    """Return ``size_rank, component, machine_count`` for the top ``k`` subsystems by machine count."""
    sizes = (
        subsystem_members.filter(IS_MACHINE)
        .groupBy("wcc")
        .count()
        .toDF("component", "machine_count")
    )
    return top_rows(sizes, [F.desc("machine_count"), "component"], k, "size_rank")


def compute_criticality(
    graph: Graph, damping: float = DAMPING, num_iterations: int = NUM_ITERATIONS
) -> DataFrame:
    """Add ``score`` to each node: its PageRank over the feed and reading edges."""
    return pagerank(graph, weight=PARALLEL, damping=damping, updates=num_iterations)


def get_most_critical_machines(scores: DataFrame, k: int = 10) -> DataFrame:
    """Return ``score_rank, machine_id, score`` for the top ``k`` machines.

    Scores are compared to six decimal places, with ties broken by machine id.
    """
    machines = scores.filter(IS_MACHINE).selectExpr("number AS machine_id", "score")
    return top_rows(
        machines, [F.round("score", 6).desc(), "machine_id"], k, "score_rank"
    )


def summarize_sensor_coverage(
    graph: Graph, subsystem_members: DataFrame, loop_members: DataFrame
) -> DataFrame:
    """Count each subsystem's machines, sensors, machines without readings and machines in loops."""
    monitored_machines = (
        graph.typed(LOGS).selectExpr("dst AS id", "true AS watched").distinct()
    )
    return (
        subsystem_members.join(monitored_machines, "id", "left")
        .join(loop_members, "id", "left")
        .groupBy(F.col("wcc").alias("component"))
        .agg(
            F.expr(f"count_if({IS_MACHINE}) AS machine_count"),
            F.expr(f"count_if(NOT {IS_MACHINE}) AS sensor_count"),
            F.expr(f"count_if({IS_MACHINE} AND watched IS NULL) AS unmonitored_count"),
            F.expr("count(scc) AS looped_count"),
        )
    )


def build_watchlist(
    machines: DataFrame, logs: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return each listed machine's criticality, risk level, sensor count and last reading time."""
    readings = logs.filter(model.IS_COMPLETE_READING).withColumn(
        "instant", parse_iso_instant("ts")
    )
    coverage = readings.groupBy(F.col("dst_machine_id").alias("machine_id")).agg(
        F.expr("count(DISTINCT src_sensor_id) AS sensor_count"),
        F.expr("max(instant) AS last_reading_time"),
    )
    machine_scores = scores.filter(IS_MACHINE).selectExpr(
        "number AS machine_id", "score"
    )
    return (
        model.get_latest_machine_records(machines)
        .join(machine_scores, "machine_id", "left")
        .join(coverage, "machine_id", "left")
        .select(
            "machine_id", "score", "risk_level", "sensor_count", "last_reading_time"
        )
        .fillna(0, ["sensor_count"])
    )


def find_interchangeable_machines(flow_edges: DataFrame) -> DataFrame:
    """Return the machines with the same suppliers and consumers as another, with their group.

    Neighbours are never collected into an array, since a hub may be adjacent to most of the plant.
    They are hashed into a 192-bit fingerprint instead, so the collision probability is negligible.
    """
    adjacency = simple_edges(flow_edges).selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (machine_id, other, consumes)"
    )
    hash_columns = [
        F.expr(f"bit_xor(xxhash64({salt}, consumes, other)) AS word{salt}")
        for salt in range(_FINGERPRINT_WORDS)
    ]
    fingerprints = adjacency.groupBy("machine_id").agg(
        F.expr("count_if(NOT consumes) AS supplier_count"),
        F.expr("count_if(consumes) AS consumer_count"),
        *hash_columns,
    )
    grouped = with_group_totals(
        fingerprints,
        fingerprints.columns[1:],
        group_id=F.min("machine_id"),
        group_size=F.count("*"),
    )
    return grouped.filter("group_size > 1").select(
        "machine_id", "group_id", "group_size", "supplier_count", "consumer_count"
    )
