"""Workflow role analysis: node embeddings, similarity search, backups, clusters and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.fastrp import DIMENSION, SEED, fastrp
from knotwork.algorithms.kmeans import kmeans
from knotwork.algorithms.knn import nearest_neighbors
from knotwork.functions.vectors import l2_normalize, length
from knotwork.graph import Graph
from knotwork.operators.groups import top_rows
from knotwork.operators.patterns import expand
from knotwork.plans.plant.model import (
    IS_MACHINE,
    NODE_KEY,
    PARALLEL,
    get_latest_machine_records,
)
from knotwork.runtime import materialize

NUM_SIMILAR_NODES = 5
NUM_ROLE_CLUSTERS = 8
# FastRP iterations that cancel out leave only floating-point noise, with no meaningful direction.
_MIN_VECTOR_NORM = 1e-9
_RECALL = 0.97


def compute_embeddings(
    graph: Graph, dimension: int = DIMENSION, seed: int = SEED
) -> DataFrame:
    """Add a FastRP ``embedding`` to each node; machines with the same consumers share one."""
    embeddings = fastrp(
        graph, weight=PARALLEL, key=NODE_KEY, dimension=dimension, seed=seed, ready=True
    )
    return materialize(embeddings)


def select_machine_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return ``machine_id, embedding`` for machine nodes, excluding sensors."""
    return embeddings.filter(IS_MACHINE).selectExpr("number AS machine_id", "embedding")


def find_similar_nodes(embeddings: DataFrame, k: int = NUM_SIMILAR_NODES) -> DataFrame:
    """Rank each node's ``k`` nearest neighbours of any label, with both labels and numbers."""
    node_keys = embeddings.select("id", *NODE_KEY)
    return expand(
        node_keys,
        nearest_neighbors(_filter_valid_vectors(embeddings, "id"), k, recall=_RECALL),
        node_keys,
    )


def find_most_similar_pairs(similar_nodes: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` pairs from :func:`find_similar_nodes`; (a, b) and (b, a) both count."""
    top_pairs = top_rows(
        similar_nodes, [F.round("similarity", 9).desc(), "src", "dst"], k, "pair_rank"
    )
    return top_pairs.selectExpr(
        "pair_rank",
        "src_label AS node_label",
        "src_number AS node_id",
        "dst_label AS peer_label",
        "dst_number AS peer_id",
        "similarity",
    )


def find_backup_machines(machines: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Return each listed machine's nearest neighbour of the same type, or nulls if it has none."""
    machine_types = get_latest_machine_records(machines).select(
        "machine_id", "machine_type"
    )
    machine_embeddings = materialize(
        machine_types.join(select_machine_embeddings(embeddings), "machine_id", "left")
    )
    candidates = _filter_valid_vectors(
        machine_embeddings.filter("machine_type IS NOT NULL"), "machine_id"
    )
    neighbors = nearest_neighbors(
        candidates, 1, within=["machine_type"], recall=_RECALL
    )
    backups = neighbors.selectExpr(
        "src AS machine_id", "dst AS backup_id", "similarity"
    )
    return machine_embeddings.join(backups, "machine_id", "left")


def compute_anomaly_scores(
    embeddings: DataFrame, k: int = NUM_SIMILAR_NODES
) -> DataFrame:
    """Score each machine as 1 minus its mean cosine similarity to the ``k`` nearest machines.

    The score is null for a machine with no nearest neighbours.
    """
    machines = select_machine_embeddings(embeddings)
    neighbors = nearest_neighbors(
        _filter_valid_vectors(machines, "machine_id"), k, recall=_RECALL
    )
    scores = (
        neighbors.groupBy("src")
        .agg(1 - F.avg("similarity"))
        .toDF("machine_id", "unusual_score")
    )
    return machines.join(scores, "machine_id", "left")


def cluster_machine_roles(
    embeddings: DataFrame, k: int = NUM_ROLE_CLUSTERS
) -> DataFrame:
    """Run k-means on the L2-normalized machine embeddings.

    Returns each machine's cluster and its squared distance to the centroid.
    """
    machines = select_machine_embeddings(embeddings)
    points = _filter_valid_vectors(machines, "machine_id").withColumn(
        "vector", l2_normalize("vector", shortest=0)
    )
    clusters = kmeans(points, k).toDF("machine_id", "cluster_no", "distance")
    return machines.join(clusters, "machine_id", "left")


def _filter_valid_vectors(embeddings: DataFrame, id_column: str) -> DataFrame:
    valid_df = embeddings.filter(length("embedding") >= _MIN_VECTOR_NORM)
    return valid_df.withColumnsRenamed({id_column: "id", "embedding": "vector"})
