"""Plant risk job: load input batches into a stored graph and compute its structural risks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.algorithms.fastrp import DIMENSION, SEED
from knotwork.algorithms.pagerank import DAMPING, NUM_ITERATIONS
from knotwork.graph import Graph
from knotwork.operators.projection import project_property
from knotwork.plans.plant import model, roles, structure
from knotwork.plans.plant.loading import INPUT_TABLES, PlantGraphStore, load_plant_graph
from knotwork.runtime import materialize, run_concurrently, snapshot_scope
from knotwork.sources.store import Store

PROJECTION = "workflow"
EMBEDDED_PROJECTION = "embedded_workflow"


@dataclass(frozen=True)
class RiskSettings:
    """Parameters for PageRank, node embeddings and similarity search."""

    damping: float = DAMPING
    updates: int = NUM_ITERATIONS
    embedding_size: int = DIMENSION
    seed: int = SEED
    peer_count: int = roles.NUM_SIMILAR_NODES


DEFAULT_SETTINGS = RiskSettings()


def assess_plant_risk(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: RiskSettings = DEFAULT_SETTINGS,
    tables: Sequence[str] = INPUT_TABLES,
) -> Store:
    """Load a batch and find the plant's subsystems, loops, critical machines and similar nodes.

    Merges the ``tables`` present in the batch into the ``plant`` graph in ``output_dir``, as
    ``plant-load`` does, then analyses the full stored graph. Writes:

    * the node properties ``wcc``, ``scc``, ``pagerank`` and ``embedding`` (null if isolated);
    * the projections ``workflow``, which every analysis runs on, and ``embedded_workflow``;
    * ``largest_subsystems``, ``rework_loops``, ``critical_machines``, ``twins`` and
      ``closest_pairs``.

    The job is idempotent and can be restarted at any point.
    """
    store = load_plant_graph(spark, input_dir, output_dir, tables)
    analyse_stored_plant(PlantGraphStore(store), settings)
    return store


def analyse_stored_plant(
    plant: PlantGraphStore, settings: RiskSettings = DEFAULT_SETTINGS
) -> None:
    """Analyse a stored plant graph and overwrite its node results and report tables."""
    store, spark = plant.store, plant.store.spark
    with snapshot_scope(spark):
        saved_graph = store.save_graph(PROJECTION, plant.workflow())
        weighted_edges = saved_graph.edges.groupBy("src", "dst", "type").agg(
            F.count("*").alias(model.PARALLEL)
        )
        graph = Graph(saved_graph.nodes, materialize(weighted_edges))
        subsystems_df, loops_df, scores_df, embeddings_df = run_concurrently(
            spark,
            lambda: structure.find_subsystems(graph),
            lambda: materialize(structure.find_loop_members(graph)),
            lambda: materialize(
                structure.compute_criticality(graph, settings.damping, settings.updates)
            ),
            lambda: _embed_and_match(store, saved_graph, graph, settings),
        )
        results_df = (
            subsystems_df.join(loops_df.select("id", "scc"), "id", "left")
            .withColumn(
                "scc", F.expr(f"if({model.IS_MACHINE}, coalesce(scc, number), NULL)")
            )
            .join(scores_df.selectExpr("id", "score AS pagerank"), "id")
            .join(embeddings_df.select("id", "embedding"), "id")
        )
        loop_nodes_df = loops_df.join(graph.nodes, "id")
        run_concurrently(
            spark,
            lambda: plant.commit(plant.with_results(results_df)),
            lambda: store.write_all(
                largest_subsystems=structure.get_largest_subsystems(subsystems_df),
                rework_loops=loop_nodes_df.selectExpr(
                    "number AS machine_id", "scc", "size AS loop_size"
                ),
                critical_machines=structure.get_most_critical_machines(scores_df),
            ),
        )
    store.prune()


def _embed_and_match(
    store: Store, saved_graph: Graph, graph: Graph, settings: RiskSettings
) -> DataFrame:
    """Compute and return node embeddings, saving their projection and the similarity tables."""
    embeddings_df = roles.compute_embeddings(
        graph, settings.embedding_size, settings.seed
    )
    embedded_graph = saved_graph.with_results(embeddings_df)
    projection = project_property(
        embedded_graph, "embedding", *model.NODE_KEY, stored=True
    )
    embedded_nodes_df = store.save_graph(EMBEDDED_PROJECTION, projection).nodes
    similar_nodes_df = store.write(
        "twins", roles.find_similar_nodes(embedded_nodes_df, settings.peer_count)
    )
    store.write("closest_pairs", roles.find_most_similar_pairs(similar_nodes_df))
    return embeddings_df
