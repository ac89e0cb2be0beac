"""Patient journey job that groups patients by treatment similarity from exported records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from knotwork.algorithms.jaccard import node_similarity
from knotwork.graph import Graph
from knotwork.operators.groups import with_ranked_list
from knotwork.plans.patients import care, cohort, keys
from knotwork.runtime import materialize, run_concurrently, snapshot_scope
from knotwork.sources.store import Store
from knotwork.sources.tables import validate_input_schemas, read_tables

INPUT_TABLES = ("patients", "patient_procedures")
PROCEDURE_GRAPH = "patient_procedures"
SIMILARITY_GRAPH = "patient_similarity"
COMMUNITIES = "communities"


def map_patient_journeys(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    reasons: Sequence[int] = cohort.KIDNEY_REASONS,
) -> Store:
    """Group a cohort's patients into communities with similar procedures.

    Reads ``patients`` and ``patient_procedures``, and writes to ``output_dir``:

    * ``code_lengths``; the job stops here if a code could collide with a numeric patient id;
    * ``rekeyed``, with both inputs and their numeric patient ids;
    * the graphs ``patient_procedures`` and ``patient_similarity``;
    * ``communities``, with each cohort patient's code count, peers and community.

    Every output is fully overwritten, so the job is idempotent and safe to restart at any point.
    """
    store = Store(spark, output_dir)
    validate_input_schemas(spark, input_dir, *INPUT_TABLES)
    patients, procedures = read_tables(spark, input_dir, *INPUT_TABLES)
    with snapshot_scope(spark):
        id_mapping, *_ = run_concurrently(
            spark,
            lambda: keys.number_patients(procedures),
            lambda: store.write("code_lengths", keys.profile_code_lengths(procedures)),
            lambda: keys.check_codes(procedures),
        )
        graph = cohort.build_procedure_graph(
            cohort.cohort_history(procedures, reasons), id_mapping
        )
        run_concurrently(
            spark,
            lambda: keys.save_rekeyed(
                store, id_mapping, patients=patients, procedures=procedures
            ),
            lambda: _find_communities(store, store.save_graph(PROCEDURE_GRAPH, graph)),
        )
    store.prune()
    return store


def _find_communities(store: Store, graph: Graph) -> DataFrame:
    peers = materialize(node_similarity(graph.edges))
    members, _ = run_concurrently(
        store.spark,
        lambda: care.detect_communities(peers),
        lambda: store.save_graph(SIMILARITY_GRAPH, care.build_similarity_graph(peers)),
    )
    code_counts = graph.edges.groupBy("src").count().toDF("id", "code_count")
    summary = (
        with_ranked_list(graph.labelled(cohort.PATIENT), peers, "peers")
        .join(code_counts, "id", "left")
        .join(members, "id", "left")
        .selectExpr(
            "patient_id",
            "id AS node_id",
            "code_count",
            "peers.dst peer_ids",
            "community",
        )
    )
    return store.write(COMMUNITIES, summary.fillna(0, ["code_count"]))
