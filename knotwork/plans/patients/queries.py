"""Queries over the patient record exports in ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.algorithms.jaccard import node_similarity
from knotwork.graph import Graph
from knotwork.operators.groups import with_group_totals, with_ranked_list
from knotwork.operators.patterns import expand
from knotwork.plans.patients import care, cohort, intake, job, keys, pathways
from knotwork.runtime import materialize, run_concurrently
from knotwork.sources.store import Store
from knotwork.sources.tables import read_table


def patient_journey_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the patient journey job and return each kidney patient's peers and community."""
    store = job.map_patient_journeys(spark, data_dir, Store.scratch(spark).root)
    return store.read(job.COMMUNITIES)


def patient_intake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster established kidney patients, assign new ones to their communities, and return both."""
    store = intake.run_patient_intake(spark, data_dir, Store.scratch(spark).root)
    established = store.read(intake.ESTABLISHED, intake.MEMBERS).withColumn(
        "is_new", F.lit(False)
    )
    new_patients = store.read(intake.PLACEMENTS).withColumn("is_new", F.lit(True))
    all_patients = established.unionByName(new_patients.drop("placed"))
    return all_patients.select("patient_id", "is_new", "peer_ids", "community")


def patient_code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile procedure code lengths, to help choose patient ids that cannot collide with codes."""
    return keys.profile_code_lengths(_read_procedures(spark, data_dir))


def patient_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save both tables with numeric patient ids and count each patient's rows in them."""
    patients = read_table(spark, data_dir, "patients")
    procedures = _read_procedures(spark, data_dir)
    store = Store.scratch(spark)
    id_mapping = keys.number_patients(procedures)
    keys.save_rekeyed(store, id_mapping, patients=patients, procedures=procedures)
    procedure_rows, patient_rows = (
        store.read(keys.REKEYED, table).selectExpr(
            "patient_id", "node_id", f"'{table}' AS origin"
        )
        for table in ("procedures", "patients")
    )
    return (
        procedure_rows.unionByName(patient_rows)
        .filter("patient_id IS NOT NULL")
        .groupBy("patient_id", "node_id")
        .agg(
            F.expr("count_if(origin = 'procedures') AS procedure_rows"),
            F.expr("count_if(origin = 'patients') AS patient_rows"),
        )
    )


def patient_rekey_append(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 2, 1)
) -> DataFrame:
    """Assign stable ids in two loads: patients treated before ``cutoff``, then the rest."""
    procedures = _read_procedures(spark, data_dir)
    store = Store.scratch(spark)
    before_cutoff = F.expr(f"(performed_at < TIMESTAMP_NTZ '{cutoff}') IS TRUE")
    keys.extend_mapping(store, procedures.filter(before_cutoff), load_no=1)
    keys.extend_mapping(store, procedures.filter(~before_cutoff), load_no=2)
    return store.read(keys.MAPPING)


def patient_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full procedure history of patients treated for a kidney condition."""
    return cohort.cohort_history(_read_procedures(spark, data_dir))


def patient_procedure_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the bipartite graph of kidney patients and procedure codes, and return its edges."""
    procedures = _read_procedures(spark, data_dir)
    id_mapping, _ = run_concurrently(
        spark,
        lambda: keys.number_patients(procedures),
        lambda: keys.check_codes(procedures),
    )
    graph = cohort.build_procedure_graph(cohort.cohort_history(procedures), id_mapping)
    saved_graph = Store.scratch(spark).save_graph(job.PROCEDURE_GRAPH, graph)
    return saved_graph.edges.toDF("source_node_id", "target_node_id")


def patient_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each kidney patient's top ten peers by Jaccard similarity of their procedures."""
    graph = _build_treatment_graph(patient_cohort(spark, data_dir))
    return expand(graph.nodes, node_similarity(graph.edges), graph.nodes).selectExpr(
        "src_patient_id AS patient_id",
        "rank AS peer_rank",
        "dst_patient_id AS peer_id",
        "similarity",
    )


def patient_similarity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate nearest neighbors across all patients, at near-linear cost."""
    graph = _build_treatment_graph(_read_procedures(spark, data_dir))
    code_counts = graph.edges.groupBy("src").count().toDF("id", "code_count")
    peers = node_similarity(graph.edges, exact=False).join(
        graph.nodes.toDF("dst", "peer"), "dst"
    )
    return _with_patient_id(
        with_ranked_list(code_counts, peers, "peers"), graph
    ).selectExpr(
        "patient_id",
        "code_count",
        "peers.peer AS peer_ids",
        "peers.similarity AS similarities",
    )


def patient_similarity_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the weighted similarity graph of kidney patients and return its degree statistics."""
    graph = _build_treatment_graph(patient_cohort(spark, data_dir))
    similarity_graph = care.build_similarity_graph(
        materialize(node_similarity(graph.edges))
    )
    saved_graph = Store.scratch(spark).save_graph(
        job.SIMILARITY_GRAPH, similarity_graph.with_results(graph.nodes)
    )
    return _with_patient_id(care.compute_degree_stats(saved_graph), saved_graph)


def patient_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of kidney patients with similar treatment."""
    graph = _build_treatment_graph(patient_cohort(spark, data_dir))
    return _with_patient_id(
        care.detect_communities(materialize(node_similarity(graph.edges))), graph
    )


def patient_community_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each community's cohesion, to show whether it warrants its own treatment program."""
    return care.compute_cohesion(
        node_similarity(_build_treatment_graph(patient_cohort(spark, data_dir)).edges)
    )


def patient_community_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's treatment program and the procedures each member is missing."""
    graph = _build_treatment_graph(patient_cohort(spark, data_dir))
    members = care.detect_communities(materialize(node_similarity(graph.edges)))
    return _with_patient_id(
        care.build_treatment_programs(graph.edges, materialize(members)), graph
    )


def patient_procedure_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest procedures that a kidney patient has not had but their most similar peers have."""
    graph = _build_treatment_graph(patient_cohort(spark, data_dir))
    return _with_patient_id(
        care.suggest_procedures(graph.edges, node_similarity(graph.edges)), graph
    )


def patient_care_pathways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return procedure transitions among kidney patients, with counts and median days between."""
    return pathways.compute_transitions(patient_cohort(spark, data_dir))


def _read_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patient_procedures")


def _build_treatment_graph(history: DataFrame) -> Graph:
    """Build the patient-to-code graph, using each patient's first line number as the node id."""
    by_patient_code = history.filter("patient_id IS NOT NULL").groupBy(
        "patient_id", "procedure_code"
    )
    first_lines = by_patient_code.agg(F.expr("min(line_no) AS line_no"))
    rows = materialize(
        with_group_totals(first_lines, "patient_id", id=F.min("line_no"))
    )
    edges = rows.filter("procedure_code IS NOT NULL").selectExpr(
        "id src", "procedure_code dst"
    )
    return Graph(rows.filter("line_no = id").select("id", "patient_id"), edges)


def _with_patient_id(rows: DataFrame, graph: Graph) -> DataFrame:
    """Replace ``id`` in ``rows`` with a leading ``patient_id`` column."""
    return graph.nodes.select("id", "patient_id").join(rows, "id").drop("id")
