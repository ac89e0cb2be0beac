"""Intake job that assigns newly qualifying patients to established patients' communities."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.algorithms.jaccard import node_similarity
from knotwork.operators.groups import skew_join, with_ranked_list
from knotwork.plans.patients import care, cohort
from knotwork.runtime import materialize, snapshot_scope
from knotwork.sources.store import ChangeSet, Store
from knotwork.sources.tables import validate_input_schemas, read_table

ESTABLISHED = "established"
MEMBERS = "members"
TREATMENTS = "treatments"
PLACEMENTS = "placements"


def run_patient_intake(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    reasons: Sequence[int] = cohort.KIDNEY_REASONS,
    new_from: date = date(2024, 4, 1),
) -> Store:
    """Assign new cohort patients to the communities of the most similar established patients.

    Reads ``patient_procedures``. Patients who qualified before ``new_from`` are established.
    Writes to ``output_dir``:

    * ``established``, with the tables ``treatments`` and ``members`` (peers and communities);
    * ``placements``, where ``placed`` is false for new patients who could not be assigned.
    """
    store = Store(spark, output_dir)
    validate_input_schemas(spark, input_dir, "patient_procedures")
    history = cohort.cohort_history(
        read_table(spark, input_dir, "patient_procedures"), reasons
    )
    qualifies_before_cutoff = cohort.meets_cohort_criteria(reasons) & F.expr(
        f"performed_at < TIMESTAMP_NTZ '{new_from}'"
    )
    # Use each patient's first line number as their id, so ties favor the earlier patient.
    agg_exprs = F.min("line_no").alias("id"), (
        F.count_if(qualifies_before_cutoff) == 0
    ).alias("is_new")
    with snapshot_scope(spark):
        patients = materialize(history.groupBy("patient_id").agg(*agg_exprs))
        patient_codes = (
            history.select("patient_id", "procedure_code").dropna().distinct()
        )
        treatments = skew_join(patient_codes, patients, "patient_id")
        established_dfs, new_dfs = (
            (
                patients.filter(predicate),
                treatments.filter(predicate).selectExpr("id src", "procedure_code dst"),
            )
            for predicate in ("NOT is_new", "is_new")
        )
        store_established_patients(store, *established_dfs)
        store.write(PLACEMENTS, assign_new_patients(store, *new_dfs))
    store.prune()
    return store


def store_established_patients(
    store: Store, patients: DataFrame, treatments: DataFrame
) -> None:
    """Store ``patients`` (``id, patient_id``) with their ``treatments``, peers and communities."""
    treatments = materialize(treatments)
    peers = materialize(node_similarity(treatments))
    members = _build_patient_summary(
        patients,
        _join_peer_patient_ids(peers, patients),
        care.detect_communities(peers),
    )
    store.commit(
        ESTABLISHED, ChangeSet(replace={MEMBERS: members, TREATMENTS: treatments})
    )


def assign_new_patients(
    store: Store, patients: DataFrame, treatments: DataFrame
) -> DataFrame:
    """Assign each new patient to the most common stored community among their peers.

    Ties go to the community with the highest-ranked peer.
    """
    members = store.read(ESTABLISHED, MEMBERS)
    all_treatments = store.read(ESTABLISHED, TREATMENTS).unionByName(treatments)
    peers = materialize(
        _join_peer_patient_ids(
            node_similarity(all_treatments, among=members), members, "community"
        )
    )
    votes = peers.filter("community IS NOT NULL").groupBy(
        F.col("src").alias("id"), "community"
    )
    vote_counts = votes.agg(F.expr("struct(count(*), -min(rank)) AS support"))
    assignments = vote_counts.groupBy("id").agg(
        F.expr("max_by(community, support) AS community")
    )
    return _build_patient_summary(patients, peers, assignments).withColumn(
        "placed", F.expr("community IS NOT NULL")
    )


def _join_peer_patient_ids(
    peers: DataFrame, patients: DataFrame, *extra_columns: str
) -> DataFrame:
    return skew_join(
        peers, patients.selectExpr("id AS dst", "patient_id", *extra_columns), "dst"
    )


def _build_patient_summary(
    patients: DataFrame, peers: DataFrame, communities: DataFrame
) -> DataFrame:
    summary = with_ranked_list(patients, peers, "peers").join(communities, "id", "left")
    return summary.selectExpr(
        "id", "patient_id", "peers.patient_id AS peer_ids", "community"
    )
