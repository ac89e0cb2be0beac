"""Cohort selection: patients treated for any of the given conditions, with their full history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.graph import Graph
from knotwork.operators.groups import skew_join

# Reason codes of the kidney conditions that define the default cohort.
KIDNEY_REASONS = (431857002, 46177005, 161665007, 698306007)

PATIENT = "Patient"
PROCEDURE = "Procedure"


def meets_cohort_criteria(reasons: Sequence[int] = KIDNEY_REASONS) -> Column:
    """Return a predicate for procedure rows that qualify their patient for the cohort."""
    return F.col("patient_id").isNotNull() & F.col("reason_code").isin(*reasons)


def cohort_history(
    procedures: DataFrame, reasons: Sequence[int] = KIDNEY_REASONS
) -> DataFrame:
    """Return all procedures, regardless of reason code, for patients with a qualifying row."""
    cohort_ids = (
        procedures.filter(meets_cohort_criteria(reasons))
        .select("patient_id")
        .distinct()
    )
    return skew_join(procedures, cohort_ids, "patient_id", "left_semi")


def build_procedure_graph(history: DataFrame, id_mapping: DataFrame) -> Graph:
    """Build a bipartite graph from patients, keyed by ``node_id``, to distinct procedure codes.

    A patient whose codes are all null becomes an isolated node.
    """
    patient_codes = history.select("patient_id", "procedure_code").distinct()
    mapped_codes = skew_join(patient_codes, id_mapping, "patient_id")
    edges = mapped_codes.filter("procedure_code IS NOT NULL").selectExpr(
        "node_id AS src", "procedure_code AS dst"
    )
    patients = mapped_codes.selectExpr("node_id AS id", "patient_id").distinct()
    codes = edges.selectExpr("dst AS id").distinct()
    nodes = patients.withColumn("labels", F.array(F.lit(PATIENT))).unionByName(
        codes.withColumn("labels", F.array(F.lit(PROCEDURE))), allowMissingColumns=True
    )
    return Graph(nodes, edges)
