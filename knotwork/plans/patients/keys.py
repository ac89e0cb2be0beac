"""Numeric patient ids that can share one id space with procedure codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knotwork.operators.groups import skew_join
from knotwork.operators.numbering import number_rows
from knotwork.runtime import snapshot_scope
from knotwork.sources.store import ROWS_TABLE, ChangeSet, Store

# Start of the patient id range: above every medical code and within 64 bits.
FIRST_PATIENT_ID = 10**18

REKEYED = "rekeyed"
MAPPING = "patient_ids"


def profile_code_lengths(procedures: DataFrame) -> DataFrame:
    """Count rows by procedure code length, as ``code_length, row_count, all_same_length``."""
    with_code = procedures.filter("procedure_code IS NOT NULL")
    by_length = with_code.groupBy(
        F.expr("length(string(procedure_code)) AS code_length")
    )
    # A 64-bit number has at most 20 distinct lengths, so an unpartitioned window is safe.
    all_same_length = F.count("*").over(Window.partitionBy()) == 1
    return by_length.agg(F.expr("count(*) AS row_count")).withColumn(
        "all_same_length", all_same_length
    )


def check_codes(procedures: DataFrame, first_id: int = FIRST_PATIENT_ID) -> None:
    """Raise ``ValueError`` if a procedure code falls in the numeric patient id range."""
    max_code = procedures.agg(F.max("procedure_code")).first()[0]
    if max_code is not None and max_code >= first_id:
        raise ValueError(
            f"Procedure code {max_code} reaches the patient ids, from {first_id} on"
        )


def find_first_occurrences(procedures: DataFrame) -> DataFrame:
    """Return each patient's first line number, as ``patient_id, first_line``."""
    with_patient = procedures.filter("patient_id IS NOT NULL")
    return with_patient.groupBy("patient_id").agg(F.expr("min(line_no) AS first_line"))


def number_patients(
    procedures: DataFrame, first_id: int = FIRST_PATIENT_ID
) -> DataFrame:
    """Assign consecutive ids in order of first occurrence, as ``patient_id, node_id``."""
    numbered = number_rows(
        find_first_occurrences(procedures), ["first_line"], "node_id", first_id
    )
    return numbered.drop("first_line")


def save_rekeyed(store: Store, id_mapping: DataFrame, **tables: DataFrame) -> None:
    """Add ``node_id`` (null for unmapped patients) to the tables and save them in one commit."""
    rekeyed = {
        name: skew_join(df, id_mapping, "patient_id", "left")
        for name, df in tables.items()
    }
    store.commit(REKEYED, ChangeSet(replace=rekeyed))


def extend_mapping(
    store: Store, procedures: DataFrame, load_no: int, first_id: int = FIRST_PATIENT_ID
) -> int:
    """Append a batch's new patients to the stored id mapping and return the number added.

    New ids continue the stored sequence. Existing ids never change, so loads are idempotent.
    """
    new_patients = find_first_occurrences(procedures)
    existing_count = store.row_counts(MAPPING).get(ROWS_TABLE, 0)
    if existing_count:
        new_patients = new_patients.join(store.read(MAPPING), "patient_id", "left_anti")
    with snapshot_scope(store.spark):
        numbered = number_rows(
            new_patients, ["first_line"], "node_id", first_id + existing_count
        )
        new_rows = numbered.select(
            "patient_id", "node_id", F.lit(load_no).alias("load_no")
        )
        return store.commit(MAPPING, ChangeSet(append={ROWS_TABLE: new_rows}))[
            ROWS_TABLE
        ]
