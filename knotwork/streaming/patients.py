"""Incrementally update the cohort's procedure sets from a stream of procedure records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from knotwork.plans.patients.cohort import KIDNEY_REASONS, meets_cohort_criteria
from knotwork.sources.layout import Layout
from knotwork.sources.store import ROWS_TABLE, ChangeSet
from knotwork.streaming.batches import Sink

COHORT_DATASET = "cohort"


def start_cohort(
    procedures: DataFrame, sink: Sink, reasons: Sequence[int] = KIDNEY_REASONS
) -> StreamingQuery:
    """Maintain ``cohort``: each member's first qualifying line, row count and distinct codes.

    Any patient may qualify later, so the state store holds this summary for every patient. State
    per patient is bounded by the number of distinct codes, regardless of row count. Each
    micro-batch appends only the updated summaries.
    """
    summaries = (
        procedures.filter("patient_id IS NOT NULL")
        .groupBy("patient_id")
        .agg(
            F.min(F.when(meets_cohort_criteria(reasons), F.col("line_no"))).alias(
                "first_qualifying_line"
            ),
            F.expr("count(*) AS row_count"),
            F.expr("sort_array(collect_set(procedure_code)) AS procedure_codes"),
        )
    )

    def build_changes(updated_df: DataFrame) -> ChangeSet:
        upsert_layout = Layout(unique_key=["patient_id"], sequence="row_count")
        return ChangeSet(
            append={ROWS_TABLE: updated_df}, layouts={ROWS_TABLE: upsert_layout}
        )

    members = summaries.filter("first_qualifying_line IS NOT NULL")
    return sink.maintain(COHORT_DATASET, members, build_changes, mode="update")
