"""Care pathways: transitions between procedures on consecutive visits, and their timing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.operators.groups import skew_join
from knotwork.runtime import materialize


def compute_transitions(history: DataFrame) -> DataFrame:
    """Return ``from_code, to_code, transition_count, patient_count, median_days`` per code pair.

    A visit is a patient's distinct codes on one calendar day; rows without a code or timestamp are
    dropped. Each code in a visit is paired with every code in the next visit, including itself.

    The window only sees a patient's distinct days, and the exact median keeps one counter per gap
    length, so both are bounded by the date range even for skewed patients or code pairs.
    """
    valid_rows = history.filter(
        "procedure_code IS NOT NULL AND performed_at IS NOT NULL"
    )
    daily_codes = valid_rows.selectExpr(
        "patient_id", "date(performed_at) AS day", "procedure_code"
    )
    visits = materialize(daily_codes.distinct())
    next_day_expr = "lead(day) OVER (PARTITION BY patient_id ORDER BY day) AS next_day"
    visit_days = (
        visits.select("patient_id", "day").distinct().selectExpr("*", next_day_expr)
    )
    from_visits = skew_join(
        visits.toDF("patient_id", "day", "from_code"), visit_days, ["patient_id", "day"]
    )
    to_visits = visits.toDF("patient_id", "next_day", "to_code")
    transitions = skew_join(from_visits, to_visits, ["patient_id", "next_day"])
    return transitions.groupBy("from_code", "to_code").agg(
        F.expr("count(*) AS transition_count"),
        F.expr("count(DISTINCT patient_id) AS patient_count"),
        F.expr("median(datediff(next_day, day)) AS median_days"),
    )
