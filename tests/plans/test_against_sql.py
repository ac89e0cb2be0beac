"""Compare every query that has a SQL equivalent against DuckDB."""

from __future__ import annotations

import re

import pytest

from knotwork.plans.audit import queries as audit
from knotwork.plans.audit import sql as audit_sql
from knotwork.plans.patients import queries as patients
from knotwork.plans.patients import sql as patients_sql
from knotwork.plans.payments import exploration
from knotwork.plans.payments import queries as fraud
from knotwork.plans.payments import sql as payments_sql
from knotwork.plans.plant import queries as plant
from knotwork.plans.plant import sql as plant_sql
from knotwork.plans.transit import queries as transit
from knotwork.plans.transit import sql as transit_sql
from knotwork.plans.vectors import queries as vectors
from knotwork.plans.vectors import sql as vectors_sql
from tests.support import assert_matches_sql, get_physical_plan

MODULES = [
    (fraud, payments_sql),
    (exploration, payments_sql),
    (audit, audit_sql),
    (plant, plant_sql),
    (transit, transit_sql),
    (patients, patients_sql),
    (vectors, vectors_sql),
]
CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for query_module, sql_module in MODULES
    for name, query in vars(query_module).items()
    if callable(query) and hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_reference_sql(spark, any_dir, query, sql):
    result = query(spark, any_dir)
    assert_matches_sql(result, sql, any_dir)
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )
