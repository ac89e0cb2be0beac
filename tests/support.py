"""Test helpers for building input data, comparing results and inspecting query plans."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from knotwork.sources.schemas import SCHEMAS

# Schemas of user-defined tables, for jobs that accept arbitrary input tables.
OTHER_SCHEMAS = {
    "supplier": "s_suppkey BIGINT, s_name STRING, s_acctbal DOUBLE",
    "part": "p_partkey BIGINT, p_name STRING, p_size INT",
    "lineitem": (
        "l_orderkey BIGINT, l_suppkey BIGINT, l_partkey BIGINT, l_extendedprice DOUBLE, "
        "l_shipdate TIMESTAMP_NTZ, l_returnflag STRING"
    ),
}


def create_arrow_table(records: Iterable[Sequence], schema: str) -> pa.Table:
    """Create an Arrow table from tuples and a Spark DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in records], arrow_schema
    )


def frame(spark: SparkSession, records: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from tuples, padding short tuples with nulls."""
    return spark.createDataFrame(create_arrow_table(records, schema), schema)


def create_edges_df(spark: SparkSession, edges: Iterable[Sequence]) -> DataFrame:
    """Create an edge DataFrame from ``(src, dst)`` or ``(src, dst, weight)`` tuples."""
    return frame(spark, edges, "src BIGINT, dst BIGINT, weight DOUBLE")


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in (SCHEMAS | OTHER_SCHEMAS).items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples, with timestamps normalized to UTC."""
    table = df.toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the input tables in ``data_dir`` and return its rows."""
    return _run_sql(sql, data_dir)[1]


def assert_rows_equal(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order and floating-point rounding error."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    mismatches = [(a, b) for a, b in zip(actual, expected) if not _values_equal(a, b)]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (found, expected): {mismatches[0]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows where {len(expected)} were expected"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB query result."""
    columns, expected = _run_sql(sql, data_dir)
    assert df.columns == columns, f"columns {df.columns} where {columns} were expected"
    assert_rows_equal(rows(df), expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan of ``df`` without executing it."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().split("== Initial Plan ==")[0]


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final plan chosen by adaptive query execution."""
    df.collect()
    return get_physical_plan(df)


def has_shuffle_above_scan(plan: str, operator: str) -> bool:
    """Check for an exchange between the plan root and the first scan below ``operator``."""
    lines = plan.splitlines()
    operator_idx = next(i for i, line in enumerate(lines) if operator in line)
    scan_idx = next(
        i for i in range(operator_idx, len(lines)) if "FileScan" in lines[i]
    )
    depth, has_shuffle = math.inf, False
    for line in reversed(lines[: scan_idx + 1]):
        if (indent := len(line) - len(line.lstrip(" :+-"))) < depth:
            depth = indent
            has_shuffle = has_shuffle or "Exchange" in line
    return has_shuffle


def count_scanned_rows(stored: DataFrame) -> int:
    """Return the number of rows Spark reads from files to compute ``stored``."""
    with settings(stored.sparkSession, {"spark.sql.adaptive.enabled": False}):
        plan = stored.select("*")._jdf.queryExecution().executedPlan()
        plan.execute().count()
    scans = plan.collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def get_logged_args(caplog: pytest.LogCaptureFixture, module: str) -> list[tuple]:
    """Return the arguments of each log record emitted by the given library module."""
    return [
        record.args for record in caplog.records if record.name.endswith(f".{module}")
    ]


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override the session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


def _run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], _sort_rows(
            result.fetchall()
        )


def _sort_rows(records: Iterable[Sequence]) -> list[tuple]:
    return sorted((tuple(map(_normalize_value, row)) for row in records), key=_sort_key)


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return (
        [_normalize_value(item) for item in value] if isinstance(value, list) else value
    )


def _sort_key(value: object) -> tuple:
    if isinstance(value, (list, tuple)):
        return 2, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, round(value, 6))
    return (0,) if value is None else (2, value)


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_values_equal, a, b))
    if isinstance(a, float) and isinstance(b, (float, int)):
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b
