"""Explicit schemas for the input tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import StructType

SCHEMAS = {
    "pay_nodes": "node_id BIGINT, node_labels ARRAY<STRING>, guid STRING, fraud_money_transfer INT",
    "pay_edges": (
        "edge_id BIGINT, src_id BIGINT, dst_id BIGINT, rel_type STRING, total_amount DOUBLE, "
        "created_at TIMESTAMP_NTZ"
    ),
    "machines": (
        "line_no BIGINT, machine_id BIGINT, machine_type STRING, current_status STRING, "
        "risk_level STRING"
    ),
    "sensors": "sensor_id BIGINT, sensor_type STRING",
    "machine_feeds": (
        "write_seq BIGINT, src_machine_id BIGINT, dst_machine_id BIGINT, throughput_rate BIGINT"
    ),
    "sensor_logs": (
        "src_sensor_id BIGINT, dst_machine_id BIGINT, reading_type STRING, reading_value DOUBLE, "
        "ts STRING"
    ),
    "stations": "line_no BIGINT, station_id BIGINT, station_name STRING",
    "station_links": (
        "source_node_id BIGINT, target_node_id BIGINT, relationship_type STRING, run_seconds INT"
    ),
    "trip_requests": (
        "request_id BIGINT, source_station STRING, target_station STRING, "
        "requested_at TIMESTAMP_NTZ"
    ),
    "station_closures": "station_id BIGINT, announced_at TIMESTAMP_NTZ, notice STRING",
    "patients": "patient_id STRING, birth_date DATE, gender STRING, district STRING",
    "patient_procedures": (
        "line_no BIGINT, patient_id STRING, procedure_code BIGINT, reason_code BIGINT, "
        "performed_at TIMESTAMP_NTZ, description STRING"
    ),
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}


class SchemaMismatchError(ValueError):
    """Raised when a table's columns or types do not match the expected schema."""


def get_schema(table: str) -> StructType:
    """Return the declared schema of an input table."""
    return StructType.fromDDL(SCHEMAS[table])


def check_schema(actual: StructType, expected: StructType, table: str) -> None:
    """Raise if the schemas differ in column names or types, ignoring column order."""
    actual_fields, expected_fields = (
        {field.simpleString() for field in schema} for schema in (actual, expected)
    )
    if actual_fields != expected_fields:
        raise SchemaMismatchError(
            f"{table}: missing {sorted(expected_fields - actual_fields)}, unexpected {sorted(actual_fields - expected_fields)}"
        )
