"""Tests for reading Parquet and CSV input tables."""

from __future__ import annotations

import csv

import pytest

from knotwork.plans.payments.model import TRANSFER, read_edges
from knotwork.sources.csv import read_csv
from knotwork.sources.schemas import get_schema
from knotwork.sources.tables import read_table
from tests.awkward import generate_edge_case_tables
from tests.support import assert_rows_equal, get_executed_plan, rows


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "table", ["patient_procedures", "patients", "sensor_logs", "stations"]
)
def test_csv_round_trip_preserves_values(spark, tmp_path, table, line_end):
    records = generate_edge_case_tables()[table]
    folder = tmp_path / f"{table}.csv"
    folder.mkdir()
    for part, quoting in enumerate((csv.QUOTE_MINIMAL, csv.QUOTE_ALL)):
        with open(folder / f"{part}.csv", "w", encoding="utf-8", newline="") as file:
            writer = csv.writer(file, lineterminator=line_end, quoting=quoting)
            writer.writerows([get_schema(table).names, *records[part::2]])
    expected = [[None if value == "" else value for value in row] for row in records]
    assert_rows_equal(rows(read_table(spark, str(tmp_path), table)), expected)


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("sensor_type,sensor_id\nnoise,1\n", "header does not conform"),
        ("sensor_id,sensor_type\n1.5,noise\n", "Not a bigint in `sensor_id`: 1.5"),
        ("sensor_id,sensor_type\n1,noise,surplus\n", "Malformed"),
    ],
)
def test_rejects_csv_that_does_not_match_schema(spark, tmp_path, text, complaint):
    """The invalid files are synthetic test data."""
    (tmp_path / "sensors.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        read_table(spark, str(tmp_path), "sensors").collect()


def test_read_without_schema_infers_types_and_numbers_rows_in_file_order(
    spark, tmp_path
):
    (tmp_path / "b.csv").write_text(
        "id,name\n" + "".join(f"{n} ,late\n" for n in (3, 1, 2))
    )
    (tmp_path / "a.csv").write_text("id,name\n9007199254740993,x \n")
    numbered_df = read_csv(spark, str(tmp_path), number_as="line_no")
    assert rows(numbered_df.select("line_no", "id", "name")) == [
        (1, 9007199254740993, "x "),
        (2, 3, "late"),
        (3, 1, "late"),
        (4, 2, "late"),
    ]


def test_missing_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="sensors.csv"):
        read_table(spark, str(tmp_path), "sensors")


def test_read_edges_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = get_executed_plan(read_edges(spark, awkward_dir, TRANSFER).select("src"))
    assert "EqualTo(rel_type,P2P)" in plan
    assert "ReadSchema: struct<src_id:bigint,rel_type:string>" in plan
