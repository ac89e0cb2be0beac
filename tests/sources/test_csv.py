"""Tests for CSV input splits, line endings and schema inference on synthetic files.

Python's csv reader is the reference implementation.
"""

from __future__ import annotations

import csv
import io
import random

import pytest

from knotwork.sources.csv import infer_schema, read_csv, read_csv_text
from knotwork.sources.records import read_records
from tests.support import get_physical_plan, rows, settings

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 700,
    "spark.sql.files.openCostInBytes": 0,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}


def generate_edge_case_csv(seed: int, num_records: int) -> str:
    """Generate CSV text with mixed line endings and both unescaped and doubled quotes.

    Some quoted fields contain lines that look like records.
    """
    rng = random.Random(seed)
    buffer = io.StringIO("id,a,b\n", newline="")
    buffer.seek(0, io.SEEK_END)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\n\n",
        '\n7,"x",y\n',
        "é",
        " ",
        "#",
        "\\",
        "word",
    ]
    for record_id in range(num_records):
        fields = ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(2)]
        if record_id == num_records // 2:
            fields[0] = "longer than a split\n" * 120
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerow(
            [record_id, *fields]
        )
        buffer.write(rng.choice(["", "", "", "\r\n", f'{record_id},5" pipe,\n']))
    return buffer.getvalue()


def test_multiline_csv_is_read_in_parallel_and_preserves_order(spark, tmp_path):
    texts, expected = [
        generate_edge_case_csv(1, 200),
        generate_edge_case_csv(2, 30).rstrip("\r\n"),
    ], []
    for name, text in zip("ab", texts):
        (tmp_path / f"{name} é.csv").write_bytes(text.encode())
        records = [
            record for record in csv.reader(io.StringIO(text, newline="")) if record
        ][1:]
        expected += [
            (int(record_id), a or None, b or None) for record_id, a, b in records
        ]
    with settings(spark, SMALL_SPLITS_CONF):
        actual = rows(
            read_csv(spark, str(tmp_path), number_as="no").select("no", "id", "a", "b")
        )
        partition_ids = set(
            rows(read_records(spark, str(tmp_path)).selectExpr("spark_partition_id()"))
        )
    assert actual == [
        (row_number, *record) for row_number, record in enumerate(expected, 1)
    ]
    assert len(partition_ids) > 10


def test_supports_mixed_line_endings_within_and_across_files(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"id,name\n1,A\r\n2,B\r\n")
    (tmp_path / "b.csv").write_bytes(b'\xef\xbb\xbfid,name\r\n3,C\n4,"D\r"\n')
    assert rows(read_csv(spark, str(tmp_path))) == [
        (1, "A"),
        (2, "B"),
        (3, "C"),
        (4, "D\r"),
    ]


def test_unterminated_quote_raises_or_affects_only_its_line(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,name\n1,"open\n2,B\n')
    with pytest.raises(Exception, match="Malformed record"):
        read_csv(spark, str(tmp_path)).collect()
    single_line_df = read_csv_text(
        spark, str(tmp_path), ["id", "name"], multiline=False
    )
    assert rows(single_line_df) == [("1", None, '1,"open'), ("2", "B", None)]


def test_schema_inference_is_lossless(spark, tmp_path):
    columns = [
        ("bigint", "9007199254740993 ", "-1"),
        ("double", "1", "1.5E-3"),
        ("string", "007", "8"),
        ("string", "1", "12345678901234567890"),
        ("boolean", "TRUE", ""),
        ("date", "2024-02-29", ""),
        ("string", "2024-02-30", ""),
        ("timestamp_ntz", "2024-03-09", "2024-03-09 14:05:00.5"),
        ("timestamp", "2024-03-09T14:05:00Z", "2024-03-09T14:05:00+02:00"),
        ("string", "", ""),
        ("int", "1", "2"),
    ]
    expected_types, *records = zip(*columns)
    names = [f"c.{i}" for i in range(len(columns))]
    (tmp_path / "a.csv").write_text("\n".join(map(",".join, [names, *records])))
    schema = infer_schema(spark, str(tmp_path), {names[-1].upper(): "int"})
    assert [field.dataType.simpleString() for field in schema] == list(expected_types)


def test_schema_inference_plan_does_not_grow_with_column_count(
    spark, tmp_path, monkeypatch
):
    def count_plan_regexes(num_columns: int) -> int:
        path = tmp_path / f"{num_columns}.csv"
        lines = [
            [f"c{i}" for i in range(num_columns)],
            ["1234567890123456"] * num_columns,
        ]
        path.write_text(
            "\n".join(map(",".join, [*lines, ["1"] * (num_columns - 1) + ['"1.5"']]))
        )
        inferred_types = [
            field.dataType.simpleString() for field in infer_schema(spark, str(path))
        ]
        assert inferred_types == ["bigint"] * (num_columns - 1) + ["string"]
        return plans[-1].count("RLIKE")

    def record_plan_and_collect(df):
        plans.append(get_physical_plan(df))
        return original_collect(df)

    plans = []
    original_collect = type(spark.range(0)).collect
    monkeypatch.setattr(type(spark.range(0)), "collect", record_plan_and_collect)
    assert count_plan_regexes(1) == count_plan_regexes(4) > 0
