"""Split CSV files into records in parallel, with support for newlines in quoted fields.

Spark splits a large file at line boundaries, so a split may start inside a quoted field. Each line
is a transition function on the quote state (inside or outside quotes), and so is each split. A
first pass computes every split's end state for both start states. Composing these transitions from
the start of the file gives each split's actual start state (the two-pass approach in Ge et al.,
"Speculative Distributed CSV Data Parsing for Big Data Analytics", 2019). Tasks then assemble their
own lines into records. Only the few records that cross a split boundary are shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORDER = ["file", "start", "place"]
# Matches a quoted field up to its closing quote. A quote is only an opener at the start of a field.
OPEN_FIELD = '"(?:[^"]++|"")*+'

_ENDS_IN_QUOTES = rf'^(?:(?:{OPEN_FIELD}"|(?!"))[^,]*+,)*+{OPEN_FIELD}\z'
_OUTCOMES = "file STRING, start LONG, from_outside BOOLEAN, from_inside BOOLEAN"
_PIECES = (
    "file STRING, start LONG, place LONG, record STRING, header BOOLEAN, continued BOOLEAN, "
    "unfinished BOOLEAN"
)

FileSplit = tuple[str, int]


def read_records(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read each non-blank ``record`` with a ``header`` flag and the ``ORDER`` sort columns.

    Records may end in LF or CRLF, and newlines inside quotes are preserved exactly. If
    ``multiline`` is false, each line is treated as one record and the first pass is skipped.
    """
    line = F.col("value")
    has_quotes = line.contains('"') & F.lit(multiline)
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        (has_quotes & line.rlike(_ENDS_IN_QUOTES)).alias("from_outside"),
        (~has_quotes | F.concat(F.lit('"'), line).rlike(_ENDS_IN_QUOTES)).alias(
            "from_inside"
        ),
        F.expr("_metadata.file_block_length < _metadata.file_size AS divided"),
        line,
    )
    begins_inside = (
        _beginnings(lines.filter("divided").drop("value")) if multiline else None
    )
    records = lines.mapInArrow(
        partial(_parse_splits, begins_inside=begins_inside), _PIECES
    )
    if begins_inside and any(begins_inside.values()):
        complete_df = records.filter("NOT (continued OR unfinished)").drop(
            "continued", "unfinished"
        )
        records = complete_df.unionByName(
            _merge_boundary_fragments(records.filter("continued OR unfinished"))
        )
    strip_cr_expr = r"if(endswith(record, '\r'), left(record, length(record) - 1), record) AS record"
    return records.selectExpr(strip_cr_expr, "header", *ORDER).filter("record != ''")


def _beginnings(lines: DataFrame) -> dict[FileSplit, bool]:
    """Return whether each split starts inside quotes. Collects one row per split to the driver."""
    begins_inside, in_quotes = {}, False
    for file, start, *end_states in sorted(
        lines.mapInArrow(_compute_split_transitions, _OUTCOMES).collect()
    ):
        begins_inside[file, start] = in_quotes = in_quotes and start > 0
        in_quotes = end_states[in_quotes]
    return begins_inside


def _merge_boundary_fragments(fragments: DataFrame) -> DataFrame:
    """Merge fragments at split boundaries into complete records. Each split has at most two."""
    record_number = "count_if(NOT continued) OVER (PARTITION BY file ORDER BY start, place) AS number"
    sorted_fragments = F.expr(
        "sort_array(collect_list(struct(start, place, header, record))) AS pieces"
    )
    first_fragment_cols = (
        f"pieces[0].{name} AS {name}" for name in ("start", "place", "header")
    )
    grouped_df = (
        fragments.selectExpr("*", record_number)
        .groupBy("file", "number")
        .agg(sorted_fragments)
    )
    return grouped_df.selectExpr(
        "file", *first_fragment_cols, r"array_join(pieces.record, '\n') AS record"
    )


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[FileSplit, Iterator]]:
    """Group a task's batches of lines by file split. A task may read from several files."""

    def slice_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = (
                pc.run_end_encode(batch[key]).run_ends.to_numpy()
                for key in ("file", "start")
            )
            yield from (
                batch[a:b] for a, b in pairwise([0, *np.union1d(*run_ends).tolist()])
            )

    return groupby(
        slice_batches(),
        lambda part: (part["file"][0].as_py(), part["start"][0].as_py()),
    )


def _compute_quote_states(lines: pa.RecordBatch, in_quotes: bool) -> np.ndarray:
    """Return whether each line ends inside quotes, given the initial state ``in_quotes``.

    The state is determined by the last line that resets it (same end state for both start states)
    and the parity of the number of lines that have toggled it since.
    """
    from_outside, from_inside = (
        np.append(in_quotes, lines[name].to_numpy(zero_copy_only=False))
        for name in ("from_outside", "from_inside")
    )
    toggles = np.cumsum(from_outside & ~from_inside)
    last_reset = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(from_outside)), 0)
    )
    return (from_outside[last_reset] ^ ((toggles - toggles[last_reset]) % 2 == 1))[1:]


def _compute_split_transitions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for split, parts in _group_by_split(batches):
        end_states = False, True
        for lines in parts:
            end_states = [
                bool(_compute_quote_states(lines, in_quotes)[-1])
                for in_quotes in end_states
            ]
        yield pa.record_batch(
            [[value] for value in (*split, *end_states)], lines.schema.names[:4]
        )


def _assemble_records(
    parts: Iterator[pa.RecordBatch], in_quotes: bool
) -> Iterator[tuple[pa.Array, bool]]:
    """Yield a split's records in chunks, with a flag marking an incomplete trailing fragment."""
    pending_lines = pa.array([], pa.string())
    for part in parts:
        ends_in_quotes = _compute_quote_states(part, in_quotes)
        offsets = np.append(0, len(pending_lines) + 1 + np.flatnonzero(~ends_in_quotes))
        lines = pa.concat_arrays([pending_lines, part["value"]])
        pending_lines = lines[offsets[-1] :]
        in_quotes = ends_in_quotes[-1]
        yield pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n"), False
    if len(pending_lines):
        yield pc.binary_join(
            pa.ListArray.from_arrays([0, len(pending_lines)], pending_lines), "\n"
        ), True


def _parse_splits(
    batches: Iterator[pa.RecordBatch], begins_inside: dict[FileSplit, bool] | None
) -> Iterator[pa.RecordBatch]:
    for (file, start), parts in _group_by_split(batches):
        in_quotes = (
            begins_inside.get((file, start))
            if start and begins_inside is not None
            else False
        )
        if in_quotes is None:
            raise RuntimeError(
                f"{file} is split differently than in the first pass. If the cluster changes in "
                "size, set spark.sql.files.minPartitionNum."
            )
        record_count = 0
        non_blank_count = 1 if start else 0
        for records, is_unfinished in _assemble_records(parts, in_quotes):
            positions = record_count + np.arange(len(records))
            is_blank = pc.is_in(records, pa.array(["", "\r"])).to_numpy(
                zero_copy_only=False
            )
            columns = {
                "file": pa.repeat(file, len(records)),
                "start": pa.repeat(start, len(records)),
                "place": positions,
                "record": records,
                "header": ~is_blank & (non_blank_count + np.cumsum(~is_blank) == 1),
                "continued": (positions == 0) & in_quotes,
                "unfinished": pa.repeat(is_unfinished, len(records)),
            }
            record_count = record_count + len(records)
            non_blank_count = non_blank_count + np.count_nonzero(~is_blank)
            yield pa.record_batch(columns)
