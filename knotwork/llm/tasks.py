"""Spark helpers for running Arrow kernels, broadcasting models and checkpointing results."""

from __future__ import annotations

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from knotwork.algorithms.blocks import iter_group_blocks
from knotwork.llm.arrays import counts_to_bounds, find_run_bounds, iter_row_slices
from knotwork.llm.text import Texts
from knotwork.runtime import Snapshot, coalesce_for_write, snapshot

BLOCK_BYTES = 1 << 20

# By default, Arrow batches sent to Python are tens of megabytes, with several copies held off-heap.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES)}
# For megabyte-sized packed rows. By default, a Parquet page would hold a hundred of them and a scan
# batch thousands.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.block.size": str(BLOCK_BYTES),
    "spark.sql.parquet.compression.codec": "uncompressed",
}
LARGE_ROW_READ_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "1"}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint(
    frame: DataFrame, row_id: str | None = None, **metrics: Column
) -> Snapshot:
    """Write ``frame`` to the shared checkpoint directory and delete its upstream shuffle files.

    Those files are never read again, but Spark would keep them until garbage collection.
    If ``row_id`` is set, the write tasks assign each row a unique ID in that column.
    """
    df = coalesce_for_write(frame)
    if row_id:
        df = df.withColumn(row_id, F.monotonically_increasing_id())
    with temporary_conf(frame.sparkSession, {_SHUFFLE_CLEANUP_KEY: "true"}):
        return snapshot(df, **metrics)


@contextmanager
def temporary_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Override session config within a ``with`` block, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def release_memory() -> None:
    """Return freed memory to the OS, as reused workers would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


class _PickleByValue:
    """Wrapper that unpickles to the wrapped value, even where its class is not importable."""

    def __init__(self, value: Any) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size. Each worker caches its copy across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def digest(column: Column | str) -> Column:
    """Return a 128-bit hash of a string or binary column, treating nulls as empty."""
    return F.substring(F.unhex(F.sha2(F.coalesce(column, F.lit(b"")), 256)), 1, 16)


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def distinct_texts(docs_df: DataFrame) -> DataFrame:
    """Deduplicate texts by digest into ``(content, text)`` rows, with map-side aggregation."""
    return docs_df.groupBy(digest("text").alias("content")).agg(
        F.first("text").alias("text")
    )


def map_batches(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``kernel`` to each partition's batches. It must yield columns in ``schema_ddl`` order."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.record_batch(list(columns), schema=schema) for columns in kernel(batches)
        )
        release_memory()

    return df.mapInArrow(process_partition, schema_ddl)


def iter_text_blocks(
    batches: Iterator[pa.RecordBatch],
    column: str | int = "text",
    limit: int = BLOCK_BYTES,
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield rows and their texts in blocks of about ``limit`` bytes.

    A text longer than ``limit`` is yielded unsplit, in a block of its own.
    """
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy()
        for row_slice in iter_row_slices(counts_to_bounds(lengths + 1), limit):
            yield batch[row_slice], Texts.of(batch[row_slice].column(column))


def map_texts(
    df: DataFrame,
    kernel: Callable[..., Sequence],
    schema_ddl: str,
    keep: Sequence[str],
    inputs: Sequence[str] = ("text",),
    limit: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns followed by the ``schema_ddl`` columns computed by ``kernel``.

    ``kernel`` receives the first of ``inputs`` as ``Texts`` and the rest as Arrow arrays. A computed
    column replaces a ``keep`` column of the same name. No shuffle is required.
    """
    added_schema = StructType.fromDDL(schema_ddl)
    passthrough_cols = [name for name in keep if name.lower() not in added_schema.names]
    selected_cols = list(dict.fromkeys([*passthrough_cols, *inputs]))
    text_index, *other_indices = (selected_cols.index(name) for name in inputs)
    input_df = df.select(*map(named, selected_cols)).withColumn(
        inputs[0], named(inputs[0]).cast("string")
    )
    arrow_schema = to_arrow_schema(added_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, texts in iter_text_blocks(batches, text_index, limit):
            result = kernel(texts, *map(block.column, other_indices))
            new_cols = pa.record_batch(list(result), schema=arrow_schema).columns
            yield pa.record_batch(
                block.columns[: len(passthrough_cols)] + new_cols,
                passthrough_cols + arrow_schema.names,
            )
        release_memory()

    # Spark cannot pass a column with a dot in its name to mapInArrow, so use positional names.
    renamed_df = input_df.toDF(
        *(f"column_{index}" for index in range(len(selected_cols)))
    )
    return renamed_df.mapInArrow(
        process_partition,
        StructType(
            input_df.schema.fields[: len(passthrough_cols)] + added_schema.fields
        ),
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[..., Iterable[Sequence]],
    schema_ddl: str,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Apply ``kernel(batch, bounds)`` to batches of complete groups, each sorted by ``order_by``.

    ``keys`` must be non-null integer columns, and the caller must limit the group size. Unlike a
    grouped map, this processes many small groups in a single call.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in iter_group_blocks(batches, keys):
            yield from kernel(
                batch, find_run_bounds(*(batch[key].to_numpy() for key in keys))
            )

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        process_partition,
        schema_ddl,
    )
