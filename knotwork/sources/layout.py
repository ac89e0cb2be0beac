"""Partitioning and clustering of stored tables, for partition pruning and data skipping."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from knotwork.operators.frames import union_all
from knotwork.operators.groups import skew_join
from knotwork.runtime import write_measured

_PARTITION_COLUMN = "_part"
_BUCKET_COLUMN = "_bucket"
_STRIPE_COLUMN = "_stripe"
_LOOKUP_PARTITION_COLUMN = "_wanted_part"
_NUM_BUCKETS = 16_384
_MAX_RANGES = 32


@dataclass(frozen=True)
class Layout:
    """The physical layout of a stored table.

    ``partition`` is a low-cardinality SQL string expression, with one directory per value. Filters
    prune partitions if it is a column, and lookups prune them if it derives from ``lookup_key``.
    Within a partition, each file holds a few sorted ranges of that key's hash buckets, so a lookup
    touches few files. With a ``unique_key``, appends are upserts: a row supersedes those with the
    same key and a lower ``sequence``.
    """

    lookup_key: Sequence[str] = ()
    unique_key: Sequence[str] = ()
    sequence: str | None = None
    partition: str | None = None

    def write(self, rows: DataFrame, path: str) -> int:
        """Write ``rows`` to a new directory and return the row count."""
        partition_cols = [_PARTITION_COLUMN] if self.partition else []
        if self.partition:
            rows = rows.withColumn(_PARTITION_COLUMN, self._part())
        if self.lookup_key:
            num_stripes = int(
                rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            stripe = F.expr(f"{_BUCKET_COLUMN} * {num_stripes}L DIV {_NUM_BUCKETS}")
            rows = rows.withColumn(_BUCKET_COLUMN, self._bucket()).withColumn(
                _STRIPE_COLUMN, stripe
            )
            rows = rows.hint("rebalance", *partition_cols, _STRIPE_COLUMN).drop(
                _STRIPE_COLUMN
            )
            rows = rows.sortWithinPartitions(*partition_cols, _BUCKET_COLUMN)
        return write_measured(rows, path, *partition_cols)["rows"]

    def read(
        self,
        spark: SparkSession,
        schema: StructType,
        paths: list[str],
        bucket_filter: Column | None,
    ) -> DataFrame:
        """Read ``paths``. With a filter from ``pages_of``, return candidates for ``matching``."""
        if bucket_filter is None and not self.partition:
            return spark.read.schema(schema).parquet(*paths)
        stored_schema = (
            StructType(list(schema))
            .add(_BUCKET_COLUMN, "integer")
            .add(_PARTITION_COLUMN, "string")
        )
        # Spark's partition discovery supports only one root path per read.
        path_groups = (
            [[path] for path in paths] if self.partition and paths else [paths]
        )
        rows = union_all(
            spark.read.schema(stored_schema).parquet(*group) for group in path_groups
        )
        if self.partition in schema.names:
            rows = rows.withColumn(
                self.partition, F.url_decode(F.substr(_PARTITION_COLUMN, F.lit(2)))
            )
        return (
            rows.drop(_BUCKET_COLUMN, _PARTITION_COLUMN)
            if bucket_filter is None
            else rows.filter(bucket_filter).drop(_BUCKET_COLUMN)
        )

    def matching(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        """Semi-join ``rows``, read with the ``pages_of(keys)`` filter, to ``keys``.

        Joining to the keys' few distinct partition values enables dynamic partition pruning.
        """
        if self.partition:
            key_part, row_part = (
                F.coalesce(part, F.lit(""))
                for part in (self._part(), _PARTITION_COLUMN)
            )
            # Dynamic partition pruning applies only if the other side of the join has a filter.
            partitions = (
                keys.groupBy(key_part.alias(_LOOKUP_PARTITION_COLUMN))
                .count()
                .filter("count > 0")
                .drop("count")
            )
            rows = rows.join(
                F.broadcast(partitions),
                row_part == F.col(_LOOKUP_PARTITION_COLUMN),
                "left_semi",
            )
        return skew_join(
            rows.drop(_PARTITION_COLUMN), keys, self.lookup_key, "left_semi"
        )

    def pages_of(self, keys: DataFrame) -> Column:
        """Build a filter covering the buckets of ``keys``, bounded in size for any number of keys.

        It uses ranges because Parquet page skipping only uses the min and max of a long ``IN`` list.
        """
        [buckets] = keys.agg(F.collect_set(self._bucket())).first()
        ranges = compute_covering_ranges(buckets, _MAX_RANGES)
        predicates = [
            f"{_BUCKET_COLUMN} >= {low} AND {_BUCKET_COLUMN} <= {high}"
            for low, high in ranges
        ]
        return F.expr(" OR ".join(predicates) or "false")

    def _part(self) -> Column:
        """Return the path-safe partition value, prefixed as Spark reads an empty one as null."""
        return F.concat(F.lit("-"), F.url_encode(F.expr(self.partition)))

    def _bucket(self) -> Column:
        return F.pmod(F.hash(*self.lookup_key), F.lit(_NUM_BUCKETS))


def compute_covering_ranges(
    numbers: Iterable[int], max_ranges: int
) -> list[tuple[int, int]]:
    """Cover ``numbers`` with at most ``max_ranges`` inclusive ranges of minimal total width."""
    values = sorted(set(numbers))
    widest_gaps = nlargest(
        max_ranges - 1, range(1, len(values)), key=lambda i: values[i] - values[i - 1]
    )
    boundaries = sorted({0, *widest_gaps, len(values)})
    return [(values[start], values[stop - 1]) for start, stop in pairwise(boundaries)]


def get_edge_layout(edges: DataFrame) -> Layout:
    """Return a layout partitioned by edge type, if ``edges`` has a string ``type`` column."""
    return Layout(partition="type" if ("type", "string") in edges.dtypes else None)
