"""Shared building blocks for top-k similarity search.

A search compares *probe* rows with the *indexed* rows in the same bucket. Rows are first
deduplicated by content, and large buckets are split into fixed-size tiles. Each tile is scored as
one matrix and emits only each probe's top matches. The full set of pairs is therefore never
shuffled, and no task has to hold an entire large bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.blocks import dense_ranks
from knotwork.operators.frames import get_column_type
from knotwork.operators.groups import skew_join, top_per_group
from knotwork.runtime import materialize, compute_num_tasks

TILE_ROWS = 2048
_ENTRIES_PER_TASK = 100_000
_SEGMENTS_PER_MATCH = 3
_MATCH_COLUMNS = ["src", "dst", "similarity"]
_FINGERPRINT_COLUMNS = ["content_low", "content_high"]

# Score matrix entries in coordinate (COO) format: row indices, column indices and values.
MatrixEntries = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Scorer:
    """Finds each probe's top ``keep`` matches in a tile, within a task.

    ``similarity`` computes a score matrix from two tables. Scores are compared to ``decimals``
    places, and ties are broken by the smaller ``id``.
    """

    similarity: Callable[[pa.Table, pa.Table], np.ndarray]
    decimals: int
    keep: int

    def best(self, probes: pa.Table, indexed: pa.Table) -> pa.Table:
        """Return ``src, dst, similarity`` for each probe's top matches, with ``floor`` as the cutoff."""
        scores = self.similarity(probes, indexed)
        min_scores = probes["floor"].to_numpy()
        rows, cols, values = self.best_cells(
            scores, min_scores, dense_ranks(indexed["id"])
        )
        return pa.table(
            [probes["id"].take(rows), indexed["id"].take(cols), values], _MATCH_COLUMNS
        )

    def best_cells(
        self, scores: np.ndarray, min_scores: np.ndarray, id_ranks: np.ndarray
    ) -> MatrixEntries:
        """Return the top entries in each row of ``scores``. ``id_ranks`` ranks the columns by id."""
        num_cols = scores.shape[1]
        top_k = min(self.keep, num_cols)
        # The maxima of disjoint row segments belong to different matches, so the k-th largest is
        # a threshold that at least k matches reach. This avoids sorting the row.
        stride = max(1, num_cols // (_SEGMENTS_PER_MATCH * top_k))
        segment_maxima = np.maximum.reduceat(
            scores, np.arange(0, num_cols, stride), axis=1
        )
        kth_largest = np.partition(segment_maxima, -top_k, axis=1)[:, -top_k]
        thresholds = np.maximum(kth_largest, min_scores) - 2 / 10**self.decimals
        rows, cols = np.divmod(np.flatnonzero(scores >= thresholds[:, None]), num_cols)
        return self.best_among((rows, cols, scores[rows, cols]), id_ranks)

    def best_among(self, entries: MatrixEntries, id_ranks: np.ndarray) -> MatrixEntries:
        """Return the top ``keep`` of the given ``entries`` in each row."""
        rows, cols, values = entries
        order = np.lexsort(
            (id_ranks[cols], -np.rint(values * 10.0**self.decimals), rows)
        )
        top_indices = order[
            np.arange(len(rows)) - np.searchsorted(rows[order], rows[order]) < self.keep
        ]
        return rows[top_indices], cols[top_indices], values[top_indices]

    def best_in_tile(self, tile: pa.Table) -> pa.Table:
        """Apply :meth:`best` to a table containing both sides, flagged ``probe`` and ``indexed``."""
        probes = tile.filter(tile["probe"])
        indexed = tile.filter(tile["indexed"])
        if not probes.num_rows or not indexed.num_rows:
            return tile.select(["id", "id", "floor"])[:0].rename_columns(_MATCH_COLUMNS)
        return self.best(probes, indexed)


class TopKSearch:
    """Finds each row's ``k`` nearest neighbors by similarity over ``content_columns``.

    Every stage keeps ``k + 1`` matches, since one of them may be a self-match.
    """

    def __init__(
        self,
        content_columns: Sequence[str],
        similarity: Callable[[pa.Table, pa.Table], np.ndarray],
        k: int,
        decimals: int,
        tile_rows: int,
    ) -> None:
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        self.content = content_columns
        self.k = k
        self.tile_rows = tile_rows
        self.scorer = Scorer(similarity, decimals, k + 1)

    def entries(
        self, candidates: DataFrame, queries: DataFrame | None = None
    ) -> DataFrame:
        """Deduplicate by content, keeping one ``probe`` and up to ``k + 1`` ``indexed`` rows per group."""
        representatives = top_per_group(
            self._fingerprinted(candidates), _FINGERPRINT_COLUMNS, ["id"], self.k + 1
        )
        if queries is None:
            return representatives.selectExpr(
                "*", "rank = 1 AS probe", "true AS indexed"
            ).drop("rank")
        probes = top_per_group(
            self._fingerprinted(queries), _FINGERPRINT_COLUMNS, ["id"], 1
        )
        return (
            representatives.selectExpr("*", "false AS probe", "true AS indexed")
            .unionByName(probes.selectExpr("*", "true AS probe", "false AS indexed"))
            .drop("rank")
        )

    def compare(
        self,
        probes: DataFrame,
        indexed: DataFrame,
        bucket_keys: Sequence[str],
        entry_count: int,
        few_buckets: bool = False,
    ) -> DataFrame:
        """Return ``src, dst, similarity`` for each probe's top matches per tile, down to its ``floor``.

        With ``few_buckets``, one bucket may hold much of the data, so the bucket sizes are
        materialized first.
        """
        columns = list(dict.fromkeys([*bucket_keys, "id", *self.content]))
        combined = probes.selectExpr(
            *columns, "true probe", "false indexed", "floor"
        ).unionByName(
            indexed.selectExpr(*columns, "false probe", "true indexed", "0D floor")
        )
        bucket_sizes = (
            materialize(compute_bucket_sizes(combined, bucket_keys))
            if few_buckets
            else None
        )
        return self.score(
            self.in_tiles(combined, bucket_keys, bucket_sizes), bucket_keys, entry_count
        )

    def in_tiles(
        self,
        df: DataFrame,
        bucket_keys: Sequence[str],
        bucket_sizes: DataFrame | None = None,
    ) -> DataFrame:
        """Assign records to tiles in their bucket's grid.

        A ``probe`` record is replicated across one grid row, and an ``indexed`` record down one grid
        column. A record that is both appears only once in the ``tile`` where the two intersect.
        Materialized ``bucket_sizes`` (see ``compute_bucket_sizes``) are broadcast if small enough,
        which avoids shuffling a whole bucket to one task just to split it.
        """
        grids = (
            compute_bucket_sizes(df, bucket_keys)
            if bucket_sizes is None
            else bucket_sizes
        ).selectExpr(
            *bucket_keys,
            f"ceil(probes / {self.tile_rows}) AS high",
            f"ceil(members / {self.tile_rows}) AS wide",
        )
        grid_row = "pmod(xxhash64(id), high)"
        grid_col = "pmod(xxhash64(id), wide)"
        probe_tiles = f"if(probe, sequence({grid_row} * wide, {grid_row} * wide + wide - 1), array())"
        indexed_tiles = (
            f"if(indexed, sequence({grid_col}, high * wide - 1, wide), array())"
        )
        role_flags = {
            "probe": F.expr(f"probe AND tile div wide = {grid_row}"),
            "indexed": F.expr(f"indexed AND tile % wide = {grid_col}"),
        }
        with_grid = skew_join(df, grids.filter("high > 0 AND wide > 0"), bucket_keys)
        replicated = with_grid.selectExpr(
            "*", f"explode(array_union({probe_tiles}, {indexed_tiles})) AS tile"
        )
        return replicated.withColumns(role_flags).drop("high", "wide")

    def score(
        self, tiles: DataFrame, bucket_keys: Sequence[str], entry_count: int
    ) -> DataFrame:
        """Return the top matches within each tile. Rows must have the content columns and ``floor``."""
        scorer = self.scorer
        num_tasks = compute_num_tasks(
            tiles.sparkSession, entry_count, _ENTRIES_PER_TASK
        )
        grouped = tiles.repartition(num_tasks, *bucket_keys, "tile").groupBy(
            *bucket_keys, "tile"
        )
        return grouped.applyInArrow(
            lambda tile: scorer.best_in_tile(tile), match_schema(tiles)
        )

    def merge(self, matches: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Return each probe's top matches across tiles with a ``rank``, using each pair's highest score."""
        max_similarity = F.expr("max(similarity) AS similarity")
        pairs = (
            matches.repartition("src")
            .groupBy("src", "dst")
            .agg(max_similarity, *extra_aggs)
        )
        order_by = [F.expr(f"-rint(similarity * 1E{self.scorer.decimals})"), "dst"]
        return top_per_group(pairs, ["src"], order_by, self.k + 1)

    def with_floor(
        self, probes: DataFrame, top_matches: DataFrame, lowest: float
    ) -> DataFrame:
        """Add ``floor``, the score a new match must reach: the score at rank ``k + 1``, else ``lowest``."""
        thresholds = top_matches.filter(f"rank = {self.k + 1}").selectExpr(
            "src AS id", "similarity AS floor"
        )
        return probes.join(thresholds, "id", "left").fillna(lowest, ["floor"])

    def share_out(
        self, queries: DataFrame, entries: DataFrame, top_matches: DataFrame
    ) -> DataFrame:
        """Join each probe's matches back to all queries with the same content.

        Returns ``src, rank, dst, similarity``, excluding self-matches.
        """
        ranked_matches = F.expr(
            "sort_array(collect_list(struct(rank, dst, similarity))) AS matches"
        )
        probes = entries.filter("probe").selectExpr("id AS src", *_FINGERPRINT_COLUMNS)
        matches_by_fingerprint = (
            top_matches.groupBy("src")
            .agg(ranked_matches)
            .join(probes, "src")
            .drop("src")
        )
        neighbors_expr = f"slice(filter(matches, m -> m.dst != id), 1, {self.k})"
        query_matches = skew_join(
            self._fingerprinted(queries), matches_by_fingerprint, _FINGERPRINT_COLUMNS
        )
        exploded = query_matches.selectExpr("id", f"posexplode({neighbors_expr})")
        return exploded.selectExpr(
            "id AS src", "pos + 1 AS rank", "col.dst", "col.similarity"
        )

    def _fingerprinted(self, df: DataFrame) -> DataFrame:
        """Add a 128-bit hash of the content, which is itself too large to use as a sort or join key."""
        hashes = {
            name: F.xxhash64(F.lit(name), *self.content)
            for name in _FINGERPRINT_COLUMNS
        }
        return df.withColumns(hashes)


def compute_bucket_sizes(df: DataFrame, bucket_keys: Sequence[str]) -> DataFrame:
    """Count the probe rows (``probes``) and indexed rows (``members``) in each bucket."""
    count_exprs = "count_if(probe) AS probes", "count_if(indexed) AS members"
    return df.groupBy(*bucket_keys).agg(*map(F.expr, count_exprs))


def match_schema(df: DataFrame) -> str:
    """Return the DDL schema for scored pairs, using the ``id`` type of ``df``."""
    return f"src {get_column_type(df, 'id')}, dst {get_column_type(df, 'id')}, similarity DOUBLE"
