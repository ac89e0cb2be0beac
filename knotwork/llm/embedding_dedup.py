"""Near-duplicate detection for embeddings: LSH bucketing, code filtering and exact verification.

Vectors are bucketed by random-hyperplane LSH, using as many hash tables as the allowed miss rate
requires. Only their quantized codes are shuffled to the buckets (see ``binary_codes``). Full
vectors are joined in only for candidate pairs whose confidence bound reaches the threshold. Each
pair is counted in the first table where it collides. Near-duplicates in an oversized bucket are
compared with their centroid instead of pairwise.

Embeddings often share a dominant direction, so hyperplanes through the origin separate them poorly.
Hashes and codes are therefore computed on each unit vector's *residual* from the mean of its label.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.vectors import length
from knotwork.llm.arrays import (
    counts_to_bounds,
    from_list_array,
    to_binary_array,
    to_list_array,
)
from knotwork.llm.binary_codes import Quantizer, code_dtype, distance_candidate_mask
from knotwork.llm.links import (
    LINK_FIELDS,
    group_by_content,
    build_clique_links,
    in_tiles,
    build_link_rows,
    compute_linked_groups,
    get_clique_ids,
    with_groups,
)
from knotwork.llm.tasks import checkpoint, map_batches, map_groups
from knotwork.llm.text import Texts
from knotwork.operators.frames import union_all
from knotwork.operators.groups import skew_join
from knotwork.runtime import Snapshot

_BUCKET_KEYS = ["space", "table", "band"]
_TILE_KEYS = [*_BUCKET_KEYS, "tile"]
_TILE_ASSIGNMENT_FIELDS = (
    "space bigint, table int, band bigint, tile bigint, side tinyint, node bigint"
)
_VECTORS_PER_BUCKET = 64
_OVERSIZED_BUCKET_THRESHOLD = 4 * _VECTORS_PER_BUCKET
_ROUNDING_TOLERANCE = 1e-9
# Residuals shorter than this multiple of the match distance give no useful bound on the match angle.
_CORE_FACTOR = 1.6
_VALUES_PER_BATCH = 1 << 17
_TABLES_PER_PASS = 3
# Minimum number of full vectors that justifies the overhead of a separate pass.
_MIN_PASS_SIZE = 100_000


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    threshold: float,
    miss_rate: float = 1e-4,
    deviations: float = 5.0,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id`` for each input row of ``vec_id, embedding, label``.

    Two rows are linked if their labels are equal and their double-precision cosine similarity is at
    least ``threshold``. There are no false positives. Regardless of input size, a pair exactly at
    the threshold shares no bucket with probability at most ``miss_rate``, and more similar pairs
    are missed less often. ``n_links`` is the number of directly linked rows, and ``component_id``
    is the smallest id in the connected component.

    A row has no links if its label is null or its vector is null, empty, all zeros, or contains a
    null or non-finite value. Vectors of different dimensions are never linked. Duplicate rows are
    linked to each other. ``component_id`` is null only if every id in the component is null. Other
    columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    is_finite = (
        "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false))"
    )
    is_valid = f"label IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    hashes = (
        F.xxhash64(F.lit(salt), "label", "embedding").alias(salt) for salt in ("a", "b")
    )
    content_hash = F.when(F.expr(is_valid), F.struct(*hashes)).alias("content")
    hashed_df = vectors_df.select("vec_id", "embedding", "label", content_hash)
    space_key = F.first(F.xxhash64("label", F.size("embedding"))).alias("space")
    nodes_df = group_by_content(
        hashed_df, "vec_id", space_key, F.first("embedding").alias("embedding")
    )

    embeddings_df = nodes_df.selectExpr(
        "node", "space", "CAST(embedding AS array<double>) AS embedding"
    )
    means = _compute_mean_vectors(embeddings_df)
    search = _LshSearch.sized(
        means.metrics["largest"] or 1, threshold, miss_rate, deviations, seed
    )
    schema = (
        "node bigint, space bigint, dimension bigint, code binary, bands array<bigint>"
    )
    encoded_df = map_batches(
        skew_join(embeddings_df, means.frame, "space"), search.encode, schema
    )
    codes = checkpoint(encoded_df, entries=F.sum(F.size(F.array_compact("bands"))))
    means.release()
    cliques_df = _find_cliques(nodes_df, _entries(codes.frame), threshold)
    codes_with_cliques = checkpoint(
        codes.frame.join(cliques_df.drop("copies"), "node", "left")
    )
    codes.release()
    links_df = _find_links(
        nodes_df, codes_with_cliques, codes.metrics["entries"] or 0, search
    )
    groups = compute_linked_groups(
        nodes_df, links_df.union(build_clique_links(cliques_df))
    )
    codes_with_cliques.release()
    return with_groups(hashed_df, groups, "vec_id").select(
        "vec_id", "n_links", "component_id"
    )


def _compute_mean_vectors(vectors_df: DataFrame) -> Snapshot:
    """Checkpoint ``space, size, mean`` of the unit vectors, with the max size as metric ``largest``."""

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for rows, unit_vectors in _iter_normalized_blocks(batches):
            spaces, space_indices = np.unique(
                rows["space"].to_numpy(), return_inverse=True
            )
            sums = np.column_stack(
                [np.bincount(space_indices, values) for values in unit_vectors.T]
            )
            bounds = np.arange(len(spaces) + 1) * unit_vectors.shape[1]
            yield spaces, np.bincount(space_indices), to_list_array(
                bounds, sums.ravel()
            )

    partial_sums_df = map_batches(
        vectors_df,
        compute_partial_sums,
        "space bigint, size bigint, sums array<double>",
    )
    exploded_df = partial_sums_df.select(
        "space", "size", F.posexplode("sums").alias("axis", "value")
    )
    axis_means_df = exploded_df.groupBy("space", "axis").agg(
        F.expr("sum(size) AS size"), F.expr("sum(value) / sum(size) AS value")
    )
    mean_vector = F.expr("sort_array(collect_list(struct(axis, value))).value AS mean")
    means_df = axis_means_df.groupBy("space").agg(
        F.expr("max(size) AS size"), mean_vector
    )
    return checkpoint(means_df, largest=F.max("size"))


def _entries(codes_df: DataFrame) -> DataFrame:
    """Explode ``bands`` into one ``table, band`` row per hash table that a vector belongs to."""
    exploded_df = codes_df.select("*", F.posexplode("bands").alias("table", "band"))
    return exploded_df.drop("bands").filter("band IS NOT NULL")


def _find_cliques(
    nodes_df: DataFrame, entries_df: DataFrame, threshold: float
) -> DataFrame:
    """Return ``node, copies, crowd`` for vectors near the centroid of their largest oversized bucket.

    Vectors within half the threshold angle of the same centroid are all linked to each other, so
    they form a clique, identified by ``crowd``.
    """
    oversized_df = (
        entries_df.groupBy(*_BUCKET_KEYS)
        .count()
        .filter(f"count > {_OVERSIZED_BUCKET_THRESHOLD}")
    )
    largest_bucket = F.max(F.struct("count", F.xxhash64(*_BUCKET_KEYS).alias("crowd")))[
        "crowd"
    ].alias("crowd")
    assignments_df = (
        skew_join(entries_df, oversized_df, _BUCKET_KEYS)
        .groupBy("node")
        .agg(largest_bucket)
    )
    scale = F.expr("double(greatest(array_max(embedding), -array_min(embedding)))")
    assigned_nodes = checkpoint(
        nodes_df.join(assignments_df, "node").withColumn("scale", scale)
    )
    scaled_vector = "transform(embedding, x -> x / scale) AS vector"
    members_df = assigned_nodes.frame.selectExpr(
        "node", "copies", "crowd", scaled_vector
    )
    exploded_df = members_df.select(
        "crowd", F.posexplode("vector").alias("axis", "value")
    )
    sums_df = exploded_df.groupBy("crowd", "axis").agg(F.sum("value").alias("value"))
    centroid = F.expr("sort_array(collect_list(struct(axis, value))).value AS centre")
    with_centroid_df = skew_join(
        members_df, sums_df.groupBy("crowd").agg(centroid), "crowd"
    )

    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE
    dot = F.expr(
        "aggregate(zip_with(vector, centre, (x, y) -> x * y), 0D, (sum, x) -> sum + x)"
    )
    near_centroid_df = with_centroid_df.filter(
        dot > half_angle_cosine * length("vector") * length("centre")
    )
    cliques = checkpoint(near_centroid_df.select("node", "copies", "crowd"))
    assigned_nodes.release()
    return cliques.frame


def _find_links(
    nodes_df: DataFrame, codes: Snapshot, n_entries: int, search: _LshSearch
) -> DataFrame:
    """Return the verified links from all tiles as ``LINK_FIELDS`` rows.

    The number of hash tables grows with the input. To keep disk usage proportional to the input,
    they are processed in passes that each shuffle roughly the input size and then free that data.
    """
    entries_df = _entries(codes.frame)
    candidate_snapshots = []
    n_passes = 1 + n_entries // (_TABLES_PER_PASS * max(codes.rows, _MIN_PASS_SIZE))
    for pass_index in range(n_passes):
        tiles_df = in_tiles(
            entries_df.filter(f"table % {n_passes} = {pass_index}"),
            _BUCKET_KEYS,
            "node",
        )
        candidate_snapshots.append(
            checkpoint(
                map_groups(tiles_df, _TILE_KEYS, search.screen, _TILE_ASSIGNMENT_FIELDS)
            )
        )

    candidates_df = union_all(snapshot.frame for snapshot in candidate_snapshots)
    link_dfs = []
    vectors_df = codes.frame.drop("space").join(
        nodes_df.select("node", "copies", "embedding"), "node"
    )
    n_passes = 1 + sum(snapshot.rows for snapshot in candidate_snapshots) // max(
        codes.rows, _MIN_PASS_SIZE
    )
    for pass_index in range(n_passes):
        pass_df = candidates_df.filter(
            F.pmod(F.xxhash64(*_TILE_KEYS), F.lit(n_passes)) == pass_index
        )
        verified_df = map_groups(
            skew_join(pass_df, vectors_df, "node"),
            _TILE_KEYS,
            search.confirm,
            LINK_FIELDS,
        )
        link_dfs.append(checkpoint(verified_df).frame)
    for snapshot in candidate_snapshots:
        snapshot.release()
    return union_all(link_dfs)


@dataclass(frozen=True)
class _LshSearch:
    """LSH parameters and the search steps that run on executors.

    A shorter residual allows a wider angle to the residuals of its matches, so it is hashed into
    more tables. The longer residual of a pair bounds that angle, so the tables they share suffice.
    Two vectors in the *core* region around the mean have no useful bound. They use dedicated
    tables, which come first and hash the unit vectors instead of the residuals.
    """

    threshold: float
    miss_rate: float
    deviations: float
    seed: int
    band_bits: int

    @classmethod
    def sized(
        cls,
        n_vectors: int,
        threshold: float,
        miss_rate: float,
        deviations: float,
        seed: int,
    ) -> _LshSearch:
        """Create a search with enough bits per band to keep buckets small for ``n_vectors``."""
        band_bits = max(4, math.ceil(math.log2(n_vectors / _VECTORS_PER_BUCKET)))
        return cls(threshold, miss_rate, deviations, seed, band_bits)

    @property
    def distance(self) -> float:
        """Maximum Euclidean distance between two linked unit vectors, or between their residuals."""
        return math.sqrt(2 - 2 * self.threshold + _ROUNDING_TOLERANCE)

    def tables(self, angle: float | np.ndarray) -> np.ndarray:
        """Return the number of hash tables needed to meet the miss rate for pairs at ``angle``."""
        miss_probability = np.maximum(
            1 - (1 - angle / math.pi) ** self.band_bits, self.miss_rate
        )
        return np.ceil(math.log(self.miss_rate) / np.log(miss_probability)).astype(
            np.int64
        )

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        """Yield each vector's quantized residual code and LSH bands."""
        quantizers: dict[int, Quantizer] = {}
        for rows, unit_vectors in _iter_normalized_blocks(batches):
            n_rows, dimension = unit_vectors.shape
            if dimension not in quantizers:
                quantizers[dimension] = Quantizer(dimension, self.seed)
            residuals = unit_vectors - rows["mean"].flatten().to_numpy().reshape(
                unit_vectors.shape
            )
            codes = quantizers[dimension].encode(residuals)
            packed_codes = to_binary_array(
                np.arange(n_rows + 1) * codes.itemsize, codes.view(np.uint8)
            )
            bands = self.bands(unit_vectors, residuals)
            yield rows["node"], rows["space"], np.full(
                n_rows, dimension
            ), packed_codes, bands

    def bands(self, unit_vectors: np.ndarray, residuals: np.ndarray) -> pa.Array:
        """Return each vector's band per table, up to its last table, with null for skipped tables."""
        relative_norms = np.linalg.norm(residuals, axis=1) / self.distance
        n_core_tables = self.tables(math.acos(self.threshold))
        table_counts = n_core_tables + self.tables(
            np.arcsin(1 / np.maximum(relative_norms, _CORE_FACTOR))
        )
        bands = np.empty((len(unit_vectors), table_counts.max()), np.int64)
        rng = np.random.default_rng(self.seed)
        bit_weights = 2 ** np.arange(self.band_bits)
        for table, band in enumerate(bands.T):
            hyperplanes = rng.standard_normal((unit_vectors.shape[1], self.band_bits))
            band[:] = (
                (unit_vectors if table < n_core_tables else residuals) @ hyperplanes > 0
            ) @ bit_weights
        bands[relative_norms >= _CORE_FACTOR, :n_core_tables] = -1
        flat_bands = bands[np.arange(table_counts.max()) < table_counts[:, None]]
        return to_list_array(
            counts_to_bounds(table_counts), pa.array(flat_bands, mask=flat_bands < 0)
        )

    def screen(
        self, batch: pa.RecordBatch, tile_bounds: np.ndarray
    ) -> Iterator[Sequence]:
        """Yield the rows in at least one candidate pair, i.e. a pair the codes cannot rule out."""
        is_candidate = np.zeros(len(batch), bool)
        for left, right, pair_mask in self._open_pairs(batch, tile_bounds):
            is_candidate[left[pair_mask.any(axis=1)]] = is_candidate[
                right[pair_mask.any(axis=0)]
            ] = True
        yield batch.select([*_TILE_KEYS, "side", "node"]).filter(is_candidate).columns

    def confirm(
        self, batch: pa.RecordBatch, tile_bounds: np.ndarray
    ) -> Iterator[Sequence]:
        """Yield ``LINK_FIELDS`` for candidates that reach the threshold and share no earlier bucket."""
        nodes, copies, tables = (
            batch[name].to_numpy() for name in ("node", "copies", "table")
        )
        offsets, bands = from_list_array(batch["bands"])
        bands = bands.fill_null(-1).to_numpy()
        links = [np.empty((3, 0), np.int64)]
        for left, right, pair_mask in self._open_pairs(batch, tile_bounds):
            left_idx, right_idx = np.nonzero(pair_mask)
            for earlier_table in range(tables[left[0]]):
                left_bands = bands[offsets[left] + earlier_table][left_idx]
                right_bands = bands[offsets[right] + earlier_table][right_idx]
                no_collision = (left_bands != right_bands) | (left_bands < 0)
                left_idx = left_idx[no_collision]
                right_idx = right_idx[no_collision]
                if not len(left_idx):
                    break
            else:
                left_vectors, right_vectors = (
                    batch["embedding"].take(side) for side in (left, right)
                )
                is_match = (
                    _compute_pair_cosines(
                        left_vectors, right_vectors, left_idx, right_idx
                    )
                    >= self.threshold
                )
                left_idx = left_idx[is_match]
                right_idx = right_idx[is_match]
                tile_rows = np.union1d(left, right)
                endpoints = (
                    left[left_idx] - tile_rows[0],
                    right[right_idx] - tile_rows[0],
                )
                links.append(
                    build_link_rows(nodes[tile_rows], copies[tile_rows], *endpoints)
                )
        yield np.ascontiguousarray(np.hstack(links))

    def _open_pairs(
        self, batch: pa.RecordBatch, tile_bounds: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each tile's left and right row indices and a mask of its candidate pairs."""
        codes = Texts.of(batch["code"])
        side = batch["side"].to_numpy()
        clique_ids = get_clique_ids(batch, "node")
        dtypes = {
            dim: code_dtype(dim) for dim in batch["dimension"].unique().to_pylist()
        }
        dimensions = batch["dimension"].take(tile_bounds[:-1]).to_pylist()
        for (start, stop), dimension in zip(pairwise(tile_bounds), dimensions):
            left, right = (
                np.flatnonzero(sign * side[start:stop] >= 0) for sign in (-1, 1)
            )
            code_bytes = codes.data[codes.bounds[start] : codes.bounds[stop]]
            records = np.frombuffer(code_bytes, dtypes[dimension])
            pair_mask = distance_candidate_mask(
                records[left], records[right], self.distance, self.deviations
            )
            pair_mask &= clique_ids[start + left, None] != clique_ids[start + right]
            if not side[start]:
                pair_mask = np.triu(pair_mask | pair_mask.T, 1)
            if pair_mask.any():
                yield start + left, start + right, pair_mask


def _iter_normalized_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split each batch by embedding dimension and yield the rows with their L2-normalized vectors."""
    for batch in batches:
        dimensions = batch["embedding"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            rows = batch.filter(dimensions == dimension)
            matrix, norms = _rescale_vectors(rows["embedding"])
            yield rows, matrix / norms[:, None]


def _compute_pair_cosines(
    left_vectors: pa.Array,
    right_vectors: pa.Array,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
) -> np.ndarray:
    """Compute exact cosine similarity for only the pairs given by ``left_idx`` and ``right_idx``."""
    (left, left_norms), (right, right_norms) = _rescale_vectors(
        left_vectors
    ), _rescale_vectors(right_vectors)
    chunk_size = max(1, _VALUES_PER_BATCH // left.shape[1])
    chunks = (
        slice(start, start + chunk_size)
        for start in range(0, len(left_idx), chunk_size)
    )
    dots = [
        np.einsum("ij,ij->i", left[left_idx[chunk]], right[right_idx[chunk]])
        for chunk in chunks
    ]
    return np.concatenate(dots) / (left_norms[left_idx] * right_norms[right_idx])


def _rescale_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors and their norms, scaled by powers of two to avoid overflow."""
    matrix = (
        from_list_array(column)[1]
        .cast(pa.float64())
        .to_numpy()
        .reshape(len(column), -1)
    )
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)
