"""Tests for near-duplicate vector detection against an all-pairs comparison."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from knotwork.llm import sql
from knotwork.llm.embedding_dedup import _LshSearch, find_near_duplicate_vectors
from knotwork.llm.queries import embedding_duplicates
from tests.llm.corpus import summarize_components, with_conflicting_columns
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    frame,
    rows,
)

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def test_embedding_duplicates_matches_sql(spark, data_dir):
    assert_matches_sql(
        embedding_duplicates(spark, data_dir), sql.EMBEDDING_DUPLICATES, data_dir
    )


def test_pairs_near_threshold_and_large_cluster(spark):
    rng = np.random.default_rng(0)
    cluster_ids = np.append(rng.integers(500, size=1_400), np.zeros(700, int))
    points = rng.normal(size=(500, 48))[cluster_ids] + 0.14 * rng.normal(
        size=(2_100, 48)
    )
    points[:100] = points[100:200]
    labels = rng.integers(2, size=len(points))
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    ids = list(range(len(points)))
    expected_links, expected_components = np.transpose(
        summarize_components(ids, np.argwhere(adjacency).tolist())
    )

    vectors_df = frame(
        spark, zip(ids, points.tolist(), labels.tolist()), VECTORS_SCHEMA
    ).repartition(3)
    _, actual_links, actual_components = np.transpose(
        rows(find_near_duplicate_vectors(vectors_df, 0.98))
    )
    assert (
        actual_links <= expected_links
    ).all() and actual_links.sum() >= 0.999 * expected_links.sum() > 10_000
    assert np.mean(actual_components == expected_components) >= 0.999


def test_two_linked_dense_clusters_with_outliers(spark):
    rng = np.random.default_rng(1)
    centroid, offset = rng.normal(size=(2, 32))
    noise = np.repeat([0.01, 0.02, 0.17, 3.0], [900, 400, 200, 300])[:, None]
    points = centroid + noise * rng.normal(size=(len(noise), 32))
    points[900:1_300] += 0.18 * offset
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    expected_links = (unit_vectors @ unit_vectors.T >= 0.98).sum(axis=1) - 1

    points *= 10.0 ** rng.choice([-200, 0, 200], size=noise.shape)
    vectors_df = frame(
        spark,
        [(n, point, 0) for n, point in enumerate(points.tolist())],
        VECTORS_SCHEMA,
    )
    result_df = find_near_duplicate_vectors(
        vectors_df.repartition(3), 0.98, miss_rate=1e-9
    )
    assert [n_links for _, n_links, _ in rows(result_df)] == expected_links.tolist()


def test_query_finds_links_among_anisotropic_vectors(spark, tmp_path):
    rng = np.random.default_rng(2)
    base_points = 1 + rng.uniform(0.1, 0.7, (1_000, 1)) * rng.normal(size=(1_000, 64))
    points = np.vstack(
        (base_points, base_points + 0.21 * rng.normal(size=base_points.shape))
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    expected_links = (unit_vectors @ unit_vectors.T >= 0.98).sum(axis=1) - 1

    records = [(n, point, 0) for n, point in enumerate(points.tolist())]
    pq.write_table(
        create_arrow_table(records, VECTORS_SCHEMA), tmp_path / "embeddings.parquet"
    )
    vec_id, actual_links, component_id, is_kept = np.transpose(
        rows(embedding_duplicates(spark, str(tmp_path)))
    )
    assert (
        actual_links <= expected_links
    ).all() and actual_links.sum() >= 0.999 * expected_links.sum() > 1_000
    assert (
        np.mean(actual_links == expected_links) >= 0.998
        and (is_kept == (vec_id == component_id)).all()
    )


def test_candidate_pairs_grow_subquadratically_for_anisotropic_vectors():
    def count_candidate_pairs(num_vectors: int) -> int:
        points = 1 + 0.5 * np.random.default_rng(3).normal(size=(num_vectors, 64))
        unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
        bands = _LshSearch.sized(num_vectors, 0.98, 1e-4, 5, 0).bands(
            unit_vectors, unit_vectors - unit_vectors.mean(axis=0)
        )
        bucket_sizes = Counter(
            bucket
            for vector_bands in bands.to_pylist()
            for bucket in enumerate(vector_bands)
        )
        return sum(
            math.comb(n, 2) for (_, band), n in bucket_sizes.items() if band is not None
        )

    assert count_candidate_pairs(64_000) < 8**1.5 * count_candidate_pairs(8_000)


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    records = [(n, vector, 1) for n, vector in enumerate(invalid_vectors, 10)]
    records += [(30, [1.0, 0.0], None), (31, [1.0, 0.0], None), (32, [1.0, 0.0], 2)]
    records += [(33, [1.0, 0.0, 0.0], 1), (34, [-1.0, 0.0], 1), (None, [0.0, 1.0], 1)]
    expected = [(vec_id, 0, vec_id) for vec_id, _, _ in records]
    near_duplicates = [
        (3, [1e300, 0.0], 1),
        (2, [1e-300, 0.0], 1),
        (None, [1.0, 0.1], 1),
    ]
    near_duplicates += [(4, [2.0, 0.0], 1)] * 2
    expected += [(vec_id, 4, 2) for vec_id, _, _ in near_duplicates]
    vectors_df = with_conflicting_columns(
        frame(spark, records + near_duplicates, VECTORS_SCHEMA)
    )
    assert_rows_equal(rows(find_near_duplicate_vectors(vectors_df, 0.98)), expected)


def test_empty_input(spark):
    assert (
        rows(find_near_duplicate_vectors(frame(spark, [], VECTORS_SCHEMA), 0.98)) == []
    )
