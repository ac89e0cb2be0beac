"""Tests for candidate pair tiling and clique links in the near-duplicate operators."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

from knotwork.llm.links import build_clique_links, in_tiles
from tests.support import frame, rows

MEMBERS_SCHEMA = "bucket INT, node BIGINT, crowd BIGINT"


def test_tiles_cover_each_pair_once_except_within_largest_clique(spark):
    clique_ids = [7] * 400 + [8] * 150 + [None] * 100
    bucket_df = frame(
        spark,
        [(1, node, clique_id) for node, clique_id in enumerate(clique_ids)],
        MEMBERS_SCHEMA,
    )
    tiles = defaultdict(list)
    for _, node, _, tile, side in rows(in_tiles(bucket_df, ["bucket"], "node")):
        tiles[tile].append((node, side))
    pairs = (
        pair for members in tiles.values() for pair in combinations(sorted(members), 2)
    )
    candidate_pairs = sorted(
        (node_a, node_b)
        for (node_a, side_a), (node_b, side_b) in pairs
        if side_a + side_b == 0
    )
    assert candidate_pairs == [
        pair
        for pair in combinations(range(len(clique_ids)), 2)
        if clique_ids[pair[1]] != 7
    ]


def test_drops_rows_without_candidate_pairs(spark):
    records = [(1, node, 7) for node in range(400)] + [(2, 500, None)]
    assert (
        rows(in_tiles(frame(spark, records, MEMBERS_SCHEMA), ["bucket"], "node")) == []
    )


def test_clique_member_links_to_all_copies_of_other_members(spark):
    records = [(1, 2, 7), (2, 1, 7), (3, 4, 7), (4, 5, 8)]
    members_df = frame(spark, records, "node BIGINT, copies BIGINT, crowd BIGINT")
    assert rows(build_clique_links(members_df)) == [(1, 1, 5), (2, 1, 6), (3, 1, 3)]
